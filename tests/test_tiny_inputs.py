"""Jobs that fit models on the listings handle empty and very small inputs."""

import pytest

from casalens.cli import jobs
from tests.background import running
from tests.rows import make_listing, make_request, update, write_source

# Expected row counts per job: (empty input, three homes that differ only by city).
ROW_COUNTS = {
    "boosted_test_predictions": (0, 1),
    "flag_counts": (3, 3),
    "kmeans_converged": (4, 4),
    "linear_cross_validation": (0, 3),
    "linear_price_model": (5, 5),
    "market_study": (0, 3),
    "most_underpriced": (0, 0),
    "price_ranges": (0, 1),
    "rotation_by_flag": (0, 1),
    "segment_new_listings": (0, 1),
    "segment_silhouette": (0, 1),
    "stream_score_requests": (0, 1),
    "study_chart_tables": (0, 3),
    "support_price_model": (3, 3),
    "train_price_model": (0, 11),
    "zone_price_model": (0, 1),
}


@pytest.fixture(scope="module")
def three_homes(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("tiny"),
        listings=[
            make_listing(i, l3=city, price=2e8)
            for i, city in enumerate(["A", "B", None])
        ],
        listing_updates=[update(7)],
        price_requests=[make_request(1)],
        support_listings=[{"area": 50.0, "price": 1e8}],
    )


@pytest.fixture(scope="module")
def results(spark, empty, three_homes):
    with running(spark, empty, ROW_COUNTS) as empty_futures, running(
        spark, three_homes, ROW_COUNTS
    ) as tiny_futures:
        yield empty_futures, tiny_futures


@pytest.mark.parametrize("name", ROW_COUNTS)
def test_job_returns_expected_row_counts(results, name):
    assert (
        tuple(futures[name].result().num_rows for futures in results)
        == ROW_COUNTS[name]
    )


def test_empty_input_reports_no_findings_and_zero_counts(spark, empty):
    assert jobs()["business_findings"](spark, empty).isEmpty()
    assert (
        jobs()["summary_document"](spark, empty)
        .filter("figure = 'rows_left' AND number = 0")
        .count()
        == 14
    )
