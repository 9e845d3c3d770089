"""Tests for publishing study editions, their chart tables and the segmentation applied to the change feed."""

from pathlib import Path
from threading import Event

import numpy as np
import pytest

from casalens.feed.refresh import refreshed_export
from casalens.plans import jobs
from casalens.pricing.boosted import Boosting
from casalens.pricing.jobs import boosted_test_predictions
from casalens.segments.jobs import kmeans_converged, segment_homes, segment_new_listings
from casalens.sources import files
from casalens.sources.editions import new_edition
from casalens.sources.tables import read_table
from casalens.statements import load_statement
from tests.rows import update, write_source

FAST_BOOSTING = Boosting(trees=2, depth=2)


@pytest.mark.parametrize(("failing", "wanted"), [(None, [1, 2]), (1, []), (2, [1])])
def test_editions_are_staged_concurrently_but_published_in_order(
    spark, odd, monkeypatch, failing, wanted
):
    second_edition_staged, published = Event(), []

    def fake_run_study(
        _spark, path, _support, _output, _config, before_handover=lambda: None
    ):
        edition = 1 if path.startswith(odd) else 2
        if edition == 2:
            second_edition_staged.set()
        assert second_edition_staged.wait(120)
        if edition == failing:
            raise OSError("stopped")
        before_handover()
        published.append(edition)

    monkeypatch.setattr(jobs, "run_study", fake_run_study)
    monkeypatch.setattr(jobs, "refreshed_export", lambda listings, _: listings)
    monkeypatch.setattr(
        jobs, "edition_receipt", lambda _: spark.sql(f"SELECT {published[-1]} AS shown")
    )
    if failing:
        with pytest.raises(OSError, match="stopped"):
            jobs.publish_study(spark, odd)
    else:
        assert sorted(jobs.publish_study(spark, odd).collect()) == [(1, 1), (2, 2)]
    assert published == wanted


def test_failed_publish_rolls_back_to_previous_edition(spark, tmp_path):
    with new_edition(spark, str(tmp_path)) as edition:
        files.write_text(spark, f"{edition.folder}/note", "first")
    with pytest.raises(OSError), pytest.MonkeyPatch.context() as patch, new_edition(
        spark, str(tmp_path)
    ):
        (tmp_path / "earlier").mkdir()
        patch.setattr(
            files, "rename", lambda _, path, new_path: Path(path).rename(new_path)
        )
    assert (tmp_path / "current" / "note").read_text() == "first"


def test_new_listings_are_not_segmented_without_training_data(spark, tmp_path):
    assert segment_new_listings(
        spark, write_source(tmp_path, listing_updates=[update(1)])
    ).isEmpty()
