"""End-to-end study tests: outputs are consistent with each other and with the independent reference SQL."""

import json
from pathlib import Path

import pandas as pd
import pytest

from casalens.market import prices, rotation
from casalens.plans import findings, jobs, summary
from casalens.plans.analysis import Design
from casalens.plans.study import DASHBOARD_FILE, DASHBOARD_COLUMNS, run_study
from casalens.pricing import flags
from casalens.pricing.boosted import Boosting
from casalens.sources.editions import get_current_snapshot
from casalens.sources.store import Store
from casalens.sources.tables import SourceError
from casalens.statements import load_statement
from tests import expected

FAST_DESIGN = Design(boosting=Boosting(trees=2, depth=2), group_counts=())
MODEL_OUTPUT_COLUMNS = (
    "segmento",
    "precio_estimado",
    "diferencia_pct",
    "estado_precio",
)


def exported_homes(source: str):
    return expected.query(
        source,
        f"""SELECT id, start_date AS fecha_publicacion, ciudad, zona, property_type AS tipo, area,
            bedrooms AS dormitorios, bathrooms AS banos, precio_millones, precio_m2, dias_publicado, esta_activo
        FROM ({load_statement("clean_listings")})""",
    )


@pytest.fixture(scope="module")
def store(spark, sample, tmp_path_factory) -> Store:
    output_dir = str(tmp_path_factory.mktemp("study"))
    jobs.market_study(spark, sample, output_dir)
    return get_current_snapshot(spark, output_dir)


@pytest.fixture(scope="module")
def document_text(store) -> str:
    [path] = Path(store.require(summary.SUMMARY_FILE)).glob("*.json")
    return path.read_text(encoding="utf-8")


def test_dashboard_csv_has_utf8_bom_and_expected_header(store):
    paths = list(Path(store.require(DASHBOARD_FILE)).glob("*.csv"))
    assert paths and all(
        path.read_bytes().startswith(b"\xef\xbb\xbfid,") for path in paths
    )
    assert pd.read_csv(paths[0], encoding="utf-8-sig").columns.tolist() == list(
        DASHBOARD_COLUMNS
    )


def test_flattened_summary_contains_all_metrics(store, document_text):
    rows = summary.flatten_summary(summary.read_summary(store)).collect()
    actual = {
        (row.section, row.item, row.figure): (
            row.text if row.number is None else row.number
        )
        for row in rows
    }
    assert actual == {
        (section, item, metric): json.dumps(value) if isinstance(value, bool) else value
        for section, content in json.loads(document_text).items()
        for item, entry in enumerate(
            content if isinstance(content, list) else [content], 1
        )
        for metric, value in entry.items()
    }


def test_output_files_match_manifest_and_exclude_free_text_columns(store):
    file_sizes = {
        Path(row.path.removeprefix("file:")): row.bytes
        for row in store.read("written_files").collect()
    }
    assert {path.suffix for path in file_sizes} == {".csv", ".json", ".parquet"}
    for path, size in file_sizes.items():
        assert path.stat().st_size == size
        assert path.suffix != ".parquet" or not {"title", "description"} & set(
            pd.read_parquet(path).columns
        )


def test_findings_match_summary_metrics(store, document_text):
    document = json.loads(document_text)
    report = store.read("business_findings").toPandas().set_index("topic")
    assert report.kind.value_counts().to_dict() == {"finding": 8, "limitation": 7}
    assert (
        report.notna().all(axis=None) and not report.result.str.contains("null").any()
    )
    price_m2 = document["city_prices"][0]["m2"]
    assert (
        report.result.dearest_city
        == f"Bogotá has the dearest square metre, at a median of {price_m2:.1f} million"
    )
    assert report.value.still_listed == document["listing_status"]["active_pct"]


@pytest.mark.parametrize(
    ("days", "advice"), [(36, "Warn sellers"), (35, "Promise no faster sale")]
)
def test_findings_base_advice_on_results_and_skip_missing_metrics(spark, days, advice):
    homes_df = spark.sql(
        "SELECT *, false AS esta_activo FROM VALUES (:above, :days), (:near, 30) AS t(estado_precio, dias_publicado)",
        {"above": flags.ABOVE, "near": flags.NEAR, "days": days},
    )
    store = Store(spark)
    summary.write_summary(
        store, {"flag_rotation": flags.time_on_market_by_label(homes_df)}
    )
    [finding] = findings.build_findings_report(summary.read_summary(store)).collect()
    assert finding.value == days - 30 and finding.decision.startswith(advice)


def test_summary_does_not_truncate_long_rankings(spark):
    homes_df = spark.range(600).selectExpr(
        "string(id) AS ciudad",
        "string(id) AS zona",
        "id * 1e6 AS precio_m2",
        "1D AS precio_millones",
    )
    closed_df = homes_df.selectExpr(
        "*", "false AS esta_activo", "int(ciudad) AS dias_publicado"
    )
    rankings = {
        "city_prices": prices.city_ranking(homes_df, floor=1),
        "zone_prices": prices.zone_ranking(
            homes_df.drop("ciudad").selectExpr("*", "'Cali' AS ciudad"), "Cali", floor=1
        ),
        "city_rotation": rotation.city_rotation(closed_df, floor=1),
    }
    store = Store(spark)
    summary.write_summary(store, rankings)
    document = summary.read_summary(store).first()
    for name in rankings:
        assert [entry.position for entry in document[name]] == list(range(1, 601))
        assert {int(entry[1]) for entry in document[name]} == set(range(600))


def test_summary_includes_study_config_and_limitations(store, document_text):
    document = json.loads(document_text)
    report = store.read("business_findings").toPandas()
    assert document["design"] == {
        "city": "Bogotá D.C",
        "threshold_pct": 15,
        "most_trees": 100,
        "tree_depth": 5,
    }
    limitations = report[report.kind == "limitation"].set_index("topic").value.to_dict()
    assert {
        entry["topic"]: entry["value"] for entry in document["limitations"]
    } == limitations


def test_missing_source_raises_before_writing_output(spark, sample, tmp_path):
    with pytest.raises(SourceError, match="support_listings"):
        run_study(
            spark, f"{sample}/listings.parquet", f"{tmp_path}/absent", str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
