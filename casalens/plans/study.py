"""Run the study end to end and publish its output files."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from casalens.market.correlations import correlate_support_area_price
from casalens.operators.reports import summarize
from casalens.plans import findings
from casalens.plans.analysis import AnalysisResult, Design, analyse
from casalens.plans.summary import read_summary, write_summary
from casalens.quality.profile import summarise_second_source
from casalens.schema import to_ddl
from casalens.sources import csv_files, files
from casalens.sources.editions import get_current_snapshot, new_edition
from casalens.sources.scratch import materialize, make_scratch_folder
from casalens.sources.store import Store
from casalens.sources.tables import read_path

DASHBOARD_FILE = "viviendas_powerbi.csv"

# Dashboard CSV schema in column order, followed by the source-to-dashboard column renames.
DASHBOARD_COLUMNS = {
    "id": "STRING",
    "fecha_publicacion": "DATE",
    "ciudad": "STRING",
    "zona": "STRING",
    "tipo": "STRING",
    "area": "DOUBLE",
    "dormitorios": "DOUBLE",
    "banos": "DOUBLE",
    "precio_millones": "DOUBLE",
    "precio_m2": "DOUBLE",
    "segmento": "STRING",
    "precio_estimado": "DOUBLE",
    "diferencia_pct": "DOUBLE",
    "estado_precio": "STRING",
    "dias_publicado": "INT",
    "esta_activo": "BOOLEAN",
}
_COLUMN_RENAMES = {
    "start_date": "fecha_publicacion",
    "property_type": "tipo",
    "bedrooms": "dormitorios",
    "bathrooms": "banos",
}


def write_full_summary(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Write the JSON summary of `tables`, including the limitations derived from their metrics."""
    staging_store = Store(store.spark)
    write_summary(staging_store, tables)
    limitations_df = materialize(
        findings.build_findings_report(
            read_summary(staging_store), findings.LIMITATIONS
        )
    )
    write_summary(store, {**tables, "limitations": limitations_df})


def summarise_sources(
    store: Store, listings_path: str, support_path: str, design: Design = Design()
) -> AnalysisResult:
    """Analyse both Parquet sources, and write all result tables and their JSON summary."""
    spark = store.spark
    listings = read_path(spark, listings_path, "listings")
    support_listings = read_path(spark, support_path, "support_listings")
    analysis = analyse(store, listings, files.megabytes(spark, listings_path), design)
    tables = analysis.tables | store.write_all(
        support_card=lambda: summarise_second_source(support_listings),
        support_correlation=lambda: correlate_support_area_price(
            support_listings, design.scope
        ),
    )
    write_full_summary(store, tables)
    return AnalysisResult(tables, analysis.homes)


def run_study(
    spark: SparkSession,
    listings_path: str,
    support_path: str,
    output: str | None,
    design: Design = Design(),
    before_publish: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Run the full study, write it to the `output` directory, and return the exported dashboard rows.

    Both sources are validated before any work starts. In addition to the result tables, `<output>/current` holds
    the summary `resumen.json`, the `business_findings` derived from it, the dashboard `viviendas_powerbi.csv`,
    and `written_files`, a manifest of these outputs and their sizes. A successful rerun replaces them together.
    They are published only after `before_publish` returns, so concurrent runs can publish in order.
    """
    output = output or make_scratch_folder(spark)
    with new_edition(spark, output) as snapshot:
        analysis = summarise_sources(snapshot, listings_path, support_path, design)
        snapshot.write(
            "business_findings", findings.build_findings_report(read_summary(snapshot))
        )
        with snapshot.publishing(DASHBOARD_FILE) as path:
            dashboard_df = analysis.homes.withColumnsRenamed(_COLUMN_RENAMES).select(
                *DASHBOARD_COLUMNS
            )
            csv_files.write_csv(dashboard_df, path, byte_order_mark=True)
        snapshot.write("written_files", snapshot.inventory())
        before_publish()
    return read_dashboard(get_current_snapshot(spark, output))


def read_dashboard(store: Store) -> DataFrame:
    """Read the dashboard CSV. Empty strings load as null, so restore them in the non-nullable ID and location columns."""
    dashboard_df = csv_files.read_csv(
        store.spark, store.require(DASHBOARD_FILE), to_ddl(DASHBOARD_COLUMNS)
    )
    return dashboard_df.fillna("", ["id", "ciudad", "zona"])


def edition_receipt(snapshot: Store) -> DataFrame:
    """Materialize one row of key metrics from the current contents of the snapshot's dashboard and summary."""
    metric_exprs = {
        "n_listings": findings.FIGURES["exported"],
        "homes": findings.FIGURES["homes"],
        "first_date": "dataset_card.first_date",
        "last_date": "dataset_card.last_date",
        "without_area_pct": findings.FIGURES["no_area_pct"],
        "active_pct": findings.FIGURES["active_pct"],
        "threshold_pct": findings.FIGURES["threshold"],
        "zone_city": "design.city",
        "mae": findings.FIGURES["mae"],
        "silhouette": findings.FIGURES["silhouette"],
    }
    totals_expr = "struct(count(*) AS csv_rows, sum(precio_millones) AS csv_price)"
    combined_df = read_summary(snapshot).withColumn(
        "dashboard", summarize(read_dashboard(snapshot), totals=totals_expr).scalar()
    )
    return materialize(
        combined_df.selectExpr(
            "dashboard.*", *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
        )
    )
