"""Cleaning jobs. Inputs are read from the `source` directory, and any output tables are written to `output`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casalens.cleaning.audit import (
    build_cleaning_audit,
    get_top_rejection_rules,
    get_rejected_listings,
    find_republished_properties,
    build_outlier_report,
)
from casalens.cleaning.homes import clean
from casalens.cleaning.rules import (
    RULES,
    Step,
    passes_rules,
    nullify_inconsistent_values,
)
from casalens.cleaning.zones import suggest_zones
from casalens.functions.listing import HAS_AREA, lifetime_columns
from casalens.functions.sql import literal
from casalens.functions.text import TEXT_AREA
from casalens.operators.dedup import first_per_key
from casalens.sources.store import Store
from casalens.sources.tables import read_listings


def clean_listings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned homes for sale used by all downstream analyses, along with the cleaning audit.

    Drops unused columns and free text, which may contain phone numbers. Rerunning overwrites
    both tables.
    """
    listings = read_listings(spark, source)
    cleaning_result = clean(listings)
    tables = Store(spark, output).write_all(
        clean_listings=lambda: cleaning_result.homes,
        cleaning_audit=lambda: build_cleaning_audit(listings, cleaning_result),
    )
    return tables["clean_listings"]


def cleaning_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the number of listings removed by each of the 13 rules, for row count reconciliation.

    The reason for the repair step includes the number of values it set to null.
    """
    listings = read_listings(spark, source)
    return Store(spark, output).write(
        "cleaning_audit", build_cleaning_audit(listings, clean(listings, columns=()))
    )


def top_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return the six rules that reject the most listings, to help prioritize source data fixes."""
    listings = read_listings(spark, source)
    return get_top_rejection_rules(
        build_cleaning_audit(listings, clean(listings, columns=()))
    )


def rejected_listings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each rejected listing with the rule that removed it, so missing listings can be traced."""
    rule_names = ", ".join(literal(RULES[step].name) for step in Step)
    rejected = get_rejected_listings(read_listings(spark, source)).selectExpr(
        "*", f"array({rule_names})[step] AS rule"
    )
    return Store(spark, output).write("rejected_listings", rejected).drop("rule")


def repair_incoherent(spark: SparkSession, source: str) -> DataFrame:
    """Return the repaired values and nullification flags for listings that reach the repair step."""
    repaired = nullify_inconsistent_values(read_listings(spark, source)).filter(
        passes_rules(through=Step.REPAIR)
    )
    value_columns = (
        "surface_total",
        "surface_covered",
        "area",
        "bedrooms",
        "lat",
        "lon",
    )
    return repaired.select(
        "row_no",
        *value_columns,
        "area_blanked",
        "bedrooms_blanked",
        "coordinates_blanked",
    )


def dedup_ids(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the raw export by listing id, keeping the first row with all its columns."""
    return first_per_key(read_listings(spark, source), ["id"], "row_no")


def republication_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return properties listed under multiple ids, which would be overrepresented without deduplication."""
    return find_republished_properties(read_listings(spark, source))


def trim_tails(spark: SparkSession, source: str) -> DataFrame:
    """Report the exact outlier bounds for price per square metre and the row counts outside them."""
    return build_outlier_report(clean(read_listings(spark, source), columns=()))


def listing_lifetimes(spark: SparkSession, source: str) -> DataFrame:
    """Return parsed dates and days on market, distinguishing active listings from missing end dates."""
    select_exprs = (f"{expr} AS {name}" for name, expr in lifetime_columns().items())
    return read_listings(spark, source).selectExpr("row_no", *select_exprs)


def homes_with_recovered_area(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fill missing areas from the listing text before cleaning, and write the resulting larger set of homes."""
    in_scope = read_listings(spark, source).filter(passes_rules(through=Step.REPAIR))
    # The explode generator stops the optimizer from inlining the regex extraction into every area predicate.
    with_filled_area = in_scope.selectExpr(
        "*",
        f"IF({HAS_AREA}, 'column', 'text') AS area_source",
        f"explode(array(IF({HAS_AREA}, surface_total, {TEXT_AREA}))) AS filled",
    )
    columns = ("id", "ciudad", "area", "precio_millones", "precio_m2", "area_source")
    homes = clean(
        with_filled_area.withColumn("surface_total", F.col("filled")), columns
    ).homes
    return Store(spark, output).write("homes_with_recovered_area", homes)


def zone_from_coordinates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a separate table of nearest-neighbour zone suggestions for listings with coordinates but no zone."""
    return Store(spark, output).write(
        "zone_suggestions", suggest_zones(read_listings(spark, source))
    )
