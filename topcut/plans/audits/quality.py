"""Data quality checks on results and the deck dimension, and report row count reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions import first_matching_label, sum_if
from topcut.functions.dates import load_date, month_start
from topcut.operators.totals import MIN_APPEARANCES, count_deck_listings, drop_null_rows
from topcut.sources.schemas import DECKS, RESULTS
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source


def _count_result_defects(results: DataFrame) -> DataFrame:
    row_counts = results.groupBy(*results.columns).agg(F.count("*").alias("copies"))
    return row_counts.groupBy("deck_id").agg(
        F.sum("copies").alias("result_rows"),
        sum_if(F.isnull("position"), "copies").alias("null_position"),
        sum_if(F.col("position") < 1, "copies").alias("position_below_1"),
        sum_if(F.isnull("date"), "copies").alias("null_date"),
        sum_if(F.col("date") > load_date(), "copies").alias("date_after_load"),
        F.sum(F.col("copies") - 1).alias("repeated_row"),
    )


def _count_deck_defects(decks: DataFrame) -> DataFrame:
    return decks.groupBy("deck_id").agg(
        F.count("*").alias("dim_rows"),
        F.count_if(F.isnull("deck")).alias("null_deck"),
        F.count_if(F.trim("deck") == "").alias("blank_deck"),
    )


def _build_check_structs(
    table_name: str, row_count_column: str, **checks: Column
) -> list[Column]:
    return [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(check_name).alias("check_name"),
            F.zeroifnull(failed_count).alias("failed_rows"),
            F.zeroifnull(F.sum(row_count_column)).alias("total_rows"),
        )
        for check_name, failed_count in checks.items()
    ]


def count_defects(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Return one row per check with its failed row count, scanning each table once."""
    by_id = _count_result_defects(results).join(
        _count_deck_defects(decks), "deck_id", "full"
    )
    has_id = F.isnotnull("deck_id")
    result_checks = _build_check_structs(
        RESULTS,
        "result_rows",
        null_deck_id=sum_if(~has_id, "result_rows"),
        unmatched_deck_id=sum_if(has_id & F.isnull("dim_rows"), "result_rows"),
        null_position=F.sum("null_position"),
        position_below_1=F.sum("position_below_1"),
        null_date=F.sum("null_date"),
        date_after_load=F.sum("date_after_load"),
        repeated_row=F.sum("repeated_row"),
    )
    deck_checks = _build_check_structs(
        DECKS,
        "dim_rows",
        null_deck_id=sum_if(~has_id, "dim_rows"),
        null_deck=F.sum("null_deck"),
        blank_deck=F.sum("blank_deck"),
        repeated_deck_id=sum_if(has_id, F.col("dim_rows") - 1),
        unused_deck_id=sum_if(has_id & F.isnull("result_rows"), "dim_rows"),
    )
    checks = by_id.agg(F.array(*result_checks, *deck_checks).alias("checks"))
    return checks.select(F.inline("checks"))


def reconcile(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Reconcile source row counts with reported row counts for each month.

    ``reported_rows = source_rows - null_id_rows - unmatched_rows + extra_rows - rare_rows``
    """
    monthly_counts = materialize(
        results.groupBy("deck_id", month_start().alias("month")).agg(
            F.count("*").alias("rows")
        )
    )
    dim_counts = count_deck_listings(decks)
    row_count = F.col("rows")
    match_count = F.col("matches")

    # A deck below MIN_APPEARANCES has exactly one joined row, and therefore one ID.
    rare_by_id = (
        monthly_counts.join(dim_counts, "deck_id")
        .groupBy("deck_name")
        .agg(
            F.sum(row_count * F.col("copies")).alias("joined"),
            F.min("deck_id").alias("deck_id"),
        )
        .filter(F.col("joined") < MIN_APPEARANCES)
        .groupBy("deck_id")
        .agg(F.sum("joined").alias("rare"))
    )
    matches_by_id = dim_counts.groupBy("deck_id").agg(F.sum("copies").alias("matches"))
    rare_rows = F.zeroifnull(F.sum("rare"))
    return (
        monthly_counts.join(
            matches_by_id.join(rare_by_id, "deck_id", "left"), "deck_id", "left"
        )
        .groupBy("month")
        .agg(
            F.sum(row_count).alias("source_rows"),
            sum_if(F.isnull("deck_id"), row_count).alias("null_id_rows"),
            sum_if(F.isnotnull("deck_id") & match_count.isNull(), row_count).alias(
                "unmatched_rows"
            ),
            sum_if(match_count > 1, row_count * (match_count - 1)).alias("extra_rows"),
            rare_rows.alias("rare_rows"),
            (sum_if(match_count > 0, row_count * match_count) - rare_rows).alias(
                "reported_rows"
            ),
        )
    )


def audit_deck_ids(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Return deck IDs with integrity issues and how many rows each adds to or drops from the report."""
    dim_counts = (
        count_deck_listings(decks)
        .groupBy("deck_id")
        .agg(F.sum("copies").alias("dim_rows"), F.count("*").alias("names"))
    )
    result_counts = (
        drop_null_rows(results, "deck_id")
        .groupBy("deck_id")
        .agg(F.count("*").alias("result_rows"))
    )
    problem = first_matching_label(
        unlisted=F.col("dim_rows") == 0,
        conflicting=F.col("names") > 1,
        repeated=F.col("dim_rows") > 1,
        unused=F.col("result_rows") == 0,
    )
    return (
        dim_counts.join(result_counts, "deck_id", "full")
        .fillna(0, ["dim_rows", "names", "result_rows"])
        .select(
            "deck_id",
            problem.alias("problem"),
            "dim_rows",
            "names",
            "result_rows",
            (F.col("result_rows") * (F.col("dim_rows") - 1)).alias("miscounted_rows"),
        )
        .filter(F.isnotnull("problem"))
    )


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run twelve quality checks on the two source tables and count the rows that fail each."""
    source = Source(spark, source_dir)
    source.require(RESULTS, DECKS)
    return count_defects(source.results, source.decks)


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly counts of the results that the report drops or duplicates."""
    source = Source(spark, source_dir)
    return reconcile(source.results, source.decks)


def deck_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report deck IDs that are missing from the dimension, duplicated in it, or unused."""
    source = Source(spark, source_dir)
    return audit_deck_ids(source.results, source.decks)
