"""Preview the chart's two axes using a deterministic sample of the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.rates import made_cut, percent
from topcut.operators.joins import match
from topcut.operators.totals import COUNT_COLUMNS, sum_counts
from topcut.sources.tables import Source

DRAWS_PER_BLOCK = 4096


def _row_position_id(df: DataFrame) -> Column:
    """Hash a row's file and row index into an id that is independent of input splits."""
    metadata = df.metadataColumn("_metadata")
    return F.xxhash64(
        metadata["file_name"], metadata["file_size"], metadata["row_index"]
    )


def build_sampled_preview(
    results: DataFrame, decks: DataFrame, sample_modulus: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate appearances and rates by sampling each joined row independently.

    Both tables must be read from Parquet: sampling hashes the source rows' file positions to
    distinguish exact duplicates. A single scan counts the results and samples them for each id's
    first dimension row. The few additional dimension rows are sampled from the id's counts instead.
    """

    def is_sampled(*hash_cols: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *hash_cols), F.lit(sample_modulus)) == 0

    counts_by_id = results.groupBy(
        "deck_id", made_cut().eqNullSafe(True).alias("top")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_sampled(_row_position_id(results))).alias("sampled"),
    )
    listings = decks.select("deck_id", "deck", _row_position_id(decks))
    listings = listings.toDF("deck_id", "deck_name", "listing")
    first_listings = listings.groupBy("deck_id").agg(F.min("listing").alias("first"))

    is_first = F.col("listing") == F.col("first")
    num_draws = F.when(is_first, 1).otherwise(F.col("rows"))
    block_starts = F.sequence(F.lit(1), num_draws, F.lit(DRAWS_PER_BLOCK))
    indices = F.sequence("start", F.least(F.col("start") + DRAWS_PER_BLOCK - 1, "rows"))
    resampled_count = F.size(
        F.filter(indices, lambda i: is_sampled(F.col("listing"), F.col("top"), i))
    )
    sample = (
        counts_by_id.join(match(listings, first_listings, ["deck_id"]), "deck_id")
        .withColumn("start", F.explode(block_starts))
        .withColumn(
            "appearances", F.when(is_first, F.col("sampled")).otherwise(resampled_count)
        )
        .withColumn(
            "top_count", F.when(F.col("top"), F.col("appearances")).otherwise(0)
        )
        .filter("appearances > 0")
        .select("deck_name", *COUNT_COLUMNS)
    )
    return sum_counts(sample, "deck_name").select(
        "deck_name",
        F.col("appearances").alias("sampled_rows"),
        (F.col("appearances") * sample_modulus).alias("est_appearances"),
        percent("top_count", "appearances").alias("est_top_rate"),
    )


def sampled_deck_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each deck's appearances and top-4 rate from a deterministic 10% sample."""
    source = Source(spark, source_dir)
    return build_sampled_preview(source.results, source.decks)
