"""Null-safe joins and anti joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the ``bloom_anti_join`` filter, regardless of key count.
SIEVE_WORDS = 2**20


def match(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys``, keeping the key columns of ``rows``.

    Use this to join group aggregates back to their rows when a window would put the whole
    group in one task. A null-safe join does not inherit the partitioning of the preceding
    aggregation, so each side gets its own shuffle. That plan shape lets adaptive query
    execution (AQE) split a skewed key across tasks, or broadcast ``groups`` if it turns
    out to be small at runtime.
    """
    key_aliases = {key: f"_{key}_of_group" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def bloom_anti_join(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against all columns of ``excluded`` using null-safe equality.

    Each excluded key sets three bits in one word of a Bloom filter. A row with any of its bits
    unset cannot match and skips the shuffle. Only possible matches are shuffled for the exact
    comparison. Both inputs are read twice.
    """
    keys = excluded.columns
    key_schema = rows.select(*keys).union(excluded).schema
    key_hash = F.xxhash64(*(F.col(key).cast(key_schema[key].dataType) for key in keys))
    bloom_columns = {
        "_word": F.pmod("_hash", F.lit(SIEVE_WORDS)),
        "_bits": F.expr(
            " | ".join(
                f"(1L << int((_hash >> {shift}) & 63))" for shift in (40, 46, 52)
            )
        ),
    }
    bloom_filter = excluded.withColumn("_hash", key_hash).withColumns(bloom_columns)
    bloom_filter = bloom_filter.groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    probe_rows = rows.withColumn("_hash", key_hash).withColumns(bloom_columns)
    probe_rows = probe_rows.join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.expr("(coalesce(_set, 0) & _bits) = _bits")
    false_positives = match(probe_rows.filter(might_match), excluded, keys, "left_anti")
    return (
        probe_rows.filter(~might_match)
        .unionByName(false_positives)
        .drop("_hash", "_set", *bloom_columns)
    )
