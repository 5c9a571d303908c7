"""Resample sources to target mixture weights using entropy balancing.

Among the sampling rates that meet each source's target word count within the repeat limit, those
closest in relative entropy to a uniform rate of 1 are ``exp(tilt * words)``, capped at the repeat
limit (Hainmueller, 2012). The tilts, one per source, minimise the convex dual, and Newton's method
finds them with one distributed aggregation per step. Long documents deviate most from a rate of 1,
which meets the targets with the least change to the documents. The rates are then rounded to
integer copy counts.

Input requires ``doc_id``, ``text`` and ``source``. Null or blank text has size 0 and no copies.
A null source is treated as its own source and sorts last. Ids may be null. Duplicate rows count as
separate documents: they share one rate, and their copy counts differ by at most one. Ties between
documents of equal size are broken by hash, so results are deterministic regardless of partitioning.
Empty input produces empty output. Other columns are never read.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topcut.llm.corpus import (
    WORD_PATTERN,
    join_annotations,
    null_to_empty,
    read_table,
    row_key,
    unique_column_name,
)
from topcut.operators.fixed_point import ConvergenceError
from topcut.operators.joins import match
from topcut.operators.ordering import integer_block, with_row_number, with_running_total
from topcut.sources.scratch import materialize

WEIGHT_CYCLE = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2

TOLERANCE = 1e-6
MAX_STEPS = 100

# At this tilt the rate underflows to exactly 0.0, even for a one-word document.
MIN_TILT = -750.0

EQUAL_ROWS_AT_ONCE = 4_096


def cyclic_weights(
    sources: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Add a ``weight`` from ``cycle`` to each source, in code point order with null last."""
    ranked = with_row_number(sources, "rank", F.asc_nulls_last("source"))
    cycle_idx = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.withColumn("weight", F.lit(list(map(float, cycle)))[cycle_idx]).drop(
        "rank"
    )


def with_targets(weighted: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate ``budget`` times the total words by weight, redistributing any source's shortfall."""
    weighted = materialize(weighted)
    capacity = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * F.col("weight") > capacity
        remaining_words, uncapped_weight, n_capped = weighted.agg(
            F.sum(
                budget * F.col("source_size") - F.when(is_capped, capacity).otherwise(0)
            ),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return weighted.withColumn(
                "target", F.least(words_per_weight * F.col("weight"), capacity)
            )
        words_per_weight = remaining_words / uncapped_weight
        prev_n_capped = n_capped


def _sampling_rate(max_repeats: int) -> Column:
    exponent = F.col("tilt") * F.col("words")
    return F.when(exponent < math.log(max_repeats), F.exp(exponent)).otherwise(
        float(max_repeats)
    )


def solve_tilts(
    length_counts: DataFrame, targets: DataFrame, max_repeats: int
) -> DataFrame:
    """Solve for each source's ``tilt``, given its document ``count`` per length in ``words``.

    The dual's gradient is a source's expected word count minus its target, and its Hessian is
    diagonal. Falls back to bisection when a Newton step would leave the bracketing interval.
    """
    tilt = F.col("tilt")
    rate = _sampling_rate(max_repeats)
    gradient = F.col("gradient")
    max_tilt = math.log(max_repeats)
    initial_tilt = (
        F.when(F.col("target") >= max_repeats * F.col("source_size"), max_tilt)
        .when(F.col("target") <= 0, MIN_TILT)
        .otherwise(0.0)
    )
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": F.lit(MIN_TILT), "high": F.lit(max_tilt)}
    )
    expected = rate * F.col("count") * F.col("words")
    converged = F.abs(gradient) <= F.greatest(TOLERANCE * F.col("target"), F.lit(0.25))
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(
        F.least("high", max_tilt / F.col("shortest"))
    )
    newton = tilt - F.try_divide(gradient, "hessian")
    next_tilt = F.when((newton > low) & (newton < high), newton).otherwise(
        (low + high) / 2
    )

    for _ in range(MAX_STEPS):
        evaluated = materialize(
            match(length_counts, state, ["source"])
            .groupBy(*state.columns)
            .agg(
                (F.sum(expected) - F.col("target")).alias("gradient"),
                F.sum(F.when(rate < max_repeats, expected * F.col("words"))).alias(
                    "hessian"
                ),
                F.min("words").alias("shortest"),
            )
        )
        if evaluated.filter(~converged).isEmpty():
            return evaluated.select("source", "target", "tilt")
        updates = {
            "tilt": F.when(converged, tilt).otherwise(next_tilt),
            "low": low,
            "high": high,
        }
        state = evaluated.withColumns(updates).select(*state.columns)
    raise ConvergenceError(f"The tilts did not settle within {MAX_STEPS} steps")


def _clamp_count(max_count: Column, count: Column) -> Column:
    return F.least(F.greatest(count, F.lit(0)), max_count).cast("long")


def _round_group_copies(buckets: DataFrame, max_repeats: int) -> DataFrame:
    """Compute each bucket's base copies (``whole``) and documents rounded up (``raised``).

    Systematic rounding in descending length order misses a target by at most half the longest
    document. Three passes correct the residual using the shortest documents that can be rounded the
    other way: the first reaches or overshoots the target, and the next two get as close as possible.
    """
    words = F.col("words")
    count = F.col("count")
    rounded_up = F.col("raised")
    by_source = Window.partitionBy("source")
    rate = _sampling_rate(max_repeats)
    fractional = count * (rate - F.floor(rate))
    cumulative = F.sum(fractional).over(by_source.orderBy(F.desc("words"), "lot"))
    allocated = F.round(cumulative) - F.round(cumulative - fractional)
    buckets = buckets.withColumns(
        {"whole": F.floor(rate), "free": F.when(fractional > 0, count).otherwise(0)}
    )
    buckets = buckets.withColumn("raised", _clamp_count(F.col("free"), allocated))
    for round_fn in (F.ceil, F.round, F.round):
        total_words = F.sum(words * (count * F.col("whole") + rounded_up)).over(
            by_source
        )
        buckets = buckets.withColumn("missing", F.col("target") - total_words)
        below_target = F.col("missing") > 0
        capacity = F.when(below_target, F.col("free") - rounded_up).otherwise(
            rounded_up
        )
        residual = F.abs("missing") - F.sum(capacity * words).over(
            by_source.orderBy("words", "lot")
        )
        adjustment = _clamp_count(capacity, round_fn(residual / words + capacity))
        buckets = buckets.withColumn(
            "raised", rounded_up + F.when(below_target, 1).otherwise(-1) * adjustment
        )
    return buckets.select(
        "source", "words", "lot", "whole", "raised", rate.alias("rate")
    )


def _assign_copies(
    distinct_docs: DataFrame, targets: DataFrame, max_repeats: int
) -> DataFrame:
    """Add ``rate``, ``copies`` and ``extra`` to documents with at least one word."""
    count = F.sum("occurrences").alias("count")
    length_counts = materialize(distinct_docs.groupBy("source", "words").agg(count))
    tilts = solve_tilts(length_counts, targets, max_repeats)
    # Salt each source's equal-length documents into buckets (``lot``), so that both bucket size
    # and bucket count grow only with the square root of a heavily skewed group's size.
    salt = F.pmod(F.xxhash64("key"), F.ceil(F.sqrt("count") / 4))
    bucket_keys = ["source", "words", "lot"]
    salted = (
        match(distinct_docs, length_counts, ["source", "words"])
        .withColumn("lot", salt)
        .drop("count")
    )
    salted = materialize(salted)
    rounded = _round_group_copies(
        match(salted.groupBy(*bucket_keys).agg(count), tilts, ["source"]), max_repeats
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(F.hash("key"), "key")
    rows_before = F.sum("occurrences").over(bucket_window) - F.col("occurrences")
    return (
        match(salted, materialize(rounded), bucket_keys)
        .withColumn(
            "raised", _clamp_count(F.col("occurrences"), F.col("raised") - rows_before)
        )
        .withColumn("copies", F.expr("whole + raised DIV occurrences"))
        .select(
            *distinct_docs.columns,
            "rate",
            "copies",
            F.expr("raised % occurrences AS extra"),
        )
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame] = cyclic_weights,
    budget: float = BUDGET,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Compute each distinct document's ``size``, ``rate``, ``copies`` and source ``target``.

    ``weight_fn`` adds a non-negative ``weight`` to a DataFrame of ``source`` and ``source_size``.
    The mix contains ``budget`` times the word count of ``docs``. ``occurrences`` counts a document's
    identical rows. Each is sampled ``copies`` times, and ``extra`` of them get one additional copy.
    """
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    distinct_docs = materialize(
        docs.groupBy(
            row_key("text", "source").alias("key"), "source", word_count.alias("words")
        ).agg(F.count("*").alias("occurrences"))
    )
    source_size = F.sum(F.col("words") * F.col("occurrences")).alias("source_size")
    sources = materialize(distinct_docs.groupBy("source").agg(source_size))
    targets = with_targets(weight_fn(sources), budget, max_repeats)
    targets = targets.select("source", "source_size", "target")
    zero_columns = dict.fromkeys(("rate", "copies", "extra"), F.lit(0))
    blank_docs = distinct_docs.filter("words = 0").withColumns(zero_columns)
    planned = _assign_copies(
        distinct_docs.filter("words > 0"), targets, max_repeats
    ).unionByName(blank_docs)
    return match(planned, targets, ["source"]).withColumnRenamed("words", "size")


def _select_extra_rows(docs: DataFrame, extras: DataFrame) -> DataFrame:
    """Select ``extra`` of the duplicate rows for each ``key``, using a blockwise running count."""
    extra_col = unique_column_name(docs, "extra")
    row_id_col = unique_column_name(docs, "number")
    key = row_key("text", "source")
    duplicates = join_annotations(docs, key, extras, extra_col).filter(
        F.isnotnull(extra_col)
    )
    duplicates = materialize(
        duplicates.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    row_ids = duplicates.select(
        key.alias("key"), row_id_col, extra_col, F.lit(1).alias("one")
    )
    ranked = with_running_total(
        row_ids, ["key"], row_id_col, "one", integer_block(row_id_col)
    )
    selected_ids = ranked.filter(F.col("running_total") <= F.col(extra_col)).select(
        row_id_col
    )
    return duplicates.join(selected_ids, row_id_col, "left_semi").drop(
        extra_col, row_id_col
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate or drop each row of ``docs`` according to ``plan``, preserving all columns."""
    changed = plan.filter("copies != 1 OR extra > 0")
    changed = materialize(changed.select("key", F.col("copies").cast("int"), "extra"))
    copies_col = unique_column_name(docs, "copies")
    planned = join_annotations(
        docs, row_key("text", "source"), changed.drop("extra"), copies_col
    )
    repeated = F.explode(F.array_repeat(F.lit(0), F.coalesce(copies_col, F.lit(1))))
    mixed = planned.withColumn(copies_col, repeated).drop(copies_col)
    extras = changed.filter("extra > 0").drop("copies")
    return mixed if extras.isEmpty() else mixed.union(_select_extra_rows(docs, extras))


def _explode_occurrences(plan: DataFrame) -> DataFrame:
    """Explode the plan to one row per occurrence, spreading large duplicate groups across tasks."""
    starts = F.sequence(F.lit(1), "occurrences", F.lit(EQUAL_ROWS_AT_ONCE))
    chunk = F.sequence(
        "start", F.least(F.col("start") + EQUAL_ROWS_AT_ONCE - 1, "occurrences")
    )
    return (
        plan.withColumn("start", F.explode(starts))
        .repartition("key", "start")
        .withColumn("occurrence", F.explode(chunk))
        .withColumn("copies", F.expr("copies + int(occurrence <= extra)"))
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix sized at 150% of the corpus."""
    return (
        _explode_occurrences(plan_mix(read_table(spark, source_dir, "documents")))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "rate",
            "copies",
        )
    )
