"""Giving ids to the deck names that the dimension does not list yet."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.cells import cell_text
from topcut.operators.totals import drop_null_rows
from topcut.sources.outputs import Commit, OutputFolder
from topcut.sources.schemas import DECKS
from topcut.sources.scratch import materialize, make_scratch_path
from topcut.sources.tables import Source

NEW_DECKS = "new_decks"

# New ids stay below this, so that tools which hold numbers as doubles keep them exact.
ID_LIMIT = 2**53


def new_decks(
    names: DataFrame, decks: DataFrame, results: DataFrame, id_limit: int = ID_LIMIT
) -> DataFrame:
    """One (``deck_id``, ``deck``) for each name in ``names.deck`` that has no id yet.

    An id is a hash of the name, so it needs no shared counter and a rerun picks the same one.
    A name whose hash is taken draws again. Ids that only results use count as taken: giving
    one away would hand those results to the new deck.
    """
    listed = drop_null_rows(decks, "deck_id").select("deck").distinct()
    wanted = drop_null_rows(names, "deck").select("deck").distinct()
    waiting = materialize(wanted.join(listed, "deck", "left_anti"))
    taken = decks.select("deck_id").union(results.select("deck_id")).distinct()

    grants = []
    for draw in count():
        granted = materialize(
            waiting.withColumn(
                "deck_id", F.pmod(F.xxhash64("deck", F.lit(draw)), F.lit(id_limit))
            )
            .join(taken, "deck_id", "left_anti")
            .groupBy("deck_id")
            .agg(F.min("deck").alias("deck"))
        )
        grants.append(granted)
        waiting = waiting.join(granted, "deck", "left_anti")
        if waiting.isEmpty():
            break
        taken = taken.union(granted.select("deck_id"))
    return reduce(DataFrame.union, grants)


def extend_decks(
    commit: Commit, names: DataFrame, decks: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Write the dimension with the new ``names`` added, and those alone; return it."""
    added = commit.replace(NEW_DECKS, new_decks(names, decks, used_ids))
    return commit.replace(DECKS, decks.unionByName(added, allowMissingColumns=True))


def upsert_decks(
    spark: SparkSession, source_dir: str, output_dir: str, feed_dir: str | None = None
) -> OutputFolder:
    """Publish a copy of ``decks_dim`` that lists every name on the result sheets.

    The sheets come from ``feed_dir``, or else from the source folder.
    """
    sheet_rows = Source(spark, feed_dir or source_dir).sheet_rows
    names = sheet_rows.select(cell_text("deck_text").alias("deck"))
    source = Source(spark, source_dir)
    output = OutputFolder(spark, output_dir)
    with output.commit() as commit:
        commit.build_on(source_dir)
        extend_decks(commit, names, source.decks, source.results)
    return output


def decks_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deck dimension after the names on the result sheets are added, new rows flagged."""
    output = upsert_decks(spark, source_dir, make_scratch_path(spark, "decks"))
    added = output.read(NEW_DECKS).select("deck_id", F.lit(True).alias("is_new"))
    flagged = output.read(DECKS).join(added, "deck_id", "left")
    return flagged.select("deck_id", "deck", F.isnotnull("is_new").alias("is_new"))
