"""Update the deck statistics incrementally, without reprocessing history.

The output tracks which source files have been ingested, so each row counts once regardless of its
``loaded_at``. Files removed from the source are treated as archived, and their results remain
counted. New files for the same year are treated as a rewrite and replace the removed files.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topcut.operators.totals import (
    merge_totals,
    aggregate_by_deck_name,
    aggregate_results,
    drop_null_rows,
)
from topcut.plans.dashboard.report import stats_from_totals
from topcut.sources.files import list_input_files
from topcut.sources.outputs import Commit, OutputFolder
from topcut.sources.scratch import materialize, make_scratch_path
from topcut.sources.tables import Source

DECK_TOTALS_TABLE = "deck_tallies"
FILE_TOTALS_TABLE = "file_tallies"
INGESTED_FILES_TABLE = "taken_files"


def _aggregate_by_deck_id(results: DataFrame) -> DataFrame:
    return aggregate_results(drop_null_rows(results, "deck_id"), "deck_id")


def _source_file_id(table: DataFrame) -> Column:
    """Return a source file id that is stable across moves. Filtering on it prunes whole files."""
    metadata = table.metadataColumn("_metadata")
    mtime_ms = F.unix_millis(metadata["file_modification_time"])
    return F.concat_ws("/", metadata["file_name"], metadata["file_size"], mtime_ms)


def _upsert_load_totals(output: OutputFolder, commit: Commit, load: DataFrame) -> None:
    """Append a load's totals by ``year`` and ``file``, and merge them into the deck totals."""
    incoming = commit.append(FILE_TOTALS_TABLE, load).drop("year", "file")
    existing = output.read_or_empty(DECK_TOTALS_TABLE, like=incoming).join(
        incoming, "deck_id", "left_semi"
    )
    commit.upsert(
        DECK_TOTALS_TABLE,
        merge_totals(existing.unionByName(incoming), "deck_id"),
        ["deck_id"],
    )


def ingest_load(output: OutputFolder, load: DataFrame, load_id: str) -> bool:
    """Add a load of results to the saved totals, unless ``load_id`` was already ingested.

    Only the decks in the load are rewritten. The load id is committed atomically with them, so a
    load counts exactly once despite retries or job failures. Returns whether the load was new.
    """
    if load_id in output.marks():
        return False
    lineage_cols = {"year": F.lit(None).cast("int"), "file": F.lit(load_id)}
    with output.commit() as commit:
        commit.mark(load_id)
        _upsert_load_totals(
            output, commit, _aggregate_by_deck_id(load).withColumns(lineage_cols)
        )
    return True


def _take_year(
    output: OutputFolder, load: DataFrame, files: DataFrame, gone: DataFrame
) -> None:
    """Commit one year's totals for new ``files``, replacing its removed files (``gone``)."""
    removed_count, new_count = (
        df.agg(F.sum("rows")).first()[0] for df in (gone, files)
    )
    if removed_count and new_count < removed_count:
        raise ValueError(
            f"{removed_count} results of {files.first().year} have left the source and only {new_count} "
            f"have come, which is no rewrite. Restore them, or start afresh outside {output.path}"
        )
    with output.commit() as commit:
        if removed_count:
            retained = {
                name: output.read(name).join(gone, ["year", "file"], "left_anti")
                for name in (INGESTED_FILES_TABLE, FILE_TOTALS_TABLE)
            }
            commit.replace(
                INGESTED_FILES_TABLE, files.unionByName(retained[INGESTED_FILES_TABLE])
            )
            file_totals = commit.replace(
                FILE_TOTALS_TABLE, load.unionByName(retained[FILE_TOTALS_TABLE])
            )
            commit.replace(DECK_TOTALS_TABLE, merge_totals(file_totals, "deck_id"))
        else:
            commit.append(INGESTED_FILES_TABLE, files)
            _upsert_load_totals(output, commit, load)


def catch_up(spark: SparkSession, source_dir: str, output_dir: str) -> OutputFolder:
    """Ingest new source files into ``deck_tallies``, with one commit per ``loaded_at`` year.

    New files are scanned once for all their years, and fully ingested files are not opened.
    """
    output = OutputFolder(spark, output_dir)
    results = Source(spark, source_dir).results
    if not results.inputFiles():
        return output
    input_files = list_input_files(results)
    current_files = input_files.select(_source_file_id(input_files).alias("file"))
    schema_template = current_files.selectExpr(
        "0 AS year", "file", "0L AS rows", "true AS finished"
    )
    ingested = output.read_or_empty(INGESTED_FILES_TABLE, like=schema_template)
    pending = current_files.join(ingested.filter("finished"), "file", "left_anti")

    file_col = _source_file_id(results).alias("file")
    year_col = F.year("loaded_at").alias("year")
    new_rows = results.filter(
        _source_file_id(results).isin([row.file for row in pending.collect()])
    )
    totals = aggregate_results(new_rows, year_col, file_col, "deck_id").join(
        ingested, ["year", "file"], "left_anti"
    )
    totals = materialize(totals, partition_by=["year"])
    new_files = materialize(
        totals.groupBy("year", "file")
        .agg(F.sum("appearances").alias("rows"))
        .withColumn(
            "finished", F.col("year") == F.max("year").over(Window.partitionBy("file"))
        )
    )
    dfs = (
        drop_null_rows(totals, "deck_id"),
        new_files,
        ingested.join(current_files, "file", "left_anti"),
    )
    for (year,) in sorted(new_files.select("year").distinct().collect()):
        _take_year(output, *(df.filter(F.col("year") == year) for df in dfs))
    return output


def read_saved_stats(output: OutputFolder, source: Source) -> DataFrame:
    """Return deck stats as of the last load. Totals are keyed by id, so renames need no replay."""
    totals = output.read_or_empty(
        DECK_TOTALS_TABLE, like=_aggregate_by_deck_id(source.results)
    )
    return stats_from_totals(aggregate_by_deck_name(totals, source.decks))


def deck_stats_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the deck statistics incrementally, from one load of results per year."""
    output = catch_up(spark, source_dir, make_scratch_path(spark, "tallies"))
    return read_saved_stats(output, Source(spark, source_dir))
