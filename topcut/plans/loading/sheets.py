"""Parse raw result sheets into typed columns and validate each line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions import first_matching_label
from topcut.functions.cells import cell_date, cell_position, cell_text
from topcut.operators.joins import match
from topcut.sources.outputs import OutputFolder
from topcut.sources.schemas import SHEET_ROWS
from topcut.sources.scratch import make_scratch_path
from topcut.sources.tables import Source

ACCEPTED = "accepted"
LINE_COLUMNS = (
    "sheet_id",
    "line_no",
    "tournament_id",
    "player_id",
    "deck",
    "position",
    "date",
    "status",
)


def get_latest_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return the lines of each tournament's latest sheet, breaking ties by highest sheet id."""
    latest_keys = (
        sheet_rows.groupBy("tournament_id")
        .agg(F.max(F.struct("submitted_at", "sheet_id")).alias("sheet"))
        .select("tournament_id", "sheet.*")
    )
    return match(sheet_rows, latest_keys, latest_keys.columns, "left_semi")


def parse_lines(sheet_rows: DataFrame) -> DataFrame:
    """Add parsed cell values and a ``status`` with each line's first validation error, if any."""
    parsed = sheet_rows.withColumns(
        {
            "deck": cell_text("deck_text"),
            "position": cell_position("position_text"),
            "date": cell_date("date_text"),
        }
    )
    status = first_matching_label(
        no_deck=F.isnull("deck"),
        bad_position=F.isnull("position") & cell_text("position_text").isNotNull(),
        bad_date=F.isnull("date") & cell_text("date_text").isNotNull(),
        otherwise=ACCEPTED,
    )
    return parsed.withColumn("status", status)


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines, deduplicated and without their raw cells."""
    return (
        lines.filter(F.col("status") == ACCEPTED)
        .select(*LINE_COLUMNS, "submitted_at")
        .distinct()
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw cells, so the organiser can correct them."""
    return lines.filter(F.col("status") != ACCEPTED).distinct()


def validate_sheets(
    spark: SparkSession, source_dir: str, output_dir: str
) -> OutputFolder:
    """Validate all sheet lines and write them to ``accepted_lines`` or ``rejected_lines``."""
    source = Source(spark, source_dir)
    source.require(SHEET_ROWS)
    lines = parse_lines(source.sheet_rows)
    output = OutputFolder(spark, output_dir)
    with output.commit() as commit:
        commit.replace("accepted_lines", get_accepted_lines(lines))
        commit.replace("rejected_lines", rejected_lines(lines))
    return output


def sheet_rows_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every sheet line with its parsed values and validation status."""
    output = validate_sheets(spark, source_dir, make_scratch_path(spark, "validation"))
    accepted = output.read("accepted_lines").select(*LINE_COLUMNS)
    return accepted.unionByName(output.read("rejected_lines").select(*LINE_COLUMNS))
