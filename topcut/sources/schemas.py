"""Source table names and schemas."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RESULTS = "tournaments_fact"
DECKS = "decks_dim"
TOURNAMENTS = "tournaments_dim"
SHEET_ROWS = "sheet_rows"
CORRECTIONS = "result_corrections"
ALIASES = "deck_aliases"
SEASONS = "seasons"


def _build_schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


SCHEMAS = {
    RESULTS: _build_schema(
        tournament_id=LongType,
        player_id=LongType,
        deck_id=LongType,
        position=IntegerType,
        date=DateType,
        loaded_at=TimestampNTZType,
    ),
    DECKS: _build_schema(deck_id=LongType, deck=StringType),
    TOURNAMENTS: _build_schema(
        tournament_id=LongType,
        title=StringType,
        circuit=StringType,
        tier=StringType,
        entrants=IntegerType,
    ),
    SHEET_ROWS: _build_schema(
        sheet_id=LongType,
        line_no=IntegerType,
        tournament_id=LongType,
        player_id=LongType,
        deck_text=StringType,
        position_text=StringType,
        date_text=StringType,
        note=StringType,
        submitted_at=TimestampNTZType,
    ),
    CORRECTIONS: _build_schema(
        correction_id=LongType,
        tournament_id=LongType,
        player_id=LongType,
        kind=StringType,
        deck_id=LongType,
        position=IntegerType,
        date=DateType,
        issued_at=TimestampNTZType,
    ),
    ALIASES: _build_schema(deck_id=LongType, same_as_id=LongType),
    SEASONS: _build_schema(
        season_id=LongType, season=StringType, starts_on=DateType, ends_on=DateType
    ),
}
