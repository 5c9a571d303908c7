"""SQL fragments shared by the DuckDB reference queries.

The queries compute each result directly from row-level data, without optimising for scale,
to provide an independent check on the Spark jobs.
"""

JOINED_CTE = """
joined AS (
    SELECT tournaments_fact.*, decks_dim.deck AS deck_name
    FROM tournaments_fact JOIN decks_dim USING (deck_id)
)"""

COUNT_EXPRS = (
    "count(*) AS appearances, count(CASE WHEN position <= 4 THEN 1 END) AS top_count"
)


def rate(numerator: str = "top_count", denominator: str = "appearances") -> str:
    """Return SQL for a percentage rounded half up to two decimals in exact integer arithmetic."""
    return f"((20000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0))::DOUBLE / 100"


def category_sql(partition_by: str = "", rate_threshold: str = "50") -> str:
    """Return SQL for a row's quadrant within its ``partition_by`` group (default: all rows)."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"""['TOPPERS', 'HIDDEN GEMS', 'QUERIDINHOS DOS FÃS', 'CRINGES'][
        1 + 2 * (top_rate < {rate_threshold})::INT
        + (appearances < avg(appearances) OVER ({partition_clause}))::INT]"""


def date_trunc_sql(unit: str, column: str = "date") -> str:
    """Return SQL that truncates a date column to the start of its week, month or quarter."""
    return f"date_trunc('{unit}', {column})::DATE"


def normalise_name_sql(name: str) -> str:
    """Return SQL that lowercases and trims a name and collapses whitespace to single spaces."""
    return rf"trim(regexp_replace(lower({name}), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ')"


TOTALS_CTE = f"""{JOINED_CTE},
totals AS (
    SELECT deck_name, lower(deck_name) AS deck, {COUNT_EXPRS}, {rate()} AS top_rate,
           min(date) AS first_seen, max(date) AS last_seen
    FROM joined GROUP BY deck_name
)"""

REPORT_CTE = f"""{TOTALS_CTE},
report AS (
    SELECT *, {category_sql()} AS category, avg(appearances) OVER () AS mean_appearances
    FROM totals WHERE appearances >= 2
)"""
