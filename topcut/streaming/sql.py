"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from topcut.plans.loading.sql import EFFECTIVE_CORRECTIONS_CTE
from topcut.plans.sql import COUNT_EXPRS, JOINED_CTE, REPORT_CTE, date_trunc_sql, rate

STREAM_DECK_PERFORMANCE_SQL = (
    f"WITH {REPORT_CTE} SELECT * EXCLUDE (mean_appearances) FROM report"
)

STREAM_WEEKLY_CONVERSION_SQL = f"""
WITH {JOINED_CTE}
SELECT {date_trunc_sql("week")} AS week, deck_name, {COUNT_EXPRS}, {rate()} AS top_rate
FROM joined WHERE loaded_at::DATE - date BETWEEN 0 AND 14 GROUP BY week, deck_name
"""

STREAM_RESULTS_DEDUP_SQL = """
SELECT tournament_id, player_id, deck_id, position, date, min(loaded_at) AS first_loaded_at
FROM tournaments_fact GROUP BY ALL
"""

STREAM_CORRECTIONS_UPSERT_SQL = f"""
WITH {EFFECTIVE_CORRECTIONS_CTE}
SELECT tournament_id, player_id, correction_id, kind = 'delete' AS deleted,
       CASE WHEN kind = 'upsert' THEN deck_id END AS deck_id,
       CASE WHEN kind = 'upsert' THEN position END AS position,
       CASE WHEN kind = 'upsert' THEN date END AS date,
       issued_at
FROM in_force
"""

STREAM_DECK_QUALIFIED_SQL = f"""
WITH {JOINED_CTE}
SELECT deck_name, lower(deck_name) AS deck, min(loaded_at) AS first_loaded_at,
       list(loaded_at ORDER BY loaded_at)[2] AS qualified_at
FROM joined GROUP BY deck_name HAVING count(*) >= 2
"""

STREAM_DECK_RUNS_SQL = f"""
WITH {JOINED_CTE},
breaks AS (
    SELECT *, date - lag(date) OVER (PARTITION BY deck_name ORDER BY date) > 28 AS comeback
    FROM joined WHERE date IS NOT NULL
),
runs AS (
    SELECT *,
           count(CASE WHEN comeback THEN 1 END) OVER (PARTITION BY deck_name ORDER BY date) AS run
    FROM breaks
)
SELECT deck_name, min(date) AS run_start, max(date) AS run_end, {COUNT_EXPRS}
FROM runs GROUP BY deck_name, run
"""
