"""DuckDB reference queries for the trend jobs."""

from topcut.plans.sql import COUNT_EXPRS, JOINED_CTE, date_trunc_sql, rate

_MONTHLY_CTE = f"""{JOINED_CTE},
monthly AS (
    SELECT {date_trunc_sql("month")} AS month, deck_name, {COUNT_EXPRS}, {rate()} AS top_rate
    FROM joined WHERE date IS NOT NULL GROUP BY month, deck_name
)"""

WEEKLY_DECK_SHARE_SQL = f"""
WITH {JOINED_CTE},
weekly AS (
    SELECT {date_trunc_sql("week")} AS week, deck_name, {COUNT_EXPRS}
    FROM joined WHERE date IS NOT NULL GROUP BY week, deck_name
),
shares AS (
    SELECT *, 100 * appearances / sum(appearances) OVER (PARTITION BY week) AS share FROM weekly
)
SELECT later.*,
       CASE WHEN later.week - 7 IN (SELECT week FROM weekly) THEN coalesce(earlier.share, 0) END
           AS previous_share
FROM shares later LEFT JOIN shares earlier
  ON earlier.week = later.week - 7 AND earlier.deck_name IS NOT DISTINCT FROM later.deck_name
"""

ROLLING_TOP_RATE_SQL = f"""
WITH {JOINED_CTE},
days AS (SELECT DISTINCT deck_name, date FROM joined)
SELECT days.deck_name, days.date,
       count(CASE WHEN joined.date = days.date THEN 1 END) AS day_appearances,
       {COUNT_EXPRS}, {rate()} AS top_rate
FROM days JOIN joined
  ON joined.deck_name IS NOT DISTINCT FROM days.deck_name
 AND joined.date BETWEEN days.date - 27 AND days.date
GROUP BY days.deck_name, days.date
"""

DECK_RISERS_FALLERS_SQL = f"""
WITH {JOINED_CTE},
counts AS (
    SELECT deck_name, count(CASE WHEN age < 90 THEN 1 END) AS recent_rows,
           count(CASE WHEN age BETWEEN 90 AND 179 THEN 1 END) AS earlier_rows
    FROM (SELECT deck_name, max(date) OVER () - date AS age FROM joined) GROUP BY deck_name
),
compared AS (
    SELECT *, sum(recent_rows) OVER () AS all_recent, sum(earlier_rows) OVER () AS all_earlier
    FROM counts
)
SELECT deck_name, recent_rows, earlier_rows,
       100 * recent_rows / nullif(all_recent, 0) AS recent_share,
       100 * earlier_rows / nullif(all_earlier, 0) AS earlier_share,
       CASE WHEN earlier_rows = 0 THEN 'new'
            WHEN recent_rows = 0 THEN 'gone'
            WHEN recent_rows * all_earlier > earlier_rows * all_recent THEN 'rising'
            WHEN recent_rows * all_earlier < earlier_rows * all_recent THEN 'falling'
            ELSE 'steady'
       END AS trend
FROM compared WHERE recent_rows + earlier_rows >= 2
"""

MONTHLY_TOP_DECKS_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT month, deck_name,
       rank() OVER (PARTITION BY month ORDER BY appearances DESC, top_rate DESC)::INT AS deck_rank,
       appearances, top_count, top_rate
FROM monthly WHERE appearances >= 2 QUALIFY deck_rank <= 10
"""

FIELD_DIVERSITY_SQL = f"""
WITH {_MONTHLY_CTE},
ranked AS (
    SELECT *, sum(appearances) OVER (PARTITION BY month) AS field, appearances / field AS p,
           row_number() OVER leaders AS place, sum(appearances) OVER leaders AS held
    FROM monthly WINDOW leaders AS (PARTITION BY month ORDER BY appearances DESC, deck_name)
)
SELECT month, sum(appearances)::BIGINT AS appearances, count(*) AS decks,
       100 * max(p) AS leader_share, sum(p * p) AS concentration,
       exp(-sum(p * ln(p))) AS effective_decks,
       min(CASE WHEN 2 * held >= field THEN place END) AS decks_for_half
FROM ranked GROUP BY month
"""

DECK_COHORT_RETENTION_SQL = f"""
WITH {JOINED_CTE},
members AS (
    SELECT *, min({date_trunc_sql("month")}) OVER (PARTITION BY deck_name) AS cohort
    FROM joined WHERE date IS NOT NULL
),
cohorts AS (SELECT cohort, count(DISTINCT [deck_name]) AS cohort_decks FROM members GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, date)::INT AS age_months, cohort_decks,
       count(DISTINCT [deck_name]) AS active_decks, {COUNT_EXPRS}, {rate()} AS top_rate
FROM members JOIN cohorts USING (cohort) GROUP BY cohort, age_months, cohort_decks
"""
