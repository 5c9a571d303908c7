"""DuckDB SQL equivalents of the report breakdowns."""

from topcut.plans.sql import (
    COUNT_EXPRS,
    JOINED_CTE,
    REPORT_CTE,
    category_sql,
    normalise_name_sql,
    date_trunc_sql,
    rate,
)

DECK_PERFORMANCE_CLEANED_SQL = f"""
WITH latest AS (
    SELECT * FROM tournaments_fact
    QUALIFY tournament_id IS NULL OR player_id IS NULL OR row_number() OVER (
        PARTITION BY tournament_id, player_id
        ORDER BY loaded_at DESC, position NULLS LAST, deck_id NULLS LAST) = 1
),
names AS (
    SELECT deck_id, min(nullif({normalise_name_sql("deck")}, '')) AS deck FROM decks_dim GROUP BY deck_id
),
stats AS (
    SELECT deck, {COUNT_EXPRS}, {rate()} AS top_rate
    FROM latest JOIN names USING (deck_id)
    WHERE deck IS NOT NULL GROUP BY deck HAVING appearances >= 2
)
SELECT *, {category_sql()} AS category FROM stats
"""

DECK_PERFORMANCE_BY_SEASON_SQL = f"""
WITH {JOINED_CTE},
stats AS (
    SELECT season_id, season, deck_name, {COUNT_EXPRS}, {rate()} AS top_rate
    FROM joined JOIN seasons ON date >= starts_on AND (date <= ends_on OR ends_on IS NULL)
    GROUP BY season_id, season, deck_name HAVING appearances >= 2
)
SELECT *, {category_sql("season_id")} AS category FROM stats
"""

DECK_PERFORMANCE_BY_CIRCUIT_SQL = f"""
WITH {JOINED_CTE},
stats AS (
    SELECT circuit, deck_name, {COUNT_EXPRS}, {rate()} AS top_rate
    FROM joined LEFT JOIN tournaments_dim USING (tournament_id)
    GROUP BY circuit, deck_name HAVING appearances >= 2
)
SELECT *, avg(appearances) OVER (PARTITION BY circuit) AS mean_appearances,
       {category_sql("circuit")} AS category
FROM stats
"""

DECK_PERFORMANCE_HISTORY_SQL = f"""
WITH {JOINED_CTE},
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(loaded_at)), max(loaded_at), INTERVAL 1 MONTH))::DATE AS month
    FROM tournaments_fact
),
stats AS (
    SELECT month, deck_name, {COUNT_EXPRS}, {rate()} AS top_rate
    FROM joined JOIN months ON {date_trunc_sql("month", "loaded_at")} <= month
    GROUP BY month, deck_name HAVING appearances >= 2
)
SELECT *, {category_sql("month")} AS category FROM stats
"""

CATEGORY_TRANSITIONS_SQL = f"""
WITH {JOINED_CTE},
stats AS (
    SELECT {date_trunc_sql("quarter")} AS quarter, deck_name, {COUNT_EXPRS}, {rate()} AS top_rate
    FROM joined WHERE date IS NOT NULL GROUP BY quarter, deck_name HAVING appearances >= 2
),
labelled AS (
    SELECT *, {category_sql("quarter")} AS category, (quarter + INTERVAL 3 MONTH)::DATE AS following
    FROM stats
),
moves AS (
    SELECT coalesce(later.quarter, earlier.following) AS quarter,
           coalesce(earlier.category, 'ABSENT') AS from_category,
           coalesce(later.category, 'ABSENT') AS to_category
    FROM labelled earlier FULL JOIN labelled later
      ON later.quarter = earlier.following
     AND later.deck_name IS NOT DISTINCT FROM earlier.deck_name
)
SELECT *, count(*) AS decks FROM moves
WHERE quarter > (SELECT min(quarter) FROM stats) AND quarter <= (SELECT max(quarter) FROM stats)
GROUP BY ALL
"""

THRESHOLD_SENSITIVITY_SQL = f"""
WITH {REPORT_CTE},
settings AS (
    SELECT *, unnest([40, 50, 60]) AS rate_threshold
    FROM (SELECT *, unnest([2, 5, 20]) AS min_appearances
          FROM (SELECT unnest([1, 2, 4, 8]) AS top_n))
),
stats AS (
    SELECT top_n, deck_name, count(*) AS appearances,
           count(CASE WHEN position <= top_n THEN 1 END) AS top_count, {rate()} AS top_rate
    FROM (SELECT *, unnest([1, 2, 4, 8]) AS top_n FROM joined) GROUP BY top_n, deck_name
),
trials AS (
    SELECT *, {category_sql("top_n, min_appearances, rate_threshold", "rate_threshold")} AS varied
    FROM stats JOIN settings USING (top_n) WHERE appearances >= min_appearances
),
compared AS (
    SELECT trials.*, report.category AS usual
    FROM trials JOIN report ON trials.deck_name IS NOT DISTINCT FROM report.deck_name
)
SELECT top_n, min_appearances, rate_threshold, count(varied) AS decks,
       avg(appearances) AS mean_appearances,
       count(CASE WHEN varied = 'TOPPERS' THEN 1 END) AS toppers,
       count(CASE WHEN varied = 'HIDDEN GEMS' THEN 1 END) AS hidden_gems,
       count(CASE WHEN varied = 'QUERIDINHOS DOS FÃS' THEN 1 END) AS fan_favourites,
       count(CASE WHEN varied = 'CRINGES' THEN 1 END) AS cringes,
       count(CASE WHEN varied <> usual THEN 1 END) AS changed
FROM settings LEFT JOIN compared USING (top_n, min_appearances, rate_threshold)
GROUP BY top_n, min_appearances, rate_threshold
"""

PLAYER_PERFORMANCE_SQL = f"""
WITH stats AS (
    SELECT player_id, {COUNT_EXPRS}, {rate()} AS top_rate, count(DISTINCT deck_id) AS decks,
           min(date) AS first_seen, max(date) AS last_seen
    FROM tournaments_fact WHERE player_id IS NOT NULL GROUP BY player_id HAVING appearances >= 2
)
SELECT *, {category_sql()} AS category FROM stats
"""

CONVERSION_CUBE_SQL = f"""
WITH {JOINED_CTE},
located AS (
    SELECT deck_name, position, circuit, tier, year(date)::INT AS year
    FROM joined LEFT JOIN tournaments_dim USING (tournament_id)
)
SELECT deck_name, circuit, tier, year, grouping(circuit) = 1 AS all_circuits,
       grouping(tier) = 1 AS all_tiers, grouping(year) = 1 AS all_years,
       {COUNT_EXPRS}, {rate()} AS top_rate
FROM located GROUP BY deck_name, CUBE (circuit, tier, year) HAVING appearances >= 2
"""
