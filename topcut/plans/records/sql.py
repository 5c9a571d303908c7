"""DuckDB reference queries for the deck record jobs."""

from topcut.plans.sql import COUNT_EXPRS, JOINED_CTE, TOTALS_CTE, rate

TOP_RATE_CONFIDENCE_SQL = f"""
WITH {TOTALS_CTE},
parts AS (
    SELECT *, appearances::DOUBLE AS n, top_count / n AS p, 1.96::DOUBLE AS z,
           (p + z * z / (2 * n)) / (1 + z * z / n) AS middle,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM totals WHERE appearances >= 2
),
intervals AS (
    SELECT deck_name, appearances, top_count,
           CASE WHEN top_count = 0 THEN 0 ELSE 100 * (middle - margin) END AS rate_low,
           CASE WHEN top_count = appearances THEN 100 ELSE 100 * (middle + margin) END AS rate_high
    FROM parts
)
SELECT *,
       CASE WHEN rate_low >= 50 THEN 'strong' WHEN rate_high < 50 THEN 'weak' ELSE 'unsure' END
           AS verdict,
       rank() OVER (ORDER BY rate_low DESC) AS deck_rank
FROM intervals
"""

DECK_PLAYER_DEPENDENCE_SQL = f"""
WITH {JOINED_CTE},
counted AS (
    SELECT *, count(player_id) OVER (PARTITION BY deck_name, player_id) AS own_rows FROM joined
),
marked AS (
    SELECT *,
           first_value(player_id) OVER (PARTITION BY deck_name ORDER BY own_rows DESC, player_id)
               AS main_player_id,
           coalesce(player_id = main_player_id, false) AS is_main
    FROM counted
),
decks AS (
    SELECT deck_name, main_player_id, {COUNT_EXPRS}, count(DISTINCT player_id) AS players,
           count(CASE WHEN is_main THEN 1 END) AS main_appearances,
           count(CASE WHEN position <= 4 AND NOT is_main THEN 1 END) AS rest_top
    FROM marked GROUP BY deck_name, main_player_id HAVING appearances >= 2
)
SELECT deck_name, appearances, players, main_player_id, main_appearances, {rate()} AS top_rate,
       {rate("rest_top", "appearances - main_appearances")} AS rest_top_rate
FROM decks
"""

DECK_POSITION_PROFILE_SQL = f"""
WITH {JOINED_CTE}
SELECT deck_name, count(*) AS appearances, count(*) - count(position) AS unplaced,
       count(CASE WHEN position <= 1 THEN 1 END) AS top_1,
       count(CASE WHEN position <= 2 THEN 1 END) AS top_2,
       count(CASE WHEN position <= 4 THEN 1 END) AS top_4,
       count(CASE WHEN position <= 8 THEN 1 END) AS top_8,
       count(CASE WHEN position <= 16 THEN 1 END) AS top_16,
       list(position ORDER BY position)[(count(position) + 3) // 4] AS q1_position,
       list(position ORDER BY position)[(count(position) + 1) // 2] AS median_position,
       list(position ORDER BY position)[(3 * count(position) + 3) // 4] AS q3_position
FROM joined GROUP BY deck_name HAVING appearances >= 2
"""

FIELD_SIZE_ADJUSTED_CONVERSION_SQL = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY tournament_id) AS field
    FROM tournaments_fact WHERE tournament_id IS NOT NULL
)
SELECT deck AS deck_name, {COUNT_EXPRS}, avg(field) AS mean_field,
       sum(least(1, 4 / field)) AS expected_top, top_count / expected_top AS lift
FROM sized JOIN decks_dim USING (deck_id) GROUP BY deck HAVING appearances >= 2
"""
