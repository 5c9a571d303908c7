"""DuckDB SQL equivalents of the dashboard tables."""

from topcut.plans.sql import JOINED_CTE, REPORT_CTE, TOTALS_CTE, date_trunc_sql

_POINTS = f"""{REPORT_CTE},
styles (series_order, category, color) AS (
    VALUES (1::BIGINT, 'TOPPERS', 'rgb(255, 0, 0)'),
           (2, 'HIDDEN GEMS', 'rgb(0, 255, 0)'),
           (3, 'QUERIDINHOS DOS FÃS', 'rgb(0, 0, 255)'),
           (4, 'CRINGES', 'rgb(128, 128, 128)')
),
points AS (
    SELECT series_order, category, color, deck, appearances AS x, top_rate AS y,
           3 * appearances AS marker_size,
           concat('<b>', deck, '</b><br>Total de Aparições: ', appearances,
                  '<br>Taxa de Top 4: ', top_rate::DECIMAL(5, 2),
                  '%<br>Quantidade de Top 4: ', top_count, '<br>') AS tooltip
    FROM report JOIN styles USING (category)
)"""

DECK_STATS_SQL = (
    f"WITH {TOTALS_CTE} SELECT * EXCLUDE (deck_name) FROM totals WHERE appearances >= 2"
)

REPORT_PROJECTION_SQL = (
    f"WITH {REPORT_CTE} SELECT * EXCLUDE (deck_name, mean_appearances) FROM report"
)

DECK_PERFORMANCE_SQL = (
    f"{REPORT_PROJECTION_SQL} ORDER BY appearances DESC, top_rate DESC"
)

CATEGORY_FILTER_SQL = f"{REPORT_PROJECTION_SQL} WHERE category = 'HIDDEN GEMS'"

SCATTER_POINTS_SQL = f"WITH {_POINTS} SELECT * FROM points"

SCATTER_DENSITY_SQL = f"""
WITH {_POINTS}
SELECT category, (2 ** floor(log2(x)))::BIGINT AS x_from, (5 * floor(y / 5))::BIGINT AS y_from,
       color, count(*) AS decks, sum(x)::BIGINT AS appearances,
       first(deck ORDER BY x DESC, y DESC, deck NULLS LAST) AS leading_deck
FROM points GROUP BY ALL
"""

QUADRANT_LINES_SQL = f"""
WITH {REPORT_CTE}
SELECT DISTINCT mean_appearances, 50::DOUBLE AS rate_threshold FROM report
"""

DASHBOARD_REFRESH_SQL = f"""
WITH {_POINTS}
SELECT series_order, category, color, count(x) AS points,
       coalesce(sum(x), 0)::BIGINT AS appearances,
       (SELECT avg(x) FROM points) AS mean_appearances, 50::DOUBLE AS rate_threshold
FROM styles LEFT JOIN points USING (series_order, category, color)
WHERE EXISTS (SELECT 1 FROM points)
GROUP BY series_order, category, color
"""

DECK_FINISHES_TABLE_SQL = f"""
WITH {JOINED_CTE}
SELECT tournament_id, player_id, deck_id, deck_name, lower(deck_name) AS deck, position, date,
       position <= 4 AS top_cut, {date_trunc_sql("month")} AS month
FROM joined
"""

SCAN_RESULTS_SQL = "SELECT deck_id, position, date FROM tournaments_fact"

SCAN_DECKS_SQL = "SELECT deck_id, deck FROM decks_dim"

TOP_CUT_FLAG_SQL = (
    "SELECT deck_id, position, date, position <= 4 AS top_cut FROM tournaments_fact"
)

LOWER_DECK_NAME_SQL = "SELECT deck_id, lower(deck) AS deck FROM decks_dim"

JOIN_RESULTS_DECKS_SQL = f"""
WITH {JOINED_CTE}
SELECT deck_id, position, date, deck_name AS deck FROM joined
"""

APPEARANCE_COUNT_SQL = f"WITH {TOTALS_CTE} SELECT deck_name, appearances FROM totals"

TOP_CUT_COUNT_SQL = f"WITH {TOTALS_CTE} SELECT deck_name, top_count FROM totals"

FIRST_LAST_SEEN_SQL = (
    f"WITH {TOTALS_CTE} SELECT deck_name, first_seen, last_seen FROM totals"
)

PERCENT_RATIO_SQL = f"""
WITH {TOTALS_CTE}
SELECT deck_name, appearances, top_count, 100 * top_count / appearances AS exact_rate FROM totals
"""

ROUND_RATE_SQL = f"""
WITH {TOTALS_CTE}
SELECT deck_name, 100 * top_count / appearances AS exact_rate, top_rate FROM totals
"""

TOP_CUT_RATE_SQL = f"WITH {TOTALS_CTE} SELECT deck_name, top_rate FROM totals"

MIN_SUPPORT_SQL = f"WITH {REPORT_CTE} SELECT deck_name, appearances FROM report"

MEAN_APPEARANCES_SQL = (
    f"WITH {REPORT_CTE} SELECT avg(appearances) AS mean_appearances FROM report"
)

ATTACH_MEAN_SQL = (
    f"WITH {REPORT_CTE} SELECT deck_name, appearances, mean_appearances FROM report"
)

QUADRANT_CATEGORY_SQL = f"""
WITH {REPORT_CTE}
SELECT deck, appearances, top_rate, mean_appearances, category FROM report
"""

LOWERCASE_COLUMNS_SQL = REPORT_PROJECTION_SQL

SORT_REPORT_SQL = f"""
WITH {REPORT_CTE}
SELECT deck, appearances, top_rate FROM report ORDER BY appearances DESC, top_rate DESC, deck
"""

MARKER_SIZE_SQL = (
    f"WITH {_POINTS} SELECT deck, x AS appearances, marker_size FROM points"
)

TOOLTIP_TEXT_SQL = f"WITH {_POINTS} SELECT deck, tooltip FROM points"

CATEGORY_STYLE_SQL = (
    f"WITH {_POINTS} SELECT deck, category, color, series_order FROM points"
)
