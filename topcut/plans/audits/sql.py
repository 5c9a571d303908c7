"""DuckDB reference queries for the audits."""

from topcut.plans.sql import JOINED_CTE, normalise_name_sql, date_trunc_sql

_CHECKS = {
    "tournaments_fact": {
        "null_deck_id": "count(*) - count(deck_id)",
        "unmatched_deck_id": """count(CASE WHEN deck_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM decks_dim d WHERE d.deck_id = t.deck_id) THEN 1 END)""",
        "null_position": "count(*) - count(position)",
        "position_below_1": "count(CASE WHEN position < 1 THEN 1 END)",
        "null_date": "count(*) - count(date)",
        "date_after_load": "count(CASE WHEN date > loaded_at::DATE THEN 1 END)",
        "repeated_row": "count(*) - count(DISTINCT t)",
    },
    "decks_dim": {
        "null_deck_id": "count(*) - count(deck_id)",
        "null_deck": "count(*) - count(deck)",
        "blank_deck": "count(CASE WHEN replace(deck, ' ', '') = '' THEN 1 END)",
        "repeated_deck_id": "count(deck_id) - count(DISTINCT deck_id)",
        "unused_deck_id": """count(CASE WHEN deck_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM tournaments_fact f WHERE f.deck_id = t.deck_id) THEN 1 END)""",
    },
}

SOURCE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, '{check_name}' AS check_name, {failed_count_sql} AS failed_rows,
               count(*) AS total_rows
        FROM {table_name} t"""
    for table_name, checks in _CHECKS.items()
    for check_name, failed_count_sql in checks.items()
)

REPORT_RECONCILIATION_SQL = f"""
WITH {JOINED_CTE},
source AS (
    SELECT {date_trunc_sql("month")} AS month, count(*) AS source_rows,
           count(*) - count(deck_id) AS null_id_rows,
           count(deck_id) - count(matches) AS unmatched_rows,
           coalesce(sum(matches - 1), 0)::BIGINT AS extra_rows
    FROM tournaments_fact
    LEFT JOIN (SELECT deck_id, count(*) AS matches FROM decks_dim GROUP BY deck_id) USING (deck_id)
    GROUP BY month
),
sized AS (
    SELECT {date_trunc_sql("month")} AS played, count(*) OVER (PARTITION BY deck_name) AS deck_rows
    FROM joined
)
SELECT source.*, count(CASE WHEN deck_rows = 1 THEN 1 END) AS rare_rows,
       count(CASE WHEN deck_rows > 1 THEN 1 END) AS reported_rows
FROM source LEFT JOIN sized ON month IS NOT DISTINCT FROM played
GROUP BY ALL
"""

DECK_KEY_AUDIT_SQL = """
WITH mentions AS (
    SELECT deck_id, [deck] AS listing FROM decks_dim
    UNION ALL
    SELECT deck_id, NULL FROM tournaments_fact
),
ids AS (
    SELECT deck_id, count(listing) AS dim_rows, count(DISTINCT listing) AS names,
           count(*) - count(listing) AS result_rows
    FROM mentions WHERE deck_id IS NOT NULL GROUP BY deck_id
)
SELECT deck_id,
       CASE WHEN dim_rows = 0 THEN 'unlisted' WHEN names > 1 THEN 'conflicting'
            WHEN dim_rows > 1 THEN 'repeated' ELSE 'unused'
       END AS problem,
       dim_rows, names, result_rows, result_rows * (dim_rows - 1) AS miscounted_rows
FROM ids WHERE dim_rows <> 1 OR result_rows = 0
"""

DECK_NAME_VARIANTS_SQL = f"""
WITH names AS (
    SELECT deck AS deck_name, {normalise_name_sql("strip_accents(deck)")} AS folded,
           count(loaded_at) AS appearances
    FROM decks_dim LEFT JOIN tournaments_fact USING (deck_id)
    WHERE deck IS NOT NULL GROUP BY deck
)
SELECT deck_name, folded, count(*) OVER (PARTITION BY folded) AS spellings, appearances,
       first_value(deck_name) OVER (PARTITION BY folded ORDER BY appearances DESC, deck_name)
           AS preferred
FROM names QUALIFY spellings > 1
"""

DECK_NAME_TYPO_PAIRS_SQL = """
WITH forms AS (
    SELECT lower(deck) AS form, count(loaded_at) AS appearances
    FROM decks_dim LEFT JOIN tournaments_fact USING (deck_id)
    WHERE deck IS NOT NULL GROUP BY form
),
shortened AS (
    SELECT form, place, substr(form, 1, place - 1) || substr(form, place + 1) AS rest
    FROM (SELECT form, unnest(range(1, length(form) + 1)) AS place FROM forms)
),
pairs AS (
    SELECT a.form AS name_a, b.form AS name_b
    FROM shortened a JOIN shortened b USING (place, rest) WHERE a.form < b.form
    UNION
    SELECT least(form, rest), greatest(form, rest)
    FROM shortened WHERE rest IN (SELECT form FROM forms)
)
SELECT name_a, name_b, a.appearances AS appearances_a, b.appearances AS appearances_b
FROM pairs JOIN forms a ON a.form = name_a JOIN forms b ON b.form = name_b
"""

STANDINGS_AUDIT_SQL = """
SELECT tournament_id, count(loaded_at) AS result_rows,
       count(CASE WHEN position <= 4 THEN 1 END) AS top_rows,
       count(DISTINCT player_id) AS players, entrants,
       CASE WHEN result_rows = 0 THEN 'no_results'
            WHEN count(register.tournament_id) = 0 THEN 'unregistered'
            WHEN count(player_id) > players THEN 'repeated_player'
            WHEN bool_or(position IS NULL OR position < 1 OR position > entrants)
                THEN 'bad_position'
            WHEN count(DISTINCT position) < result_rows THEN 'shared_position'
            WHEN max(position) > result_rows THEN 'gap'
            WHEN result_rows < entrants THEN 'partial'
            ELSE 'ok'
       END AS status
FROM tournaments_fact FULL JOIN tournaments_dim register USING (tournament_id)
WHERE tournament_id IS NOT NULL GROUP BY tournament_id, entrants
"""

LATE_RESULTS_PROFILE_SQL = f"""
WITH delays AS (
    SELECT {date_trunc_sql("month")} AS month, (loaded_at::DATE - date)::INT AS delay
    FROM tournaments_fact WHERE date IS NOT NULL
)
SELECT month, count(*) AS result_rows,
       count(CASE WHEN delay < 0 THEN 1 END) AS early_rows,
       count(CASE WHEN delay > 14 THEN 1 END) AS late_rows,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
       max(delay) AS max_delay
FROM delays GROUP BY month
"""
