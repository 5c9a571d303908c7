"""DuckDB reference queries for the outputs of the loading jobs."""

from topcut.plans.sql import COUNT_EXPRS, TOTALS_CTE

_LINES_CTE = """
cells AS (
    SELECT DISTINCT sheet_id, line_no, tournament_id, player_id, submitted_at,
           nullif(trim(deck_text, ' '), '') AS deck,
           nullif(trim(position_text, ' '), '') AS place,
           nullif(trim(date_text, ' '), '') AS played
    FROM sheet_rows
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(place, '[0-9]{1,9}') THEN try_cast(place AS INT) END
               AS position,
           CASE WHEN played LIKE '%0000%' THEN NULL
                WHEN regexp_full_match(played, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_strptime(played, '%Y-%m-%d')
                WHEN regexp_full_match(played, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN try_strptime(played, '%d/%m/%Y')
           END::DATE AS date
    FROM cells
),
lines AS (
    SELECT *,
           CASE WHEN deck IS NULL THEN 'no_deck'
                WHEN place IS NOT NULL AND position IS NULL THEN 'bad_position'
                WHEN played IS NOT NULL AND date IS NULL THEN 'bad_date'
                ELSE 'accepted'
           END AS status
    FROM typed
)"""

EFFECTIVE_CORRECTIONS_CTE = """
in_force AS (
    SELECT * FROM result_corrections
    WHERE kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY tournament_id, player_id ORDER BY issued_at DESC, correction_id DESC) = 1
)"""

_MERGED_CTE = f"""{EFFECTIVE_CORRECTIONS_CTE},
merged AS (
    SELECT tournament_id, player_id, deck_id, position, date, false AS corrected
    FROM tournaments_fact ANTI JOIN in_force USING (tournament_id, player_id)
    UNION ALL
    SELECT tournament_id, player_id, deck_id, position, date, true
    FROM in_force WHERE kind = 'upsert'
)"""

SHEET_ROWS_VALIDATION_SQL = f"""
WITH {_LINES_CTE}
SELECT sheet_id, line_no, tournament_id, player_id, deck, position, date, status FROM lines
"""

REFINED_TABLES_LOAD_SQL = f"""
WITH {_LINES_CTE},
newest AS (
    SELECT * FROM lines
    QUALIFY rank() OVER (PARTITION BY tournament_id ORDER BY submitted_at DESC, sheet_id DESC) = 1
),
accepted AS (
    SELECT *, (SELECT min(deck_id) FROM decks_dim WHERE decks_dim.deck = newest.deck) AS deck_id
    FROM newest WHERE status = 'accepted'
)
SELECT tournament_id, player_id, deck_id AS known_deck_id,
       CASE WHEN deck_id IS NULL THEN deck END AS new_deck, position, date,
       submitted_at AS loaded_at
FROM accepted
UNION ALL
SELECT tournament_id, player_id, deck_id, NULL, position, date, loaded_at
FROM tournaments_fact ANTI JOIN accepted USING (tournament_id)
"""

RESULT_CORRECTIONS_MERGE_SQL = f"WITH {_MERGED_CTE} SELECT * FROM merged"

CORRECTION_IMPACT_SQL = f"""
WITH {_MERGED_CTE},
versions AS (
    SELECT deck_id, position, true AS stored FROM tournaments_fact
    UNION ALL
    SELECT deck_id, position, false FROM merged
),
counts AS (
    SELECT deck AS deck_name,
           count(CASE WHEN stored THEN 1 END) AS appearances_before,
           count(CASE WHEN NOT stored THEN 1 END) AS appearances_after,
           count(CASE WHEN stored AND position <= 4 THEN 1 END) AS top_before,
           count(CASE WHEN NOT stored AND position <= 4 THEN 1 END) AS top_after
    FROM versions JOIN decks_dim USING (deck_id) GROUP BY deck
)
SELECT *,
       CASE WHEN appearances_before < 2 AND appearances_after >= 2 THEN 'enters'
            WHEN appearances_before >= 2 AND appearances_after < 2 THEN 'leaves'
            ELSE 'changes'
       END AS effect
FROM counts WHERE appearances_before <> appearances_after OR top_before <> top_after
"""

DECK_STATS_INCREMENTAL_SQL = (
    f"WITH {TOTALS_CTE} SELECT * FROM totals WHERE appearances >= 2"
)

# New decks have no id here. Only their own sheet lines can reference them, so the name is the key.
NIGHTLY_REFRESH_SQL = f"""
WITH {EFFECTIVE_CORRECTIONS_CTE},
refreshed AS (
    SELECT known_deck_id AS deck_id, new_deck, position, date
    FROM ({REFINED_TABLES_LOAD_SQL}) ANTI JOIN in_force USING (tournament_id, player_id)
    UNION ALL
    SELECT deck_id, NULL, position, date FROM in_force WHERE kind = 'upsert'
),
named AS (
    SELECT deck AS deck_name, position, date FROM refreshed JOIN decks_dim USING (deck_id)
    UNION ALL
    SELECT new_deck, position, date FROM refreshed WHERE new_deck IS NOT NULL
)
SELECT deck_name, {COUNT_EXPRS}, max(date) AS last_seen
FROM named GROUP BY deck_name HAVING appearances >= 2
"""

FINISH_HISTORY_TABLE_SQL = """
WITH offered AS (
    SELECT tournament_id, player_id, issued_at AS moment, correction_id, 'correction' AS source,
           kind = 'upsert' AS present, deck_id, position, date
    FROM result_corrections WHERE kind IN ('upsert', 'delete')
    UNION ALL
    SELECT tournament_id, player_id, loaded_at, NULL, 'load', true, deck_id, position, date
    FROM tournaments_fact fact
    WHERE tournament_id IS NOT NULL AND player_id IS NOT NULL AND NOT EXISTS (
        FROM result_corrections
        WHERE tournament_id = fact.tournament_id AND player_id = fact.player_id
          AND kind IN ('upsert', 'delete') AND issued_at <= loaded_at)
),
events AS (
    SELECT *, CASE WHEN present THEN (deck_id, position, date)::VARCHAR END AS state FROM offered
    QUALIFY row_number() OVER (
        PARTITION BY tournament_id, player_id, moment
        ORDER BY correction_id DESC, position NULLS LAST, deck_id NULLS LAST, date NULLS LAST) = 1
),
changes AS (
    FROM events
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY tournament_id, player_id ORDER BY moment)
)
SELECT tournament_id, player_id, count(state) OVER finish AS version, deck_id, position, date,
       source, moment AS valid_from, lead(moment) OVER finish AS valid_to
FROM changes WINDOW finish AS (PARTITION BY tournament_id, player_id ORDER BY moment)
QUALIFY present
"""
