"""DuckDB reference queries for the deck relationship jobs."""

from topcut.plans.sql import COUNT_EXPRS, JOINED_CTE, category_sql, rate

DECK_HEAD_TO_HEAD_SQL = f"""
WITH {JOINED_CTE},
placed AS (SELECT * FROM joined WHERE position IS NOT NULL)
SELECT a.deck_name AS deck_a, b.deck_name AS deck_b, count(DISTINCT tournament_id) AS tournaments,
       count(CASE WHEN a.position < b.position THEN 1 END) AS a_ahead,
       count(CASE WHEN a.position > b.position THEN 1 END) AS b_ahead,
       count(CASE WHEN a.position = b.position THEN 1 END) AS ties
FROM placed a JOIN placed b USING (tournament_id)
WHERE a.deck_name < b.deck_name GROUP BY deck_a, deck_b HAVING tournaments >= 2
"""

DECK_SWITCH_FLOWS_SQL = """
WITH entries AS (
    SELECT DISTINCT player_id, date, tournament_id, to_deck
    FROM tournaments_fact
    JOIN (SELECT deck_id, min(deck) AS to_deck FROM decks_dim GROUP BY deck_id) USING (deck_id)
    WHERE player_id IS NOT NULL AND date IS NOT NULL AND tournament_id IS NOT NULL
      AND to_deck IS NOT NULL
),
steps AS (
    SELECT *, lag(to_deck) OVER career AS from_deck, date - lag(date) OVER career AS gap
    FROM entries WINDOW career AS (PARTITION BY player_id ORDER BY date, tournament_id, to_deck)
)
SELECT from_deck, to_deck, count(*) AS switches, count(DISTINCT player_id) AS players,
       avg(gap) AS mean_gap_days
FROM steps WHERE from_deck <> to_deck GROUP BY from_deck, to_deck
"""

_FAMILIES_CTE = """
links (origin, target) AS (
    SELECT deck_id, same_as_id FROM deck_aliases
    UNION SELECT same_as_id, deck_id FROM deck_aliases
    UNION SELECT a.deck_id, b.deck_id FROM decks_dim a LEFT JOIN decks_dim b USING (deck)
),
reached (deck_id, other) AS (
    SELECT origin, origin FROM links WHERE origin IS NOT NULL
    UNION SELECT deck_id, target FROM reached JOIN links ON other = origin
),
families AS (
    SELECT deck_id, min(other) AS family_id, count(DISTINCT other) AS family_size
    FROM reached GROUP BY deck_id
)"""

DECK_ALIAS_FAMILIES_SQL = f"""
WITH RECURSIVE {_FAMILIES_CTE},
played AS (
    SELECT family_id, {COUNT_EXPRS}
    FROM families JOIN tournaments_fact USING (deck_id) GROUP BY family_id
)
SELECT families.*, coalesce(appearances, 0) AS family_appearances,
       coalesce(top_count, 0) AS family_top_count
FROM families LEFT JOIN played USING (family_id)
"""

DECK_FAMILY_PERFORMANCE_SQL = f"""
WITH RECURSIVE {_FAMILIES_CTE},
played AS (
    SELECT *, count(*) OVER (PARTITION BY deck_id) AS id_rows,
           (SELECT min(deck) FROM decks_dim WHERE decks_dim.deck_id = families.deck_id) AS name
    FROM families JOIN tournaments_fact USING (deck_id)
),
stats AS (
    SELECT family_id, lower(first(name ORDER BY name IS NULL, id_rows DESC, name)) AS deck,
           {COUNT_EXPRS}, {rate()} AS top_rate
    FROM played GROUP BY family_id HAVING appearances >= 2
)
SELECT *, {category_sql()} AS category FROM stats
"""

SIMILAR_DECKS_BY_PLAYERS_SQL = f"""
WITH {JOINED_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY deck_name) AS players
    FROM (SELECT DISTINCT deck_name, player_id FROM joined WHERE player_id IS NOT NULL)
    QUALIFY players >= 5
)
SELECT a.deck_name AS deck_a, b.deck_name AS deck_b, count(*) AS shared_players,
       shared_players / (a.players + b.players - shared_players) AS jaccard
FROM members a JOIN members b USING (player_id)
WHERE a.deck_name < b.deck_name
GROUP BY deck_a, deck_b, a.players, b.players
HAVING 13 * shared_players >= 3 * (a.players + b.players)
"""
