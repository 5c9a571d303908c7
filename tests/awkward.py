"""A small edge-case dataset with many nulls, duplicates, ties and extreme values.

All names, cell values and ids are synthetic, including the malformed ones.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_source

LEAST_ID, GREATEST_ID = -(2**63), 2**63 - 1
LONG_NAME = " | ".join(f"1x Card {number}" for number in range(250))

NAMES = [
    *("Ember", "EMBER", "ember ", "Ember\t", "Embers", "Amber", "Emebr"),
    *("Éclair", "E\u0301clair", "Eclair", "Tide  Pool", "Tide\u00a0Pool", "tide\npool"),
    *(None, None, "", " ", "\u2003", "a", "b", "ab", "ba", "aa", "aab"),
    *("🔥", "🔥🔥", "～", "霧の塔", "霧の森", "Болото", "болото"),
    *(
        '100% "<b>%s</b>"',
        "it's \\ new",
        LONG_NAME,
        LONG_NAME.replace("Card 249", "Cart 249"),
    ),
    *("Gale", "Gale", "Moss", "Reed"),
]
DECKS = [
    *enumerate(NAMES),
    *((0, "Ember"), (1, "Reed"), (7, None), (36, "Gale"), (36, "Gale")),
    *(
        (LEAST_ID, "Lowest"),
        (GREATEST_ID, "Highest"),
        (None, "Void"),
        (None, "MOSS"),
        (None, None),
    ),
    *((50, "Once"), (51, "Doubled"), (51, "Doubled"), (52, "Left"), (52, "Right")),
    (53, "Unplayed"),
]
DECK_IDS = [*range(len(NAMES)), LEAST_ID, GREATEST_ID, 999, None, *[0] * 20]
PLAYERS = [*range(5_000_000_000, 5_000_000_030), LEAST_ID, 0, None, None, *[7] * 15]
EDGE_CASE_POSITIONS = [None, None, 0, -1, 3, 3, 999, 2**31 - 1, -(2**31)]
FIRST_DAY = date(2024, 3, 25)
DAY_OFFSETS = [
    0,
    1,
    6,
    7,
    35,
    36,
    64,
    65,
    97,
    98,
    99,
    100,
    101,
    189,
    190,
    191,
    249,
    280,
]

POSITION_CELLS = [
    "1",
    " 2 ",
    "03",
    "999999999",
    "1234567890",
    "5-8",
    "4.0",
    "-1",
    "+1",
    "４",
    "3\n",
]
DATE_CELLS = [
    *(
        "2024-02-29",
        "07/03/2024",
        " 2024-12-01 ",
        "1582-10-10",
        "9999-12-31",
        "0001-01-01",
    ),
    *(
        "2023-02-29",
        "31/02/2024",
        "7/3/24",
        "2024-3-7",
        "0000-01-01",
        "2024-03-07\n",
        "sábado",
    ),
]
SEASONS = [
    (1, "Early", date(1960, 1, 1), date(2024, 4, 29)),
    (2, "Overlapping", date(2024, 4, 29), date(2024, 6, 30)),
    (3, "Backwards", date(2025, 1, 1), date(2023, 1, 1)),
    (4, "Running", date(2024, 10, 1), None),
]


def _end_of_day(day: date, offset_days: int) -> datetime:
    return datetime(day.year, day.month, day.day, 23, 59, 59) + timedelta(offset_days)


def _generate_results(rng: random.Random) -> list[tuple]:
    rows = []
    for tournament_id in [*range(70), None, LEAST_ID]:
        day = FIRST_DAY + timedelta(rng.choice(DAY_OFFSETS))
        loaded_at = _end_of_day(day, rng.choice([-1, 0, 0, 1, 14, 15, 40]))
        entrants = 330 if tournament_id == 5 else rng.choice([1, 2, 3, 5, 8, 20])
        for rank in range(1, entrants + 1):
            position = rank if rng.random() < 0.85 else rng.choice(EDGE_CASE_POSITIONS)
            played_on = (
                day if rng.random() < 0.95 else rng.choice([None, day - timedelta(1)])
            )
            deck_id = rng.choice(DECK_IDS)
            rows.append(
                (
                    tournament_id,
                    rng.choice(PLAYERS),
                    deck_id,
                    position,
                    played_on,
                    loaded_at,
                )
            )
    rows += rng.sample(rows, 25)
    rows += [(*row[:5], row[5] + timedelta(50)) for row in rng.sample(rows, 25)]
    rows += [
        (80, 1, deck_id, 2, date(1969, 12, 31), _end_of_day(FIRST_DAY, 0))
        for deck_id in (50, 51, 52)
    ]
    rng.shuffle(rows)
    return rows


def _generate_sheet_rows(rng: random.Random) -> list[tuple]:
    raw_names = [*NAMES, " Moss ", "Void", "Brand New", "brand new", "Highes"]
    rows = [
        (
            sheet_id,
            line_number,
            sheet_id % 9 * 10,
            rng.choice(PLAYERS),
            rng.choice(raw_names) if sheet_id != 17 else " ",
            rng.choice([*POSITION_CELLS, *[None, "", "4"] * 4]),
            rng.choice([*DATE_CELLS, *[None, "  ", "2024-11-30"] * 3]),
            rng.choice([None, "recount"]),
            datetime(2024, 12, 1 + sheet_id % 4 // 3),
        )
        for sheet_id in range(20)
        for line_number in range(1, 9)
    ]
    return rows + rng.sample(rows, 20)


def _generate_corrections(rng: random.Random, results: list[tuple]) -> list[tuple]:
    result_keys = [row[:2] for row in results[:40] if None not in row[:2]] + [
        (900, 1),
        (80, 1),
    ]
    rows = [
        (
            correction_id,
            *rng.choice(result_keys),
            rng.choice(["upsert", "upsert", "upsert", "delete", "review", "UPSERT"]),
            rng.choice([*DECK_IDS, *[53] * 10]),
            rng.choice([1, 5, None]),
            rng.choice([FIRST_DAY, None]),
            datetime(2024, 6, rng.randint(1, 3)),
        )
        for correction_id in range(120)
    ]
    return rows + rng.sample(rows, 15)


def write_edge_case_source(output_dir: Path, seed: int = 1) -> str:
    """Write all seven tables to ``output_dir``."""
    rng = random.Random(seed)
    results = _generate_results(rng)
    circuits = ["North", "north", "São/Paulo=1", "", "__HIVE_DEFAULT_PARTITION__", None]
    tournaments = [
        (
            tournament_id,
            None,
            rng.choice(circuits),
            rng.choice(["open", "casual", None]),
            entrants,
        )
        for tournament_id, entrants in zip(
            range(3, 75), [None, 0, 400, 3, 8, 20] * 12, strict=True
        )
    ]
    chain = rng.sample(range(100, 140), 40)
    aliases = [
        *zip(chain, chain[1:], strict=False),
        (chain[0], 4),
        (2, 3),
        (3, 2),
        (2, 3),
        (5, 5),
    ]
    aliases += [(6, None), (None, 200), (None, None), (GREATEST_ID, LEAST_ID)]
    aliases += [(8, 9), (9, 7), (7, 8)]
    return write_source(
        output_dir,
        tournaments_fact=results,
        decks_dim=DECKS,
        tournaments_dim=tournaments,
        sheet_rows=_generate_sheet_rows(rng),
        result_corrections=_generate_corrections(rng, results),
        deck_aliases=aliases,
        seasons=SEASONS,
    )
