"""Small test tables of edge-case rows. All data, including the corrupted lines, is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
HIT_ITEM, BUSY_USER = 7, 7
START = datetime(2025, 3, 3, tzinfo=UTC)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
TICK = timedelta(microseconds=1)

USERS = [LOWEST_ID, -5, HIGHEST_ID, *range(80)]
ITEMS = [LOWEST_ID, -3, HIGHEST_ID, *range(57)]
N_TASTE_GROUPS = 4

CORRUPTED_LINES = [
    "",
    " ",
    "1,,3",
    "1",
    "1,2",
    "1,2,3.5",
    "1,2,3.0",
    '"1","2","3"',
    "1;2;3",
    "1e2,2,3",
    "1,2,2147483648",
    "9223372036854775808,2,3",
    "1,2,--3",
    "1,2,+",
    "1,2 2,3",
    "\N{ARABIC-INDIC DIGIT ONE},2,3",
    "1,2,3\N{LINE SEPARATOR}",
    "1,2,\N{NO-BREAK SPACE}3",
    "\x0b1,2,3",
    "1,2,3," + "x" * 5000,
    " \t+0001 , -2\t,0000000000000000000000003 ",
    "-9223372036854775808,9223372036854775807,-2147483648",
]


def _ratings(rng: random.Random) -> list[tuple]:
    rows = []
    for i, user in enumerate(USERS):
        preferred_items = ITEMS[i % N_TASTE_GROUPS :: N_TASTE_GROUPS]
        items = rng.sample(preferred_items, rng.choice([1, 2, 3, 9, 12])) + rng.sample(
            ITEMS, i % 3 == 0
        )
        rows += [(user, item, rng.choice([2, 5, 8, 8, 9, 9, 10])) for item in items]
    rows += [
        (user, HIT_ITEM, rng.randint(1, 10)) for user in USERS[::2] for _ in range(3)
    ]
    rows += [(BUSY_USER, item, 9) for item in ITEMS[:-2]]
    tied_rows = [
        (user, item, 8) for user in range(100, 108) for item in (HIT_ITEM, 11, 15)
    ]
    chain_rows = [
        (200 + i, 200 + i + offset, 6) for i in range(14) for offset in (0, 1)
    ]
    isolated_rows = [(300, 300, 10), (301, 301, 1), (301, 302, 100)]
    dirty_rows = [
        (None, 1, 5),
        (1, None, 5),
        (1, 400, None),
        (None, None, None),
        (2, 2, -1),
        (3, 3, 0),
        (4, 4, 2**31 - 1),
    ]
    return rows + tied_rows + chain_rows + isolated_rows + dirty_rows + rows[:20]


def _features(rng: random.Random) -> list[tuple]:
    rows = [
        (item, feature)
        for item in ITEMS[:-5] + [500, 501]
        for feature in rng.sample(range(10, 30), 2)
    ]
    rows += [(item, i % N_TASTE_GROUPS) for i, item in enumerate(ITEMS[:-5])]
    rows += [(1, feature) for feature in range(40)] + [
        (502, HIGHEST_ID),
        (503, HIGHEST_ID),
    ]
    return rows + rows[:10] + [(None, 1), (600, None)]


def _make_rating_events(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(400):
        rated_at = (
            START + DAY * rng.randint(0, 16) + rng.choice([0 * TICK, -TICK, DAY / 2])
        )
        received_at = rated_at + rng.choice(
            [TICK, TICK, TICK, DAY, DAY + TICK, -DAY, WEEK]
        )
        user = rng.choice([*USERS[:12], 900, None])
        item = rng.choice([*ITEMS[:14], 900, None])
        rating = rng.choice([None, 0, 3, 7, 8, 10])
        rows.append(
            (user, item, rating, rng.choice([rated_at] * 9 + [None]), received_at)
        )
    before_epoch = datetime(1970, 1, 1, tzinfo=UTC) - TICK
    rows += [(300, 300, None, START, START), (1, 1, 9, before_epoch, before_epoch)]
    events = [
        (event_id, *row)
        for event_id, row in zip(rng.sample(range(-50, 1000), len(rows)), rows)
    ]
    return events + events[:30]


def _make_served_lists(rng: random.Random) -> list[tuple]:
    runs = ["a", "A", "a ", "", "007", "x/y=%41+", "\N{GREEK SMALL LETTER ALPHA}"]
    lists = []
    for list_id in range(-5, 150):
        items = rng.choice(
            [
                None,
                *(
                    rng.choices([*ITEMS[:14], 500, 999], k=n)
                    for n in (0, 2, 5, 5, 5, 30)
                ),
            ]
        )
        run = rng.choice(runs)
        user = rng.choice([*USERS[:12], 901])
        lists.append((list_id, run, user, items, START + DAY * rng.randint(0, 9)))
    return [*lists, (1000, "always fails", 1, None, START)]


def _files(dataset: str, header: str, rows: list[tuple]) -> list[tuple]:
    lines = [",".join(map(str, row)) for row in rows]
    files = {
        "glued.csv": [header, *lines[::3], header, *CORRUPTED_LINES],
        "no header 100%.csv": [*lines[1::3], lines[1], header],
        "_marked.gz": [
            "\N{ZERO WIDTH NO-BREAK SPACE}" + header,
            header,
            *lines[2::3],
            *lines[:9],
        ],
        "blank first.csv": ["", lines[0], ""],
        "only header.csv": [header],
    }
    return [
        (f"{dataset}/{name}", 3 * i + 2, line)
        for name, text in files.items()
        for i, line in enumerate(text)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return shuffled edge-case rows for every table.

    Covers nulls, duplicates, extreme IDs, ties, disconnected components and boundary timestamps.
    """
    rng = random.Random(1)
    tables = {
        "ratings": _ratings(rng),
        "item_features": _features(rng),
        "target_users": [
            (user,)
            for user in [*USERS[:50], 1, 1, 100, 107, 200, 206, 300, 301, 999, None]
        ],
        "rating_events": _make_rating_events(rng),
        "served_lists": _make_served_lists(rng),
    }
    tables["rating_lines"] = _files(
        "ratings", "userId,itemId,rating", tables["ratings"]
    )
    tables["feature_lines"] = _files(
        "features", "itemId,featureId", tables["item_features"]
    )
    tables["target_lines"] = _files("targets", "userId", tables["target_users"])
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
