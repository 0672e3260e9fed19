"""Small synthetic input tables for tests."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import hash_to_buckets

LOWEST, HIGHEST = -(2**63), 2**63 - 1
START = datetime(2025, 4, 1, tzinfo=UTC)
CUTOFF = datetime(2025, 6, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)

_ID = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_VECTOR = pa.struct(
    {
        "type": pa.int8(),
        "size": pa.int32(),
        "indices": pa.list_(pa.int32()),
        "values": pa.list_(pa.float64()),
    }
)
SCHEMAS = {
    "watches": dict(
        watch_id=_ID, user_id=_ID, movie_id=_ID, watched_at=_TIME, received_at=_TIME
    ),
    "watch_lines": dict(line_id=_ID, file_name=_TEXT, line=_TEXT),
    "rec_requests": dict(
        request_id=_ID, user_id=_ID, max_count=pa.int32(), requested_at=_TIME
    ),
    "new_baskets": dict(
        basket_id=_ID, user_id=_ID, movie_ids=pa.list_(_ID), sent_at=_TIME
    ),
    "basket_changes": dict(
        change_id=_ID, user_id=_ID, movie_ids=pa.list_(_ID), changed_at=_TIME
    ),
    "user_vectors": dict(user_id=_ID, features=_VECTOR),
    "movies": dict(movie_id=_ID, title=_TEXT, synopsis=_TEXT),
}

VALID_LINES = {
    "1\t2": (1, 2),
    "  3   4 ": (3, 4),
    "\t5\x0b6\x0c": (5, 6),
    "+7 08": (7, 8),
    "-1 -0": (-1, 0),
    f"{'0' * 40}9 2": (9, 2),
    f"{LOWEST} {HIGHEST}": (LOWEST, HIGHEST),
}
# Malformed lines mapped to their expected quarantine reasons.
MALFORMED_LINES = {
    "": "blank",
    " \t ": "blank",
    "9": "token_count",
    "1 2 3": "token_count",
    "1,2": "token_count",
    "1\N{NO-BREAK SPACE}2": "token_count",
    "1 2 " * 5000: "token_count",
    "user movie": "not_integer",
    "1.0 2": "not_integer",
    "1_0 2": "not_integer",
    "+ 2": "not_integer",
    "1 2\x1f": "not_integer",
    "1 2\N{LINE SEPARATOR}": "not_integer",
    "1 \N{ARABIC-INDIC DIGIT TWO}": "not_integer",
    f"{HIGHEST + 1} x": "not_integer",
    f"{HIGHEST + 1} 1": "out_of_range",
    f"1 {LOWEST - 1}": "out_of_range",
}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def find_colliding_movie_id(movie_id: int) -> int:
    candidate_ids = np.arange(1000, 200_000)
    return int(
        candidate_ids[hash_to_buckets(candidate_ids) == hash_to_buckets([movie_id])][0]
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    watches = _watches()
    lines = [f"{user}\t{movie}" for _, user, movie, _, _ in watches[::2]]
    lines += [*VALID_LINES, *MALFORMED_LINES, *MALFORMED_LINES]
    return {
        "watches": watches,
        "watch_lines": [
            (line_id, f"part-{line_id % 3}", line) for line_id, line in enumerate(lines)
        ],
        "rec_requests": _requests(),
        "new_baskets": _baskets(),
        "basket_changes": _changes(),
        "user_vectors": _vectors(),
        "movies": _movies(),
    }


def make_single_row_tables() -> dict[str, list[tuple]]:
    """Build tables with one row each, which makes every IDF 0."""
    return {
        "watches": [(1, 1, 1, START, START)],
        "watch_lines": [(1, "only", "1 1")],
        "rec_requests": [(1, 1, None, START)],
        "new_baskets": [(1, 1, [1, 2], START)],
        "basket_changes": [(1, 1, None, START)],
        "user_vectors": [(1, (1, None, None, [1.0]))],
        "movies": [(1, "Film", "word")],
    }


def _watches() -> list[tuple]:
    """Build watches with a hot user, identical users, a bucket shared by all, and edge-case ids and times."""
    rng = random.Random(7)
    movies = [*range(2, 22), -1, 2**32 + 2, LOWEST, HIGHEST, find_colliding_movie_id(2)]
    baskets = {user: rng.choices(movies, k=rng.randint(1, 9)) for user in range(1, 19)}
    baskets[0] = rng.choices([*movies, *range(30, 40)], k=150)
    baskets |= {user: [3, 4, 4, 5, 6] for user in range(100, 112)}
    baskets |= {
        LOWEST: [2, 7],
        HIGHEST: [find_colliding_movie_id(2)],
        50: [],
        51: [500, 501, 501],
    }
    plays = [
        (user, movie, START + rng.randrange(90 * 4) * 6 * HOUR)
        for user, basket in baskets.items()
        for movie in basket
    ]
    colliding_id = find_colliding_movie_id(1)
    plays += [(user, colliding_id if user % 2 else 1, START) for user in baskets]
    plays += [
        (1, 2, START + HOUR),
        (1, 3, START + HOUR + TICK),
        (1, 4, START + 3 * HOUR + TICK),
        (1, 5, START + 5 * HOUR + 2 * TICK),
        (2, 9, CUTOFF),
        (2, 8, CUTOFF - TICK),
        (3, 8, datetime(1969, 12, 31, 23, 30, tzinfo=UTC)),
        (4, 600, None),
        (None, 601, START),
        (77, None, START),
    ]
    rows = [(watch_id, *play, play[2] or START) for watch_id, play in enumerate(plays)]
    rows += rows[::17]
    # One play redelivered with different timestamps, and its id reused for another movie.
    rows += [
        (-5, 5, 7, START + minutes * HOUR / 60, CUTOFF) for minutes in (10, 40, 200)
    ]
    rows += [(-5, 5, 7, None, START), (-5, 5, 6, START + HOUR / 6, START)]
    rng.shuffle(rows)
    return rows


def _requests() -> list[tuple]:
    requests = [(0, None, START + hours * HOUR) for hours in range(0, 600, 23)]
    requests += [(0, max_count, START) for max_count in (0, -3, 1, 2**31 - 1)]
    requests += [
        (1, 3, START),
        (1, 30, START + TICK),
        (1, 7, START + TICK),
        (1, 2, START - HOUR),
    ]
    requests += [
        (5, None, START + minutes * HOUR / 60) for minutes in (-55, 5, 20, 45, 150)
    ]
    requests += [(2, 4, START), (2, 0, CUTOFF)]
    requests += [
        (user, None, START) for user in (None, 77, 999, 50, 51, 100, LOWEST, HIGHEST)
    ]
    random.Random(8).shuffle(requests)
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _baskets() -> list[tuple]:
    baskets = [
        None,
        [],
        [None],
        [1],
        [999],
        [500],
        [3, 4, 4, 5, 6],
        [3, None, 3, 999],
        [HIGHEST],
    ]
    baskets.append(list(range(-50, 300)))
    return [
        (basket_id, 100 if basket_id % 2 else None, ids, START)
        for basket_id, ids in enumerate(baskets)
    ]


def _changes() -> list[tuple]:
    return [
        (1, 0, None, CUTOFF),
        (2, 0, [2, 3], START),
        (3, 1, [None], START),
        (4, 2, [], START),
        (5, 2, [7, 7, None, 900], START),
        (6, 800, [3, 3], START),
        (6, 800, [3, 3], START),
        (7, None, [4], START),
        (8, 801, [], START),
    ]


def _vectors() -> list[tuple]:
    vectors = [
        (0, 40, [0, 2, 30], [1.0, 2.0, 0.5]),
        (0, 40, [0, 2, 30], [3.0, 6.0, 1.5]),
        (1, None, None, [1.0, 0.0, 2.0]),
        (1, 1, [9], [-1.0, 4.0, 0.25, *range(20)]),
        (0, 4, [0, 1], [-2.0, -0.0]),
        (0, 4, [0, 1], [0.0, 0.0]),
        (0, 4, [], []),
        None,
        (0, 4, [0], None),
        (0, 4, [0, 1], [1.0]),
        (0, 4, [1, 0], [1.0, 1.0]),
        (0, 4, [1, 1], [1.0, 1.0]),
        (0, 4, [0, 4], [1.0, 1.0]),
        (0, 4, [-1, 0], [1.0, 1.0]),
        (0, 4, [None, 0], [1.0, 1.0]),
        (0, None, [0], [1.0]),
        (0, 4, None, [1.0]),
        (1, None, None, [1.0, None]),
        (1, None, None, [1.0, math.nan]),
        (1, None, None, [1.0, -math.inf]),
        (2, 4, [0], [1.0]),
        (None, 4, [0], [1.0]),
    ]
    return list(enumerate(vectors))


def _movies() -> list[tuple]:
    rng = random.Random(9)
    words = [
        f"{prefix}{suffix}"
        for prefix in ("ba", "ké", "Ke", "жо", "lu")
        for suffix in "mnprs"
    ]
    texts = [
        f"the {' '.join(rng.choices(words, k=rng.randint(1, 6)))}" for _ in range(16)
    ]
    texts += [
        None,
        "",
        "12 - 34",
        "THE",
        texts[0].upper(),
        "the bam7bam,\nЖОМ_lum",
        texts[1],
    ]
    titles = [
        f"Film {movie_id}" if movie_id % 5 else None for movie_id in range(len(texts))
    ]
    return list(zip(range(len(texts)), titles, texts))
