"""Generate a small dataset of edge-case rows. All values, including the malformed lines, are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
HIT, GUEST, STUCK = 7, 0, 5
ITEMS = [HIT, 0, -3, 10, 100, 2, 21, 3_000_000_000, LARGEST, SMALLEST, *range(30, 46)]
USERS = [-1, 1, 10, 11, 2, 4_000_000_000, LARGEST, SMALLEST, *range(100, 134)]
VALID_RATINGS = [half_stars / 2 for half_stars in range(1, 11)]
EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 7.0, 4.3, 0.025]
EDGE_CASE_NUMBERS = [
    "4",
    "4.",
    ".5",
    "+2e-1",
    "-1",
    "0",
    "1.0E7",
    "2.5E-4",
    "0.1234567890123",
]
EDGE_CASE_TITLES = [
    None,
    "",
    " ",
    "null",
    "Red, Blue",
    "Part: Two",
    '"Quoted"',
    " padded\t",
    "Ошрю ペヴォ 🎬",
    "x" * 1100,
]

_INT = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_TIME_BOUNDARIES = [
    datetime(2024, month, 1, tzinfo=timezone.utc) for month in (2, 4, 8, 10, 12)
]
_MICROSECOND = timedelta(microseconds=1)
_OFFSETS = [
    timedelta(hours=hours) + micros * _MICROSECOND
    for hours in (-24, 0, 0.25, 3, 24)
    for micros in (-1, 0, 0, 1)
]


def write_edge_case_tables(data_dir: Path, keep_rows: bool = True) -> str:
    """Write all input tables to ``data_dir`` and return its path."""
    for name, table in _generate_tables(random.Random(11)).items():
        pq.write_table(
            table if keep_rows else table.slice(0, 0), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _generate_tables(rng: random.Random) -> dict[str, pa.Table]:
    def random_timestamp(nullable: bool = True) -> datetime | None:
        return (
            None
            if nullable and rng.random() < 0.05
            else rng.choice(_TIME_BOUNDARIES) + rng.choice(_OFFSETS)
        )

    def random_rating() -> float | None:
        return rng.choice(EDGE_CASE_RATINGS if rng.random() < 0.1 else VALID_RATINGS)

    rated_pairs = _pairs(rng)
    ratings = [
        (*pair, random_rating(), random_timestamp(), random_timestamp(False))
        for pair in rated_pairs
    ]
    # Add three accounts with identical item sets, two near-duplicates of them, a chain of items and an isolated item.
    clone_pairs = [(user, item) for user in (900, 901, 902) for item in ITEMS[10:23]]
    clone_pairs += [(user, item) for user in (903, 904) for item in ITEMS[11:23]]
    chain_pairs = [
        (800 + step, 500 + (step + offset) * 5 % 7)
        for step in range(6)
        for offset in (0, 1)
    ]
    ratings += [
        (*pair, rng.choice(VALID_RATINGS), random_timestamp(), random_timestamp(False))
        for pair in [*clone_pairs, *chain_pairs, (700, 600)]
    ]
    ratings += [
        (STUCK, HIT, 4.5, _TIME_BOUNDARIES[1], random_timestamp(False))
        for _ in range(len(ratings) // 2)
    ]
    watches = [
        (*pair, random_timestamp(), random_timestamp(False))
        for pair in [*rated_pairs[::2], *_pairs(rng)[::2], (701, HIT), (702, None)]
    ]
    watches += [
        (703, item, random_timestamp(), random_timestamp(False))
        for item in [*ITEMS, *range(500, 505)]
    ]
    watches += [
        (STUCK, HIT, _TIME_BOUNDARIES[1], random_timestamp(False))
        for _ in range(len(watches) // 2)
    ]
    titles = [
        (rng.choice([None, *ITEMS[:-3]]), rng.choice([*EDGE_CASE_TITLES, f"Film {n}"]))
        for n in range(70)
    ]
    id_columns = {"user_id": _INT, "item_id": _INT}
    return {
        "ratings": _build_shuffled_table(
            ratings,
            rng,
            **id_columns,
            rating=pa.float64(),
            rated_at=_TIME,
            received_at=_TIME,
        ),
        "watches": _build_shuffled_table(
            watches, rng, **id_columns, watched_at=_TIME, received_at=_TIME
        ),
        "titles": _build_shuffled_table(
            _add_sequence_numbers(titles),
            rng,
            seq=_INT,
            item_id=_INT,
            title=pa.string(),
        ),
        "lineitem": _build_shuffled_table(
            [pair for pair in rated_pairs if pair[0] is not None],
            rng,
            l_orderkey=_INT,
            l_partkey=_INT,
        ),
        "part": _build_shuffled_table(
            [(key, rng.choice(EDGE_CASE_TITLES)) for key in ITEMS[2:]],
            rng,
            p_partkey=_INT,
            p_name=pa.string(),
        ),
        **{
            feed: _build_shuffled_table(
                _add_sequence_numbers(
                    [(line,) for line in _add_dirty_lines(lines, rng)]
                ),
                rng,
                line_no=_INT,
                line=pa.string(),
            )
            for feed, lines in _generate_lines(rng).items()
        },
    }


def _pairs(rng: random.Random) -> list[tuple]:
    """Generate (user, item) pairs with duplicates, null ids, one hot item and one hot user."""
    pairs = [
        (user, rng.choice([HIT] * 8 + ITEMS[:16]))
        for user in USERS
        for _ in range(rng.randint(1, 9))
    ]
    return (
        pairs
        + [(GUEST, rng.choice(ITEMS)) for _ in range(90)]
        + [(None, HIT), (1, None), (None, None)]
    )


def _generate_lines(rng: random.Random) -> dict[str, list[str]]:
    def random_pairs() -> list[tuple]:
        return (
            [pair for pair in _pairs(rng) if None not in pair][::2]
            + [(650, 651)]
            + [(STUCK, HIT)] * 70
        )

    def random_number() -> str:
        return rng.choice([*map(str, VALID_RATINGS), *EDGE_CASE_NUMBERS])

    def random_entries(count: int) -> str:
        return ",".join(f"{rng.choice(ITEMS)}:{random_number()}" for _ in range(count))

    counts = [1, 1, 2, 3, 5, 8, 0, -2, 2_000_000_000]
    cells = [
        f"{rng.choice([HIT] * 6 + ITEMS[:-2])}:{rng.choice(ITEMS)}\t{rng.choice(counts)}"
        for _ in range(150)
    ]
    return {
        "rating_lines": [
            f"{user},{item},{random_number() if user != STUCK else 4.5}"
            for user, item in random_pairs()
        ],
        "history_lines": [f"{user},{item}" for user, item in random_pairs()[15:]],
        "title_lines": [
            f"{rng.choice([651, *ITEMS[3:]])},{rng.choice(EDGE_CASE_TITLES[1:])}"
            for _ in range(60)
        ],
        "profile_lines": [
            f"{rng.choice(USERS)}\t{random_entries(count)}"
            for count in [90, 40, *[1, 2, 5] * 15]
        ],
        "matrix_lines": [
            *cells,
            *[f"{HIT}:10\t3"] * 70,
            "44:10\t4",
            "44:2\t-4",
            f"{HIT}:44\t1",
        ],
        "score_lines": [
            f"{user}\t{item}:{random_number()}" for user, item in random_pairs()
        ],
    }


def _add_dirty_lines(lines: list[str], rng: random.Random) -> list[str]:
    """Shuffle the lines with valid variants and malformed copies, then prepend a line with a byte order mark."""
    mutations = [
        lambda line: line,
        lambda line: f" \t{line}\x00\r",
        lambda line: f"00{line}",
        lambda line: f"+{line},surplus",
        lambda line: f"{line}\tsurplus",
        lambda line: line.replace(",", " ,\r").replace(":", "\x0b: "),
        lambda line: line[: len(line) // 2],
        lambda line: line.replace(",", ";").replace("\t", " "),
        lambda line: f"9223372036854775808{line}",
        lambda line: f"{line}e999",
        lambda line: f"{line}d",
        lambda line: f"\x7f{line}",
        lambda line: line.replace("1", "١"),
        lambda line: "user,item,rating",
        lambda line: "",
    ]
    all_lines = lines + [
        mutate(rng.choice(lines)) for mutate in mutations for _ in range(2)
    ]
    rng.shuffle(all_lines)
    return ["\N{BYTE ORDER MARK}" + lines[0], *all_lines]


def _add_sequence_numbers(rows: list[tuple]) -> list[tuple]:
    return [(3 * index - 20, *row) for index, row in enumerate(rows)]


def _build_shuffled_table(
    rows: list[tuple], rng: random.Random, **columns: pa.DataType
) -> pa.Table:
    shuffled = rng.sample(rows, len(rows))
    return pa.table(
        [list(column) for column in zip(*shuffled)], schema=pa.schema(columns.items())
    )
