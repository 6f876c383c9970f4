"""A worked example of five users and seven items, with the expected matrix and scores."""

ITEMS = range(10001, 10008)
TITLES = dict(
    zip(ITEMS, ["Alpha", "Bravo", "Charlie", "Delta", "Echo", "Foxtrot", "Golf"])
)
_ = None


def _flatten_grid(grid: dict[int, list]) -> list[tuple]:
    return [
        (key, item, value)
        for key, row in grid.items()
        for item, value in zip(ITEMS, row)
        if value is not None
    ]


# One row per user, one column per item.
RATINGS = _flatten_grid(
    {
        1: [5.0, 3.0, 2.5, _, _, _, _],
        2: [2.0, 2.5, 5.0, 2.0, _, _, _],
        3: [2.0, _, _, 4.0, 4.5, _, 5.0],
        4: [5.0, _, 3.0, 4.5, _, 4.0, _],
        5: [4.0, 3.0, 2.0, 4.0, 3.5, 4.0, _],
    }
)

MATRIX = _flatten_grid(
    {
        10001: [5, 3, 4, 4, 2, 2, 1],
        10002: [3, 3, 3, 2, 1, 1, _],
        10003: [4, 3, 4, 3, 1, 2, _],
        10004: [4, 2, 3, 4, 2, 2, 1],
        10005: [2, 1, 1, 2, 2, 1, 1],
        10006: [2, 1, 2, 2, 1, 2, _],
        10007: [1, _, _, 1, 1, _, 1],
    }
)

# User 4 covers both rounding rules: rounding half up would give 2.38, and rounding after the sum would give 2.85.
SCORES = _flatten_grid(
    {
        1: [2.10, 2.42, 2.30, 1.86, 1.55, 1.80, 1.25],
        2: [2.17, 2.50, 2.44, 1.99, 1.55, 2.05, 1.00],
        3: [1.91, 1.43, 1.44, 2.11, 2.60, 1.65, 3.87],
        4: [3.00, 2.84, 3.15, 3.05, 2.60, 3.30, 2.37],
        5: [3.23, 3.27, 3.33, 3.27, 3.20, 3.45, 2.88],
    }
)

_RATED_PAIRS = {rating[:2] for rating in RATINGS}
RECOMMENDATIONS = [
    (user, item, TITLES[item], score)
    for user, item, score in SCORES
    if (user, item) not in _RATED_PAIRS
]
