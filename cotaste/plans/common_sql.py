"""Shared common table expressions (CTEs) used to build the queries' DuckDB definitions."""

RATED = """rated AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating))"""

WATCHED = "watched AS (SELECT * FROM watches WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"

CATALOGUE_CTE = """catalogue AS (
    SELECT item_id, arg_max(title, seq) AS title, max(seq) AS seq, count(*) AS entry_count
    FROM titles WHERE item_id IS NOT NULL AND title <> '' GROUP BY item_id)"""

CURRENT_RATINGS_CTE = """current_ratings AS (
    SELECT user_id, item_id, rating, rated_at FROM rated
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""

RATER_OVERLAPS_CTE = """pairs AS (SELECT DISTINCT user_id, item_id FROM rated),
audiences AS (SELECT item_id, count(*) AS raters FROM pairs GROUP BY item_id),
rater_overlaps AS (
    SELECT item_a, item_b, common_users, a.raters AS raters_a, b.raters AS raters_b,
           common_users / (a.raters + b.raters - common_users) AS jaccard
    FROM (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS common_users
          FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL)
    JOIN audiences a ON a.item_id = item_a JOIN audiences b ON b.item_id = item_b)"""

TRAINING_CUTOFF = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"

_PADDING_PATTERN = r"[\x00-\x20]*"
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _split_part(expr: str, separator: str, position: int) -> str:
    return f"split_part({expr}, chr({ord(separator)}), {position})"


def _parse_integer(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, '^{_PADDING_PATTERN}({_INTEGER_PATTERN}){_PADDING_PATTERN}$', 1) AS BIGINT)"


def _parse_decimal(expr: str) -> str:
    number = f"try_cast(regexp_extract({expr}, '^{_PADDING_PATTERN}({_DECIMAL_PATTERN}){_PADDING_PATTERN}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def _parsed_feed_cte(
    name: str, feed: str, condition: str = "true", **columns: str
) -> str:
    """Build a CTE called ``name`` that parses ``feed`` and keeps only its well-formed lines."""
    return rf"""{name} AS (
    SELECT * FROM (
        SELECT line_no, {", ".join(f"{expr} AS {column}" for column, expr in columns.items())}
        FROM (SELECT line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body FROM {feed}))
    WHERE {" AND ".join(f"{column} IS NOT NULL" for column in columns)} AND {condition})"""


_FIRST, _SECOND, _THIRD = (_split_part("body", ",", position) for position in (1, 2, 3))
_KEY = _split_part("body", "\t", 1)
_VALUE = _split_part("body", "\t", 2)

LINE_USER_ID_EXPR = _parse_integer(
    _split_part(f"regexp_replace(line, '^{_PADDING_PATTERN}', '')", "\t", 1)
)

RATING_FILE_CTE = _parsed_feed_cte(
    "rating_file",
    "rating_lines",
    user_id=_parse_integer(_FIRST),
    item_id=_parse_integer(_SECOND),
    rating=_parse_decimal(_THIRD),
)
HISTORY_FILE_CTE = _parsed_feed_cte(
    "history_file",
    "history_lines",
    user_id=_parse_integer(_FIRST),
    item_id=_parse_integer(_SECOND),
)
TITLE_FILE_CTE = _parsed_feed_cte(
    "title_file",
    "title_lines",
    item_id=_parse_integer(_FIRST),
    title=f"nullif({_SECOND}, '')",
)
LATEST_FILE_TITLES_CTE = f"{TITLE_FILE_CTE}, edition AS (SELECT item_id, arg_max(title, line_no) AS title FROM title_file GROUP BY ALL)"
PROFILE_FILE_CTE = _parsed_feed_cte(
    "profile_file",
    "profile_lines",
    "len([e FOR e IN entries IF e.item_id IS NULL OR e.rating IS NULL]) = 0",
    user_id=_parse_integer(_KEY),
    entries=f"[{{'item_id': {_parse_integer(_split_part('e', ':', 1))}, 'rating': {_parse_decimal(_split_part('e', ':', 2))}}}"
    f" FOR e IN string_split({_VALUE}, ',')]",
)
PROFILE_ENTRIES_CTE = f"""{PROFILE_FILE_CTE},
profile_entries AS (SELECT line_no, user_id, unnest(entries, recursive := true) FROM profile_file)"""
MATRIX_FILE_CTE = _parsed_feed_cte(
    "matrix_file",
    "matrix_lines",
    item_a=_parse_integer(_split_part(_KEY, ":", 1)),
    item_b=_parse_integer(_split_part(_KEY, ":", 2)),
    cnt=_parse_integer(_VALUE),
)
SCORE_FILE_CTE = _parsed_feed_cte(
    "score_file",
    "score_lines",
    user_id=_parse_integer(_KEY),
    item_id=_parse_integer(_split_part(_VALUE, ":", 1)),
    score=_parse_decimal(_split_part(_VALUE, ":", 2)),
)

PROFILE_EXPR = "list({'item_id': item_id, 'rating': rating} ORDER BY item_id, rating)"


def matrix_cte(source_table: str, name: str = "cells", basket: str = "user_id") -> str:
    """Build a CTE called ``name`` with the co-occurrence matrix of ``source_table``."""
    return f"""{name} AS (
    WITH counts AS (SELECT {basket} AS basket, item_id, count(*) AS times FROM {source_table} GROUP BY ALL)
    SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.times * b.times)::BIGINT AS cnt
    FROM counts a JOIN counts b USING (basket) GROUP BY ALL)"""


def totals_cte(matrix_table: str) -> str:
    """Build the ``totals`` CTE with the row sums of ``matrix_table``."""
    return f"totals AS (SELECT item_a AS item_id, sum(cnt)::BIGINT AS total FROM {matrix_table} GROUP BY ALL)"


def scores_cte(
    ratings_table: str, matrix_table: str = "cells", totals_from: str | None = None
) -> str:
    """Build the ``terms``, ``scores`` and ``unrounded_scores`` CTEs for ``ratings_table`` against ``matrix_table``."""
    return f"""{totals_cte(totals_from or matrix_table)},
terms AS (
    SELECT r.user_id, r.item_id AS source_item, c.item_b AS item_id, r.rating, c.cnt, t.total,
           (r.rating * c.cnt) / t.total AS raw_term, printf('%.2f', raw_term)::DECIMAL(30, 2) AS term
    FROM {ratings_table} r JOIN {matrix_table} c ON c.item_a = r.item_id JOIN totals t ON t.item_id = c.item_b AND t.total <> 0),
scores AS (SELECT user_id, item_id, sum(term)::DOUBLE AS score FROM terms GROUP BY ALL),
unrounded_scores AS (SELECT user_id, item_id, sum(rating * cnt) / max(total) AS score FROM terms GROUP BY ALL)"""


def decayed_ratings_cte(ratings_table: str) -> str:
    """Build the ``decayed`` CTE: timestamped ratings decayed with a 90-day half-life from each user's latest rating."""
    return f"""decayed AS (
    SELECT user_id, item_id,
           rating * pow(0.5, (epoch_us(max(rated_at) OVER (PARTITION BY user_id)) - epoch_us(rated_at)) / 864e8 / 90)
           AS rating
    FROM {ratings_table} WHERE rated_at IS NOT NULL)"""


def top_lists_cte(scores_table: str, seen_table: str, length: int = 10) -> str:
    """Build the ``lists`` CTE with each user's top ``length`` items by score, excluding pairs in ``seen_table``."""
    return f"""lists AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank,
           item_id, score
    FROM {scores_table} ANTI JOIN {seen_table} USING (user_id, item_id) QUALIFY rank <= {length})"""


BASE_SCORES_CTE = f"{RATED}, {matrix_cte('rated')}, {scores_cte('rated')}"


def format_double(value: str) -> str:
    """Build a SQL expression that formats a double as its shortest string, such as 5.0, 4.3 or 1.0E7."""
    digits = f"trim(replace(split_part(abs({value})::VARCHAR, 'e', 1), '.', ''), '0')"
    exponent = f"split_part(printf('%.' || (length({digits}) - 1) || 'e', {value}), 'e', 2)::INT"
    return f"""CASE WHEN {value} = 0 OR (abs({value}) >= 1e-3 AND abs({value}) < 1e7) THEN {value}::VARCHAR
        ELSE if({value} < 0, '-', '') || left({digits}, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0')
             || 'E' || {exponent} END"""
