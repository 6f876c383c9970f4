"""DuckDB definitions of the queries in ``files``."""

from cotaste.plans.common_sql import (
    CATALOGUE_CTE,
    LATEST_FILE_TITLES_CTE,
    HISTORY_FILE_CTE,
    MATRIX_FILE_CTE,
    PROFILE_ENTRIES_CTE,
    PROFILE_FILE_CTE,
    RATED,
    RATING_FILE_CTE,
    SCORE_FILE_CTE,
    TITLE_FILE_CTE,
    matrix_cte,
    format_double,
    scores_cte,
    totals_cte,
)

_PROFILE_LINE = f"""row_number() OVER (ORDER BY user_id) AS position,
    user_id || chr(9) || string_agg(item_id || ':' || {format_double("rating")}, ',' ORDER BY item_id, rating) AS line"""
_MATRIX_LINE = """row_number() OVER (ORDER BY item_a || ':' || item_b) AS position,
    item_a || ':' || item_b || chr(9) || cnt AS line"""
_RECOMMENDATION_LINE = f"user_id || chr(9) || coalesce(replace(title, chr(10), ' '), 'null') || ':' || {format_double('score')} AS line"

RECOMMEND_FROM_FILES = f"""
WITH {RATING_FILE_CTE}, {HISTORY_FILE_CTE}, {LATEST_FILE_TITLES_CTE}, {matrix_cte("rating_file")}, {scores_cte("rating_file")}
SELECT user_id, item_id, title, score
FROM scores ANTI JOIN history_file USING (user_id, item_id) LEFT JOIN edition USING (item_id)"""

JOB_PROFILES = f"WITH {RATING_FILE_CTE} SELECT user_id, {_PROFILE_LINE} FROM rating_file GROUP BY user_id"

JOB_COOCCURRENCE = f"""
WITH {PROFILE_ENTRIES_CTE}, {matrix_cte("profile_entries", basket="line_no")} SELECT *, {_MATRIX_LINE} FROM cells"""

JOB_SCORING = f"WITH {RATING_FILE_CTE}, {MATRIX_FILE_CTE}, {scores_cte('rating_file', 'matrix_file')} SELECT * FROM scores"

JOB_RECOMMENDATIONS = f"""
WITH {SCORE_FILE_CTE}, {HISTORY_FILE_CTE}, {LATEST_FILE_TITLES_CTE}
SELECT user_id, item_id, title, score, {_RECOMMENDATION_LINE}
FROM score_file ANTI JOIN history_file USING (user_id, item_id) LEFT JOIN edition USING (item_id)"""

# The rejection reason is free-form text, so this query only identifies which lines are malformed.
MALFORMED_LINES = (
    f"WITH {RATING_FILE_CTE}, {HISTORY_FILE_CTE}, {TITLE_FILE_CTE}, {PROFILE_FILE_CTE}, {MATRIX_FILE_CTE}, {SCORE_FILE_CTE} "
) + " UNION ALL ".join(
    f"SELECT '{feed_type}_lines' AS feed, line_no, line FROM {feed_type}_lines ANTI JOIN {feed_type}_file USING (line_no)"
    for feed_type in ("rating", "history", "title", "profile", "matrix", "score")
)

TYPED_RATING_LINES = (
    f"WITH {RATING_FILE_CTE} SELECT user_id, item_id, rating FROM rating_file"
)

TYPED_HISTORY_LINES = (
    f"WITH {HISTORY_FILE_CTE} SELECT user_id, item_id FROM history_file"
)

TYPED_PROFILE_LINES = (
    f"WITH {PROFILE_FILE_CTE} SELECT user_id, entries FROM profile_file"
)

TYPED_MATRIX_LINES = (
    f"WITH {MATRIX_FILE_CTE} SELECT item_a, item_b, cnt FROM matrix_file"
)

TYPED_SCORE_LINES = (
    f"WITH {SCORE_FILE_CTE} SELECT user_id, item_id, score FROM score_file"
)

TYPED_TITLE_LINES = f"""
WITH {TITLE_FILE_CTE}, places AS (SELECT line_no, row_number() OVER (ORDER BY line_no) AS seq FROM title_lines)
SELECT item_id, title, seq FROM title_file JOIN places USING (line_no)"""

PROFILE_ITEMS = (
    f"WITH {PROFILE_ENTRIES_CTE} SELECT user_id, item_id, rating FROM profile_entries"
)

NORMALIZED_MATRIX = f"""
WITH {MATRIX_FILE_CTE}, {totals_cte("matrix_file")}
SELECT item_a, item_b, cnt, total, cnt / total AS weight
FROM matrix_file JOIN totals ON item_id = item_b WHERE total <> 0"""

PROFILE_LISTING = f"WITH {RATED} SELECT {_PROFILE_LINE} FROM rated GROUP BY user_id"

MATRIX_LISTING = f"WITH {RATED}, {matrix_cte('rated')} SELECT {_MATRIX_LINE} FROM cells"

SCORE_LISTING = f"""
WITH {SCORE_FILE_CTE} SELECT user_id || chr(9) || item_id || ':' || {format_double("score")} AS line FROM score_file"""

RECOMMENDATION_LISTING = f"""
WITH {SCORE_FILE_CTE}, {CATALOGUE_CTE} SELECT {_RECOMMENDATION_LINE} FROM score_file LEFT JOIN catalogue USING (item_id)"""
