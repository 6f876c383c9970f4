"""DuckDB definitions of the queries in ``deliveries``; each fully recomputes what its query updates incrementally."""

from cotaste.plans.common_sql import (
    CATALOGUE_CTE,
    CURRENT_RATINGS_CTE,
    LATEST_FILE_TITLES_CTE,
    HISTORY_FILE_CTE,
    LINE_USER_ID_EXPR,
    PROFILE_EXPR,
    PROFILE_ENTRIES_CTE,
    RATED,
    RATING_FILE_CTE,
    WATCHED,
    top_lists_cte,
    matrix_cte,
    scores_cte,
)

UPSERT_RATINGS = f"""
WITH {RATED}, {CURRENT_RATINGS_CTE}, {RATING_FILE_CTE},
delivered AS (SELECT user_id, item_id, arg_max(rating, line_no) AS rating FROM rating_file GROUP BY ALL)
SELECT user_id, item_id, coalesce(d.rating, c.rating) AS rating,
       CASE WHEN c.rating IS NULL THEN 'inserted' WHEN d.rating <> c.rating THEN 'updated' ELSE 'unchanged' END
       AS action
FROM current_ratings c FULL JOIN delivered d USING (user_id, item_id)"""

MERGE_WATCH_HISTORY = f"""
WITH {WATCHED}, {HISTORY_FILE_CTE}
SELECT user_id, item_id, bool_and(delivered) AS is_new
FROM (SELECT user_id, item_id, false AS delivered FROM watched
      UNION ALL SELECT user_id, item_id, true FROM history_file)
GROUP BY ALL"""

MERGE_TITLES = f"""
WITH {CATALOGUE_CTE}, {LATEST_FILE_TITLES_CTE}
SELECT item_id, coalesce(e.title, c.title) AS title, c.title AS old_title,
       CASE WHEN c.title IS NULL THEN 'inserted' WHEN e.title <> c.title THEN 'updated' ELSE 'unchanged' END AS action
FROM catalogue c FULL JOIN edition e USING (item_id)"""

MERGE_PROFILES = f"""
WITH {PROFILE_ENTRIES_CTE}, {RATING_FILE_CTE}
SELECT user_id, {PROFILE_EXPR} AS entries, count(*) FILTER (delivered) AS added
FROM (SELECT *, false AS delivered FROM profile_entries UNION ALL SELECT *, true FROM rating_file) GROUP BY user_id"""

UPDATE_COOCCURRENCE = f"""
WITH {RATED}, {RATING_FILE_CTE},
everything AS (SELECT user_id, item_id FROM rated UNION ALL SELECT user_id, item_id FROM rating_file),
{matrix_cte("rated", "earlier")}, {matrix_cte("everything", "later")}
SELECT item_a, item_b, later.cnt, later.cnt - coalesce(earlier.cnt, 0) AS added
FROM later LEFT JOIN earlier USING (item_a, item_b)"""

EXPIRE_COOCCURRENCE = f"""
WITH {RATED},
remaining AS (SELECT * FROM rated WHERE rated_at IS NULL OR rated_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
{matrix_cte("rated", "earlier")}, {matrix_cte("remaining", "later")}
SELECT item_a, item_b, later.cnt, earlier.cnt - later.cnt AS removed FROM later JOIN earlier USING (item_a, item_b)"""


def _unrated_lists_subquery(ratings_table: str) -> str:
    return f"(WITH {matrix_cte(ratings_table)}, {scores_cte(ratings_table)}, {top_lists_cte('scores', ratings_table)} SELECT * FROM lists)"


REFRESH_RECOMMENDATIONS = f"""
WITH {RATED}, earlier AS (SELECT * FROM rated WHERE received_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'),
o AS {_unrated_lists_subquery("earlier")}, n AS {_unrated_lists_subquery("rated")}
SELECT user_id, rank, o.item_id AS old_item_id, n.item_id AS new_item_id
FROM o FULL JOIN n USING (user_id, rank) WHERE o.item_id IS DISTINCT FROM n.item_id"""

ERASURE_RECEIPT = f"""
WITH {RATING_FILE_CTE}, {HISTORY_FILE_CTE},
held AS (
    SELECT user_id, 'ratings' AS dataset, received_at FROM ratings
    UNION ALL SELECT user_id, 'watches', received_at FROM watches
    UNION ALL SELECT {LINE_USER_ID_EXPR}, 'profile_lines', NULL FROM profile_lines
    UNION ALL SELECT {LINE_USER_ID_EXPR}, 'score_lines', NULL FROM score_lines),
active AS (
    SELECT user_id FROM held WHERE received_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    UNION SELECT user_id FROM rating_file UNION SELECT user_id FROM history_file)
SELECT user_id, dataset, count(*) AS erased_rows
FROM held ANTI JOIN active USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL"""
