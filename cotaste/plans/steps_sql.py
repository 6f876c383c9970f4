"""DuckDB definitions of the queries in ``steps``."""

from cotaste.plans.common_sql import (
    CATALOGUE_CTE,
    MATRIX_FILE_CTE,
    BASE_SCORES_CTE,
    PROFILE_EXPR,
    PROFILE_ENTRIES_CTE,
    RATED,
    RATING_FILE_CTE,
    SCORE_FILE_CTE,
    WATCHED,
    matrix_cte,
    scores_cte,
    totals_cte,
)

_STORED_TERMS_CTE = (
    f"{RATING_FILE_CTE}, {MATRIX_FILE_CTE}, {scores_cte('rating_file', 'matrix_file')}"
)

RATING_ENTRIES = f"WITH {RATED} SELECT user_id, {{'item_id': item_id, 'rating': rating}} AS entry FROM rated"

USER_PROFILES = f"WITH {RATED} SELECT user_id, {PROFILE_EXPR} AS entries, count(*) AS entry_count FROM rated GROUP BY ALL"

WATCH_LISTS = f"""
WITH {WATCHED}
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, count(DISTINCT item_id) AS distinct_items
FROM watched GROUP BY ALL"""

LATEST_TITLES = f"WITH {CATALOGUE_CTE} SELECT * FROM catalogue"

ITEM_PAIRS = f"""
WITH {PROFILE_ENTRIES_CTE}, {matrix_cte("profile_entries", basket="line_no")} SELECT * FROM cells WHERE item_a <= item_b"""

COOCCURRENCE = f"WITH {RATED}, {matrix_cte('rated')} SELECT * FROM cells"

ITEM_TOTALS = f"""
WITH {RATED}, {matrix_cte("rated")}
SELECT item_a AS item_id, sum(cnt)::BIGINT AS total, max(cnt) FILTER (item_a = item_b) AS diagonal
FROM cells GROUP BY ALL"""

CELLS_WITH_TOTALS = f"""
WITH {RATED}, {matrix_cte("rated")}, {totals_cte("cells")}
SELECT item_a, item_b, cnt, total FROM cells JOIN totals ON item_id = item_b"""

ITEM_NEIGHBORS = f"""
WITH {MATRIX_FILE_CTE}
SELECT item_a AS item_id, list({{'item_id': item_b, 'cnt': cnt}} ORDER BY item_b, cnt) AS neighbors,
       sum(cnt)::BIGINT AS total
FROM matrix_file GROUP BY item_a"""

CANDIDATE_CELLS = f"""
WITH {RATING_FILE_CTE}, {MATRIX_FILE_CTE}
SELECT user_id, item_a AS source_item, item_b AS item_id, rating, cnt
FROM rating_file r JOIN matrix_file ON item_a = r.item_id"""

SCORE_TERMS = f"WITH {_STORED_TERMS_CTE} SELECT * EXCLUDE (term), (term * 100)::BIGINT AS term_hundredths FROM terms"

WEIGHTED_TERMS = f"WITH {_STORED_TERMS_CTE} SELECT user_id, source_item, item_id, raw_term FROM terms"

ROUNDED_TERMS = f"WITH {_STORED_TERMS_CTE} SELECT user_id, source_item, item_id, term::DOUBLE AS term FROM terms"

USER_ITEM_SCORES = f"WITH {BASE_SCORES_CTE} SELECT * FROM scores"

UNWATCHED_SCORES = f"""
WITH {SCORE_FILE_CTE}, {WATCHED}
SELECT user_id, item_id, score FROM score_file ANTI JOIN watched USING (user_id, item_id)"""

TITLED_SCORES = f"""
WITH {SCORE_FILE_CTE}, {CATALOGUE_CTE}
SELECT user_id, item_id, score, title FROM score_file LEFT JOIN catalogue USING (item_id)"""

POSITIONS_BY_USER = f"""
WITH {RATED}
SELECT user_id, item_id, row_number() OVER (ORDER BY user_id, item_id) AS position FROM rated GROUP BY 1, 2"""

POSITIONS_BY_PAIR_KEY = f"""
WITH {RATED}
SELECT user_id, item_id, row_number() OVER (ORDER BY user_id || ':' || item_id) AS position FROM rated GROUP BY 1, 2"""
