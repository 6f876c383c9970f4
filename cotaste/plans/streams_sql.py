"""DuckDB definitions of the final tables produced by the queries in ``streams``."""

from cotaste.plans import steps_sql
from cotaste.plans.common_sql import (
    CURRENT_RATINGS_CTE,
    HISTORY_FILE_CTE,
    MATRIX_FILE_CTE,
    RATED,
    RATING_FILE_CTE,
    SCORE_FILE_CTE,
    WATCHED,
    scores_cte,
)

STREAM_LOAD_RATINGS = f"""
WITH {RATING_FILE_CTE}
SELECT line_no, if(user_id IS NULL, 'quarantined', 'loaded') AS status, user_id, item_id, rating
FROM rating_lines LEFT JOIN rating_file USING (line_no)"""

STREAM_CURRENT_RATINGS = (
    f"WITH {RATED}, {CURRENT_RATINGS_CTE} SELECT * FROM current_ratings"
)

STREAM_USER_PROFILES = steps_sql.USER_PROFILES

STREAM_COOCCURRENCE = steps_sql.COOCCURRENCE

STREAM_SCORING = f"WITH {RATED}, {MATRIX_FILE_CTE}, {scores_cte('rated', 'matrix_file')} SELECT * FROM scores"

STREAM_EXCLUDE_WATCHED = f"""
WITH {SCORE_FILE_CTE}, {HISTORY_FILE_CTE}, best AS (SELECT user_id, item_id, max(score) AS score FROM score_file GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM best ANTI JOIN history_file USING (user_id, item_id) QUALIFY rank <= 10"""

STREAM_TRENDING_ITEMS = f"""
WITH {WATCHED},
viewed AS (SELECT DISTINCT user_id, item_id, watched_at FROM watched WHERE watched_at IS NOT NULL),
counts AS (
    SELECT to_timestamp((floor(epoch_us(watched_at) / 864e8) - back) * 86400) AS window_start, item_id,
           count(*) AS viewings
    FROM viewed, range(7) AS days(back) GROUP BY 1, 2)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY viewings DESC, item_id)::INT AS rank,
       item_id, viewings
FROM counts QUALIFY rank <= 10"""

STREAM_RATED_AFTER_WATCH = f"""
WITH {RATED}
SELECT user_id, item_id, rating, rated_at, max(watched_at) AS watched_at
FROM rated JOIN watches USING (user_id, item_id)
WHERE epoch_us(rated_at) - epoch_us(watched_at) BETWEEN 0 AND 864e8 GROUP BY 1, 2, 3, 4"""
