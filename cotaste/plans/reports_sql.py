"""DuckDB definitions of the exact queries in ``reports``."""

from cotaste.plans.common_sql import (
    CATALOGUE_CTE,
    CURRENT_RATINGS_CTE,
    HISTORY_FILE_CTE,
    MATRIX_FILE_CTE,
    BASE_SCORES_CTE,
    RATED,
    RATING_FILE_CTE,
    SCORE_FILE_CTE,
    TITLE_FILE_CTE,
    TRAINING_CUTOFF,
    WATCHED,
    decayed_ratings_cte,
    top_lists_cte,
    matrix_cte,
    scores_cte,
    totals_cte,
)

_BACKTEST_CTE = f"""{RATED},
train AS (SELECT * FROM rated WHERE rated_at < {TRAINING_CUTOFF}),
test AS (SELECT * FROM rated WHERE rated_at >= {TRAINING_CUTOFF}),
{matrix_cte("train")}"""

DAILY_RATING_REPORT = """
WITH marked AS (
    SELECT *, coalesce(user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating), false) AS usable,
           row_number() OVER (PARTITION BY user_id, item_id, rating, rated_at ORDER BY received_at) AS arrival
    FROM ratings)
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS total_rows,
       count(*) FILTER (NOT usable) AS unusable,
       count(*) FILTER (usable AND (rating < 0.5 OR rating > 5)) AS out_of_range,
       count(*) FILTER (usable AND epoch_us(received_at) - epoch_us(rated_at) > 864e8) AS late,
       count(*) FILTER (usable AND arrival > 1) AS resent
FROM marked GROUP BY 1"""

AUDIT_STORED_MATRIX = f"""
WITH {MATRIX_FILE_CTE},
cells AS (
    SELECT item_a, item_b, sum(cnt)::BIGINT AS cnt, count(*) AS copies, min(cnt) AS lowest
    FROM matrix_file GROUP BY 1, 2),
checked AS (
    SELECT c.item_a, c.item_b,
           unnest([if(c.copies > 1, 'repeated', NULL), if(c.lowest <= 0, 'not_positive', NULL),
                   if(m.cnt IS NULL, 'no_mirror', NULL), if(m.cnt <> c.cnt, 'asymmetric', NULL)]) AS problem,
           c.cnt, m.cnt AS mirror_cnt
    FROM cells c LEFT JOIN cells m ON m.item_a = c.item_b AND m.item_b = c.item_a)
SELECT * FROM checked WHERE problem IS NOT NULL"""

MATRIX_DRIFT = f"""
WITH {RATED}, {MATRIX_FILE_CTE}, {matrix_cte("rated")},
kept AS (SELECT item_a, item_b, sum(cnt) AS cnt FROM matrix_file WHERE cnt > 0 GROUP BY 1, 2),
s AS (SELECT *, sum(cnt) OVER (PARTITION BY item_a) AS total FROM kept),
f AS (SELECT *, sum(cnt) OVER (PARTITION BY item_a) AS total FROM cells)
SELECT item_a AS item_id, max(s.total)::BIGINT AS stored_total, max(f.total)::BIGINT AS fresh_total,
       CASE WHEN stored_total + fresh_total IS NOT NULL
            THEN sum(abs(coalesce(s.cnt / s.total, 0) - coalesce(f.cnt / f.total, 0))) / 2 END AS distance
FROM s FULL JOIN f USING (item_a, item_b) GROUP BY 1"""

MISSING_REFERENCES = f"""
WITH {RATING_FILE_CTE}, {MATRIX_FILE_CTE}, {SCORE_FILE_CTE}, {HISTORY_FILE_CTE}, {TITLE_FILE_CTE}, {totals_cte("matrix_file")}
SELECT problem, id, count(*) AS line_count FROM (
    SELECT 'no_matrix_row' AS problem, item_id AS id FROM rating_file ANTI JOIN totals USING (item_id)
    UNION ALL SELECT 'no_total', item_b FROM matrix_file ANTI JOIN totals ON item_id = item_b AND total <> 0
    UNION ALL SELECT 'no_history', user_id FROM score_file ANTI JOIN history_file USING (user_id)
    UNION ALL SELECT 'no_title', item_id FROM score_file ANTI JOIN title_file USING (item_id))
GROUP BY ALL"""

ITEM_RATING_STATS = f"""
WITH {RATED}, {WATCHED}, {CATALOGUE_CTE},
r AS (
    SELECT item_id, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating,
           median(rating) AS median_rating
    FROM rated GROUP BY ALL),
w AS (SELECT item_id, count(DISTINCT user_id) AS users FROM watched GROUP BY ALL)
SELECT item_id, title, coalesce(r.ratings, 0) AS rating_count, coalesce(r.users, 0) AS raters,
       coalesce(w.users, 0) AS viewers, mean_rating, median_rating
FROM r FULL JOIN w USING (item_id) LEFT JOIN catalogue USING (item_id)"""

USER_FANOUT = f"""
WITH {RATED}, {matrix_cte("rated")}, degrees AS (SELECT item_a AS item_id, count(*) AS degree FROM cells GROUP BY 1)
SELECT user_id, count(*) AS rating_count, count(DISTINCT item_id) AS distinct_items, count(*) * count(*) AS pair_count,
       pair_count / sum(count(*) * count(*)) OVER () AS pair_share, sum(degree)::BIGINT AS term_count
FROM rated JOIN degrees USING (item_id) GROUP BY user_id"""

ROUNDING_LOSS = f"""
WITH {BASE_SCORES_CTE}
SELECT item_id, count(*) AS terms, count(*) FILTER (raw_term <> 0 AND term = 0) AS zeroed_terms,
       sum(raw_term) AS raw_sum, sum(term)::DOUBLE AS rounded_sum
FROM terms GROUP BY item_id"""

ITEM_EXPOSURE = f"""
WITH {BASE_SCORES_CTE}, {top_lists_cte("scores", "watches")},
audiences AS (SELECT item_id, count(DISTINCT user_id) AS raters FROM rated GROUP BY ALL)
SELECT item_id, raters, count(rank) AS lists, avg(rank) AS mean_rank
FROM audiences LEFT JOIN lists USING (item_id) GROUP BY 1, 2"""

HOLDOUT_SPLIT = f"""
WITH {RATED}, {CURRENT_RATINGS_CTE}
SELECT *, if(count(*) OVER (PARTITION BY user_id) > 1
             AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, item_id DESC) = 1,
             'test', 'train') AS split
FROM current_ratings"""


def _metrics_query(ctes: str, scores_table: str) -> str:
    """Build the backtest metrics query for ``scores_table``, which must be defined in ``ctes``."""
    return f"""
WITH {_BACKTEST_CTE}, {ctes}, {top_lists_cte(scores_table, "train")},
targets AS (
    SELECT DISTINCT user_id, item_id FROM test ANTI JOIN train USING (user_id, item_id)
    WHERE user_id IN (SELECT user_id FROM train)),
depths AS (SELECT unnest([1, 5, 10]) AS k),
per_user AS (
    SELECT k, user_id, count(*) AS wanted, count(*) FILTER (rank <= k) AS hits
    FROM (FROM targets LEFT JOIN lists USING (user_id, item_id)), depths GROUP BY 1, 2)
SELECT k, count(user_id) AS user_count, avg(hits / k) AS "precision", avg(hits / wanted) AS recall,
       avg(sign(hits)) AS hit_rate
FROM depths LEFT JOIN per_user USING (k) GROUP BY k"""


_POPULARITY_CTE = """popularity AS (
    FROM (SELECT DISTINCT user_id FROM train SEMI JOIN test USING (user_id)),
         (SELECT item_id, count(DISTINCT user_id) AS score FROM train GROUP BY ALL))"""

RANKING_METRICS = _metrics_query(scores_cte("train"), "scores")

COMPARE_SCORING_RULES = f"""
SELECT 'rounded' AS rule, * FROM ({RANKING_METRICS})
UNION ALL SELECT 'unrounded', * FROM ({_metrics_query(scores_cte("train"), "unrounded_scores")})
UNION ALL SELECT 'time_decayed', *
          FROM ({_metrics_query(decayed_ratings_cte("train") + ", " + scores_cte("decayed"), "unrounded_scores")})
UNION ALL SELECT 'popularity', * FROM ({_metrics_query(_POPULARITY_CTE, "popularity")})"""

PREDICT_RATINGS_NEIGHBORS = f"""
WITH {_BACKTEST_CTE},
wanted AS (SELECT user_id, item_id, avg(rating) AS actual FROM test GROUP BY ALL),
weighted AS (
    SELECT user_id, item_b AS item_id, sum(rating * cnt) / sum(cnt) AS estimate
    FROM train t JOIN cells ON item_a = t.item_id AND item_a <> item_b GROUP BY 1, 2),
means AS (SELECT item_id, avg(rating) AS item_mean FROM train GROUP BY ALL)
SELECT user_id, item_id, actual, coalesce(estimate, item_mean, (SELECT avg(rating) FROM train)) AS predicted,
       CASE WHEN estimate IS NOT NULL THEN 'neighbors' WHEN item_mean IS NOT NULL THEN 'item_mean'
            ELSE 'global_mean' END AS source
FROM wanted LEFT JOIN weighted USING (user_id, item_id) LEFT JOIN means USING (item_id)"""

HEAVY_PAIRS = f"""
WITH {RATED}, {matrix_cte("rated")}
SELECT item_a, item_b, cnt AS estimate FROM cells WHERE item_a < item_b QUALIFY cnt * 2000 >= sum(cnt) OVER ()"""

SCORES_ON_ARRIVAL = f"""
WITH {RATED},
growth AS (
    SELECT a.item_id AS source_item, b.item_id, greatest(a.received_at, b.received_at) AS since, count(*) AS step
    FROM rated a JOIN rated b USING (user_id) GROUP BY ALL),
cells AS (SELECT *, sum(step) OVER (PARTITION BY source_item, item_id ORDER BY since)::BIGINT AS cnt FROM growth),
totals AS (
    SELECT item_id, since, sum(sum(step)) OVER (PARTITION BY item_id ORDER BY since)::BIGINT AS total
    FROM growth GROUP BY item_id, since),
firsts AS (
    SELECT f.*, coalesce(total, 0) AS item_total
    FROM (SELECT user_id, item_id, min(received_at) AS received_at FROM rated GROUP BY ALL) f
    ASOF LEFT JOIN totals t ON t.item_id = f.item_id AND f.received_at > t.since),
pasts AS (
    SELECT f.*, r.item_id AS source_item, r.rating
    FROM firsts f LEFT JOIN rated r ON r.user_id = f.user_id AND r.received_at < f.received_at)
SELECT user_id, p.item_id, received_at, count(rating) AS prior_ratings, item_total,
       sum(printf('%.2f', (rating * cnt) / item_total)::DECIMAL(30, 2))::DOUBLE AS score
FROM pasts p ASOF LEFT JOIN cells c
    ON c.source_item = p.source_item AND c.item_id = p.item_id AND p.received_at > c.since
GROUP BY ALL"""
