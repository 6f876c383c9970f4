"""DuckDB definitions of the queries in ``lists``."""

from cotaste.plans.common_sql import (
    CATALOGUE_CTE,
    HISTORY_FILE_CTE,
    BASE_SCORES_CTE,
    RATED,
    RATER_OVERLAPS_CTE,
    RATING_FILE_CTE,
    WATCHED,
    decayed_ratings_cte,
    top_lists_cte,
    matrix_cte,
    scores_cte,
)

RECOMMEND = f"""
WITH {BASE_SCORES_CTE}, {CATALOGUE_CTE}
SELECT user_id, item_id, title, score
FROM scores ANTI JOIN watches USING (user_id, item_id) LEFT JOIN catalogue USING (item_id)"""

TOP_RECOMMENDATIONS = f"""
WITH {BASE_SCORES_CTE}, {CATALOGUE_CTE}, {top_lists_cte("scores", "watches")}
SELECT user_id, rank, item_id, score, title FROM lists LEFT JOIN catalogue USING (item_id)"""

TOP_RECOMMENDATIONS_UNROUNDED = f"WITH {BASE_SCORES_CTE}, {top_lists_cte('unrounded_scores', 'watches')} SELECT * FROM lists"

EXPLAIN_RECOMMENDATIONS = f"""
WITH {BASE_SCORES_CTE}, {top_lists_cte("scores", "watches")},
contributions AS (
    SELECT user_id, item_id, score, source_item, sum(term)::DOUBLE AS contribution
    FROM lists JOIN terms USING (user_id, item_id) GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS source_count FROM contributions
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY contribution DESC, source_item) = 1"""

RECOMMEND_FOR_NEW_RATINGS = f"""
WITH {RATED}, {RATING_FILE_CTE}, {HISTORY_FILE_CTE}, {matrix_cte("rated")}, {scores_cte("rating_file")},
{top_lists_cte("scores", "history_file")}
SELECT * FROM lists"""

RECOMMEND_PRUNED_MATRIX = f"""
WITH {RATED}, {matrix_cte("rated")},
pruned AS (
    SELECT * FROM cells WHERE item_a <> item_b
    QUALIFY row_number() OVER (PARTITION BY item_a ORDER BY cnt DESC, item_b) <= 20),
{scores_cte("rated", "pruned", totals_from="cells")}
SELECT * FROM scores ANTI JOIN watches USING (user_id, item_id)"""

RECOMMEND_FROM_WATCHES = f"""
WITH {WATCHED}, viewings AS (SELECT DISTINCT user_id, item_id, 1::DOUBLE AS rating FROM watched),
{matrix_cte("viewings")}, {scores_cte("viewings")}, {top_lists_cte("unrounded_scores", "viewings")}
SELECT * FROM lists"""

RECOMMEND_TIME_DECAYED = f"""
WITH {RATED}, {decayed_ratings_cte("rated")},
{matrix_cte("decayed")}, {scores_cte("decayed")}, {top_lists_cte("unrounded_scores", "decayed")}
SELECT * FROM lists"""

RECOMMEND_WITH_FALLBACK = f"""
WITH {BASE_SCORES_CTE}, {top_lists_cte("scores", "watches")},
users AS (SELECT user_id FROM ratings UNION SELECT user_id FROM watches),
short AS (SELECT user_id FROM users WHERE user_id IS NOT NULL EXCEPT SELECT user_id FROM lists WHERE rank = 10),
chart AS (SELECT item_id, count(DISTINCT user_id) AS raters FROM rated GROUP BY ALL),
offers AS (
    SELECT user_id, item_id, score, 'personal' AS source, score AS merit FROM lists
    UNION ALL
    SELECT user_id, item_id, NULL, 'popular', raters
    FROM (FROM short, chart) ANTI JOIN watches USING (user_id, item_id) ANTI JOIN lists USING (user_id, item_id))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY source, merit DESC, item_id)::INT AS rank,
       item_id, score, source
FROM offers QUALIFY rank <= 10"""

ITEM_AUDIENCES = f"""
WITH {BASE_SCORES_CTE}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank, user_id, score
FROM scores ANTI JOIN watches USING (user_id, item_id) QUALIFY rank <= 100"""

_GREEDY_PICK_CTES = ", ".join(
    f"""pick_{rank} AS (
    SELECT user_id, {rank} AS rank, item_id, score FROM pool_{rank}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(score * (1 - closeness), 9) DESC, item_id) = 1),
pool_{rank + 1} AS (
    SELECT p.user_id, p.item_id, p.score, greatest(p.closeness, coalesce(o.jaccard, 0)) AS closeness
    FROM pool_{rank} p JOIN pick_{rank} k ON k.user_id = p.user_id AND k.item_id <> p.item_id
    LEFT JOIN rater_overlaps o ON o.item_a = p.item_id AND o.item_b = k.item_id)"""
    for rank in range(1, 6)
)

DIVERSIFY_RECOMMENDATIONS = f"""
WITH {BASE_SCORES_CTE}, {RATER_OVERLAPS_CTE}, {top_lists_cte("scores", "rated", 20)},
pool_1 AS (SELECT user_id, item_id, score, 0::DOUBLE AS closeness FROM lists), {_GREEDY_PICK_CTES}
FROM pick_1 UNION ALL FROM pick_2 UNION ALL FROM pick_3 UNION ALL FROM pick_4 UNION ALL FROM pick_5"""

# Greedy allocation: a pair is granted once its rank among the remaining candidates is within both the
# per-user limit and the item's quota. It is dropped once other granted pairs exhaust either one.
ALLOCATE_RECOMMENDATIONS = f"""
WITH RECURSIVE {BASE_SCORES_CTE},
quotas AS (SELECT item_id, count(DISTINCT user_id) AS quota FROM rated GROUP BY ALL),
live AS (
    SELECT 0 AS step, user_id, item_id, score, quota
    FROM scores ANTI JOIN watches USING (user_id, item_id) JOIN quotas USING (item_id)
    UNION ALL
    SELECT step + 1, user_id, item_id, score, quota
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) <= 3
                    AND row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id) <= quota AS granted
          FROM live)
    QUALIFY NOT bool_and(granted) OVER () AND (granted OR count_if(granted) OVER (PARTITION BY user_id) < 3
                                                          AND count_if(granted) OVER (PARTITION BY item_id) < quota))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM (FROM live QUALIFY step = max(step) OVER ())"""

ONBOARDING_ITEMS = f"""
WITH RECURSIVE {WATCHED},
uncovered AS (
    SELECT DISTINCT 1 AS rank, user_id, item_id FROM watched
    UNION ALL
    SELECT rank + 1, user_id, item_id
    FROM (SELECT *, item_id = first_value(item_id) OVER (ORDER BY users DESC, item_id) AS picked
          FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS users FROM uncovered WHERE rank < 30))
    QUALIFY NOT bool_or(picked) OVER (PARTITION BY user_id)),
picks AS (
    SELECT rank, item_id, count(*) AS new_users FROM uncovered GROUP BY rank, item_id
    QUALIFY row_number() OVER (PARTITION BY rank ORDER BY new_users DESC, item_id) = 1)
SELECT *, covered_users / (SELECT count(DISTINCT user_id) FROM watched) AS coverage
FROM (SELECT *, sum(new_users) OVER (ORDER BY rank)::BIGINT AS covered_users FROM picks)"""
