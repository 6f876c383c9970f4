"""DuckDB definitions of the exact queries in ``related``."""

from cotaste.plans.common_sql import (
    CATALOGUE_CTE,
    CURRENT_RATINGS_CTE,
    RATED,
    RATER_OVERLAPS_CTE,
    WATCHED,
    matrix_cte,
    totals_cte,
)

SIMILAR_ITEMS = f"""
WITH {RATED}, {RATER_OVERLAPS_CTE}, {CATALOGUE_CTE}
SELECT item_a AS item_id, row_number() OVER (PARTITION BY item_a ORDER BY jaccard DESC, item_b)::INT AS rank,
       item_b AS neighbor_id, title AS neighbor_title, common_users, jaccard
FROM rater_overlaps LEFT JOIN catalogue c ON c.item_id = item_b QUALIFY rank <= 10"""

ITEM_RATING_SIMILARITY = f"""
WITH {RATED}, {CURRENT_RATINGS_CTE}
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS common_users,
       sum(a.rating * b.rating) / nullif(sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating)), 0) AS cosine,
       CASE WHEN count(DISTINCT a.rating) > 1 AND count(DISTINCT b.rating) > 1 THEN corr(a.rating, b.rating) END
       AS pearson
FROM current_ratings a JOIN current_ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING common_users >= 5"""

SIGNIFICANT_ITEM_PAIRS = f"""
WITH {RATED}, {RATER_OVERLAPS_CTE},
user_groups AS (
    SELECT item_a, item_b, common_users, common_users * n / (raters_a * raters_b) AS lift,
           unnest([common_users, raters_a - common_users, raters_b - common_users,
                   n - raters_a - raters_b + common_users]) AS observed,
           unnest([raters_a * raters_b, raters_a * (n - raters_b), (n - raters_a) * raters_b,
                   (n - raters_a) * (n - raters_b)]) / n AS expected
    FROM rater_overlaps, (SELECT count(DISTINCT user_id) AS n FROM pairs) WHERE item_a < item_b)
SELECT item_a, item_b, common_users, lift, 2 * sum(observed * ln(observed / expected)) AS llr
FROM user_groups WHERE observed > 0 AND lift > 1 GROUP BY 1, 2, 3, 4 HAVING llr >= 10.83"""

_ITEMSET_LEVEL_CTES = ", ".join(
    f"""held_{size} AS (
    SELECT h.user_id, list_append(h.items, p.item_id) AS items
    FROM held_{size - 1} h JOIN pairs p ON p.user_id = h.user_id WHERE coalesce(p.item_id > h.items[-1], true)
    QUALIFY count(*) OVER (PARTITION BY h.items, p.item_id) >= (SELECT greatest(5, count(*) / 200) FROM held_0))"""
    for size in range(1, 5)
)

ASSOCIATION_RULES = f"""
WITH {RATED}, pairs AS (SELECT DISTINCT user_id, item_id FROM rated),
held_0 AS (SELECT DISTINCT user_id, []::BIGINT[] AS items FROM pairs), {_ITEMSET_LEVEL_CTES},
itemsets AS (
    SELECT items, count(*) AS support
    FROM (FROM held_1 UNION ALL FROM held_2 UNION ALL FROM held_3 UNION ALL FROM held_4) GROUP BY ALL),
rules AS (
    SELECT *, [item FOR item IN items IF item <> consequent] AS given
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets WHERE len(items) > 1))
SELECT array_to_string(given, ',') AS antecedent, consequent, r.support, r.support / g.support AS confidence,
       confidence * (SELECT count(*) FROM held_0) / c.support AS lift
FROM rules r JOIN itemsets g ON g.items = given JOIN itemsets c ON c.items = [consequent] WHERE confidence >= 0.25"""

NEXT_WATCH_TRANSITIONS = f"""
WITH {WATCHED},
steps AS (
    SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY watched_at, item_id) AS next_item_id
    FROM (SELECT DISTINCT user_id, item_id, watched_at FROM watched WHERE watched_at IS NOT NULL))
SELECT item_id, next_item_id, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS probability
FROM steps WHERE item_id <> next_item_id GROUP BY 1, 2"""

SESSION_COOCCURRENCE = f"""
WITH {WATCHED},
pauses AS (
    SELECT *, epoch_us(watched_at) - epoch_us(lag(watched_at) OVER (PARTITION BY user_id ORDER BY watched_at)) AS pause
    FROM watched WHERE watched_at IS NOT NULL),
sittings AS (
    SELECT DISTINCT user_id, item_id,
           count(*) FILTER (pause > 108e8) OVER (PARTITION BY user_id ORDER BY watched_at) AS sitting
    FROM pauses)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS sessions, count(DISTINCT user_id) AS user_count
FROM sittings a JOIN sittings b USING (user_id, sitting) WHERE a.item_id < b.item_id GROUP BY 1, 2"""

BOUGHT_TOGETHER = f"""
WITH bought AS (SELECT l_orderkey, l_partkey AS item_id FROM lineitem WHERE l_partkey IS NOT NULL),
{matrix_cte("bought", basket="l_orderkey")}, {totals_cte("cells")}
SELECT item_a AS item_id, row_number() OVER (PARTITION BY item_a ORDER BY cnt / total DESC, item_b)::INT AS rank,
       item_b AS neighbor_id, p_name AS neighbor_name, cnt, cnt / total AS weight
FROM cells JOIN totals t ON t.item_id = item_b LEFT JOIN part ON p_partkey = item_b
WHERE item_a <> item_b QUALIFY rank <= 5"""
