"""DuckDB definitions of the queries in ``graphs`` that have exact results."""

from cotaste.plans.common_sql import RATED, RATER_OVERLAPS_CTE

ITEM_COMPONENTS = f"""
WITH RECURSIVE {RATED}, {RATER_OVERLAPS_CTE},
reached(origin, item_id) AS (
    SELECT item_id, item_id FROM audiences
    WHERE item_id NOT IN (SELECT item_a FROM rater_overlaps WHERE item_b < item_a)
    UNION
    SELECT origin, item_b FROM reached JOIN rater_overlaps ON item_a = item_id WHERE item_b > origin)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT item_id, min(origin) AS component_id FROM reached GROUP BY ALL)"""

_LABEL_PROPAGATION_CTES = ", ".join(
    f"""labels_{iteration} AS (
    SELECT item_a AS item_id, label FROM rater_overlaps JOIN labels_{iteration - 1} l ON l.item_id = item_b GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY item_a ORDER BY sum(common_users) DESC, label) = 1)"""
    for iteration in range(1, 11)
)

ITEM_COMMUNITIES = f"""
WITH {RATED}, {RATER_OVERLAPS_CTE}, labels_0 AS (SELECT item_id, item_id AS label FROM audiences), {_LABEL_PROPAGATION_CTES}
SELECT *, count(*) OVER (PARTITION BY community_id) AS community_size
FROM (SELECT item_id, coalesce(label, item_id) AS community_id FROM audiences LEFT JOIN labels_10 USING (item_id))"""

DENSE_RATING_CORE = f"""
WITH RECURSIVE {RATED},
peeled(step, user_id, item_id, rating_count, settled) AS (
    SELECT 0, user_id, item_id, count(*), false FROM rated GROUP BY user_id, item_id
    UNION ALL
    SELECT step + 1, user_id, item_id, rating_count, bool_and(enough) OVER ()
    FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id)) >= 5 AS enough
          FROM peeled WHERE NOT settled)
    QUALIFY enough)
SELECT user_id, item_id, rating_count FROM peeled WHERE settled"""
