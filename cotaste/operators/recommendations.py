"""Turn scores into recommendations: filtering, titles, ranking, fallback, explanations and diversification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste import schemas
from cotaste.frames import ITEM_PAIR_KEYS, USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.functions.numbers import rounded_sort_key
from cotaste.operators.matrix import symmetrize
from cotaste.operators.ratings import (
    count_users_per_item,
    distinct_pairs,
    drop_null_ids,
    usable_ratings,
)
from cotaste.operators.scoring import Scorer
from cotaste.operators.titles import join_titles
from cotaste.scaling.groups import split_heavy_groups
from cotaste.scaling.joins import (
    join_with_hot_keys,
    single_pass_join,
    lookup_join,
    select_hot_keys,
)
from cotaste.scaling.pairs import max_light_group_size
from cotaste.scaling.ranking import top_per_group, with_position
from cotaste.scaling.staging import Staged, stage

LIST_COLUMNS = ["user_id", "rank", "item_id", "score"]
_SIMILAR_ITEM_COLUMNS = ("alike.item_id AS others", "alike.jaccard AS jaccards")


def recommend(
    ratings: DataFrame, titles: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Run the full recommender, returning (user_id, item_id, title, score) for every scored pair not in ``history``.

    Inputs must have the columns of ``schemas.RATINGS``, ``TITLES`` and ``HISTORY``, or ``SchemaError`` is
    raised. ``history`` defaults to the ratings. The result is neither ranked nor truncated.
    """
    ratings = usable_ratings(
        schemas.enforce_schema(ratings, schemas.RATINGS, "ratings")
    )
    titles = schemas.enforce_schema(titles, schemas.TITLES, "titles")
    history = (
        ratings
        if history is None
        else drop_null_ids(schemas.enforce_schema(history, schemas.HISTORY, "history"))
    )
    scores = Scorer.from_ratings(ratings).scores(ratings, seen=history)
    return join_titles(scores, titles, demand=ratings).select(
        *USER_ITEM_KEYS, "title", "score"
    )


def exclude_watched(scores: DataFrame | Staged, history: DataFrame) -> DataFrame:
    """Drop materialized ``scores`` whose user-item pair is in ``history``. Users without history keep all scores."""
    return lookup_join(
        scores, distinct_pairs(history), USER_ITEM_KEYS, "left_anti", rescan=True
    )


def top_items(scores: DataFrame, count: int = 10) -> DataFrame:
    """Return each user's top ``count`` items. Scores are compared to nine decimals and ties go to the smaller id."""
    with_sort_key = scores.selectExpr("*", f"{rounded_sort_key('score')} AS merit")
    return top_per_group(with_sort_key, "user_id", "merit DESC, item_id", count).select(
        *LIST_COLUMNS
    )


def recommend_top_items(
    ratings: DataFrame, seen: DataFrame, count: int = 10
) -> DataFrame:
    """Return each user's top ``count`` items not in ``seen``, scored with the co-occurrence matrix of ``ratings``."""
    return top_items(Scorer.from_ratings(ratings).scores(ratings, seen), count)


def top_users_per_item(scores: DataFrame, count: int = 100) -> DataFrame:
    """Return each item's ``count`` highest-scoring users. Ties go to the smaller id."""
    return top_per_group(scores, "item_id", "score DESC, user_id", count).select(
        "item_id", "rank", "user_id", "score"
    )


def fill_with_popular(
    recommendations: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    seen: DataFrame,
    count: int = 10,
) -> DataFrame:
    """Pad the list of every user in ``users`` to ``count`` items with the most popular items they have not seen.

    ``source`` distinguishes 'personal' rows from 'popular' ones, which have a null score.

    This avoids a cross join of users with the popularity ranking. A user's first available positions must lie within
    ``count`` of the start of the ranking or of a position excluded for that user, so only those are checked.
    """
    recommendations = stage(recommendations).frame
    list_lengths = aggregate_by(
        union_by_name(users.select("user_id"), recommendations),
        "user_id",
        listed="count(rank)",
    )
    users_to_fill = stage(list_lengths, keep=f"listed < {count}")
    popularity = stage(count_users_per_item(ratings, "raters")).frame
    popularity_ranking = stage(
        with_position(popularity, F.desc("raters"), "item_id").select(
            "item_id", "position"
        )
    )

    excluded_pairs = lookup_join(
        union_by_name(
            seen.select(*USER_ITEM_KEYS), recommendations.select(*USER_ITEM_KEYS)
        ),
        users_to_fill,
        "user_id",
    ).distinct()
    excluded_positions = union_by_name(
        lookup_join(excluded_pairs, popularity_ranking, "item_id"),
        users_to_fill.frame.selectExpr("*", "0L AS position"),
    )
    candidate_positions = excluded_positions.selectExpr(
        "user_id",
        "listed",
        f"posexplode(sequence(position, position + {count})) AS (step, position)",
    )
    available_positions = aggregate_by(
        candidate_positions, ["user_id", "listed", "position"], is_free="min(step) > 0"
    ).where("is_free")
    selected_positions = top_per_group(
        available_positions, "user_id", "position", count
    ).where(f"listed + rank <= {count}")
    fallback_items = lookup_join(
        selected_positions, popularity_ranking, "position"
    ).selectExpr(
        "user_id", "int(listed + rank) AS rank", "item_id", "'popular' AS source"
    )
    return union_by_name(
        recommendations.selectExpr(*LIST_COLUMNS, "'personal' AS source"),
        fallback_items,
    )


def explain(
    recommendations: DataFrame, ratings: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return, for each recommendation, the rated ``source_item`` with the largest ``contribution`` to its score.

    Ties go to the smaller id. ``source_count`` is the number of rated items that contributed a term.
    """
    top_contributions = aggregate_by(
        scorer.contributions(ratings, recommendations),
        USER_ITEM_KEYS,
        score="sum(hundredths) / 100D",
        top="min(struct(-hundredths AS loss, source_item))",
        source_count="count(*)",
    )
    return top_contributions.selectExpr(
        *USER_ITEM_KEYS,
        "score",
        "top.source_item",
        "-top.loss / 100D AS contribution",
        "source_count",
    )


def diversify(
    candidates: DataFrame, similarity: DataFrame, count: int = 5
) -> DataFrame:
    """Greedily pick ``count`` items from each user's small candidate pool, penalizing similarity to earlier picks.

    Each pick maximizes score * (1 - highest similarity to an earlier pick), compared to nine decimals with
    ties going to the smaller id. ``similarity`` holds (item_a < item_b, jaccard). Each pool is a single row, joined
    at each step with the similarities of its latest pick only. Pools whose pick is a hot key are not shuffled.
    """
    triangle = stage(similarity.select(*ITEM_PAIR_KEYS, "jaccard")).frame
    cells = symmetrize(triangle, "jaccard").toDF("pick", "item_id", "jaccard")
    split = split_heavy_groups(cells, "pick", max_light_group_size(cells))
    neighbors_expr = "collect_list(struct(item_id, jaccard))"
    light_neighbors = aggregate_by(
        split.light.repartition("pick"), "pick", alike=neighbors_expr
    )
    light_neighbors = stage(light_neighbors.selectExpr("pick", *_SIMILAR_ITEM_COLUMNS))
    heavy_cells = None if split.heavy is None else stage(split.heavy)
    heavy_keys = heavy_cells and stage(aggregate_by(heavy_cells.frame, "pick"))

    def join_similarities(state: Staged, hot_neighbors: DataFrame | None) -> DataFrame:
        light_pools = (
            lookup_join(state, heavy_keys, "pick", "left_anti")
            if heavy_cells
            else state.frame
        )
        if hot_neighbors is None:
            light_joined = single_pass_join(
                light_pools, light_neighbors, "pick", "left"
            )
        else:
            light_joined = join_with_hot_keys(
                light_pools, light_neighbors, hot_neighbors, "pick"
            )
        if not heavy_cells:
            return light_joined
        # For matrix rows too large to collect into an array, look up only the cells for items in the pool.
        heavy_pools = lookup_join(state, heavy_keys, "pick", "left_semi")
        lookup_keys = heavy_pools.selectExpr(
            "user_id", "pick", "explode(array_distinct(items)) AS item_id"
        )
        heavy_neighbors = aggregate_by(
            single_pass_join(lookup_keys, heavy_cells, ["pick", "item_id"]),
            "user_id",
            alike=neighbors_expr,
        )
        return union_by_name(
            light_joined,
            heavy_pools.join(
                heavy_neighbors.selectExpr("user_id", *_SIMILAR_ITEM_COLUMNS).hint(
                    "merge"
                ),
                "user_id",
                "left",
            ),
        )

    pools = aggregate_by(
        candidates, "user_id", pool="sort_array(collect_list(struct(item_id, score)))"
    ).selectExpr(
        "user_id",
        "pool.item_id AS items",
        "pool.score AS scores",
        "array_repeat(0D, size(pool)) AS closeness",
        "slice(pool.item_id, 1, 0) AS picks",
    )
    sort_key_expr = f"struct({rounded_sort_key('-entry.scores * (1 - entry.closeness)')} AS loss, entry.items AS id)"
    unpicked_key_lambda = (
        f"entry -> IF(array_contains(picks, entry.items), NULL, {sort_key_expr})"
    )
    candidate_keys_expr = (
        f"transform(arrays_zip(items, scores, closeness), {unpicked_key_lambda})"
    )
    pick_similarity_expr = "get(jaccards, int(array_position(others, item)) - 1)"
    max_similarity_expr = f"transform(items, (item, at) -> greatest(closeness[at], {pick_similarity_expr}))"
    base_columns, hot_neighbors = ["user_id", "items", "scores"], None
    for rank in range(1, count + 1):
        pools = pools.selectExpr("*", f"array_min({candidate_keys_expr}).id AS pick")
        pools = pools.selectExpr(
            *base_columns,
            "closeness",
            "array_compact(array_append(picks, pick)) AS picks",
        )
        if rank < count:
            state = stage(pools.selectExpr("*", "try_element_at(picks, -1) AS pick"))
            if hot_neighbors is None and not light_neighbors.fits_broadcast:
                hot_neighbors = select_hot_keys(
                    light_neighbors.frame,
                    state.frame.selectExpr("explode(items) AS pick"),
                    "pick",
                )
            pools = join_similarities(state, hot_neighbors).selectExpr(
                *base_columns, f"{max_similarity_expr} AS closeness", "picks"
            )
    selected = pools.selectExpr(*base_columns, "posexplode(picks) AS (place, item_id)")
    return selected.selectExpr(
        "user_id",
        "place + 1 AS rank",
        "item_id",
        "scores[int(array_position(items, item_id)) - 1] AS score",
    )
