"""Queries for item and user similarity, item associations and rating attack detection."""

from pyspark.sql import DataFrame, SparkSession

from cotaste import schemas
from cotaste.operators import accounts, itemsets, sequences, sets, similarity
from cotaste.operators.ratings import usable_ratings
from cotaste.operators.titles import join_titles
from cotaste.plans.workspace import Workspace
from cotaste.scaling.joins import lookup_join


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 neighbors by Jaccard similarity of raters, with titles, for "more like this" lists."""
    workspace = Workspace(spark, data_dir)
    neighbors = join_titles(
        similarity.similar_items(workspace.ratings),
        workspace.titles,
        "neighbor_id",
        "neighbor_title",
    )
    return neighbors.select(
        "item_id", "rank", "neighbor_id", "neighbor_title", "common_users", "jaccard"
    )


def item_rating_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-item cosine and Pearson similarity from the rating values, which co-occurrence ignores."""
    return similarity.rating_similarity(Workspace(spark, data_dir).timed_ratings)


def significant_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item pairs that co-occur significantly more often than expected from their popularity."""
    return similarity.significant_pairs(Workspace(spark, data_dir).ratings)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules over rated items, with one to three antecedent items and a single consequent."""
    return itemsets.mine_association_rules(Workspace(spark, data_dir).ratings)


def next_watch_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities between consecutively watched items, for "watch next" suggestions."""
    return sequences.next_watch_transitions(Workspace(spark, data_dir).timed_watches)


def session_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item pairs watched in the same session. A gap of more than three hours starts a new session."""
    return sequences.session_cooccurrence(Workspace(spark, data_dir).timed_watches)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the co-occurrence model to order baskets and return each part's top 5 neighbors with their names."""
    workspace = Workspace(spark, data_dir)
    line_items = workspace.table(
        "lineitem", {"l_orderkey": "bigint", "l_partkey": "bigint"}
    ).toDF("order_id", "item_id")
    part_names = workspace.table(
        "part", {"p_partkey": "bigint", "p_name": "string"}
    ).toDF("neighbor_id", "neighbor_name")
    neighbors = lookup_join(
        similarity.top_cooccurring_items(line_items.dropna(), "order_id"),
        part_names,
        "neighbor_id",
        "left",
    )
    return neighbors.select(
        "item_id", "rank", "neighbor_id", "neighbor_name", "cnt", "weight"
    )


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs whose viewer sets have a Jaccard similarity of at least 0.4. Reported similarities are exact."""
    viewer_sets = sets.pack_sets(
        Workspace(spark, data_dir).watches, "item_id", "user_id"
    )
    pairs = sets.find_similar_pairs(viewer_sets, min_jaccard=0.4)
    return pairs.selectExpr("id_a AS item_a", "id_b AS item_b", "jaccard")


def lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five approximate nearest neighbors."""
    return accounts.find_similar_users(Workspace(spark, data_dir).ratings)


def cloned_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with near-duplicate profiles of at least 10 rated items."""
    return accounts.find_near_duplicate_profiles(Workspace(spark, data_dir).ratings)


def detect_rating_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts whose ratings look coordinated or automated, with reasons, for exclusion from the matrix."""
    workspace = Workspace(spark, data_dir)
    return accounts.find_suspicious_accounts(workspace.timed_ratings, workspace.watches)


def detect_web_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts on the public web form that look automated, with reasons, before their ratings are ingested."""
    workspace = Workspace(spark, data_dir)
    web_ratings = usable_ratings(workspace.table("web_ratings", schemas.TIMED_RATINGS))
    return accounts.find_suspicious_accounts(web_ratings, workspace.watches)
