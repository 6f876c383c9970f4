"""Queries that analyze the structure of the co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.graph import communities, components, core, walks
from cotaste.operators.matrix import cooccurrence
from cotaste.plans.workspace import Workspace


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the item graph; no chain of recommendations can cross between them."""
    return components.find_item_components(Workspace(spark, data_dir).ratings)


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank centrality, as a default ranking for new users."""
    return walks.pagerank(cooccurrence(Workspace(spark, data_dir).ratings))


def related_items_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related items with personalized PageRank, which gives sparsely rated items more neighbors."""
    return walks.personalized_pagerank(cooccurrence(Workspace(spark, data_dir).ratings))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of items with a shared audience, for use as themed collections."""
    return communities.detect_item_communities(Workspace(spark, data_dir).ratings)


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of rated pairs, where every user has at least five items and every item at least five users."""
    return core.compute_k_core(Workspace(spark, data_dir).ratings)
