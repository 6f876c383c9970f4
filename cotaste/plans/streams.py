"""Streaming versions of the recommender's stages.

Each query replays its input tables into a store in several micro-batches and returns the final table,
which is independent of batch boundaries. Rerunning with the same ``out_dir`` resumes the stream
and ingests the rows added to the input tables since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from cotaste.operators.scoring import Scorer
from cotaste.plans.workspace import Workspace
from cotaste.sources import layouts
from cotaste.stores.activity import (
    ConfirmedRatingStore,
    TrendingStore,
    union_rating_and_watch_events,
)
from cotaste.stores.inputs import CurrentRatingStore, ProfileStore, RatingLog
from cotaste.stores.model import MatrixStore, ScoreStore
from cotaste.stores.serving import UnwatchedListStore
from cotaste.streaming.feed import ingest_available
from cotaste.streaming.replay import replay_as_stream


def stream_load_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route each incoming rating line exactly once to a typed table or to quarantine."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = RatingLog(spark, workspace.output("rating_log"))
    ingest_available(
        replay_as_stream(
            workspace.lines(layouts.RATINGS), workspace.output("rating_lines_inbox")
        ),
        store,
    )
    return store.statuses()


def stream_current_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and item, handling late and duplicate rows."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = CurrentRatingStore(spark, workspace.output("live_ratings"))
    ingest_available(_rating_stream(workspace), store)
    return store.read(store.RATINGS)


def stream_user_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update user profiles as ratings arrive."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = ProfileStore(spark, workspace.output("live_profiles"))
    ingest_available(_rating_stream(workspace), store)
    return store.profiles()


def stream_cooccurrence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the co-occurrence matrix as ratings arrive."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = MatrixStore(spark, workspace.output("live_matrix"))
    ingest_available(_rating_stream(workspace), store)
    return store.read(store.CELLS)


def stream_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update users' scores against the stored matrix as their ratings arrive."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = ScoreStore(
        spark,
        workspace.output("live_scores"),
        Scorer.from_stored(workspace.typed(layouts.MATRIX)),
    )
    ingest_available(_rating_stream(workspace), store)
    return store.scores()


def stream_exclude_watched(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove items from users' top-10 lists as they are watched, and refill with the next-ranked items."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = UnwatchedListStore(spark, workspace.output("live_lists"))
    store.start(workspace.typed(layouts.SCORES))
    history_lines = replay_as_stream(
        workspace.lines(layouts.HISTORY), workspace.output("history_lines_inbox")
    )
    ingest_available(layouts.HISTORY.well_formed(history_lines), store)
    return store.read(store.LISTS)


def stream_trending_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the 10 most-watched items in each seven-day sliding window."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = TrendingStore(spark, workspace.output("trending"))
    ingest_available(_watch_stream(workspace), store)
    return store.read(store.RANKINGS)


def stream_rated_after_watch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the rating and watch streams to confirm ratings made within 24 hours after watching the item."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = ConfirmedRatingStore(spark, workspace.output("confirmed_ratings"))
    ingest_available(
        union_rating_and_watch_events(
            _rating_stream(workspace), _watch_stream(workspace)
        ),
        store,
    )
    return store.read(store.CONFIRMED)


def _rating_stream(workspace: Workspace) -> DataFrame:
    return replay_as_stream(workspace.timed_ratings, workspace.output("ratings_inbox"))


def _watch_stream(workspace: Workspace) -> DataFrame:
    return replay_as_stream(workspace.timed_watches, workspace.output("watches_inbox"))
