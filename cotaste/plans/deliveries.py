"""Queries that incrementally update stored tables from a delivery (an incoming batch of data).

Each query initializes a store from the existing data, applies one change and reports its effect. A rerun
with the same ``out_dir`` resumes from that store, which then supersedes the existing data.
A delivery's ``label``, by default a digest of its content, is its idempotency key: replaying a delivery is
a no-op, while any other delivery is applied.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cotaste import schemas
from cotaste.frames import ITEM_PAIR_KEYS, content_digest, union_by_name
from cotaste.jobs.erasure import ErasureJob
from cotaste.operators.evaluation import split_by_time
from cotaste.operators.ratings import usable_ratings
from cotaste.operators.recommendations import recommend_top_items
from cotaste.plans.workspace import Workspace
from cotaste.scaling.overlap import run_concurrently
from cotaste.sources import layouts
from cotaste.sources.tables import read_table
from cotaste.sources.textfiles import export_lines, read_lines
from cotaste.stores.base import Commit, Store
from cotaste.stores.inputs import HistoryStore, ProfileStore, RatingStore, TitleStore
from cotaste.stores.model import MatrixStore
from cotaste.stores.serving import ServingStore

EXPIRY_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)
ACTIVE_SINCE = datetime(2024, 7, 1, tzinfo=timezone.utc)
LAST_REFRESH = datetime(2024, 12, 1, tzinfo=timezone.utc)

_INITIAL_LABEL = "start"


def upsert_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Upsert delivered rating lines into the table of current ratings, keyed by user and item."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = RatingStore(spark, workspace.output("current_ratings"))
    store.add(
        _INITIAL_LABEL,
        workspace.timed_ratings.selectExpr("*", "struct(rated_at, rating) AS seq"),
    )
    return store.report(_commit_delivery(workspace, store, label))


def merge_watch_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Merge a delivered history file into the watched user-item pairs that are excluded from recommendations."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = HistoryStore(spark, workspace.output("watch_history"))
    store.add(_INITIAL_LABEL, workspace.watches)
    label = label or _delivery_label(workspace.lines(layouts.HISTORY))
    return store.report(
        store.add_lines(
            label, read_lines(spark, workspace.text_folder(layouts.HISTORY))
        )
    )


def merge_titles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Upsert delivered title lines into the catalogue, keeping the last line for each item."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = TitleStore(spark, workspace.output("catalogue"))
    store.add(_INITIAL_LABEL, workspace.titles)
    return store.report(_commit_delivery(workspace, store, label))


def merge_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Merge delivered rating lines into the archived profiles, producing one nested profile per user."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = ProfileStore(spark, workspace.output("profiles"))
    store.add_archive(_INITIAL_LABEL, workspace.lines(layouts.PROFILES))
    return store.report(_commit_delivery(workspace, store, label))


def update_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Incrementally update the stored matrix and its totals with delivered rating lines."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = MatrixStore(spark, workspace.output("matrix"))
    store.add(_INITIAL_LABEL, workspace.timed_ratings)
    return store.report(_commit_delivery(workspace, store, label)).withColumnRenamed(
        "change", "added"
    )


def expire_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: datetime = EXPIRY_CUTOFF,
) -> DataFrame:
    """Subtract expired ratings from the stored matrix and delete cells whose count drops to zero."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = MatrixStore(spark, workspace.output("matrix"))
    store.add(_INITIAL_LABEL, workspace.timed_ratings)
    expiry_commit = store.expire(f"expiry-{before.isoformat()}", before)
    return store.report(expiry_commit).selectExpr(
        *ITEM_PAIR_KEYS, "cnt", "-change AS removed"
    )


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label: str | None = None,
    since: datetime = LAST_REFRESH,
) -> DataFrame:
    """Refresh the served top-10 lists with ratings received since the last build, and return the changed positions."""
    workspace = Workspace(spark, data_dir, out_dir)
    ratings = usable_ratings(workspace.table("ratings", schemas.DELIVERED_RATINGS))
    previous_ratings, _ = split_by_time(ratings, since, "received_at")
    store = ServingStore(spark, workspace.output("served_lists"))
    label = label or _delivery_label(ratings)
    pending = {
        commit_label: df
        for commit_label, df in ((_INITIAL_LABEL, previous_ratings), (label, ratings))
        if not store.find(commit_label)
    }
    for commit_label, top_lists in zip(
        pending,
        run_concurrently(
            spark, lambda df: recommend_top_items(df, seen=df), pending.values()
        ),
    ):
        store.add(commit_label, top_lists)
    return store.changes(store.find(label))


def erase_dormant_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = ACTIVE_SINCE,
) -> DataFrame:
    """Erase users with no recent rows and no delivered lines from four stored datasets, and return the receipt.

    Each dataset is first copied in full to the application's own directory. This working copy is deleted when its
    step ends, even on failure, so only the erased version in ``out_dir`` remains. The input tables are not modified.
    If a killed run left its working copy behind, a restart completes the erasure and then fails with that copy's
    path. The receipt is returned once the copy has been deleted.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    tables = {
        name: read_table(spark, data_dir, name) for name in ("ratings", "watches")
    }
    text_feeds = {
        layout.feed: workspace.lines(layout)
        for layout in (layouts.PROFILES, layouts.SCORES)
    }
    event_dfs = (
        workspace.table(name, {"user_id": "bigint", "received_at": "timestamp"})
        for name in tables
    )
    activity_dfs = [split_by_time(df, since, "received_at")[1] for df in event_dfs]
    activity_dfs += [
        workspace.typed(layout) for layout in (layouts.RATINGS, layouts.HISTORY)
    ]
    active_users = union_by_name(*(df.select("user_id") for df in activity_dfs))
    label = "+".join(
        run_concurrently(
            spark,
            content_digest,
            [active_users, *tables.values(), *text_feeds.values()],
        )
    )
    erasure_job = ErasureJob(spark, workspace.output("erasure"), active_users, label)
    for name, df in tables.items():
        erasure_job.erase(name, partial(erasure_job.working_copy, df.write.parquet))
    for name, lines in text_feeds.items():
        erasure_job.erase(
            name,
            partial(erasure_job.working_copy, partial(export_lines, lines)),
            text=True,
        )
    return erasure_job.receipt()


def _commit_delivery(workspace: Workspace, store: Store, label: str | None) -> Commit:
    lines = workspace.lines(store.layout)
    return store.add_lines(label or _delivery_label(lines), lines)


def _delivery_label(delivery: DataFrame) -> str:
    return f"delivery-{content_digest(delivery)}"
