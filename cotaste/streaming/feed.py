"""Exactly-once ingestion of a stream into a store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cotaste.stores.base import Store


def start_ingestion(
    stream: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Write each micro-batch of ``stream`` to ``store``, every ``interval`` or, if unset, until the input is exhausted.

    Spark's checkpoint pins the contents of each batch and store commits are idempotent per batch label,
    so a query can restart from any point without losing or duplicating input. The checkpoint is kept
    inside the store so that the two cannot be reset independently; a store therefore supports one stream.

    All state is kept in the store's tables. Spark's state store is not used because late rows are
    never dropped, so its state would grow without bound.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        store.add(f"stream-batch-{batch_id}", batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(add_batch).option(
        "checkpointLocation", f"{store.path}/_stream"
    )
    return writer.trigger(**trigger).start()


def ingest_available(stream: DataFrame, store: Store) -> None:
    """Ingest all input that has arrived since the last run, then return."""
    query = start_ingestion(stream, store)
    try:
        query.awaitTermination()
    finally:
        query.stop()
