"""Write micro-batches to a store exactly once, and replay daily deliveries as a stream."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardwarden.sources.store import Draft, Store

# Writes one micro-batch's results into a draft.
BatchHandler = Callable[[Draft, DataFrame], None]


def start_stream(
    stream_df: DataFrame,
    store: Store,
    step: BatchHandler,
    trigger: dict | None = None,
    after_commit: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Apply ``step`` to each micro-batch exactly once. The trigger defaults to ``availableNow``.

    The batch ID is committed atomically with the handler's writes, so a batch that Spark retries
    after a crash is detected and skipped. Each store supports a single stream and holds its
    checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.begin()
        if batch_id > draft.progress.get("batch_id", -1):
            step(draft, batch_df)
            draft.commit(batch_id=batch_id)
        if after_commit:
            after_commit()

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def split_into_runs(items: Sequence, num_runs: int) -> list[Sequence]:
    """Split a sequence into at most ``num_runs`` contiguous, non-empty chunks."""
    bounds = [len(items) * n // num_runs for n in range(num_runs + 1)]
    return [items[start:end] for start, end in zip(bounds, bounds[1:]) if start < end]


def replay(df: DataFrame, store: Store, step: BatchHandler, num_runs: int = 2) -> None:
    """Replay daily partitions through a streaming job, oldest first, to simulate their arrival.

    Each partition is moved to the landing directory as a unit. The stream runs up to ``num_runs``
    times, resuming from its checkpoint. Partitions delivered by an earlier replay are skipped.
    """
    staging_dir = f"outgoing/{uuid.uuid4().hex}"
    df.write.parquet(f"{store.root}/{staging_dir}", partitionBy="batch_dt")
    partitions = [
        name for name in store.folder.names(staging_dir) if name.startswith("batch_dt=")
    ]
    for run_partitions in split_into_runs(partitions, num_runs):
        for partition in run_partitions:
            if not store.folder.exists(f"landing/{partition}"):
                store.folder.move(f"{staging_dir}/{partition}", f"landing/{partition}")
        stream_df = store.spark.readStream.schema(df.schema).parquet(
            f"{store.root}/landing"
        )
        start_stream(stream_df, store, step).awaitTermination()
