"""Helpers for running a stream with the ``availableNow`` trigger, as a scheduled job does."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cupel.sources.folders import Folder
from cupel.sources.scratch import materialize, scratch_scope
from cupel.sources.tables import Namespace

BatchHandler = Callable[[DataFrame, str], None]


def process_available(
    stream: DataFrame,
    namespace: Namespace,
    name: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Process all new data in ``stream``, calling ``handler(batch_df, batch_label)`` for each micro-batch, then return.

    On restart, Spark replays the unfinished micro-batch with the same rows and the same batch label. Table writes are
    idempotent per label, so a handler can write to any number of tables exactly once. Labels sort in batch order.
    A stream that has never received input gets one empty batch so that its output tables are created.
    """
    spark = namespace.spark
    checkpoint = namespace.checkpoint(name)
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with scratch_scope(spark):
                handler(batch_df, f"{name}-{batch_id + 1:010d}")
        except Exception as error:
            errors.append(error)
            raise

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    query = writer.outputMode(output_mode).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        # Spark propagates only the text of a handler's exception, so re-raise the original for callers.
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
    if not (Folder(spark, checkpoint) / "commits").names():
        process_batch(spark.createDataFrame([], stream.schema).limit(0), -1)


def append_stream(stream: DataFrame, namespace: Namespace, table_name: str) -> None:
    """Append all new data in ``stream`` to a table with exactly-once semantics."""
    process_available(stream, namespace, table_name, namespace.table(table_name).append)


def process_available_aggregates(
    agg_df: DataFrame, namespace: Namespace, name: str, handler: BatchHandler
) -> None:
    """Run :func:`process_available` on a streaming aggregation, passing each batch's updated aggregates to ``handler``.

    Spark's state store looks up only the keys in the batch. It commits when the batch is computed, so the batch is
    materialized exactly once here, whether ``handler`` then reads it several times or, on a replay, not at all.
    """
    process_available(
        agg_df,
        namespace,
        name,
        lambda df, label: handler(materialize(df), label),
        output_mode="update",
    )
