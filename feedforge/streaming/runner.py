"""Run a stream, committing each micro-batch as exactly one version of an output folder.

These jobs must not drop late rows or expire keys, so their state could never be evicted from a
state store. State is kept in the output tables instead, where it can be queried and is committed
atomically with the results and the quarantined rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedforge.runtime import dataframe_from_rows
from feedforge.sources.outputs import DraftVersion, OutputFolder, Version


def follow(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, DraftVersion], None],
    trigger_interval: str | None = None,
) -> Version:
    """Run and publish `process_batch(batch, draft)` for each micro-batch, resuming from the checkpoint.

    By default this processes all available data and returns. With a trigger interval such as
    '5 minutes', it runs until stopped. Spark may replay the last batch after a restart; the batch
    is skipped if it was already published.
    """
    folder = OutputFolder(stream.sparkSession, output)

    def publish_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id > folder.current().notes.get("batch_id", -1):
            with folder.publish(batch_id=batch_id) as draft:
                process_batch(batch, draft)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(publish_once)
        .option("checkpointLocation", f"{folder.root}/_stream")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not folder.current().number:
        # No data has arrived yet. Publish an empty batch so that the tables exist for readers.
        with folder.publish() as draft:
            process_batch(
                dataframe_from_rows(stream.sparkSession, [], stream.schema), draft
            )
    return folder.current()
