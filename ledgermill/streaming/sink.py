"""An exactly-once ``foreachBatch`` sink for the warehouse.

Ledger rows can arrive arbitrarily late, so no watermark could safely evict streaming state. The
queries are therefore stateless: state lives in the stored tables, and each batch is merged into
only the affected partitions. The batch ID is committed atomically with the data, so a batch that
Spark replays after a restart can be detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgermill.session import temporary_scratch
from ledgermill.sources.warehouse import ChangeSet, Warehouse


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, ChangeSet], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start the named stream, or resume it from its checkpoint.

    Args:
        process_batch: Adds the changes for one micro-batch to a change set.
        interval: The processing-time trigger interval, such as '1 minute'. If omitted, the query
            processes all available data and then stops.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.last_batch(stream_name):
            return
        with temporary_scratch(warehouse.spark), warehouse.changes() as changes:
            process_batch(batch_df, changes)
            changes.mark_batch(stream_name, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.stream_checkpoint(stream_name))
        .trigger(**trigger)
        .start()
    )
