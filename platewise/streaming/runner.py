"""Shared streaming utilities: warehouse checkpoints, disk-backed state and idempotent sinks.

No stream sets a watermark, because late data must never be dropped. State therefore grows with the number
of keys, and is stored in RocksDB rather than on the executor heap.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from platewise.session import is_local, unless_configured
from platewise.sources.tables import stream_table
from platewise.sources.warehouse import Warehouse

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], None]
StreamStarter = Callable[[DataFrame, Warehouse], StreamingQuery]


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per value of `key`, no matter how far apart the duplicates arrive.

    Streaming `dropDuplicates` shuffles every row, so all duplicates of a hot key would go to a single task.
    To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    batch_handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `df` to `batch_handler`, resuming from `checkpoint_name`.

    `every` is the trigger interval, such as "1 minute". If omitted, the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State only advances once the whole batch is computed, so materialize it even if the handler skips a replay.
        batch_df.persist().count()
        try:
            batch_handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.folder(f"streams/{checkpoint_name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    spark = df.sparkSession
    settings = dict(STATE_STORE_CONFIG)
    if is_local(spark):
        # Every batch commits one state store per partition. Spark's default of 200 would overload a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with unless_configured(spark, settings):
        return writer.start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def feed_backlog(
    batches: Iterable[DataFrame], table: str, warehouse: Warehouse, start: StreamStarter
) -> None:
    """Append each batch of an input table to a landing directory, running a new query to completion after each.

    A file source reads whole files, so the backlog must be rewritten to get batches that differ from its file layout.
    """
    landing_dir = warehouse.folder("backlog")
    for batch_df in batches:
        batch_df.write.parquet(f"{landing_dir}/{table}.parquet", mode="append")
        await_all(start(stream_table(warehouse.spark, landing_dir, table), warehouse))
