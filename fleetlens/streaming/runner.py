"""Write streams to tables with exactly-once semantics.

Append-only tables use Spark's file sink. Other tables use idempotent micro-batch writes: after a
restart Spark replays a batch with the same ID, and a table skips IDs it has already committed.
There are no watermarks, because results must be correct however late rows arrive. Per-row state is
stored in RocksDB, backed by the checkpoint folder, unless the session configures another state
store.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fleetlens.operators.aggregates import merge_totals
from fleetlens.session import is_local
from fleetlens.settings import STREAM_INTERVAL
from fleetlens.sources import files
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.stored import SnapshotTable
from fleetlens.sources.workspace import scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition for joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

BatchHandler = Callable[[DataFrame, int], None]


def run_stream(
    stream: DataFrame,
    results: OutputFolder,
    name: str,
    handler: BatchHandler,
    **side_outputs: DataFrame,
) -> None:
    """Pass each micro-batch and its ID to `handler`, resuming from the checkpoint for `name`.

    The `side_outputs` streams run concurrently, each appending to the table named by its keyword.
    Returns once all available input is processed, unless a trigger interval is set.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(results.spark):
            handler(batch, batch_id)

    sinks = {
        table: _create_file_sink(df, results, table)
        for table, df in side_outputs.items()
    }
    _run_queries(
        results, {name: stream.writeStream.foreachBatch(process_with_cleanup), **sinks}
    )
    for table, df in side_outputs.items():
        _register_sink_table(df, results, table)


def run_stateful_stream(
    stream: DataFrame, results: OutputFolder, name: str, handler: BatchHandler
) -> None:
    """Run a stream that uses deduplication or a stream-stream join. See `run_stream`."""

    def materialize_and_process(batch: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store. That must happen exactly once, whether
        # `handler` reads the rows several times or, on a replay, not at all.
        batch.persist().count()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    with _temporary_conf_defaults(
        results.spark, _get_state_store_settings(results.spark)
    ):
        run_stream(stream, results, name, materialize_and_process)


def append_stream(stream: DataFrame, results: OutputFolder, name: str) -> DataFrame:
    """Append a stream, which may use deduplication, to the table `name` and return that table."""
    with _temporary_conf_defaults(
        results.spark, _get_state_store_settings(results.spark)
    ):
        _run_queries(results, {name: _create_file_sink(stream, results, name)})
    return _register_sink_table(stream, results, name)


def merge_batch_totals(
    table: SnapshotTable,
    totals: DataFrame,
    group_keys: Sequence[str],
    batch_id: int,
    *derived_exprs: str,
) -> None:
    """Add a batch's totals to a small table and rewrite it, recomputing the derived SQL columns."""
    merged = merge_totals([table.stored().select(*totals.columns), totals], group_keys)
    table.write(merged.selectExpr("*", *derived_exprs), batch_id)


def deduplicate_stream(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Keep only the first row per key, no matter how late its duplicates arrive.

    Streaming deduplication shuffles every row by key with no map-side combine. Deduplicating each
    Arrow batch before the shuffle prevents a heavily replayed row from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "row", pa.arange(0, batch.num_rows)
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )


def _run_queries(
    results: OutputFolder, writers: Mapping[str, DataStreamWriter]
) -> None:
    interval = STREAM_INTERVAL.of(results.spark)
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if interval
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        active_queries = []
        for name, writer in writers.items():
            checkpoint_dir = results.child(f"checkpoints/{name}")
            active_queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
            )
            stack.callback(active_queries[-1].stop)
        # Poll the queries in turn so that a failure in any one stops them all.
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _create_file_sink(
    stream: DataFrame, results: OutputFolder, name: str
) -> DataStreamWriter:
    """Create a Parquet sink, registering its table first so it is queryable while the stream runs."""
    files.make_folder(results.spark, results.child(name))
    _register_sink_table(stream, results, name)
    return stream.writeStream.format("parquet").option("path", results.child(name))


def _register_sink_table(
    stream: DataFrame, results: OutputFolder, name: str
) -> DataFrame:
    return results.name_of(name).point_at(results.child(name), stream.schema)


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    settings = (
        {}
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        else dict(_ROCKSDB_STATE_SETTINGS)
    )
    if is_local(spark):
        # Each partition opens a state store, and the default of 200 is far too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
