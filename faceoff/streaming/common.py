"""Shared pieces of the streaming jobs: file sources and idempotent keyed sinks.

Every stream keeps its running state in Spark's state store under its
checkpoint folder and hands each micro-batch to `foreachBatch`, which upserts the
rows that the batch changed into a Parquet table. The rows carry absolute values,
never increments, so a micro-batch replayed after a restart writes the same rows
again and nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faceoff.functions.columns import nan_to_null
from faceoff.plans.store import TableStore
from faceoff.session import materialize


def read_parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files landing under `path` as a stream, with a declared schema.

    `files_per_batch` bounds each micro-batch; NaN doubles become null.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(path)
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else f.name
            for f in schema.fields
        ]
    )


def upsert_sink(
    store: TableStore,
    table: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that upserts each micro-batch into `table` by its keys.

    `prepare` maps the micro-batch to table rows first; a failure there fails
    the batch before anything is committed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Written once: the upsert looks at the rows several times, and state must be read once.
        store.upsert(table, materialize(prepare(batch) if prepare else batch, "micro-batch"))

    return write


def start(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "update",
    available_now: bool = True,
    name: str | None = None,
    small_state: bool = False,
) -> StreamingQuery:
    """Start `df` into `sink`; with `available_now` it processes what has landed, then stops.

    Every partition of the state costs several files per micro-batch, however
    little it holds. With `small_state`, for state that is forgotten with time, a new
    stream gets at most two partitions per core. A restarted one keeps its number.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if not small_state:
        return writer.start()
    conf, partitions = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(partitions)
    conf.set(partitions, min(int(before), 2 * df.sparkSession.sparkContext.defaultParallelism))
    try:
        return writer.start()  # the stream takes a copy of the settings
    finally:
        conf.set(partitions, before)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def non_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
