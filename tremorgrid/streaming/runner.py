"""Read input files as a stream and write each micro-batch exactly once."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    current_timestamp,
    expr,
    lit,
    percentile_approx,
    size,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tremorgrid.execution import materialize
from tremorgrid.sources import schemas
from tremorgrid.sources.files import escape_glob, find_first_existing_path
from tremorgrid.sources.tables import table_path
from tremorgrid.sources.versioned import VersionedTable

# A large backlog is processed in batches of this many files, so committed progress survives a restart.
FILES_PER_BATCH = 10_000
# When receipt order matters, batches are split into steps: receipt-time ranges of about this many rows.
ROWS_PER_STEP = 500_000_000


def load_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, oldest file first.

    With ``files_per_batch=None``, all available files form one batch, so row order across files does not matter.
    """
    parent_dir, basename = posixpath.split(
        escape_glob(find_first_existing_path(spark, table_path(data_dir, table_name)))
    )
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory. A glob pattern can also match a single file.
    return reader.parquet(f"{parent_dir}/{{{basename}}}")


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in its first batch, with aggregates over its rows in that batch. Requires 'update' mode.

    Unlike ``dropDuplicates``, this pre-aggregates duplicates before the shuffle and can choose which values to keep.
    """
    # In a stream, current_timestamp() is the batch timestamp, which stays the same if the batch is replayed.
    grouped = stream.withColumn("batch_time", current_timestamp()).groupBy(*keys)
    is_new = expr("min(batch_time) = max(batch_time) AS is_new")
    return grouped.agg(is_new, *aggregates).where("is_new").drop("is_new")


def start_versioned_sink(
    stream: DataFrame,
    output_mode: str,
    table: VersionedTable,
    interval: str | None,
    write_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Write each batch as the table version matching its batch ID, using ``write_batch`` (default: ``table.add``).

    The checkpoint is kept inside the table's directory so that the two stay in sync.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The batch was already written before a restart. It must still run so that Spark can rebuild its state.
            _write_noop(batch_df)
        else:
            (write_batch or table.add)(batch_df, batch_id)

    return _start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(write_idempotently),
        table.path,
        interval,
    )


def start_receipt_ordered_sink(
    stream: DataFrame,
    output_mode: str,
    table: VersionedTable,
    interval: str | None,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Split batches into steps ordered by ``received_at`` and pass each to ``write_batch`` as the next table version.

    Each batch is first staged in the table's directory, partitioned by step. After a restart partway through a
    backlog, committed steps are kept and the remaining ones are read from the staging table.
    """
    schema = f"{stream.schema.toDDL()}, step bigint"
    staging_table = VersionedTable(
        stream.sparkSession, f"{table.path}/inbox", schema, partition_by=("step",)
    )

    def write_in_steps(batch_df: DataFrame, batch_id: int) -> None:
        if staging_table.has(batch_id):
            _write_noop(batch_df)
        else:
            staging_table.replace(
                _with_step(materialize(batch_df), table.next_version()), batch_id
            )
        staged_df = staging_table.read()
        for step in range(
            table.next_version(),
            staged_df.selectExpr("coalesce(max(step) + 1, 0)").first()[0],
        ):
            write_batch(staged_df.where(col("step") == step).drop("step"), step)

    return _start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(write_in_steps),
        table.path,
        interval,
    )


def start_parquet_sink(
    stream: DataFrame, path: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table. Spark readers see only committed batches."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", path), path, interval
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for the queries to terminate. If one has failed, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _with_step(batch_df: DataFrame, first_step: int) -> DataFrame:
    """Add a ``step`` column that buckets rows by approximate ``received_at`` quantile, starting at ``first_step``."""
    num_steps = math.ceil(batch_df.count() / ROWS_PER_STEP)
    received_micros = unix_micros("received_at")
    if num_steps <= 1:
        return batch_df.withColumn("step", lit(first_step))
    boundaries = batch_df.select(
        array_distinct(
            percentile_approx(
                received_micros, [n / num_steps for n in range(1, num_steps)]
            )
        )
    ).first()[0]
    return batch_df.withColumn(
        "step",
        first_step
        + size(F.filter(lit(boundaries), lambda boundary: boundary < received_micros)),
    )


def _write_noop(batch_df: DataFrame) -> None:
    batch_df.write.format("noop").mode("append").save()


def _start_query(
    writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{path}/_stream")
        .trigger(**trigger)
        .start()
    )
