"""Replay a stored table through a streaming job to rebuild its output or test it.

The job runs in a new scratch directory and is returned after it stops, so that its results can be read.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx

from tallylake.functions.clock import timestamp_ntz_literal
from tallylake.session import estimate_size_bytes, get_shuffle_partitions
from tallylake.sources import storage
from tallylake.sources.inputs import list_data_files
from tallylake.sources.scratch import new_scratch_dir
from tallylake.sources.storage import join_path
from tallylake.sources.tables import write_table
from tallylake.streaming.job import StreamStarter, StreamJob, await_queries

DEFAULT_NUM_BATCHES = 3
BYTES_PER_STATE_PARTITION = 32 << 20
_BATCH_COLUMN = "batch"


def replay(
    spark: SparkSession,
    table_path: str,
    start_queries: StreamStarter,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> StreamJob:
    """Stream a table's files in place, in no guaranteed order and in at most ``num_batches`` micro-batches."""
    rows = spark.read.parquet(str(table_path))
    job = _create_replay_job(
        rows,
        table_path,
        files_per_batch=ceil(list_data_files(spark, table_path).count() / num_batches),
    )
    await_queries(start_queries(job))
    return job


def replay_in_order(
    rows: DataFrame,
    time_column: str,
    start_queries: StreamStarter,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> StreamJob:
    """Stream all rows unchanged, in batches ordered by ``time_column`` with nulls last.

    The rows are staged as batches of roughly equal size, and each is fully processed before the next is delivered.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_dir(spark, "waiting")
    write_table(
        _assign_batches(rows, time_column, num_batches),
        staging_dir,
        partition_by=[_BATCH_COLUMN],
    )

    job = _create_replay_job(rows, new_scratch_dir(spark, "arrived"), every_seconds=0)
    storage.make_dir(spark, job.source)
    queries = start_queries(job)
    try:
        for partition_dir in (
            f"{_BATCH_COLUMN}={batch_id}" for batch_id in range(num_batches)
        ):
            if storage.exists(spark, join_path(staging_dir, partition_dir)):
                storage.move(
                    spark,
                    join_path(staging_dir, partition_dir),
                    join_path(job.source, partition_dir),
                )
                for query in queries:
                    query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return job


def _create_replay_job(
    rows: DataFrame, source_path: str, **trigger_options: int
) -> StreamJob:
    spark = rows.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // BYTES_PER_STATE_PARTITION,
    )
    output_dir = new_scratch_dir(spark, "stream-output")
    checkpoint_dir = new_scratch_dir(spark, "stream-progress")
    return StreamJob(
        spark,
        source_path,
        output_dir,
        checkpoint_dir,
        state_partitions=min(target_partitions, get_shuffle_partitions(spark)),
        **trigger_options,
    )


def _assign_batches(rows: DataFrame, time_column: str, num_batches: int) -> DataFrame:
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = rows.agg(percentile_approx(time_column, quantiles)).first()[0] or []
    batch_id = sum(
        (
            (col(time_column) > timestamp_ntz_literal(bound)).cast("int")
            for bound in upper_bounds[:-1]
        ),
        lit(0),
    )
    return rows.withColumn(_BATCH_COLUMN, coalesce(batch_id, lit(num_batches - 1)))
