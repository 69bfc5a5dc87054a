"""Queries that replay a table from a data directory through a streaming job and return its final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.lake import read_table, resolve_table_path
from tallylake.schemas import FEED_SCHEMA, SILVER_SCHEMA, SILVER_COLUMNS
from tallylake.sources.feed import DEAD, LANDED
from tallylake.sources.scratch import new_scratch_dir
from tallylake.streaming import alerts, layers, live_tables
from tallylake.streaming.job import StreamStarter, StreamJob
from tallylake.streaming.replay import replay, replay_in_order


def stream_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per broker message, whether landed in Bronze or dead-lettered."""
    job = _replay_table(spark, data_dir, "txn_feed", layers.start_feed_to_bronze)
    dead_letter_df = job.result(layers.DEAD_TABLE, FEED_SCHEMA).select(
        "message_id", "received_at", lit(DEAD).alias("status")
    )
    landed_df = job.result(
        layers.BRONZE_TABLE, layers.LANDED_MESSAGES_SCHEMA
    ).withColumn("status", lit(LANDED))
    return dead_letter_df.unionByName(landed_df, allowMissingColumns=True)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver table that the streaming job builds from the raw rows."""
    return _replay_bronze_in_arrival_order(spark, data_dir, layers.start_silver).result(
        layers.SILVER_TABLE, SILVER_SCHEMA
    )


def stream_silver_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver and diverted rows of the bounded-state job, labeled by route."""
    job = _replay_bronze_in_arrival_order(spark, data_dir, layers.start_bounded_silver)
    silver_df, diverted_df = (
        job.result(route, SILVER_SCHEMA).withColumn("route", lit(route))
        for route in (layers.SILVER_TABLE, layers.DIVERTED_TABLE)
    )
    return silver_df.unionByName(diverted_df)


def stream_silver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diverted records that are missing from the bounded-state job's Silver table."""
    job = _replay_bronze_in_arrival_order(spark, data_dir, layers.start_bounded_silver)
    return layers.backfill_diverted_records(spark, job.output).select(*SILVER_COLUMNS)


def stream_live_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly fraud metrics aggregated directly from the broker feed."""
    job = _replay_table(
        spark, data_dir, "txn_feed", live_tables.start_hourly_indicators
    )
    return live_tables.hourly_indicators(job).read()


def stream_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current totals and balance of every account."""
    return live_tables.account_state(
        _replay_table(spark, data_dir, "silver_txns", live_tables.start_account_state)
    ).read()


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion volume, redeliveries and delay per shard and hour."""
    return live_tables.feed_health(
        _replay_table(spark, data_dir, "txn_feed", live_tables.start_feed_health)
    ).read()


def stream_large_transfer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per message that reports a transfer above 200,000."""
    job = _replay_table(spark, data_dir, "txn_feed", alerts.start_large_transfer_alerts)
    return job.result(alerts.LARGE_TRANSFER_TABLE, alerts.LARGE_TRANSFERS_SCHEMA)


def stream_drain_cashout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per drained account whose funds were cashed out within a day."""
    job = _replay_table(
        spark, data_dir, "silver_txns", alerts.start_drain_cashout_alerts
    )
    return job.result(alerts.CASHOUT_TABLE, alerts.DRAIN_CASHOUTS_SCHEMA)


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, start_queries: StreamStarter
) -> StreamJob:
    return replay(spark, resolve_table_path(spark, data_dir, table), start_queries)


def _replay_bronze_in_arrival_order(
    spark: SparkSession, data_dir: str, start_queries: StreamStarter
) -> StreamJob:
    return replay_in_order(
        read_table(spark, data_dir, "bronze_txns"), "arrived_at", start_queries
    )
