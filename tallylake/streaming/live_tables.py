"""Streaming aggregations that keep metrics tables up to date between batch runs.

None of these jobs sets a watermark, because late records must still count toward their hour or account.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampNTZType

from tallylake.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    hour_start,
    to_epoch_micros,
)
from tallylake.functions.columns import evaluate_once, named
from tallylake.functions.measures import count_where, build_measures
from tallylake.functions.money import cents, total
from tallylake.functions.records import (
    DIGEST_COLUMN,
    is_complete,
    malformed_fields,
    record_time,
)
from tallylake.functions.text import canonical_type, is_non_empty
from tallylake.models.features import in_both_roles
from tallylake.plans import cleaning
from tallylake.schemas import (
    FEED_SCHEMA,
    FLAG_COLUMNS,
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    SILVER_SCHEMA,
    build_schema,
)
from tallylake.sources.feed import DEAD, decode_messages
from tallylake.streaming.duplicates import deduplicate_stream
from tallylake.streaming.job import StreamJob
from tallylake.streaming.layers import QUARANTINE_TABLE
from tallylake.streaming.upserts import UpsertTable

HOURLY_INDICATORS_SCHEMA = build_schema(
    hour_start=TimestampNTZType(),
    type=StringType(),
    txn_count=LongType(),
    fraud_count=LongType(),
    flagged_count=LongType(),
    amount_total=MONEY_TOTAL_TYPE,
    fraud_amount=MONEY_TOTAL_TYPE,
)
ACCOUNT_STATE_SCHEMA = build_schema(
    account_code=StringType(),
    sent_count=LongType(),
    sent_amount=MONEY_TOTAL_TYPE,
    received_count=LongType(),
    received_amount=MONEY_TOTAL_TYPE,
    balance=MONEY_TYPE,
    balance_ts=TimestampNTZType(),
)
FEED_HEALTH_SCHEMA = build_schema(
    shard=IntegerType(),
    hour_start=TimestampNTZType(),
    deliveries=LongType(),
    messages=LongType(),
    untimed=LongType(),
    late=LongType(),
    max_delay_seconds=LongType(),
)


def hourly_indicators(job: StreamJob) -> UpsertTable:
    return UpsertTable(
        job.spark,
        job.folder("hourly_indicators"),
        HOURLY_INDICATORS_SCHEMA,
        ["hour_start", "type"],
    )


def account_state(job: StreamJob) -> UpsertTable:
    return UpsertTable(
        job.spark, job.folder("account_state"), ACCOUNT_STATE_SCHEMA, ["account_code"]
    )


def feed_health(job: StreamJob) -> UpsertTable:
    return UpsertTable(
        job.spark,
        job.folder("feed_health"),
        FEED_HEALTH_SCHEMA,
        ["shard", "hour_start"],
    )


def start_hourly_indicators(job: StreamJob) -> list[StreamingQuery]:
    """Decode and clean broker messages and upsert fraud metrics per hour and type, bypassing the star schema.

    Dead-letter messages and malformed records are written to ``quarantine`` with the rejection reason.
    """
    messages_df = decode_messages(job.read(FEED_SCHEMA))
    derived_columns = named(
        hour_start=hour_start("txn_ts"), type=canonical_type(), amount=cents("amount")
    )
    records_df = deduplicate_stream(
        cleaning.to_silver_with_digest(messages_df).select(
            DIGEST_COLUMN, *derived_columns, *FLAG_COLUMNS
        ),
        [DIGEST_COLUMN],
    )
    aggregations = build_measures(
        "txn_count", "fraud_count", "flagged_count", "amount_total", "fraud_amount"
    )
    updates_df = records_df.groupBy("hour_start", "type").agg(*aggregations)
    return [
        job.for_each_batch(
            "hourly_indicators", updates_df, hourly_indicators(job).upsert, "update"
        ),
        job.append_to(
            QUARANTINE_TABLE,
            deduplicate_stream(_get_rejected_messages(messages_df), ["message_id"]),
        ),
    ]


def start_account_state(job: StreamJob) -> list[StreamingQuery]:
    """Upsert each account's totals and its latest balance as a sender, breaking ties by the smallest balance."""
    money_columns = {"amount": cents("amount"), "balance": cents("new_balance_orig")}
    is_sender = col("is_sender")
    has_sender_balance = (
        is_sender & col("txn_ts").isNotNull() & col("balance").isNotNull()
    )
    latest_balance = F.max(
        when(has_sender_balance, struct("txn_ts", (-col("balance")).alias("negated")))
    )
    aggregations = named(
        sent_count=count_where(is_sender),
        sent_amount=total("amount", is_sender),
        received_count=count_where(~is_sender),
        received_amount=total("amount", ~is_sender),
        balance=-latest_balance["negated"],
        balance_ts=latest_balance["txn_ts"],
    )
    updates_df = (
        in_both_roles(job.read(SILVER_SCHEMA).withColumns(money_columns))
        .groupBy("account_code")
        .agg(*aggregations)
    )
    return [
        job.for_each_batch(
            "account_state", updates_df, account_state(job).upsert, "update"
        )
    ]


def start_feed_health(job: StreamJob) -> list[StreamingQuery]:
    """Upsert feed metrics per shard and hour of receipt.

    The metrics cover deliveries, distinct messages, messages without an event time, and delays. A message is late
    if it is received more than an hour after the event time derived from its ``step``.
    """
    feed_df = job.read(FEED_SCHEMA).withColumn("hour_start", hour_start("received_at"))
    group_keys = ["shard", "hour_start"]
    delay = (to_epoch_micros("received_at") - to_epoch_micros(record_time())).alias(
        "delay"
    )
    delays_df = decode_messages(feed_df, ["step"], strings_only=True).select(
        "message_id", *group_keys, delay
    )
    messages_df = deduplicate_stream(delays_df, ["message_id"])

    max_delay = F.max("delay")
    aggregations = named(
        deliveries=count_where(col("message_id").isNull()),
        messages=count("message_id"),
        untimed=count("message_id") - count("delay"),
        late=count_where(col("delay") > MICROS_PER_HOUR),
        max_delay_seconds=floor(
            max_delay.cast("decimal(19,0)") / MICROS_PER_SECOND
        ).cast("long"),
    )
    # Union the distinct messages with one row per delivery; delivery rows have a null message_id.
    updates_df = (
        messages_df.unionByName(feed_df.select(*group_keys), allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*aggregations)
    )
    return [
        job.for_each_batch("feed_health", updates_df, feed_health(job).upsert, "update")
    ]


def _get_rejected_messages(messages_df: DataFrame) -> DataFrame:
    is_dead_letter = col("status") == DEAD
    validated_df = messages_df.withColumn(
        "bad_fields", evaluate_once(when(is_complete(), malformed_fields()))
    )
    reason = when(is_dead_letter, DEAD).otherwise("malformed").alias("reason")
    return validated_df.filter(is_dead_letter | is_non_empty("bad_fields")).select(
        *FEED_SCHEMA.fieldNames(), reason, "bad_fields"
    )
