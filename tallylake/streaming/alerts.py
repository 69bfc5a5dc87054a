"""Streaming fraud alerts and scores, appended in the micro-batch that triggers them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tallylake.functions.clock import day_of, is_within_day_after
from tallylake.functions.columns import evaluate_once, named
from tallylake.functions.money import cents, is_valid_money
from tallylake.functions.parsing import parse_field
from tallylake.functions.patterns import CASH_OUT, TRANSFER, is_origin_drained
from tallylake.functions.text import canonical_type
from tallylake.models import classifier
from tallylake.models.store import load_model
from tallylake.plans import cleaning
from tallylake.schemas import (
    FEED_SCHEMA,
    LARGE_TRANSFER_THRESHOLD,
    MONEY_TYPE,
    SILVER_SCHEMA,
    build_schema,
)
from tallylake.sources.feed import decode_messages
from tallylake.streaming.duplicates import deduplicate_stream
from tallylake.streaming.job import StreamJob

LARGE_TRANSFER_TABLE = "large_transfers"
CASHOUT_TABLE = "drain_cashouts"
SCORE_TABLE = "scores"
LARGE_TRANSFERS_SCHEMA = build_schema(
    message_id=LongType(),
    received_at=TimestampNTZType(),
    txn_ts=TimestampNTZType(),
    name_orig=StringType(),
    name_dest=StringType(),
    amount=MONEY_TYPE,
)
DRAIN_CASHOUTS_SCHEMA = build_schema(
    victim=StringType(),
    mule=StringType(),
    agent=StringType(),
    amount=MONEY_TYPE,
    transfer_ts=TimestampNTZType(),
    cashout_ts=TimestampNTZType(),
)
SCORED_MESSAGES_SCHEMA = build_schema(
    message_id=LongType(),
    type=StringType(),
    name_orig=StringType(),
    name_dest=StringType(),
    amount=MONEY_TYPE,
    txn_ts=TimestampNTZType(),
    is_fraud=BooleanType(),
    score=DoubleType(),
    predicted_fraud=BooleanType(),
)


def start_large_transfer_alerts(
    job: StreamJob, limit: int = LARGE_TRANSFER_THRESHOLD
) -> list[StreamingQuery]:
    """Emit one alert per message that reports a transfer above ``limit``, even if its other fields are invalid.

    Redeliveries are deduplicated after filtering, so only the IDs of alerted messages are kept in state.
    """
    messages = decode_messages(
        job.read(FEED_SCHEMA),
        ["step", "type", "amount", "nameOrig", "nameDest"],
        strings_only=True,
    )
    transfers = messages.filter(canonical_type() == TRANSFER).withColumn(
        "amount", evaluate_once(parse_field("amount"))
    )
    large_transfers = transfers.withColumn("amount", cents("amount")).filter(
        col("amount") > limit
    )
    large_transfers = cleaning.rename_to_silver(
        cleaning.with_event_time(large_transfers)
    )
    alerts = deduplicate_stream(
        large_transfers.select(*LARGE_TRANSFERS_SCHEMA.fieldNames()), ["message_id"]
    )
    return [job.append_to(LARGE_TRANSFER_TABLE, alerts)]


def start_drain_cashout_alerts(job: StreamJob, lanes: int = 16) -> list[StreamingQuery]:
    """Alert when a transfer drains an account and its recipient cashes out the same amount within 24 hours.

    Either side of the join may arrive first and arbitrarily late, so both are deduplicated and kept in state.
    The join key includes the amount and day as well as the account, which spreads a hot account across tasks
    and avoids comparing its transactions from other days. To further reduce skew, cash-outs are salted into
    ``lanes`` buckets and the much rarer drains are replicated to each. Do not change ``lanes`` between restarts.
    """
    rows = job.read(SILVER_SCHEMA).filter(
        col("txn_ts").isNotNull() & is_valid_money("amount")
    )
    drains = rows.filter((canonical_type() == TRANSFER) & is_origin_drained())
    drains = _select_distinct(
        drains, victim="name_orig", mule="name_dest", transfer_ts="txn_ts"
    )
    cashouts = rows.filter(canonical_type() == CASH_OUT)
    cashouts = _select_distinct(
        cashouts, mule="name_orig", agent="name_dest", cashout_ts="txn_ts"
    )

    candidate_days = array(day_of("transfer_ts"), date_add(day_of("transfer_ts"), 1))
    all_salts = lit(list(range(lanes)))
    cashout_salt = pmod(F.hash("agent", "cashout_ts"), lit(lanes))
    replicated_drains = drains.withColumn("day", explode(candidate_days)).withColumn(
        "lane", explode(all_salts)
    )
    salted_cashouts = cashouts.withColumns(
        {"day": day_of("cashout_ts"), "lane": cashout_salt}
    )
    candidate_pairs = replicated_drains.join(
        salted_cashouts, ["mule", "amount", "day", "lane"]
    )
    alerts = candidate_pairs.filter(
        is_within_day_after("cashout_ts", "transfer_ts")
    ).select(*DRAIN_CASHOUTS_SCHEMA.fieldNames())
    return [job.append_to(CASHOUT_TABLE, alerts)]


def start_scoring(job: StreamJob, model_folder: str) -> list[StreamingQuery]:
    """Score each valid message once with a saved model. A restart reloads the model without retraining."""
    valid_messages = cleaning.filter_valid_rows(decode_messages(job.read(FEED_SCHEMA)))
    silver = deduplicate_stream(
        cleaning.to_silver(valid_messages, keep=["message_id"]), ["message_id"]
    )
    scores = classifier.score(
        load_model(job.spark, model_folder), silver, keep=["message_id"]
    )
    return [job.append_to(SCORE_TABLE, scores)]


def _select_distinct(rows: DataFrame, **columns: str) -> DataFrame:
    projected_df = rows.select(*named(amount=cents("amount"), **columns))
    return deduplicate_stream(projected_df, projected_df.columns)
