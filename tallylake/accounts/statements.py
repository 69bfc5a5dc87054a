"""Account statements, bucketed by account so that a single account can be read without a full scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, zeroifnull

from tallylake.accounts.entries import (
    ENTRY_ORDER,
    build_account_entries,
    select_by_role,
)
from tallylake.functions.columns import named
from tallylake.functions.money import to_money_total
from tallylake.operators.histories import SkewAwareWindow, sum_before
from tallylake.plans.star import StarSchema
from tallylake.session import get_shuffle_partitions
from tallylake.sources.journal import Journal
from tallylake.sources.storage import join_path
from tallylake.sources.tables import store

BUCKET_COLUMN = "bucket"


def statements(star: StarSchema) -> DataFrame:
    """Return every account's entries with a sequence number and running totals of the amounts sent and received."""

    def build_entries(facts: DataFrame) -> DataFrame:
        null_col = lit(None)
        return build_account_entries(facts).withColumns(
            {
                "sent": select_by_role("amount", null_col),
                "received": select_by_role(null_col, "amount"),
            }
        )

    narrow_entries = build_entries(star.facts)
    running_totals = SkewAwareWindow(
        narrow_entries, ["account_id"], ENTRY_ORDER
    ).accumulate(
        build_entries(star.facts_with_texts()),
        narrow_entries,
        entries_before=sum_before(lit(1)),
        sent_before=sum_before("sent"),
        received_before=sum_before("received"),
    )
    return running_totals.select(
        "account_id",
        (zeroifnull("entries_before") + 1).alias("entry_no"),
        select_by_role("orig_account_code", "dest_account_code").alias("account_code"),
        "transaction_id",
        "role",
        "transaction_date_time",
        "transaction_type",
        select_by_role("dest_account_code", "orig_account_code").alias(
            "counterparty_code"
        ),
        "amount",
        *named(
            balance_after="new_balance",
            sent_to_date=to_money_total(zeroifnull("sent_before") + zeroifnull("sent")),
            received_to_date=to_money_total(
                zeroifnull("received_before") + zeroifnull("received")
            ),
        ),
    )


def write_statements(star: StarSchema, path: str) -> DataFrame:
    """Write the statements partitioned by account bucket and sorted by account, and return them.

    Buckets match the shuffle partitions in both count and hash function. Except for the splits of skewed
    accounts, each task therefore already holds a single bucket, and the write needs no extra shuffle.
    """
    spark = star.facts.sparkSession
    num_buckets = get_shuffle_partitions(spark)
    df = statements(star).withColumn(
        BUCKET_COLUMN, _bucket_id(col("account_id"), num_buckets)
    )
    written_df = store(
        df.sortWithinPartitions(BUCKET_COLUMN, "account_id", "entry_no"),
        path,
        partition_by=[BUCKET_COLUMN],
    )
    _layout(spark, path).append(buckets=num_buckets, schema=df.schema.toDDL())
    return written_df.drop(BUCKET_COLUMN)


def read_statement(spark: SparkSession, path: str, account_id: int) -> DataFrame:
    """Read one account's entries, using partition pruning and predicate pushdown to skip other buckets and pages."""
    layout = _layout(spark, path).latest()
    if layout is None:
        raise FileNotFoundError(f"{path} holds no finished statements")
    account_id_lit = lit(account_id).cast("long")
    df = spark.read.schema(layout["schema"]).parquet(str(path))
    bucket_df = df.filter(
        col(BUCKET_COLUMN) == _bucket_id(account_id_lit, layout["buckets"])
    ).drop(BUCKET_COLUMN)
    return bucket_df.filter(col("account_id") == account_id_lit)


def _bucket_id(account_id: Column, num_buckets: int) -> Column:
    return pmod(F.hash(account_id), num_buckets)


def _layout(spark: SparkSession, path: str) -> Journal:
    return Journal(spark, join_path(path, "_layout"))
