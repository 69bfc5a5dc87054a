"""Column names, schemas and value domains for every layer."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eleven string fields of a raw record, in file order and with their source names.
RECORD_FIELDS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
)
# Records missing any of these fields are excluded from Silver.
REQUIRED_FIELDS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "isFraud",
)
TEXT_FIELDS = ("type", "nameOrig", "nameDest")
MONEY_FIELDS = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)
FLAG_FIELDS = ("isFraud", "isFlaggedFraud")
TYPED_FIELDS = ("step", *MONEY_FIELDS, *FLAG_FIELDS)

# Ingestion metadata of a raw row. Sorting by these columns gives a total order with no ties.
ARRIVAL_ORDER = ("arrived_at", "source_file", "line_no")

# Source field name to Silver column name, for the fields that are renamed.
SILVER_COLUMN_MAPPING = {
    "nameOrig": "name_orig",
    "oldbalanceOrg": "old_balance_orig",
    "newbalanceOrig": "new_balance_orig",
    "nameDest": "name_dest",
    "oldbalanceDest": "old_balance_dest",
    "newbalanceDest": "new_balance_dest",
    "isFraud": "is_fraud",
    "isFlaggedFraud": "is_flagged_fraud",
}
MONEY_COLUMNS = (
    "amount",
    "old_balance_orig",
    "new_balance_orig",
    "old_balance_dest",
    "new_balance_dest",
)
FLAG_COLUMNS = ("is_fraud", "is_flagged_fraud")

# Documented value domains: transaction types, hourly steps in one month, warehouse string length limits,
# and the amount above which the source should flag a transfer.
KNOWN_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
MAX_STEP = 744
TYPE_MAX_LENGTH = 10
ACCOUNT_CODE_MAX_LENGTH = 15
FIELD_MAX_LENGTHS = {
    "type": TYPE_MAX_LENGTH,
    "nameOrig": ACCOUNT_CODE_MAX_LENGTH,
    "nameDest": ACCOUNT_CODE_MAX_LENGTH,
}
LARGE_TRANSFER_THRESHOLD = 200_000

MONEY_TYPE = DecimalType(18, 2)
MONEY_TOTAL_TYPE = DecimalType(28, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


RECORD_SCHEMA = build_schema(**dict.fromkeys(RECORD_FIELDS, StringType()))
LINE_POSITION_SCHEMA = build_schema(source_file=StringType(), line_no=LongType())
LANDING_LINES_SCHEMA = build_schema(LINE_POSITION_SCHEMA, line_text=StringType())
BRONZE_SCHEMA = build_schema(
    build_schema(LINE_POSITION_SCHEMA, arrived_at=TimestampNTZType()), RECORD_SCHEMA
)
FEED_SCHEMA = build_schema(
    message_id=LongType(),
    shard=IntegerType(),
    received_at=TimestampNTZType(),
    payload=StringType(),
)

SILVER_SCHEMA = build_schema(
    type=StringType(),
    amount=DoubleType(),
    name_orig=StringType(),
    old_balance_orig=DoubleType(),
    new_balance_orig=DoubleType(),
    name_dest=StringType(),
    old_balance_dest=DoubleType(),
    new_balance_dest=DoubleType(),
    is_fraud=BooleanType(),
    is_flagged_fraud=BooleanType(),
    txn_ts=TimestampNTZType(),
    datetime=DateType(),
)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.fieldNames())
# Holds the original CSV line when its fields do not match the header.
CORRUPT_RECORD_COLUMN = "broken_line"
# The Silver date column used to partition stored tables.
DAY_COLUMN = "datetime"


def build_type_dimension_schema(key_type: DataType) -> StructType:
    """Build the type dimension schema. A new star schema uses ``int`` keys; a warehouse may use ``bigint``."""
    return build_schema(type_id=key_type, transaction_type=StringType())


def build_fact_schema(key_type: DataType) -> StructType:
    """Build the transaction fact schema. ``key_type`` must match the key of the type dimension."""
    return build_schema(
        transaction_id=LongType(),
        type_id=key_type,
        orig_account_id=LongType(),
        dest_account_id=LongType(),
        old_balance_orig=MONEY_TYPE,
        new_balance_orig=MONEY_TYPE,
        old_balance_dest=MONEY_TYPE,
        new_balance_dest=MONEY_TYPE,
        amount=MONEY_TYPE,
        is_fraud=BooleanType(),
        is_flagged_fraud=BooleanType(),
        transaction_date_time=TimestampNTZType(),
    )


ACCOUNTS_SCHEMA = build_schema(account_id=LongType(), account_code=StringType())
WAREHOUSE_TYPES_SCHEMA = build_type_dimension_schema(LongType())
WAREHOUSE_FACTS_SCHEMA = build_fact_schema(LongType())
FACT_COLUMNS = tuple(WAREHOUSE_FACTS_SCHEMA.fieldNames())

# Schemas of the tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "landing_lines": LANDING_LINES_SCHEMA,
    "bronze_txns": BRONZE_SCHEMA,
    "txn_feed": FEED_SCHEMA,
    "silver_txns": SILVER_SCHEMA,
    "dwh_txns": WAREHOUSE_FACTS_SCHEMA,
    "dwh_accounts": ACCOUNTS_SCHEMA,
    "dwh_types": WAREHOUSE_TYPES_SCHEMA,
}
# Relative table paths in a lake built from landed files.
LAKE_TABLE_PATHS = {
    "bronze_txns": "bronze",
    "silver_txns": "silver",
    "dwh_txns": "gold/transaction",
    "dwh_accounts": "gold/account",
    "dwh_types": "gold/transaction_type",
}
