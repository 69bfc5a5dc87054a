"""Decode real-time broker messages whose payload is a raw record encoded as a JSON object."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from tallylake.functions.columns import evaluate_once, named
from tallylake.schemas import RECORD_FIELDS, build_schema

LANDED, DEAD = "landed", "dead"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# By default the parser rejects deep nesting and long values, which would let a padded message evade alerting.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)

_JSON_STRING_PATTERN = r"""(?s)"((?:[^"\\]++|\\.)*+"?)"""


def decode_messages(
    messages: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    strings_only: bool = False,
) -> DataFrame:
    """Parse message payloads, adding ``status`` and the record ``fields`` to a batch or streaming DataFrame.

    The status is ``landed`` if the payload is exactly one well-formed JSON object. Otherwise it is ``dead`` and
    all fields are null. Non-string values keep their JSON text, or become null with ``strings_only``.
    """
    # With ``strings_only``, prefix every string and key with a letter that no other JSON value can start with.
    prefix = "s" if strings_only else ""
    payload = (
        regexp_replace("payload", _JSON_STRING_PATTERN, f'"{prefix}$1')
        if strings_only
        else col("payload")
    )
    payload_schema = build_schema(
        **{prefix + field: StringType() for field in fields}, _seal=StringType()
    )
    # from_json ignores anything after the first value. To detect trailing content, wrap the payload in an
    # array that ends with a sentinel, which only parses as the second element if nothing follows the object.
    sentinel = xxhash64("payload").cast("string")
    wrapped_payload = concat(
        lit("["), payload, lit(',{"_seal":"'), sentinel, lit('"}]')
    )
    values = from_json(
        wrapped_payload,
        ArrayType(payload_schema),
        STRICT_JSON_OPTIONS | UNLIMITED_JSON_OPTIONS,
    )
    parsed_df = messages.withColumn("_values", evaluate_once(values))
    record = when(get("_values", 1)["_seal"] == sentinel, get("_values", 0))
    validated_df = parsed_df.withColumn("_record", evaluate_once(record))

    def extract_field(field: str) -> Column:
        value = col("_record")[prefix + field]
        return (
            when(value.startswith(prefix), substr(value, lit(2)))
            if strings_only
            else value
        )

    status = when(isnull("_record"), DEAD).otherwise(LANDED)
    return validated_df.select(
        *messages.columns,
        *named(status=status, **{field: extract_field(field) for field in fields}),
    )
