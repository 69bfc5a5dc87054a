"""File listing and fingerprinting to detect input that a job has already processed."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_millis, xxhash64
from pyspark.sql.types import LongType, StringType, StructType

from tallylake.functions.columns import named
from tallylake.schemas import build_schema

# ``uri`` has the same format as the ``_metadata.file_path`` of the file's rows.
FILE_LISTING_SCHEMA = build_schema(
    path=StringType(), uri=StringType(), length=LongType(), modified=LongType()
)


def list_data_files(spark: SparkSession, location: str) -> DataFrame:
    """List the data files at or under a location without reading their contents."""
    files_df = spark.read.load(str(location), "binaryFile", recursiveFileLookup=True)
    modified = unix_millis("modificationTime")
    return files_df.select(
        "path", *named(uri="_metadata.file_path", length="length", modified=modified)
    )


def read_files(
    spark: SparkSession, paths: Iterable[str], schema: StructType
) -> DataFrame:
    """Read exactly the given Parquet files, escaping any glob characters in their paths."""
    return spark.read.schema(schema).parquet(
        *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
    )


def compute_fingerprint(rows: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows. Needs no data scan for ``list_data_files`` output."""
    count, hash_sum = rows.agg(
        F.count("*"), F.sum(xxhash64(struct("*")).cast("decimal(20)"))
    ).first()
    return f"{count}:{hash_sum}"
