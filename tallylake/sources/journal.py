"""Durable commit log of a job's completed work."""

import json
from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.sources import storage
from tallylake.sources.tables import create_empty_df

JournalEntry = dict[str, Any]


class Journal:
    """Append-only log of numbered JSON files in one directory. Supports a single writer at a time.

    A job writes its data first, then commits by appending an entry. Uncommitted work is
    rewritten on restart. Dates, times and decimals are read back as strings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __len__(self) -> int:
        """Count the entries by exponential search, which relies on them being numbered without gaps."""

        def is_absent(index: int) -> bool:
            return not storage.exists(self.spark, self._file(index))

        bound = 1
        while not is_absent(bound - 1):
            bound *= 2
        return bisect_left(range(bound - 1), True, lo=bound // 2, key=is_absent)

    def entries(self, skip: int = 0) -> list[JournalEntry]:
        return [self._read(index) for index in range(skip, len(self))]

    def latest(self) -> JournalEntry | None:
        count = len(self)
        return self._read(count - 1) if count else None

    def append(self, **entry: Any) -> JournalEntry:
        """Atomically append an entry and return it as it will be read back."""
        entry_json = json.dumps(entry, default=str)
        temp_path = storage.join_path(self.folder, f".{uuid4().hex}.draft")
        storage.write_text(self.spark, temp_path, entry_json + "\n")
        storage.move(self.spark, temp_path, self._file(len(self)))
        return json.loads(entry_json)

    def as_table(self, schema: StructType) -> DataFrame:
        """Return all entries as a DataFrame, for reporting on the job's history."""
        return (
            self.spark.read.schema(schema).json(str(self.folder))
            if len(self)
            else create_empty_df(self.spark, schema)
        )

    def _file(self, index: int) -> str:
        return storage.join_path(self.folder, f"{index + 1:010d}.json")

    def _read(self, index: int) -> JournalEntry:
        return json.loads(storage.read_text(self.spark, self._file(index)))
