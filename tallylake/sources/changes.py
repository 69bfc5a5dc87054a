"""Tracking of multi-step data replacements, with an in-progress marker that prevents reads of partial results."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from tallylake.sources.journal import JournalEntry, Journal
from tallylake.sources.storage import join_path


class ChangeLog:
    """Sequential log of changes to the tables in one directory. Tables with no recorded changes are considered ready."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._marks = Journal(spark, join_path(folder, "_changes"))

    def finished(self) -> int:
        return self._latest()["finished"]

    def unfinished(self) -> JournalEntry | None:
        """Return the plan of the in-progress or interrupted change, or None if there is none."""
        return self._latest()["plan"]

    def require_ready(self) -> None:
        if self.unfinished() is not None:
            raise RuntimeError(
                f"the tables in {self.folder} are not ready: run the job that was changing them again"
            )

    @contextmanager
    def applying(self, **plan: Any) -> Iterator[None]:
        """Mark the tables as not ready until the ``with`` block succeeds, persisting ``plan`` for recovery on restart."""
        finished_count = self.finished()
        self._marks.append(finished=finished_count, plan=plan)
        yield
        self._marks.append(finished=finished_count + 1, plan=None)

    def _latest(self) -> JournalEntry:
        return self._marks.latest() or {"finished": 0, "plan": None}
