"""Working space in the folder that the cluster shares through ``spark.checkpoint.dir``.

Everything that one Spark application puts there lies under ``tallylake/<application id>``, so the
folder of a finished application can be expired as a whole. The library itself deletes nothing there.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallylake.sources.storage import join_path
from tallylake.sources.tables import store, write_table


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    name = f"{prefix}-{uuid4().hex[:12]}"
    return join_path(
        _get_scratch_root(spark), "tallylake", spark.sparkContext.applicationId, name
    )


def materialize(df: DataFrame, prefix: str = "rows") -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    The result has no lineage, survives executor loss, returns the same rows on every read, and
    has size statistics that the optimizer can use to choose a broadcast join.
    """
    return store(df, new_scratch_dir(df.sparkSession, prefix))


def materialize_with_count(
    df: DataFrame, prefix: str = "rows"
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count observed during the write."""
    scratch_dir = new_scratch_dir(df.sparkSession, prefix)
    metrics = write_table(df, scratch_dir, rows=count("*"))
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir), metrics["rows"]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallylake-"))
    return sc.getCheckpointDir()
