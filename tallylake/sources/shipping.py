"""Distribute this package to executors for jobs that run its Python code there."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallylake.sources.scratch import new_scratch_dir
from tallylake.sources.storage import qualify_uri, write_bytes

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to all current and future executors, once per application.

    Skipped if the package was imported from an archive, since executors already have it through ``--py-files``.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    archive_path = new_scratch_dir(spark, "tallylake") + ".zip"
    write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_uri(spark, archive_path))
    _shipped_contexts.add(spark.sparkContext)
