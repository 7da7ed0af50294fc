"""Distribute this library's code to the Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from stallwatch.scratch import create_scratch_folder

_ARCHIVE = "stallwatch-library.zip"

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that Spark already distributes.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = create_scratch_folder(spark, "library")
        folder.write_once(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(folder.path_of(_ARCHIVE))
        _shipped_app_ids.add(sc.applicationId)
