"""Make this package importable in the executors' Python workers, whether or not it is installed there."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.sources.folders import qualify_path, write_file
from tillhouse.sources.workspace import new_temp_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute the package via the shared folder, once per application, unless imported from an archive."""
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        path = qualify_path(spark, f"{new_temp_folder(spark, _PACKAGE_DIR.name)}.zip")
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
