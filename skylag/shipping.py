"""Distribute the library to executors so that their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from skylag.sources.filesystem import FileSystem, join_path
from skylag.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and ship them to the executors, unless they have already been added.

    If the library was imported from an archive, it is assumed to come from ``--py-files`` and is not shipped.
    """
    context = spark.sparkContext
    with _lock:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(f"/{_ARCHIVE_NAME}") for path in context.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = join_path(new_scratch_path(spark, "library"), _ARCHIVE_NAME)
        fs = FileSystem(spark, path)
        fs.write_bytes(path, buffer.getvalue())
        context.addPyFile(fs.qualified(path))
