"""Distribute the library so that Python workers on the executors can import it."""

import io
import os
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

import starloom
from starloom.runtime import scratch_folder
from starloom.sources.files import write_bytes

_PACKAGE_DIR = Path(starloom.__file__).parent
_supplied_contexts = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        # If the library was imported from an archive, --py-files has already distributed it.
        if sc in _supplied_contexts or not _PACKAGE_DIR.is_dir():
            return
        if sc.master.partition("[")[0] == "local":
            paths = [str(_PACKAGE_DIR.parent), sc.environment.get("PYTHONPATH")]
            sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
        else:
            archive_path = scratch_folder(spark, "starloom") + ".zip"
            write_bytes(spark, archive_path, _zip_modules())
            sc.addPyFile(archive_path)
        _supplied_contexts.add(sc)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
