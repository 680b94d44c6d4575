"""Help for code that runs in Python workers: finding this package, and giving memory back."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parent.parent
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession | None = None) -> None:
    """Send the package to the executors, once for each application.

    Functions that run in Python workers are found there by their module; a
    session started without ``--py-files`` lacks it.  The archive goes through
    Spark's own file distribution and is removed when this process ends.
    """
    context = (spark or SparkSession.active()).sparkContext
    if context.applicationId not in _shipped:
        folder = _shipped.setdefault(context.applicationId, tempfile.TemporaryDirectory(prefix="package-"))
        context.addPyFile(shutil.make_archive(
            f"{folder.name}/{_PACKAGE.name}", "zip", root_dir=_PACKAGE.parent, base_dir=_PACKAGE.name))


def release_memory() -> None:
    """Give freed memory back to the system.

    A worker serves many tasks; without this it holds the most it ever used,
    beside the executor's heap.  Does nothing where the C library can't.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
