"""Distribute this package to executors so Python workers can import it without installing it."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from topupflow import storage

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def _archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package sources to the executors, once per application.

    Skipped if the package was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts and _PACKAGE_DIR.is_dir():
            target = storage.ManagedPath(
                spark,
                f"{storage.create_scratch_dir(spark, 'code')}/{_PACKAGE_DIR.name}_sources.zip",
            )
            target.write_bytes(_archive())
            spark.sparkContext.addPyFile(target.path)
            _shipped_contexts.add(spark.sparkContext)
