"""Make this library importable in a session's Python workers."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from kinsift.sources.scratch import create_scratch_folder

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}.zip"
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors, unless ``--py-files`` or an earlier call did."""
    sc = spark.sparkContext
    with _lock:
        if not _PACKAGE.is_dir() or any(
            file.endswith(_ARCHIVE) for file in sc.listFiles
        ):
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", strict_timestamps=False
        ) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        folder = create_scratch_folder(spark)
        folder.publish_bytes(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(folder.resolve(_ARCHIVE))


@contextmanager
def library_on_path(spark: SparkSession) -> Iterator[None]:
    """Add the library to ``PYTHONPATH`` for anything registered with Spark during the block.

    Spark plans a streaming source in a separate driver-side process, which ignores shipped files.
    """
    sc = spark.sparkContext
    with _lock:
        original_env = sc.environment
        paths = filter(None, [original_env.get("PYTHONPATH"), str(_PACKAGE.parent)])
        sc.environment = original_env | {"PYTHONPATH": os.pathsep.join(paths)}
        try:
            yield
        finally:
            sc.environment = original_env
