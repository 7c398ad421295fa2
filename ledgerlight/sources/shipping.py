"""Distribute the library to executors that do not have it installed."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from ledgerlight.sources.files import HadoopFileSystem
from ledgerlight.sources.scratch import get_scratch_root

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the library once per application. Call this before defining a step that runs its code on executors."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for name, source in _iter_source_files(files("ledgerlight"), "ledgerlight"):
                zip_file.writestr(name, source)
        # Executors added later also fetch the archive, so it must exist for the lifetime of the application.
        path = f"{get_scratch_root(spark)}/library-{uuid.uuid4().hex}.zip"
        HadoopFileSystem(spark, path).create(path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _iter_source_files(
    entry: Traversable, archive_path: str
) -> Iterator[tuple[str, bytes]]:
    if entry.is_dir():
        for child in entry.iterdir():
            yield from _iter_source_files(child, f"{archive_path}/{child.name}")
    elif archive_path.endswith(".py"):
        yield archive_path, entry.read_bytes()
