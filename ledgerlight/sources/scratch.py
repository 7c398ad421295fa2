"""Intermediate results materialized in the cluster's shared checkpoint directory.

A materialized ("pinned") result has no lineage, survives executor loss, and gives the optimizer
accurate size statistics and column pruning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlight.sources.files import HadoopFileSystem

OBSERVATION_WAIT_SECONDS = 30

_current_scratch_dir: ContextVar[str | None] = ContextVar(
    "enclosing_folder", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlight-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/ledgerlight-{sc.applicationId}"


class ScratchDirectory:
    """A private directory for materialized results. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession):
        root = _current_scratch_dir.get() or get_scratch_root(spark)
        self._spark = spark
        self._folder = HadoopFileSystem(spark, root).new_folder(root)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def pin(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Eagerly materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        df.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def pin_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Materialize ``df`` and compute the aggregate ``metric`` in the same pass."""
        observation, metrics = Observation(), {}
        pinned_df = self.pin(df.observe(observation, metric.alias("value")))
        # Observed metrics arrive as listener events, which can be dropped under load. On timeout, rescan the files.
        wait_thread = Thread(
            target=lambda: metrics.update(observation.get), daemon=True
        )
        wait_thread.start()
        wait_thread.join(OBSERVATION_WAIT_SECONDS)
        return pinned_df, (
            metrics["value"] if metrics else pinned_df.agg(metric).first()[0]
        )

    def pin_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        return self.pin_measured(df, F.count("*"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the block on exit, including results from nested calls.

    Use this for steps that write all their output before the block ends, such as an import or a micro-batch.
    """
    with ScratchDirectory(spark) as scratch:
        token = _current_scratch_dir.set(scratch.new_path())
        try:
            yield
        finally:
            _current_scratch_dir.reset(token)


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for later reads. Its files are kept until the enclosing ``scratch_scope``, if any, exits."""
    return ScratchDirectory(df.sparkSession).pin(df)
