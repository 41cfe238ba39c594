"""Shared storage for intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from foliomill.storage.locations import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_locations: ContextVar[list[Location] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="foliomill-")


def allocate_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a new, unique location in the shared folder."""
    return Location(
        spark, f"{get_shared_folder(spark)}/foliomill-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in the shared folder and read it back.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size statistics
    for choosing a join strategy. The table lasts until the application exits, or until the end
    of an enclosing ``short_lived_tables`` block.
    """
    spark = df.sparkSession
    folder = allocate_folder(spark, "stage")
    df.write.parquet(str(folder))
    if (temp_folders := _temp_locations.get()) is None:
        folder.remove_at_exit()
    else:
        temp_folders.append(folder)
    return spark.read.schema(df.schema).parquet(folder.pattern)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created inside this block."""
    temp_folders: list[Location] = []
    token = _temp_locations.set(temp_folders)
    try:
        yield
    finally:
        _temp_locations.reset(token)
        for folder in temp_folders:
            folder.remove()


@contextmanager
def early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each write inside this block finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
