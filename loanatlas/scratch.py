"""Materialize intermediate results so that they survive executor loss.

Everything is written under the shared folder configured in `spark.checkpoint.dir`.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from loanatlas.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_working_folders: ContextVar[list[str]] = ContextVar("working_folders")


def get_app_scratch_folder(spark: SparkSession) -> str:
    """Return this Spark application's subfolder of the shared checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get(CHECKPOINT_SETTING, None) or _temporary_folder(
            sc.master
        )
        sc.setCheckpointDir(checkpoint_root)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path that all executors can access."""
    folder = files.new_managed_folder(f"{get_app_scratch_folder(spark)}/{prefix}")
    _working_folders.get([]).append(folder)
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` so that downstream steps can reuse it without recomputation."""
    get_app_scratch_folder(frame.sparkSession)
    return frame.checkpoint()


def write_through(frame: DataFrame, codec: str | None = None) -> DataFrame:
    """Write `frame` as Parquet and read it back, for wide results and iterative job state.

    Unlike a checkpoint, Parquet supports column pruning and has accurate size statistics. A
    checkpoint keeps the optimizer's size estimate, which multiplies with every join in a loop until
    query planning stalls.
    """
    folder = new_scratch_folder(frame.sparkSession, "table")
    frame.write.parquet(folder, compression=codec)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(folder)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def delete_materialized(materialized_df: DataFrame) -> None:
    """Delete the files backing a `write_through` result, which must not be read afterwards."""
    files.remove_managed_folder(
        materialized_df.sparkSession, _folder_by_df.pop(materialized_df)
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit. The block must persist its result elsewhere."""
    scratch_folders: list[str] = []
    token = _working_folders.set(scratch_folders)
    try:
        yield
    finally:
        _working_folders.reset(token)
        for folder in scratch_folders:
            files.remove_managed_folder(spark, folder)


def materialize_and_clean_up(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn`, then delete its intermediate scratch folders."""
    scratch_folders: list[str] = []
    token = _working_folders.set(scratch_folders)
    try:
        result_df = build_fn()
    finally:
        _working_folders.reset(token)
    materialized_df = write_through(result_df)
    for folder in scratch_folders:
        files.remove_managed_folder(materialized_df.sparkSession, folder)
    return materialized_df


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="loanatlas-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
