"""Manage the shared folder for intermediate results, which survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import hadoop_path
from tillhouse.sources.writers import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Included in temp folder names to uniquely identify the ones created by this process.
_RUN_ID = uuid.uuid4().hex
_folder_counter = count()


@cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode only."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_temp_folder()


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new path under the shared folder that is unique across runs."""
    return f"{shared_folder(spark)}/{prefix}-{_RUN_ID}-{next(_folder_counter)}"


def delete_if_temp_folder(spark: SparkSession, path: str) -> bool:
    """Delete a path if it is within a ``new_temp_folder`` of this run, and return whether it is."""
    relative_parts = path.removeprefix(f"{shared_folder(spark)}/").split("/")
    is_owned_by_run = f"-{_RUN_ID}-" in relative_parts[0] and ".." not in relative_parts
    if is_owned_by_run:
        file_system, jvm_path = hadoop_path(spark, path)
        file_system.delete(jvm_path, True)
    return is_owned_by_run


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new temp folder."""
    return output_dir.rstrip("/") if output_dir else new_temp_folder(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so it can be reused without recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


class ScratchTables:
    """Named intermediate tables in a new temp folder. Reusing a name overwrites its table, which limits storage."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_temp_folder(spark, "scratch")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back, truncating its lineage and giving it accurate size statistics."""
        return write_table(df, f"{self._folder}/{name}")

    def extend(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the full table. ``df`` may be derived from that same table."""
        return write_table(df, f"{self._folder}/{name}", "append")

    def discard(self, *names: str) -> None:
        """Delete tables that will not be read again."""
        for name in names:
            delete_if_temp_folder(self._spark, f"{self._folder}/{name}")


def stage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to its own staging table in the shared folder and read it back.

    Iterative jobs use this instead of ``materialize``: a table has accurate size statistics, whereas a checkpoint
    inherits an estimate that multiplies with every join in every iteration.
    """
    return ScratchTables(df.sparkSession).keep("stage", df)
