"""Read a folder as an object table with one row per file.

Spark's file sources skip names that start with an underscore or a dot. Documents can have any name, so this module
lists and reads the files in custom tasks.
"""

from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    lower,
    substr,
    substring_index,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.functions.text import file_name
from tillhouse.operators.relational import repartition_across_cores
from tillhouse.sources.folders import arrow_location, qualify_path
from tillhouse.sources.readers import create_local_df
from tillhouse.sources.workspace import ScratchTables

# Media types by file extension.
CONTENT_TYPES = {
    "pdf": "application/pdf",
    "json": "application/json",
    "txt": "text/plain",
    "html": "text/html",
    "png": "image/png",
    "jpg": "image/jpeg",
}
UNKNOWN_CONTENT_TYPE = "application/octet-stream"
_ENTRY_SCHEMA = "path string, is_folder boolean, size bigint, updated timestamp"


def _list_entries(
    folders_df: DataFrame, file_system: FileSystem, name_pattern: str
) -> DataFrame:
    """List the subfolders and matching files directly under each folder."""
    arrow_schema = to_arrow_schema(folders_df.schema)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                (entry.path, entry.type == FileType.Directory, entry.size, entry.mtime)
                for entry in file_system.get_file_info(FileSelector(folder))
                if entry.type == FileType.Directory
                or entry.is_file
                and fnmatchcase(entry.base_name, name_pattern)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(arrow_schema))
            )

    return folders_df.mapInArrow(list_folders, folders_df.schema)


def _list_files(
    spark: SparkSession, file_system: FileSystem, root: str, name_pattern: str
) -> DataFrame:
    """List matching files breadth-first, distributing each level's folders across the cluster."""
    scratch, depth = ScratchTables(spark), 0
    folders_df = create_local_df(spark, [(root, True, None, None)], _ENTRY_SCHEMA)
    while True:
        level_df = _list_entries(folders_df, file_system, name_pattern).withColumn(
            "depth", lit(depth)
        )
        entries_df = scratch.extend("entries", level_df)
        subfolders_df = entries_df.where(
            col("is_folder") & (col("depth") == depth)
        ).drop("depth")
        if subfolders_df.isEmpty():
            return entries_df.where(~col("is_folder"))
        folders_df = repartition_across_cores(subfolders_df, "path")
        depth = depth + 1


def _content(file_system: FileSystem) -> Column:
    """Return a column with the bytes of the file at ``path``, or null if it is missing or access is denied.

    Only one file is held in memory at a time.
    """

    def read_file(path: str) -> bytes | None:
        try:
            with file_system.open_input_file(path) as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            return None

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array([read_file(path)], pa.binary())
            for paths in batches
            for path in paths.to_pylist()
        )

    return read_files("path")


def read_object_table(
    spark: SparkSession, folder: str, name_pattern: str = "*.pdf"
) -> DataFrame:
    """Return one row per file under ``folder`` whose name matches the pattern. Listing is recursive and eager.

    ``content`` holds the file's bytes. Files are opened only by queries that use ``content`` or ``has_content``.
    """
    file_system, root = arrow_location(spark, folder)
    files_df = repartition_across_cores(
        _list_files(spark, file_system, root, name_pattern), "path"
    )
    relative_path = substr("path", lit(len(root.rstrip("/")) + 2))
    content_types = create_map(
        *(lit(part) for entry in CONTENT_TYPES.items() for part in entry)
    )
    content_type = try_element_at(
        content_types, lower(substring_index("path", ".", -1))
    )
    return files_df.withColumn("content", _content(file_system)).select(
        concat_ws(
            "/", lit(qualify_path(spark, folder).rstrip("/")), relative_path
        ).alias("uri"),
        relative_path.alias("relative_path"),
        file_name("path").alias("document_name"),
        coalesce(content_type, lit(UNKNOWN_CONTENT_TYPE)).alias("content_type"),
        "size",
        col("content").isNotNull().alias("has_content"),
        "updated",
        "content",
    )
