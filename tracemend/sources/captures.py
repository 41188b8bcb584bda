"""Read a folder of captured command outputs, one record per file."""

import logging
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.operators.frames import create_local_dataframe
from tracemend.operators.skew import get_shuffle_partitions
from tracemend.shipping import ship_package
from tracemend.sources.folders import Folder, Steps, file_stream_reader, materialize

log = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_ENTRY_SCHEMA = "name string, is_folder boolean, length bigint, modified_us bigint"
_FILES_PER_BATCH = 64


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Return capture_id (the file URI), captured_at and content for each file under ``path``.

    Invalid UTF-8 bytes are replaced with U+FFFD. Spark's file sources skip empty files and names
    starting with '_' or '.', so the tasks list and read the files directly.
    """
    folder = Folder(spark, path)
    with Steps() as steps:
        files_df = materialize(_list_files(folder, steps))
    repartitioned_df = files_df.repartition(get_shuffle_partitions(files_df), "name")
    return _to_captures(
        repartitioned_df.mapInArrow(partial(_read_files, folder.uri), _FILE_SCHEMA)
    )


def stream_captures(spark: SparkSession, path: str) -> DataFrame:
    """Streaming version of ``read_captures``. Only move fully written files into the folder.

    The stream skips hidden and empty files, so ``report_unfollowed`` warns about any at startup.
    """
    report_unfollowed(spark, path)
    reader = (
        file_stream_reader(spark)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    return _to_captures(reader.schema(_FILE_SCHEMA).load(path))


def report_unfollowed(spark: SparkSession, path: str) -> int:
    """Count and log the hidden or empty files under ``path`` that ``stream_captures`` skips."""
    with Steps() as steps:
        files_df = _list_files(Folder(spark, path), steps)
        skipped_df = files_df.filter(
            F.col("name").rlike("/[_.]") | (F.col("length") == 0)
        )
        count, example = skipped_df.agg(F.count("*"), F.min("name")).first()
    if count:
        log.warning(
            "%d hidden or empty file(s) in %s are not followed: %s",
            count,
            path,
            example,
        )
    return count


def _list_files(folder: Folder, steps: Steps) -> DataFrame:
    """List files breadth-first, relative to ``folder``. Each level is listed in parallel."""
    ship_package(folder.spark)
    subfolders_df = create_local_dataframe(folder.spark, [[""]], "name string")
    levels = []
    while not subfolders_df.isEmpty():
        entries_df = subfolders_df.mapInArrow(
            partial(_list_entries, folder.uri), _ENTRY_SCHEMA
        )
        levels.append(steps.keep(entries_df))
        subfolders_df = (
            levels[-1]
            .filter("is_folder")
            .repartition(get_shuffle_partitions(entries_df), "name")
        )
    return reduce(DataFrame.union, levels).filter(~F.col("is_folder"))


def _list_entries(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        entries = [
            {
                "name": f"{name}/{entry.base_name}",
                "is_folder": entry.type == FileType.Directory,
                "length": entry.size or 0,
                "modified_us": (entry.mtime_ns or 0) // 1_000,
            }
            for entry in file_system.get_file_info(FileSelector(root + name))
            if entry.type in (FileType.File, FileType.Directory)
        ]
        if entries:
            yield pa.RecordBatch.from_pylist(entries)


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)

    def read_content(name: str) -> bytes:
        with file_system.open_input_file(root + name) as file:
            return file.read()

    for batch in batches:
        for file_batch in pa.table(batch).to_batches(_FILES_PER_BATCH):
            names = file_batch["name"].to_pylist()
            yield pa.record_batch(
                {
                    "path": [uri + name for name in names],
                    "modificationTime": file_batch["modified_us"].cast(
                        pa.timestamp("us", "UTC")
                    ),
                    "length": file_batch["length"],
                    "content": list(map(read_content, names)),
                }
            )


def _to_captures(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.col("path").alias("capture_id"),
        F.col("modificationTime").alias("captured_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )
