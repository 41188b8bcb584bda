"""Folder operations on Hadoop-compatible file systems, and scratch space on shared storage."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Folder:
    """A folder at any path Spark supports, such as a local path or ``hdfs://...``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._written: dict[str, Folder] = {}

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, with special characters percent-encoded."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def write_file(self, name: str, content: bytes) -> str:
        """Write a new small file to the folder and return its fully qualified path."""
        location = (self / name)._location
        stream = self._file_system.create(location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._file_system.makeQualified(location).toString()

    def write_once(self, name: str, rows: DataFrame, **partition_cols: Column) -> bool:
        """Write the rows to the Parquet folder ``name`` unless it exists. Return True if written.

        The write is atomic: rows go to a hidden staging folder that is then renamed, so readers
        never see partial output and an interrupted write is safe to retry. The output is
        partitioned by ``partition_cols`` into ``<keyword>=<value>`` folders.
        """
        if (self / name).exists():
            return False
        self._publish(self._draft(rows, partition_cols), name)
        return True

    def write_over(
        self, name: str, rows: DataFrame, backup_name: str, **partition_cols: Column
    ) -> None:
        """Like ``write_once``, but replace an existing ``name``, moving it to ``backup_name``."""
        staging_folder = self._draft(rows, partition_cols)
        if (self / name).exists():
            self._move(self / name, backup_name)
            if self._written.pop(name, None) is not None:
                self._written[backup_name] = self / backup_name
        self._publish(staging_folder, name)

    def take_back(self, name: str) -> None:
        """Delete ``name`` only if it was written by this instance."""
        if (target := self._written.pop(name, None)) is not None:
            self._file_system.delete(target._location, True)

    def _draft(self, rows: DataFrame, partition_cols: dict[str, Column]) -> "Folder":
        staging_folder = self / f"_draft-{uuid.uuid4().hex}"
        rows.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
            staging_folder.path
        )
        return staging_folder

    def _publish(self, staging_folder: "Folder", name: str) -> None:
        self._move(staging_folder, name)
        self._written[name] = self / name

    def _move(self, source: "Folder", name: str) -> None:
        target = self / name
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(source._location, target._location):
            raise OSError(f"could not move {source.path} to {target.path}")


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age. Spark's default limit is one week."""
    return spark.readStream.option("maxFileAge", "1000000d")


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the cluster's shared checkpoint folder.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracemend-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = (
        get_shared_folder(spark) / f"tracemend-{purpose}-{uuid.uuid4().hex}"
    ).create()
    folder._file_system.deleteOnExit(folder._location)
    return folder


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a new scratch folder if ``path`` is None."""
    return (
        create_scratch_folder(spark, "output") if path is None else Folder(spark, path)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the rows to shared storage so they are computed once and survive executor loss."""
    return _materialize(rows, create_scratch_folder(rows.sparkSession, "step"))


class Steps:
    """Context manager that tracks materialized intermediate results and deletes them on exit.

    A DataFrame used after the block must not depend on them, so pass it through ``materialize``.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, Folder] = {}

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *failure) -> None:
        self.release_all()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows until the block exits or the result is released."""
        folder = create_scratch_folder(rows.sparkSession, "step")
        materialized_df = _materialize(rows, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files behind results of ``keep`` early. Other DataFrames are ignored."""
        for df in dfs:
            if (folder := self._folders.pop(df, None)) is not None:
                folder._file_system.delete(folder._location, True)

    def release_all(self) -> None:
        self.release(*self._folders)


def _materialize(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write the rows to Parquet and read them back, cleaning up shuffle files immediately."""
    spark = rows.sparkSession
    path = f"{folder.path}/rows"
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_setting)
    return spark.read.schema(rows.schema).parquet(path)
