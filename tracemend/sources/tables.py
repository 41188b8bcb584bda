"""Parquet tables whose writes can be retried after a failure without duplicating or losing rows.

Every write atomically commits one new folder, and no file is overwritten. A table supports one
writer at a time and any number of readers.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracemend.sources.folders import Folder, file_stream_reader

CURRENT = "version=current"

_REPLACED = "_replaced"
_MERGE_RULE = "merge_rule"
_SNAPSHOT = "whole"
_DELTA = "changes"
_VERSION_NAME = re.compile(rf"([0-9]{{10}})-({_SNAPSHOT}|{_DELTA})-(.+)")


class _ParquetTable:
    """Base class for Parquet tables. Pass a ``schema`` to allow reads before the first write."""

    def __init__(self, folder: Folder, schema: StructType | str | None = None):
        self.folder = folder
        self.schema = schema

    def _write(self, name: str, df: DataFrame) -> bool:
        self.schema = df.schema
        return self.folder.write_once(name, df)

    def _read(self, *paths: str) -> DataFrame:
        if not paths and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        return (reader if self.schema is None else reader.schema(self.schema)).parquet(
            *paths
        )


class AppendTable(_ParquetTable):
    """An append-only table of named partitions, also readable as a plain Parquet folder."""

    def append(self, df: DataFrame, partition: str | None = None) -> bool:
        """Append the rows unless the partition already exists. Return True if written."""
        return self._write(f"part={partition or uuid.uuid4().hex}", df)

    def has_part(self, partition: str) -> bool:
        return (self.folder / f"part={partition}").exists()

    def parts(self) -> list[str]:
        return [name.removeprefix("part=") for name in self.folder.names()]

    def read(self, partition: str | None = None) -> DataFrame:
        """Read the whole table or a single partition."""
        path = self.folder.create().path
        return self._read(path if partition is None else f"{path}/part={partition}")

    def follow(self, **options: str | int) -> DataFrame:
        """Stream the existing rows and any partitions appended later."""
        reader = file_stream_reader(self.folder.spark).options(
            recursiveFileLookup=True, **options
        )
        return reader.schema(self.schema).parquet(self.folder.create().path)


class VersionedTable(_ParquetTable):
    """A table that each write replaces in full. The old version stays readable until the swap.

    The current version is always the plain Parquet folder ``version=current``, so readers do not
    need this library. Previous versions are moved to ``_replaced``, which Parquet readers ignore.
    """

    def replace(self, df: DataFrame, **partition_cols: Column) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        self.schema = df.schema
        backup_number = max(map(int, (self.folder / _REPLACED).names()), default=0) + 1
        self.folder.write_over(
            CURRENT, df, f"{_REPLACED}/{backup_number:010d}", **partition_cols
        )
        return self.read()

    def read(self) -> DataFrame:
        current = self.folder / CURRENT
        # Fall back to the last replaced version if a writer crashed between its two renames.
        return self._read(
            *([current.path] if current.exists() else self.superseded()[-1:])
        )

    def superseded(self) -> list[str]:
        """Return the paths of previous versions, oldest first, for the site's retention job."""
        replaced = self.folder / _REPLACED
        return [f"{replaced.path}/{name}" for name in replaced.names()]

    def tidy(self) -> None:
        """Delete the previous versions that this ``folder`` instance wrote during this run."""
        for name in (self.folder / _REPLACED).names():
            self.folder.take_back(f"{_REPLACED}/{name}")


class _Version(NamedTuple):
    number: int
    kind: str
    load: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.load}"


@dataclass(frozen=True)
class MergeRule:
    """An associative and commutative aggregation that merges rows into one per key.

    The ``lowest`` columns are compared lexicographically and all taken from the minimum row, and
    the ``highest`` columns likewise from the maximum row. Each ``summed`` column is summed.
    """

    key: Sequence[str]
    lowest: Sequence[str] = ()
    highest: Sequence[str] = ()
    summed: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(*self.key).agg(
            *(F.min(F.struct(*self.lowest))[name].alias(name) for name in self.lowest),
            *(
                F.max(F.struct(*self.highest))[name].alias(name)
                for name in self.highest
            ),
            *(F.sum(name).alias(name) for name in self.summed),
        )
        return merged_df.select(*df.columns)


class KeyedTable(_ParquetTable):
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    A merge writes a delta with only the affected keys, so its cost scales with the load rather than
    the table. Every ``fold_every``-th merge compacts the table into a full snapshot to keep reads
    cheap. A repeated load ID is detected only as long as its version folder exists.
    """

    def __init__(
        self,
        folder: Folder,
        rule: MergeRule,
        schema: StructType | str | None = None,
        fold_every: int = 16,
    ):
        super().__init__(folder, schema)
        self.rule = rule
        self._fold_every = fold_every

    def merge(self, df: DataFrame, load_id: str | None = None) -> bool:
        """Upsert the rows unless ``load_id`` was already merged. Return True if written."""
        load_id = load_id or uuid.uuid4().hex
        versions = _list_versions(self.folder)
        if any(version.load == load_id for version in versions):
            return False
        self.schema = df.schema
        active_versions = _active_versions(versions)
        kind = _DELTA
        if len(active_versions) >= self._fold_every:
            df = self._read_versions(active_versions).unionByName(df)
            kind = _SNAPSHOT
        # Store the merge rule in column metadata so readers can recover it from the files alone.
        merged_df = self.rule.apply(df).withMetadata(
            self.rule.key[0], {_MERGE_RULE: asdict(self.rule)}
        )
        return self.folder.write_once(self._next_name(kind, load_id), merged_df)

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as a new full snapshot. Its keys must be unique."""
        self._write(self._next_name(_SNAPSHOT, uuid.uuid4().hex), df)

    def read(self) -> DataFrame:
        return self._merged(lambda df: df)

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join with ``keys_df`` on its columns. A small key set avoids shuffling the table."""
        return self._merged(lambda df: df.join(keys_df, keys_df.columns, "left_semi"))

    def superseded(self) -> list[str]:
        """Return the paths of versions that no new reader needs, for the site's retention job."""
        return self._paths(_superseded_versions(_list_versions(self.folder)))

    def tidy(self) -> None:
        """Delete versions that ``folder`` wrote in this run and that predate the last two snapshots.

        The most recently superseded versions are retained for queries still reading them.
        """
        for version in _superseded_versions(
            _superseded_versions(_list_versions(self.folder))
        ):
            self.folder.take_back(version.name)

    def _merged(self, filter_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        active_versions = _active_versions(_list_versions(self.folder))
        df = filter_rows(self._read_versions(active_versions))
        return self.rule.apply(df) if len(active_versions) > 1 else df

    def _read_versions(self, versions: list[_Version]) -> DataFrame:
        return self._read(*self._paths(versions))

    def _paths(self, versions: list[_Version]) -> list[str]:
        return [f"{self.folder.path}/{version.name}" for version in versions]

    def _next_name(self, kind: str, load_id: str) -> str:
        next_number = (
            max((version.number for version in _list_versions(self.folder)), default=0)
            + 1
        )
        return _Version(next_number, kind, load_id).name


def read_current_rows(folder: Folder) -> DataFrame:
    """Read the current rows of an append, versioned or keyed table."""
    if (folder / CURRENT).exists() or (folder / _REPLACED).exists():
        return VersionedTable(folder).read()
    versions = _list_versions(folder)
    latest_folder = folder / versions[-1].name if versions else folder
    df = folder.spark.read.parquet(latest_folder.path, recursiveFileLookup=True)
    for field in df.schema:
        if versions and _MERGE_RULE in field.metadata:
            return KeyedTable(folder, MergeRule(**field.metadata[_MERGE_RULE])).read()
    return df


def superseded(folder: Folder) -> list[str]:
    """Return the paths of versions that no new reader needs, for any table type."""
    keyed_paths = [
        (folder / version.name).path
        for version in _superseded_versions(_list_versions(folder))
    ]
    replaced_paths = VersionedTable(folder).superseded()
    return keyed_paths + (
        replaced_paths if (folder / CURRENT).exists() else replaced_paths[:-1]
    )


def _list_versions(folder: Folder) -> list[_Version]:
    matches = filter(None, map(_VERSION_NAME.fullmatch, folder.names()))
    return [_Version(int(match[1]), match[2], match[3]) for match in matches]


def _active_versions(versions: list[_Version]) -> list[_Version]:
    """Return the latest snapshot and all subsequent deltas."""
    return versions[len(_superseded_versions(versions)) :]


def _superseded_versions(versions: list[_Version]) -> list[_Version]:
    """Return all versions before the latest snapshot."""
    snapshot_indices = [
        index for index, version in enumerate(versions) if version.kind == _SNAPSHOT
    ]
    return versions[: max(snapshot_indices, default=0)]
