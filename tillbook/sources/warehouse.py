"""Versioned Parquet tables with atomic multi-table commits.

Data files are immutable. A version is a small JSON manifest that lists the folders of each table;
the highest-numbered version is live. A job that fails before writing its manifest leaves only
orphaned folders, which are invisible to readers.

A keyed table is range-partitioned by its key, one range per folder. The manifest records each folder's
min and max key, so lookups and upserts read and rewrite only the folders that may contain their keys.
"""

import json
import math
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillbook import schemas
from tillbook.errors import StageNotReady
from tillbook.primitives.files import FileSystemClient
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.ordered import count_at_most
from tillbook.session import run_concurrently, get_shuffle_partitions

ROWS_PER_FOLDER = 8_000_000
# Small writes produce small folders. Once a table has this many, they are compacted into one.
MAX_SMALL_FOLDERS = 16
KEY_RANGE_COLUMN = "key_range"


@dataclass(frozen=True)
class Version(Mapping[str, DataFrame]):
    """A snapshot of the warehouse that maps table names to DataFrames.

    Each entry of `tables` has a ``schema``, an optional ``key`` and its ``folders``. A folder has a ``path`` relative
    to `root`, a row count (``rows``) and key bounds (``low``, ``high``). `notes` is metadata carried across versions.
    """

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        table = self._listed(name)
        return self._read(table, table["folders"])

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def matching(self, name: str, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key occurs in `df`, or an empty copy of `df` if the table does not exist."""
        if name not in self.tables:
            return df.limit(0)
        keys = df.select(self.tables[name]["key"]).distinct()
        return lookup_join(self.around(name, keys), keys, keys.columns, "left_semi")

    def around(self, name: str, df: DataFrame) -> DataFrame:
        """Read every folder whose key range covers a key in `df`. An unkeyed table is read in full."""
        table = self._listed(name)
        return self._read(table, _find_folders_for_keys(table, df))

    def change_from(
        self, previous: "Version", name: str, changes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the table before and after `changes` were applied, skipping unaffected folders.

        A folder is unaffected if both versions list it and its range covers no key in `changes`. Data files are
        immutable, so any lost, added or stale rows appear in the remaining folders.
        """
        old = previous._listed(name)
        new = self._listed(name)
        removed = _exclude_folders(old["folders"], new["folders"])
        unaffected = _exclude_folders(
            old["folders"], [*removed, *_find_folders_for_keys(old, changes)]
        )
        before, after = (
            self._read(table, _exclude_folders(table["folders"], unaffected))
            for table in (old, new)
        )
        return before, after

    def row_count(self, name: str) -> int:
        """Return the table's row count from the per-folder statistics collected after each write."""
        return sum(folder["rows"] for folder in self._listed(name)["folders"])

    def _listed(self, name: str) -> dict:
        if name not in self.tables:
            raise StageNotReady(f"{self.root} has no table {name}; load it first")
        return self.tables[name]

    def _read(self, table: dict, folders: Sequence[dict]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table["schema"]))
        return reader.parquet(*[f"{self.root}/{folder['path']}" for folder in folders])


@dataclass(frozen=True)
class DraftVersion(Version):
    """An uncommitted version whose tables can be read and validated before it is published.

    A key must be a string or integer column. The five normalised tables have default keys.
    """

    made: set[str] = field(default_factory=set)

    def snapshot(self) -> Version:
        """Return a snapshot of the tables that is unaffected by later changes to the draft."""
        return Version(
            self.spark, self.root, self.number, dict(self.tables), dict(self.notes)
        )

    def replace(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        self.tables.pop(name, None)
        table = self._table(name, df, key)
        self.tables[name] = table | {
            "folders": self._write(name, table, df, get_shuffle_partitions(self.spark))
        }
        return self[name]

    def append(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Append `df` to the table, creating it if needed, and return only the newly stored rows."""
        table = self._table(name, df, key)
        new_folders = self._write(
            name,
            table,
            df,
            math.ceil(df.count() / ROWS_PER_FOLDER) if table["key"] else 1,
        )
        self._list(name, table, [*table["folders"], *new_folders])
        return self._read(table, new_folders)

    def append_each(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark, [partial(self.append, name, df) for name, df in tables.items()]
        )

    def upsert(
        self, name: str, df: DataFrame, key: str | Sequence[str], keys: DataFrame
    ) -> None:
        """Replace all stored rows that match `keys` with `df`. The keys must be distinct and non-null.

        Only folders whose range covers one of the keys are rewritten. A composite key is range-partitioned by
        its first column. A table not yet partitioned by that column gets a one-time full rewrite.
        """
        join_keys = [key] if isinstance(key, str) else list(key)
        table = self._table(name, df, join_keys[0])
        if table["key"] == join_keys[0]:
            affected = _find_folders_for_keys(table, keys)
            estimated_rows = df.count() + sum(folder["rows"] for folder in affected)
            ranges = max(len(affected), math.ceil(estimated_rows / ROWS_PER_FOLDER))
        else:
            table, affected, ranges = (
                table | {"key": join_keys[0]},
                table["folders"],
                get_shuffle_partitions(self.spark),
            )
        merged = df.unionByName(
            lookup_join(
                self._read(table, affected),
                keys.select(*join_keys),
                join_keys,
                "left_anti",
            )
        )
        self._list(
            name,
            table,
            [
                *_exclude_folders(table["folders"], affected),
                *self._write(name, table, merged, ranges),
            ],
        )

    def _table(self, name: str, df: DataFrame, key: str | None) -> dict:
        key = key or schemas.STORAGE_KEYS.get(name)
        return self.tables.get(name) or {
            "schema": df.schema.toNullable().jsonValue(),
            "key": key,
            "folders": [],
        }

    def _list(self, name: str, table: dict, folders: list[dict]) -> None:
        small_folders = [
            f
            for f in folders
            if f"{KEY_RANGE_COLUMN}=" not in f["path"]
            and f["rows"] < ROWS_PER_FOLDER / MAX_SMALL_FOLDERS
        ]
        if len(small_folders) >= MAX_SMALL_FOLDERS:
            compacted = self._write(
                name,
                table,
                self._read(table, small_folders).hint("rebalance"),
                ranges=1,
            )
            folders = [*_exclude_folders(folders, small_folders), *compacted]
        self.tables[name] = table | {"folders": folders}

    def _write(self, name: str, table: dict, df: DataFrame, ranges: int) -> list[dict]:
        """Write `df`, in `ranges` partitions if the table is keyed, and return metadata for each non-empty folder."""
        schema = StructType.fromJson(table["schema"])
        key = table["key"]
        path = f"tables/{name}/{uuid.uuid4().hex}"
        self.made.add(path)
        if key and ranges > 1:
            # Partitioning by the row hash as well lets a skewed key span several ranges.
            partitioned = df.to(schema).repartitionByRange(
                ranges, key, F.xxhash64(*schema.names)
            )
            partitioned.withColumn(
                KEY_RANGE_COLUMN, F.spark_partition_id()
            ).write.partitionBy(KEY_RANGE_COLUMN).parquet(f"{self.root}/{path}")
            schema, folder_path = schema.add(KEY_RANGE_COLUMN, StringType()), F.concat(
                F.lit(f"{path}/{KEY_RANGE_COLUMN}="), KEY_RANGE_COLUMN
            )
        else:
            df.to(schema).write.parquet(f"{self.root}/{path}")
            folder_path = F.lit(path)
        stored = self.spark.read.schema(schema).parquet(f"{self.root}/{path}")
        key_column = key or F.lit(None).cast("int")
        stats = (
            F.count("*").alias("rows"),
            F.min(key_column).alias("low"),
            F.max(key_column).alias("high"),
        )
        folders = [
            row.asDict()
            for row in sorted(
                stored.groupBy(folder_path.alias("path")).agg(*stats).collect()
            )
        ]
        self.made.update(folder["path"] for folder in folders)
        return folders


@dataclass(frozen=True)
class Warehouse:
    """Manages the published versions under a root folder."""

    spark: SparkSession
    root: str
    _made: set[str] = field(default_factory=set, init=False, repr=False, compare=False)

    def live(self) -> Version:
        """Return the latest version, or an empty one if none exists. It stays readable after the next commit."""
        return (self._latest(1) or [Version(self.spark, self.root)])[0]

    @contextmanager
    def update(self, *, keep_tables: bool = True) -> Iterator[DraftVersion]:
        """Yield a draft of the next version and commit it on exit, unless the block raises.

        Unmodified tables carry over if `keep_tables` is set. The commit fails if another job has
        published a version in the meantime.
        """
        live = self.live()
        tables, notes = (live.tables, live.notes) if keep_tables else ({}, {})
        draft = DraftVersion(
            self.spark, self.root, live.number + 1, tables, notes, self._made
        )
        yield draft
        if self.live().number != live.number:
            raise FileExistsError(
                f"version {draft.number} of {self.root} already exists"
            )
        manifest = json.dumps(
            {"tables": draft.tables, "notes": draft.notes}, indent=1, sort_keys=True
        )
        FileSystemClient(self.spark).write_text(
            f"{self.root}/{_manifest_path(draft.number)}", manifest
        )
        self._made.add(_manifest_path(draft.number))

    def publish(self, tables: Mapping[str, DataFrame]) -> Version:
        """Atomically overwrite the given tables without validating them."""
        with self.update() as draft:
            run_concurrently(
                self.spark,
                [partial(draft.replace, name, df) for name, df in tables.items()],
            )
        return draft

    def discard_superseded(self, keep_versions: int = 1) -> None:
        """Delete files written by this instance that the latest `keep_versions` versions do not reference.

        Files from earlier runs are never deleted; use `superseded_folders` to list them.
        """
        unreferenced = self._made - _get_referenced_paths(self._latest(keep_versions))
        fs = FileSystemClient(self.spark)
        for path in sorted(unreferenced, reverse=True):
            fs.remove_own(f"{self.root}/{path}")
        self._made.difference_update(unreferenced)

    def superseded_folders(self) -> list[str]:
        """List the data folders that the live version does not reference, for cleanup by a retention policy."""
        referenced = _get_referenced_paths([self.live()])
        fs = FileSystemClient(self.spark)

        def is_referenced(path: str) -> bool:
            return path[path.rindex("/tables/") + 1 :] in referenced

        write_folders, range_folders = (
            fs.glob(f"{self.root}/tables/{pattern}")
            for pattern in ("*/*", f"*/*/{KEY_RANGE_COLUMN}=*")
        )
        candidates = [
            *write_folders,
            *(path for path in range_folders if is_referenced(posixpath.dirname(path))),
        ]
        return [path for path in candidates if not is_referenced(path)]

    def _latest(self, count: int) -> list[Version]:
        fs = FileSystemClient(self.spark)
        return [
            Version(
                self.spark,
                self.root,
                int(posixpath.basename(path)[:-5]),
                **json.loads(fs.read_text(path)),
            )
            for path in fs.glob(f"{self.root}/versions/*.json")[-count:]
        ]


def _manifest_path(version_number: int) -> str:
    return f"versions/{version_number:010d}.json"


def _get_referenced_paths(versions: Sequence[Version]) -> set[str]:
    """Return the paths of the versions' manifests, their data folders and the parents of those folders."""
    paths = {
        folder["path"]
        for version in versions
        for table in version.tables.values()
        for folder in table["folders"]
    }
    return {
        *paths,
        *map(posixpath.dirname, paths),
        *(_manifest_path(version.number) for version in versions),
    }


def _exclude_folders(folders: Sequence[dict], excluded: Sequence[dict]) -> list[dict]:
    excluded_paths = {folder["path"] for folder in excluded}
    return [folder for folder in folders if folder["path"] not in excluded_paths]


def _find_folders_for_keys(table: dict, keys: DataFrame) -> list[dict]:
    """Return the folders whose range covers any of the keys, collecting at most one key per folder to the driver."""
    if not table["key"]:
        return table["folders"]
    key = table["key"]
    folders = [folder for folder in table["folders"] if folder["low"] is not None]
    if not folders:
        return []
    bucket = count_at_most(
        sorted({folder["low"] for folder in folders}),
        F.col(key),
        keys.schema[key].dataType,
    )
    min_keys = sorted(
        min_key
        for _, min_key in keys.dropna(subset=key)
        .groupBy(bucket)
        .agg(F.min(key))
        .collect()
    )
    return [
        f
        for f in folders
        if (i := bisect_left(min_keys, f["low"])) < len(min_keys)
        and min_keys[i] <= f["high"]
    ]
