"""Day-partitioned Parquet tables with atomic, manifest-based commits.

Plain Parquet has no ``MERGE``, and overwriting a folder loses rows if the job fails midway. Each
change is therefore written to a new folder, then committed by writing a small manifest::

    <table>/data/write=w3f9.../day=2025-10-05/part-....parquet
    <table>/listings/000/000/007.json

An append writes an incremental manifest, so its cost does not grow with the table's history. A
change that removes rows writes a full manifest, which supersedes all earlier ones.

A failed write leaves the table unchanged, and readers never see a partial commit. Files are never
overwritten or deleted. A table supports one writer at a time: a writer with a stale version fails
instead of overwriting a concurrent commit.
"""

import json
import uuid
from collections import ChainMap, Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.times import utc_date
from fleetspark.operators import merge
from fleetspark.schemas import column_types, conform_to_schema
from fleetspark.session import materialize
from fleetspark.sources.files import Folder

# A day is a date or an ISO date string. Null dates go to the UNDATED partition, which sorts last.
Day = date | str
UNDATED = "undated"


def first_day(df: DataFrame, timestamp_col: str) -> str:
    """Return the UTC day of the earliest ``timestamp_col`` value, or UNDATED if there is none."""
    return df.agg(utc_date(F.min(timestamp_col)).cast("string")).first()[0] or UNDATED


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``day`` names the date or timestamp column to partition by.

    A table without a time column can set ``buckets`` to be hash-partitioned by key instead.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    day: str | None = None
    sort: Sequence[str] = ()
    buckets: int = 0

    def date(self) -> Column:
        """Return the expression for a row's UTC partition date."""
        if self.day is None:
            return F.lit(None).cast("date")
        is_date = column_types(self.schema)[self.day] == "date"
        return F.col(self.day) if is_date else utc_date(self.day)


class Batch(NamedTuple):
    """Idempotency key for a write, so that replaying a committed batch has no effect."""

    writer: str
    number: int = 0


class Table:
    """A snapshot of a table taken when it was opened, plus commits made through this instance."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec | None = None):
        """Open a table. Without ``spec``, the table must exist and its stored spec is used."""
        self.spark = spark
        self._folder = folder = Folder(spark, path)
        self._listing = cache(
            lambda version: json.loads(folder.read_text(_manifest_name(version)))
        )
        self.version = _latest_version(folder)
        if not (self.version or spec):
            raise FileNotFoundError(f"there is no table at {path}")
        stored_spec = (
            TableSpec(**self._listing(self.version)["spec"]) if self.version else spec
        )
        self.spec = spec or stored_spec
        same_schema = column_types(self.spec.schema) == column_types(stored_spec.schema)
        same_layout = (self.spec.day, self.spec.buckets) == (
            stored_spec.day,
            stored_spec.buckets,
        )
        if not (same_schema and same_layout):
            raise ValueError(f"{path} was created with other columns or another layout")

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.version:
            self._publish(set())

    def days(self, since: Day = "") -> list[str]:
        """Return the non-empty partitions from ``since`` onward, sorted with UNDATED last."""
        return sorted(
            day
            for day in set(map(_parse_partition_day, self._folders()))
            if day >= str(since)
        )

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        return sorted(df.agg(F.collect_set(self._day())).first()[0])

    def has(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        for manifest in self._listings() if batch else ():
            if batch.writer in manifest["batches"]:
                return manifest["batches"][batch.writer] >= batch.number
        return False

    def last_writer(self) -> str | None:
        """Return the writer of the latest commit, or None if it was not tagged with a batch."""
        return self._listing(self.version)["writer"] if self.version else None

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the whole table or only ``days``. Other partitions are pruned before listing."""
        return self._scan(self._folders(days))

    def appended_since(self, version: int) -> DataFrame:
        """Return the rows appended after the given table version."""
        manifests = [
            self._listing(number) for number in range(version + 1, self.version + 1)
        ]
        if any(manifest["is_whole"] for manifest in manifests):
            raise ValueError(
                f"rows of {self.spec.name} have been replaced in the meantime"
            )
        return self._scan(
            {name for manifest in manifests for name in manifest["folders"]}
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, unless ``batch`` has already been committed."""
        if not self.has(batch):
            self._publish(self._write(df), batch=batch)

    def replace(
        self,
        df: DataFrame,
        days: Iterable[Day] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        self._publish(self._write(df), self.days() if days is None else days, batch)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        new_folders = self._write(df)
        self._publish(new_folders, dropped=map(_parse_partition_day, new_folders))

    def drop(self, days: Iterable[Day]) -> None:
        """Drop the given partitions from the table."""
        self._publish(set(), dropped=days)

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose key does not exist in any partition.

        ``df`` must be deduplicated by key; see ``merge.first_per_key``.
        """
        incoming = materialize(conform_to_schema(df, self.spec.schema))
        self.append(merge.filter_new_rows(self.read(), incoming, self.spec.key))

    def upsert(
        self,
        df: DataFrame,
        keep: Sequence[str] = (),
        within: Iterable[Day] | None = None,
        batch: Batch | None = None,
        materialized: bool = False,
    ) -> None:
        """Upsert by key, rewriting only affected partitions. Skips an already committed ``batch``.

        Matched rows retain their stored values for the ``keep`` columns. If the key does not
        determine the partition, matches are looked up in all partitions, or only those in
        ``within``. ``df`` is read several times, so it is materialized unless ``materialized``
        is set.
        """
        if self.has(batch):
            return
        key = self.spec.key
        df = conform_to_schema(df, self.spec.schema)
        affected = df = df if materialized else materialize(df)
        if self.spec.day not in (None, *key):
            affected = df.unionByName(
                merge.filter_matching_rows(self.read(within), df, key)
            )
        if days := self.days_of(affected):
            self.replace(merge.upsert(self.read(days), df, key, keep), days, batch)

    def exchange(
        self, old: DataFrame, new: DataFrame, batch: Batch | None = None
    ) -> None:
        """Replace the stored rows ``old`` with ``new``, rewriting only partitions that differ."""
        schema = self.spec.schema
        changes = materialize(
            merge.diff_rows(
                conform_to_schema(old, schema), conform_to_schema(new, schema)
            )
        )
        if days := self.days_of(changes):
            self.replace(
                merge.apply_changes(self.read(days), changes, self.spec.key),
                days,
                batch,
            )

    def compact(self) -> None:
        """Compact the partitions that appends have fragmented across multiple folders."""
        if fragmented_days := [
            day
            for day, count in Counter(
                map(_parse_partition_day, self._folders())
            ).items()
            if count > 1
        ]:
            self.replace(self.read(fragmented_days), fragmented_days)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or failed writes, for retention cleanup."""
        names = self._folder.names("data/write=w*")
        all_folders = {
            folder for name in names for folder in self._day_folders(f"data/{name}")
        }
        return sorted(self._folder / name for name in all_folders - self._folders())

    def _listings(self) -> Iterator[dict]:
        """Yield the manifests that make up the current snapshot, newest first."""
        for manifest in map(self._listing, range(self.version, 0, -1)):
            yield manifest
            if manifest["is_whole"]:
                return

    def _folders(self, days: Iterable[Day] | None = None) -> set[str]:
        names = (name for manifest in self._listings() for name in manifest["folders"])
        if days is None:
            return set(names)
        partitions = set(map(str, days))
        return partitions and {
            name for name in names if _parse_partition_day(name) in partitions
        }

    def _scan(self, folders: set[str]) -> DataFrame:
        if not folders:
            # An empty inline table lets the optimizer eliminate joins against it.
            types = column_types(self.spec.schema)
            nulls = ", ".join(
                f"CAST(NULL AS {data_type})" for data_type in types.values()
            )
            return self.spark.sql(f"VALUES ({nulls})").limit(0).toDF(*types)
        paths = (self._folder / name for name in sorted(folders))
        return self.spark.read.schema(self.spec.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _day(self) -> Column:
        if self.spec.buckets:
            bucket = F.pmod(F.xxhash64(*self.spec.key), F.lit(self.spec.buckets))
            return F.format_string("bucket-%d", bucket).alias("day")
        return F.coalesce(self.spec.date().cast("string"), F.lit(UNDATED)).alias("day")

    def _write(self, df: DataFrame) -> set[str]:
        """Write ``df`` to a new, uncommitted folder and return its partition subfolders."""
        write_folder = f"data/write=w{uuid.uuid4().hex}"
        df = conform_to_schema(df, self.spec.schema).select("*", self._day())
        if self.spec.day or self.spec.buckets:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            df = df.hint("rebalance", "day")
        sorted_df = df.sortWithinPartitions("day", *self.spec.sort)
        sorted_df.write.parquet(self._folder / write_folder, partitionBy="day")
        return self._day_folders(write_folder)

    def _day_folders(self, write_folder: str) -> set[str]:
        return {
            f"{write_folder}/{name}"
            for name in self._folder.names(f"{write_folder}/day=*")
        }

    def _publish(
        self, folders: set[str], dropped: Iterable[Day] = (), batch: Batch | None = None
    ) -> None:
        removed_folders = self._folders(dropped)
        batches = dict([batch] if batch else [])
        if removed_folders:
            folders = folders | (self._folders() - removed_folders)
            batches = dict(
                ChainMap(
                    batches, *(manifest["batches"] for manifest in self._listings())
                )
            )
        manifest = {
            "version": self.version + 1,
            "spec": asdict(self.spec),
            "writer": batch and batch.writer,
            "is_whole": bool(removed_folders),
            "folders": sorted(folders),
            "batches": batches,
        }
        self._folder.write_text(_manifest_name(self.version + 1), json.dumps(manifest))
        self.version += 1


def _manifest_name(version: int) -> str:
    """Return a manifest's path. Nesting 1,000 per folder avoids listing all to find the latest."""
    return f"listings/{version:011_d}.json".replace("_", "/")


def _latest_version(table_folder: Folder) -> int:
    path, version = "listings", 0
    for multiplier in (10**6, 10**3, 1):
        name = table_folder.last_name(f"{path}/*")
        if name is None:
            # Either the table is new, or writing the first manifest in a new folder failed.
            return max(version - 1, 0)
        path = f"{path}/{name}"
        version = version + multiplier * int(name.removesuffix(".json"))
    return version


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("/day=")[2]
