"""Versioned result storage with atomic commits.

Overwriting a Parquet directory deletes it first, so a failed write also loses the previous result. Instead,
each write goes to a new version directory and is committed by creating a marker file::

    <path>/v000007/<dataset>/part-*.parquet
    <path>/v000007/_FULL        full snapshot that supersedes all earlier versions
    <path>/v000008/_CHANGES     delta on top of the earlier versions

Nothing is ever deleted; ``Store.superseded`` lists what a retention job may remove. A store supports only
one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    max_by,
    regexp_replace,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from flowprofile.runtime import run_concurrently, new_work_dir

_FULL, _CHANGES = "_FULL", "_CHANGES"
_LABEL_PARTITION_COLUMN = "label_key"

log = logging.getLogger(__name__)


def label_partition_key(label: Column) -> Column:
    """Build a label's partition key from a readable prefix and a hash of the exact text.

    The raw label is unsafe as a partition value: null and the empty string would share a directory, case variants
    collide on some file systems, and long or non-ASCII names are not valid paths everywhere.
    """
    prefix = substring(regexp_replace(label, "[^A-Za-z0-9]+", "_"), 1, 32)
    return coalesce(concat(prefix, lit("-"), F.hex(xxhash64(label))), lit("unlabelled"))


@dataclass(frozen=True)
class Version:
    """A numbered version directory within a store."""

    store: Store
    number: int

    @property
    def path(self) -> str:
        return f"{self.store.path}/v{self.number:06d}"

    def write(
        self,
        name: str,
        df: DataFrame,
        by_label: bool = False,
        partition_by: str | None = None,
    ) -> None:
        """Write a dataset, optionally partitioned by label or by a column. No shuffle is needed, so it adds no skew."""
        if by_label:
            df = df.withColumn(
                _LABEL_PARTITION_COLUMN, label_partition_key(col("label"))
            )
            partition_by = _LABEL_PARTITION_COLUMN
        df.write.save(
            f"{self.path}/{name}", self.store.format, partitionBy=partition_by
        )
        # Save the schema separately: an empty partitioned dataset has no data files to infer it from.
        _write_text(
            self.store.spark, f"{self.path}/{name}/_schema.json", df.schema.json()
        )

    def write_all(
        self, tables: Mapping[str, DataFrame], by_label: Sequence[str] = ()
    ) -> None:
        """Write multiple datasets concurrently."""
        write_jobs = [
            partial(self.write, name, df, name in by_label)
            for name, df in tables.items()
        ]
        run_concurrently(self.store.spark, *write_jobs)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(
            json.loads(_read_text(self.store.spark, f"{self.path}/{name}/_schema.json"))
        )

    def read(self, name: str, labels: Sequence[str | None] | None = None) -> DataFrame:
        """Read a dataset, optionally filtered to ``labels``, with partition pruning if it is partitioned by label."""
        df = self.store.spark.read.load(
            f"{self.path}/{name}", self.store.format, self.schema(name)
        )
        if labels is not None:
            label_literals = [lit(label).cast("string") for label in labels]
            df = df.where(
                col("label").isin(label_literals)
                | (isnull("label") & lit(None in labels))
            )
            if _LABEL_PARTITION_COLUMN in df.columns:
                df = df.where(
                    col(_LABEL_PARTITION_COLUMN).isin(
                        [label_partition_key(label) for label in label_literals]
                    )
                )
        return df.drop(_LABEL_PARTITION_COLUMN)


@dataclass(frozen=True)
class Store:
    """A directory of named datasets that are committed together, in any compatible Spark file ``format``."""

    spark: SparkSession
    path: str
    format: str = "parquet"

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None, name: str) -> Store:
        """Return the store ``name`` under ``output_dir``, or a new store in shared storage if no directory is given."""
        return cls(
            spark,
            (
                f"{str(output_dir).rstrip('/')}/{name}"
                if output_dir
                else new_work_dir(spark, name)
            ),
        )

    @contextmanager
    def new_version(self, full: bool = True) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without an error."""
        version = Version(self, max(self._numbers("v*"), default=0) + 1)
        yield version
        _write_text(self.spark, f"{version.path}/{_FULL if full else _CHANGES}", "")
        log.info("Stored %s.", version.path)

    def replace(
        self, tables: Mapping[str, DataFrame], by_label: Sequence[str] = ()
    ) -> Version:
        """Atomically replace the store's contents with the given datasets."""
        with self.new_version() as version:
            version.write_all(tables, by_label)
        return version

    def versions(self) -> list[Version]:
        """Return the active versions, oldest first: the latest snapshot, if any, and all subsequent deltas."""
        latest_snapshot = self._numbers(f"v*/{_FULL}")[-1:]
        deltas = [
            number
            for number in self._numbers(f"v*/{_CHANGES}")
            if number > max(latest_snapshot, default=0)
        ]
        return [Version(self, number) for number in latest_snapshot + deltas]

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}.")
        return versions[-1]

    def read_history(self, name: str) -> DataFrame:
        """Read an unpartitioned dataset across all active versions, merging their schemas."""
        versions = self.versions() or [self.latest()]
        fields = {
            field.name: field for version in versions for field in version.schema(name)
        }
        paths = [f"{version.path}/{name}" for version in versions]
        return self.spark.read.load(
            paths, self.format, StructType(list(fields.values()))
        )

    def superseded(self) -> list[str]:
        """List the version directories that precede the active versions. New readers never open them."""
        oldest_active = min((version.number for version in self.versions()), default=0)
        return [
            Version(self, number).path
            for number in self._numbers("v*")
            if number < oldest_active
        ]

    def _numbers(self, pattern: str) -> list[int]:
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        fs, glob = _resolve_hadoop_path(self.spark, f"{escaped_path}/{pattern}")
        paths = [status.getPath().toString() for status in fs.globStatus(glob) or []]
        matches = [re.search(r"/v([0-9]+)(/_[A-Z]+)?$", path) for path in paths]
        return sorted(int(match[1]) for match in matches if match)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key.

    A merge writes only the incoming rows. Reads deduplicate by key, keeping the row with the greatest
    ``order`` values and breaking ties by the latest merge, so merges are idempotent. Once there are
    ``compact_after`` active versions, the next merge compacts them into a single snapshot.
    """

    store: Store
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()
    compact_after: int = 32

    def exists(self) -> bool:
        return bool(self.store.versions())

    def merge(self, df: DataFrame) -> None:
        """Upsert rows by key. If ``order`` is empty, keys must be unique within ``df``."""
        should_compact = len(self.store.versions()) >= self.compact_after
        with self.store.new_version(full=should_compact) as version:
            df = df.withColumn("_version", lit(version.number))
            if should_compact:
                df = self.store.read_history("rows").unionByName(df)
            version.write(
                "rows", self._winners(df) if should_compact or self.order else df
            )

    def read(self) -> DataFrame:
        if len(self.store.versions()) == 1:
            return self.store.latest().read("rows").drop("_version")
        return self._winners(self.store.read_history("rows")).drop("_version")

    def _winners(self, df: DataFrame) -> DataFrame:
        values = struct(*[name for name in df.columns if name not in self.keys])
        latest_values = max_by(values, struct(*self.order, "_version")).alias("_winner")
        return (
            df.groupBy(*self.keys)
            .agg(latest_values)
            .select(*self.keys, "_winner.*")
            .select(*df.columns)
        )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
