"""Parquet tables with atomic writes.

Spark cannot safely overwrite plain Parquet: it deletes the old files before the new ones are
complete, and a job cannot overwrite its own input. Each write is therefore staged in a hidden draft
directory and published by an atomic rename as the table's next numbered part. Each part has a
label, and writes with an already published label are skipped, making restarts idempotent.

Merges are copy-on-write: they rewrite the affected partitions and reference the unchanged ones in
the new part's metadata, so reading a table is always a plain scan.

Published parts are never modified or deleted; ``Warehouse.expired`` lists the directories that are
no longer needed. Tables require a single writer and a file system with atomic directory renames.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicmart.operators.changes import DELETED, apply_changes
from civicmart.operators.frames import join_on, create_local_df, union_all
from civicmart.session import (
    checkpoint,
    run_concurrently,
    create_scratch_folder,
    use_utc,
)
from civicmart.sources.files import Folder
from civicmart.sources.inputs import read_folder_stream
from civicmart.sources.layouts import (
    KEY_PARTITION,
    LAYOUTS,
    PartitionLayout,
    key_layout,
)

# Write modes: overwrite the table, append rows, or rewrite selected partitions.
FULL, APPEND, MERGE = "full", "append", "merge"

_PART_NAME_PATTERN = re.compile(rf"(\d+)-({FULL}|{APPEND}|{MERGE})-([\w.-]+)")
_METADATA_FILE = "_part.json"
_DRAFTS_DIR = "_drafts"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Part:
    """A single published write to a table."""

    number: int
    kind: str
    label: str
    path: str


@dataclass(frozen=True)
class Draft:
    """A staged write that is not yet visible to readers of the table."""

    table: Table
    folder: Folder
    description: dict
    kind: str

    def read(self) -> DataFrame:
        """Read the staged rows for validation before publishing."""
        return _scan(self.table.spark, [self.folder.path], self.description)

    def publish(self, label: str | None = None) -> None:
        """Atomically publish the draft as the table's next part."""
        part_number = max((part.number for part in self.table.parts()), default=0) + 1
        part_name = f"{part_number:08d}-{self.kind}-{label or uuid.uuid4().hex}"
        if not _PART_NAME_PATTERN.fullmatch(part_name):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        self.folder.rename(self.table.folder / part_name)


class Table:
    """A directory of published parts. Overwrites use ``layout``; appends keep the stored layout."""

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionLayout | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout

    def parts(self) -> list[Part]:
        """List all published parts, oldest first."""
        matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, self.folder.names()))
        return [
            Part(int(m[1]), m[2], m[3], f"{self.folder.path}/{m[0]}") for m in matches
        ]

    def labels(self) -> list[str]:
        return [part.label for part in self.parts()]

    def exists(self) -> bool:
        return bool(self.parts())

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been published."""
        return label is not None and label in self.labels()

    def superseded(self, keep: int = 0) -> list[Part]:
        """List parts not referenced by the current version or the previous ``keep`` versions."""
        expired_paths = set(self.expired(keep))
        return [part for part in self.parts() if part.path in expired_paths]

    def expired(self, keep: int = 0) -> list[str]:
        """List the paths of superseded parts and of replaced partitions in the remaining parts."""
        older_parts = self.parts()
        referenced_paths = set()
        for _ in range(keep + 1):
            if version_parts := _active_parts(older_parts):
                referenced_paths.update(self._kept_by(version_parts[0]))
                older_parts = older_parts[: -len(version_parts)]
        referenced_parts = {path.rpartition("/")[0] for path in referenced_paths}
        paths = []
        for part in older_parts:
            paths += (
                self._partitions_in(part)
                if part.path in referenced_parts
                else [part.path]
            )
        return [path for path in paths if path not in referenced_paths]

    def details(self) -> dict:
        """Return the latest part's metadata, or an empty dict if nothing is published."""
        parts = self.parts()
        return self._description(parts[-1]) if parts else {}

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        ``partition_filter`` is a predicate on the partition column, used for partition pruning.
        """
        parts = _active_parts(self.parts())
        if not parts:
            raise FileNotFoundError(f"Nothing is published in {self.folder.path}")
        metadata = self._description(parts[0])
        paths = [part.path for part in parts] + self._kept_by(parts[0])
        scans = []
        if "path" in metadata:
            scans.append(
                _scan(self.spark, [metadata["path"]], {**metadata, "layout": None})
            )
            paths = paths[1:]
        if paths:
            scans.append(
                _scan(self.spark, paths, metadata, partition_filter, self.folder.path)
            )
        df = union_all(scans)
        if partition_filter is None:
            return df
        partition_col, sql, _ = self.layout
        return (
            df.withColumn(partition_col, F.expr(sql))
            .filter(partition_filter)
            .drop(partition_col)
        )

    def read_part(self, label: str) -> DataFrame:
        """Read the part published with this label."""
        [*_, part] = (part for part in self.parts() if part.label == label)
        return _scan(self.spark, [part.path], self._description(part))

    def read_appended(self) -> DataFrame:
        """Read the rows appended since the table was adopted or last overwritten."""
        parts = _active_parts(self.parts())
        append_paths = [part.path for part in parts if part.kind == APPEND]
        if not append_paths:
            return self.read().limit(0)
        return _scan(
            self.spark, append_paths, self._description(parts[0]), root=self.folder.path
        )

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read() if self.exists() else create_local_df(self.spark, [], schema)

    def read_stream(self, schema: StructType) -> DataFrame:
        """Read an append-only table as a stream, excluding drafts."""
        if any(part.kind != APPEND for part in self.parts()):
            raise ValueError(f"{self.folder.path} is not an append-only table")
        return read_folder_stream(
            self.spark, f"{self.folder.path}/*-{APPEND}-*", schema
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table and return the published snapshot."""
        if not self.has(label):
            self.draft(rows, FULL).publish(label)
        return self.read()

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows atomically."""
        if not self.has(label):
            self.draft(rows, APPEND).publish(label)

    def merge(
        self, changes: DataFrame, key_cols: Sequence[str], label: str | None = None
    ) -> None:
        """Upsert and delete rows by key, rewriting only the affected partitions.

        ``changes`` must have one row per key, with the table's columns and the ``DELETED`` flag.
        """
        if not self.has(label):
            self.draft_merge(changes, key_cols).publish(label)

    def adopt(self, path: str, schema: StructType) -> None:
        """Create a table from existing Parquet files without copying or modifying them."""
        if self.exists():
            raise FileExistsError(f"{self.folder.path} already holds a table")
        folder = self._new_folder()
        self._describe(folder, schema, FULL, path=path, layout=self.layout).publish(
            "adopted"
        )

    def draft(self, rows: DataFrame, kind: str, **properties: object) -> Draft:
        """Stage rows without publishing them, storing ``properties`` in the part's metadata."""
        layout = self.layout
        if kind == APPEND and (active_parts := _active_parts(self.parts())):
            if any(part.kind == MERGE for part in active_parts):
                raise ValueError(
                    f"{self.folder.path} is kept by key; merge into it instead"
                )
            layout = self._description(active_parts[0]).get("layout")
        return self._write(rows, kind, layout, **properties)

    def draft_merge(
        self, changes: DataFrame, key_cols: Sequence[str], **properties: object
    ) -> Draft:
        """Stage a merge without publishing it.

        A table without a layout is partitioned by ``key_cols``. The whole table is rewritten if it
        is stored in a different layout or its column types differ from those of ``changes``.
        """
        layout = self.layout or key_layout(key_cols)
        active_parts = _active_parts(self.parts())
        if not active_parts:
            inserts = changes.filter(~F.col(DELETED)).drop(DELETED)
            return self._write(inserts, FULL, layout, **properties)

        target = self.read()
        changes = checkpoint(changes)
        retained_paths = []
        metadata = self._description(active_parts[0])
        layout_matches = (
            "path" not in metadata
            and tuple(metadata.get("layout") or ())[:2] == layout[:2]
        )
        if layout_matches and set(target.dtypes) <= set(changes.dtypes):
            affected = _affected_partitions(target, changes, key_cols, layout)
            rewrite_paths = []
            partition_paths = [
                path for part in active_parts for path in self._partitions_in(part)
            ]
            for path in partition_paths + self._kept_by(active_parts[0]):
                if unquote(path.rpartition("=")[2]) in affected:
                    rewrite_paths.append(path)
                else:
                    retained_paths.append(path.removeprefix(f"{self.folder.path}/"))
            target = (
                _scan(self.spark, rewrite_paths, metadata)
                if rewrite_paths
                else target.limit(0)
            )
        return self._write(
            apply_changes(target, changes, key_cols),
            MERGE,
            layout,
            kept=retained_paths,
            **properties,
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        layout: PartitionLayout | None,
        **properties: object,
    ) -> Draft:
        folder = self._new_folder()
        if layout:
            partition_col, sql, sort_cols = layout
            output_df = rows.withColumn(partition_col, F.expr(sql))
            if partition_col == KEY_PARTITION:
                # Hashed keys span all tasks; rebalance so each task doesn't write every partition.
                output_df = output_df.hint("rebalance", partition_col)
            output_df = output_df.sortWithinPartitions(partition_col, *sort_cols)
            output_df.write.partitionBy(partition_col).parquet(folder.path)
        else:
            rows.write.parquet(folder.path)
        return self._describe(folder, rows.schema, kind, layout=layout, **properties)

    def _new_folder(self) -> Folder:
        return self.folder / f"{_DRAFTS_DIR}/{uuid.uuid4().hex}"

    def _describe(
        self, folder: Folder, schema: StructType, kind: str, **properties: object
    ) -> Draft:
        metadata = {"schema": schema.jsonValue(), **properties}
        folder.make().write_text(_METADATA_FILE, json.dumps(metadata))
        return Draft(self, folder, metadata, kind)

    def _description(self, part: Part) -> dict:
        return json.loads(Folder(self.spark, part.path).read_text(_METADATA_FILE))

    def _partitions_in(self, part: Part) -> list[str]:
        names = Folder(self.spark, part.path).names()
        return [f"{part.path}/{name}" for name in names if "=" in name]

    def _kept_by(self, part: Part) -> list[str]:
        """List the partition directories in earlier parts that a merge still references."""
        if part.kind != MERGE:
            return []
        metadata = self._description(part)
        if "kept" not in metadata:
            raise ValueError(
                f"{part.path} holds changes, not whole partitions; rebuild the table"
            )
        return [f"{self.folder.path}/{path}" for path in metadata["kept"]]


def _affected_partitions(
    rows: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    layout: PartitionLayout,
) -> set[str]:
    """Return the values, as strings, of the partitions that may contain the changed keys."""
    affected_df = changes.select(*key_cols)
    if layout != key_layout(key_cols):
        # The key does not determine the partition, and an update may move a row to another one.
        affected_df = join_on(rows, affected_df, key_cols, "left_semi", null_safe=True)
    partition_values = affected_df.select(F.expr(layout.sql).cast("string")).distinct()
    return {value or _NULL_PARTITION for (value,) in partition_values.collect()}


def _scan(
    spark: SparkSession,
    paths: Sequence[str],
    metadata: dict,
    partition_filter: Column | None = None,
    root: str | None = None,
) -> DataFrame:
    """Read Parquet directories that share a layout, dropping the partition column."""
    schema = StructType.fromJson(metadata["schema"])
    if not metadata.get("layout"):
        return spark.read.schema(schema).parquet(*paths)
    # Each part is a separate partition root, which Spark's partition discovery rejects by default.
    reader = spark.read.schema(schema).option("ignoreInvalidPartitionPaths", True)
    # Partition discovery needs basePath when partition directories are passed directly.
    df = (reader.option("basePath", root) if root else reader).parquet(*paths)
    partition_col = metadata["layout"][0]
    if partition_filter is not None and partition_col in df.columns:
        df = df.filter(partition_filter)
    return df.drop(partition_col)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _build_select_sql(part: Part, rows: DataFrame) -> str:
    """Build a SELECT for a full part, using typed nulls if it has no files for schema inference."""
    if not rows.inputFiles():
        nulls = (
            f"CAST(NULL AS {dtype}) AS {_quote_identifier(name)}"
            for name, dtype in rows.dtypes
        )
        return f"SELECT {', '.join(nulls)} WHERE false"
    return f"SELECT {', '.join(map(_quote_identifier, rows.columns))} FROM parquet.{_quote_identifier(part.path)}"


def _default_view_prefix(root: str) -> str:
    name = re.sub(r"[^A-Za-z0-9]+", "_", root.rpartition("/")[2])
    return f"{name}_{hashlib.sha256(root.encode()).hexdigest()[:8]}_"


def _active_parts(parts: Sequence[Part]) -> Sequence[Part]:
    """Return the latest full or merge part and all subsequent appends."""
    return parts[
        max((i for i, part in enumerate(parts) if part.kind != APPEND), default=0) :
    ]


class Warehouse:
    """A namespace of tables under one directory and temporary views with a shared prefix.

    The prefix is derived from the root path by default, to avoid collisions between namespaces. If
    ``database`` is set, ``publish_table`` also registers a view in that catalog database, so other
    applications and reporting tools can query the table's latest part.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        view_prefix: str | None = None,
        database: str | None = None,
    ):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.view_prefix = (
            _default_view_prefix(self.root) if view_prefix is None else view_prefix
        )
        self.database = database

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared, application-scoped scratch directory."""
        return cls(spark, create_scratch_folder(spark).path)

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", LAYOUTS.get(name))

    def view_name(self, name: str) -> str:
        """Return the prefixed name of a temporary view in this namespace."""
        return self.view_prefix + name

    def expired(self, keep: int = 1) -> list[str]:
        """List superseded data and unused draft directories, safe to delete while no job writes.

        Each table retains ``keep`` versions before the current one for in-flight readers.
        """
        if keep < 0:
            raise ValueError(f"Cannot keep {keep} versions")
        paths = []
        for table in map(self.table, Folder(self.spark, self.root).names()):
            drafts_dir = table.folder / _DRAFTS_DIR
            paths += table.expired(keep)
            paths += [f"{drafts_dir.path}/{name}" for name in drafts_dir.names()]
        return paths

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def publish_table(
        self, name: str, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return the published snapshot."""
        table = self.table(name)
        published = table.replace(rows, label)
        if self.database:
            view = f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"
            query = _build_select_sql(table.parts()[-1], published)
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return published

    def append_in_order(
        self, dfs_by_table: Mapping[str, DataFrame], label: str | None
    ) -> None:
        """Stage appends to several tables concurrently, then publish them in the given order."""
        pending = [name for name in dfs_by_table if not self.table(name).has(label)]
        drafts = run_concurrently(
            self.spark,
            lambda name: self.table(name).draft(dfs_by_table[name], APPEND),
            pending,
        )
        for draft in drafts:
            draft.publish(label)

    def publish_view(self, name: str, rows: DataFrame) -> DataFrame:
        """Register a DataFrame as a temporary view in this namespace and return it."""
        rows.createOrReplaceTempView(self.view_name(name))
        return rows
