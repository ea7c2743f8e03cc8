"""Versioned pipeline tables on a shared file system.

Plain Parquet has no UPDATE, DELETE or transactions, yet a flush must move rows
from the cache to the archive and stamp the tracker as one step. Each table is
therefore a folder of numbered parts:

* an ``append`` part holds rows added at that step;
* a ``delete`` part holds the keys of rows removed at that step (from earlier
  parts only, so a step can replace a row by deleting its key and appending
  the new row);
* a ``replace`` part holds the whole table as of that step.

A part counts once Spark's ``_SUCCESS`` marker is in it. Reading takes the last
replace part (or the seed table when there is none) plus every later append,
in one scan, less the rows later delete parts name (one anti join). A flush
thus writes only what it changes: the archived rows, the evicted cache ids and
the stamped tracker rows, however large the tables are. ``compact`` folds the
deletes into a new replace part when they have piled up. Writers name parts by step number and never delete: a step whose
part is already committed is skipped, and a half-written attempt is ignored by
readers and superseded by a fresh attempt. A replayed step therefore changes
nothing, and a step that failed between writes can simply be run again.

Reading ``before=step`` gives the snapshot a step was computed from, so all
outputs of one step derive from one consistent input.
"""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

APPEND = "append"
DELETE = "delete"
REPLACE = "replace"
KIND_ORDER = {REPLACE: 0, DELETE: 1, APPEND: 2}

# Row key of each pipeline table, named by delete parts.
TABLE_KEYS = {
    "trip_events_cache": "event_id",
    "trip_events": "event_id",
    "trip_tracker": "trip_id",
    "trips": "trip_id",
}

_STEP = "_part_step"
_PART_NAME = r"/([0-9]{12})-(append|delete|replace)-[0-9a-f]+/"


def _row_step():
    """The step a row counts at for deletes: its part's step, or one less for a replace part.

    A replace part at step n holds the table as of just before n (a compaction),
    so deletes written at step n still apply to its rows.
    """
    path = F.col("_metadata.file_path")
    step = F.regexp_extract(path, _PART_NAME, 1).cast("long")
    return F.when(F.regexp_extract(path, _PART_NAME, 2) == REPLACE, step - 1).otherwise(step)


@dataclass(frozen=True)
class Part:
    step: int
    kind: str
    path: str


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())


def commit_time(spark: SparkSession, path: str) -> int | None:
    """Modification time of the part's commit marker, or None when the part is not committed."""
    fs, jpath = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    if not fs.exists(jpath):
        return None
    return int(fs.getFileStatus(jpath).getModificationTime())


def seed_path(seed_dir: str, table: str) -> str:
    return f"{seed_dir.rstrip('/')}/{table}.parquet"


class TableStore:
    """The pipeline tables under ``root``, optionally starting from the tables in ``seed_dir``.

    Seed tables are read in place and never written: the first write of a table
    lands under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_dir: str | None = None,
        table_schemas: dict[str, T.StructType] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir
        self.schemas = dict(schemas.PIPELINE_TABLES)
        self.schemas.update(table_schemas or {})
        self.partitioning: dict[str, tuple[str, object]] = {
            "trips": ("start_date", F.to_date("start_time")),
        }
        # Committed parts never change, so their commit times and partition folders are looked up once.
        self._committed: dict[str, int] = {}
        self._leaves: dict[str, list[str]] = {}

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def parts(self, table: str, before: int | None = None) -> list[Part]:
        """Committed parts in step order; of several committed attempts of a (step, kind), the first committed wins."""
        seen: dict[tuple[int, str], Part] = {}
        committed_at: dict[tuple[int, str], int] = {}
        for name in list_dirs(self.spark, self.table_dir(table)):
            pieces = name.split("-")
            if len(pieces) != 3 or not pieces[0].isdigit() or pieces[1] not in KIND_ORDER:
                continue
            step, kind = int(pieces[0]), pieces[1]
            if before is not None and step >= before:
                continue
            path = f"{self.table_dir(table)}/{name}"
            when = self._committed.get(path)
            if when is None:
                when = commit_time(self.spark, path)
                if when is not None:
                    self._committed[path] = when
            if when is not None and ((step, kind) not in seen or when < committed_at[(step, kind)]):
                seen[(step, kind)] = Part(step, kind, path)
                committed_at[(step, kind)] = when
        return [seen[k] for k in sorted(seen, key=lambda k: (k[0], KIND_ORDER[k[1]]))]

    def has_seed(self, table: str) -> bool:
        return self.seed_dir is not None and path_exists(self.spark, seed_path(self.seed_dir, table))

    def exists(self, table: str) -> bool:
        return self.has_seed(table) or bool(self.parts(table))

    def last_step(self) -> int:
        steps = [p.step for t in self.schemas for p in self.parts(t)]
        return max(steps, default=0)

    def _leaf_dirs(self, table: str, paths: list[str], days: tuple | None = None) -> list[str]:
        """Partition folders of the parts, optionally only those whose date lies in ``days`` (inclusive)."""
        col, _ = self.partitioning[table]
        leaves = []
        for path in paths:
            if path not in self._leaves:
                self._leaves[path] = list_dirs(self.spark, path)
            for name in self._leaves[path]:
                if not name.startswith(f"{col}="):
                    continue
                value = name.split("=", 1)[1]
                if days is not None and ((days[0] and value < str(days[0])) or (days[1] and value > str(days[1]))):
                    continue
                leaves.append(f"{path}/{name}")
        return leaves

    def _read_paths(self, table: str, paths: list[str], days: tuple | None = None, with_step: bool = False) -> DataFrame:
        schema = schemas.as_nullable(self.schemas[table])
        if table in self.partitioning:
            # Each partition folder is read as its own root; the date is derivable from start_time.
            paths = self._leaf_dirs(table, paths, days)
        if not paths:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn(_STEP, F.lit(None).cast("long")) if with_step else empty
        df = self.spark.read.schema(schema).parquet(*paths)
        if with_step:
            df = df.withColumn(_STEP, _row_step())
        return df

    def _deleted_keys(self, table: str, parts: list[Part]) -> DataFrame | None:
        paths = [p.path for p in parts if p.kind == DELETE]
        if not paths:
            return None
        key = TABLE_KEYS[table]
        field = next(f for f in self.schemas[table].fields if f.name == key)
        keys = self.spark.read.schema(T.StructType([T.StructField(key, field.dataType)])).parquet(*paths)
        step = F.regexp_extract(F.col("_metadata.file_path"), _PART_NAME, 1).cast("long")
        return keys.select(F.col(key).alias("_deleted_key"), step.alias("_deleted_at"))

    def read(self, table: str, before: int | None = None, days: tuple | None = None) -> DataFrame:
        """The table as of just before ``before`` (or now): one union of scans less deleted keys.

        For a date-partitioned table, ``days`` = (first, last) skips partition
        folders outside that range before any file is opened.
        """
        schema = schemas.as_nullable(self.schemas[table])
        parts = self.parts(table, before)
        replaces = [i for i, p in enumerate(parts) if p.kind == REPLACE]
        live = parts[replaces[-1]:] if replaces else parts
        deleted = self._deleted_keys(table, live)
        with_step = deleted is not None
        base: DataFrame | None = None
        if not replaces and self.has_seed(table):
            base = self.spark.read.schema(schema).parquet(seed_path(self.seed_dir, table))
            if with_step:
                base = base.withColumn(_STEP, F.lit(-1).cast("long"))
        data = [p.path for p in live if p.kind != DELETE]
        if data:
            written = self._read_paths(table, data, days, with_step)
            base = written if base is None else base.unionByName(written)
        if base is None:
            base = self.spark.createDataFrame([], schema)
            if with_step:
                base = base.withColumn(_STEP, F.lit(None).cast("long"))
        if deleted is None:
            return base
        key = TABLE_KEYS[table]
        gone = (base[key] == deleted["_deleted_key"]) & (deleted["_deleted_at"] > base[_STEP])
        return base.join(deleted, gone, "left_anti").drop(_STEP)

    def max_ever(self, table: str, column: str, before: int | None = None) -> int | None:
        """The largest value ``column`` has held in any row written so far, deleted rows included.

        Deletes only remove rows, so this is the high-water mark of an id
        sequence; it is one aggregate over the files (answerable from Parquet
        footers), with no merge of deletes.
        """
        schema = schemas.as_nullable(self.schemas[table])
        parts = [p for p in self.parts(table, before) if p.kind != DELETE]
        frames = [self._read_paths(table, [p.path for p in parts])] if parts else []
        if self.has_seed(table):
            frames.append(self.spark.read.schema(schema).parquet(seed_path(self.seed_dir, table)))
        tops = [f.agg(F.max(column)).first()[0] for f in frames]
        tops = [t for t in tops if t is not None]
        return max(tops) if tops else None

    def next_id(self, table: str, column: str = "event_id", before: int | None = None) -> int:
        """One past the high-water mark of an id column (1 for an empty table)."""
        top = self.max_ever(table, column, before)
        return 1 if top is None else int(top) + 1

    def written(self, table: str, kind: str = APPEND) -> DataFrame:
        """Every row written to ``table`` by committed parts of one kind (e.g. all appends), in one scan."""
        paths = [p.path for p in self.parts(table) if p.kind == kind]
        return self._read_paths(table, paths)

    def read_parts(self, table: str, step: int, kind: str = APPEND) -> DataFrame:
        """Only the rows written at one step."""
        part = [p for p in self.parts(table) if p.step == step and p.kind == kind]
        if not part:
            return self.spark.createDataFrame([], schemas.as_nullable(self.schemas[table]))
        return self._read_paths(table, [part[0].path])

    def _write(self, table: str, df: DataFrame, step: int, kind: str) -> bool:
        if any(p.step == step and p.kind == kind for p in self.parts(table)):
            return False
        path = f"{self.table_dir(table)}/{step:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        columns = [f.name for f in self.schemas[table].fields]
        out = df.select(*columns)
        writer = out.write.mode("errorifexists")
        if table in self.partitioning:
            col, expr = self.partitioning[table]
            # Rows of one folder meet in few tasks, so each folder gets few files.
            out = out.withColumn(col, expr).hint("rebalance", col)
            writer = out.write.mode("errorifexists").partitionBy(col)
        writer.parquet(path)
        return True

    def append(self, table: str, df: DataFrame, step: int) -> bool:
        """Adds rows at ``step``; returns False when that step was already committed."""
        return self._write(table, df, step, APPEND)

    def replace(self, table: str, df: DataFrame, step: int) -> bool:
        """Writes the whole table as of ``step``; returns False when already committed."""
        return self._write(table, df, step, REPLACE)

    def delete(self, table: str, keys: DataFrame, step: int) -> bool:
        """Removes, as of ``step``, the rows of earlier parts whose key is in ``keys``."""
        key = TABLE_KEYS[table]
        if any(p.step == step and p.kind == DELETE for p in self.parts(table)):
            return False
        path = f"{self.table_dir(table)}/{step:012d}-{DELETE}-{uuid.uuid4().hex[:12]}"
        keys.select(key).write.mode("errorifexists").parquet(path)
        return True

    def update(self, table: str, rows: DataFrame, step: int) -> None:
        """Replaces the rows whose keys ``rows`` carries by ``rows`` (a delete and an append at one step)."""
        self.delete(table, rows, step)
        self.append(table, rows, step)

    def compact(self, table: str, step: int) -> bool:
        """Writes the current table as one replace part, folding in all deletes."""
        return self.replace(table, self.read(table, before=step), step)

    def create_if_absent(self, table: str) -> bool:
        """Creates an empty table when neither a seed nor any part exists."""
        if self.exists(table):
            return False
        empty = self.spark.createDataFrame([], schemas.as_nullable(self.schemas[table]))
        return self.replace(table, empty, 0)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the cluster's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; the pipeline writes its tables under it")
    return f"{base.rstrip('/')}/tripflow/{name}-{uuid.uuid4().hex[:12]}"


_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Results computed within leave no shuffle files behind; otherwise those stay until the session comes to collect them."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared checkpoint folder and reads it back.

    Cuts the lineage (a lost executor re-reads the files instead of recomputing
    the plan) and, unlike a reliable RDD checkpoint, computes the plan only once.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"materialized/{label}")
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[written] = path
    return written


def discard(*written: DataFrame) -> None:
    """Removes the files of DataFrames that ``materialize`` returned, once nothing reads them any more."""
    for df in written:
        fs, path = _fs(df.sparkSession, _FOLDERS.pop(df))
        fs.delete(path, True)


def write_once(spark: SparkSession, df: DataFrame, folder: str, step: int) -> bool:
    """Writes ``df`` as ``folder``/<step>-<attempt> unless a committed folder for ``step`` exists.

    For append-only logs read as file streams: a replayed step adds nothing.
    """
    prefix = f"{step:012d}-"
    if any(d.startswith(prefix) and path_exists(spark, f"{folder}/{d}/_SUCCESS") for d in list_dirs(spark, folder)):
        return False
    df.write.parquet(f"{folder}/{prefix}{uuid.uuid4().hex[:12]}")
    return True
