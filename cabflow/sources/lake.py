"""Lake tables on Parquet: partition-replacing writes, staged swaps and summaries.

Plain Parquet has no transactions, so every write that replaces data goes in
two steps: the new data is written completely to a hidden staging folder inside
the table (names starting with ``_`` are skipped by Spark's file listing), then
directories are swapped with file-system renames. Old data is removed only once
the new data is live. A swap that fails puts the old data back; a job killed in
the middle of one leaves it in the ``_trash`` folder, where the read functions of
this module still find it and from where the next write puts it back. One writer
per table is assumed.

Changes to single files of a partitioned table are listed in one small file first. Once that
file is in place the change is decided, and whoever opens the table next completes it.

A table stores its schema next to its data, so it keeps its columns when it holds no rows.

File-system calls go through Hadoop's ``FileSystem`` API of the session, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STAGING = "_staging"
TRASH = "_trash"
REPLACED = "_replaced"
COMMITS = "_commits"
DROPPED = "_dropped"
SCHEMA_FILE = ".schema.json"
#: Trip keys are hex text, of which this compression stores half the bytes that the default takes.
COMPRESSION = {"compression": "zstd"}


# -- file-system helpers ------------------------------------------------------


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``; callers only pass folders they created."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"rename failed: {src} -> {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def partition_dir(table: str, col: str, value) -> str:
    v = value.isoformat() if isinstance(value, dt.date) else str(value)
    return f"{table.rstrip('/')}/{col}={v}"


# -- reads --------------------------------------------------------------------


def _set_aside(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """(folder, partition name) of the partitions that an interrupted swap took away."""
    trash = f"{table.rstrip('/')}/{TRASH}"
    found = [(f"{trash}/{run}", part) for run in list_names(spark, trash) for part in list_names(spark, f"{trash}/{run}")]
    return [(run, part) for run, part in found if not exists(spark, f"{table.rstrip('/')}/{part}")]


def _whole_set_aside(spark: SparkSession, table: str) -> str | None:
    """Where an interrupted replacement left an unpartitioned table; None if it is in place."""
    if exists(spark, table):
        return None
    parent, name = table.rstrip("/").rsplit("/", 1)
    left = [n for n in list_names(spark, parent) if n.startswith(f"{TRASH}-{name}-")]
    return f"{parent}/{left[0]}" if left else None


def table_exists(spark: SparkSession, table: str) -> bool:
    return exists(spark, table) or _whole_set_aside(spark, table) is not None


def stored_schema(spark: SparkSession, table: str) -> StructType | None:
    """The columns that a table was created or written with."""
    text = read_text(spark, f"{table.rstrip('/')}/{SCHEMA_FILE}")
    return StructType.fromJson(json.loads(text)) if text else None


def _store_schema(spark: SparkSession, table: str, schema: StructType) -> None:
    """Keep the columns of ``schema`` with the table, after those that it already has."""
    known = stored_schema(spark, table)
    if known is not None:
        schema = StructType(known.fields + [f for f in schema.fields if f.name not in known.names])
    if schema != known:
        write_text(spark, f"{table.rstrip('/')}/{SCHEMA_FILE}", schema.json())


def read_table(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """A lake table, also right after a write was interrupted. A table without rows has the
    columns it was stored with; a missing one reads as empty when ``schema`` is given."""
    finish_changes(spark, table)
    schema = schema if schema is not None else stored_schema(spark, _whole_set_aside(spark, table) or table)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    aside = _whole_set_aside(spark, table)
    if schema is not None and aside is None and not exists(spark, table):
        return spark.createDataFrame([], schema)
    lost = _set_aside(spark, table)
    parts = [reader.option("basePath", run).parquet(f"{run}/{part}") for run, part in lost]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if not lost or schema is not None or any("=" in n for n in list_names(spark, table)):
        parts.append(reader.parquet(aside or table))
    return reduce(DataFrame.unionByName, parts)


def scan_partition(spark: SparkSession, table: str, col: str, value) -> DataFrame:
    """Rows of one partition of a table partitioned by ``col``. The equality on the
    partition column prunes the listing to that one directory."""
    return read_table(spark, table).where(F.col(col) == F.lit(value))


# -- writes -------------------------------------------------------------------


def stage(df: DataFrame, table: str, partition_col: str | None) -> str:
    """Write ``df`` to a new hidden folder of the table; the folder."""
    staged = f"{table.rstrip('/')}/{STAGING}/{uuid.uuid4().hex}"
    writer = df.write.mode("overwrite").options(**COMPRESSION)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(staged)
    return staged


def unstage(spark: SparkSession, table: str, staged: Iterable[str]) -> None:
    """Remove folders that ``stage`` wrote and nothing uses."""
    for folder in staged:
        remove(spark, folder)
    drop_empty(spark, f"{table.rstrip('/')}/{STAGING}")


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    partition_col: str,
    values: Iterable,
    on_done=None,
) -> None:
    """Make each listed partition of ``table`` hold exactly the matching rows of ``df``.

    Listed partitions without rows are removed; unlisted partitions are left as
    they are. ``df`` may read ``table`` itself: it is fully staged before any
    directory of the table changes. ``on_done(value)`` is called after each
    partition is swapped in.
    """
    values = list(values)
    table = table.rstrip("/")
    staged = stage(df, table, partition_col)
    restore(spark, table)
    _store_schema(spark, table, df.schema)
    run_trash = f"{table}/{TRASH}/{uuid.uuid4().hex}"
    try:
        for v in values:
            _swap(
                spark,
                partition_dir(staged, partition_col, v),
                partition_dir(table, partition_col, v),
                partition_dir(run_trash, partition_col, v),
            )
            if on_done is not None:
                on_done(v)
    finally:
        remove(spark, staged)
        for folder in (run_trash, f"{table}/{STAGING}", f"{table}/{TRASH}"):
            drop_empty(spark, folder)


def _swap(spark: SparkSession, new: str, live: str, old: str) -> None:
    """Put ``new`` (if there is one) in the place of ``live``, or leave ``live`` as it was."""
    had_old = exists(spark, live)
    if had_old:
        rename(spark, live, old)
    try:
        if exists(spark, new):
            rename(spark, new, live)
    except Exception:
        if had_old:
            rename(spark, old, live)
        raise
    if had_old:
        remove(spark, old)


def restore(spark: SparkSession, table: str) -> None:
    """Put back what an interrupted swap took away. Copies whose place is taken are moved out of
    the way, so that nothing brings them back later."""
    table = table.rstrip("/")
    finish_changes(spark, table)
    aside = _whole_set_aside(spark, table)
    if aside is not None:
        rename(spark, aside, table)
    for run, part in _set_aside(spark, table):
        rename(spark, f"{run}/{part}", f"{table}/{part}")
    for run in list_names(spark, f"{table}/{TRASH}"):
        if list_names(spark, f"{table}/{TRASH}/{run}"):
            rename(spark, f"{table}/{TRASH}/{run}", f"{table}/{REPLACED}/{run}")


def replace_table(spark: SparkSession, df: DataFrame, table: str, partition_col: str | None = None) -> None:
    """Replace the whole table with ``df``. The old contents stay readable until the
    new data is live; ``df`` may read the table itself."""
    table = table.rstrip("/")
    parent, name = table.rsplit("/", 1)
    token = uuid.uuid4().hex
    staged = f"{parent}/{STAGING}-{name}-{token}"
    writer = df.write.mode("overwrite").options(**COMPRESSION)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    try:
        writer.parquet(staged)
        _store_schema(spark, staged, df.schema)
        restore(spark, table)
        _swap(spark, staged, table, f"{parent}/{TRASH}-{name}-{token}")
    finally:
        remove(spark, staged)


def replace_files(spark: SparkSession, staged: str, folder: str) -> None:
    """Put a folder written just now in the place of ``folder``, which stays until it is there."""
    old = f"{folder.rstrip('/')}-{TRASH}-{uuid.uuid4().hex}"
    _swap(spark, staged, folder, old)


def finish_changes(spark: SparkSession, table: str) -> None:
    """Complete the file changes that an interrupted run had decided on."""
    folder = f"{table.rstrip('/')}/{COMMITS}"
    for name in sorted(list_names(spark, folder)):
        if name.endswith(".json"):
            for source, target in json.loads(read_text(spark, f"{folder}/{name}")):
                if exists(spark, f"{table}/{source}"):
                    rename(spark, f"{table}/{source}", f"{table}/{target}")
            rename(spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.json')}.done")


def change_files(spark: SparkSession, staged: Iterable[str], table: str, partition_col: str, dropped: Iterable[str]) -> None:
    """Move the files of the folders ``staged`` (see ``stage``) into a partitioned table and take
    away its data files ``dropped`` (paths as in ``_metadata.file_path``); all others stay."""
    table = table.rstrip("/")
    run = uuid.uuid4().hex
    moves = []
    for folder in (s.rsplit("/", 1)[1] for s in staged):
        parts = [p for p in list_names(spark, f"{table}/{STAGING}/{folder}") if p.startswith(f"{partition_col}=")]
        new = [f"{p}/{f}" for p in parts for f in list_names(spark, f"{table}/{STAGING}/{folder}/{p}") if f.endswith(".parquet")]
        moves += [(f"{STAGING}/{folder}/{f}", f) for f in new]
    old = ["/".join(path.split("/")[-2:]) for path in dropped]
    moves += [(f, f"{DROPPED}/{run}/{f}") for f in old]
    commit = f"{table}/{COMMITS}/{run}"
    write_text(spark, f"{commit}.new", json.dumps(moves))
    rename(spark, f"{commit}.new", f"{commit}.json")
    finish_changes(spark, table)
    for path in (f"{commit}.done", *staged, f"{table}/{DROPPED}/{run}"):
        remove(spark, path)
    for folder in (COMMITS, STAGING, DROPPED):
        drop_empty(spark, f"{table}/{folder}")


def create_table(spark: SparkSession, table: str, schema, partition_col: str | None = None) -> None:
    """Create an empty typed table if it is missing; one that exists stays as it is."""
    if table_exists(spark, table):
        return
    empty = spark.createDataFrame([], schema)
    if partition_col is None:
        replace_table(spark, empty.coalesce(1), table)
    else:
        _store_schema(spark, table, empty.schema)


def clear_table(spark: SparkSession, table: str) -> None:
    """Remove all rows of a table and keep its columns."""
    empty = spark.createDataFrame([], read_table(spark, table).schema)
    parts = [n for n in list_names(spark, table) if "=" in n]
    if parts:
        column = parts[0].split("=")[0]
        replace_partitions(spark, empty, table, column, [p.split("=", 1)[1] for p in parts])
    elif stored_files(spark, table):
        replace_table(spark, empty.coalesce(1), table)


def stored_files(spark: SparkSession, table: str) -> list[str]:
    return [n for n in list_names(spark, table) if n.endswith(".parquet")]


def append_table(df: DataFrame, table: str, columns: list[str] | None = None, partition_col: str | None = None) -> None:
    """Append ``df`` projected onto ``columns`` (all when empty); existing files are untouched."""
    out = df.select(*columns) if columns else df
    writer = out.write.mode("append").options(**COMPRESSION)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(table)
    _store_schema(df.sparkSession, table, out.schema)


def drop_empty(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    if fs.exists(p) and len(fs.listStatus(p)) == 0:
        fs.delete(p, False)


# -- summaries ----------------------------------------------------------------


def record_output(spark: SparkSession, table: str, name: str, part: str | None = None) -> None:
    """Record a written table's row count and column names in a small JSON file
    under ``<table>/_runs/`` (hidden from readers of the table)."""
    df = read_table(spark, table)
    if part is not None:
        col, value = part.split("=", 1)
        df = df.where(F.col(col).cast("string") == value)
    rows = df.count()
    path = f"{table.rstrip('/')}/_runs/{name}{'-' + part if part else ''}.json"
    write_text(spark, path, json.dumps({"table": name, "partition": part, "row_count": rows, "columns": df.columns}))


def table_summary(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Row count, column names (partition columns last, as stored) and the size of
    the stored data files in MB (10^6 bytes), computed by one Spark job over the
    files' metadata."""
    df = read_table(spark, table)
    files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
    per_file = files.groupBy("p").agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s"))
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        (F.coalesce(F.sum("s"), F.lit(0)) / F.lit(1_000_000.0)).alias("size_mb"),
    ).select(
        F.lit(name).alias("table_name"),
        "row_count",
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        "size_mb",
    )
