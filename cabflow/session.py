"""Session settings and scratch locations for the jobs.

Jobs read and write lake tables under locations passed in by the caller. Where a
job needs a scratch area of its own (staging, stream checkpoints), it takes it
under the shared folder named by ``spark.checkpoint.dir``, so that every executor
of a cluster sees it. A folder of our own is set only when that setting is
absent, as in local tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: trip clocks are UTC wall clock."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder; a local one is made only if none is set."""
    jsc = spark.sparkContext._jsc
    current = jsc.getCheckpointDir()
    if current.isPresent():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if spark.sparkContext.master != "local" and not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="cabflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.getCheckpointDir().get()


def materialize(df):
    """Write a (small, aggregated) frame to the shared checkpoint folder and read it
    back: later uses read the stored rows instead of recomputing its input, and
    the lineage is cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df, name: str):
    """Write a large frame once as compressed columns under the shared checkpoint folder and read
    it back. Unlike ``materialize``, it computes the rows once and later uses read only the
    columns that they need; the partitioning is not kept."""
    spark = df.sparkSession
    folder = new_work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


#: Sorting or de-duplicating so many trips takes a task a few hundred MB.
ROWS_PER_TASK = 500_000


def partitions_for(table) -> int:
    """Shuffle partitions for the rows of a stored table: as many as the session sets, or more if
    a task would get over ``ROWS_PER_TASK`` rows. Counting stored rows reads no columns."""
    return max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-table.count() // ROWS_PER_TASK))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/cabflow-{name}-{uuid.uuid4().hex[:12]}"


def join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts if p)


__all__ = ["join", "materialize", "new_work_dir", "partitions_for", "shared_dir", "store_rows", "use_utc"]
