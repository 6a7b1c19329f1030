"""Spark session helpers and the shared work folder used for durable writes."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

ADAPTIVE = "spark.sql.adaptive.enabled"
# Settings the jobs are tuned for.  Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and turns small joins into
# broadcasts at run time.
RECOMMENDED_CONF = {
    ADAPTIVE: "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "encore", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which must
    be visible to every executor.  A local session without that setting gets a
    fresh temporary folder, since only one machine takes part.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile
        root = tempfile.mkdtemp(prefix="encore-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame, keep_dealt: bool = False, cached: bool = True) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read several times or must not be recomputed after
    an executor loss (random numbers, range partition boundaries).  The rows
    are cached (memory, spilling to disk) while the checkpoint is written, so
    the plan is computed once.  An eager checkpoint needs no cache for that: without ``cached``
    the rows of a large result go straight to the folder and take no memory besides.

    With ``keep_dealt`` later joins and aggregations know by which keys the rows are
    dealt already and don't shuffle them again.  An adaptive plan states no partitioning, so
    the cached rows, whose own plan is adaptive as ever, are then checkpointed by a fixed one.
    """
    work_root(df.sparkSession)
    if not cached and not keep_dealt:
        return df.checkpoint(eager=True)
    conf = df.sparkSession.conf
    adaptive = conf.get(ADAPTIVE)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not keep_dealt:
            return kept.checkpoint(eager=True)
        conf.set(ADAPTIVE, "false")
        try:
            return kept.select("*").checkpoint(eager=True)
        finally:
            conf.set(ADAPTIVE, adaptive)
    finally:
        kept.unpersist(blocking=False)
