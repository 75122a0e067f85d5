"""Session settings and shared-folder helpers.

Jobs that write tables (index snapshots, stream checkpoints, lineage cuts)
write below the folder Spark names in ``spark.checkpoint.dir``; that folder
must be shared by all executors on a cluster.  Only a local-mode session
without that setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every docfold session relies on: UTC wall time for the
# timestamp-without-time-zone columns, adaptive execution for skewed keys
# (one person or genre may carry a third of all links) and small-partition
# coalescing; checkpoint files go once nothing refers to their data any more.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "docfold",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with docfold's recommended settings.

    ``master=None`` and ``shuffle_partitions=None`` leave those settings to
    spark-submit's configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  When neither is set, a local-mode session gets a fresh
    private folder; a cluster session raises, since a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_context_dir(current)
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="docfold-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def _parent_of_context_dir(path: str) -> str:
    # SparkContext appends a random sub-folder to the configured directory.
    path = path.rstrip("/")
    return path.rsplit("/", 1)[0] if "/" in path else path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one job run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/docfold-runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (reliable checkpoint).

    Used where a plan must be read twice with identical results, e.g. after
    assigning partition ids to range-partitioned rows.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def not_broadcast(df: DataFrame) -> DataFrame:
    """``df``, to be joined by shuffling and sorting both sides.

    For rows made out of texts, such as their terms or the variants of a name.  Spark takes them to be
    no larger than the file that the texts come from, and would send far too much through the driver.
    """
    return df.hint("merge")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a small marker file through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


__all__ = ["build_session", "shared_dir", "run_dir", "cut_lineage", "not_broadcast",
           "path_exists", "touch", "RECOMMENDED_CONF"]
