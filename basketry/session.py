"""Session-level helpers: where intermediate results go and how big a side may be broadcast.

Mining runs level after level, and each level is used several times by the next one.
Levels and basket tables are therefore written as Parquet into the folder that the cluster
names in ``spark.checkpoint.dir`` and read back: this cuts the lineage, survives the loss of
executors, and gives Catalyst real file sizes for its join choices.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest number of rows of a derived side table (itemsets, candidates, prefixes) that is
#: broadcast to every task. Above it, the join is left to a shuffle join. Rows of these
#: tables hold a handful of 64-bit items, so the limit keeps a broadcast well under 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Taken from ``spark.checkpoint.dir``. When it is unset and Spark runs in local mode, a
    fresh folder is made and registered; on a cluster an unset folder is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    folder = sc.getConf().get(_CONF_KEY, None)
    if not folder:
        try:
            folder = spark.conf.get(_CONF_KEY)
        except Exception:
            folder = None
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF_KEY} to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="basketry-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and return the table read back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized_broadcast(df: DataFrame, n_rows: int, limit: int | None = None) -> DataFrame:
    """Hint a broadcast of ``df`` only when its counted size is within the limit."""
    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    return F.broadcast(df) if n_rows <= limit else df


def local_session(app: str = "basketry", cores: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session with the settings the library is tuned for (tests, trials)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
