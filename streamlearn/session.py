"""Spark session helpers shared by jobs, tests and command-line entry points."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "streamlearn") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    On a cluster the master and shuffle partition count come from the
    submit command; this helper is for local runs and tests.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("STREAMLEARN_DRIVER_MEMORY", "16g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is configured."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system its path names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def from_pandas(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """A DataFrame of pandas rows; goes through Arrow, so integers may be null whatever the session's settings."""
    fields = pa.schema([pa.field(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in schema])
    return spark.createDataFrame(pa.Table.from_pandas(rows, schema=fields, preserve_index=False), schema)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors by adding it as a zip to the context.

    On a cluster the package is usually passed with ``--py-files``; this does
    the same from a running session, once per context.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="streamlearn-pkg-"), "streamlearn.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))


def checkpointed(df):
    """``df`` materialized by a reliable checkpoint in the session's checkpoint folder.

    Used where two jobs must see exactly the same partitioning of the same
    rows. The folder comes from ``spark.checkpoint.dir``; a local temporary
    folder is only used when Spark runs in local mode and none is set.
    """
    import tempfile

    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder")
        folder = tempfile.mkdtemp(prefix="streamlearn-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables under the session's checkpoint folder.

    Without a configured checkpoint folder a local temporary folder is used,
    which is only allowed when Spark runs in local mode.
    """
    import tempfile
    import uuid

    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        base = tempfile.mkdtemp(prefix="streamlearn-work-")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
