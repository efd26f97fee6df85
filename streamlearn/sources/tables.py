"""Access to the stored tables a data folder holds, one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamlearn.session import ship_package


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Jobs read their inputs through here, so this is also where the package
    is made importable on executors for its Python UDFs (once per context).
    """
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def collect_small(df: DataFrame, limit: int) -> list | None:
    """The rows of a table of at most ``limit`` rows, or None if it has more."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def spread(df: DataFrame, factor: int = 2) -> DataFrame:
    """Spread rows over at least ``factor`` x the default parallelism, if the scan gave fewer partitions.

    Text cleaning and hashing are CPU-bound per row. A table stored as a few
    large row groups scans as a few partitions, which would leave most
    cores idle; then a round-robin repartition spreads the rows. A table
    stored as many files already has enough partitions and is left as it is.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism * factor
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
