"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamlearn.session import ship_package, work_folder


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet in the shared work folder and read back.

    Cuts the lineage, so a lost executor costs the tasks in flight only.
    """
    spark = frame.sparkSession
    ship_package(spark)
    folder = work_folder(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
