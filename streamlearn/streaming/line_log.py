"""A feed kept on shared storage as numbered lines, which a stream reads in order and as often as needed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.operators.batching import number_rows

#: Lines in a folder of the log, and bytes of a row group: what a trigger reads beyond its own lines.
FOLDER_LINES, ROW_GROUP_BYTES = 100_000, 1 << 20


class EndOfLog(Exception):
    """Ends a stream at a trigger for which there are no lines yet; the next start goes on with it."""


class LineLog:
    """Lines with their ``line_no`` from 0, in Parquet.

    A stream over it is driven by Spark's micro-batch rate source, which hands
    out the next numbers in each trigger and the same ones again when a
    trigger is repeated. The lines are then read by their numbers, so any
    executor can do it, and lines of equal text stay apart.
    """

    def __init__(self, spark: SparkSession, folder: str, lines_per_trigger: int = 1):
        self.sparkSession = spark
        self.folder = folder
        self.lines_per_trigger = lines_per_trigger
        self.table = spark.read.parquet(folder)
        last = self.table.agg(F.max("line_no")).first()[0]
        self.size = 0 if last is None else last + 1
        self.reached = 0

    @classmethod
    def write(cls, lines: DataFrame, folder: str, order: list[Column], lines_per_trigger: int = 1) -> LineLog:
        """Store ``lines`` in the given order, in one pass of Spark jobs, in a new ``folder``."""
        numbered = number_rows(lines, order).select(*lines.columns, (F.col("row_no") - 1).alias("line_no"))
        (numbered.withColumn("folder", F.floor(F.col("line_no") / FOLDER_LINES)).write
         .option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("folder").parquet(folder))
        return cls(lines.sparkSession, folder, lines_per_trigger)

    def between(self, first: int, last: int) -> DataFrame:
        folders = F.col("folder").between(first // FOLDER_LINES, last // FOLDER_LINES)
        return self.table.where(folders & F.col("line_no").between(first, last)).drop("folder")

    def of_triggers(self, first: int, last: int) -> DataFrame:
        """The lines of the triggers ``first`` to ``last``, with their ``epoch_id``."""
        size = self.lines_per_trigger
        return self.between(first * size, (last + 1) * size - 1).withColumn("epoch_id", F.floor(F.col("line_no") / size))

    def numbers(self) -> DataFrame:
        """The stream of line numbers, ``lines_per_trigger`` at a time."""
        return (self.sparkSession.readStream.format("rate-micro-batch").option("rowsPerBatch", self.lines_per_trigger)
                .option("numPartitions", 1).load())

    def reading(self, handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        """``handler`` for lines as a handler for a trigger's line numbers."""

        def run(numbers: DataFrame, epoch_id: int) -> None:
            first, last = numbers.agg(F.min("value"), F.max("value")).first()
            if first >= self.size:
                raise EndOfLog(f"the log ends before line {first}")
            handler(self.between(first, last), epoch_id)
            self.reached = last + 1

        return run
