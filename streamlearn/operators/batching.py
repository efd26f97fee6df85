"""Cut an ordered table into consecutive batches of a fixed row count.

Numbering rows in a global order without a single-partition window: the
table is range-partitioned and sorted within partitions on the order key;
each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33); a tiny per-partition count gives each partition's starting
offset. Only one number per partition reaches the Spark driver. The sorted
rows are written with their positions, so that counts and numbers see the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.session import work_folder

_POSITION_BITS = 33


def number_rows(df: DataFrame, order: list[Column], num_partitions: int | None = None,
                out_col: str = "row_no") -> DataFrame:
    """Add ``out_col``: the row's 1-based position in ``order``.

    Rows equal in every order column are interchangeable, so their relative
    order is not fixed. The result does not depend on the input partitioning.
    """
    return number_rows_counted(df, order, num_partitions, out_col)[0]


def number_rows_counted(df: DataFrame, order: list[Column], num_partitions: int | None = None,
                        out_col: str = "row_no") -> tuple[DataFrame, int]:
    """:func:`number_rows` and the total row count."""
    numbered, offsets = number_rows_by_partition(df, order, num_partitions, out_col)
    return numbered.drop("part"), offsets[-1] if offsets else 0


def number_rows_by_partition(df: DataFrame, order: list[Column], num_partitions: int | None = None,
                             out_col: str = "row_no") -> tuple[DataFrame, list[int]]:
    """:func:`number_rows` plus a ``part`` column: the range that was sorted by one task, with rows
    ``offsets[part] + 1`` to ``offsets[part + 1]``. Returns the frame and ``offsets``
    (one more entry than ranges; the last is the total)."""
    spark = df.sparkSession
    if num_partitions is None:
        # as many as the input has, so that they stay of bounded size without counting the rows first,
        # and enough for all cores
        num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions(),
                             2 * spark.sparkContext.defaultParallelism)
    # Rows equal in every order column are interchangeable; a unique final
    # tiebreak lets the range partitioner split a heavily repeated key
    # instead of sending all its copies to one task.
    full_order = [*order, F.col("__tiebreak")]
    ordered = (df.withColumn("__tiebreak", F.monotonically_increasing_id())
               .repartitionByRange(num_partitions, *full_order).sortWithinPartitions(*full_order)
               .drop("__tiebreak"))
    # Range bounds come from sampling, so the positions are written once and
    # both the per-partition counts and the numbers are read from them.
    path = work_folder(spark, "numbered")
    ordered.withColumn("__mid", F.monotonically_increasing_id()).write.parquet(path)
    tagged = spark.read.parquet(path)
    partition = F.shiftright(F.col("__mid"), _POSITION_BITS)
    position = F.col("__mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = {r["p"]: r["n"] for r in tagged.groupBy(partition.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    if not offsets:
        empty = tagged.drop("__mid").withColumn(out_col, F.lit(None).cast("bigint"))
        return empty.withColumn("part", F.lit(None).cast("int")), []
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (partition + 1).cast("int"))
    numbered = tagged.withColumn(out_col, offset_of + position + 1).withColumn("part", partition.cast("int"))
    return numbered.drop("__mid"), offsets + [running]


def assign_batches(df: DataFrame, order: list[Column], size: int, num_partitions: int | None = None,
                   row_col: str = "row_no", batch_col: str = "batch_no") -> DataFrame:
    """Add 1-based ``row_no`` in ``order`` and ``batch_no = (row_no - 1) div size``."""
    return assign_batches_counted(df, order, size, num_partitions, row_col, batch_col)[0]


def assign_batches_counted(df: DataFrame, order: list[Column], size: int, num_partitions: int | None = None,
                           row_col: str = "row_no", batch_col: str = "batch_no") -> tuple[DataFrame, int]:
    """:func:`assign_batches` and the total row count; every batch but the last has ``size`` rows."""
    if size <= 0:
        raise ValueError("batch size must be positive")
    numbered, total = number_rows_counted(df, order, num_partitions, row_col)
    return numbered.withColumn(batch_col, F.floor((F.col(row_col) - 1) / F.lit(size)).cast("bigint")), total


def corpus_order() -> list[Column]:
    """Order of the labelled corpus: id, then label, then text (nulls first, binary order)."""
    return [F.col("tweet_id").asc_nulls_first(), F.col("sentiment").asc_nulls_first(),
            F.col("tweet").asc_nulls_first()]
