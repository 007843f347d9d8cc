"""Dense 1..n positions in a global order, without a single-task window.

The rows are range-partitioned and sorted on the order; each partition
counts its rows, the per-partition counts (one row per partition, so their
size is bounded by the partition count) become running offsets, and each
row's position is its partition's offset plus its place in the partition.
The tagged rows are checkpointed first, so that partition ids and sequence
numbers are fixed even when an executor is lost and work is recomputed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelytics.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_ordinal(df: DataFrame, order: list[Column], name: str,
                 partitions: int | None = None) -> DataFrame:
    """``df`` with column ``name``: 1..n in ``order``, which must be total
    (ties would be numbered arbitrarily)."""
    # Range partitioning samples its input in a job of its own; keep the
    # input so that sampling and shuffling read it once.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (kept.repartitionByRange(partitions, *order) if partitions
              else kept.repartitionByRange(*order))
    tagged = (ranged.sortWithinPartitions(*order)
              .withColumn("_ord_part", F.spark_partition_id())
              .withColumn("_ord_seq", F.monotonically_increasing_id()))
    try:
        tagged = materialize(tagged)
    finally:
        kept.unpersist()
    counts = tagged.groupBy("_ord_part").agg(F.count(F.lit(1)).alias("_ord_n"))
    before = Window.orderBy("_ord_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_ord_part", F.coalesce(F.sum("_ord_n").over(before), F.lit(0)).alias("_ord_offset"))
    local = F.col("_ord_seq") - F.shiftleft(F.col("_ord_part").cast("bigint"), _LOCAL_BITS)
    # One offset row per partition, bounded by the partition count.
    return (tagged.join(F.broadcast(offsets), "_ord_part")
            .withColumn(name, (F.col("_ord_offset") + local + 1).cast("bigint"))
            .drop("_ord_part", "_ord_seq", "_ord_offset"))
