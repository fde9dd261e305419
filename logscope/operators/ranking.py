"""Ranks and positions without funnelling rows through one task.

Three tools cover every ordering need of the library:

* :func:`positions` gives every row its 0-based place in a total order. Rows are
  range-partitioned and sorted by Spark, the sorted partitions are
  checkpointed so their contents cannot change on a retry, and each partition
  adds the sizes of the partitions before it, joined as a small table of one
  row per partition.
* :func:`top_rows` keeps the first ``size`` rows of a total order. Small sizes
  use Spark's bounded top-k (``TakeOrderedAndProject``); unbounded sizes use
  :func:`positions`.
* :func:`rank_within` numbers rows inside groups. Small literal limits use a
  window whose partial ``WindowGroupLimit`` runs before the shuffle; unbounded
  limits use :func:`positions` over ``(group, order)`` so a hot group is spread
  over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.operators.joins import broadcast_if_small, measured_size, planned_bytes
from logscope.workspace import checkpoint_root

# Largest top-k answered with an in-memory heap per task.
TOP_K_HEAP_MAX = 10_000
# Largest per-group limit answered by a window; Spark applies its partial
# per-group limit before the shuffle only up to this bound.
WINDOW_GROUP_LIMIT_MAX = 1_000
# Inputs up to this many rows are ranked with a plain window: even a single
# group of that size is a modest sort for one task.
WINDOW_ROWS_MAX = 1_000_000

Order = Sequence[tuple[str, bool]]


def order_columns(order: Order) -> list[Column]:
    """Sort expressions for ``[(column, ascending), ...]``; nulls never occur in keys."""
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def effective_limit(size: int | None) -> int | None:
    """Rows to keep for a requested size: 0 for null or 0, ``None`` (all) for negatives."""
    if size is None or size == 0:
        return 0
    if size < 0:
        return None
    return int(size)


# Target input bytes per range partition when the partition count is derived.
BYTES_PER_PARTITION = 256 * 1024 * 1024
MAX_RANGE_PARTITIONS = 400_000


def range_partitions(df: DataFrame) -> int:
    """Partitions for a range shuffle of ``df``: the session default, more for large inputs.

    The optimizer's estimate suffices where it fits the default (no job is run).
    A larger one may be far off, since it multiplies the sizes of joined tables,
    so the rows are measured then. A 100 TB input gets hundreds of thousands of
    partitions, and a small one never more than the default.
    """
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    estimate = planned_bytes(df)
    if estimate is None or estimate <= default * BYTES_PER_PARTITION:
        return default
    _, size = measured_size(df)
    return int(min(MAX_RANGE_PARTITIONS, max(default, -(-size // BYTES_PER_PARTITION))))


def positions(df: DataFrame, order: Order, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's 0-based position when all rows are sorted by ``order``.

    ``order`` must be a total order (end it with a unique column) so positions
    are reproducible. The work is one range shuffle plus a checkpoint.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or range_partitions(df)
    sort_cols = order_columns(order)
    part = F.spark_partition_id().cast("long")
    sorted_parts = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", part)
        .withColumn("_in_part", F.monotonically_increasing_id() - F.shiftleft(part, 33))
        .checkpoint(eager=True)
    )
    # One row per partition, so at most MAX_RANGE_PARTITIONS of them: small enough to number in one task and to broadcast.
    sizes = sorted_parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    offsets = F.broadcast(sizes.select("_part", before.alias("_before")))
    placed = sorted_parts.join(offsets, "_part")
    return placed.withColumn(name, F.col("_before") + F.col("_in_part")).drop("_part", "_in_part", "_before")


def top_rows(df: DataFrame, order: Order, size: int | None, rank: str = "rank") -> DataFrame:
    """The first ``size`` rows of ``order`` with a 1-based ``rank`` column first.

    ``size`` null or 0 gives no rows, negative gives every row.
    """
    limit = effective_limit(size)
    cols = [rank, *df.columns]
    if limit == 0:
        return df.where(F.lit(False)).withColumn(rank, F.lit(0)).select(*cols)
    if limit is not None and limit <= TOP_K_HEAP_MAX:
        head = df.orderBy(*order_columns(order)).limit(limit)
        numbered = head.withColumn(rank, F.row_number().over(Window.orderBy(*order_columns(order))))
        return numbered.select(*cols)
    placed = positions(df, order, "_pos")
    if limit is not None:
        placed = placed.where(F.col("_pos") < limit)
    return placed.withColumn(rank, (F.col("_pos") + 1).cast("int")).select(*cols)


def rank_within(
    df: DataFrame, groups: Sequence[str], order: Order, limit: int | None, rank: str = "rank"
) -> DataFrame:
    """Number rows 1, 2, ... inside each group by ``order``, keeping ranks <= ``limit``.

    ``limit=None`` keeps every row. Small limits use a window with a literal
    bound; larger or absent limits rank through :func:`positions`, so no group
    is ever sorted by a single task.
    """
    if limit == 0:
        return df.where(F.lit(False)).withColumn(rank, F.lit(0))
    w = Window.partitionBy(*groups).orderBy(*order_columns(order))
    if limit is not None and limit <= WINDOW_GROUP_LIMIT_MAX:
        return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(limit))
    if df.count() <= WINDOW_ROWS_MAX:
        # Few enough rows in total that no group can overload one task.
        ranked = df.withColumn(rank, F.row_number().over(w))
        return ranked if limit is None else ranked.where(F.col(rank) <= F.lit(limit))
    placed = positions(df, [(g, True) for g in groups] + list(order), "_pos")
    starts, _ = broadcast_if_small(placed.groupBy(*groups).agg(F.min("_pos").alias("_start")))
    ranked = placed.join(starts, list(groups)).withColumn(rank, (F.col("_pos") - F.col("_start") + 1).cast("int"))
    if limit is not None:
        ranked = ranked.where(F.col(rank) <= F.lit(limit))
    return ranked.drop("_pos", "_start")
