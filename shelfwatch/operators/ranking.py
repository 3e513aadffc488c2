"""Positions within groups: bounded top-k and exact ranks over unbounded groups.

``top_n`` is a ``row_number`` window with a limit; for limits up to
``spark.sql.optimizer.windowGroupLimitThreshold`` Spark plans a partial
``WindowGroupLimit`` before the shuffle, so a hot group is cut to ``n`` rows
per task before it moves.

``rank_within`` numbers every row of a group (a shop's whole catalog or
history) without putting the group in one task: rows are range-partitioned
and sorted on (group, order), each row gets its position in its partition,
and a small table of per-(group, partition) counts turns that into the
position within the group.  The stamped rows are checkpointed first so that
recomputation after a lost executor cannot change the numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.session import checkpoint_dir

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row's partition above bit 33


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_n(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    n: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order_cols`` (which must be a total order)."""
    if n is None:
        return rank_within(df, group_cols, order_cols, rank_col)
    if n < 1:
        raise ValueError("the limit must be at least 1")
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    rank_col: str = "rank",
    rank_type: str = "int",
) -> DataFrame:
    """Exact 1-based position of every row within its group, computed without a per-group task."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [_as_col(c) for c in group_cols] + list(order_cols)
    stamped = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    block = F.shiftright(F.col("_row_id"), _PARTITION_BITS)
    renamed = [F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)]
    blocks = stamped.groupBy(*renamed, block.alias("_block")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first")
    )
    before = Window.partitionBy(*[f"_g{i}" for i in range(len(group_cols))]).orderBy("_block")
    blocks = blocks.withColumn(
        "_before", F.coalesce(F.sum("_rows").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_rows")
    cond = [block == F.col("_block")] + [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group_cols)]
    ranked = stamped.join(blocks, cond, "inner")
    rank = (F.col("_before") + F.col("_row_id") - F.col("_first") + 1).cast(rank_type)
    return ranked.withColumn(rank_col, rank).drop(
        "_row_id", "_block", "_first", "_before", *[f"_g{i}" for i in range(len(group_cols))]
    )
