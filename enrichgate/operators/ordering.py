"""Number rows in file order without funnelling a whole file into one task.

The obvious ``row_number() OVER (PARTITION BY file ORDER BY line)`` sends a
file's rows to one task.  One upload, or one repeated line, may hold a large
share of all rows, so positions are computed from counts instead:

1. identical rows are collapsed into one row with a weight (combined on the
   map side, so a hot group of copies never crosses the shuffle whole);
2. lines are grouped into blocks of ``block_lines`` consecutive line numbers;
   a window over one block gives each distinct row its start inside the block;
3. a window over the (much smaller) per-block totals gives each block its start;
4. each distinct row is expanded back into its copies with consecutive
   numbers.  Very heavy rows are cut into chunks that are spread over tasks
   before expansion.

Identical rows are interchangeable, so numbering them in any order among
themselves is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichgate.session import work_folder

WEIGHT = "__weight"
BLOCK = "__block"


def index_in_order(
    df: DataFrame,
    group_col: str,
    order_col: str,
    out_col: str = "row_index",
    *,
    block_lines: int = 65536,
    chunk_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``out_col``: 0, 1, 2, ... within each ``group_col`` in ``order_col`` order.

    ``order_col`` must be an integral, non-null column.  Rows that tie on
    ``order_col`` take consecutive numbers in an unspecified but deterministic
    order.  Every input row appears exactly once in the output.
    """
    cols = df.columns
    others = [c for c in cols if c not in (group_col, order_col)]
    weighted = (
        df.withColumn(BLOCK, F.floor(F.col(order_col) / F.lit(block_lines)))
        .groupBy(*cols, BLOCK)
        .agg(F.count(F.lit(1)).alias(WEIGHT))
    )
    in_block = Window.partitionBy(group_col, BLOCK).orderBy(
        F.col(order_col), *[F.col(c).asc_nulls_first() for c in others]
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positioned = weighted.withColumn(
        "__start_in_block", F.sum(WEIGHT).over(in_block) - F.col(WEIGHT)
    )
    # The positioned rows feed the block totals, the join back and both
    # expansion branches; they are written once as a Parquet table in the
    # shared work folder, so the input (often a large join) is computed once
    # and the later stages read a compact columnar copy.
    spark = positioned.sparkSession
    staged = work_folder(spark, "ordering")
    positioned.write.parquet(staged)
    positioned = spark.read.parquet(staged)
    block_totals = positioned.groupBy(group_col, BLOCK).agg(F.sum(WEIGHT).alias("__block_rows"))
    by_block = Window.partitionBy(group_col).orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_starts = block_totals.select(
        group_col,
        BLOCK,
        (F.sum("__block_rows").over(by_block) - F.col("__block_rows")).alias("__block_start"),
    )
    # A null group still numbers its own rows: match it with null-safe equality.
    joined = positioned.join(
        block_starts,
        (positioned[group_col].eqNullSafe(block_starts[group_col]))
        & (positioned[BLOCK] == block_starts[BLOCK]),
        "inner",
    ).select(positioned["*"], block_starts["__block_start"])
    base = joined.withColumn("__first", F.col("__block_start") + F.col("__start_in_block"))

    light = base.where(F.col(WEIGHT) <= chunk_rows).withColumn(
        "__i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(WEIGHT) - 1))
    )
    heavy = (
        base.where(F.col(WEIGHT) > chunk_rows)
        .withColumn(
            "__chunk",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(WEIGHT) - 1) / chunk_rows))),
        )
        .repartition("__first", "__chunk")
        .withColumn(
            "__i",
            F.explode(
                F.sequence(
                    F.col("__chunk") * chunk_rows,
                    F.least(F.col(WEIGHT), (F.col("__chunk") + 1) * chunk_rows) - 1,
                )
            ),
        )
        .drop("__chunk")
    )
    expanded = light.unionByName(heavy)
    return expanded.select(*cols, (F.col("__first") + F.col("__i")).alias(out_col))
