"""Uniform shuffle of a table into shards of exactly even row counts.

A matrix says how many rows each input partition sends to each shard.  Its rows are drawn from the multivariate
hypergeometric law, so the whole is distributed like one global permutation cut into shards.  Partitions then
permute and deal out their rows by that matrix, and every shard permutes what it received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichgate.session import work_folder

ROWS_PER_BLOCK = 200_000
# Spark adds the partition's number to a seed, so seeds closer than that would repeat each other's draws.
SEED_STEP = 1 << 40


def communication_matrix(partitions: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows sent from each partition (given its size) to each shard, whose sizes differ by one at most."""
    draw = np.random.Generator(np.random.PCG64(seed))
    total = sum(partitions)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    sent = np.zeros((len(partitions), shards), np.int64)
    for p, rows in enumerate(partitions):
        left = rows
        for s in range(shards - 1):
            others = int(room[s + 1 :].sum())
            if left and room[s]:
                sent[p, s] = hypergeometric(draw, int(room[s]), others, left)
            left -= int(sent[p, s])
        sent[p, -1] = left
        room -= sent[p]
    return sent


def hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """One hypergeometric draw for tables of any size, by inversion.

    Chances follow from the ratios of neighbours.  What lies further than 12 standard deviations and 50 from the mean
    is less likely than the smallest step of a uniform draw.
    """
    n = good + bad
    mean = taken * good / n
    reach = 12 * (mean * bad / n * (n - taken) / max(1, n - 1)) ** 0.5 + 50
    low, high = max(0, taken - bad, int(mean - reach)), min(good, taken, int(mean + reach))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) / (k + 1)) + np.log((taken - k) / (bad - taken + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    upto = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(upto, draw.random() * upto[-1], "right"))


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 20) -> DataFrame:
    """All rows and columns, with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard).

    Every row counts by itself: nulls, repeated rows and ties need no key.  An empty table stays empty.  Columns
    named ``shard`` or ``slot`` are replaced.  The rows with their random draws are written to the shared work
    folder first, so that a task run again after a lost executor finds the same draws.
    """
    spark = rows.sparkSession
    folder = work_folder(spark, "shards")
    rows = rows.drop("shard", "slot")
    drawn = rows.withColumns({"_part": F.spark_partition_id(), "_deal": F.rand(seed), "_place": F.rand(seed + SEED_STEP)})
    drawn.write.parquet(folder)
    drawn = spark.read.schema(drawn.schema).parquet(folder)

    sizes = {r["_part"]: r["count"] for r in drawn.groupBy("_part").count().collect()}  # a row for each partition
    parts = sorted(sizes)
    upto = communication_matrix([sizes[p] for p in parts], shards, seed).cumsum(axis=1)
    dealt = spark.createDataFrame(
        [(p, [int(x) for x in row]) for p, row in zip(parts, upto, strict=True)], "_part int, _upto array<bigint>"
    )

    by_part = Window.partitionBy("_part").orderBy("_deal", "_place")
    sent = (
        drawn.withColumn("_nth", F.row_number().over(by_part))
        .join(dealt, "_part")
        .withColumn("shard", F.size(F.filter("_upto", lambda n: n < F.col("_nth"))).cast("int"))
    )

    # Inside a shard the order of the second draw is the permutation; equal slices of its range are ranked apart.
    slices = max(1, sum(sizes.values()) // shards // ROWS_PER_BLOCK)
    sent = sent.withColumn("_slice", F.floor(F.col("_place") * slices))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "_slice").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    by_slice = Window.partitionBy("shard", "_slice").orderBy("_place", "_deal")
    placed = sent.withColumn("_rank", F.row_number().over(by_slice)).join(starts.drop("count"), ["shard", "_slice"])
    return placed.select(*rows.columns, "shard", (F.col("_start") + F.col("_rank") - 1).alias("slot"))
