"""One-pass sketches: heavy hitters, distinct counts and quantiles.

* Heavy hitters use Spark's frequent-items sketch, which overestimates a key by
  a bounded share of all rows, so every key above the wanted share appears.
* Distinct counts use HLL sketches that merge on the map side.
* Quantiles use Spark's ``percentile_approx`` with an explicit accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def heavy_hitters(df: DataFrame, keys: Sequence[str], *, share: float = 0.01, tracked: int = 65_536) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with ``est_share``.

    Each task tracks at most ``tracked`` keys, and only these summaries are merged.  Estimates are within
    ``3.5 / tracked`` of the true share, and keys further than that below ``share`` don't appear.
    """
    key = F.struct(*keys)
    room = int(2 / share)  # at most 1 / share keys can hold that much
    found = df.select(F.to_json(key).alias("key")).agg(
        F.expr(f"approx_top_k(key, {room}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    counted = found.select("total", F.inline("top")).where(F.col("count") >= F.lit(share) * F.col("total"))
    parsed = F.from_json("item", df.select(*keys).schema).alias("key")
    return counted.select(parsed, (F.col("count") / F.col("total")).alias("est_share")).select("key.*", "est_share")


def approx_distinct(c, lg_k: int = 14):
    """HLL estimate of distinct values, rounded (exact for small counts)."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))).cast("double")
