"""Join helpers that stay fast when one key holds a large share of the rows.

A left join of requests to accounts is a shuffle join on the key.  When one
key (a house account, say) is named by a third of all requests, the task
that owns that key does a third of the work.  :func:`skew_safe_left_join`
finds such keys with one partially aggregated count, spreads their left rows
over ``salts`` buckets with a deterministic hash, and copies only the
matching right rows into every bucket.  Rows with a null key match nothing and are
spread by their other columns.  All other keys join as usual, so results are
exactly those of a plain left join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALT = "__salt"
N_SALTS = "__n_salts"
# A key with at least so many rows on the left is hot.
HOT_KEY_ROWS = 200_000
# Buckets for rows with a null key.
NULL_KEY_SALTS = 1 << 20


def hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    *,
    min_rows: int,
    rows_per_salt: int,
    max_keys: int = 10_000,
    fraction: float = 1.0,
) -> DataFrame | None:
    """Keys with at least ``min_rows`` rows, with a salt count for each.

    ``df`` may be a sample holding ``fraction`` of the rows; counts are then
    scaled up.  The result holds the ``max_keys`` heaviest at most, so it is
    safe to broadcast; any further key has less than a ``max_keys``-th of all
    rows and needs no splitting.  Returns None when no key is hot.
    """
    scale = 1.0 / fraction
    counts = (
        df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") * F.lit(scale) >= F.lit(min_rows))
        .orderBy(F.col("__n").desc())
        .limit(max_keys)
    )
    rows = counts.collect()
    if not rows:
        return None
    spark = df.sparkSession
    schema = df.select(*keys).schema
    data = [tuple(r[k] for k in keys) + (max(1, int(-(-r["__n"] * scale // rows_per_salt))),) for r in rows]
    full = T.StructType(list(schema.fields) + [T.StructField(N_SALTS, T.LongType(), False)])
    return spark.createDataFrame(data, full)


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    hot_key_rows: int = HOT_KEY_ROWS,
    rows_per_salt: int = 100_000,
    max_hot_keys: int = 10_000,
    probe: DataFrame | None = None,
    probe_fraction: float = 1.0,
) -> DataFrame:
    """``left.join(right, keys, "left")`` with hot left keys spread over several tasks.

    Hot keys are counted on ``probe`` (by default ``left`` itself); pass a
    cheap sample holding ``probe_fraction`` of the left rows when computing
    the keys is costly.  Null keys never match, as in SQL.  Output columns:
    left columns, then right columns other than ``keys``.
    """
    keys = list(keys)
    hot = hot_keys(
        probe if probe is not None else left,
        keys,
        min_rows=hot_key_rows,
        rows_per_salt=rows_per_salt,
        max_keys=max_hot_keys,
        fraction=probe_fraction if probe is not None else 1.0,
    )
    left_cols = left.columns
    content = F.xxhash64(*[F.col(c) for c in left_cols])
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    no_key_salt = F.when(no_key, F.pmod(content, F.lit(NULL_KEY_SALTS)))
    none = F.lit(0).cast("bigint")
    if hot is None:
        salted = left.withColumn(SALT, F.coalesce(no_key_salt, none))
        joined = salted.join(right.withColumn(SALT, none), keys + [SALT], "left")
        return joined.select(*left_cols, *[c for c in right.columns if c not in keys])
    hot_b = F.broadcast(hot)
    salted_left = left.join(hot_b, keys, "left").withColumn(
        SALT, F.coalesce(no_key_salt, F.pmod(content, F.col(N_SALTS)), none)
    ).drop(N_SALTS)
    salted_right = right.join(hot_b, keys, "left").withColumn(
        SALT,
        F.explode(
            F.when(
                F.col(N_SALTS).isNotNull(),
                F.sequence(F.lit(0).cast("bigint"), F.col(N_SALTS) - 1),
            ).otherwise(F.array(F.lit(0).cast("bigint")))
        ),
    ).drop(N_SALTS)
    joined = salted_left.join(salted_right, keys + [SALT], "left").drop(SALT)
    return joined.select(*left_cols, *[c for c in right.columns if c not in keys])
