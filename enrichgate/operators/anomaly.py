"""Anomaly scores for sign-in attempts and daily caller activity.

Scores compare each event with its own principal's history: how often the
user signed in from that address and at that hour on earlier days, how many
attempts on the user come from that address in the surrounding ten minutes,
how many different users the address tries that day, and how many attempts the user gets from all addresses
compared with earlier days; for callers, how a day's volume and refusals compare with the caller's earlier days.
A rate far above anything seen before is enough to flag a row, whatever the other signs say.

Everything is built from grouped counts joined back to the rows, never from
per-user windows over attempts: one service account may make a large share of all
attempts, and a window partitioned by user would put all of it in one task.
Counts are partially aggregated before their shuffle, and the joins back to
the rows spread hot keys over several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichgate.operators.joins import skew_safe_left_join
from enrichgate.session import work_folder

# Weights of the sign-in score parts; they sum to one, so the score is in [0, 1].
SIGNIN_WEIGHTS = {"address": 0.3, "hour": 0.2, "burst": 0.3, "spray": 0.2}
# Attempts in ten minutes, and users per address per day, at which those parts reach 1.
BURST_SATURATION = 20
SPRAY_SATURATION = 20
SIGNIN_FLAG_AT = 0.6
# The share that an address or hour counts with on a user's first day.
NO_HISTORY = 0.5
# Columns of the sign-in cells: the username with null as '' plus a flag, so nulls group and join.
USER = "__user"
NO_USER = "__no_user"
# How many times the earlier peak a rate must reach for a full score, and the least peaks to compare with.
SURGE_SATURATION = 20
LEAST_SIGNIN_PEAK = 5
LEAST_CALLER_PEAK = 20
# Daily caller score: z-score of volume over the caller's earlier days, capped, plus refusals.
Z_CAP = 6.0
ACCESS_FLAG_AT = 0.6


def _saturating(count: Column, saturation: int) -> Column:
    """0 for one event, rising with the log of the count to 1 at ``saturation``."""
    return F.least(F.lit(1.0), F.log1p(count - F.lit(1)) / F.lit(math.log(saturation)))


def _surge(count: Column, peak: Column, least_peak: int) -> Column:
    """0 up to the earlier ``peak``, rising with the log of the ratio to 1 at ``SURGE_SATURATION`` times the peak."""
    ratio = count / F.greatest(peak, F.lit(least_peak))
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.log(ratio) / F.lit(math.log(SURGE_SATURATION))))


def signin_scores(attempts: DataFrame) -> DataFrame:
    """Score each distinct attempt for how unusual it is for its user, address and time.

    Output per ``attempt_id``: ts, username, client_ip, ``address_share``
    (share of the user's attempts on earlier days that came from this
    address), ``hour_share`` (share at this UTC hour), both null without
    earlier days, ``attempts_10min`` (attempts on the user from this address
    in the same ten-minute bucket), ``address_users_day`` (distinct usernames tried from
    the address that UTC day), ``user_attempts_10min`` (attempts on the user from all addresses in the bucket),
    ``earlier_peak_10min`` (the most of those on any earlier day, 0 without one), ``score`` in [0, 1] and ``flagged``.
    Attempts without a username form one group of their own, which has no pace to compare with.

    Attempts are first collapsed into cells of (user, address, hour, day,
    bucket) with a count, partially aggregated before the shuffle and staged
    once in the shared work folder; every count is then taken over cells and
    joined to cells, and the cell features are joined back to the attempts
    in a single join.
    """
    rows = attempts.dropDuplicates(["attempt_id"]).select(
        "attempt_id",
        "ts",
        "username",
        "client_ip",
        F.coalesce(F.col("username"), F.lit("")).alias(USER),
        F.col("username").isNull().alias(NO_USER),
        F.hour("ts").alias("hour"),
        F.to_date("ts").alias("day"),
        F.window("ts", "10 minutes").start.alias("bucket"),
    )
    cell_keys = [USER, NO_USER, "client_ip", "hour", "day", "bucket"]
    spark = rows.sparkSession
    staged = work_folder(spark, "signin-cells")
    rows.groupBy(*cell_keys).agg(F.count(F.lit(1)).alias("n_cell")).write.parquet(staged)
    cells = spark.read.parquet(staged)

    def total(keys: list[str], name: str) -> DataFrame:
        return cells.groupBy(*keys).agg(F.sum("n_cell").alias(name))

    def before(keys: list[str], name: str) -> DataFrame:
        """Attempts on earlier days; the window holds a row for each day, not for each attempt."""
        earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        daily = total([*keys, "day"], "__n")
        return daily.select(*keys, "day", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(name))

    user = [USER, NO_USER]
    spray = (
        cells.where(~F.col(NO_USER))
        .select("client_ip", "day", USER)
        .distinct()
        .groupBy("client_ip", "day")
        .agg(F.count(F.lit(1)).alias("address_users_day"))
    )
    pace = total([*user, "day", "bucket"], "user_attempts_10min")
    earlier_days = Window.partitionBy(*user).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peaks = pace.groupBy(*user, "day").agg(F.max("user_attempts_10min").alias("__peak"))
    peaks = peaks.select(*user, "day", F.coalesce(F.max("__peak").over(earlier_days), F.lit(0)).alias("earlier_peak_10min"))
    features = cells
    for table, keys in (
        (before(user, "n_user"), [*user, "day"]),
        (before([*user, "client_ip"], "n_user_address"), [*user, "client_ip", "day"]),
        (before([*user, "hour"], "n_user_hour"), [*user, "hour", "day"]),
        (total([*user, "client_ip", "bucket"], "attempts_10min"), [*user, "client_ip", "bucket"]),
        (spray, ["client_ip", "day"]),
        (pace.join(peaks, [*user, "day"]), [*user, "day", "bucket"]),
    ):
        features = skew_safe_left_join(features, table, keys, probe=cells.select(*keys))
    joined = skew_safe_left_join(rows, features.drop("n_cell"), cell_keys)
    known = F.col("n_user") > 0
    address_share = F.when(known, F.coalesce("n_user_address", F.lit(0)) / F.col("n_user"))
    hour_share = F.when(known, F.coalesce("n_user_hour", F.lit(0)) / F.col("n_user"))
    users_day = F.coalesce(F.col("address_users_day"), F.lit(0))
    w = SIGNIN_WEIGHTS
    surge = F.when(~F.col(NO_USER), _surge(F.col("user_attempts_10min"), F.col("earlier_peak_10min"), LEAST_SIGNIN_PEAK))
    signs = (
        F.lit(w["address"]) * (F.lit(1.0) - F.coalesce(address_share, F.lit(NO_HISTORY)))
        + F.lit(w["hour"]) * (F.lit(1.0) - F.coalesce(hour_share, F.lit(NO_HISTORY)))
        + F.lit(w["burst"]) * _saturating(F.col("attempts_10min"), BURST_SATURATION)
        + F.lit(w["spray"]) * _saturating(F.greatest(users_day, F.lit(1)), SPRAY_SATURATION)
    )
    return joined.select(
        "attempt_id",
        "ts",
        "username",
        "client_ip",
        address_share.alias("address_share"),
        hour_share.alias("hour_share"),
        "attempts_10min",
        users_day.alias("address_users_day"),
        "user_attempts_10min",
        "earlier_peak_10min",
        F.round(F.greatest(signs, surge), 6).alias("score"),
    ).withColumn("flagged", F.col("score") >= F.lit(SIGNIN_FLAG_AT))


def caller_day_scores(decided: DataFrame) -> DataFrame:
    """Score each authenticated caller's day against the caller's earlier days.

    ``decided`` holds one row per request with ``username`` (null when not
    authenticated), ``ts``, ``operation``, ``status`` and ``client_ip``.
    Output per (username, day): ``n_requests``, ``n_forbidden``,
    ``n_operations``, ``n_addresses``, ``days_active`` (up to this day), ``baseline_mean`` and
    ``baseline_std`` of the caller's requests per active day on its earlier
    days (null with fewer than two of them), ``z_requests``,
    ``forbidden_share``, ``new_operations`` (operations first used on this
    day, none on the caller's first day), ``score`` in [0, 1] and ``flagged``.
    """
    calls = decided.where(F.col("username").isNotNull()).withColumn("day", F.to_date("ts"))
    daily = calls.groupBy("username", "day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status") == "forbidden", 1)).alias("n_forbidden"),
        F.countDistinct("operation").alias("n_operations"),
        F.countDistinct("client_ip").alias("n_addresses"),
    )
    # One row for each caller and day, so a window holds no more rows than there are days.
    by_day = Window.partitionBy("username").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.withColumns({
        "days_active": F.row_number().over(by_day).cast("long"),
        "__mean": F.avg("n_requests").over(earlier),
        "__std": F.stddev_pop("n_requests").over(earlier),
        "__peak": F.max("n_requests").over(earlier),
        "__first": F.min("day").over(by_day),
    })
    first_use = calls.groupBy("username", "operation").agg(F.min("day").alias("day"))
    new_ops = first_use.groupBy("username", "day").agg(F.count(F.lit(1)).alias("__new"))
    scored = daily.join(new_ops, ["username", "day"], "left").withColumn(
        "new_operations", F.when(F.col("day") > F.col("__first"), F.col("__new"))
    )
    mean, std = F.col("__mean"), F.col("__std")
    has_baseline = F.col("days_active") > 2
    z = F.when(has_baseline, (F.col("n_requests") - mean) / F.greatest(std, F.lit(1.0)))
    forbidden_share = F.col("n_forbidden") / F.col("n_requests")
    new_share = F.coalesce(F.col("new_operations"), F.lit(0)) / F.col("n_operations")
    z_part = F.coalesce(F.least(F.greatest(z, F.lit(0.0)), F.lit(Z_CAP)) / F.lit(Z_CAP), F.lit(0.0))
    signs = F.lit(0.5) * z_part + F.lit(0.3) * forbidden_share + F.lit(0.2) * F.when(has_baseline, new_share).otherwise(0.0)
    surge = F.when(has_baseline, _surge(F.col("n_requests"), F.col("__peak"), LEAST_CALLER_PEAK))
    return scored.select(
        "username",
        "day",
        "n_requests",
        "n_forbidden",
        "n_operations",
        "n_addresses",
        "days_active",
        F.when(has_baseline, mean).alias("baseline_mean"),
        F.when(has_baseline, std).alias("baseline_std"),
        z.alias("z_requests"),
        forbidden_share.alias("forbidden_share"),
        F.coalesce(F.col("new_operations"), F.lit(0)).alias("new_operations"),
        F.round(F.greatest(signs, surge), 6).alias("score"),
    ).withColumn("flagged", F.col("score") >= F.lit(ACCESS_FLAG_AT))
