"""Anomaly jobs over a folder of tables: unusual sign-ins and unusual caller days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichgate.operators.anomaly import caller_day_scores, signin_scores
from enrichgate.plans.access import DEFAULT_SIGNING_KEY, decided_requests
from enrichgate.sources.tables import read_table


def signin_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every distinct sign-in attempt against its user's addresses, hours and pace."""
    return signin_scores(read_table(spark, folder, "sign_ins"))


def access_anomaly_scores(spark: SparkSession, folder: str, key: str = DEFAULT_SIGNING_KEY) -> DataFrame:
    """Score each authenticated caller's day of requests against the caller's earlier days."""
    return caller_day_scores(decided_requests(spark, folder, key))
