"""Readers for the tables the jobs work on.

Each table lives as Parquet at ``<folder>/<name>.parquet``.  Readers pass the
folder explicitly; nothing here names a particular data location.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The user directory: username is the key, email is unique when not null.
USERS_SCHEMA = T.StructType(
    [
        T.StructField("username", T.StringType(), False),
        T.StructField("email", T.StringType(), True),
        T.StructField("hashed_password", T.StringType(), True),
        T.StructField("disabled", T.BooleanType(), True),
        T.StructField("permissions", T.StringType(), True),
    ]
)
USER_COLUMNS = [f.name for f in USERS_SCHEMA.fields]

# Columns an enrichment adds from the account table.
ENRICH_COLUMNS = ["group", "name", "currency", "balance", "equity"]

# Every column of the account table as the shards deliver it.
ACCOUNT_COLUMNS = [
    "server", "login", "group", "name", "currency", "balance", "equity",
    "leverage", "country", "regdate",
]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_if_written(spark: SparkSession, path: str, schema, **options: str) -> DataFrame:
    """The Parquet table at ``path``, read with Spark's ``options``, or no rows while there is none."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read a user directory with its fixed five-column schema.

    ``path`` is a Parquet file or a folder written by :mod:`enrichgate.sources.directory`.
    Extra columns, such as the load partition of a managed directory, are dropped.
    """
    return spark.read.parquet(path).select(*USER_COLUMNS)


def users_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The user directory of a folder of tables, five columns unchanged."""
    return read_users(spark, table_path(folder, "users"))
