"""Workbook export: one .xlsx per key file, encoded on the executors.

Rows are grouped per (file, sheet), at most 1,048,575 data rows each, so
every encoding task holds a bounded number of rows.  A file's only sheet
becomes its workbook at once; several sheets are put together afterwards.
Text is written as inline strings, never as formulas.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichgate.functions.xlsx import SHEET_ROWS, sheet_xml, workbook
from enrichgate.session import ship_package, work_folder

DATA_ROWS_PER_SHEET = SHEET_ROWS - 1


def workbook_name(source_file: str) -> str:
    """A file name unique per source file: its base name plus a short digest."""
    base = re.sub(r"[^A-Za-z0-9._-]+", "_", os.path.basename(source_file)) or "upload"
    digest = hashlib.sha1(source_file.encode("utf-8")).hexdigest()[:10]
    return f"{base}.{digest}.enriched.xlsx"


def _plain(v):
    if isinstance(v, Decimal):
        return int(v)
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def export_workbooks(
    rows: DataFrame, columns: Sequence[str] | None, *, group_col: str = "source_file", index_col: str = "row_index"
) -> DataFrame:
    """One row per group: ``source_file, file_name, n_rows, content`` (.xlsx bytes).

    The first sheet column holds ``index_col`` under an empty header cell,
    followed by ``columns``; rows are in ``index_col`` order, which numbers each group from 0 without gaps.  Without
    ``columns`` each group has those of the JSON objects in its column ``record``.

    The workbooks are kept in the session's shared work folder, so using the result more than once encodes them once.
    """
    spark = rows.sparkSession
    ship_package(spark)
    # pandas would turn whole numbers beside nulls into floats, which can't hold them all.
    kinds = dict(rows.dtypes)
    chosen = ["record"] if columns is None else [c for c in columns if c != group_col]
    whole = [F.col(c).cast("decimal(20,0)").alias(c) if kinds[c] == "bigint" else F.col(c) for c in chosen]

    def encode_sheet(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(index_col)
        if columns is None:
            cells = [json.loads(r) for r in pdf["record"]]
            header, values = [None, *cells[0]], [r.values() for r in cells]
        else:
            header, values = [None, *columns], zip(*(pdf[c] for c in columns))
        body = [[int(k), *map(_plain, v)] for k, v in zip(pdf[index_col], values)]
        name, sheet_no, sheet = pdf[group_col].iloc[0], int(pdf["sheet_no"].iloc[0]), sheet_xml(header, body)
        # No sheet follows a first one that isn't full.
        only = sheet_no == 0 and len(pdf) < DATA_ROWS_PER_SHEET
        return pd.DataFrame(
            {
                group_col: [name],
                "sheet_no": [sheet_no],
                "file_name": [workbook_name(name)],
                "n_rows": [len(pdf)],
                "sheet": [None if only else sheet],
                "content": [workbook([sheet]) if only else None],
            }
        )

    sheets = (
        rows.select(group_col, index_col, *whole)
        .withColumn("sheet_no", F.floor(F.col(index_col) / F.lit(DATA_ROWS_PER_SHEET)))
        .groupBy(group_col, "sheet_no")
        .applyInPandas(
            encode_sheet,
            f"{group_col} string, sheet_no bigint, file_name string, n_rows bigint, sheet binary, content binary",
        )
    )
    folder = work_folder(spark, "sheets")
    sheets.write.parquet(f"{folder}/sheets")
    sheets = spark.read.parquet(f"{folder}/sheets")

    def assemble(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sheet_no")
        return pd.DataFrame(
            {
                group_col: [pdf[group_col].iloc[0]],
                "file_name": [pdf["file_name"].iloc[0]],
                "n_rows": [int(pdf["n_rows"].sum())],
                "content": [workbook([bytes(s) for s in pdf["sheet"]])],
            }
        )

    book = f"{group_col} string, file_name string, n_rows bigint, content binary"
    several = sheets.where("sheet is not null").drop("content").groupBy(group_col).applyInPandas(assemble, book)
    several.write.parquet(f"{folder}/several")
    whole = sheets.where("sheet is null").select(group_col, "file_name", "n_rows", "content")
    return whole.unionByName(spark.read.schema(book).parquet(f"{folder}/several"))


def write_files(files: DataFrame, folder: str, *, name_col: str = "file_name", content_col: str = "content") -> int:
    """Write each row's content as its own file in ``folder``; returns files written.

    ``folder`` is a path or URI of a shared file system (``file:``, ``hdfs://``,
    ``s3://``...), opened on the executors through Arrow's file systems.  Each
    file is written under a temporary name and then renamed, so a retried task
    never leaves a half-written workbook behind.
    """

    def write(batches):
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            for name, data in zip(pdf[name_col], pdf[content_col]):
                tmp = f"{root}/.{name}.partial"
                with filesystem.open_output_stream(tmp) as fh:
                    fh.write(bytes(data))
                filesystem.move(tmp, f"{root}/{name}")
            yield pd.DataFrame({"n": [len(pdf)]})

    done = files.select(name_col, content_col).mapInPandas(write, "n long").agg(F.sum("n")).collect()
    return int(done[0][0] or 0)
