"""Key files in a folder: CSV files of any size, read by many tasks at once, and workbooks.

Spark's text source cuts a large file into splits and gives their lines, but a quoted field may hold line breaks, so
a split can start in the middle of a record.  Each split first tells where it would end up if it started outside or
inside quotes; chained, these answers say how every split really starts.  Then all splits are parsed on their own, and
records that cross from one split into the next are put together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichgate.functions.csvtext import MISSING_MARKERS, ends_inside, text_records
from enrichgate.operators.joins import skew_safe_left_join
from enrichgate.session import ship_package, work_folder
from enrichgate.sources import uploads as U

PARSED = "source_file string, split long, nth long, cells array<string>, piece binary"
ROWS_AT_ONCE = 20_000
# Signs that stand for others in a path given to Spark, and how to write them plainly.
PATTERN_SIGN, ESCAPED = re.compile(r"[][{}*?\\]"), r"\\\g<0>"


def _root(spark: SparkSession, folder: str) -> str:
    """The folder's full name as Spark's sources give it, with a slash at its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/") + "/"


def _below(path: Column, root: str) -> Column:
    return F.substring(path, F.lit(len(root) + 1), F.length(path))


def _decoded(uri: Column) -> Column:
    """A file's name from its URI, whose scheme may be followed by an empty authority."""
    return F.url_decode(F.replace(F.regexp_replace(uri, r"^([\w+-]+):///", "$1:/"), F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` below the folder and ``length`` of every file in it, empty ones included.

    Names that start with ``_`` or ``.`` are left out, as by Spark's own sources.
    """
    root = _root(spark, folder)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    names = spark.createDataFrame([(n,) for n in found.inputFiles()], "uri string")
    every = names.select(_below(_decoded(F.col("uri")), root).alias("path"))
    return every.join(found.select(_below(F.col("path"), root).alias("path"), "length"), "path", "left").fillna(0, ["length"])


def _segments(batch: pa.RecordBatch) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """The rows of each split in a batch, in order."""
    key = batch["key"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield batch["source_file"][a].as_py(), batch["split"][a].as_py(), batch.slice(a, b - a)


def _text(value: bytes | None) -> str:
    return (value or b"").decode("utf-8", "replace")


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of lines: is its end inside quotes if it starts outside them, and if it starts inside?"""
    for batch in batches:
        rows = []
        for file, split, lines in _segments(batch):
            outside, inside = False, True
            for value in lines["quoted"].drop_null().to_pylist():
                outside, inside = ends_inside(_text(value), outside), ends_inside(_text(value), inside)
            rows.append({"source_file": file, "split": split, "line": lines["line"][0].as_py(), "outside": outside, "inside": inside})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("source_file", pa.string()), ("split", pa.int64()), ("line", pa.int64()), ("outside", pa.bool_()), ("inside", pa.bool_())]))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each split; what a record crossing its ends has there comes as a ``piece`` of text."""
    schema = pa.schema([("source_file", pa.string()), ("split", pa.int64()), ("nth", pa.int64()), ("cells", pa.list_(pa.string())), ("piece", pa.binary())])
    now, nth, inside, head, lines = None, 0, False, False, []

    def rows(whole: list[str], piece: list[str] | None, first: bool = False) -> Iterator[pa.RecordBatch]:
        nonlocal nth
        out = []
        if piece is not None:
            out.append((*now, -1 if first else nth, None, "\n".join(piece).encode()))
        if whole:
            for cells in text_records("\n".join(whole) + "\n"):
                out.append((*now, nth, cells, None))
                nth += 1
        for at in range(0, len(out), ROWS_AT_ONCE):
            columns = zip(*out[at : at + ROWS_AT_ONCE], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for batch in batches:
        for file, split, part in _segments(batch):
            if (file, split) != now:
                if lines:
                    yield from rows([], lines, head)
                now, nth, lines = (file, split), 0, []
                inside = head = part["starts_inside"][0].as_py()
            whole: list[str] = []
            for value in part["value"].to_pylist():
                line = _text(value)
                if split == 0 and not nth and not whole and not lines:
                    line = line.removeprefix("﻿")
                inside = ends_inside(line, inside)
                lines.append(line)
                if not inside:
                    if head:
                        yield from rows([], lines, True)
                        head = False
                    else:
                        whole += lines
                    lines = []
            yield from rows(whole, None)
    if lines:
        yield from rows([], lines, head)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [next(text_records(_text(p) + "\n"), []) for p in batch["piece"].to_pylist()]
        yield batch.drop_columns(["piece"]).append_column("cells", pa.array(cells, pa.list_(pa.string())))


def read_csv_records(lines: DataFrame) -> DataFrame:
    """``source_file``, ``line_no`` (0 for the header) and ``cells`` of all records of the CSV files behind ``lines``.

    ``lines`` comes from Spark's text source with ``lineSep`` set to a line feed.  Records are numbered in file order;
    blank lines don't count.
    """
    spark = lines.sparkSession
    ship_package(spark)
    file, split = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    placed = lines.select(file.alias("source_file"), split.alias("split"), F.xxhash64(file, split).alias("key"), F.col("value").cast("binary").alias("value"))

    quoted = placed.select("source_file", "split", "key", F.when(F.col("value").contains(F.lit(b'"')), F.col("value")).alias("quoted"), F.monotonically_increasing_id().alias("line"))
    runs = quoted.mapInArrow(_follow, "source_file string, split long, line long, outside boolean, inside boolean")
    before = Window.partitionBy("source_file").orderBy("split", "line").rowsBetween(Window.unboundedPreceding, -1)
    flips = F.coalesce(F.sum(F.when(F.col("outside") & ~F.col("inside"), 1).otherwise(0)).over(before), F.lit(0))
    settled = F.when(F.col("outside") == F.col("inside"), F.struct(F.col("outside").alias("at"), "flips"))
    known = runs.withColumn("flips", flips).withColumn("settled", F.last(settled, ignorenulls=True).over(before))
    turned = (F.col("flips") - F.coalesce("settled.flips", F.lit(0))) % 2 == 1
    starts = known.withColumn("starts_inside", F.coalesce("settled.at", F.lit(False)) != turned)
    first = starts.groupBy("source_file", "split").agg(F.min_by("starts_inside", "line").alias("starts_inside"))
    # At most a row for each split of the input, and only for those that start inside quotes.
    inside = F.broadcast(first.where("starts_inside"))

    folder = work_folder(spark, "csv")
    marked = placed.join(inside, ["source_file", "split"], "left").withColumn("starts_inside", F.coalesce("starts_inside", F.lit(False)))
    marked.mapInArrow(_parse, PARSED).write.parquet(folder)
    parsed = spark.read.parquet(folder)

    # A record that crosses splits starts with the last piece of one and goes on with the first pieces of the next.
    in_file = Window.partitionBy("source_file").orderBy("split", "nth")
    pieces = parsed.where("piece is not null").withColumn("record", F.sum(F.when(F.col("nth") >= 0, 1).otherwise(0)).over(in_file))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("split", "nth", F.col("piece").cast("string").alias("text")))), lambda p: p["text"]), "\n")
    whole = pieces.groupBy("source_file", "record").agg(F.min("split").alias("split"), F.max("nth").alias("nth"), text.cast("binary").alias("piece"))
    crossing = whole.select("source_file", "split", "nth", "piece").mapInArrow(_joined, "source_file string, split long, nth long, cells array<string>")
    records = parsed.where("piece is null").select("source_file", "split", "nth", "cells").union(crossing)

    sizes = parsed.where("nth >= 0").groupBy("source_file", "split").agg(F.count("*").alias("n"))
    by_split = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("source_file", "split", F.coalesce(F.sum("n").over(by_split), F.lit(0)).alias("before"))
    return records.join(offsets, ["source_file", "split"]).select("source_file", (F.col("before") + F.col("nth")).alias("line_no"), "cells")


def csv_key_rows(lines: DataFrame, columns: Sequence[str] = U.KEY_COLUMNS) -> DataFrame:
    """``source_file, line_no, *columns`` of all rows of the CSV files behind ``lines``, columns taken by header name."""
    spark, folder = lines.sparkSession, work_folder(lines.sparkSession, "csv-records")
    read_csv_records(lines).write.parquet(folder)
    records = spark.read.parquet(folder)
    places = [F.array_position("cells", name).alias(f"_{name}") for name in columns]
    headers = records.where("line_no = 0").select("source_file", *places)
    rows = skew_safe_left_join(records.where("line_no > 0"), headers, ["source_file"])  # one file may hold most rows

    def cell(name: str) -> Column:
        value = F.when(F.col(f"_{name}") > 0, F.try_element_at("cells", F.col(f"_{name}").cast("int")))
        return F.when(~value.isin(*MISSING_MARKERS), value).alias(name)

    return rows.select("source_file", "line_no", *map(cell, columns))


def _read(spark: SparkSession, folder: str, suffix: str, paths: Sequence[str] | None, source: str, **options: str) -> DataFrame:
    """All files in the folder with that suffix, or those among ``paths``, through one of Spark's sources."""
    reader = spark.read.format(source).options(recursiveFileLookup="true", pathGlobFilter=f"*{suffix}", **options)
    if paths is None:
        return reader.load(folder)
    # Names are taken as they are, so characters that would form a pattern are escaped.
    return reader.load([f"{folder.rstrip('/')}/{PATTERN_SIGN.sub(ESCAPED, p)}" for p in paths if p.endswith(suffix)])


def workbooks(spark: SparkSession, folder: str, paths: Sequence[str] | None = None) -> DataFrame:
    """``path`` below the folder, ``length`` and ``content`` of the ``.xlsx`` files there, or of those among ``paths``."""
    found = _read(spark, folder, ".xlsx", paths, "binaryFile")
    return found.withColumn("path", _below(F.col("path"), _root(spark, folder)))


def read_key_folder(
    spark: SparkSession, folder: str, columns: Sequence[str] = U.KEY_COLUMNS, paths: Sequence[str] | None = None
) -> DataFrame:
    """Key rows of every ``.csv`` and ``.xlsx`` file in the folder and below, whatever its size.

    ``source_file`` is the path below the folder; ``paths`` limits the files to some of these.  An unreadable workbook
    gives no rows.
    """
    rows = spark.createDataFrame([], U.key_row_schema(columns))
    if paths is None or any(p.endswith(".csv") for p in paths):
        found = csv_key_rows(_read(spark, folder, ".csv", paths, "text", lineSep="\n"), columns)
        rows = rows.union(found.withColumn("source_file", _below(_decoded(F.col("source_file")), _root(spark, folder))))
    if paths is None or any(p.endswith(".xlsx") for p in paths):
        rows = rows.union(U.parse_uploads(workbooks(spark, folder, paths), columns, max_bytes=None))
    return rows
