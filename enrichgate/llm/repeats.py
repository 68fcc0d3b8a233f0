"""Removal of repeated passages: every byte that lies in a 100-byte string which also starts earlier in the corpus.

A suffix array over all bytes would need a hundred bytes for each byte of text.  Here neighbouring suffixes travel
together: windows of 100 bytes that share the least fingerprint of their leading strings form a run, about one for
every 40 bytes.  Sampled splitters range-partition the runs by that fingerprint, each bucket sorts its runs, and
a run equal to an earlier one is repeated as a whole.  Runs that agree only in part send their bytes, are sorted
again and compared window by window.  What a bucket can't tell at its borders goes to the next step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichgate.llm.frames import few
from enrichgate.llm.words import mix
from enrichgate.session import ship_package, work_folder

LENGTH = 100
LEADING = 20  # bytes that a fingerprint covers; any two equal windows share their least one
BLOCK = 1 << 20

WINDOWS_PER_BUCKET = 1_000_000

RUN = "lead long, whole long, doc long, tag int, low int, high int"


class Fingerprints:
    """64-bit fingerprints of any substring of a byte string, from one running sum."""

    FACTOR = 0x9E3779B97F4A7C15
    BYTES = mix(np.arange(1, 257, dtype=np.uint64))
    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, raw: np.ndarray):
        cls = type(self)
        if len(cls.powers) <= len(raw):
            size = 1 << len(raw).bit_length()
            steps = [self.FACTOR, pow(self.FACTOR, -1, 1 << 64)]
            cls.powers, cls.inverse = (
                np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, s, np.uint64))]) for s in steps
            )
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.BYTES[raw] * self.powers[: len(raw)], dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def of_all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def runs_of(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """Least fingerprint, fingerprint of all bytes, and first and last window of each run of a byte string.

    The windows of a run share one occurrence of their least leading string, so no two of them are equal.
    """
    prints = Fingerprints(raw)
    lead = prints.of_all(LEADING)
    least, reach, width = lead, 1, LENGTH - LEADING + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    ends = (least[1:] != least[:-1]) | (least[:-1] == lead[: len(least) - 1])
    cut = np.flatnonzero(ends) + 1
    low, high = np.concatenate([[0], cut]), np.concatenate([cut, [len(least)]]) - 1
    return least[low], prints.of(low, high + LENGTH), low, high


def all_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in few(frames):
        parts: list[tuple] = []
        docs, tags = [], []
        for doc, tag, text in zip(frame["doc"], frame["tag"], frame["text"], strict=True):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            for at in range(0, len(raw) - LENGTH + 1, BLOCK):
                lead, whole, low, high = runs_of(raw[at : at + BLOCK + LENGTH - 1])
                parts.append((lead, whole, low + at, high + at))
                docs.append(doc)
                tags.append(tag)
        if parts:
            sizes = [len(p[0]) for p in parts]
            lead, whole, low, high = map(np.concatenate, zip(*parts, strict=True))
            yield pd.DataFrame({
                "lead": lead.view(np.int64), "whole": whole.view(np.int64), "doc": np.repeat(docs, sizes),
                "tag": np.repeat(tags, sizes), "low": low, "high": high,
            })


def starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the one before."""
    change = np.ones(len(columns[0]), bool)
    change[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return change


def compare_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs that are repeated as a whole, and (``open``) those that may be in part; input sorted by all columns."""
    for frame in frames:
        lead, whole, doc, tag, low = (frame[c].to_numpy() for c in ("lead", "whole", "doc", "tag", "low"))
        new_lead = starts(lead)
        new_run = new_lead | starts(whole)
        first = np.maximum.accumulate(np.where(new_run, np.arange(len(frame)), 0))
        later = (doc != doc[first]) | (tag != tag[first]) | (low != low[first])
        group = np.cumsum(new_lead) - 1
        unsure = np.bincount(group, new_run) > 1
        unsure[[0, -1]] = True  # these may go on in another frame or bucket
        keep = later | unsure[group]
        yield frame[keep].drop(columns="whole").assign(open=~later[keep])


def run_bytes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of each open run of each text."""
    for frame in few(frames):
        rows = []
        for doc, tag, text, runs in zip(frame["doc"], frame["tag"], frame["text"], frame["runs"], strict=True):
            raw = text.encode()
            rows += [(r["lead"], doc, tag, r["low"], raw[r["low"] : r["high"] + LENGTH]) for r in runs]
        yield pd.DataFrame(rows, columns=["lead", "doc", "tag", "low", "bytes"])


# Windows count as equal if both fingerprints are: of all their bytes, and the least of their leading strings.
PLACE = np.dtype([("print", "<u8"), ("lead", "<i8"), ("doc", "<i8"), ("tag", "<i4"), ("low", "<i4")])


def compare_windows(frames: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    """Repeated windows as ranges, and the windows whose first occurrence may lie elsewhere, packed by ``bucket``."""
    for frame in frames:
        lead, doc, tag, low = (frame[c].to_numpy() for c in ("lead", "doc", "tag", "low"))
        sizes = frame["bytes"].map(len).to_numpy()
        prints = Fingerprints(np.frombuffer(b"".join(frame["bytes"]), np.uint8))
        count = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(frame)), count)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = (np.cumsum(sizes) - sizes)[row] + nth
        windows = np.empty(len(row), PLACE)
        windows["print"], windows["doc"], windows["tag"], windows["low"] = prints.of(at, at + LENGTH), doc[row], tag[row], low[row] + nth
        windows["lead"] = lead[row]
        order = np.argsort(windows["print"], kind="stable")  # the rows are in order of lead and place already
        later = repeated(windows, order)

        again = np.flatnonzero(later)
        begins = starts(row[again], nth[again] - np.arange(len(again)))
        ends = np.append(begins[1:], True)[: len(again)]
        ranges = pd.DataFrame({n: windows[n][again[begins]] for n in ("doc", "tag", "low")})
        yield ranges.assign(high=windows["low"][again[ends]], bucket=None, windows=None)

        unsure = windows[((lead == lead[0]) | (lead == lead[-1]))[row] & ~later]
        bucket = unsure["print"] % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        parts = np.flatnonzero(starts(bucket[order]))
        packed = [part.tobytes() for part in np.split(unsure[order], parts[1:])] if len(unsure) else []
        named = pd.DataFrame({"bucket": bucket[order][parts].astype(np.int64), "windows": pd.Series(packed, dtype=object)})
        yield named.assign(doc=None, tag=None, low=None, high=None)[["doc", "tag", "low", "high", "bucket", "windows"]]


def repeated(windows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at an earlier place; ``order`` sorts them by fingerprints, then place."""
    new = starts(windows["print"][order], windows["lead"][order])
    first = np.empty(len(windows), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(windows)), 0))]
    return np.logical_or.reduce([windows[n] != windows[n][first] for n in ("doc", "tag", "low")])


def compare_buckets(packed: pd.DataFrame) -> pd.DataFrame:
    """The repeated windows of one bucket."""
    windows = np.frombuffer(b"".join(packed["windows"]), PLACE)
    later = windows[repeated(windows, np.lexsort([windows[n] for n in ("low", "tag", "doc", "lead", "print")]))]
    return pd.DataFrame({n: later[n] for n in ("doc", "tag", "low")}).assign(high=later["low"])


def cut_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is left of each text, and the removed spans."""
    for frame in few(frames):
        kept, removed, size = [], [], []
        for text, runs in zip(frame["text"], frame["runs"], strict=True):
            raw, at, out, spans = (text or "").encode(), 0, [], []
            for low, high in sorted((r["low"], r["high"] + LENGTH) for r in (runs if runs is not None else ())):
                if spans and low <= spans[-1]["end"]:
                    spans[-1]["end"] = max(high, spans[-1]["end"])
                else:
                    spans.append({"start": low, "end": high})
            for span in spans:
                out.append(raw[at : span["start"]])
                at = span["end"]
            kept.append(b"".join([*out, raw[at:]]))
            removed.append(spans)
            size.append(len(raw))
        yield pd.DataFrame({"doc_id": frame["doc"], "n_bytes": size, "removed": removed, "kept": kept})


def remove_repeats(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of bytes, end exclusive) and ``kept`` (bytes) of each document.

    ``texts`` has ``doc_id`` and ``text``.  "Earlier" means a smaller ``doc_id`` or, in one document, an earlier
    start; different texts under one ``doc_id`` rank by a hash of the text, and exact repetitions of a row are one
    document.  Null texts count as empty; rows without a ``doc_id`` and other columns are left out.
    """
    spark = texts.sparkSession
    ship_package(spark)
    folder = work_folder(spark, "repeats")
    tag = F.pmod(F.xxhash64("text"), F.lit(2**31 - 1)).cast("int")
    docs = texts.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), tag.alias("tag"), "text")

    order = ["lead", "whole", "doc", "tag", "low"]
    runs = docs.mapInPandas(all_runs, RUN).repartitionByRange(*order).sortWithinPartitions(*order)
    runs.mapInPandas(compare_runs, "lead long, doc long, tag int, low int, high int, open boolean").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")

    open_runs = runs.where("open").groupBy("doc", "tag").agg(F.collect_set(F.struct("lead", "low", "high")).alias("runs"))
    parts = docs.join(open_runs, ["doc", "tag"])
    parts = parts.mapInPandas(run_bytes, "lead long, doc long, tag int, low int, bytes binary")
    order = ["lead", "doc", "tag", "low"]
    buckets = 1 + runs.where("open").count() * LENGTH // WINDOWS_PER_BUCKET
    parts.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        lambda frames: compare_windows(frames, buckets), "doc long, tag int, low int, high int, bucket long, windows binary"
    ).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    late = windows.where("bucket is not null").select("bucket", "windows").groupBy("bucket")
    late = late.applyInPandas(compare_buckets, "doc long, tag int, low int, high int")

    columns = ["doc", "tag", "low", "high"]
    again = runs.where("not open").select(columns).union(windows.where("bucket is null").select(columns)).union(late)
    spans = again.groupBy("doc", "tag").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    return docs.join(spans, ["doc", "tag"], "left").mapInPandas(
        cut_out, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )
