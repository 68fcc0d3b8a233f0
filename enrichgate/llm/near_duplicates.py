"""Near-duplicate join: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with one set of shingles form a class, of which one text takes part.  MinHash bands propose pairs.  Their
MinHash values are compared a few at a time; a pair goes as soon as the posterior probability that it reaches the
threshold is negligible.  The rest is verified on the full sets.  Groups are reported as links of each text and as
components, never as lists of pairs, and large groups are cut into blocks that meet each other in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichgate.llm.frames import few
from enrichgate.llm.words import WORD, WordHashes, mix, shingles
from enrichgate.operators.graph import components_of_edges
from enrichgate.session import ship_package, work_folder

SHINGLE = 5
SIMILAR = (4, 5)  # 0.8, as a fraction, so that the comparison is exact
BANDS, ROWS = 28, 4  # a pair at 0.8 shares no band once in three million
STEP = 16  # MinHash values compared before each look at the posterior
NEGLIGIBLE = 1e-6
BLOCK = 512  # members of a group that one block of it holds, on average


def signature(values: np.ndarray) -> np.ndarray:
    """MinHash values of a set of 64-bit hashes under fixed multiplicative hash functions."""
    k = np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)
    factor, least = mix(k) | np.uint64(1), None
    for at in range(0, len(values), 1 << 15):
        lowest = (factor[:, None] * values[None, at : at + (1 << 15)]).min(axis=1)
        least = lowest if least is None else np.minimum(least, lowest)
    return (mix(least) >> np.uint64(32)).astype("<u4")


def needed_matches() -> list[int]:
    """The fewest equal values after each step that leave the threshold a chance, from a uniform prior.

    After m of n equal values the similarity follows Beta(m + 1, n - m + 1); it exceeds s as often as a binomial
    variable of n + 1 trials with chance s is at most m.
    """
    s, least = SIMILAR[0] / SIMILAR[1], []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        tail, m = 0.0, -1
        while tail < NEGLIGIBLE:
            m += 1
            tail += comb(n + 1, m) * s**m * (1 - s) ** (n + 1 - m)
        least.append(m)
    return least


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames of whole groups with the group number of each row, from frames sorted by ``keys``."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if not len(frame):
            continue
        change = (frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(axis=1)
        group = np.concatenate([[0], np.cumsum(change)])
        cut = int(np.searchsorted(group, group[-1]))
        if cut:
            yield frame.iloc[:cut], group[:cut]
        rest = frame.iloc[cut:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest, np.zeros(len(rest), np.int64)


def describe(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``set_hash`` (128 bits, null without words) and ``signature`` of each text."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for frame in few(frames):
            sets = [shingles(words.of(WORD.findall((t or "").lower())), SHINGLE) for t in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "text_hash": frame["text_hash"],
                "set_hash": [f"{mix(s).sum():016x}{np.bitwise_xor.reduce(s * s):016x}" if len(s) else None for s in sets],
                "signature": [signature(s).tobytes() if len(s) else None for s in sets],
            })

    rows = texts.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInPandas(run, "doc_id long, text_hash long, set_hash string, signature binary")


def blocks_of_buckets(classes: DataFrame) -> DataFrame:
    """Every class in each block pair of each bucket (equal band of the signature) that it shares with others."""
    size = 4 * ROWS
    band = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.struct(k.alias("band"), F.xxhash64(k, F.substring("signature", k * size + 1, F.lit(size))).alias("bucket")),
    )
    rows = classes.select("node", F.inline(band))
    crowded = rows.groupBy("bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    members = rows.join(crowded, "bucket").withColumn("blocks", blocks).withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = members.withColumn("other", other)
    return met.select("band", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node")


KEYS = ["bucket", "low", "high"]


def likely_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Members with the partners that survive the incremental comparison; a pair counts in its first common band."""
    need = needed_matches()
    for frame, group in whole_groups(frames, KEYS):
        values = np.frombuffer(b"".join(frame["signature"]), "<u4").reshape(-1, BANDS * ROWS)
        own, band, node = (frame[c].to_numpy() for c in ("own", "band", "node"))
        across = (frame["low"] != frame["high"]).to_numpy()
        firsts, seconds = [], []
        for apart in range(1, len(frame)):
            a = np.flatnonzero(group[apart:] == group[:-apart])
            if not len(a):
                break
            b = a + apart
            keep = ~across[a] | (own[a] != own[b])
            a, b = a[keep], b[keep]
            equal = np.zeros(len(a), np.int64)
            for step, least in enumerate(need):
                part = slice(step * STEP, (step + 1) * STEP)
                equal += (values[a, part] == values[b, part]).sum(axis=1)
                keep = equal >= least
                a, b, equal = a[keep], b[keep], equal[keep]
            shared = (values[a] == values[b]).reshape(-1, BANDS, ROWS).all(axis=2)
            keep = shared.argmax(axis=1) == band[a]
            firsts.append(a[keep])
            seconds.append(b[keep])
        a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (firsts, seconds))
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        members = np.union1d(a, b)
        cuts = np.searchsorted(a, members), np.searchsorted(a, members, "right")
        partners = pd.Series([node[b[i:j]] for i, j in zip(*cuts, strict=True)], frame.index[members], dtype=object)
        yield frame.iloc[members][[*KEYS, "node"]].assign(partners=partners)


def verified_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each member's number of linked texts, and one edge to the least member it is connected with in its block."""
    words = WordHashes()
    for frame, group in whole_groups(frames, KEYS):
        for _, rows in frame.groupby(group):
            rows = rows.drop_duplicates("node")  # a repeated row of the table comes with its text each time
            sets = {n: shingles(words.of(WORD.findall((t or "").lower())), SHINGLE) for n, t in zip(rows["node"], rows["text"], strict=True)}
            copies = dict(zip(rows["node"], rows["copies"], strict=True))
            links, root = dict.fromkeys(sets, 0), {n: n for n in sets}

            def top(n: int, root: dict[int, int] = root) -> int:
                while root[n] != n:
                    root[n] = n = root[root[n]]
                return n

            for a, partners in zip(rows["node"], rows["partners"], strict=True):
                for b in partners:
                    small, large = sorted((sets[a], sets[b]), key=len)
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    both = int((large[at] == small).sum())
                    if both * SIMILAR[1] >= SIMILAR[0] * (len(small) + len(large) - both):
                        links[a] += copies[b]
                        links[b] += copies[a]
                        low, high = sorted((top(a), top(b)))
                        root[high] = low
            found = [n for n in sets if links[n]]
            yield pd.DataFrame({"node": found, "links": [links[n] for n in found], "least": [top(n) for n in found]})


def near_duplicates(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every document of ``texts`` (``doc_id``, ``text``).

    Documents connected by links share a class, named by its least ``doc_id``; ``n_links`` counts the other
    documents that are similar enough to the document itself, exact copies included.  Texts of fewer than five
    words are one shingle; null texts and texts without words are alone.  Rows that repeat a ``doc_id`` are one
    document, which has the links of all its texts; rows without one are left out, and so are other columns.
    """
    spark = texts.sparkSession
    ship_package(spark)
    folder = work_folder(spark, "near-duplicates")
    describe(texts).write.parquet(f"{folder}/texts")
    described = spark.read.parquet(f"{folder}/texts")

    worded = described.where("set_hash is not null")
    groups = worded.groupBy("set_hash").agg(
        F.min(F.struct("doc_id", "text_hash", "signature")).alias("first"), F.count("*").alias("copies")
    )
    groups.select("set_hash", F.col("first.doc_id").alias("node"), "first.text_hash", "first.signature", "copies").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    met = blocks_of_buckets(classes).join(classes.select("node", "signature"), "node")
    likely = met.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInPandas(
        likely_pairs, "bucket long, low int, high int, node long, partners array<long>"
    )
    whole = texts.select(F.col("doc_id").cast("long").alias("node"), "text", F.xxhash64("text").alias("text_hash"))
    named = likely.join(classes.select("node", "text_hash", "copies"), "node")
    checked = named.join(whole, ["node", "text_hash"]).repartition(*KEYS).sortWithinPartitions(*KEYS)
    checked.select(*KEYS, "node", "partners", "text", "copies").mapInPandas(
        verified_links, "node long, links long, least long"
    ).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    component = components_of_edges(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    by_class = links.groupBy("node").agg(F.sum("links").alias("links")).join(component, "node", "left")
    known = classes.select("set_hash", "node", "copies").join(by_class, "node", "left")
    # Only classes of several documents or with links are looked up; all other documents are alone.
    known = known.where("copies > 1 or links > 0")
    joined = described.select("doc_id", "set_hash").join(known, "set_hash", "left")
    return joined.groupBy("doc_id").agg(
        F.min(F.coalesce("component", "node", "doc_id")).alias("class_id"),
        F.sum(F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
    )
