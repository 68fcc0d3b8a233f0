"""Phrases whose words occur together far more often than apart, with exact counts over all texts.

Texts are dealt into a few shards.  A phrase that occurs ``least`` times in all occurs at least ``least / SHARDS``
times in some shard, so each shard is mined for every phrase with that many occurrences, and only those phrases of all
shards together are counted exactly.  Shards outgrow any task, so they are mined in slices: batches of text list the
hashes of their phrases, and a slice adds up one range of hashes for every shard.  Hashes only choose what to count; the
counting itself compares words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichgate.llm.words import mix
from enrichgate.session import ship_package, work_folder

LONGEST = 4
SHARDS = 6
BATCH_BYTES = 5 << 20
SLICE_BYTES = 6 << 20  # of text whose phrases one slice adds up
STOPS = b".,;:!?\n\x0b\x0c\r"  # no phrase crosses one
STOP = b"\xff"  # stands for them all; UTF-8 has no such byte
STOP_AT = re.compile(b"[" + re.escape(STOPS) + b"]")
TO_STOP = bytes.maketrans(STOPS, STOP * len(STOPS))

BATCH = pa.schema({"batch": pa.int64(), "shard": pa.int32(), "lang": pa.string(), "size": pa.int64(), "text": pa.binary()})

# The same result in SQL, for tables that one machine can hold.
PHRASES_SQL = """
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\\x0A-\\x0D]')) AS piece
  FROM documents
), cut AS (
  SELECT lang, row_number() OVER () AS piece, list_filter(regexp_split_to_array(piece, '[\\x20\\x09]+'), lambda w: w <> '') AS words FROM pieces
), sizes AS (
  SELECT lang, sum(len(words))::BIGINT AS n FROM cut GROUP BY lang
), placed AS (
  SELECT lang, piece, unnest(words) AS w, generate_subscripts(words, 1) AS place FROM cut
), followed AS (
  SELECT lang, w, lead(w, 1) OVER p AS w2, lead(w, 2) OVER p AS w3, lead(w, 3) OVER p AS w4
  FROM placed WINDOW p AS (PARTITION BY piece ORDER BY place)
), counts AS (
  SELECT lang, size, phrase, count(*) AS f FROM (
    SELECT lang, unnest([1, 2, 3, 4]) AS size, unnest([w, w || ' ' || w2, w || ' ' || w2 || ' ' || w3, w || ' ' || w2 || ' ' || w3 || ' ' || w4]) AS phrase
    FROM followed
  ) WHERE phrase IS NOT NULL GROUP BY ALL HAVING count(*) >= 30
), candidates AS (
  SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1
), cuts AS (
  SELECT lang, phrase, f, k, array_to_string(words[: k], ' ') AS first, array_to_string(words[k + 1 :], ' ') AS rest
  FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates)
), scored AS (
  SELECT c.lang, c.phrase, c.f AS a, l.f AS l, r.f AS r, (2000000::HUGEINT * c.f // (l.f + r.f))::BIGINT AS score
  FROM cuts c JOIN counts l ON l.lang = c.lang AND l.phrase = c.first JOIN counts r ON r.lang = c.lang AND r.phrase = c.rest
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), inside AS (
  SELECT lang, array_to_string(words[i : i + k - 1], ' ') AS phrase, max(f) AS f
  FROM candidates, range(2, 4) AS sizes(k), range(1, 4) AS starts(i) WHERE k < size AND i + k - 1 <= size GROUP BY ALL
)
SELECT s.lang, row_number() OVER best AS rank, s.phrase, s.a, s.l, s.r, n, s.score
FROM scored s JOIN sizes USING (lang) LEFT JOIN inside i ON i.lang = s.lang AND i.phrase = s.phrase
WHERE i.f IS NULL OR 100 * i.f < 80 * s.a
WINDOW best AS (PARTITION BY s.lang ORDER BY s.score DESC, s.a DESC, s.phrase)
QUALIFY rank <= 2000
"""


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers, compressed in as few bytes each as the largest takes, all first bytes first."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), 1)


def spread(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view("<u8").ravel()


class Words:
    """The words of a batch of one language: numbers in order of the text, 0 for a stop."""

    def __init__(self, batch: dict):
        text, lang = zstandard.decompress(batch["text"]), batch["lang"]
        words = text.lower().translate(TO_STOP).replace(STOP, b" " + STOP + b" ").split()
        self.known = [STOP, *(set(words) - {STOP})]
        number = {w: k for k, w in enumerate(self.known)}
        self.ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        self.salt = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))

    def grams(self, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1, 2, ... words: where they start, and their hashes of so many bits."""
        word = mix(np.fromiter(map(xxhash.xxh3_64_intdigest, self.known), np.uint64, len(self.known)) ^ self.salt)[self.ids]
        inside, gram, free = self.ids > 0, word, self.ids > 0
        for size in range(1, LONGEST + 1):
            if size > 1:
                gram = mix(gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[size - 1 :])
                free = free[:-1] & inside[size - 1 :]
            starts = np.flatnonzero(free)
            yield starts, gram[starts] >> np.uint64(64 - bits)

    def counted(self, starts: np.ndarray, size: int) -> tuple[list[bytes], np.ndarray]:
        """The distinct phrases of ``size`` words among those that start there, and how often each does."""
        key = self.ids[starts]
        for k in range(1, size):
            if k > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(self.known) + self.ids[starts + k]
        _, first, times = np.unique(key, return_index=True, return_counts=True)
        rows = self.ids[starts[first][:, None] + np.arange(size)].tolist()
        return [b" ".join([self.known[w] for w in row]) for row in rows], times


def parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about a batch, cut at stops."""
    at = 0
    while len(text) - at > BATCH_BYTES and (stop := STOP_AT.search(text, at + BATCH_BYTES)):
        yield text[at : stop.start()]
        at = stop.end()
    yield text[at:] if at else text


def gather(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each language joined by stops into batches."""
    open_texts: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    task, made = TaskContext.get().partitionId(), 0

    def batch(lang: str) -> pa.RecordBatch:
        nonlocal made
        text = b"\n".join(open_texts.pop(lang))
        made += 1
        packed = zstandard.compress(text, 1)  # Spark holds, writes and shuffles the batch as it is
        row = {"batch": (task << 33) + made, "shard": (task + made) % SHARDS, "lang": lang, "size": len(text), "text": packed}
        del sizes[lang]
        return pa.RecordBatch.from_pylist([row], BATCH)

    for frame in rows:
        for lang, text in zip(frame["lang"].to_pylist(), frame["text"].to_pylist(), strict=True):
            for part in parts(text):
                open_texts.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + len(part)
                if sizes[lang] >= BATCH_BYTES:
                    yield batch(lang)
    for lang in list(open_texts):
        yield batch(lang)


def phrase_counts(texts: DataFrame, least: int = 30, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """``lang``, ``size`` (words), ``phrase`` and ``f``, its occurrences, of all words and phrases of up to four words
    with ``least`` occurrences in the language; the row of size 0 holds the number of all words."""
    spark = texts.sparkSession
    ship_package(spark)
    folder = work_folder(spark, "phrases")
    rows = texts.select(
        F.coalesce(texts[lang_column].cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(texts[text_column], F.lit("")).cast("binary").alias("text"),
    )
    rows.mapInArrow(gather, "batch long, shard int, lang string, size long, text binary").write.parquet(folder)
    batches = spark.read.parquet(folder)

    size = batches.agg(F.sum("size")).first()[0] or 0
    slices = max(size // SLICE_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()  # as a power of two
    bits = min(56, max(size.bit_length() + 1, slices + 8))
    support = -(-least // SHARDS)
    room = least.bit_length()

    def listed(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for row in frame.to_pylist():
                grams = np.concatenate([g for _, g in Words(row).grams(bits)])
                grams, times = np.unique(grams, return_counts=True)
                keys = (grams << np.uint64(room)) + np.minimum(times, least).astype(np.uint64)
                part = (grams >> np.uint64(bits - slices)).astype(np.int64)
                numbers, starts = np.unique(part, return_index=True)
                packed = [squeeze(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys, starts[1:])] if len(keys) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers), pa.array([row["batch"]] * len(packed), pa.int64()), pa.array([row["shard"]] * len(packed), pa.int32()), pa.array(packed, pa.binary())],
                    ["slice", "batch", "shard", "keys"],
                )

    def mine(part: pa.Table) -> pa.Table:
        shards, keys = part["shard"].to_numpy(), [np.cumsum(spread(k), dtype=np.uint64) for k in part["keys"].to_pylist()]

        def summed(keys: list[np.ndarray], enough: int) -> np.ndarray:
            every = np.sort(np.concatenate(keys))
            grams = every >> np.uint64(room)
            starts = np.flatnonzero(np.diff(grams, prepend=grams[0] + np.uint64(1)))
            return grams[starts][np.add.reduceat(every & np.uint64((1 << room) - 1), starts) >= enough]

        frequent = [summed([keys[k] for k in np.flatnonzero(shards == shard)], support) for shard in np.unique(shards)]
        # What all shards together don't have often enough needs no exact count.
        union = np.intersect1d(np.unique(np.concatenate(frequent)), summed(keys, least), assume_unique=True)
        found = [np.intersect1d(k >> np.uint64(room), union, assume_unique=True) for k in keys]
        return pa.table({"batch": part["batch"], "slice": part["slice"], "grams": pa.array([squeeze(np.diff(f, prepend=np.uint64(0))) for f in found], pa.binary())})

    def count(batch: pa.Table, wanted: pa.Table) -> pa.Table:
        grams = [np.cumsum(spread(g), dtype=np.uint64) for g in wanted.sort_by("slice")["grams"].to_pylist()]
        union = np.concatenate([*grams, np.zeros(0, np.uint64)])
        out = []
        for row in batch.to_pylist():
            words = Words(row)
            phrases, times = [b""], [np.array([(words.ids > 0).sum()])]
            for size, (starts, own) in enumerate(words.grams(bits), 1):
                at = np.minimum(np.searchsorted(union, own), max(0, len(union) - 1))
                some, often = words.counted(starts[union[at] == own] if len(union) else starts[:0], size)
                phrases += some
                times.append(often)
            part = np.fromiter(map(xxhash.xxh3_64_intdigest, phrases), np.uint64, len(phrases)) >> np.uint64(64 - slices)
            order = np.argsort(part, kind="stable")
            numbers, starts = np.unique(part[order], return_index=True)
            for number, own in zip(numbers.tolist(), np.split(order, starts[1:]), strict=True):
                text = zstandard.compress(b"\n".join([phrases[k] for k in own]), 1)
                out.append({"lang": row["lang"], "slice": number, "phrases": text, "times": squeeze(np.concatenate(times)[own])})
        return pa.Table.from_pylist(out, pa.schema({"lang": pa.string(), "slice": pa.int64(), "phrases": pa.binary(), "times": pa.binary()}))

    def add(part: pa.Table) -> pa.Table:
        total: Counter[bytes] = Counter()
        for row in part.to_pylist():
            for phrase, times in zip(zstandard.decompress(row["phrases"]).split(b"\n"), spread(row["times"]).tolist(), strict=True):
                total[phrase] += times
        kept = {p: f for p, f in total.items() if f >= least or not p}
        return pa.table(
            {"lang": [part["lang"][0].as_py()] * len(kept), "phrase": list(kept), "f": list(kept.values())},
            pa.schema({"lang": pa.string(), "phrase": pa.binary(), "f": pa.int64()}),
        )

    listing = batches.mapInArrow(listed, "slice long, batch long, shard int, keys binary")
    mined = listing.groupBy("slice").applyInArrow(mine, "batch long, slice long, grams binary")
    counted = batches.groupBy("batch").cogroup(mined.groupBy("batch")).applyInArrow(count, "lang string, slice long, phrases binary, times binary")
    summed = counted.groupBy("lang", "slice").applyInArrow(add, "lang string, phrase binary, f long")
    phrase = F.col("phrase").cast("string")
    words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    return summed.select("lang", words.alias("size"), phrase.alias("phrase"), "f")


def phrases(
    texts: DataFrame, least: int = 30, top: int = 2000, lang_column: str = "lang", text_column: str = "text"
) -> DataFrame:
    """The ``top`` strongest phrases of two to four words for each language, by ``rank``.

    ``a`` is the phrase's number of occurrences, ``l`` and ``r`` are those of its two parts where it is cut most
    weakly, ``score`` is 2,000,000 a / (l + r) rounded down, and ``n`` is the number of words in the language.
    Phrases with fewer than ``least`` occurrences don't count, nor do those that stand in one longer phrase in 80 % of
    their occurrences.  Only A to Z are lower-cased.  Equal scores rank by occurrences, then by phrase in byte order.
    Null texts are empty, a null language is ``und``, repeated rows count each time, other columns play no part, and
    an empty table gives no rows.
    """
    spark = texts.sparkSession
    folder = work_folder(spark, "phrases")
    phrase_counts(texts, least, lang_column, text_column).write.parquet(folder)
    counts = spark.read.parquet(folder)
    sizes = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    words = F.split("phrase", " ")
    candidates = counts.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"), words.alias("words"))

    def run(first: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    def part(name: str, count: str) -> DataFrame:
        return counts.where("size between 1 and 3").select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "k", run(1, F.col("k")).alias("first"), run(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    inside = candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where("around is null or 100 * around < 80 * a")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
