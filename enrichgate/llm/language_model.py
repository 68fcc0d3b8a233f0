"""Cross-entropy difference: how much more likely a text is under a target corpus than under a background.

Both sides are models of words and word pairs, counted over every text, so the models grow with the corpus.  Texts
are dealt into batches.  A batch sends its distinct words and pairs, packed, to buckets that add up the counts of all
batches and send the sums back; no task and no driver ever holds a whole model.  A text is scored by the counts of all
other texts: its own are taken off, or a target text would be recognised by its own rare pairs.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichgate.llm.words import WordHashes, mix
from enrichgate.session import ship_package

# Scripts without blanks between words (Thai, Lao, Burmese, Khmer, kana, ideographs) count letter by letter, as marks do.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
TOKEN = re.compile(rf"[^\W{UNSPACED}]+|\S")
EDGE = np.array([0x9E3779B97F4A7C15], np.uint64)  # stands between texts
BATCH_BYTES = 4 << 20
BUCKET_BYTES = 5 << 20  # of text whose words and pairs one bucket adds up
PRIOR = 50.0  # occurrences that the shorter context weighs in the background
NEW_WORD = 2.0**-32


def pack(values: np.ndarray) -> bytes:
    """64-bit values with all first bytes first, then all second ones: small values compress to little."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def words_and_pairs(texts: pd.Series, memo: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, an edge after each text, and of each with the one before; and the number of words by text."""
    hashed = [memo.of(TOKEN.findall((t or "").lower())) for t in texts]
    words = np.concatenate([EDGE, *(part for h in hashed if len(h) for part in (h, EDGE))])
    pairs = mix(words[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[1:])
    return np.maximum(words[1:], 1), np.maximum(pairs, 1), np.array([len(h) for h in hashed], np.int64)


def split(frame: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """The texts of a batch, in any order, and whether each belongs to the target."""
    texts = frame[~frame["is_target"]]
    return texts, texts["id"].isin(frame.loc[frame["is_target"], "id"].dropna()).to_numpy()


def model_loss(pair, before, word, total, prior: float) -> np.ndarray:
    """Loss in nats of a word after another, from the counts of the pair, of the first and second word and of all words."""
    alone = (word + prior * NEW_WORD) / (total + prior)
    return -np.log((pair + prior * alone) / (before + prior))


def score(texts: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_symbols`` (words and marks) and ``score`` for every row; below 0 the text is closer to the target.

    ``target`` has the ids of the texts that make up the target; all texts are the background.  Null and empty texts
    score 0, and so does every text if no other one is in the target; repeated rows stay repeated; other columns are left out.
    """
    spark = texts.sparkSession
    ship_package(spark)
    kind = texts.schema[id_column].dataType
    size = texts.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))  # small tables use the whole cluster, too
    n_batches, n_buckets = max(least, size // BATCH_BYTES), max(least, size // BUCKET_BYTES)

    named = texts.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"), F.lit(False).alias("is_target"))
    wanted = target.select(F.col(id_column).cast("string").alias("id"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_target"))
    rows = named.union(wanted).withColumn("batch", F.pmod(F.xxhash64(F.coalesce("id", "text")), F.lit(n_batches)))

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        rows, flags = split(frame)
        words, pairs, n = words_and_pairs(rows["text"], WordHashes())
        chosen = np.repeat(flags[n > 0], n[n > 0] + 1)
        # The number 0 stands for any word, so its sums are the sizes of the corpora.
        every, ours = np.zeros(len(words), np.uint64), np.zeros(chosen.sum(), np.uint64)
        grams, background = np.unique(np.concatenate([every, words, pairs]), return_counts=True)
        some, times = np.unique(np.concatenate([ours, words[chosen], pairs[chosen]]), return_counts=True)
        wanted = np.zeros(len(grams), np.int64)
        wanted[np.searchsorted(grams, some)] = times
        bucket = ((grams >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
        keys, starts = np.unique(bucket, return_index=True)
        parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(grams)][: len(keys)], strict=True)]
        return pd.DataFrame({
            "bucket": keys, "batch": frame["batch"].iloc[0],
            "grams": [pack(np.diff(grams[p], prepend=np.uint64(0))) for p in parts],
            "target": [pack(wanted[p]) for p in parts], "background": [pack(background[p]) for p in parts],
        })

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        grams = [np.cumsum(unpack(g), dtype=np.uint64) for g in frame["grams"]]
        every = np.unique(np.concatenate(grams))
        out = {"batch": frame["batch"], "bucket": frame["bucket"]}
        for column in ("target", "background"):
            sums = np.zeros(len(every), np.int64)
            for own, counts in zip(grams, frame[column], strict=True):  # one batch at a time; its grams are distinct
                sums[np.searchsorted(every, own)] += unpack(counts).astype(np.int64)
            out[column] = [pack(sums[np.searchsorted(every, own)]) for own in grams]
        return pd.DataFrame(out)

    def judge(frame: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        rows, flags = split(frame)
        words, pairs, n = words_and_pairs(rows["text"], WordHashes())
        result = np.zeros(len(rows))
        if len(words):
            grams, at = np.unique(np.concatenate([words, pairs]), return_inverse=True)
            text = np.repeat(np.arange(len(n)), np.where(n > 0, n + 1, 0))
            _, where, times = np.unique(np.tile(text, 2) * len(grams) + at, return_inverse=True, return_counts=True)
            last = np.cumsum(n[n > 0] + 1) - 1
            first = np.concatenate([[0], last[:-1] + 1])
            sums, losses, sizes = sums.sort_values("bucket"), [], []
            for side, own in (("background", np.ones(len(n), np.int64)), ("target", flags.astype(np.int64))):
                count = np.concatenate([unpack(x) for x in sums[side]]).astype(np.int64)
                total = (count[0] - own * (n + 1))[text]
                word, pair = np.split(count[1:][at] - times[where] * np.tile(own[text], 2), 2)
                before = np.concatenate([word[:1], word[:-1]])
                before[first] = word[last]  # the edge before a text is as frequent as the one after it
                sizes.append(total)
                # A smaller corpus has a smaller prior, so that what neither side has seen counts for neither.
                with np.errstate(divide="ignore", invalid="ignore"):
                    losses.append(model_loss(pair, before, word, total, PRIOR * total / sizes[0]))
            difference = np.where(np.minimum(*sizes) > 0, losses[1] - losses[0], 0)
            result = np.bincount(text, difference, len(n)) / (n + 1)
        return pd.DataFrame({"id": rows["id"], "n_symbols": n, "score": result})

    counted = rows.groupBy("batch").applyInPandas(count, "bucket long, batch long, grams binary, target binary, background binary")
    summed = counted.groupBy("bucket").applyInPandas(add, "batch long, bucket long, target binary, background binary")
    judged = rows.groupBy("batch").cogroup(summed.groupBy("batch")).applyInPandas(judge, "id string, n_symbols long, score double")
    return judged.select(F.col("id").cast(kind).alias(id_column), "n_symbols", "score")
