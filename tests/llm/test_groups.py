"""Operators that compare rows with each other, against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import time
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from enrichgate.llm import decontaminate, near_duplicates, repeats, revisits, shards, topk
from enrichgate.llm.words import WORD, WordHashes, shingles


def test_top_inner_products(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 20))
    vectors[40:80] = vectors[40]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (500, None), (501, [float("nan")] * 20), (502, [1e300] * 20)]
    table = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = sorted(map(tuple, topk.top_inner_products(table.where("id % 50 = 0"), table).collect()))
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 300, 50):
        order = sorted((-int(whole[q] @ whole[c]), c) for c in range(300) if c != q)[:5]
        want += [(q, rank, c, -s) for rank, (s, c) in enumerate(order, 1)]
    assert got == want
    assert topk.top_inner_products(table.limit(0), table.limit(0)).count() == 0
    assert topk.top_inner_products(table.where("id = 0"), table.where("id < 3")).count() == 2


def test_top_inner_products_of_large_vectors(spark):
    """Components from tiny to the largest of single precision; sums may cancel out or pass 64 bits."""
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(120, 6)) * 10.0 ** draw.integers(-2, 14, size=(120, 1))
    vectors[50] = [1e17, -1e17, 0, 0, 0, 3]
    vectors[51:54] = [[1e17, 1e17, 0, 0, 0, 2], [3e38, 0, 0, 0, 0, 1], [0, 0, -3e38, 1, 0, 0]]
    whole = [[math.floor(Fraction(x) * 256) for x in v] for v in vectors.tolist()]
    want = []
    for q in range(0, 120, 10):
        scores = {c: sum(a * b for a, b in zip(whole[q], whole[c], strict=True)) for c in range(120) if c != q}
        fitting = {c: min(max(s, -(2**63)), 2**63 - 1) for c, s in scores.items()}
        want += [(q, rank, c, fitting[c]) for rank, c in enumerate(sorted(fitting, key=lambda c: (-fitting[c], c))[:5], 1)]
    rows = [(k, v) for k, v in enumerate(vectors.tolist())]
    table = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, topk.top_inner_products(table.where("id % 10 = 0"), table).collect())) == want
    a, b = np.array(whole[50:54], dtype=float), np.array(whole, dtype=float)
    exact = [[min(max(sum(int(x) * int(y) for x, y in zip(u, v, strict=True)), -(2**63)), 2**63 - 1) for v in b] for u in a]
    assert topk.exact_products(a, b).tolist() == exact


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)  # so that groups are cut into blocks
    draw = random.Random(4)
    texts: list[str | None] = []
    for _ in range(12):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.choice([3, 60, 200]))]
        for _ in range(draw.randint(1, 25)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = f"v{draw.randint(0, 9)}"
            texts.append(" ".join(copy))
    texts += ["", None, "!!", "one", "One.", "one"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(0, texts[0], 1), (None, "one", 1)], "doc_id long, text string, node int")
    words = WordHashes()
    sets = [set(shingles(words.of(WORD.findall((t or "").lower())), 5).tolist()) for t in texts]
    near = [{b for b in range(len(texts)) if a != b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])} for a in range(len(texts))]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[a], *(label[b] for b in near[a])]) for a in range(len(texts))]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(got) == len(texts)
    assert {k: r.class_id for k, r in got.items()} == dict(enumerate(label))
    apart = {k for k in got if texts[k] != texts[0]}  # document 0 stands twice in the table
    assert all(got[k].n_links == len(near[k]) for k in apart if 0 not in near[k])
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def kept_bytes(rows: list[tuple[int, str | None]]) -> dict[int, bytes]:
    seen: dict[bytes, bool] = {}
    out = {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if seen.setdefault(raw[i : i + 100], False):
                gone[i : i + 100] = b"\1" * 100
            seen[raw[i : i + 100]] = True
        out[doc] = bytes(x for x, g in zip(raw, gone, strict=True) if not g)
    return out


def test_repeats(spark):
    draw = random.Random(8)
    base = ["".join(draw.choices("abcdefgh é\n", k=draw.randint(100, 400))) for _ in range(8)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "a" * 700), (3, "The " * 90), (4, "x" * 99), (5, "x" * 99)]
    for k in range(6, 160):
        parts = [draw.choice(base)[draw.randint(0, 60) :] if draw.random() < 0.5 else "".join(draw.choices("xyz ", k=30)) for _ in range(draw.randint(0, 5))]
        rows.append((k, "".join(parts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    want = kept_bytes(rows)
    for size in ("10000", "60"):  # small frames leave more undecided at their borders
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == want
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_windows_need_both_fingerprints_to_be_equal():
    rows = [(5, 1, 10, 0, 0), (5, 1, 11, 0, 0), (5, 2, 12, 0, 0), (5, 2, 13, 0, 7), (6, 2, 14, 0, 0)]
    packed = pd.DataFrame({"windows": [np.array(part, repeats.PLACE).tobytes() for part in (rows[:3], rows[3:])]})
    assert repeats.compare_buckets(packed)["doc"].tolist() == [11, 13]


def test_repeated_rows_keep_their_text(spark):
    text = "".join(random.Random(9).choices("abcdef ", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, len(r.kept)) for r in repeats.remove_repeats(docs).collect()) == [(1, 300), (1, 300), (2, 0)]


def test_shards(spark):
    sent = shards.communication_matrix([5, 0, 17, 9], 4, 1)
    assert sent.sum(axis=1).tolist() == [5, 0, 17, 9] and sorted(sent.sum(axis=0).tolist()) == [7, 8, 8, 8]
    rows = spark.createDataFrame([(k % 50, None, 3) for k in range(101)], "doc_id long, text string, shard int").repartition(7)
    got = shards.shuffle_into_shards(rows, 8).toPandas()
    assert sorted(got["doc_id"]) == sorted(k % 50 for k in range(101))
    sizes = got.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert shards.shuffle_into_shards(rows.limit(0), 8).count() == 0


def test_a_place_says_nothing_about_shards_of_the_next_partition(spark):
    rows = spark.range(16_000, numPartitions=4).withColumn("part", F.spark_partition_id())
    got = shards.shuffle_into_shards(rows, 8).toPandas().sort_values("id")
    got["eighth"] = got["slot"] * 8 // 2000
    part = [got[got["part"] == k] for k in range(4)]
    for a, b in zip(part, part[1:], strict=False):
        same = (a["eighth"].to_numpy() == b["shard"].to_numpy()).mean()
        assert abs(same - 1 / 8) < 0.03


def test_hypergeometric_draws_follow_their_law_at_every_size():
    draw, n = np.random.default_rng(4), 20_000
    for good, bad, taken in ((3, 4, 5), (20, 80, 30), (2 * 10**8, 98 * 10**8, 1), (10**11, 9 * 10**11, 10**6), (5, 0, 3), (7, 2, 9)):
        got = np.array([shards.hypergeometric(draw, good, bad, taken) for _ in range(n if taken < 100 else 2000)])
        share, total = good / (good + bad), good + bad
        variance = taken * share * (1 - share) * (total - taken) / (total - 1)
        assert got.min() >= max(0, taken - bad) and got.max() <= min(good, taken)
        assert abs(got.mean() - taken * share) <= 5 * (variance / len(got)) ** 0.5
        assert abs(got.var() - variance) <= 0.2 * variance


def test_leaked_questions(spark):
    question = "If Alice buys 12 apples at 3.50 dollars each and Bob eats 2 of them, how much money did Alice spend on the apples in total?"
    other = question.replace("Bob", "Dave").replace("12", "1,700").replace("3.50 dollars", "4 euros")
    texts = {
        1: f"Before. {question} After.", 2: question.upper(), 3: other.replace("Alice", "Carol"),
        4: other.replace("did Alice", "did Erin"),  # one name became two
        5: "@ # % " * 20, 6: None, 7: "", 8: "too short to tell",
    }
    docs = spark.createDataFrame([*texts.items(), (None, question)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, question), (1, question), (2, "too short to tell"), (3, None)], "item_id long, text string")
    got = {r.doc_id: r.n_changed for r in decontaminate.leaked_questions(docs, asked).collect()}
    assert set(got) == {1, 2, 3} and got[1] == 0 and got[3] == 6
    assert decontaminate.leaked_questions(docs.limit(0), asked).count() == 0
    assert decontaminate.leaked_questions(docs, asked.limit(0)).count() == 0


def test_questions_with_longer_names_and_tables_of_numbers(spark):
    question = "A train leaves Chicago at 9 and reaches New York 14 hours later, so how fast does it go if Chicago is 790 miles away?"
    moved = question.replace("Chicago", "Los Angeles").replace("New York", "Boston")
    table = " ".join(map(str, range(100_000)))
    docs = spark.createDataFrame([(1, moved), (2, moved.replace("if Los Angeles", "if San Diego")), (3, table), (4, f"{table} {question}")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, question), (2, "Add up 5 3 8 1 9 2 7 7 4 6 0 8 3 5 and tell what you get in all")], "item_id long, text string")
    began = time.monotonic()
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaked_questions(docs, asked).collect()} == {(1, 1), (4, 1)}
    assert time.monotonic() - began < 30


def test_leaks_against_brute_force(spark):
    """Questions hidden in other words with some words changed, against a comparison at every shift."""
    draw = random.Random(9)
    words = ["red", "fox", "sees", "seven", "old", "boats", "near", "town", "Ann", "Bob", "3", "12", "miles"]
    asked = [draw.choices(words, k=16) for _ in range(12)]
    texts = []
    for k in range(60):
        own = list(asked[k % 12])
        for _ in range(draw.randint(0, 3)):
            own[draw.randrange(16)] = draw.choice(words)
        texts.append(draw.choices(words[:8], k=draw.randint(0, 9)) + own + draw.choices(words[:8], k=5))

    def longest(text: list[str], question: list[str]) -> int:
        best = 0
        for shift in range(-16, len(text)):
            n = 0
            for k, word in enumerate(question):
                n = n + 1 if 0 <= k + shift < len(text) and text[k + shift].lower() == word.lower() else 0
                best = max(best, n)
        return best

    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(k, " ".join(q)) for k, q in enumerate(asked)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.leaked_questions(docs, items).collect()}
    verbatim = {(d, q) for d, t in enumerate(texts) for q, w in enumerate(asked) if longest(t, w) >= 12}
    assert len(verbatim) > 10 and verbatim <= set(got)
    assert all(got[pair].n_changed > 0 for pair in set(got) - verbatim)


def test_revisits(spark):
    full, again = {"ETag": '"a"', "X": "1", "Date": "d0"}, {"etag": 'W/"a"', "x": "2", "date": "d1", "DATE": "d2"}
    rows = [
        (1, "http://A.example:80/p?b=2&a=1#top", "2026-01-01 00:00:00", 200, full),
        (2, "http://a.example/p?a=1&b=2", "2026-01-01 00:00:00", 304, again),
        (3, "http://a.example/p?a=1&b=2", "2026-02-01 10:00:00", 304, again),
        (4, "http://a.example/p?a=1&b=2", "2026-03-01 00:00:00", 304, {"etag": '"b"'}),
        (5, "http://a.example/p?a=1&b=2", "2025-12-31 00:00:00", 304, again),
        (6, "http://a.example/p?a=1&b=2", "2026-03-02 00:00:00", 304, None),
        (7, None, "2026-03-02 00:00:00", 304, again),
        (8, "http://a.example/p", None, None, None),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at string, status int, headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(captures.selectExpr("*", "1 as kind").withColumn("captured_at", captures["captured_at"].cast("timestamp"))).collect()}
    assert {k: (r.outcome, r.content_id) for k, r in got.items()} == {
        1: ("full", 1), 2: ("resolved", 1), 3: ("resolved", 1), 4: ("changed", None), 5: ("unknown", None),
        6: ("unknown", None), 7: ("other", None), 8: ("other", None),
    }
    assert got[3].headers == {"etag": 'W/"a"', "x": "1", "date": "d1"}
