"""Tokens, secrets, language models and quality, against libraries, brute force and held-out rows.

All texts, names and credentials here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from enrichgate.llm import bpe, jobs, language_model, quality, secrets

ODD = ["", " ", "a", "e", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "字", "😀", "1", "'s", "'ll", "the", "ing", "_", "\x00", "aaaa", "<|endoftext|>"]


def odd_texts(n: int) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices(ODD, k=draw.randint(0, 30))) for _ in range(n)]


def test_tokens_equal_the_reference_tokenizer_and_round_trip(spark):
    from tokenizers import Tokenizer

    content = jobs.tokenizer_content()
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*odd_texts(400), "ab" * 30_000, "word " * 300_000, None]
    docs = spark.createDataFrame([(k, t, b"x") for k, t in enumerate(texts)], "doc_id long, text string, token_ids binary")
    rows = bpe.decode(bpe.encode(docs, content), content).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids
        assert row.text == text
    assert bpe.encode(docs.limit(0), content).count() == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """The fixed patterns as stated, without any short cut."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(*m.span(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return found + [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def test_secret_spans():
    draw = random.Random(6)
    parts = ["password", "Token", "api_key", "ſecret", "=", ":", " ", '"', "abc", "abcdef1", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "\n"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert {s for s in secrets.secret_spans(text) if s[2] != "named"} == set(plain_spans(text)), text


def test_literals_of_sensitive_names_count_also_through_constants():
    text = 'KEY = "q8Zr!mP3-xW7"\nclient(accessToken=KEY)\ntitle: "Hello-World-99"\ndb_pwd: "changeme-please"\n'
    assert [(text[a:b], k) for a, b, k in secrets.secret_spans(text)] == [("q8Zr!mP3-xW7", "named")]
    assert secrets.redact(text).startswith('KEY = "[secret]"\n')


@pytest.mark.parametrize("before", [
    "client_pwd: str = ", "apiKey: string = ", "apiKey:string=", "db_pwd: Optional[str] = ", "db_pwd: str | None = ",
    "let db_pwd: &'static str = ", "var dbPwd string = ", "db_pwd:       ", "db_pwd      =      ", "db_pwd =\n        ",
    "secrets:\n  db_pwd: ", "pwd:\ndb_pwd: ",
])
def test_literals_after_types_and_blanks(before):
    key = "q8Zr!mP3-xW7"  # made up for the test
    text = f'{before}"{key}"\n'
    assert (text.index(key), text.index(key) + len(key), "named") in secrets.secret_spans(text)
    assert key not in secrets.redact(text)


@pytest.mark.parametrize("text", [
    'db_pwd = f"{}"', "db_pwd = rb'{}'", 'db_pwd = """{}"""', "db_pwd: '{}'", '<add key="db_pwd" value="{}"/>', "<prop name='dbPwd' value='{}'>",
])
def test_literals_in_many_forms(text):
    key = "q8Zr!mP3-xW7"  # made up for the test
    assert [text.format(key)[a:b] for a, b, _ in secrets.secret_spans(text.format(key))] == [key]


def test_joined_strings_and_passphrases():
    """All made up for the test."""
    assert secrets.redact('db_pwd = "q8Zr!" + "mP3-xW7"\n') == 'db_pwd = "[secret]"\n'
    assert "horse" not in secrets.redact('password = "correct horse battery staple"')
    assert "horse" in secrets.redact('title = "correct horse battery staple"')


@pytest.mark.parametrize("part", ["a:b(c) ", "db_pwd='x", 'a="b ', "a:b|", "a=b(c=", 'db_pwd="q8Zr!mP3-xW7" ', "password=abcdef1 db_pwd: 'q8Zr!mP3-xW8' ", "a:(", '"""', 'x="""y '])
def test_secrets_of_one_long_line_take_seconds(part):
    began = time.process_time()
    secrets.redact(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 10


def test_bare_values_with_an_equals_sign_are_no_types():
    text = "db_pwd: q8ZrmP3xW7=kD93\n"  # made up for the test
    assert [text[a:b] for a, b, _ in secrets.secret_spans(text)] == ["q8ZrmP3xW7=kD93"]


def test_secret_columns(spark):
    docs = spark.createDataFrame([(1, "token = abcdef99", 0), (2, None, 0), (2, "", 0)], "doc_id long, text string, spans int")
    found = secrets.find_secrets(docs).collect()
    assert sorted((r.doc_id, len(r.spans)) for r in found) == [(1, 1), (2, 0), (2, 0)]
    assert [r.text for r in secrets.redact_secrets(docs).orderBy("doc_id", "text").collect()] == ["[secret]", None, ""]


def test_word_models_are_distributions():
    word, pair = np.array([5, 3, 2, 0]), np.array([2, 1, 0, 0])  # the last stands for every word never seen
    for prior in (50.0, 0.5):
        chance = np.exp(-language_model.model_loss(pair, 3, word, 10, prior))
        assert np.isclose(chance @ [1, 1, 1, 2**32 - 3], 1)


def test_word_models_prefer_their_own_texts(spark):
    rows = [(k, "the cat sat on the mat " * 5) for k in range(20)] + [(k, "zxq vwk jjq xzv " * 5) for k in range(20, 60)]
    rows += [(60, None), (61, ""), (None, "the cat sat on the mat"), (0, "zxq vwk")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = docs.where("doc_id < 20 or doc_id = 61").select("doc_id")
    got = language_model.score(docs, target).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(k) for k, _ in rows)
    score = {r.doc_id: r.score for r in got}
    assert score[1] < 0 < score[30] and score[None] < 0
    assert score[60] == score[61] == 0
    assert {r.score for r in language_model.score(docs, target.limit(0)).collect()} == {0}
    assert language_model.score(docs.limit(0), target).count() == 0


def test_word_models_against_plain_counts(spark):
    """Texts of the same letters in other words or another order, some in a script without blanks."""
    draw = random.Random(8)
    good, bad = ["on", "tap", "tea", "山", "川"], ["no", "pat", "eat", "川山", "山山"]
    texts = [" ".join(draw.choices(good if k % 3 else bad, k=draw.randint(1, 30))) for k in range(60)]
    flags = [k % 3 > 0 and k % 2 > 0 for k in range(60)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    target = spark.createDataFrame([(k,) for k in range(60) if flags[k]], "doc_id long")
    cut = [["", *re.findall("[a-z]+|[山川]", t), ""] for t in texts]
    for row in language_model.score(docs, target).collect():
        others, want, size = [k for k in range(60) if k != row.doc_id], 0.0, None
        for sign, side in ((-1, others), (1, [k for k in others if flags[k]])):
            word = Counter(w for k in side for w in cut[k][1:])
            pair = Counter(p for k in side for p in itertools.pairwise(cut[k]))
            size = size or word.total()
            for a, b in itertools.pairwise(cut[row.doc_id]):
                prior = language_model.PRIOR * word.total() / size
                want += sign * float(language_model.model_loss(pair[a, b], word[a], word[b], word.total(), prior))
        assert row.n_symbols == len(cut[row.doc_id]) - 2
        assert np.isclose(row.score, want / (row.n_symbols + 1))


def test_quality_on_held_out_rows(spark):
    draw = random.Random(7)
    words = ["the", "river", "runs", "past", "old", "houses", "and", "fields", "of", "green"]
    good = [" ".join(draw.choices(words, k=40)) for _ in range(200)]
    bad = [" ".join(w + "!!$" for w in draw.choices(words, k=40)) for _ in range(100)] + ["spam " * 50] * 100
    texts = spark.createDataFrame([*enumerate(good + bad), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(0, 400, 2)] + [(None, 1), (1, None)], "doc_id long, label int")
    weights = quality.train(texts, labels)
    score = {r.doc_id: r.score for r in quality.score(texts, weights).collect()}
    assert len(score) == 402
    assert all((score[k] >= quality.GOOD) == (k < 200) for k in range(1, 400, 2))
    assert 0 <= score[900] == score[901] <= 1
    assert not quality.train(texts, labels.limit(0)).any()


@pytest.mark.parametrize("name", ["token_round_trip", "document_secrets", "document_quality", "language_model_scores"])
def test_jobs_return_every_document_once(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ids = [r[0] for r in getattr(jobs, name)(spark, folder).select("doc_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
