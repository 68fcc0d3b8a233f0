"""Pack documents into training sequences next to the documents that share their rare words.

Each task cuts its documents into shards and builds a BM25 inverted index over the tokens of each shard.  A seed
document opens a window; the index returns the unused documents closest to it, which fill the window greedily.  The
closest one that no longer fits is cut at the end of the window and becomes the next seed, so no window needs padding.
No row is shuffled, and a task run again packs its rows in the same way.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from enrichgate.session import ship_package

WINDOW = 4096
SHARD_BYTES = 16 << 20  # of text in one index
QUERY_TERMS = 32  # of a seed: those that weigh most in it
SATURATION, LENGTH_SHARE = 1.2, 0.75  # BM25's k1 and b
MEMO_WORDS = 250_000
LONG_WORD = 64
MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())


class WordTokenizer:
    """A tokenizer that lower-cases and never joins what white space parts, so each word is encoded only once.

    Gives what the ``tokenizers`` library gives for the whole text.
    """

    def __init__(self, content: str):
        self.whole = Tokenizer.from_str(content)
        self.whole.no_truncation()
        self.whole.no_padding()
        spec = json.loads(content)
        self.special = [t["content"].lower().encode() for t in spec["added_tokens"]]
        suffix, vocabulary = spec["model"]["end_of_word_suffix"], self.whole.get_vocab()
        self.ends = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True
        self.memo: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}  # what the memo held before it was last full

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words: those of letters alone in one call, split where their last tokens say that a word ends."""
        memo, parts, others = self.memo, {}, {}
        letters = {w: w.decode() for w in words if w.isalpha()}  # of ASCII
        for word in words - letters.keys():
            stem = word.rstrip(MARKS)  # marks after a letter are tokens of their own
            text = stem.decode("utf-8", "replace")
            if text.lower().isalpha():
                if stem not in memo:
                    letters[stem] = text
                if marks := word[len(stem) :]:
                    parts[word] = stem, marks
                    others[marks] = marks.decode()
            else:
                others[word] = word.decode("utf-8", "replace")
        if letters:
            ids = self._ids([" ".join(letters.values())])[0]
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(letters):
                raw, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
                memo.update((w, raw[a:b]) for w, a, b in zip(letters, cuts, cuts[1:], strict=False))
            else:
                others |= letters
        memo.update(zip(others, (i.tobytes() for i in self._ids(list(others.values()))), strict=True))
        memo.update((word, memo[stem] + memo[marks]) for word, (stem, marks) in parts.items())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        lower = [t.lower() for t in texts]
        marked = [k for k, t in enumerate(lower) if any(s in t for s in self.special)]
        for k in marked:
            lower[k] = b""
        words = [t.split() for t in lower]
        if len(self.memo) > MEMO_WORDS:
            self.older, self.memo = self.memo, {}
        new = set().union(*words).difference(self.memo)
        known = new.intersection(self.older)
        self.memo.update((w, self.older[w]) for w in known)
        self._learn(new - known)
        out = [b"".join(map(self.memo.__getitem__, w)) for w in words]
        for k in marked:
            out[k] = self._ids([texts[k].decode("utf-8", "replace")])[0].tobytes()
        for word in new:
            if len(word) > LONG_WORD:
                del self.memo[word]
        return out


@functools.lru_cache(maxsize=1)
def word_tokenizer(content: str) -> WordTokenizer:
    return WordTokenizer(content)


class Index:
    """BM25 inverted index over the tokens of one shard's documents."""

    def __init__(self, documents: list[bytes]):
        lengths = np.array([len(d) // 4 for d in documents], np.int64)
        tokens = np.frombuffer(b"".join(documents), "<u4").astype(np.int64)
        width = int(tokens.max(initial=0)) + 1
        pairs, times = np.unique(np.repeat(np.arange(len(lengths)), lengths) * width + tokens, return_counts=True)
        document, term = pairs // width, pairs % width
        holders = np.bincount(term, minlength=width)
        rarity = np.log1p((len(lengths) - holders + 0.5) / (holders + 0.5))
        damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / max(1.0, lengths.mean()))
        weight = (rarity[term] * times * (SATURATION + 1) / (times + damping[document])).astype(np.float32)
        self.size = len(lengths)
        self.term, self.weight = term, weight
        self.of_document = np.searchsorted(document, np.arange(self.size + 1))
        by_term = np.argsort(term, kind="stable")
        self.holder, self.score = document[by_term].astype(np.int32), weight[by_term]
        self.of_term = np.concatenate([[0], np.cumsum(holders)])

    def closest(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a query term with ``seed``, best first; equal scores in order of reading."""
        own = slice(self.of_document[seed], self.of_document[seed + 1])
        terms, weights = self.term[own], self.weight[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-weights, QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self.of_term[t], self.of_term[t + 1]) for t in terms]
        if not spans:
            return np.empty(0, np.int64)
        total = np.bincount(np.concatenate([self.holder[s] for s in spans]), np.concatenate([self.score[s] for s in spans]), self.size)
        found = np.flatnonzero((total > 0) & unused)
        return found[np.argsort(-total[found], kind="stable")]


class Windows:
    """Pieces of documents, laid end to end into windows; the last window stays open for what comes next."""

    def __init__(self, window: int, first: int):
        self.window, self.room, self.sequence = window, window, first
        self.open: list[tuple] = []
        self.full: list[tuple] = []

    def add(self, name: object, tokens: bytes) -> None:
        """Lay down a whole document, cut wherever a window ends."""
        size, start = len(tokens) // 4, 0
        while start < size:
            length = min(size - start, self.room)
            piece = tokens[4 * start : 4 * (start + length)]
            self.open.append((name, start, piece, size, self.sequence, self.window - self.room))
            start, self.room = start + length, self.room - length
            if not self.room:
                self.full += self.open
                self.open, self.room, self.sequence = [], self.window, self.sequence + 1

    def finish(self) -> None:
        """Deal the open window out to sequences whose lengths are powers of two."""
        left, pieces = self.window - self.room, self.open
        self.open = []
        for name, start, piece, size, *_ in pieces:
            while piece:
                if not self.open:
                    self.window = self.room = 1 << (left.bit_length() - 1)
                    left -= self.window
                length = min(len(piece) // 4, self.room)
                self.open.append((name, start, piece[: 4 * length], size, self.sequence, self.window - self.room))
                piece, start, self.room = piece[4 * length :], start + length, self.room - length
                if not self.room:
                    self.full += self.open
                    self.open, self.sequence = [], self.sequence + 1

    def take(self) -> list[tuple]:
        done, self.full = self.full, []
        return done


def fill(windows: Windows, names: list, documents: list[bytes]) -> None:
    """Lay down all documents of a shard, each window's seed followed by the documents closest to it."""
    index, unused = Index(documents), np.ones(len(documents), bool)
    sizes = np.array([len(d) // 4 for d in documents])
    first, seed = 0, -1
    while True:
        if seed < 0:
            while first < len(documents) and not unused[first]:
                first += 1
            if first == len(documents):
                return
            seed = first
        unused[seed] = False
        windows.add(names[seed], documents[seed])
        ranked, seed = index.closest(seed, unused), -1
        while len(ranked) and windows.open:
            fits = np.flatnonzero(sizes[ranked] <= windows.room)
            if not len(fits):
                seed = int(ranked[0])
                break
            chosen = int(ranked[fits[0]])
            unused[chosen] = False
            windows.add(names[chosen], documents[chosen])
            ranked = np.delete(ranked, fits[0])


def pack(
    texts: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", *, end: int = 2, window: int = WINDOW
) -> DataFrame:
    """A row for each piece of a document: ``id_column``, ``start`` (the document's ids before it), ``token_ids``
    (packed little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    ``tokenizer`` is the content of a lower-casing tokenizer file with word ends; ``end`` follows every document.
    Each sequence holds ``window`` ids, but for up to log2(``window``) ones for each task, whose lengths are smaller
    powers of two.  A null text counts as empty and gives ``end`` alone; rows with null or repeated ids are
    documents of their own; other columns are left out; no rows give no pieces.
    """
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    last = np.array([end], "<u4").tobytes()
    rows = texts.select(texts[id_column].alias("id"), texts[text_column].cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokenizer(shared.value)
        windows = Windows(window, TaskContext.get().partitionId() << 40)
        names, documents, size, kind = [], [], 0, None

        def pieces() -> pa.RecordBatch:
            columns = list(zip(*windows.take(), strict=True)) or [()] * 6
            kinds = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["id", "start", "token_ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            kind = batch.schema.field("id").type
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                raw = [t or b"" for t in part["text"].to_pylist()]
                names += part["id"].to_pylist()
                documents += [ids + last for ids in own.encode(raw)]
                size += sum(map(len, raw))
                if size >= SHARD_BYTES:
                    fill(windows, names, documents)
                    names, documents, size = [], [], 0
                    yield pieces()
        if kind is not None:
            fill(windows, names, documents)
            windows.finish()
            yield pieces()

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
