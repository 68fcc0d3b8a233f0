"""Byte-level BPE encoding in linear time, and decoding through an offset table.

A word's encoding is the one sequence of tokens in which no merge rule could have crossed a border between
neighbours.  Longest matches from an Aho-Corasick automaton propose the tokens, a table of compatible pairs
accepts or refuses each border, and a refused token gives way to its longest prefix in the vocabulary.  The
result equals applying the merge rules one by one.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from enrichgate.llm.frames import few
from enrichgate.session import ship_package

# How byte-level tokenizers cut a text into words before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No word reaches from a visible character into white space, so a text may be cut there.
CUT = regex.compile(r"(?<=\S)\s")
BLOCK_CHARS = 1 << 20
MEMO_WORDS = 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else the next from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder of one tokenizer file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = byte_letters()
        raw = {t: bytes(letters[c] for c in t) for t in spec["model"]["vocab"]}
        ids = {raw[t]: i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*ids.values(), *self.special.values()])

        self.ranks: dict[tuple[int, int], int] = {}
        self.made, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (ids[raw[a]], ids[raw[b]]), ids[raw[a] + raw[b]]
            self.ranks[pair] = rank
            if self.made[whole] < 0:
                self.made[whole], (self.left[whole], self.right[whole]) = rank, pair

        self.ids = ids
        self.length, self.shorter = [0] * size, [-1] * size
        for token, i in ids.items():
            self.length[i] = len(token)
            self.shorter[i] = next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), -1)

        content_of = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        parts = [content_of.get(i, b"") for i in range(size)]
        self.offsets = np.cumsum([0, *map(len, parts)])
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.is_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.pairs: dict[tuple[int, int], bool] = {}
        self.memo: dict[str, bytes] = {}

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every token in a word, bytes written as letters; only encoding needs it."""
        out = ahocorasick.Automaton()
        for token, i in self.ids.items():
            out.add_word(token.decode("latin-1"), (len(token), i))
        out.make_automaton()
        return out

    def compatible(self, a: int, b: int) -> bool:
        """Whether no merge crosses the border of ``a`` and ``b``, found by undoing their merges, latest first."""
        before = len(self.ranks)
        while True:
            if self.ranks.get((a, b), before) < before:
                return False
            if self.made[a] > self.made[b]:
                before, a = self.made[a], self.right[a]
            elif self.made[b] >= 0:
                before, b = self.made[b] + 1, self.left[b]  # of equal merges the left one comes first
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        longest = [-1] * len(word)
        for end, (length, token) in self.automaton.iter(word.decode("latin-1")):
            longest[end - length + 1] = token  # later ends are longer matches
        out: list[int] = []
        dead: set[int] = set()  # positions from which the rest has no encoding
        at, token = 0, longest[0]
        while True:
            end = at + self.length[token]
            if end not in dead and (not out or self._fits(out[-1], token)):
                out.append(token)
                if end == len(word):
                    return out
                at, token = end, longest[end]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                dead.add(at)
                token = out.pop()
                at -= self.length[token]

    def _fits(self, a: int, b: int) -> bool:
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= MEMO_WORDS:
                self.pairs.clear()
            known = self.pairs[a, b] = self.compatible(a, b)
        return known

    def _words(self, words: list[str]) -> Iterator[bytes]:
        memo = self.memo
        for word in words:
            ids = memo.get(word)
            if ids is None:
                if len(memo) >= MEMO_WORDS:
                    memo.clear()
                ids = np.array(self.encode_word(word.encode()), "<u4").tobytes()
                if len(word) < 64:
                    memo[word] = ids
            yield ids

    def _plain(self, text: str) -> Iterator[bytes]:
        at = 0
        while at < len(text):
            cut = CUT.search(text, at + BLOCK_CHARS) if len(text) - at > BLOCK_CHARS else None
            end = cut.start() if cut else len(text)
            yield b"".join(self._words(SPLIT.findall(text, at, end) if cut is None else SPLIT.findall(text[at:end])))
            at = end

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; special tokens' strings become special tokens."""
        out, at = [], 0
        for found in self.is_special.finditer(text):
            out += [*self._plain(text[at : found.start()]), np.array([self.special[found[0]]], "<u4").tobytes()]
            at = found.end()
        return b"".join([*out, *self._plain(text[at:] if at else text)])

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4")
        parts = []
        for at in range(0, len(tokens), BLOCK_CHARS):
            block = tokens[at : at + BLOCK_CHARS]
            start, size = self.offsets[block], self.offsets[block + 1] - self.offsets[block]
            shift = np.repeat(start - np.cumsum(size) + size, size)
            parts.append(self.bytes[shift + np.arange(len(shift))].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(content: str) -> Codec:
    return Codec(content)


def encode(texts: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``token_ids``: each whole text's tokens as packed little-endian unsigned 32-bit integers.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file.  A null text counts as empty and gives no
    tokens; repeated rows stay repeated; other columns are left out.
    """
    ship_package(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(shared.value)
        for frame in few(frames):
            yield pd.DataFrame({"id": frame["id"], "token_ids": [own.encode(t or "") for t in frame["text"]]})

    rows = texts.select(texts[id_column].alias("id"), texts[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, token_ids binary").withColumnRenamed("id", id_column)


def decode(tokens: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``token_ids`` and ``text``: the text that each row's tokens stand for; null gives an empty text."""
    ship_package(tokens.sparkSession)
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(shared.value)
        for frame in few(frames):
            yield frame.assign(text=[own.decode(t or b"") for t in frame["token_ids"]])

    rows = tokens.select(tokens[id_column].alias("id"), "token_ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, token_ids binary, text string").withColumnRenamed("id", id_column)
