"""Secrets in texts: fixed credential patterns, and literals assigned to names that sound secret.

Besides patterns, every ``name = literal`` of source code or configuration is read: quoted and bare values,
``=``, ``:``, ``:=`` and ``=>``, and names that were given a literal earlier in the text (constants).  A
literal counts as a secret when its name is sensitive enough and its characters look like a credential.
"""

from __future__ import annotations

import bisect
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichgate.llm.frames import few
from enrichgate.session import ship_package

# Kinds of secrets in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "named"]
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("passw", "secret", "token", "api_key", "apikey")

# How strongly a part of a name tells that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.7, "secret": 1.0, "secrets": 1.0,
    "token": 1.0, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "privatekey": 1.0, "accesskey": 1.0,
    "auth": 0.6, "private": 0.4, "access": 0.4, "api": 0.4, "signing": 0.5, "encryption": 0.5, "client": 0.2,
    "key": 0.5, "salt": 0.5,
}
HARMLESS = re.compile(r"(?i)example|change.?me|placeholder|your|dummy|redacted|^(.)\1*$|^(true|false|none|null)$")
OPERATOR = re.compile(r":=|=>|(?<![=!<>])=(?![=>])|:(?![:=/])")
# A quoted value may stand on a later line; a bare one there must not be a name with a value of its own.
# Strings may have a prefix as in f"..." and stand in three quotes.
VALUE = re.compile(
    r"""\s*+(?:[A-Za-z]{1,2}(?=["']))?(?:\"{3}(.*?)\"{3}|'{3}(.*?)'{3}|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)')"""
    r"""|(?:[^\S\n]*+|\s\s?(?![\w-]+["']?\s*[:=]))(?:(?P<constant>[A-Za-z_][\w.]*(?=\s*[;,)\n]|\s*$))|([^\s"'(){}\[\],;]+))""",
    re.DOTALL,
)
MORE = re.compile(r"""\s*+\+\s*+(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)')""")
JOINT = re.compile(r"""["']\s*\+\s*["']""")
# The type in "name: type = value", brackets of up to 200 characters included; without a blank before "=", only a quoted value tells it from a bare value with "=".
ONE_TYPE = r"(?:&(?:'\w+\x20+)?(?:mut\x20+)?)?[A-Za-z_][\w.]*+(?:[\[<(][^\n=;{}]{0,200}[\])>])?[?!*]?"
TYPE = re.compile(rf"""[^\S\n]*+{ONE_TYPE}(?:[^\S\n]*\|[^\S\n]*{ONE_TYPE}){{0,8}}(?:[^\S\n]+=(?![=>])|=(?=[^\S\n]*["']))""")
TYPES_AFTER_NAMES = {"string", "varchar", "text"}  # as in "var name string = value"
ATTRIBUTES = {"key", "name"}
# Words of a passphrase; only a name that asks for one makes them a secret.
PASSPHRASE = re.compile(r"\w+(?: \w+){3,}")
PASSPHRASE_NAMES = {"password", "passwd", "passphrase", "pwd", "pass"}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
ENOUGH = 1.0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the fixed patterns; assignments need six characters of value, whatever else they consume."""
    found = [(*m.span(), "access") for m in ACCESS.finditer(text)] if "AKIA" in text else []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def name_before(text: str, at: int) -> str:
    """The name that ends before position ``at``, past blanks, quotes, closing brackets and a type after the name."""
    while at and text[at - 1] in " \t\"'])":
        at -= 1
    end = at
    while at and (text[at - 1].isalnum() or text[at - 1] in "_-$"):
        at -= 1
    if text[at:end] in TYPES_AFTER_NAMES and at and text[at - 1] in " \t":
        return name_before(text, at) or text[at:end]
    return text[at:end]


def literals(text: str) -> Iterator[tuple[str, int, int]]:
    """(name, start, end) of every literal that is assigned to a name, directly or through an earlier constant."""
    constants: dict[str, tuple[int, int]] = {}
    at, named, named_end = 0, "", 0
    while operator := OPERATOR.search(text, at):
        declared = TYPE.match(text, operator.end()) if operator[0] == ":" else None
        start = (declared or operator).end()
        value = VALUE.match(text, start)
        at = value.end() if value else start
        name = value and name_before(text, operator.start())
        if not name:
            continue
        span = value.span(value.lastindex)
        if value["constant"]:  # a bare name: a constant known by now, or itself a value
            span = constants.get(value["constant"], span)
        elif text[at - 1] in "\"'":
            while more := MORE.match(text, at):  # strings joined by plus signs are one literal
                span, at = (span[0], more.end(more.lastindex)), more.end()
        if name in ATTRIBUTES:
            named, named_end = text[slice(*span)], at
        elif name == "value" and named and operator.start() - named_end < 20:
            name = named  # as in key="name" value="literal"
        constants[name] = span
        yield name, *span


def score(name: str, literal: str) -> float:
    """Sensitivity of the name's parts, times how much the literal looks like a credential (0 to about 1.5)."""
    parts = [p.lower() for p in NAME_PART.findall(name)]
    sensitive = min(1.5, sum(SENSITIVE.get(p, 0) for p in parts))
    if sensitive < 0.7 or len(literal) < 8 or HARMLESS.search(literal):
        return 0.0
    if " " in literal:
        return float(not PASSPHRASE_NAMES.isdisjoint(parts) and PASSPHRASE.fullmatch(literal) is not None)
    counts = Counter(literal)
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    kinds = sum(any(map(test, literal)) for test in (str.isdigit, str.islower, str.isupper, lambda c: not c.isalnum()))
    return sensitive * min(1.0, bits / 3) * (0.5 + 0.25 * min(kinds, 3))


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """All spans of one text in order of start, then kind; a named literal inside another span isn't repeated."""
    found = base_spans(text)
    if "=" in text or ":" in text:
        base = sorted((a, b) for a, b, _ in found)
        reach = list(itertools.accumulate((b for _, b in base), max))
        seen = set()
        for name, start, end in literals(text):
            before = bisect.bisect_right(base, (start, len(text)))
            covered = (start, end) in seen or before and reach[before - 1] >= end
            if not covered and score(name, JOINT.sub("", text[start:end])) >= ENOUGH:
                seen.add((start, end))
                found.append((start, end, "named"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str) -> str:
    """The text with every secret replaced by ``[secret]``; overlapping spans become one."""
    out, at = [], 0
    for start, end, _ in secret_spans(text):
        if end > at:
            out += [text[at:start], "[secret]"] if start >= at else []
            at = end
    return "".join(out) + text[at:]


def find_secrets(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``spans``, an array of (kind, start, end) in code points, end exclusive, for every row.

    Null and empty texts have no spans; repeated rows stay repeated; other columns are left out.
    """
    ship_package(texts.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in few(frames):
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(t or "")] for t in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "spans": spans})

    rows = texts.select(texts[id_column].alias("id"), texts[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInPandas(run, f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")
    return found.withColumnRenamed("id", id_column)


def redact_secrets(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """All rows and columns as they are, with the secrets in ``text_column`` replaced; null stays null."""
    ship_package(texts.sparkSession)

    @F.pandas_udf("string")
    def clean(column: pd.Series) -> pd.Series:
        return column.map(redact, na_action="ignore")

    return texts.withColumn(text_column, clean(texts[text_column]))
