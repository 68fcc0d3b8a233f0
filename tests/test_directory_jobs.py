"""Directory and export jobs on the small sample, checked against plain Python models."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest

from enrichgate.plans import enrichment
from enrichgate.sources.tables import read_table


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA else v


def _norm_email(e):
    return None if e is None else e.strip().lower()


def test_json_records_keep_every_field(spark, small_folder):
    accounts = read_table(spark, small_folder, "accounts").toPandas()
    records = [json.loads(r["record"]) for r in enrichment.json_records(spark, small_folder).collect()]
    assert len(records) == len(accounts)
    assert all(list(rec) == list(accounts.columns) for rec in records)

    def key(rec):
        return (rec["server"], rec["login"], rec["name"] or "", rec["balance"], rec["regdate"])

    want = []
    for row in accounts.itertuples(index=False):
        ts = row.regdate
        text = ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}".rstrip("0") if ts.microsecond else "")
        want.append({**{c: _none(getattr(row, c)) for c in accounts.columns}, "regdate": text})
    got_sorted = sorted(records, key=key)
    want_sorted = sorted(want, key=key)
    for g, w in zip(got_sorted, want_sorted):
        for c in accounts.columns:
            if isinstance(w[c], float) or isinstance(g[c], float):
                assert (g[c] is None and w[c] is None) or math.isclose(float(g[c]), float(w[c])), c
            elif c == "regdate":
                assert g[c].rstrip("0").rstrip(".") == w[c].rstrip("0").rstrip("."), (g[c], w[c])
            else:
                assert g[c] == (int(w[c]) if hasattr(w[c], "item") else w[c]), c


BOOL_WORDS = {"true", "t", "yes", "y", "on", "1", "false", "f", "no", "n", "off", "0"}
