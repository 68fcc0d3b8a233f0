"""Upload inbox: triage, CSV and workbook parsing and row counts on files built here.

The file contents are made up for the test and include odd cases: a byte
order mark, CRLF line ends, quoted commas, doubled quotes and line breaks,
blank lines, missing-value markers, another column order, a header-only
file, a zero-byte file, a wrong suffix, an oversized file and a broken
workbook.
"""

from __future__ import annotations

import datetime as dt

CSV_A = '﻿server,login,note\r\neu_main,"123","a, ""quoted""\nline"\r\n\r\nEU,NA,\r\n'.encode()
CSV_B = b"note,login,server\nx,5,eu_second\n"
CSV_HEADER_ONLY = b"server,login,note\n"


def test_only_workbooks_of_several_sheets_are_put_together_afterwards(spark, monkeypatch):
    import io
    import zipfile

    from enrichgate.sinks import workbooks

    monkeypatch.setattr(workbooks, "DATA_ROWS_PER_SHEET", 3)
    sizes = {"a": 2, "b": 3, "c": 7}
    rows = [(name, i, f"{name}{i}") for name, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "source_file string, row_index bigint, note string")
    books = workbooks.export_workbooks(df, ["note"])
    assert "Exchange" not in books._jdf.queryExecution().toString()  # encoded and put together once, whatever reads them
    got = {r["source_file"]: r for r in books.collect()}
    assert {name: r["n_rows"] for name, r in got.items()} == sizes
    for name, n_sheets in (("a", 1), ("b", 1), ("c", 3)):
        book = zipfile.ZipFile(io.BytesIO(bytes(got[name]["content"])))
        sheets = [book.read(n).decode() for n in sorted(book.namelist()) if n.startswith("xl/worksheets/")]
        assert len(sheets) == n_sheets
        at = ["".join(sheets).index(f">{name}{i}<") for i in range(sizes[name])]
        assert at == sorted(at)
