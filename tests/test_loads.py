"""Staged file loads against plain-Python parsers, on the stage tables and on made-up files."""

from __future__ import annotations

import csv
import io
import json

import pandas as pd
import pytest

from sluice.operators.table_store import StoredTable
from sluice.plans import library, staged_loads as sl
from sluice.sources.staged import directory_listing

from .conftest import assert_same_rows


def _stage_rows(folder_path):
    df = pd.read_parquet(f"{folder_path}/stage_files.parquet")
    return [(r.relative_path, r.content) for r in df.itertuples() if r.content is not None]


def _records(content, sep, skip=0):
    parts = content.split(sep)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return list(enumerate(parts, start=1))[skip:]


def _int(x):
    try:
        return int(x.strip())
    except (ValueError, AttributeError):
        return None


def _fields(record, sep, n, quoted=False, trim=False):
    if quoted:
        vals = next(csv.reader([record], delimiter=sep, quotechar='"', doublequote=True)) if record else [""]
    else:
        vals = record.split(sep)
    vals = [v.strip(" ") if trim else v for v in vals] + [None] * n
    return vals[:n]


def _expected(stage, folder, sep, rec_sep, skip, n, quoted=False, trim=False, strip=False,
              drop_empty=False):
    out = []
    for path, content in stage:
        if f"/{folder}/" not in path:
            continue
        for no, rec in _records(content, rec_sep, skip):
            if strip:
                rec = rec.replace("\r", "").replace("\n", "")
            if trim:
                rec = rec.strip(" ")
            if drop_empty and rec == "":
                continue
            f = [rec] + [None] * (n - 1) if sep is None else _fields(rec, sep, n, quoted, trim)
            out.append((path, no, *f))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def stage(request, data_root):
    return f"{data_root}/{request.param}", _stage_rows(f"{data_root}/{request.param}")


def test_countries(spark, stage):
    folder, rows = stage
    exp = [(p, *f[:5], _int(f[5]), f[6], f[7]) for p, _, *f in
           _expected(rows, "countries", "|", "\r", 1, 8, quoted=True)]
    assert_same_rows(sl.load_countries(spark, folder), exp)


def test_currencies(spark, stage):
    folder, rows = stage
    exp = [(p, _int(f[0]), *f[1:]) for p, _, *f in _expected(rows, "currencies", ",", "\n", 1, 5)]
    assert_same_rows(sl.load_currencies(spark, folder), exp)


def test_fruit_options_and_strict_load(spark, stage):
    folder, rows = stage
    exp = [(p, _int(f[1]), f[0]) for p, _, *f in _expected(rows, "fruit", "%", "\n", 2, 2, trim=True)]
    assert_same_rows(sl.load_fruit_options(spark, folder), exp)
    assert_same_rows(sl.load_fruit_strict(spark, folder), exp)


def test_plant_files(spark, stage):
    folder, rows = stage
    heights = [(p, f[0], f[1], _int(f[2]), _int(f[3])) for p, _, *f in
               _expected(rows, "plant_heights", ",", "\n", 1, 4, quoted=True)]
    assert_same_rows(sl.load_plant_heights(spark, folder), heights)
    soil = [(p, _int(f[0]), f[1], f[2]) for p, _, *f in _expected(rows, "soil_types", "\t", "\n", 1, 3)]
    assert_same_rows(sl.load_soil_types(spark, folder), soil)
    ps = [(p, f[0], _int(f[1])) for p, _, *f in _expected(rows, "plant_soil", "|", "\n", 1, 2)]
    assert_same_rows(sl.load_plant_soil(spark, folder), ps)


def test_semicolon_and_caret_records(spark, stage):
    folder, rows = stage
    sizes = _expected(rows, "sizes", None, ";", 0, 1, trim=True, strip=True, drop_empty=True)
    assert_same_rows(sl.load_sweatsuit_sizes(spark, folder), sizes)
    lines = [(p, *f) for p, _, *f in _expected(rows, "product_line", "|", ";", 0, 3, trim=True,
                                               strip=True, drop_empty=True)]
    assert_same_rows(sl.load_product_lines(spark, folder), lines)
    coord = [(p, *f) for p, _, *f in _expected(rows, "coordination", "=", "^", 0, 2, trim=True,
                                               strip=True, drop_empty=True)]
    assert_same_rows(sl.load_sweatband_coordination(spark, folder), coord)


def test_preview_and_records_per_file(spark, stage):
    folder, rows = stage
    prev = _expected(rows, "preview", ",", "\n", 0, 3, drop_empty=True)
    assert_same_rows(sl.preview_raw_files(spark, folder), prev)
    counts = {}
    for folder_name, sep, rsep, skip, n, kw in [
            ("countries", "|", "\r", 1, 8, {"quoted": True}), ("currencies", ",", "\n", 1, 5, {}),
            ("fruit", "%", "\n", 2, 2, {"trim": True}), ("plant_heights", ",", "\n", 1, 4, {"quoted": True}),
            ("soil_types", "\t", "\n", 1, 3, {}), ("plant_soil", "|", "\n", 1, 2, {}),
            ("sizes", None, ";", 0, 1, {"trim": True, "strip": True, "drop_empty": True}),
            ("product_line", "|", ";", 0, 3, {"trim": True, "strip": True, "drop_empty": True}),
            ("coordination", "=", "^", 0, 2, {"trim": True, "strip": True, "drop_empty": True})]:
        for p, *_ in _expected(rows, folder_name, sep, rsep, skip, n, **kw):
            counts[p] = counts.get(p, 0) + 1
    assert_same_rows(sl.records_per_file(spark, folder), list(counts.items()))


def test_json_authors_and_books(spark, stage):
    folder, rows = stage
    authors, books = [], []
    for path, content in rows:
        if "/authors/" in path:
            for i, a in enumerate(json.loads(content), start=1):
                authors.append((path, i, a.get("AUTHOR_UID"), a.get("FIRST_NAME"), a.get("MIDDLE_NAME"),
                                a.get("LAST_NAME")))
        if "/books/" in path:
            for i, b in enumerate(json.loads(content), start=1):
                for a in b.get("authors") or []:
                    books.append((path, i, b.get("title"), b.get("year_published"), a.get("first_name"),
                                  a.get("last_name")))
    assert_same_rows(library.load_authors(spark, folder), authors)
    assert_same_rows(library.book_author_rows(spark, folder), books)
    keyed = library.author_sequence_keys(spark, folder).collect()
    ordered = sorted((r["relative_path"], r["file_row"]) for r in keyed)
    assert {(r["relative_path"], r["file_row"]): r["seq_uid"] for r in keyed} == {
        k: 3 + i for i, k in enumerate(ordered)}


def test_book_author_bridge_laws(spark, stage):
    folder, _ = stage
    rows = library.book_author_bridge(spark, folder).collect()
    flat = library.book_author_rows(spark, folder).count()
    assert len(rows) == flat
    books = sorted({r["book_uid"] for r in rows})
    authors = {}
    for r in rows:
        authors.setdefault((r["first_name"], r["last_name"]), set()).add(r["author_uid"])
    assert all(len(v) == 1 for v in authors.values())
    uids = sorted(next(iter(v)) for v in authors.values())
    assert uids == list(range(1, len(uids) + 1))
    assert books == list(range(1, len(books) + 1))


# ------------------------------------------------------------------ made-up files

STAGE_DDL = "relative_path string, size bigint, last_modified timestamp, content string"


def _made_up_stage(spark, files):
    import datetime as dt
    return spark.createDataFrame([(p, len(c or "x") if c != "" else 0, dt.datetime(2025, 1, 1), c)
                                  for p, c in files], STAGE_DDL)


def test_edge_cases_in_delimited_files(spark):
    stage = _made_up_stage(spark, [
        ("s/countries/a.psv", 'h|h\r"A|B"|"say ""hi"""\rC|\r'),
        ("s/fruit/f.txt", "title\nname%id\n  Kiwi  % 10 \n Fig %x\n"),
        ("s/sizes/z.txt", "\r\nXS ;;\r\n;  M;"),
        ("s/empty/e.csv", ""),
        ("top.png", None),
    ])
    got = sl.countries(stage).select("iso_country_name", "country_name_official").collect()
    assert [tuple(r) for r in got] == [("A|B", 'say "hi"'), ("C", "")]
    fruit = sorted((r["fruit_name"], r["fruit_id"]) for r in sl.fruit_options(stage).collect())
    assert fruit == [("Fig", None), ("Kiwi", 10)]
    sizes = [(r["record_no"], r["sizes_available"]) for r in sl.sweatsuit_sizes(stage).collect()]
    assert sorted(sizes) == [(1, "XS"), (4, "M")]
    listed = sorted(r["relative_path"] for r in directory_listing(stage, "u/").collect())
    assert listed == ["s/countries/a.psv", "s/fruit/f.txt", "s/sizes/z.txt", "top.png"]


def test_strict_load_writes_nothing_on_a_bad_record(spark, tmp_path):
    stage = _made_up_stage(spark, [("s/fruit/f.txt", "t\nh\nKiwi%1\nFig%two\n")])
    table = StoredTable(spark, str(tmp_path / "fruit"))
    with pytest.raises(sl.BadRecords):
        sl.strict_fruit_load(spark, stage, table)
    assert not table.exists()


def test_strict_load_purge_lists_stage_without_loaded_files(spark, tmp_path):
    stage = _made_up_stage(spark, [("s/fruit/f.txt", "t\nh\nKiwi%1\n"), ("s/other/o.txt", "x")])
    table = StoredTable(spark, str(tmp_path / "fruit"))
    stage_table = StoredTable(spark, str(tmp_path / "stage"))
    rows = sl.strict_fruit_load(spark, stage, table, purge=True, stage_table=stage_table).collect()
    assert [(r["fruit_name"], r["fruit_id"]) for r in rows] == [("Kiwi", 1)]
    assert [r["relative_path"] for r in stage_table.read().collect()] == ["s/other/o.txt"]


def test_stage_format_audit(spark, stage):
    folder, rows = stage
    got = {(r["relative_path"]): (r["records"], r["bad_records"])
           for r in sl.stage_format_audit(spark, folder).collect()}
    specs = [("countries", "|", "\r", 1, 8, True, False, False), ("currencies", ",", "\n", 1, 5, False, False, False),
             ("fruit", "%", "\n", 2, 2, False, True, False), ("plant_heights", ",", "\n", 1, 4, True, False, False),
             ("soil_types", "\t", "\n", 1, 3, False, False, False), ("plant_soil", "|", "\n", 1, 2, False, False, False),
             ("product_line", "|", ";", 0, 3, False, True, True), ("coordination", "=", "^", 0, 2, False, True, True),
             ("sizes", "\0", ";", 0, 1, False, True, True)]
    want = {}
    for name, sep, rsep, skip, n, quoted, trim, strip in specs:
        for path, content in rows:
            if f"/{name}/" not in path:
                continue
            for _, rec in _records(content, rsep, skip):
                if strip:
                    rec = rec.replace("\r", "").replace("\n", "")
                if trim:
                    rec = rec.strip(" ")
                if strip and rec == "":
                    continue
                k = len(_fields(rec, sep, 99, quoted)) - _fields(rec, sep, 99, quoted).count(None)
                total, bad = want.get(path, (0, 0))
                want[path] = (total + 1, bad + (k != n))
    assert got == want
