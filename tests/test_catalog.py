"""Catalog and lookup joins against plain-Python versions over the tables."""

from __future__ import annotations

import pandas as pd
import pytest

from sluice.plans import catalog, staged_loads

from .conftest import assert_same_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _title(name):
    words = name.replace("_", " ").replace(".png", "").split(" ")
    return " ".join(w[:1].upper() + w[1:].lower() for w in words)


def _products(folder):
    suits = pd.read_parquet(f"{folder}/sweatsuits.parquet")
    stage = pd.read_parquet(f"{folder}/stage_files.parquet")
    listed = set(stage[stage["size"] > 0].relative_path)
    return [(_title(r.file_name), r.file_name, r.color_or_style, float(r.price),
             "https://stage.example/files/" + r.file_name)
            for r in suits.itertuples() if r.file_name in listed]


def _sizes(spark, folder):
    return sorted({r["sizes_available"] for r in
                   staged_loads.load_sweatsuit_sizes(spark, folder).collect()})


def test_product_list_and_grid(spark, folder):
    prods = _products(folder)
    assert_same_rows(catalog.product_list(spark, folder), prods)
    grid = [(p[0], p[2], p[3], s) for p in prods for s in _sizes(spark, folder)]
    assert_same_rows(catalog.sweatsuit_size_grid(spark, folder), grid)


def test_catalog_for_website(spark, folder):
    prods = _products(folder)
    size_list = " | ".join(_sizes(spark, folder))
    upsell = pd.read_parquet(f"{folder}/upsell_mapping.parquet")
    coord = {(r["product_code"], r["has_matching_sweatsuit"])
             for r in staged_loads.load_sweatband_coordination(spark, folder).collect()}
    lines = {(r["product_code"], r["headband_description"], r["wristband_description"])
             for r in staged_loads.load_product_lines(spark, folder).collect()}
    rows = []
    for name, file_name, style, price, url in prods:
        ups = [u.upsell_product_code for u in upsell.itertuples() if u.sweatsuit_color_or_style == style] or [None]
        for code in ups:
            cs = [c for c in coord if code is not None and c[0] == code] or [None]
            for c in cs:
                ls = [l for l in lines if c is not None and l[0] == c[0]] or [None]
                for l in ls:
                    desc = ("Consider: " + l[1] + " & " + l[2]) if l and l[1] is not None and l[2] is not None \
                        else "Consider: White, Black or Grey Sweat Accessories"
                    rows.append((style, price, file_name, url, size_list, desc))
    assert_same_rows(catalog.catalog_for_website(spark, folder), rows)


def test_country_regions(spark, folder):
    nation = pd.read_parquet(f"{folder}/nation.parquet")
    region = pd.read_parquet(f"{folder}/region.parquet")
    rows = []
    from sluice.tables import read_table
    for r in staged_loads.countries(read_table(spark, folder, "stage_files")).collect():
        ns = [n for n in nation.itertuples() if r["iso_country_name"] is not None
              and n.n_name == r["iso_country_name"].upper()] or [None]
        for n in ns:
            rs = [g for g in region.itertuples() if n is not None and g.r_regionkey == n.n_regionkey] or [None]
            for g in rs:
                rows.append((r["iso_country_name"], r["alpha_code_2digit"],
                             None if n is None else int(n.n_nationkey), None if g is None else g.r_name))
    assert_same_rows(staged_loads.country_regions(spark, folder), rows)


def test_fruit_search_terms(spark, folder):
    fixes = dict(staged_loads.SEARCH_TERM_FIXES)
    fruit = staged_loads.load_fruit_options(spark, folder).collect()
    rows = [(r["relative_path"], r["fruit_id"], r["fruit_name"], fixes.get(r["fruit_name"], r["fruit_name"]))
            for r in fruit]
    assert_same_rows(staged_loads.fruit_search_terms(spark, folder), rows)


def test_long_size_list_is_not_broadcast(spark, monkeypatch):
    prods, sizes = spark.range(3), spark.createDataFrame([("XL",), ("M",)], "sizes_available string")
    short = catalog.with_size_list(prods, sizes).collect()
    monkeypatch.setattr(catalog, "BROADCAST_BYTES", 1)
    assert sorted(catalog.with_size_list(prods, sizes).collect()) == sorted(short)
    assert {r["size_list"] for r in short} == {"M | XL"} and len(short) == 3
    assert {r["size_list"] for r in catalog.with_size_list(prods, sizes.limit(0)).collect()} == {""}
