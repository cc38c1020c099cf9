"""Broken catalog references, the rebuilt address lookup and fruits ordered together, against plain Python."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from sluice.plans import catalog_links, fruit_demand, ip_lookup
from sluice.plans.staged_loads import fruit_options, product_lines, stage_directory_listing, sweatband_coordination
from sluice.tables import read_table

from .conftest import assert_same_rows, duckdb_rows


def expected_issues(suits, upsell, listed, lines, coordination):
    """suits: (style, file) pairs; upsell: (style, code) pairs; the others are sets."""
    styles, used = {s for s, _ in suits}, {f for _, f in suits}
    loose = lambda text: text.strip(" ").lower()
    out = {("no image", s, None) for s, f in suits if f not in listed}
    out |= {("unused image", f, None) for f in listed if f.endswith("_sweatsuit.png") and f not in used}
    out |= {("no product line", c, None) for _, c in upsell if c not in lines}
    out |= {("no coordination", c, None) for _, c in upsell if c not in coordination}
    for style in {s for s, _ in upsell} - styles:
        alike = [s for s in styles if loose(s) == loose(style)]
        out.add(("unknown style", style, alike[0] if len(alike) == 1 else None))
    return out


def test_issues_of_built_rows(spark):
    suits = [("Red", "red_sweatsuit.png"), ("Blue", None), ("blue ", "blue_sweatsuit.png"), ("Teal", "gone.png")]
    upsell = [("red", "A"), (" BLUE", "B"), ("Red", "C"), ("Red", "C"), ("Pink", "A")]
    listed, lines, coordination = {"red_sweatsuit.png", "x_sweatsuit.png", "logo.png"}, {"A"}, {"B", "A"}
    one = lambda values, name: spark.createDataFrame([(v,) for v in sorted(values)], f"{name} string")
    rows = catalog_links.broken_links(
        spark.createDataFrame(suits, "color_or_style string, file_name string"),
        spark.createDataFrame(upsell, "sweatsuit_color_or_style string, upsell_product_code string"),
        one(listed, "relative_path"), one(lines, "product_code"), one(coordination, "product_code"))
    assert_same_rows(rows, expected_issues(suits, upsell, listed, lines, coordination))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_issues_of_the_catalog(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    stage = read_table(spark, sf_dir, "stage_files")
    column = lambda df, name: {r[0] for r in df.select(name).collect()}
    pairs = lambda table, *names: [tuple(r) for r in read_table(spark, sf_dir, table).select(*names).collect()]
    expected = expected_issues(pairs("sweatsuits", "color_or_style", "file_name"),
                               pairs("upsell_mapping", "sweatsuit_color_or_style", "upsell_product_code"),
                               column(stage_directory_listing(spark, sf_dir), "relative_path"),
                               column(product_lines(stage), "product_code"), column(sweatband_coordination(stage), "product_code"))
    assert_same_rows(catalog_links.catalog_broken_links(spark, sf_dir), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookup_matches_reference_sql(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    assert_same_rows(ip_lookup.rebuild_ip_lookup(spark, sf_dir), duckdb_rows(sf_dir, ip_lookup.KEYED_RANGES_SQL))


def test_lookup_finds_every_address(spark):
    rng, block = random.Random(5), ip_lookup.BLOCK
    ranges = []
    for _ in range(60):
        start = rng.choice([0, block - 3, 2 * block]) + rng.randrange(12)
        end = start + rng.choice([-1, 0, 1, 4, block, 2 * block])
        ranges.append((start, end, rng.choice(["a", "b", None]), "r", "c", rng.choice(["z", None])))
    schema = "start_ip_int bigint, end_ip_int bigint, city string, region string, country string, timezone string"
    rows = ip_lookup.keyed_ranges(spark.createDataFrame(ranges, schema)).collect()
    edges = {e + d for r in ranges for e in r[:2] for d in (-1, 0, 1)}
    for address in edges | {block - 1, block, 2 * block - 1, 2 * block}:
        hits = [tuple(r[5:]) for r in rows if r["join_key"] == address // block and r["start_ip_int"] <= address <= r["end_ip_int"]]
        assert sorted(hits, key=str) == sorted({r[2:] for r in ranges if r[0] <= address <= r[1]}, key=str)
    assert ip_lookup.keyed_ranges(spark.createDataFrame([], schema)).count() == 0


def expected_combinations(baskets):
    alone = lambda fruits: sum(fruits <= b for b in baskets) / len(baskets)
    sets = {frozenset(c) for b in baskets for n in (2, 3) for c in itertools.combinations(b, n)}
    return {" + ".join(sorted(s)): (sum(s <= b for b in baskets), alone(s), alone(s) / math.prod(alone({f}) for f in s)) for s in sets}


def check_combinations(df, baskets):
    rows, expected = df.collect(), expected_combinations(baskets)
    assert len(rows) == len(expected)
    for r in rows:
        assert tuple(r)[1:] == pytest.approx(expected[r["fruits"]])


def test_combinations_of_built_orders(spark):
    names = spark.createDataFrame([("Apple",), ("Dragon Fruit",), ("Fig",), ("Lime",)], "name string")
    texts = ["Apple Fig", "Fig Apple Fig", "Fig Lime Dragon Fruit Apple", "Ice", None, "", "Lime", "Dragon Fruit Fig ice", "Apple Fig"]
    orders = [(i % 8, text) for i, text in enumerate(texts)] + [(0, "Apple Fig")]  # the last equals the first
    df = fruit_demand.combinations(spark.createDataFrame(orders, "order_uid int, ingredients string"), names)
    fruits = ["Apple", "Dragon Fruit", "Fig", "Lime"]
    baskets = [{f for f in fruits if f in text} for _, text in set(orders) if text]
    check_combinations(df, [b for b in baskets if b])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_combinations_of_the_orders(spark, data_root, folder):
    sf_dir = f"{data_root}/{folder}"
    names = fruit_options(read_table(spark, sf_dir, "stage_files")).selectExpr("fruit_name AS name")
    orders = read_table(spark, sf_dir, "smoothie_orders").distinct()
    items = fruit_demand.listed_items(orders.selectExpr("ingredients AS text"), names).where("listed").collect()
    by_text = {}
    for r in items:
        by_text.setdefault(r["text"], set()).add(r["item"])
    baskets = [by_text[r["ingredients"]] for r in orders.collect() if r["ingredients"] in by_text]
    check_combinations(fruit_demand.fruit_combinations(spark, sf_dir), baskets)
