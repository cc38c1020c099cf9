"""Top-k search and URL filtering against brute force, with made-up rows."""

import random

from sluice.llm.top_k import top_k
from sluice.llm.url_templates import filter_urls


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    random.seed(2)
    rows = [(i, [random.randint(-9, 9) for _ in range(8)]) for i in range(300)]
    rows += [(i, [9, -9, 0, 0, 3, 3, 3, 1]) for i in range(300, 420)]  # many ties
    rows += [(500, None), (501, [None] * 8), (502, [1, 2]), (503, [3, 4]), (None, [1] * 8), (504, [])]
    df = spark.createDataFrame(rows, "id long, vector array<long>").repartition(5)
    whole = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    for block in (1_000, 7):
        found = {}
        for r in top_k(df, df.where("id % 20 = 0 OR id = 502"), 10, block).collect():
            found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
        for q, v in whole:
            if q % 20 == 0 or q == 502:
                best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q and len(w) == len(v))[:10]
                assert sorted(found.get(q, [])) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]


def test_longest_rule_decides_and_templates_decide_the_rest(spark):
    rules = [("allow", "org", "/"), ("block", "site.org", "/ads/"), ("block", "com", "/ads/")]
    urls = [f"https://x.com/ads/{i}" for i in range(40)] + [f"https://x.org/news/{i}" for i in range(40)]
    urls += [f"http://shop.net/ads/{i}" for i in range(20)] + [f"http://shop.net/news/{i}" for i in range(20)]
    urls += [None, "", "no scheme", "http://", "HTTP://A.Site.ORG/ads/1?q=/", "http://site.org/ad", "http://org?x=1", "http://notorg/ads/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r["page_id"]]: r for r in filter_urls(pages, "page_id", "url", rules).collect()}
    assert len(found) == len(urls)
    assert [found[None][c] for c in ("host", "path", "rule")] == ["", "", None]
    odd = found["HTTP://A.Site.ORG/ads/1?q=/"]
    assert (odd["host"], odd["path"], odd["rule"], odd["verdict"]) == ("a.site.org", "/ads/1", "site.org/ads/", "block")
    assert found["http://org?x=1"]["rule"] is None and found["http://site.org/ad"]["verdict"] == "allow"
    assert {found[u]["verdict"] for u in urls[80:100]} == {"block"}  # learned from the same template elsewhere
    assert {found[u]["verdict"] for u in urls[100:120]} == {"allow"}
