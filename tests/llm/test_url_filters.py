"""URL verdicts against SQL on the sample tables, and against plain rules on odd URLs."""

from __future__ import annotations

from quotelens.llm.tables import read_corpus
from quotelens.llm.url_filters import PAGE_VERDICTS_SQL, RULES, judge_urls, page_verdicts, rule_table
from tests.conftest import duck


def test_pages_match_sql(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        con = duck(folder)
        con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
        expected = sorted(map(str, con.execute(PAGE_VERDICTS_SQL).fetchall()))
        assert sorted(str(tuple(r)) for r in page_verdicts(spark, folder).collect()) == expected
    assert not read_corpus(spark, mid_dir, "pages").isEmpty()


def verdict(url, rules, otherwise):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.index(c) for c in "/?#" if c in rest] + [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, otherwise)))


# Made-up URLs and rules for the test.
URLS = [
    None, "", "no scheme", "http://", "HTTP://ORG", "http://org/", "x://a.org/b?c#d", "ftp://EXAMPLE.org/en/1", "http://m.example.org/en/12/3", "http://notexample.org/en/1",
    "http://example.org?/es/", "http://example.org/es", "http://a..com/de/", "http://.com/de/x", "http://com./de/", "http://İ.com/fr/ü", "a://b://com/fr/", "http://a.com//de/",
    "http://deep.a.b.c.d.com/de/" + "x/" * 3000, "http://" + "a." * 3000 + "com/fr/", "http://shop.com/items/17", "http://shop.com/items/1", "http://shop.com/items/1", "http://u@shop.com:80/items/1",
]


def test_odd_urls_and_rules(spark):
    more = [("shop.com", "/items/1", "block"), ("shop.com", "/items/17", "allow"), ("c.d.com", "/de/x/x/", "allow"), ("com", "", "block"), ("d.com", "/de/", "block")]
    for rules in (RULES, RULES + more, []):
        pages = spark.createDataFrame([(i, url, "own") for i, url in enumerate(URLS)], "page_id long, url string, Rule string")
        found = judge_urls(pages, rule_table(spark, rules), "review")
        assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
        assert {r.page_id: tuple(r)[2:] for r in found.collect()} == {i: verdict(url, rules, "review") for i, url in enumerate(URLS)}
    assert judge_urls(pages.limit(0), rule_table(spark, RULES)).isEmpty()
