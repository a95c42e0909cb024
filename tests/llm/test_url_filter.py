"""Address lists against a plain search through all rules.  Addresses are made up."""

import re

from sensorlake.llm.url_filter import RULES, judge

LIST = "host string, path string, verdict string"


def plainly(url, rules):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate({i: i + 32 for i in range(65, 91)}), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


URLS = [
    "http://example.net/en/1", "http://a.b.EXAMPLE.net/de/1?x=/en/", "https://example.com/de/", "https://www.example.com/de", "https://notexample.com/de/x",
    "http://x.org/fr/#top", "http://x.org", "http://net/", "http://net", "ftp://Ünet/", "no address", "", None, "http://", "http:///net/", "a://b.net/c://d.org/fr/",
    "http://x.example.net?en/", "http://example.net/" + "long/" * 20_000, "http://a..net/", "HTTP://example.net\n/en/",
]


def test_longest_rule_wins(spark):
    urls = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(URLS)] * 2, "page_id int, url string, rule string")
    found = judge(urls, spark.createDataFrame(RULES, LIST))
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = found.collect()
    assert len(rows) == 2 * len(URLS)
    assert {r["page_id"]: tuple(r)[2:] for r in rows} == {i: plainly(u, RULES) for i, u in enumerate(URLS)}


def test_many_rules(spark):
    rules = [(f"h{i}.test", f"/{i % 7}", "block" if i % 3 else "allow") for i in range(5_000)]
    urls = [f"http://www.h{i}.test/{i % 5}/x" for i in range(0, 6_000, 7)]
    found = judge(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(rules, LIST)).collect()
    by_host = {h: (h, p, v) for h, p, v in rules}
    assert {r["url"]: tuple(r)[1:] for r in found} == {u: plainly(u, [by_host[h]] if (h := u.split("/")[2][4:]) in by_host else []) for u in urls}


def test_empty_tables(spark):
    none = spark.createDataFrame([], LIST)
    urls = spark.createDataFrame([("http://a.net/",)], "url string")
    assert [tuple(r) for r in judge(urls, none).collect()] == [("http://a.net/", "a.net", "/", None, "allow")]
    assert judge(urls.limit(0), spark.createDataFrame(RULES, LIST)).count() == 0
