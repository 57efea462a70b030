import itertools

import pytest

from civic_analytics.llm import url_rules

RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
    ("block", "example.com", "/en/a"), ("block", "org", ""), ("allow", "org", ""), ("block", "", "/private"), ("allow", "example.com", "/en/ab/c"), ("block", None, "/private"),
]


def plain_verdict(host, path):
    fitting = [
        (len(h.split(".")) if h else 0, len(p), a == "allow", h + p)
        for a, h, p in ((a, h or "", p) for a, h, p in RULES)
        if (not h or host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fitting, default=None)
    return (best[3], "allow" if best[2] else "block") if best else (None, "allow")


@pytest.mark.parametrize("most", [url_rules.MAX_BROADCAST_RULES, 1])
def test_the_most_specific_rule_wins(spark, most):
    hosts = ["example.com", "www.example.com", "a.www.example.com", "notexample.com", "x.net", "com", "org", ""]
    paths = ["", "/", "/en", "/en/", "/en/abc", "/en/ab/cd", "/es/x", "/private/x", "//en/"]
    urls = [(f"https://{h.upper()}{p}{end}", h, p) for h, p, end in itertools.product(hosts, paths, ["", "?q=/en/", "#://x/es/"])]
    urls += [(None, "", ""), ("", "", ""), ("example.com/en/", "", ""), ("x://y.com/en/?://z", "y.com", "/en/"), ("http://" + "a." * 500 + "com/" + "b/" * 2000, "a." * 500 + "com", "/" + "b/" * 2000)]
    rows = spark.createDataFrame([(i, u[0], "old") for i, u in enumerate(urls)] + [(0, urls[0][0], "old")], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    found = url_rules.judge(rows, rules, max_broadcast_rules=most).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        _, host, path = urls[r["page_id"]]
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, *plain_verdict(host, path)), r["url"]


def test_without_rules_the_default_decides(spark):
    rules = spark.createDataFrame([], "action string, host string, path string")
    rows = spark.createDataFrame([("http://a.b/",)], "url string")
    assert [r["verdict"] for r in url_rules.judge(rows, rules, default="block").collect()] == ["block"]
    assert url_rules.judge(rows.limit(0), rules).count() == 0
