"""The URL filter against a plain reading of its rules, and the cascade's exactness."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from clickpulse.llm.queries import URL_RULES
from clickpulse.llm.url_filter import cascade, is_listed, judge_urls

URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1?x=/fr/", "https://www.example.com/en", "https://example.com/en/9#a",
        "http://a.example.com/de/", "http://notexample.com/en/", "https://Éa.net/fr/2", "https://b.net?u=http://c.net/fr/", "x://bad.org/a://b", "x://bad.org"]


def plain(url: str | None) -> tuple:
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best.verdict if best else "block" if host == "bad.org" else "allow"


def test_verdicts_equal_a_plain_reading(spark):
    pages = spark.createDataFrame([(i % 12, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("bad.org",), ("bad.org",), (None,), ("absent.org",)], "host string")
    for max_bits in (1 << 20, 0):  # by filters, and by the join beyond their limit
        got = judge_urls(pages, listed, URL_RULES, max_bits).select("page_id", "host", "path", "rule", "verdict").collect()
        assert sorted(map(tuple, got), key=str) == sorted(((i % 12, *plain(u)) for i, u in enumerate(URLS)), key=str)


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, spark.createDataFrame([], "host string"), []).count() == 0


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(20000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    filters = cascade(keys)
    assert len(filters) > 1
    assert keys.filter(is_listed(filters, F.col("key")) != F.col("listed")).count() == 0
