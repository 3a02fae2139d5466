"""URL filter: an exact block list held in a cascade of Bloom filters, under
path rules for whole domains.

The first filter encodes the listed keys.  Keys of the corpus that it wrongly
accepts go into a second filter, listed keys that the second wrongly accepts
into a third, and so on until no key is mistaken.  As the cascade is built over
every key of the corpus, the answer is exact for each of them, and judging a
URL takes bit tests on a few arrays instead of a join with the list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.bloom import MAX_FILTER_BITS, BloomFilter, bloom_filter
from clickpulse.llm.working import lower_ascii, working_table


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def cascade(keys: DataFrame, max_bits: int = MAX_FILTER_BITS) -> list[BloomFilter] | None:
    """Filters that tell listed from other keys of ``keys`` (``key`` without
    repeats or nulls, boolean ``listed``) without error; None when a filter
    would exceed ``max_bits``.  An empty list of filters accepts nothing."""
    held = working_table(keys, "url-keys")
    encode, check = held.filter("listed").select("key"), held.filter("NOT listed").select("key")
    counts = held.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
    n_encode, n_check = counts[0], counts[1]
    filters: list[BloomFilter] = []
    while n_encode:
        n_hashes = 2 + math.ceil(math.log2(max(1.0, n_check / n_encode)))
        if n_encode * n_hashes / math.log(2) > max_bits:
            return None
        filters.append(bloom_filter(encode, n_encode, n_hashes, seed=len(filters) << 8))
        mistaken = working_table(check.filter(filters[-1].accepts(F.col("key"))), "url-mistaken")
        encode, check, n_encode, n_check = mistaken, encode, mistaken.count(), n_encode
    return filters


def is_listed(filters: list[BloomFilter], key: Column) -> Column:
    """Exact membership for keys the cascade was built over: the first filter
    that turns the key down decides, by whether it holds listed keys or mistakes."""
    last = len(filters) % 2 == 1
    answer = F.lit(last)
    for level in reversed(range(len(filters))):
        answer = F.when(~filters[level].accepts(key), F.lit(level % 2 == 1)).otherwise(answer)
    return answer


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower case) and ``path``; both are empty for a null URL or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(F.col(url), pattern, i), F.lit("")) for i in (1, 2)]
    return pages.withColumns({"host": lower_ascii(part[0]), "path": part[1]})


def fitting_rule(rules: list[Rule]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits ``host`` and ``path``, else null.  Of equal length, the longer host wins."""
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.text), len(r.host))):
        on_host = (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
        fit = F.when(on_host & F.col("path").startswith(r.path), F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(fit)
    return fit


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], max_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Return page_id, host, path, rule, verdict and listed for each row of ``pages`` (page_id, url).

    A rule's verdict goes before the list of hosts (column ``host`` of
    ``listed``), whose hosts are blocked.  Null URLs and URLs without a host
    are allowed, as nothing lists them.  Repeated pages are judged one by one;
    nulls and repeats in ``listed`` count for nothing.  Other columns are not read.
    """
    urls = with_host_and_path(pages.select("page_id", "url"))
    on_list = listed.filter("host IS NOT NULL").select(F.col("host").alias("key"), F.lit(True).alias("listed")).distinct()
    keys = (urls.select(F.col("host").alias("key")).distinct().join(on_list, "key", "left")
            .select("key", F.coalesce("listed", F.lit(False)).alias("listed")))
    filters = cascade(keys, max_bits)
    if filters is None:
        judged = urls.join(on_list.withColumnRenamed("key", "host"), "host", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    else:
        judged = urls.withColumn("listed", is_listed(filters, F.col("host")))
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return (judged.withColumn("fit", fitting_rule(rules))
            .select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_list).alias("verdict"), "listed"))


def hosts_with_words(pages: DataFrame, words: list[str]) -> DataFrame:
    """The hosts of ``pages`` with one of ``words`` between dots or hyphens, such as ``cheap-pills.example.com``."""
    pattern = r"(^|[.-])(" + "|".join(words) + r")([.-]|$)"
    return with_host_and_path(pages.select("url")).filter(F.col("host").rlike(pattern)).select("host").distinct()
