"""Registered domains under public suffixes of any length."""

from __future__ import annotations

from pyspark.sql import functions as F

from oddsforge.llm import urls


def test_suffix_rules(spark):
    rules = ["com", "gov.uk", "github.io", "*.ck", "!www.ck", "a.b.jp"]
    want = {"x.tax.gov.uk": ("tax.gov.uk", "gov.uk"), "me.github.io": ("me.github.io", "github.io"), "a.com": ("a.com", "com"),
            "s.shop.co.ck": ("shop.co.ck", "co.ck"), "s.www.ck": ("www.ck", "ck"), "z.y.a.b.jp": ("y.a.b.jp", "a.b.jp"),
            "gov.uk": ("gov.uk", "gov.uk"), "": ("", "")}
    hosts = spark.createDataFrame([(x,) for x in want], "host string")
    got = hosts.select("host", *urls.domain_and_suffix(F.col("host"), rules)).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == want


def test_neighbours_under_a_listed_suffix_are_not_blamed(spark):
    pages = [(f"http://bad{i % 9}.github.io/{i}", True) for i in range(900)] + [("http://new.bad1.github.io/", None)]
    pages += [(f"http://good{i}.org/", False) for i in range(2000)] + [("http://fine.github.io/", False)] * 3
    rows = spark.createDataFrame(pages, "url string, bad boolean")
    share = {len(s): urls.judge_urls(rows, [], suffixes=s).filter("host = 'fine.github.io'").first().bad_share
             for s in ((), ("github.io",))}
    assert share[1] < share[0]
