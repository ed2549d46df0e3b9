"""URL filter: listed rules first, then the reputation of the host.

Reputation is the share of bad pages, estimated from judged pages.  A host with
few judged pages is drawn towards its registered domain, a domain towards its
suffix, and a suffix towards all pages.  How strongly is estimated from the
data: the more the groups of a level differ beyond chance, the weaker the pull.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsforge.session import work_root

#: A host is blocked if its share of bad pages is over this with a probability of about 95 %.
MOST_BAD = 0.5
DEVIATIONS = 1.645
#: Bounds of a prior's weight, in judged pages.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 1000.0
#: The public suffixes of two labels that are known by default: a few common ones, not the whole public list.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz", "co.za")


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    mark = F.instr(url, "://")
    return F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise(F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path begins ``path``: name and verdict."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def domain_and_suffix(host: Column, suffixes: Sequence[str] = LONG_SUFFIXES) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host.

    ``suffixes`` are rules as the public suffix list writes them: the longest that
    fits decides, ``*`` stands for any label, and ``!`` marks a host that is a
    domain in spite of such a rule.  Without a rule, the suffix is the last label.
    """
    labels = F.split(host, r"\.")

    def last(count: int | Column) -> Column:
        count = F.least(F.size(labels), F.lit(count) if isinstance(count, int) else count)
        return F.array_join(F.slice(labels, -count, count), ".")

    by_size: dict[tuple[bool, int], set[str]] = {}
    for rule in suffixes:
        by_size.setdefault((rule.startswith("!"), rule.count(".") + 1), set()).add(rule.removeprefix("!"))
    size = F.lit(1)
    # Exceptions come last, as they win over every other rule.
    for (exception, count), rules in sorted(by_size.items(), key=lambda x: x[0]):
        if count == 1 and not exception:
            continue
        fits = last(count).isin(*rules)
        if any(x.startswith("*.") for x in rules):
            fits = fits | F.concat(F.lit("*."), last(count - 1)).isin(*rules)
        size = F.when((F.size(labels) >= count) & fits, count - exception).otherwise(size)
    return last(size + 1), last(size)


def prior_weight(groups: DataFrame, share: Column) -> float:
    """Weight of a beta prior, from how far groups (``bad`` of ``judged``) stray from their prior ``share``.

    By moments: for a weight w, a group's squared deviation is on average
    ``share * (1 - share) * judged * (judged + w) / (1 + w)``.
    """
    spread, judged = share * (1 - share), F.col("judged")
    row = groups.filter("judged > 1").agg(
        F.sum((F.col("bad") - judged * share) ** 2), F.sum(spread * judged), F.sum(spread * judged * judged)).first()
    square, least, most = (x or 0.0 for x in row)
    return min(MOST_WEIGHT, max(LEAST_WEIGHT, (most - square) / (square - least))) if square > least else MOST_WEIGHT


def host_reputation(urls: DataFrame, suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """One row per host: ``bad_share`` and its lower bound ``least_bad``.

    ``urls`` has ``host`` and ``bad`` (true, false, or NULL where nobody judged the page).
    """
    work_root(urls.sparkSession)
    domain, suffix = domain_and_suffix(F.col("host"), suffixes)
    hosts = (urls.groupBy("host").agg(F.count("bad").alias("judged"), F.count_if("bad").alias("bad"))
             .select("host", domain.alias("domain"), suffix.alias("suffix"), "judged", "bad").checkpoint())
    total = hosts.agg(F.sum("bad"), F.sum("judged")).first()
    share: Column = F.lit((total[0] or 0) + 0.5) / F.lit((total[1] or 0) + 1.0)
    known = None
    for level in ("suffix", "domain", "host"):
        kept = {"suffix": ["suffix"], "domain": ["suffix", "domain"], "host": ["suffix", "domain", "host"]}[level]
        groups = hosts.groupBy(*kept).agg(F.sum("judged").alias("judged"), F.sum("bad").alias("bad"))
        if known is not None:
            groups = groups.join(known, kept[:-1])
            share = F.col("share")
        weight = prior_weight(groups, share)
        new = (F.col("bad") + weight * share) / (F.col("judged") + weight)
        known = groups.select(*kept, new.alias("share"), (F.col("judged") + weight + 1).alias("size"))
        known = known if level == "host" else known.drop("size")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("size"))
    return known.select("host", F.col("share").alias("bad_share"),
                        (F.col("share") - DEVIATIONS * deviation).alias("least_bad"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", bad: str = "bad",
               suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``bad_share`` and ``verdict`` (allow or block) to every page.

    The longest fitting rule decides.  Without one, a page is blocked if the
    lower bound of its host's share of bad pages is over ``MOST_BAD``; a host
    that nobody judged is allowed unless its domain or suffix is that bad.
    ``suffixes`` tells where registered domains begin (:func:`domain_and_suffix`);
    under a suffix that it lacks, all sites count as one domain.

    A NULL url, or one without ``://``, has an empty host and path; such pages
    share a reputation.  Repeated rows are judged alike and count each time; an
    empty table stays empty.  Input columns with the names of new ones are replaced.
    """
    parts = pages.drop("rule", "verdict", "bad_share").withColumns(
        {"host": F.coalesce(host_of(F.col(url)), F.lit("")), "path": F.coalesce(path_of(F.col(url)), F.lit(""))})
    known = host_reputation(parts.select("host", F.col(bad).alias("bad")), suffixes)
    judged = parts.join(known, "host", "left").withColumn("__rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("least_bad") > MOST_BAD, "block").otherwise("allow")
    return judged.select(*parts.columns, "bad_share", F.col("__rule.rule").alias("rule"),
                         F.coalesce("__rule.verdict", by_host).alias("verdict"))
