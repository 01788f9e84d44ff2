"""Judging urls by fixed rules and by the reputation of their hosts.

Labelled pages give each host a number of good and bad outcomes. Hosts have few,
so their rates are shrunk: the suffix is the prior of the registered domains
below it, and a domain that of its hosts. How strongly a level's prior counts is
estimated from how much the rates of that level differ. A page is blocked where
the lower bound of its host's posterior rate of bad pages exceeds a limit.

Defined cases: a null url, or one without ``://``, has an empty host and path and
shares the reputation of all such pages. Null labels count for nothing; without
labels nothing is blocked except by rules. Several labels of a page all count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.sources.tables import read_any


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and for paths that start alike."""

    verdict: str
    host: str
    path: str


# The rules of the crawl: whole suffixes, and sections of single sites.
RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Suffixes of two parts under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp", "or.jp",
                 "co.nz", "co.za", "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.kr")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def suffix_of(host: Column) -> Column:
    """The public suffix: the last part of a host, or its last two where those are one suffix."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*LONG_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and the part before it."""
    return F.when(F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2))


def _strength(groups: DataFrame, most: float = 1_000.0) -> float:
    """How many outcomes a level's prior is worth, by the moments of its beta-binomial counts.

    ``groups`` has counts ``n`` and ``bad`` and the prior mean ``prior``. Rates
    that differ no more than chance allows give the most.
    """
    p, n = F.col("prior"), F.col("n")
    row = groups.where("n > 0 AND prior > 0 AND prior < 1").agg(
        F.sum((F.col("bad") - n * p) ** 2 / (p * (1 - p))), F.sum(n), F.sum(n * (n - 1))).first()
    if not row[2]:
        return most
    correlation = max((row[0] - row[1]) / row[2], 1 / (most + 1))
    return max(1.0, 1 / min(correlation, 0.999) - 1)


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """From rows (host, bad 0/1 or null) to one row per host with its posterior rate of bad pages and lower bound."""
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = hosts.withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))})
    total = hosts.agg(F.sum("n"), F.sum("bad")).first()
    level = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).withColumn(
        "prior", F.lit(total[1] / total[0] if total[0] else 0.0))

    def shrunk(groups: DataFrame, strength: float) -> Column:
        return (F.col("bad") + F.col("prior") * strength) / (F.col("n") + strength)

    level = level.select("suffix", shrunk(level, _strength(level)).alias("prior"))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).join(level, "suffix")
    domains = domains.select("domain", shrunk(domains, _strength(domains)).alias("prior"))
    hosts = hosts.join(domains, "domain")
    strength = _strength(hosts)
    rate = shrunk(hosts, strength)
    spread = F.sqrt(rate * (1 - rate) / (F.col("n") + strength + 1))
    return hosts.select("host", "n", "bad", rate.alias("rate"), F.greatest(F.lit(0.0), rate - deviations * spread).alias("bound"))


def judge_pages(pages: DataFrame, labels: DataFrame, rules: tuple[Rule, ...] = RULES, max_bad: float = 0.25) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict, rate, bound) of pages (page_id, url), from labels (page_id, bad)."""
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    outcomes = parsed.select("page_id", "host").join(labels.select("page_id", "bad"), "page_id", "left").select("host", "bad")
    judged = parsed.join(host_reputation(outcomes), "host")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    earned = F.when(F.col("bound") > max_bad, "block").otherwise("allow")
    return judged.withColumn("match", rule).select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", earned).alias("verdict"), "rate", "bound")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page; pages share their ids with the labelled documents."""
    labels = read_any(spark, data_dir, "labels")
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")
    return judge_pages(read_any(spark, data_dir, "pages"), labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")))
