"""URL filter: editors' rules, and for all other pages the reputation of their host.

Some pages of a host have a known outcome, good or bad.  A host's share of bad
pages is estimated from these by empirical Bayes: its prior is the estimate
for its registered domain, whose prior is that of its suffix, whose prior is
the share among all pages.  How strongly each level holds to the one above is
learned from how much the shares differ in the data, so a host with few known
pages is judged mostly by its surroundings, and one with many by its own.

A page is blocked only if even a low estimate of its host's bad share is too
high: the posterior mean less some of its standard deviations.

All steps are Spark expressions.  Pages are reduced to one row per host before
anything is shuffled, and the Spark driver sees one row of sums per level.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.texts import stored

# Second-level labels under which countries register domains, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gob", "gov", "gouv", "net", "or", "org")

STRENGTH = 10.0  # known pages that a prior counts for where the data do not tell
STRENGTHS = (1.0, 1000.0)  # bounds on what they may tell


@dataclass(frozen=True)
class Rule:
    """A verdict (``allow`` or ``block``) on all pages below ``address``: a host and the start of a path."""

    address: str
    verdict: str

    @property
    def host(self) -> str:
        return self.address.partition("/")[0]

    @property
    def path(self) -> str:
        return self.address[len(self.host) :]


RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The ending under which a host's domain is registered; a numeric address is its own."""
    second = "|".join(SECOND_LEVEL)
    name = F.regexp_extract(host, rf"(?:^|\.)((?:(?:{second})\.[a-z]{{2}}|[^.:]+)\.?)(?::[0-9]*)?$", 1)
    return F.when(host.rlike(r"^[0-9.]+(?::[0-9]*)?$"), host).otherwise(name)


def domain_of(host: Column) -> Column:
    """The registered domain: a host's suffix and the label before it."""
    suffix = suffix_of(host)
    bare = F.regexp_replace(host, r":[0-9]*$", "")
    before = F.regexp_extract(F.left(bare, F.greatest(F.length(bare) - F.length(suffix), F.lit(0))), r"([^.]+)\.$", 1)
    return F.when(before == "", suffix).otherwise(F.concat_ws(".", before, suffix))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains if the path starts with its path.
    Of equally long rules the one with the longer host counts.
    """
    none = F.lit(None).cast("struct<rule:string,verdict:string>")

    def add(rest: Column, rule: Rule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        return F.when(fits, F.struct(F.lit(rule.address).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(rest)

    return reduce(add, sorted(rules, key=lambda r: (len(r.address), len(r.host))), none)


def _totals(groups: DataFrame, by: str) -> DataFrame:
    """Known and bad pages per ``by``, with sums that tell how much the shares of its groups differ."""
    known = F.when(F.col("known") > 0, F.col("known"))
    return groups.groupBy(by).agg(
        F.sum("known").alias("known"), F.sum("bad").alias("bad"), F.count(known).alias("groups"),
        F.sum(F.col("known") * F.col("known")).alias("squares"), F.sum(F.col("bad") * F.col("bad") / known).alias("bad_squares"),
    )


def _strength(totals: DataFrame) -> float:
    """Known pages that a prior counts for, by the method of moments.

    Beyond the scatter that chance gives to groups with a common share, shares
    differ by a part of the variance; the smaller that part, the stronger the
    prior.
    """
    share = F.col("bad") / F.col("known")
    variance = share * (1 - share)
    scatter, by_chance, by_group = totals.where("groups > 1").agg(
        F.sum(F.coalesce("bad_squares", F.lit(0.0)) - F.col("known") * share * share),
        F.sum(variance * (F.col("groups") - 1)),
        F.sum(variance * (F.col("known") - F.col("squares") / F.col("known"))),
    ).first()
    if scatter is None or by_group <= by_chance:
        return STRENGTH
    part = (scatter - by_chance) / (by_group - by_chance)
    low, high = STRENGTHS
    return high if part <= 0 else min(high, max(low, 1 / part - 1))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """The estimated share of bad pages of every host.

    ``outcomes`` has a row per page with ``host`` and ``bad`` (true, false, or
    null if not known).  Returns ``host``, ``known`` (pages with a known
    outcome), ``bad_share`` (posterior mean, 0 to 1) and ``deviation`` (its
    standard deviation).  Where nothing at all is known the share is a half.
    """
    counted = outcomes.groupBy("host").agg(F.count("bad").alias("known"), F.count_if("bad").alias("bad"))
    hosts = stored(counted.select("*", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix")), "hosts")
    domains = _totals(hosts, "domain").withColumn("suffix", suffix_of(F.col("domain")))
    suffixes = _totals(domains, "suffix").withColumn("all", F.lit("all"))
    everything = _totals(suffixes, "all")

    known, bad = everything.select("known", "bad").first() or (0, 0)
    share = F.lit(((bad or 0) + 1) / ((known or 0) + 2))
    strength = _strength(everything)
    estimated = suffixes.select("suffix", ((share * strength + F.col("bad")) / (strength + F.col("known"))).alias("suffix_share"))
    strength = _strength(suffixes)
    estimated = domains.join(estimated, "suffix").select(
        "domain", ((F.col("suffix_share") * strength + F.col("bad")) / (strength + F.col("known"))).alias("domain_share")
    )
    strength = _strength(domains)
    weight = strength + F.col("known")
    mean = (F.col("domain_share") * strength + F.col("bad")) / weight
    return hosts.join(estimated, "domain").select("host", "known", mean.alias("bad_share"), F.sqrt(mean * (1 - mean) / (weight + 1)).alias("deviation"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, most_bad: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Which pages to keep, judged by their URL.

    The longest of ``rules`` that fits decides (see ``rule_for``).  What the
    rules say about a host's pages are also the known outcomes from which its
    reputation is estimated.  A page without a rule is blocked if its host's
    bad share, less ``deviations`` standard deviations, exceeds ``most_bad``.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``,
    ``rule`` (or null), ``verdict`` (``allow`` or ``block``) and ``bad_share``,
    the host's estimate.  A URL that is null or has no ``://`` has an empty
    host and path; such pages share one reputation.  Repeated rows stay and
    count each time.  Other columns are not read.
    """
    url = F.col("url")
    placed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = placed.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    reputations = host_reputations(ruled.select("host", (F.col("found.verdict") == "block").alias("bad")))
    low = F.col("bad_share") - deviations * F.col("deviation")
    return ruled.join(reputations, "host", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(low > most_bad, "block").otherwise("allow")).alias("verdict"), "bad_share",
    )
