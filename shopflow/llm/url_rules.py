"""URL verdicts from host rules and, where none fits, from host reputation.

A rule names a host and a path prefix; it covers the host's subdomains, and the
longest fitting rule wins. Pages with a known outcome give every host a record
of good and bad pages. Few pages say little about a host, so its record is
shrunk towards its registered domain, that one's towards the public suffix, and
that one's towards all pages: each level is the beta prior of the next, and
weighs the more the less its children differ. A host is blocked when even the lower bound of its share of bad pages is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import saved
from shopflow.operators.joins import join_small

# Pages a parent level weighs in the record of its children where no two children can be compared.
PRIOR_PAGES = 20.0
# Bounds of the weight learnt from children: a uniform prior's, and that of a level whose children do not differ.
LEAST_PAGES, MOST_PAGES = 2.0, 10_000.0
# Public suffixes of two labels under which anyone can register a domain.
LONG_SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in {
    "uk": "co org me ltd plc net ac gov sch nhs", "au": "com net org edu gov id asn", "nz": "co net org ac govt geek school", "za": "co org net ac gov web",
    "jp": "co or ne ac go ed gr lg ad", "kr": "co or ne re pe go ac", "in": "co net org firm gen ind ac edu gov", "id": "co or web ac sch go my",
    "il": "co org net ac gov muni", "th": "co or in ac go net", "ke": "co or ne ac go", "br": "com net org gov edu art blog eco", "cn": "com net org gov edu ac",
    "tw": "com net org gov edu idv", "hk": "com net org gov edu idv", "sg": "com net org gov edu per", "my": "com net org gov edu name",
    "tr": "com net org gov edu web gen bel", "mx": "com net org gob edu", "ar": "com net org gob edu int", "co": "com net org gov edu nom",
    "pe": "com net org gob edu nom", "ve": "com net org gob edu co", "ua": "com net org gov edu in kiev", "pl": "com net org gov edu info waw",
    "ph": "com net org gov edu", "pk": "com net org gov edu", "vn": "com net org gov edu", "ng": "com net org gov edu", "eg": "com net org gov edu",
    "sa": "com net org gov edu", "bd": "com net org gov edu", "at": "co or ac gv", "hu": "co org info", "es": "com nom org gob edu",
}.items() for kind in kinds.split())
# Standard deviations between the posterior mean and its lower bound.
BOUND_DEVIATIONS = 1.64
BLOCK_ABOVE = 0.5


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Text between the first :// and the path, query or fragment, A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest fitting rule, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_levels(host: Column) -> dict[str, Column]:
    """Public suffix (last label, or two that form one) and registered domain (one label more) of a host."""
    two = F.substring_index(host, ".", -2)
    long = two.isin(*LONG_SUFFIXES)
    return {"suffix": F.when(long, two).otherwise(F.substring_index(host, ".", -1)),
            "domain": F.when(long, F.substring_index(host, ".", -3)).otherwise(two)}


def prior_pages(children: DataFrame, parent: list[str], bad: str, known: str) -> float:
    """Pages that a parent's share weighs for its children: the beta-binomial strength, by moments.

    Compares how far the children's shares lie from their own parent's with what chance alone gives.
    """
    k, n = F.col(bad).cast("double"), F.col(known).cast("double")
    groups = children.where(n > 0).groupBy(*parent).agg(F.sum(k).alias("k"), F.sum(n).alias("n"), F.count("*").alias("m"),
                                                        F.sum(k * k / n).alias("kk"), F.sum(n * n).alias("nn"))
    between, within, spread, free, pages = groups.agg(
        F.sum(F.expr("kk - k * k / n")), F.sum(F.expr("k - kk")), F.sum(F.expr("n - nn / n")), F.sum(F.expr("m - 1")), F.sum(F.expr("n - m"))).first()
    if not free or not pages or between + within <= 0:
        return PRIOR_PAGES
    between, within, size = between / free, within / pages, spread / free
    # (1 - r) / r of the correlation r between pages of one child.
    return min(MOST_PAGES, max(LEAST_PAGES, size * within / (between - within))) if between > within else MOST_PAGES


def reputation(pages: DataFrame) -> DataFrame:
    """(host, bad_share, low) from ``pages`` with host and ``bad`` (true, false or null if unknown).

    Every host gets a row, those without a known outcome the estimate of their
    domain. ``low`` is the lower bound of the share. Without any known outcome
    the share is one half of nothing: 0.5 with a wide bound.
    """
    bad, known = F.sum(F.col("bad").cast("int")), F.count("bad")
    # Stored, as every level below starts from it.
    hosts = saved(pages.groupBy("host").agg(F.coalesce(bad, F.lit(0)).alias("bad"), known.alias("known")), "hosts").withColumns(host_levels(F.col("host")))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("bad").alias("domain_bad"), F.sum("known").alias("domain_known"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_bad").alias("suffix_bad"), F.sum("domain_known").alias("suffix_known"))
    host_prior = prior_pages(hosts, ["domain"], "bad", "known")
    domain_prior = prior_pages(domains, ["suffix"], "domain_bad", "domain_known")
    suffix_prior = prior_pages(suffixes, [], "suffix_bad", "suffix_known")
    total = suffixes.agg(F.coalesce(F.sum("suffix_bad"), F.lit(0)).alias("b"), F.coalesce(F.sum("suffix_known"), F.lit(0)).alias("n")).first()

    def shrunk(bad: str, known: str, prior: Column, pages: float) -> Column:
        return (F.col(bad) + pages * prior) / (F.col(known) + pages)

    suffixes = suffixes.select("suffix", shrunk("suffix_bad", "suffix_known", F.lit((total["b"] + 1) / (total["n"] + 2)), suffix_prior).alias("suffix_share"))
    domains = join_small(domains, suffixes, "suffix").select("domain", shrunk("domain_bad", "domain_known", F.col("suffix_share"), domain_prior).alias("domain_share"))
    mean = shrunk("bad", "known", F.col("domain_share"), host_prior)
    deviation = F.sqrt(mean * (1 - mean) / (F.col("known") + host_prior + 1))
    return join_small(hosts, domains, "domain").select("host", mean.alias("bad_share"), (mean - BOUND_DEVIATIONS * deviation).alias("low"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url", bad: str | None = None) -> DataFrame:
    """(key, host, path, rule, verdict, bad_share) for every row of ``pages``.

    ``bad`` names a boolean column with known page outcomes. Without it the
    rules' own verdicts are the outcomes, so that a host of which many pages
    are blocked loses its other pages too. A url that is null or has no ://
    has an empty host and path, fits no rule and is judged like a host of its own.
    """
    rows = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                        (F.col(bad) if bad else F.lit(None)).cast("boolean").alias("known"))
    rows = rows.withColumn("found", best_rule(F.col("host"), F.col("path"), rules))
    outcome = F.col("known") if bad else F.col("found.verdict") == "block"
    hosts = reputation(rows.select("host", outcome.alias("bad")))
    judged = join_small(rows, hosts, "host", "left")
    verdict = F.coalesce("found.verdict", F.when(F.col("low") > BLOCK_ABOVE, "block").otherwise("allow"))
    return judged.select(F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "bad_share")
