"""URL filtering: fixed rules first, then the reputation of the host.

Labelled pages say how often a host's pages are bad. Most hosts have few of
them, so a host's share is shrunk towards its registered domain's, that towards
its suffix's, and that towards the share of all pages. Each level is a beta
prior for the next; its strength is fitted to how much the shares at that level
differ (empirical Bayes). A host is blocked when even the lower bound of its
posterior share of bad pages is high next to that of all pages, so a host is never blocked for a page or two.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize
from .contamination import alphanumeric_words
from .text import free_name, let, lower_ascii

WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"
HIGHEST_RATIO = 4.0  # of an allowed host's odds of a bad page, at the lower bound, to those of all pages
OPENING_WORDS = 8  # of a text, by which pages showing it are known
OPENING = rf"\A[^{WORD}]*+(?:[{WORD}]++[^{WORD}]++){{{OPENING_WORDS - 1}}}[{WORD}]++"
# Suffixes of several labels under which anyone can register a domain; pass a fuller list where it matters.
PUBLIC_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "co.kr",
    "com.cn", "com.tw", "com.hk", "com.sg", "co.in", "co.id", "co.za", "com.br", "com.ar", "com.mx", "com.tr", "co.il",
)
BOUND_WIDTH = 2.0  # standard deviations from the posterior mean to the bound


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (host and path, such as ``example.com/en/``) that fits, or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def opening_of(text: Column) -> Column:
    """A hash of the first OPENING_WORDS words of a text; null when it has fewer."""
    start = F.regexp_extract(F.coalesce(text, F.lit("")), OPENING, 0)
    return let(start, lambda found: F.when(found != "", F.xxhash64(alphanumeric_words(found))))


def labelled_pages(pages: DataFrame, openings: DataFrame) -> DataFrame:
    """``(host, is_bad)`` of each of ``pages`` (``url``, ``html``) with a paragraph that opens like a labelled text.

    ``openings`` has a row per text: ``opening``, as ``opening_of`` gives it, and ``is_bad``; rows with a null are ignored.
    A page is bad when any of its paragraphs opens like texts that are mostly bad.
    """
    known = openings.filter("is_bad is not null and opening is not null")
    known = known.groupBy("opening").agg((F.avg(F.col("is_bad").cast("int")) > 0.5).alias("is_bad"))
    paragraphs = F.filter(F.split(F.coalesce("html", F.lit("")), "(?i)<p(?=[ >])[^<>]*+>"), lambda _, i: i > 0)
    shown = F.transform(paragraphs, lambda p: opening_of(F.regexp_replace(p, "<[^<>]*+>|&[#a-zA-Z0-9]++;", " ")))
    shown = pages.select(F.monotonically_increasing_id().alias("page"), host_of(F.col("url")).alias("host"), shown.alias("openings"))
    shown = materialize(shown, "page-openings").select("page", "host", F.explode(F.array_distinct("openings")).alias("opening"))
    return shown.join(known, "opening").groupBy("page", "host").agg(F.max("is_bad").alias("is_bad")).drop("page")


def site_of(host: Column) -> Column:
    """``host`` without its port, so that all ports of a host share one reputation."""
    return F.regexp_replace(host, ":[0-9]*$", "")


def _suffix_labels(labels: Column, public_suffixes: Iterable[str]) -> Column:
    """How many of a host's last ``labels`` make up its public suffix."""
    found = F.lit(1)
    by_length = sorted({(s.count(".") + 1, s) for s in public_suffixes})
    for length, group in groupby(by_length, key=lambda pair: pair[0]):
        last = F.array_join(F.slice(labels, F.greatest(F.size(labels) - length + 1, F.lit(1)), length), ".")
        found = F.when(last.isin([s for _, s in group]), length).otherwise(found)
    return found


def _shrunk(groups: DataFrame) -> DataFrame:
    """``groups`` with ``weight`` and ``weighted_bad``: the pages behind their posterior share, the prior's included.

    ``groups`` counts ``bad`` of ``pages`` and names the ``prior`` share. The prior's
    strength comes from the method of moments: the less the groups' shares spread
    beyond what drawing pages alone explains, the more pages it is worth.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    seen, by_chance, most = (
        groups.filter("pages > 1")
        .agg(
            F.sum(F.col("pages") * (F.col("bad") / F.col("pages") - F.col("prior")) ** 2),
            F.sum(spread),
            F.sum(F.col("pages") * spread),
        )
        .first()
    )
    # Share of the greatest possible variance that lies between groups, kept away from 0 and 1.
    between = (seen - by_chance) / max(most - by_chance, 1e-9) if seen is not None else 0.5
    strength = 1 / min(max(between, 0.01), 0.5) - 1
    return groups.withColumns(
        {"weight": F.col("pages") + F.lit(strength), "weighted_bad": F.col("bad") + F.lit(strength) * F.col("prior")}
    )


def _with_prior(groups: DataFrame, parents: DataFrame, name: str) -> DataFrame:
    """``groups`` with their parent's posterior share as ``prior``, leaving out what the group itself added to it."""
    above = parents.select(name, F.col("weight").alias("above"), F.col("weighted_bad").alias("above_bad"))
    prior = (F.col("above_bad") - F.col("bad")) / (F.col("above") - F.col("pages"))
    return groups.join(above, name).withColumn("prior", prior).drop("above", "above_bad")


def host_reputation(labelled: DataFrame, public_suffixes: Iterable[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """``(host, pages, bad, mean, lower, overall)`` for every host of ``labelled`` (columns ``host`` and ``is_bad``).

    ``mean`` is the posterior share of bad pages, ``lower`` its lower bound and ``overall`` the share of all pages.
    Hosts are named without their ports. A registered domain is the label before the public suffix, with that suffix.
    Rows with a null in either column are ignored; an empty host is a host like any other.
    """
    labels = F.split("host", "\\.")
    first = F.size(labels) - F.col("suffix_labels") + 1
    hosts = (
        labelled.filter("host is not null and is_bad is not null")
        .groupBy(site_of(F.col("host")).alias("host"))
        .agg(F.count("*").alias("pages"), F.sum(F.col("is_bad").cast("int")).alias("bad"))
        .withColumn("suffix_labels", _suffix_labels(labels, public_suffixes))
        .withColumn("domain", F.array_join(F.slice(labels, F.greatest(first - 1, F.lit(1)), F.size(labels)), "."))
        .withColumn("suffix", F.array_join(F.slice(labels, F.greatest(first, F.lit(1)), F.size(labels)), "."))
        .drop("suffix_labels")
    )
    hosts = materialize(hosts, "hosts")
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    pages, bad = suffixes.agg(F.sum("pages"), F.sum("bad")).first()
    overall = (float(bad or 0) + 1) / (float(pages or 0) + 2)
    suffixes = _shrunk(suffixes.withColumn("prior", F.lit(overall)))
    domains = _shrunk(_with_prior(domains, suffixes, "suffix"))
    known = _shrunk(_with_prior(hosts.drop("suffix"), domains, "domain"))
    known = known.withColumn("mean", F.col("weighted_bad") / F.col("weight"))
    deviation = F.sqrt(F.greatest(F.col("mean") * (1 - F.col("mean")), F.lit(0.0)) / (F.col("weight") + 1))
    return known.select("host", "pages", "bad", "mean", (F.col("mean") - BOUND_WIDTH * deviation).alias("lower"), F.lit(overall).alias("overall"))


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    allow: list[str],
    block: list[str],
    url_column: str = "url",
    public_suffixes: Iterable[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``bad_share``, its host's posterior mean.

    The longest matching rule decides; without one, a host is blocked when its
    lower bound exceeds the share of all pages by HIGHEST_RATIO in odds, and hosts without labelled pages are allowed.
    Null urls and urls without ``://`` have an empty host and path. Columns of ``pages`` with
    one of these names are replaced; every row stays.
    """
    judged = pages.withColumn("host", host_of(F.col(url_column))).withColumn("path", path_of(F.col(url_column)))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block])).drop("bad_share", "is_high")
    lower, overall = F.col("lower"), F.col("overall")
    is_high = lower * (1 - overall) > HIGHEST_RATIO * overall * (1 - lower)
    site = free_name(judged, "site")
    known = host_reputation(labelled, public_suffixes)
    reputation = materialize(known.select(F.col("host").alias(site), F.col("mean").alias("bad_share"), is_high.alias("is_high")), "reputation")
    by_rule = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow")
    by_host = F.when(F.col("is_high"), "block").otherwise("allow")
    judged = judged.withColumn(site, site_of(F.col("host"))).join(reputation, site, "left")
    return judged.withColumn("verdict", F.coalesce(by_rule, by_host)).drop(site, "is_high")
