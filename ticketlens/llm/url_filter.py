"""URL filtering: explicit rules first, then the reputation of the page's host.

A host's reputation is the share of its pages with a bad outcome, estimated by
empirical Bayes. The suffix (``org``) shrinks towards all pages, the registered domain
(``example.org``) towards its suffix, and the host towards its domain, each through a
beta-binomial prior. Suffixes can have two parts (``co.uk``). How strongly a level shrinks is itself estimated, from how much the
groups of that level differ beyond chance. A host is blocked only when the lower
posterior bound of its bad share is over the limit, so a host with few pages is not
blocked on thin evidence.

Everything is DataFrame aggregation: one row per host and task is shuffled, however
many pages a host has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import LOWER, UPPER, whole


# Under a country's two letters, names are registered below these labels, as in example.co.uk or example.com.br.
# Suffixes that only one country has, such as me.uk, are not listed: their second part counts as the domain's name.
SECOND_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "mil", "ne", "net", "or", "org")


@dataclass(frozen=True)
class Rule:
    """``verdict`` ('block' or 'allow') for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule], value: str = "name") -> Column:
    """The name (or verdict) of the longest rule that fits, else NULL. Ties go to the first in name order.
    The rules are written into the plan, so this is for short lists."""
    out = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name), reverse=True)[::-1]:
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        out = F.when(fits, F.lit(getattr(r, value))).otherwise(out)
    return out


def junk_page(html: Column | str) -> Column:
    """A page's outcome: 1 when over a tenth of its words carry runs of symbols, or it has no visible word."""
    shown = F.regexp_replace(whole(html), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = F.regexp_count(shown, F.lit(r"\S+"))
    noisy = F.regexp_count(shown, F.lit(r"[#*$%&|!]{2,}|\|"))
    return (noisy * 10 >= words).cast("int")


def _strength(groups: DataFrame) -> DataFrame:
    """One row with ``m``, the prior's weight in pages: 1 / r - 1 for the intraclass correlation r
    of the groups' outcomes (columns ``n`` and ``bad``), by analysis of variance."""
    n, bad = F.col("n").cast("double"), F.col("bad").cast("double")
    sums = groups.agg(
        F.count("*").alias("k"), F.sum(n).alias("t"), F.sum(bad).alias("b"), F.sum(n * n).alias("nn"), F.sum(bad * bad / n).alias("bb")
    )
    between = (F.col("bb") - F.col("b") * F.col("b") / F.col("t")) / F.greatest(F.col("k") - 1, F.lit(1))
    within = (F.col("b") - F.col("bb")) / F.greatest(F.col("t") - F.col("k"), F.lit(1.0))
    size = (F.col("t") - F.col("nn") / F.col("t")) / F.greatest(F.col("k") - 1, F.lit(1))
    below = between + (size - 1) * within
    r = F.when(below > 0, (between - within) / below)
    # Groups that differ no more than by chance, or a single group, shrink almost wholly.
    # A prior weighs one page at least, so a single page never decides.
    return sums.select((1 / F.least(F.greatest(F.coalesce(r, F.lit(0.0)), F.lit(1e-4)), F.lit(0.5)) - 1).alias("m"))


def reputations(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior ``bad_share`` of each ``host`` and its lower bound ``bad_at_least``, from rows of
    ``host`` and ``bad`` (0 or 1; NULL: no outcome). Empty hosts are judged by all pages together."""
    hosts = outcomes.where(F.col("bad").isNotNull()).groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    two_part = F.col("host").rlike(rf"(^|\.)({'|'.join(SECOND_LABELS)})\.[a-z]{{2}}(:\d*)?$")

    def last(labels: int) -> Column:
        return F.when(two_part, F.substring_index("host", ".", -labels - 1)).otherwise(F.substring_index("host", ".", -labels))

    hosts = hosts.withColumns({"domain": last(2), "suffix": last(1)})
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("s"))

    def shrunk(prior: Column, m: Column) -> Column:
        return (F.col("bad") + prior * m) / (F.col("n") + m)

    suffixes = suffixes.select("suffix", shrunk(overall.scalar(), _strength(suffixes).scalar()).alias("_suffix"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(F.col("_suffix"), _strength(domains).scalar()).alias("_domain"))
    m = _strength(hosts).scalar()
    share, weight = F.col("bad_share"), F.col("n") + F.col("_m") + 1
    return (
        hosts.withColumn("_m", m)
        .join(domains, "domain")
        .withColumn("bad_share", shrunk(F.col("_domain"), F.col("_m")))
        .select("host", "n", "bad_share", F.greatest(share - z * F.sqrt(share * (1 - share) / weight), F.lit(0.0)).alias("bad_at_least"))
    )


def judge(pages: DataFrame, rules: Sequence[Rule], bad: Column | None = None, limit: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page row.

    ``bad`` is the page's outcome (by default ``junk_page`` of its HTML). A fitting rule
    decides; other pages are blocked when their host's bad share is surely over ``limit``.
    NULL or malformed URLs have an empty host and path, and so fit no rule.
    """
    url = F.col("url")
    rows = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    outcomes = pages.select(host_of(url).alias("host"), (junk_page("html") if bad is None else bad).alias("bad"))
    poor = reputations(outcomes).where(F.col("bad_at_least") > limit).select(F.col("host").alias("_poor"))
    host, path = F.col("host"), F.col("path")
    own = F.when(F.col("_poor").isNotNull(), "block").otherwise("allow")
    return rows.join(poor, host == F.col("_poor"), "left").select(
        "page_id", "host", "path",
        fitting_rule(host, path, rules).alias("rule"),
        F.coalesce(fitting_rule(host, path, rules, "verdict"), own).alias("verdict"),
    )
