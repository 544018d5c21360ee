"""URL filtering by explicit rules, falling back to empirical-Bayes host reputation.

The good-page rate follows a three-level hierarchical beta-binomial model: a host varies around its
registered domain, a domain around its suffix, and a suffix around the whole crawl. The variance at
each level is estimated from the labels, so a host with few labelled pages is shrunk towards its
parent, while one with many is scored mostly on its own labels.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from reviewlake.llm import tasks
from reviewlake.llm.expressions import ascii_lower
from reviewlake.llm.tables import settle, unpack_row, pack_row
from reviewlake.sources.extracts import read_extract_all_columns

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Any top-level domain is also treated as a suffix.
COMPOUND_SUFFIXES = tuple("""
    ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr
    edu.au gov.uk net.au org.au org.uk
    """.split())

# Limits on a level's prior strength in pseudo-counts, and the default if it cannot be estimated.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 200.0

_GRID = np.linspace(-1, 1, 513)
_SITE_BATCH_SIZE = 256

_LEVELS = ["crawl", "suffix", "domain", "site"]
_URL_PARTS = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


CRAWL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_good_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``good_rate`` and ``good_rate_bound``.

    ``pages`` has a ``url``; ``outcomes`` has a ``url`` and a boolean ``good``. The longest matching
    rule applies, and block rules win ties. If no rule matches, a page is blocked when the upper
    posterior bound of its host's good-page rate is below ``min_good_rate``.

    A null url, or one without ``://``, has an empty host and path and no reputation, and is
    blocked. Null outcomes are ignored, and without any outcomes every host is allowed. Duplicate
    rows are kept and counted separately. Added columns replace input columns of the same name.
    """
    parsed = pages.select(pack_row(), _host().alias("host"), _url_part(2).alias("path"))
    parsed = parsed.withColumn("site", _normalize_host(col("host")))
    observations = outcomes.select(
        _normalize_host(_host()).alias("site"), "good"
    ).unionByName(parsed.select("site"), allowMissingColumns=True)
    sites = _with_upper_bound(site_reputation(observations, suffixes), confidence)
    scored = parsed.join(sites, "site", "left")

    rule = _longest_matching_rule(rules)
    bound = col("bound")
    reputation_verdict = when(bound >= min_good_rate, ALLOW).otherwise(BLOCK)
    return unpack_row(
        scored,
        host=col("host"),
        path=col("path"),
        rule=rule["name"],
        verdict=coalesce(rule["verdict"], reputation_verdict),
        good_rate=col("alpha") / (col("alpha") + col("beta")),
        good_rate_bound=bound,
    )


def site_reputation(
    observations: DataFrame, suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Compute the ``Beta(alpha, beta)`` posterior per ``site`` from rows with a nullable ``good``.

    Also returns the site's ``suffix``, ``domain``, labelled page count ``n`` and good count ``k``.
    """
    by_site = observations.filter(col("site") != "").groupBy("site")
    sites = by_site.agg(count("good").alias("n"), count_if("good").alias("k"))
    sites = settle(sites.withColumns(_site_hierarchy(col("site"), suffixes)))

    def sum_counts(keys: list[str]) -> DataFrame:
        return sites.groupBy(keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))

    posterior = _with_posterior(
        sum_counts(_LEVELS[:1]), mean=lit(0.5), strength=lit(2.0)
    )
    for depth in range(1, len(_LEVELS)):
        posterior = _shrink_to_parent(
            sum_counts(_LEVELS[: depth + 1]), posterior, _LEVELS[:depth]
        )
    return posterior.drop("crawl")


def _shrink_to_parent(
    children: DataFrame, parents: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute each child's posterior, shrunk towards its parent.

    A child's prior is its parent's posterior, widened by the variance among siblings. The child's
    own pages are excluded from the prior to avoid double counting.
    """
    parents = parents.select(*keys, struct("n", "k", "alpha", "beta").alias("parent"))
    joined = settle(children.join(parents, keys))
    prior_good = col("parent.alpha") - col("k")
    prior_total = col("parent.alpha") + col("parent.beta") - col("n")
    concentration = _estimate_concentration(joined)
    strength = concentration * prior_total / (concentration + prior_total + 1)
    return _with_posterior(joined, prior_good / prior_total, strength).drop("parent")


def _estimate_concentration(children: DataFrame) -> float:
    """Estimate the concentration of child rates around the parent rate (method of moments)."""
    n = col("n")
    k = col("k")
    total = col("parent.n")
    rate = col("parent.k") / total
    sampling_var = rate * (1 - rate) * (total - n) / (total - 1)
    excess_var, scale = (
        children.filter((n > 0) & (n < total))
        .agg(
            F.sum((k - n * rate) ** 2 / n - sampling_var), F.sum(sampling_var * (n - 1))
        )
        .first()
    )
    if not scale:
        return DEFAULT_STRENGTH
    correlation = max(excess_var / scale, 1 / (MAX_STRENGTH + 1))
    return round(max(1 / correlation - 1, MIN_STRENGTH), 6)


def _with_posterior(counts: DataFrame, mean: Column, strength: Column) -> DataFrame:
    n_good = col("k")
    n_bad = col("n") - col("k")
    return counts.withColumns(
        {"alpha": mean * strength + n_good, "beta": (1 - mean) * strength + n_bad}
    )


def _with_upper_bound(sites: DataFrame, confidence: float) -> DataFrame:
    """Add ``bound``, the upper credible bound on each site's good-page rate at ``confidence``."""
    tasks.ship_library(sites.sparkSession)

    @arrow_udf("double")
    def quantile(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        chunks = np.array_split(
            np.stack([alpha, beta]), len(alpha) // _SITE_BATCH_SIZE + 1, axis=1
        )
        return pa.array(
            np.concatenate([beta_quantile(*chunk, confidence) for chunk in chunks])
        )

    return sites.withColumn("bound", quantile("alpha", "beta"))


def beta_quantile(alpha: np.ndarray, beta: np.ndarray, level: float) -> np.ndarray:
    """Compute a quantile of each ``Beta(alpha, beta)`` by integrating its density over log-odds.

    The grid is fine at the mode and coarser in the tails, so it handles both the skewed posterior
    of a host with two labels and the narrow posterior of a host with millions.
    """
    a, b = alpha[:, None], beta[:, None]
    width = np.minimum(np.sqrt(1 / a + 1 / b), 1)
    steps = _GRID * np.arcsinh(8 + 20 / np.minimum(a, b) / width)
    log_odds = np.log(a / b) + width * np.sinh(steps)
    log_rate = -np.logaddexp(0, -log_odds)
    log_density = a * log_rate + b * (log_rate - log_odds)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.cosh(steps)
    cdf = (mass.cumsum(axis=1) - mass / 2) / mass.sum(axis=1, keepdims=True)
    return np.exp(
        [np.interp(level, probs, log_rates) for probs, log_rates in zip(cdf, log_rate)]
    )


def _url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _URL_PARTS, group), lit(""))


def _host() -> Column:
    return ascii_lower(_url_part(1))


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, none of which affects who owns the host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")


def _site_hierarchy(site: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """Return a site's hierarchy columns. Each IP address is its own domain with an empty suffix."""
    suffix_pattern = "|".join([*map(re.escape, suffixes), r"[^.]*+"])
    suffix = regexp_extract(site, rf"(?:^|\.)({suffix_pattern})\z", 1)
    domain = regexp_extract(site, rf"(?:^|\.)((?:[^.]*+\.)?(?:{suffix_pattern}))\z", 1)
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])\z")
    return {
        "crawl": lit(""),
        "suffix": when(is_ip_address, "").otherwise(suffix),
        "domain": when(is_ip_address, site).otherwise(domain),
    }


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page based on ``CRAWL_RULES`` and its host's reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page is good if
    that document is labelled good quality and not toxic.
    """
    pages = read_extract_all_columns(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(_url_part(2), r"/([0-9]++)(?:\.\w++|/)?\z", 1).try_cast(
        "long"
    )
    labels = read_extract_all_columns(spark, data_dir, "labels").select(
        "doc_id", ((col("quality") == 1) & (col("toxic") == 0)).alias("good")
    )
    outcomes = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    return classify_urls(pages, outcomes, CRAWL_RULES).drop("url")
