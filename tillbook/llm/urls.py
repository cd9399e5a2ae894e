"""URL filtering by explicit rules, falling back to learned host reputation.

Most hosts have few or no labelled pages, so estimates use a hierarchical beta prior. A host's prior
comes from the other hosts in its registered domain, and a domain's from the others in its suffix.
"""

from collections.abc import Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from tillbook.llm.shrinkage import pooled_rate, estimate_prior_strength, shrunk_rate
from tillbook.llm.tables import sanitize_text
from tillbook.operators.joins import null_safe_join
from tillbook.sources.scratch import materialize

# Common two-label public suffixes. For any other host, the suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    "ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn "
    "com.mx com.tr edu.au github.io gov.uk org.uk"
).split()

_LEVELS = ("suffix", "domain", "host")
_COUNT_COLUMNS = ("failures", "trials")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def url_host() -> Column:
    """Extract the ASCII-lowercased ``url`` host: from the first ``://`` to ``/``, ``?`` or ``#``."""
    host = regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower()).alias("host")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    z_score: float = 1.645,
    suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Assign a ``verdict`` of allow or block to every row of ``pages`` (page_id, url).

    The longest matching rule applies, with ties going to the first. If none matches, a page is
    blocked when its host's ``bad_rate_bound`` (``z_score`` standard deviations below the posterior
    mean ``bad_rate``) exceeds ``max_bad_rate``. ``outcomes`` has a ``url`` and a boolean ``bad``
    for each labelled page; rows with a null label or no host are ignored.

    The result also has page_id, ``host``, ``path`` and the matching ``rule``, or null. A null URL
    or one without ``://`` gets an empty host and path, and the reputation of an unknown host.
    Duplicate rows are each counted and classified, regardless of id. Other columns are ignored.
    Either table may be empty; without outcomes, only rules can block a page.
    """
    path = regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, 2).alias("path")
    parsed_pages = pages.select("page_id", url_host(), path)
    labelled = outcomes.select(url_host(), "bad").filter("host != ''")
    hosts = (
        labelled.unionByName(parsed_pages.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(F.count("bad").alias("trials"), count_if("bad").alias("failures"))
        .withColumns(_parent_domains(suffixes))
    )
    reputation = materialize(
        _estimate_reputation(materialize(hosts, "hosts"), z_score), "reputation"
    )

    host_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fallback = struct(
        lit(None).cast("string").alias("rule"), host_verdict.alias("verdict")
    )
    return (
        null_safe_join(parsed_pages, reputation, ["host"])
        .withColumn("decision", coalesce(*map(_apply_rule, sorted_rules), fallback))
        .select("page_id", "host", "path", "decision.*", "bad_rate", "bad_rate_bound")
    )


def _apply_rule(rule: Rule) -> Column:
    """Return the rule's name and verdict for matching rows, and null otherwise."""
    if rule.verdict not in ("allow", "block"):
        raise ValueError(f"a rule must allow or block: {rule}")
    host_matches = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    name = lit(rule.host + rule.path)
    verdict = lit(rule.verdict)
    return when(
        host_matches & col("path").startswith(rule.path),
        struct(name.alias("rule"), verdict.alias("verdict")),
    )


def _parent_domains(suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive a host's ``suffix`` and registered ``domain``. An IP is a domain with no suffix."""
    hostname = regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^[\d.]+$|^\[")
    num_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        candidates = [suffix for suffix in suffixes if suffix.count(".") + 1 == count]
        num_labels = when(
            substring_index(hostname, ".", -count).isin(candidates), count
        ).otherwise(num_labels)

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    return {
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(num_labels)),
        "domain": when(is_ip_address, hostname).otherwise(
            get_last_labels(num_labels + 1)
        ),
    }


def _estimate_reputation(hosts: DataFrame, z_score: float) -> DataFrame:
    """Estimate each host's posterior by aggregating counts bottom-up and applying priors top-down.

    Pages on the same host are not independent, so a host's contribution to its domain is limited
    by the prior strength, as is a domain's contribution to its suffix. The prior for a host or
    domain uses only its siblings (leave-one-out), so no outcome is counted twice.
    """
    hierarchy = hosts.select(*_LEVELS)
    groups = hosts
    strengths = {}
    for depth, level in reversed(list(enumerate(_LEVELS))):
        parent_keys = _LEVELS[:depth]
        strengths[level] = strength = estimate_prior_strength(
            groups.filter("trials > 0"), parent_keys
        )
        weight = (strength + 1) / (col("trials") + strength)
        stats = struct(*_COUNT_COLUMNS, weight.alias("weight")).alias(f"of_{level}")
        hierarchy = null_safe_join(
            hierarchy, groups.select(*parent_keys, level, stats), [*parent_keys, level]
        )
        groups = groups.groupBy(*parent_keys).agg(
            *(F.sum(weight * col(c)).alias(c) for c in _COUNT_COLUMNS)
        )

    rate = lit(pooled_rate(groups))
    for level, child in zip_longest(_LEVELS, _LEVELS[1:]):
        failures, trials = (col(f"of_{level}.{column}") for column in _COUNT_COLUMNS)
        if child:
            failures -= col(f"of_{child}.weight") * col(f"of_{child}.failures")
            trials -= col(f"of_{child}.weight") * col(f"of_{child}.trials")
        rate = shrunk_rate(failures, trials, rate, strengths[level])

    stddev = sqrt(F.abs(rate * (1 - rate)) / (trials + strengths["host"] + 1))
    lower_bound = greatest(rate - z_score * stddev, lit(0.0))
    return hierarchy.select(
        "host",
        F.round(rate, 6).alias("bad_rate"),
        F.round(lower_bound, 6).alias("bad_rate_bound"),
    )
