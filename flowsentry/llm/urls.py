"""URL filtering: explicit allow/block rules first, then host reputation.

Reputation uses a hierarchical beta-binomial model. A host's bad-page rate has a prior centred on the
rate of its registered domain, which shrinks towards that of its public suffix, and in turn towards
the crawl-wide rate. Each prior's strength is estimated from the data (empirical Bayes). A new host thus
inherits its domain's reputation, and a few bad pages block a host only if between-host variance is high.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame

from flowsentry.functions.sql import array, is_in, literal, struct
from flowsentry.llm.expressions import ascii_lower, digest, let
from flowsentry.llm.frames import pack_row, checkpoint_and_release_shuffles, unpack_row
from flowsentry.operators.frames import broadcast_if_small, extend, aggregate_by

# Common two-label public suffixes. For any other host, the suffix is the last label.
TWO_LABEL_SUFFIXES = tuple("""
    ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.co com.mx com.tr
    gov.uk org.uk blogspot.com github.io wordpress.com
    """.split())

_HOST_AND_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")
_HOST_CLEANUP_PATTERN = literal(r"\A.*@|\.?(?::[0-9]*)?\z")
_IP_ADDRESS_PATTERN = literal(r"\A(?:[0-9.]+|\[.*\])\z")
_LEVELS = ("suffix", "domain", "host")
# Lower and upper bounds on prior strength, as pseudo-counts of pages.
_WEAKEST, _STRONGEST = 1.0, 1000.0


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` paths with the prefix ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host if its bad-page rate exceeds ``max_bad_share`` with probability ``confidence``."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def evaluate_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and host reputation columns to pages with a ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows,
    up to ``?`` or ``#``. A URL that is null or lacks ``://`` gets an empty host and path, and the empty host
    is scored like any other. The longest matching rule applies, with ``block`` winning ties. If none matches,
    ``rule`` is null and the verdict is based on ``compute_host_reputations`` over ``outcomes``; with no
    outcomes, all such pages are allowed.
    """
    all_urls = outcomes.select("url", "is_bad").unionByName(
        pages.selectExpr("url", "CAST(NULL AS BOOLEAN) AS is_bad")
    )
    reputations = compute_host_reputations(all_urls, policy).selectExpr(
        f"{digest('host')} AS key", "bad_share", "bad_share_floor"
    )
    parsed_pages = extend(
        pack_row(pages, host=_extract_host("url"), path=_extract_url_part("url", 2)),
        key=digest("host"),
        fit=_match_longest_rule(rules),
    )
    # If the reputations are too large to broadcast, adaptive query execution handles the skew from large hosts.
    joined = parsed_pages.join(
        broadcast_if_small(checkpoint_and_release_shuffles(reputations)), "key", "left"
    )
    reputation_verdict = (
        f"if(bad_share_floor > {literal(policy.max_bad_share)}, 'block', 'allow')"
    )
    return unpack_row(
        joined,
        host="host",
        path="path",
        rule="fit.rule",
        verdict=f"coalesce(fit.verdict, {reputation_verdict})",
        bad_share="bad_share",
        bad_share_floor="bad_share_floor",
    )


def compute_host_reputations(
    outcomes: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Score each host from rows of ``url`` and ``is_bad`` (null if unknown). Rows are not deduplicated.

    ``bad_share`` is the mean of the posterior Beta(``alpha``, ``beta``) and ``bad_share_floor`` its
    lower credible bound. A host's prior uses only the other pages of its domain and suffix, to avoid
    double counting.
    """
    host_outcomes = outcomes.selectExpr(f"{_extract_host('url')} AS host", "is_bad")
    host_counts = aggregate_by(
        host_outcomes, ["host"], n_host="count(is_bad)", bad_host="count_if(is_bad)"
    )
    hosts = checkpoint_and_release_shuffles(
        host_counts.selectExpr(
            "*",
            f"inline(array({_extract_domain_and_suffix('host', policy.two_label_suffixes)}))",
        )
    )
    domains = checkpoint_and_release_shuffles(
        aggregate_by(
            hosts,
            ["suffix", "domain"],
            n_domain="sum(n_host)",
            bad_domain="sum(bad_host)",
        )
    )
    suffixes = checkpoint_and_release_shuffles(
        aggregate_by(
            domains, ["suffix"], n_suffix="sum(n_domain)", bad_suffix="sum(bad_domain)"
        )
    )
    global_stats = aggregate_by(
        suffixes,
        [],
        share="(ifnull(sum(bad_suffix), 0) + 0.5D) / (ifnull(sum(n_suffix), 0) + 1)",
    )
    global_bad_rate = literal(global_stats.first().share)

    domain_stats = domains.join(suffixes, "suffix")
    tables = (
        suffixes,
        domain_stats,
        checkpoint_and_release_shuffles(hosts.join(domain_stats, ["suffix", "domain"])),
    )
    strengths: dict[str, str] = {}
    for level, table in zip(_LEVELS, tables, strict=True):
        prior = global_bad_rate
        for ancestor, strength in strengths.items():
            prior = f"({strength} * {prior} + bad_{ancestor} - bad_{level}) / ({strength} + n_{ancestor} - n_{level})"
        with_prior = extend(
            table, n_labelled=f"n_{level}", n_bad=f"bad_{level}", prior=prior
        )
        strengths[level] = literal(_estimate_prior_strength(with_prior))

    posterior = extend(
        with_prior,
        alpha=f"{strengths['host']} * prior + n_bad",
        beta=f"{strengths['host']} * (1 - prior) + n_labelled - n_bad",
    )
    return posterior.selectExpr(
        *("host", "domain", "suffix", "n_labelled", "n_bad", "alpha", "beta"),
        "alpha / (alpha + beta) AS bad_share",
        f"{_beta_lower_bound('alpha', 'beta', policy.confidence)} AS bad_share_floor",
    )


def _beta_lower_bound(alpha: str, beta: str, confidence: float) -> str:
    """Build SQL for a beta distribution's one-sided lower bound, using Paulson's cube-root approximation."""
    return let(
        f"if(1 - a > z * sqrt(a), {alpha} * cube / ({alpha} * cube + good), 0D)",
        z=literal(NormalDist().inv_cdf(confidence)),
        # The approximation fails for beta < 0.5. Clamping is conservative, as it only lowers the bound.
        good=f"greatest({beta}, 0.5D)",
        a=f"1 / (9 * {alpha})",
        b="1 / (9 * good)",
        spread="sqrt(a * pow(1 - b, 2) + b * pow(1 - a, 2) - z * z * a * b)",
        cube="pow(try_divide(pow(1 - a, 2) - z * z * a, (1 - a) * (1 - b) + z * spread), 3)",
    )


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior's alpha + beta by the method of moments, weighting groups equally regardless of size.

    The beta-binomial variance is the binomial variance times 1 + (n - 1) / (strength + 1).
    """
    variance = "prior * (1 - prior)"
    excess_variance = f"(pow(n_bad - n_labelled * prior, 2) / n_labelled - {variance}) / (n_labelled - 1)"
    estimate = aggregate_by(
        groups.filter("n_labelled > 1"),
        [],
        value=f"try_divide(sum({excess_variance}), sum({variance}))",
    )
    correlation = estimate.first().value or 0
    return (
        min(max(1 / correlation - 1, _WEAKEST), _STRONGEST)
        if correlation > 0
        else _STRONGEST
    )


def _extract_url_part(url: str, group: int) -> str:
    return f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH_PATTERN}, {group})"


def _extract_host(url: str) -> str:
    return let(ascii_lower("authority"), authority=_extract_url_part(url, 1))


def _extract_domain_and_suffix(host: str, two_label_suffixes: Sequence[str]) -> str:
    """Build a SQL struct of a host's ``domain`` and ``suffix``. An IP address is a domain with an empty suffix."""
    hostname_parts = struct(
        domain="substring_index(name, '.', -n_labels - 1)",
        suffix="substring_index(name, '.', -n_labels)",
    )
    return let(
        f"if(name RLIKE {_IP_ADDRESS_PATTERN}, {struct(domain='name', suffix=literal(''))}, {hostname_parts})",
        name=f"regexp_replace({host}, {_HOST_CLEANUP_PATTERN}, '')",
        last_two="substring_index(name, '.', -2)",
        n_labels=f"if({is_in('last_two', two_label_suffixes)}, 2, 1)",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> str:
    """Build a SQL struct of the name and verdict of the longest rule matching ``host`` and ``path`` (null if none)."""
    candidates = ["CAST(NULL AS STRUCT<rule: STRING, verdict: STRING>)"]
    for verdict, host, path in sorted(
        rules, key=lambda rule: (len(rule[1] + rule[2]), rule), reverse=True
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {verdict!r}.")
        condition = f"endswith('.' || host, {literal('.' + host.lower())}) AND startswith(path, {literal(path)})"
        candidates.append(
            f"if({condition}, {struct(rule=literal(host + path), verdict=literal(verdict))}, NULL)"
        )
    return f"get(array_compact({array(candidates)}), 0)"
