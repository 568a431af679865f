"""Evaluate documents against heuristic quality rules, and block hosts with high failure rates.

If a host mostly publishes low-quality pages, even its passing pages are dropped. Rates from small samples are
unreliable, so each host's failure rate is shrunk towards a beta prior estimated from all hosts. Hosts are grouped by
registered domain, so a site cannot avoid blocking by using many subdomains.
"""

import re
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.llm.corpus import alias_passthrough_columns, sanitize_text
from chartprep.llm.measures import MEASURES, text_measures
from chartprep.sources.scratch import materialize

# Maps each rule name to its failure condition, a SQL predicate over ``measures.MEASURES``.
RULES = MappingProxyType(
    {
        "too_short": "n_words < 10",
        "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
        "repeated_lines": "2 * n_dup_lines > n_lines",
        "symbols": "5 * n_symbols > n_words",
        "shouting": "2 * n_upper > word_chars",
        "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    }
)
# Bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHT = (2.0, 200.0)
# Common second-level domains under country-code TLDs, as in ``co.uk`` and ``com.au``.
_COUNTRY_SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
# Hosting services whose subdomains have different owners.
SHARED_DOMAINS = (
    "blogspot.com",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "medium.com",
    "netlify.app",
    "pages.dev",
    "readthedocs.io",
    "substack.com",
    "tumblr.com",
    "vercel.app",
    "weebly.com",
    "wixsite.com",
    "wordpress.com",
)


def extract_registered_domain(
    source: Column, shared_domains: Sequence[str] = SHARED_DOMAINS
) -> Column:
    """Extract the lowercase registered domain from a URL or host name, which may be malformed or lack a scheme.

    IP addresses and values that are not host names are returned in full. Blank values return null.
    """
    value = F.lower(F.trim(source.cast("string")))
    host_pattern = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#\s]*@)?(\[[0-9a-f:.]+\]|[^/?#:\s]+?)\.?(?::\d*)?(?:[/?#]|\z)"
    host = F.coalesce(
        F.nullif(F.regexp_extract(value, host_pattern, 1), F.lit("")), value
    )
    suffixes = [
        *map(re.escape, shared_domains),
        rf"(?:{'|'.join(_COUNTRY_SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}",
        r"\p{L}[^.\s]*",
    ]
    return F.nullif(
        F.regexp_replace(
            host, rf"^\S*?(?<![^.])([^.\s]+\.(?:{'|'.join(suffixes)}))\z", "$1"
        ),
        F.lit(""),
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta for the host failure rates (``n_failed`` / ``n_docs``) by the method of moments.

    Hosts are weighted equally so the largest cannot dominate the prior, and sampling variance is subtracted.
    """
    rate = F.expr("n_failed / n_docs")
    mean, variance, mean_inverse_n = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(F.expr("1 / n_docs"))
    ).first()
    if variance is None or mean_inverse_n == 1 or mean in (0, 1):
        return 1.0, 1.0
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_n) / (
        1 - mean_inverse_n
    )
    min_weight, max_weight = _PRIOR_WEIGHT
    weight = (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )
    return mean * weight, (1 - mean) * weight


def evaluate_hosts(checked_df: DataFrame, max_host_rate: float = 0.6) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into ``n_docs``, ``n_failed``, ``shrunk_rate`` and ``blocked``.

    A host is blocked if its observed failure rate exceeds ``max_host_rate`` and its shrunk rate exceeds that threshold
    by more than two standard deviations.
    """
    counts = checked_df.filter("host IS NOT NULL").groupBy("host")
    failed_count = F.expr("count_if(size(failed_rules) > 0) AS n_failed")
    counts = materialize(counts.agg(F.expr("count(*) AS n_docs"), failed_count))
    alpha, beta = fit_beta_prior(counts)
    posterior_weight = F.col("n_docs") + alpha + beta
    rate = (F.col("n_failed") + alpha) / posterior_weight
    lower_bound = rate - 2 * F.sqrt(rate * (1 - rate) / (posterior_weight + 1))
    blocked = F.least(lower_bound, F.expr("n_failed / n_docs")) > max_host_rate
    return counts.withColumns({"shrunk_rate": rate, "blocked": blocked})


def _apply_rules(
    docs: DataFrame,
    passthrough_columns: list[str],
    source: str,
    rules: Mapping[str, str],
) -> DataFrame:
    measures_df = docs.withColumn("_measures", text_measures(sanitize_text())).select(
        F.struct(*passthrough_columns).alias("row"),
        extract_registered_domain(F.col(source)).alias("host"),
        "_measures.*",
    )
    failures = F.array(
        *[F.when(F.expr(condition), name) for name, condition in rules.items()]
    )
    return measures_df.withColumn(
        "failed_rules", F.array_compact(failures.cast("array<string>"))
    )


def _with_keep_flag(checked_df: DataFrame, max_rate: float) -> DataFrame:
    # Materialize the blocklist so Spark knows its size and can broadcast it if small, or else split skewed hosts.
    blocked_hosts = materialize(
        evaluate_hosts(checked_df, max_rate).filter("blocked").select("host", "blocked")
    )
    flagged_df = checked_df.join(blocked_hosts, "host", "left").withColumn(
        "host_blocked", F.isnotnull("blocked")
    )
    return flagged_df.withColumn(
        "kept", F.expr("size(failed_rules) = 0 AND NOT host_blocked")
    )


def evaluate_documents(
    docs: DataFrame,
    source: str = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, text measures, ``failed_rules``, ``host``, ``host_blocked`` and ``kept`` for each row.

    A row is kept if it passes every rule and its host, derived from the ``source`` column, is not blocked.

    Null and empty texts have no words and fail as too short; long texts are not truncated. Rows without a source are
    evaluated on the rules alone. Duplicate rows are each counted, regardless of id, and values exactly at a threshold
    pass. Other columns are ignored, and empty input produces empty output.
    """
    checked_df = materialize(
        _apply_rules(
            alias_passthrough_columns(docs, "doc_id", "text", source),
            ["doc_id"],
            source,
            rules,
        )
    )
    flagged_df = _with_keep_flag(checked_df, max_host_rate)
    return flagged_df.select(
        "row.doc_id", *MEASURES, "failed_rules", "host", "host_blocked", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    source: str = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.6,
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their original columns.

    Scans the texts twice, once to count failures by host and once to filter, to avoid materializing the corpus.
    """
    aliased_df = alias_passthrough_columns(docs, "text", source)
    flagged_df = _with_keep_flag(
        _apply_rules(aliased_df, aliased_df.columns, source, rules), max_host_rate
    )
    return flagged_df.filter("kept").select("row.*").toDF(*docs.columns)
