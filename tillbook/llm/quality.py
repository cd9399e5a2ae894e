"""Document quality rules with host-level filtering: reject a host if most of its documents fail.

A raw failure rate could reject a host for a single bad document. Rates are therefore shrunk towards
the corpus rate, using a beta prior whose strength is estimated from the variance between hosts.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    exists,
    expr,
    lit,
    size,
    when,
)

from tillbook.llm.arrays import (
    map_texts,
    lengths_to_offsets,
    segment_ids,
    lookup_indices,
    concat_ranges,
    segment_sums,
)
from tillbook.llm.shrinkage import pooled_rate, estimate_prior_strength, shrunk_rate
from tillbook.llm.tables import sanitize_text
from tillbook.llm.words import (
    TokenizedTexts,
    sorted_distinct,
    split_words,
    window_hashes,
)
from tillbook.operators.joins import null_safe_join
from tillbook.sources.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# SQL failure conditions on the metrics. A document that matches a base rule is always dropped. Host
# rules are too noisy to filter individual documents and only count towards the host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
}
HOST_RULES = {
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "repeated_lines": "50 * n_dup_lines > n_words",
}

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_PHRASE_WORDS = 5


def evaluate_quality_by_host(
    docs: DataFrame,
    host: str,
    max_failure_rate: float = 0.5,
    base_rules: Mapping[str, str] = BASE_RULES,
    host_rules: Mapping[str, str] = HOST_RULES,
) -> DataFrame:
    """Compute metrics and mark each document kept unless it fails a base rule or its host is rejected.

    ``host`` names the host column. A host is rejected if the shrunk fraction of its documents that
    fail any rule exceeds ``max_failure_rate``. Returns one row per input row with ``doc_id``,
    ``host``, the ``METRIC_COLUMNS``, ``failed_rules``, ``base_failed``, ``host_failure_rate``,
    ``host_rejected`` and ``kept``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by
    repeated 5-grams. Null text is treated as empty, so its metrics are 0. Documents with a null
    host are not a single site, so the null host is never rejected. Rows with null or duplicate ids
    are all counted. Other columns are ignored, and empty input returns an empty result.
    """
    metrics_schema = f"struct<{', '.join(f'{name}: long' for name in METRIC_COLUMNS)}>"
    metrics = map_texts(_compute_metrics, metrics_schema, sanitize_text()).alias(
        "measures"
    )
    rules = {**base_rules, **host_rules}
    failed_rules = array_compact(
        array(*(when(expr(rules[name]), name) for name in rules))
    )
    doc_metrics = (
        docs.select("doc_id", col(host).cast("string").alias("host"), metrics)
        .select("doc_id", "host", "measures.*")
        .withColumn("failed_rules", failed_rules)
        .withColumn(
            "base_failed", exists("failed_rules", lambda rule: rule.isin(*base_rules))
        )
    )
    doc_metrics = materialize(doc_metrics, "measures")
    host_results = _evaluate_hosts(doc_metrics, max_failure_rate)
    return null_safe_join(doc_metrics, host_results, ["host"]).withColumn(
        "kept", ~col("base_failed") & ~col("host_rejected")
    )


def _evaluate_hosts(doc_metrics: DataFrame, max_failure_rate: float) -> DataFrame:
    host_counts = doc_metrics.groupBy("host").agg(
        count("*").alias("trials"), count_if(size("failed_rules") > 0).alias("failures")
    )
    host_counts = materialize(host_counts, "hosts")
    non_null_hosts = host_counts.filter(col("host").isNotNull())
    prior = lit(pooled_rate(non_null_hosts))
    rate = shrunk_rate(
        col("failures"), col("trials"), prior, estimate_prior_strength(non_null_hosts)
    )
    is_rejected = col("host").isNotNull() & (rate > max_failure_rate)
    return host_counts.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)

    def sum_over_words(per_distinct_word: pa.Array) -> np.ndarray:
        return segment_sums(per_distinct_word.to_numpy()[words.codes], words.per_text)

    metrics = [
        words.per_text,
        sum_over_words(pc.utf8_length(words.vocabulary)),
        sum_over_words(pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)),
        _count_duplicate_lines(texts),
        _count_repeated_phrase_words(words),
    ]
    return pa.StructArray.from_arrays(metrics, METRIC_COLUMNS)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.match_substring_regex(lines.flatten(), _WORD_CHAR_PATTERN)
    text_ids = lines.value_parent_indices().filter(is_non_blank).to_numpy()
    codes = lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    distinct_line_text_ids = sorted_distinct(text_ids << 32 | codes) >> 32
    return np.bincount(text_ids, minlength=len(texts)) - np.bincount(
        distinct_line_text_ids, minlength=len(texts)
    )


def _count_repeated_phrase_words(words: TokenizedTexts) -> np.ndarray:
    # Tag each word code with its text index so equal phrases in different texts hash differently.
    tagged_codes = (segment_ids(words.per_text) << 32 | words.codes).view(np.uint64)
    hashes, phrases_per_text = window_hashes(
        tagged_codes, words.per_text, _PHRASE_WORDS
    )
    sorted_hashes = np.sort(hashes)
    is_repeated = (
        lookup_indices(
            hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        >= 0
    )
    starts = concat_ranges(lengths_to_offsets(words.per_text)[:-1], phrases_per_text)[
        is_repeated
    ]
    covered = np.zeros(len(words.codes), bool)
    for offset in range(_PHRASE_WORDS):
        covered[starts + offset] = True
    return segment_sums(covered, words.per_text)
