import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, find_words, prose
from tests.support.build import make_df
from tests.support.compare import sort_rows, collect_rows
from tillbook.llm.quality import METRIC_COLUMNS, evaluate_quality_by_host
from tillbook.llm.queries import quality_verdicts
from tillbook.llm.shrinkage import STRONGEST, USUAL, estimate_prior_strength
from tillbook.llm.tables import read_corpus_table

RESULT_COLUMNS = ("doc_id", *METRIC_COLUMNS, "base_failed")


def expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = find_words(text)
    lines = [line for line in (text or "").split("\n") if find_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    metrics = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *metrics, failed


def test_metrics_match_reference_implementation(spark):
    phrase = "p q r s t"
    boundary_texts = [
        f"{phrase} {prose(1, num_words)} {phrase}" for num_words in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        phrase,
        phrase,
        "a a a a a a",
        prose(2, 10),
    ]
    docs = [*enumerate(texts), (None, "no id"), (0, None), (99, prose(3, 600_000))]
    result_df = evaluate_quality_by_host(documents(spark, docs), "source")
    assert collect_rows(result_df, *RESULT_COLUMNS) == sort_rows(
        expected_metrics(*doc) for doc in docs
    )


def test_rejects_entire_spam_host_but_not_host_with_few_samples(spark):
    def make_host_docs(host: str | None, num_clean: int, num_spam: int) -> list[tuple]:
        texts = [prose(host, 30)] * num_clean + [
            prose(host, 30).replace(" ", " | ")
        ] * num_spam
        return [(0, text, host) for text in texts]

    docs = [
        row for n in range(30) for row in make_host_docs(f"site{n}", 30 - n % 4, n % 4)
    ]
    docs += (
        make_host_docs("spam", 5, 40)
        + make_host_docs("unlucky", 1, 2)
        + make_host_docs(None, 5, 40)
        + [(0, "", "site0")]
    )
    rejected_df = evaluate_quality_by_host(documents(spark, docs), "source").filter(
        "NOT kept"
    )
    rejected_counts = Counter(collect_rows(rejected_df, "host", "host_rejected"))
    assert rejected_counts == {("spam", True): 45, ("site0", False): 1}


def test_estimates_prior_strength_from_counts(spark):
    def estimate_strength(counts) -> float:
        return estimate_prior_strength(
            make_df(spark, "trials bigint, failures bigint", counts)
        )

    rng = np.random.default_rng(0)
    trials = rng.integers(1, 200, 3000)
    failures = rng.binomial(trials, rng.beta(4, 16, 3000))
    assert estimate_strength(zip(trials, failures)) == pytest.approx(20, rel=0.1)
    assert estimate_strength([(100, 10)] * 20) == STRONGEST
    assert (
        estimate_strength([(100, 10)])
        == estimate_strength([(1, 0), (1, 1)])
        == estimate_strength([])
        == USUAL
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_by_host(documents(spark, []), "source").isEmpty()


def test_sample_metrics_match_reference_and_valid_documents_are_kept(spark, sample_dir):
    docs = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [(*row, not row[-1]) for row in (expected_metrics(*doc) for doc in docs)]
    assert (
        collect_rows(quality_verdicts(spark, sample_dir), *RESULT_COLUMNS, "kept")
        == expected
    )
