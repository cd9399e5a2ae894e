import hashlib
from collections import defaultdict

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    find_words,
    prose,
)
from tests.support.build import make_df
from tests.support.compare import assert_matches_sql, sort_rows, collect_rows
from tillbook.llm.decontamination import drop_contaminated, find_contamination
from tillbook.llm.queries import benchmark_overlaps
from tillbook.llm.tables import read_corpus_table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(find_words(ascii_lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))


def sliding_windows(words: tuple, length: int) -> list[tuple]:
    return [words[start : start + length] for start in range(len(words) - length + 1)]


def expected_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return each document's ID, word count, matched word count and item IDs by brute force."""
    ngram_index, result = defaultdict(set), []
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for ngram in sliding_windows(words, min(len(words), 10) or 1):
            ngram_index[ngram].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        matches = [
            entry
            for n in lengths
            for entry in enumerate(sliding_windows(words, n))
            if entry[1] in ngram_index
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        item_ids = {
            item_id for _, ngram in matches for item_id in ngram_index[ngram]
        } - {None}
        result.append(
            (doc_id, len(words), len(hit_positions), sorted(map(str, item_ids)))
        )
    return sort_rows(result)


def test_contamination_matches_brute_force(spark, many_partitions):
    items = [(n, prose(("item", n), n)) for n in (1, 2, 3, 4, 9, 10, 11, 40, 100)]
    items += [
        (5, "echo " * 12),
        (6, None),
        (7, "?!"),
        (None, prose("no id", 12)),
        items[7],
    ]
    items += [
        (8, f"{prose('intro', 5)} {items[7][1]}"),
        (12, "Ünï ünï\u00a0ünï\u2003X"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "echo " * 9,
        "echo " * 25_000,
        f"{prose('long', 50_000)} {items[8][1]}",
    ]
    for i, text in enumerate(text for _, text in items if text):
        texts += [
            text,
            text.upper().replace(" ", ", "),
            apply_random_edits(text, i, 1),
            text[:-1],
        ]
        texts += [f"{prose(i, i)} {text} {text}\n{prose(-i, 3)} {text[5:]}"]
    docs = [*enumerate(texts), (None, items[5][1]), (0, items[6][1]), (0, items[6][1])]
    result_df = find_contamination(
        documents(spark, docs), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert collect_rows(
        result_df, "doc_id", "n_words", "n_hit", "items"
    ) == expected_contamination(docs, items)


def test_partial_containment_allows_substitutions_and_reports_spans(spark):
    item_words = [f"w{i}" for i in range(22)]

    def substitute_words(*positions: int) -> str:
        return " ".join(
            "other" if i in positions else word for i, word in enumerate(item_words)
        )

    # Replacing a middle word changes three of the 20 shingles; the first or last word changes one.
    substitutions = [
        (),
        (5,),
        (0, 10),
        (5, 15),
        (0, 10, 21),
        *((i,) for i in range(22)),
    ]
    docs = [
        (doc_id, f"a b {substitute_words(*positions)} c")
        for doc_id, positions in enumerate(substitutions)
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, substitute_words())])
    result_df = find_contamination(
        documents(spark, docs), benchmark_df, passage_words=50, percent=80
    )
    expected = [(doc_id, [] if doc_id in (3, 4) else [(2, 24)]) for doc_id, _ in docs]
    assert collect_rows(result_df, "doc_id", "spans") == expected


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    leaked_text = prose("leak", 10)
    clean_docs = [
        (1, "harmless"),
        (None, "harmless"),
        (2, None),
        (3, "twice"),
        (3, "twice"),
    ]
    docs_df = documents(
        spark,
        [
            *clean_docs,
            (1, leaked_text),
            (None, leaked_text),
            (4, leaked_text),
            (4, leaked_text),
        ],
    )
    result_df = drop_contaminated(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, [(1, leaked_text)])
    )
    assert collect_rows(result_df) == collect_rows(documents(spark, clean_docs))


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, "a b c")]
    assert find_contamination(
        documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, rows)
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_rows(result_df, "doc_id", "n_words", "n_hit", "spans", "items") == [
        (1, 3, 0, [], [])
    ]


def test_sample_overlaps_match_sql_and_brute_force(spark, sample_dir):
    docs = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = expected_contamination(
        docs, collect_rows(read_corpus_table(spark, sample_dir, "benchmark"))
    )
    overlaps_df = benchmark_overlaps(spark, sample_dir)
    assert_matches_sql(overlaps_df, sample_dir, "benchmark_overlaps")
    assert collect_rows(overlaps_df) == [
        (
            doc_id,
            num_words,
            num_hits,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            num_hits > 0,
        )
        for doc_id, num_words, num_hits, item_ids in expected
    ]
