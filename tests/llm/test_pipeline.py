from collections import Counter

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support.build import make_df
from tests.support.compare import collect_rows
from tillbook.sources.scratch import materialize

BENCHMARK_TEXT = prose("benchmark", 12)
CLEAN_DOCS = [(n, prose(n, 100), f"source{n % 2 * (n % 5)}") for n in range(150)]
EDGE_CASE_DOCS = [
    (200 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS) if text != "ONE"
]
EDGE_CASE_DOCS += [(None, prose("no id", 20), None)]
# The insult is synthetic test data.
TOXIC_DOCS = [
    (300 + n, f"{prose(('toxic', n), 40)} blockhead blockhead", "source1")
    for n in range(40)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, CLEAN_DOCS[1][1], "source2"),
    (401, apply_random_edits(CLEAN_DOCS[2][1], 0, 1), None),
]
CONTAMINATED_DOCS = [(500, f"{prose('leaky', 50)} {BENCHMARK_TEXT}", "source3")]


def make_documents_with_language(spark, docs):
    return documents(spark, docs).withColumn("lang", when(col("doc_id") % 3 > 0, "en"))


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    labels = [(row[0], 0) for row in CLEAN_DOCS] + [
        (row[0], 1) for row in TOXIC_DOCS[:30]
    ]
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs_df = make_documents_with_language(
        spark,
        CLEAN_DOCS + EDGE_CASE_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, data_dir), name)

    clean_rows = collect_rows(
        make_documents_with_language(spark, CLEAN_DOCS + EDGE_CASE_DOCS)
    )
    assert collect_rows(results["toxicity"]) == collect_rows(
        make_documents_with_language(
            spark, CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
        )
    )
    assert collect_rows(results["near_duplicates"]) == collect_rows(
        make_documents_with_language(
            spark, CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS
        )
    )
    assert collect_rows(results["decontamination"]) == clean_rows
    copy_counts = Counter(collect_rows(results["mixing"]))
    assert set(copy_counts) < set(clean_rows) and set(copy_counts.values()) == {1, 2, 3}
    content_columns = ("doc_id", "text", "source", "lang")
    assert collect_rows(results["sharding"], *content_columns) == collect_rows(
        results["mixing"], *content_columns
    )
    assert (
        len(set(collect_rows(results["sharding"], "shard", "slot")))
        == copy_counts.total()
    )


def test_empty_corpus_returns_no_shards(spark, data_dir):
    make_documents_with_language(spark, []).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
