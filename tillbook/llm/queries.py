"""Queries that run the corpus operators on a data directory with production settings."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bool_or,
    col,
    crc32,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    when,
    xxhash64,
)

from tillbook.llm.decontamination import find_contamination
from tillbook.llm.jaccard import jaccard_groups
from tillbook.llm.mixing import plan_mix
from tillbook.llm.quality import METRIC_COLUMNS, evaluate_quality_by_host
from tillbook.llm.sharding import assign_hilbert_shards
from tillbook.llm.site_templates import extract_main_text, parsed_page
from tillbook.llm.tables import read_corpus_table, sanitize_text
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    toxicity_score,
    train_toxicity_model,
)
from tillbook.llm.urls import Rule, classify_urls
from tillbook.operators.joins import null_safe_join
from tillbook.operators.ordering import with_global_row_number
from tillbook.sources.scratch import materialize

SHARDS = 24
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a quarter out of training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_with_holdout(docs, read_corpus_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", _is_held_out().alias("held_out"), toxicity_score(model).alias("score")
    ).withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to byte-balanced shards that allow pruning by language, source and length."""
    metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        stored_size().alias("size"),
        text_checksum().alias("text_crc32"),
    )
    sharded = shard_documents(
        materialize(metadata, "sizes"), col("size"), col("text_crc32")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, without its site's template."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "template_blocks")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document using the quality rules and its source's failure rate."""
    results = evaluate_quality_by_host(
        read_corpus_table(spark, data_dir, "documents"), host="source"
    )
    reason_columns = ["failed_rules", "host", "host_failure_rate", "host_rejected"]
    return results.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", *reason_columns
    )


def similar_documents(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 85%.

    ``count_links`` adds each document's ``n_links``, at a cost that grows with the number of links.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = jaccard_groups(docs, width=4, percent=85, count_links=count_links)
    return groups.drop("row_hash", "is_first")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length.

    The tokenizer file is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix the same size as the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    allocations = plan_mix(docs, assign_round_robin_weights(docs)).documents
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL by rule, falling back to labelled pages of related hosts."""
    pages, docs, labels = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    return classify_urls(pages, page_outcomes(pages, docs, labels), URL_RULES)


def train_with_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the labels of the held-out quarter of the documents."""
    return train_toxicity_model(docs, labels.filter(~_is_held_out()))


def shard_documents(docs: DataFrame, size: Column, checksum: Column) -> DataFrame:
    """Shard by language, source and size, keeping identical texts adjacent within a Hilbert cell."""
    dimensions = [col("lang"), col("source"), size]
    return assign_hilbert_shards(
        docs, dimensions, size, SHARDS, ties=[checksum, col("doc_id")]
    )


def stored_size() -> Column:
    """Return the size in bytes of a document's text plus its 64-bit id."""
    return octet_length(sanitize_text()).cast("long") + 8


def text_checksum() -> Column:
    """Return the CRC-32 of a document's UTF-8 text, or 0 if the text is null or empty."""
    return crc32(sanitize_text().cast("binary"))


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by name with nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return sources.select("source", lit(list(weights))[weight_index].alias("weight"))


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``url`` and ``bad`` flag of each page that matches a labelled document.

    Labels are keyed by document id, which is unrelated to page id. The join key is therefore a hash
    of the page's text below its headline. A page is bad if that text is toxic or of low quality.
    """

    def hash_content(text: Column) -> Column:
        return xxhash64(replace(replace(text, lit(" ")), lit("\n"))).alias("wording")

    is_bad = (col("toxic") == 1) | (col("quality") == 0)
    labels_by_hash = (
        docs.select("doc_id", hash_content(sanitize_text()))
        .join(labels.select("doc_id", is_bad.alias("bad")), "doc_id")
        .groupBy("wording")
        .agg(bool_or("bad").alias("bad"))
    )
    page_blocks = pages.select("url", parsed_page()["blocks"]["text"].alias("blocks"))
    body = array_join(F.slice("blocks", 2, F.size("blocks")), "")
    page_hashes = page_blocks.select(
        "url", when(F.size("blocks") > 1, hash_content(body)).alias("wording")
    )
    return null_safe_join(page_hashes, labels_by_hash, ["wording"]).select("url", "bad")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
