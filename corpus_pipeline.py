"""Five-stage pipeline that converts raw documents into training shards.

Each stage takes the SparkSession, the previous stage's output, and the data directory containing
the labels and benchmark tables. Every stage except the last preserves its input columns, regardless
of their names. Empty input produces empty output, and null text is treated as an empty string.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.mixing import mix_documents
from tillbook.llm.queries import (
    train_with_holdout,
    shard_documents,
    stored_size,
    text_checksum,
    assign_round_robin_weights,
)
from tillbook.llm.sharding import write_shards
from tillbook.llm.tables import read_corpus_table, configure_for_text
from tillbook.llm.toxicity import drop_toxic
from tillbook.session import build_session
from tillbook.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled rows and drop all rows it flags as toxic."""
    return drop_toxic(
        docs, train_with_holdout(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group.

    Two texts match if their five-word shingles have a Jaccard similarity of at least 80%.
    Texts with no words are always kept.
    """
    configure_for_text(spark)
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a whole shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its target weight.

    Upsampled rows keep their ID and appear at most three times. A null source is treated as a
    regular source, and rows with no words are dropped.
    """
    configure_for_text(spark)
    return mix_documents(docs, assign_round_robin_weights(docs))


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row, including duplicates, in Hilbert curve order."""
    return shard_documents(docs, stored_size(), text_checksum())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        write_shards(run(spark, args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
