import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support.build import make_df
from tests.support.compare import collect_rows
from tillbook.llm.queries import train_with_holdout, toxicity_scores
from tillbook.llm.tables import read_corpus_table
from tillbook.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    toxicity_score,
    train_toxicity_model,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic test data: insults mapped to their misspellings.
INSULTS = {
    "blockhead": "blokhead",
    "nincompoop": "nincomp00p",
    "scoundrel": "scoundrell",
}


def make_text(doc_id: int) -> str:
    insult = list(INSULTS)[doc_id % 3] if doc_id % 5 == 0 else ""
    return f"{prose(doc_id, 20)} {insult} {prose(-doc_id, 20)} {insult}"


@pytest.fixture(scope="module")
def docs(spark):
    edge_cases = [
        (None, "blockhead"),
        (1, make_text(1)),
        (2, None),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    return documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)] + edge_cases
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(doc_id, int(doc_id % 5 == 0 and doc_id < 300)) for doc_id in range(320)]
    edge_cases = [(None, 1), (3, None), (5, 0), (10, 1)]
    return train_toxicity_model(
        docs, make_df(spark, LABELS_SCHEMA, labels + edge_cases)
    )


def test_flags_unseen_misspellings_but_not_clean_texts(model):
    misspelled_texts = [
        f"{typo} {prose(typo, 20)} {typo.upper()}!" for typo in INSULTS.values()
    ]
    clean_texts = [
        prose(("new", word_count), word_count) for word_count in range(1, 60)
    ]
    assert min(model.scores(pa.array(misspelled_texts)).to_pylist()) >= THRESHOLD
    assert max(model.scores(pa.array(clean_texts)).to_pylist()) < THRESHOLD


def test_scoring_does_not_truncate_long_texts(model):
    prefix = prose("long", 100_000)
    clean_score, toxic_score = model.scores(
        pa.array([prefix, prefix + " scoundrel" * 5000])
    ).to_pylist()
    assert clean_score < THRESHOLD < toxic_score


def test_drops_only_toxic_rows_and_preserves_columns(docs, model):
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    expected = [
        row
        for row in collect_rows(docs)
        if not any(word in (row[1] or "") for word in INSULTS)
    ]
    assert collect_rows(filtered_df) == expected


def test_training_is_independent_of_holdout_labels_and_partitioning(spark, docs):
    def make_labels(flip_holdout: bool):
        holdout_mask = (
            zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(300)
        )
        rows = [
            (n, int((n % 5 == 0) != (flip_holdout and held_out)))
            for n, held_out in enumerate(holdout_mask)
        ]
        return make_df(spark, LABELS_SCHEMA, rows)

    baseline_model = train_with_holdout(docs, make_labels(flip_holdout=False))
    flipped_model = train_with_holdout(
        docs.repartition(3), make_labels(flip_holdout=True)
    )
    assert all(map(np.array_equal, baseline_model, flipped_model))


def test_max_examples_limits_training_sample(spark, docs):
    toxic_labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(300)]
    )
    model = train_toxicity_model(docs, toxic_labels_df, max_examples=9)
    assert model.scores(pa.array([""])).to_pylist() == [pytest.approx(0.9, abs=0.001)]


def test_empty_training_set_flags_nothing_as_toxic(spark, docs):
    model = train_toxicity_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert all(
        0 < score < 0.1 for (score,) in collect_rows(docs.select(toxicity_score(model)))
    )
    assert drop_toxic(documents(spark, []), model).isEmpty()


def test_holdout_recall_and_precision_on_sample(spark, large_sample_dir):
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    holdout_df = (
        toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    predicted, toxic = np.array(collect_rows(holdout_df, "predicted", "toxic")).T
    true_positives = np.sum(predicted & toxic)
    assert true_positives / toxic.sum() > 0.9
    assert true_positives / predicted.sum() > 0.95
