"""A bag-of-subwords toxicity classifier (after Joulin et al. and Bojanowski et al., 2017).

A word's embedding is the sum of the embeddings of its character n-grams and of the word itself.
Word embeddings are mean-pooled per text and fed to a linear softmax layer. An out-of-vocabulary
misspelling still shares most of its n-grams with the word it obfuscates.

Only one or two words in a hundred are abusive, so mean pooling would dilute the signal. To limit
noise, a Spark feature selection step keeps only the subwords that discriminate between the
classes, and regularization shrinks uninformative embeddings to zero.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    log,
    min_by,
    pmod,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    segment_ids,
    lookup_indices,
    concat_ranges,
    segment_sums,
    slice_text_batches,
)
from tillbook.llm.tables import sanitize_text
from tillbook.llm.words import (
    ALNUM_OR_NON_ASCII,
    TokenizedTexts,
    shingle_sets,
    sorted_distinct,
    split_words,
    string_hashes,
    window_hashes,
)
from tillbook.sources.scratch import materialize

THRESHOLD = 0.3

_NGRAM_LENGTHS = range(3, 7)
# Each word expands to about twenty subwords, so counting uses smaller slices than usual.
_COUNT_SLICE_BYTES = 1 << 18
# Critical value of the likelihood ratio test at p = 0.001.
_CHI2_CRITICAL_VALUE = 10.83
_TRAINING_STEPS = 250
_LEARNING_RATE = 0.1
_SPARSITY = 0.002
# Training uses occurrences per hundred words, which gives useful embeddings a norm of about 1.
_RATE_UNIT = 100
# A two-class softmax depends only on the toxic logit minus the clean logit.
_CONTRAST = np.array([-1.0, 1.0])


class SubwordBags(NamedTuple):
    """Sparse features for a batch of texts: known subwords and their occurrences per word."""

    subwords: np.ndarray
    rates: np.ndarray
    per_text: np.ndarray


class ToxicityModel(NamedTuple):
    """Model parameters: subword hashes, their embeddings, and the softmax layer."""

    subwords: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        words = _tokenize(texts)
        subword_ids, per_word = _lookup_subwords(words, self.subwords)
        # The layer is linear, so it can be applied to the embeddings before mean pooling.
        word_logits = segment_sums(
            (self.vectors @ self.weights @ _CONTRAST)[subword_ids], per_word
        )
        means = segment_sums(word_logits[words.codes], words.per_text) / np.maximum(
            words.per_text, 1
        )
        return pa.array(_softmax(means + self.bias @ _CONTRAST))


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that a row's full ``text`` is toxic; no other column is read.

    Null or empty text scores the same as text with no known subwords.
    """
    return map_texts(model.scores, "double", sanitize_text())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.filter(toxicity_score(model) < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_subwords: int = 4096,
    embedding_dim: int = 8,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a seeded sample of at most ``max_examples`` labelled, untruncated documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null id or label are ignored, and
    a document with conflicting labels is treated as toxic. Texts stay on the executors; the driver
    collects one rate per example and known subword, with the vocabulary capped at
    ``max_subwords``. If no subword discriminates between the classes, every text scores close to
    the fraction of toxic examples, or close to 0 if there are no examples.
    """
    examples = materialize(
        _sample_examples(docs, labels, max_examples, seed), "examples"
    )
    subwords = _select_subwords(examples, max_subwords)
    bag = map_texts(
        partial(_build_bag_lists, subwords=subwords),
        "array<struct<subword: int, rate: float>>",
        col("text"),
    )
    table = (
        examples.select("doc_id", "toxic", bag.alias("bag")).toArrow().sort_by("doc_id")
    )
    bag_lists = table["bag"].combine_chunks()
    bags = SubwordBags(
        *(field.to_numpy() for field in bag_lists.flatten().flatten()),
        bag_lists.value_lengths().to_numpy(),
    )
    return _fit(subwords, bags, table["toxic"].to_numpy(), embedding_dim, seed)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample labelled texts and remove most exact and near duplicates.

    Otherwise every word of a heavily duplicated text would look predictive of its label.
    """
    labelled = (
        labels.filter(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_key = pmod(xxhash64(lit(seed), "doc_id"), lit(1 << 53)) / (1 << 53)
    # Prefilter to about twice the sample size so each task sends few rows to the global limit.
    candidates = labelled.filter(sample_key * labelled.count() < 2 * max_examples)
    sample = broadcast(candidates.orderBy(sample_key, "doc_id").limit(max_examples))
    return (
        docs.select("doc_id", sanitize_text())
        .join(sample, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("minhash", map_texts(_minhashes, "long", col("text")))
        .groupBy("minhash", "toxic")
        .agg(F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text"))
    )


def _select_subwords(examples: DataFrame, max_subwords: int) -> np.ndarray:
    """Select the subwords most associated with the label, using a likelihood ratio test."""

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0)
            for count in (positives, total - positives)
        )

    total_toxic, total_texts = map(
        lit, examples.agg(F.sum("toxic"), F.count("*")).first()
    )
    toxic_count = F.sum("toxic")
    text_count = F.sum("texts")
    g_statistic = 2 * (
        log_likelihood(toxic_count, text_count)
        + log_likelihood(total_toxic - toxic_count, total_texts - text_count)
        - log_likelihood(total_toxic, total_texts)
    )
    selected = (
        examples.mapInArrow(_count_subwords, "subword long, texts long, toxic long")
        .groupBy("subword")
        .agg(g_statistic.alias("evidence"))
        .filter(col("evidence") >= _CHI2_CRITICAL_VALUE)
        .orderBy(desc("evidence"), "subword")
        .limit(max_subwords)
    )
    return np.array([row.subword for row in selected.collect()], np.int64)


def _fit(
    subwords: np.ndarray,
    bags: SubwordBags,
    labels: np.ndarray,
    embedding_dim: int,
    seed: int,
) -> ToxicityModel:
    """Jointly fit embeddings and softmax with cross-entropy and a group lasso on the embeddings.

    A subword's penalty grows with the number of clean texts that contain it.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (len(subwords), embedding_dim))
    weights = rng.normal(0, 0.3, (embedding_dim, 2))
    bias = np.log(np.bincount(labels, minlength=2) + [1, 0.01])
    if not len(subwords):
        return ToxicityModel(subwords, vectors, weights, bias)

    rates = bags.rates * _RATE_UNIT
    is_clean = np.repeat(labels == 0, bags.per_text)
    sum_by_subword = partial(np.bincount, bags.subwords, minlength=len(subwords))
    penalty = _SPARSITY * np.sqrt((1 + sum_by_subword(is_clean)) / len(labels))[:, None]
    update_vectors, update_weights, update_bias = map(_Adam, (vectors, weights, bias))
    for step in range(_TRAINING_STEPS):
        subword_logits = (vectors @ weights @ _CONTRAST).astype(np.float32)
        margins = (
            segment_sums(rates * subword_logits.take(bags.subwords), bags.per_text)
            + bias @ _CONTRAST
        )
        errors = (_softmax(margins) - labels) / len(labels)
        weighted_errors = rates * np.repeat(errors.astype(np.float32), bags.per_text)
        subword_errors = np.outer(sum_by_subword(weighted_errors), _CONTRAST)
        vector_gradient = subword_errors @ weights.T
        weight_gradient = vectors.T @ subword_errors

        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / _TRAINING_STEPS)
        shrinkage = penalty * update_vectors(vector_gradient, learning_rate)
        update_weights(weight_gradient, learning_rate)
        update_bias(errors.sum() * _CONTRAST, learning_rate)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors *= 1 - shrinkage / np.maximum(norms, shrinkage)
        # Clip the weight norm, or larger weights and smaller embeddings would bypass the penalty.
        weights /= max(1, np.linalg.norm(weights))
    return ToxicityModel(subwords, vectors * _RATE_UNIT, weights, bias)


class _Adam:
    """Adam optimizer that updates an array in place, with one step size per row."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.mean = 0.0
        self.square = 0.0
        self.steps = 0

    def __call__(self, gradient: np.ndarray, rate: float) -> np.ndarray:
        """Apply one update and return the step sizes."""
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * np.mean(
            gradient**2, axis=-1, keepdims=True
        )
        step_sizes = rate / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-12)
        self.values -= step_sizes * self.mean / (1 - 0.9**self.steps)
        return step_sizes


def _softmax(margins: np.ndarray) -> np.ndarray:
    """Convert logit margins (toxic minus clean) to toxic class probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), ALNUM_OR_NON_ASCII)


def _deduplicate_words(words: TokenizedTexts) -> TokenizedTexts:
    distinct = sorted_distinct(segment_ids(words.per_text) << 32 | words.codes)
    per_text = np.bincount(distinct >> 32, minlength=len(words.per_text))
    return TokenizedTexts(words.vocabulary, distinct.astype(np.int32), per_text)


def _minhashes(texts: pa.Array) -> pa.Array:
    return pa.array(
        [hashes[0] if len(hashes) else 0 for hashes in shingle_sets(texts, 3)],
        pa.int64(),
    )


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each ``<word>`` and its character n-grams, and the count per word."""
    delimited = pc.binary_join_element_wise("<", vocabulary, ">", "")
    lengths = pc.utf8_length(delimited).to_numpy()
    utf32_bytes = "".join(delimited.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64)
    features = [(string_hashes(delimited).view(np.int64), np.ones_like(lengths))]
    features += [
        window_hashes(code_points, lengths, length) for length in _NGRAM_LENGTHS
    ]
    word_order = np.argsort(
        np.concatenate([segment_ids(counts) for _, counts in features]), kind="stable"
    )
    hashes, counts = zip(*features)
    return np.concatenate(hashes)[word_order], sum(counts)


def _lookup_subwords(
    words: TokenizedTexts, subwords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's indices into ``subwords``, and the match count per word."""
    hashes, per_word = _hash_subwords(words.vocabulary)
    indices = lookup_indices(hashes, subwords)
    return indices[indices >= 0], segment_sums(indices >= 0, per_word)


def _encode_occurrences(
    words: TokenizedTexts, subwords: np.ndarray, per_word: np.ndarray
) -> np.ndarray:
    """Pack each subword occurrence as its text index (high 32 bits) and subword id (low 32)."""
    counts = per_word[words.codes]
    text_bits = np.repeat(segment_ids(words.per_text) << 32, counts)
    return (
        text_bits
        | subwords[concat_ranges(lengths_to_offsets(per_word)[words.codes], counts)]
    )


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each subword's document frequency per batch, overall and among toxic texts."""
    for batch in slice_text_batches(batches, _COUNT_SLICE_BYTES):
        words = _deduplicate_words(_tokenize(batch["text"]))
        hashes, per_word = _hash_subwords(words.vocabulary)
        encoded = pa.array(hashes).dictionary_encode()
        packed_ids = sorted_distinct(
            _encode_occurrences(words, encoded.indices.to_numpy(), per_word)
        )
        codes = packed_ids.astype(np.int32)
        is_toxic = batch["toxic"].to_numpy()[packed_ids >> 32] == 1
        yield pa.record_batch(
            {
                "subword": encoded.dictionary,
                "texts": np.bincount(codes),
                "toxic": np.bincount(
                    codes[is_toxic], minlength=len(encoded.dictionary)
                ),
            }
        )


def _build_bag_lists(texts: pa.Array, subwords: np.ndarray) -> pa.Array:
    words = _tokenize(texts)
    occurrences = _encode_occurrences(words, *_lookup_subwords(words, subwords))
    packed_ids, counts = np.unique(occurrences, return_counts=True)
    rates = (counts / words.per_text[packed_ids >> 32]).astype(np.float32)
    entries = pa.StructArray.from_arrays(
        [packed_ids.astype(np.int32), rates], ["subword", "rate"]
    )
    return to_list_array(entries, np.bincount(packed_ids >> 32, minlength=len(texts)))
