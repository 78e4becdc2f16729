"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with follow-the-regularized-leader (FTRL) and elastic-net penalties (McMahan et al., 2013).
In each epoch, every shard of the examples trains independently from the broadcast state, and Spark averages
the updates. Scores are then calibrated by temperature scaling on held-out examples.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.batches import Batches, chunk_by_text_size
from pulseward.llm.char_ngrams import (
    CHUNK_BYTES,
    N_FEATURES,
    inverse_document_frequencies,
    tf_idf,
)
from pulseward.llm.documents import prepare_corpus
from pulseward.llm.shuffles import checkpoint_to_storage, use_small_arrow_batches
from pulseward.operators.frames import collect_settings
from pulseward.storage.folders import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_EXAMPLES_PER_SHARD = 1000
_TRAIN_FRACTION = 0.8
_TEMPERATURES = np.geomspace(0.01, 100, 161)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer. Its state holds two accumulators per weight: adjusted gradients and squared gradients."""

    rate: float = 0.5
    smoothing: float = 0.05
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, grad_sums: np.ndarray, sq_sums: np.ndarray) -> np.ndarray:
        """Compute the weights from the accumulators. The L1 penalty makes most of them exactly 0."""
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.smoothing + np.sqrt(sq_sums)) / self.rate + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the optimizer state in place with one example."""
        grad_sums, sq_sums = state[:, features]
        weights = self.weights(grad_sums, sq_sums)
        error = _softmax(values @ weights)
        error[label] -= 1
        grad = np.outer(values, error)
        new_sq = sq_sums + grad * grad
        state[:, features] = (
            grad_sums
            + grad
            - (np.sqrt(new_sq) - np.sqrt(sq_sums)) / self.rate * weights,
            new_sq,
        )


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained model. `weights` has one row per language, so its size does not depend on the corpus."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's calibrated logits and whether it contains a letter."""
        row, feature, value, has_letter = tf_idf(texts, self.idf)
        logits = [
            np.bincount(row, value * weights[feature], len(texts))
            for weights in self.weights
        ]
        return np.column_stack(logits) / self.temperature, has_letter


def _sample_examples(
    labeled_docs: DataFrame, lang_counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Sample up to `max_per_language` texts per language, with `label`, sampling hash `draw` and a `calibrate` flag."""
    label = (F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1).cast("int")
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    candidates = labeled_docs.select(
        "text", label.alias("label"), sample_key.alias("draw")
    )

    def within_cutoff(cutoffs: Sequence[float]) -> Column:
        return F.col("draw") <= F.get(F.lit(list(cutoffs)), "label")

    # To find each language's cutoffs, aggregate only the hash values, prefiltered to about twice the sample size.
    prefiltered = candidates.filter(
        within_cutoff([2 * (max_per_language + 20) / n for n in lang_counts.values()])
    )
    lowest_keys = F.slice(F.sort_array(F.collect_list("draw")), 1, max_per_language)
    train_cutoff = F.element_at(
        lowest_keys, F.ceil(F.size(lowest_keys) * _TRAIN_FRACTION).cast("int")
    )
    cutoffs = prefiltered.groupBy("label").agg(train_cutoff, F.array_max(lowest_keys))
    _, train_cutoffs, sample_cutoffs = zip(*sorted(cutoffs.collect()), strict=True)
    return candidates.filter(within_cutoff(sample_cutoffs)).withColumn(
        "calibrate", ~within_cutoff(train_cutoffs)
    )


def _train_shard(batches: Batches, shared: Broadcast, rule: Ftrl) -> Batches:
    idf, initial_state = shared.value
    state = initial_state.copy()
    for chunk in chunk_by_text_size(batches, CHUNK_BYTES):
        row, feature, value, _ = tf_idf(chunk["text"], idf)
        bounds = np.searchsorted(row, np.arange(len(chunk) + 1))
        for label, (start, end) in zip(
            chunk["label"].to_pylist(), pairwise(bounds), strict=True
        ):
            rule.learn(state, feature[start:end], value[start:end], label)
    changed = np.flatnonzero(state != initial_state)
    yield pa.record_batch(
        {"cell": changed, "change": state.flat[changed] - initial_state.flat[changed]}
    )


def _fit_weights(
    examples: DataFrame, idf: np.ndarray, n_languages: int, rule: Ftrl, epochs: int
) -> np.ndarray:
    n_shards = math.ceil(examples.count() / _EXAMPLES_PER_SHARD)
    state = np.zeros((2, N_FEATURES, n_languages), np.float32)
    for epoch in range(epochs):
        state_bc = examples.sparkSession.sparkContext.broadcast((idf, state))
        shuffle_key = F.xxhash64(F.lit(epoch), "draw")
        deltas = (
            examples.repartition(n_shards, shuffle_key)
            .sortWithinPartitions(shuffle_key)
            .mapInArrow(
                partial(_train_shard, shared=state_bc, rule=rule),
                "cell bigint, change float",
            )
            .groupBy("cell")
            .agg(F.avg("change").alias("change"))
            .toArrow()
        )
        state_bc.destroy()
        state.flat[deltas["cell"].to_numpy()] += deltas["change"].to_numpy()
    return np.ascontiguousarray(rule.weights(*state).T)


def _losses_by_temperature(
    batches: Batches, fields: Broadcast, doubt: float
) -> Batches:
    model = LanguageClassifier(**fields.value)
    losses = np.zeros(len(_TEMPERATURES))
    for chunk in chunk_by_text_size(batches, CHUNK_BYTES):
        logits, _ = model.logits(chunk["text"])
        targets = np.full(logits.shape, doubt / logits.shape[1])
        targets[np.arange(len(chunk)), chunk["label"].to_numpy()] += 1 - doubt
        probabilities = _softmax(logits / _TEMPERATURES[:, None, None])
        losses -= (targets * np.log(probabilities + np.finfo(float).tiny)).sum(
            axis=(1, 2)
        )
    yield pa.record_batch({"temperature": _TEMPERATURES, "loss": losses})


def _calibrate_temperature(
    model: LanguageClassifier, examples: DataFrame
) -> LanguageClassifier:
    """Return the model with the temperature that minimizes log loss.

    As in Platt scaling, targets use label smoothing (`doubt`) that decreases with the number of examples, so a
    small calibration set with no errors does not make the model overconfident.
    """
    if not (n_examples := examples.count()):
        return model
    model_bc = examples.sparkSession.sparkContext.broadcast(vars(model))
    loss_fn = partial(
        _losses_by_temperature, fields=model_bc, doubt=1 / (n_examples + 2)
    )
    losses = (
        examples.mapInArrow(loss_fn, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return replace(
        model,
        temperature=min((loss, temperature) for temperature, loss in losses.collect())[
            1
        ],
    )


def train_classifier(
    docs: DataFrame,
    *,
    max_per_language: int = 2000,
    epochs: int = 3,
    rule: Ftrl | None = None,
) -> LanguageClassifier:
    """Train a classifier on the `text` and `lang` columns of documents with a non-null `lang`.

    Document frequencies are computed over all labeled documents. The weights and temperature are fitted on a
    sample of at most `max_per_language` full texts per language, with 20% held out for calibration.
    If no document is labeled, the model has no languages. More than `MAX_LANGUAGES` languages raises an error.
    """
    labeled_docs = prepare_corpus(docs, "lang").filter("lang IS NOT NULL")
    lang_counts = dict(
        sorted(collect_settings(labeled_docs.groupBy("lang").count(), MAX_LANGUAGES))
    )
    with use_small_arrow_batches(docs.sparkSession):
        idf = inverse_document_frequencies(labeled_docs, sum(lang_counts.values()))
        if not lang_counts:
            return LanguageClassifier((), idf, np.zeros((0, N_FEATURES), np.float32))
        examples = materialize(
            _sample_examples(labeled_docs, lang_counts, max_per_language)
        )
        held_out = F.col("calibrate")
        weights = _fit_weights(
            examples.filter(~held_out), idf, len(lang_counts), rule or Ftrl(), epochs
        )
        return _calibrate_temperature(
            LanguageClassifier(tuple(lang_counts), idf, weights),
            examples.filter(held_out),
        )


def _predict_batches(batches: Batches, fields: Broadcast) -> Batches:
    model = LanguageClassifier(**fields.value)
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in filter(len, batches):
        chunk_results = [
            model.logits(chunk["text"])
            for chunk in chunk_by_text_size([batch], CHUNK_BYTES)
        ]
        logits, has_letter = map(np.concatenate, zip(*chunk_results, strict=True))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(
                    np.where(has_letter, logits.argmax(axis=1), len(labels) - 1)
                ),
                "score": _softmax(logits).max(axis=1) * has_letter,
            }
        )


def predict_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Predict each document's language from its full text, returning `doc_id`, `lang_pred` and its `score`.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if the model has no
    languages. Ties resolve to the language that sorts first. Duplicate rows, missing ids, extra columns and
    empty input are handled as described in `pulseward.llm.documents`.
    """
    corpus = prepare_corpus(docs)
    if not model.languages:
        return corpus.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    predict_fn = partial(
        _predict_batches, fields=docs.sparkSession.sparkContext.broadcast(vars(model))
    )
    return checkpoint_to_storage(
        corpus.mapInArrow(predict_fn, "doc_id bigint, lang_pred string, score double")
    )
