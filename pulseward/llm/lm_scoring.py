"""Document scoring with a recurrent language model trained on the full corpus.

Each text is tokenized into ASCII-lowercased words plus an end token. The network predicts symbols: one for the
end token, one per frequent word, and hash buckets for all other words, keyed on their last two bytes. A bucket's
probability is split among its words by their smoothed counts, which Spark stores for the full vocabulary. This
gives every word its own probability while keeping the network small.

Training uses parameter averaging over a few rounds. In each round, every task updates the shared weights on its
partition of the next corpus shard, and Spark averages the results, weighted by token count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm.batches import (
    Batches,
    flatten_to_bytes,
    lengths_to_offsets,
    chunk_by_text_size,
)
from pulseward.llm.documents import prepare_corpus
from pulseward.llm.gru import END, Gru
from pulseward.llm.shuffles import checkpoint_to_storage
from pulseward.llm.vocabulary import (
    CHUNK_BYTES,
    MAX_FREQUENT_WORD_BYTES,
    sum_over_words,
    word_counts,
    encode_words,
)

# Additive smoothing, so that out-of-vocabulary words have nonzero probability.
PSEUDO_COUNT = 0.5

_RUN_BYTES = 64 << 20


@dataclass(frozen=True)
class Lexicon:
    """Maps tokens to symbol ids: the end token, then the frequent `words`, then hash buckets from `first_bucket`."""

    words: pa.Array
    first_bucket: int
    n_symbols: int

    def symbols_of(self, words: pa.Array) -> np.ndarray:
        """Return the symbol id of each word."""
        data, offsets = flatten_to_bytes(words)
        suffix = (
            data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.uint32) << 8
            | data[offsets[1:] - 1]
        )
        bucket = (suffix * np.uint32(0x9E3779B1) >> 16) % (
            self.n_symbols - self.first_bucket
        )
        rank = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        symbols = np.where(rank < 0, self.first_bucket + bucket, END + 1 + rank)
        return symbols.astype(np.min_scalar_type(self.n_symbols))

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield size-bounded batches, each with its concatenated symbol ids and the symbol count per text."""
        for batch in chunk_by_text_size(batches, _RUN_BYTES):
            symbols, lengths = [], []
            for chunk in chunk_by_text_size([batch], CHUNK_BYTES):
                distinct_words, codes, counts = encode_words(chunk["text"], lower=True)
                symbols.append(
                    np.insert(
                        self.symbols_of(distinct_words)[codes], np.cumsum(counts), END
                    )
                )
                lengths.append(counts + 1)
            yield batch, np.concatenate(symbols), np.concatenate(lengths)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `masses` holds the total smoothed token count for each symbol."""

    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    masses: np.ndarray
    network: Gru
    weights: np.ndarray


def _build_lexicon(vocabulary: DataFrame, n_symbols: int) -> Lexicon:
    first_bucket = n_symbols * 3 // 4
    short_words = vocabulary.filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    top_words = short_words.orderBy(F.desc("count"), "word").take(first_bucket - 1)
    return Lexicon(
        pa.array([row["word"] for row in top_words], pa.string()),
        first_bucket,
        n_symbols,
    )


def _partial_masses(batches: Batches, lexicon: Lexicon) -> Batches:
    masses = np.zeros(lexicon.n_symbols)
    for batch in batches:
        np.add.at(
            masses,
            lexicon.symbols_of(batch["word"]),
            batch["count"].to_numpy() + PSEUDO_COUNT,
        )
    yield pa.record_batch({"index": np.arange(len(masses)), "value": masses})


def _partial_weights(
    batches: Batches, lexicon: Lexicon, network: Gru, weights: np.ndarray, rate: float
) -> Batches:
    """Train on one partition and yield the weights scaled by its token count, with that count as the last element."""
    weights, n_tokens = weights.copy(), 0
    for _, symbols, _ in lexicon.encode(batches):
        network.train(weights, symbols, rate)
        n_tokens += len(symbols)
    if n_tokens:
        yield pa.record_batch(
            {
                "index": np.arange(len(weights) + 1),
                "value": np.append(weights, 1.0) * n_tokens,
            }
        )


def _sum_vectors(df: DataFrame, partition_fn: partial, size: int) -> np.ndarray:
    partial_vectors = df.mapInArrow(partition_fn, "index bigint, value double")
    sums = partial_vectors.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["index"].to_numpy(), sums["value"].to_numpy(), size).astype(
        float
    )


def train_language_model(
    docs: DataFrame,
    *,
    network: Gru | None = None,
    rounds: int = 3,
    epochs: int = 1,
    rate: float = 0.03
) -> LanguageModel:
    """Count all tokens in the corpus and train on the full text of every document once per epoch.

    Each epoch has `rounds` parameter averaging steps, and the learning `rate` decays with every step. An empty
    corpus gives a uniform distribution over symbols.
    """
    texts = prepare_corpus(docs)
    network = network or Gru()
    vocabulary = checkpoint_to_storage(word_counts(texts, lower=True))
    n_texts = texts.count()
    n_words, n_distinct_words = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    lexicon = _build_lexicon(vocabulary, network.symbols)

    masses = _sum_vectors(
        vocabulary, partial(_partial_masses, lexicon=lexicon), network.symbols
    )
    masses[END] = n_texts + PSEUDO_COUNT
    # Reserve mass for one out-of-vocabulary word in each bucket and each symbol left unused by a small vocabulary.
    masses[END + 1 + len(lexicon.words) :] += PSEUDO_COUNT

    weights = network.initial_weights(masses)
    for step in range(epochs * rounds):
        shard = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == step % rounds
        ).select("text")
        decayed_rate = rate / math.sqrt(step + 1)
        train_fn = partial(
            _partial_weights,
            lexicon=lexicon,
            network=network,
            weights=weights,
            rate=decayed_rate,
        )
        sums = _sum_vectors(shard, train_fn, len(weights) + 1)
        if sums[-1]:
            weights = (sums[:-1] / sums[-1]).astype(np.float32)
    n_distinct = n_distinct_words + (n_texts > 0)
    return LanguageModel(
        vocabulary,
        n_texts,
        n_words + n_texts,
        n_distinct,
        lexicon,
        masses,
        network,
        weights,
    )


def _score_batches(
    batches: Batches,
    lexicon: Lexicon,
    masses: np.ndarray,
    network: Gru,
    weights: np.ndarray,
) -> Batches:
    """Yield, for each text, log10 of its symbol sequence's probability divided by the product of the symbol masses."""
    for batch, symbols, lengths in lexicon.encode(batches):
        log_masses = np.add.reduceat(
            np.log(masses)[symbols], lengths_to_offsets(lengths)[:-1]
        )
        log_prob_per_mass = (
            network.log_likelihoods(weights, symbols, lengths) - log_masses
        ) / math.log(10)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "per_mass": log_prob_per_mass,
            }
        )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of every document, without truncation.

    Returns one row per document with `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the
    text's log10 probability) and `base_score` (the same under a smoothed unigram baseline).

    Null, empty or blank text is scored as a single end token, and identical texts score the same up to rounding.
    See `pulseward.llm.documents` for the handling of duplicate rows, missing ids, extra columns and empty tables.
    """
    texts = prepare_corpus(docs)
    network_scores = texts.mapInArrow(
        partial(
            _score_batches,
            lexicon=model.lexicon,
            masses=model.masses,
            network=model.network,
            weights=model.weights,
        ),
        "doc_id bigint, n_tokens bigint, per_mass double",
    )
    word_stats = model.vocabulary.withColumns(
        {"known": F.lit(1), "log_count": F.log10(F.col("count") + PSEUDO_COUNT)}
    )
    unigram_sums = sum_over_words(
        texts,
        word_stats,
        {"known": 0, "log_count": math.log10(PSEUDO_COUNT)},
        lower=True,
    )

    log_counts = F.col("log_count") + math.log10(model.n_texts + PSEUDO_COUNT)
    log_total = math.log10(model.n_tokens + PSEUDO_COUNT * (model.n_distinct + 1))
    return network_scores.join(unigram_sums, "doc_id").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + int(model.n_texts > 0)).cast("bigint").alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("per_mass")).alias("score"),
    )
