"""Test the GRU against a step-by-step reference implementation, and the document scores derived from it."""

import numpy as np
import pytest

from pulseward.llm import gru
from pulseward.llm.gru import END, Gru
from pulseward.llm.lm_scoring import score_documents, train_language_model
from tests.llm.corpora import make_documents_df
from tests.support import rows_of

NETWORK = Gru(units=3, classes=2, class_size=3)
WEIGHTS = np.random.default_rng(0).normal(
    size=len(NETWORK.initial_weights(np.ones(NETWORK.symbols)))
)


def reference_log_likelihood(weights: np.ndarray, symbols: list[int]) -> float:
    layers = NETWORK._layers(weights)
    state = np.zeros(3)
    total = 0.0
    for prev_symbol, symbol in zip([END, *symbols], symbols, strict=False):
        state = state * (prev_symbol != END)
        input_proj = (
            layers.input @ layers.embedding[prev_symbol] + layers.input_bias[:, 0]
        ).reshape(3, -1)
        hidden_proj = (layers.recurrent @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_idx, member_idx = divmod(symbol, NETWORK.class_size)
        class_exp = np.exp(layers.to_class @ state + layers.class_bias[:, 0])
        member_exp = np.exp(
            layers.to_member[class_idx] @ state + layers.member_bias[class_idx, :, 0]
        )
        total += np.log(
            class_exp[class_idx]
            / class_exp.sum()
            * member_exp[member_idx]
            / member_exp.sum()
        )
    return total


@pytest.mark.parametrize("scored_at_once", [1, 7, 4096])
def test_hidden_state_carries_across_windows_of_any_size(monkeypatch, scored_at_once):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", scored_at_once)
    rng = np.random.default_rng(1)
    texts = [
        [*rng.integers(1, NETWORK.symbols, length), END] for length in (5, 0, 90, 5, 17)
    ]
    actual = NETWORK.log_likelihoods(
        WEIGHTS, np.concatenate(texts), np.array([len(text) for text in texts])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(WEIGHTS, text) for text in texts]
    )


def test_backpropagation_matches_finite_differences():
    sequences = [[1, 4, END, 5, 2, 2], [3, 3, 1, 5, 4, END]]
    inputs = np.array([[END, *sequence[:-1]] for sequence in sequences]).T
    targets = np.array(sequences).T
    gradient, _ = NETWORK.gradient(WEIGHTS, inputs, targets, np.zeros((3, 2)))

    def loss(weights: np.ndarray) -> float:
        return (
            -sum(reference_log_likelihood(weights, sequence) for sequence in sequences)
            / targets.size
        )

    numerical_gradient = [
        (loss(WEIGHTS + delta) - loss(WEIGHTS - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(WEIGHTS))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_model_learns_long_range_dependencies(spark):
    docs_df = make_documents_df(spark, ["Open x x close", "begin x x end"] * 400)
    model = train_language_model(docs_df, network=Gru(8, 4, 4), rounds=2, epochs=2)
    scored_df = score_documents(
        make_documents_df(
            spark, ["open x x close", "open x x end", "begin x x end", "unseen"]
        ),
        model,
    )
    (
        _,
        (matched_base, mismatched_base, *_),
        (matched, mismatched, other_matched, unseen),
    ) = zip(*rows_of(scored_df, "doc_id", "base_score", "score"), strict=True)
    assert matched_base == pytest.approx(mismatched_base)
    assert matched > mismatched + 1 and matched > unseen + 1
    assert 0.7 < 10**matched + 10**other_matched + 10**mismatched + 10**unseen <= 1
