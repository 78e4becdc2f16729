"""A gated recurrent language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

It runs inside tasks, over many texts side by side. Arrays over a window are laid out as (step, unit, lane).
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from pulseward.llm.batches import lengths_to_offsets

# The symbol that ends every text. It is also the input before a text's first symbol, and clears the state.
END = 0

_WINDOW_STEPS = 16
_MAX_LANES = 256
_MIN_UPDATES = 32
_SCORED_AT_ONCE = 4096
_MAX_GRADIENT_NORM = 1.0

# Adam does not scale up gradients below this share of one token's, which are noise.
_DAMPING = 0.1


def _softmax_in_place(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


@dataclass(frozen=True)
class Gru:
    """The network's shape. Its weights are one flat vector. Symbol `s` is in the class `s // class_size`."""

    units: int = 16
    classes: int = 32
    class_size: int = 32

    @property
    def symbols(self) -> int:
        """How many symbols the model reads and predicts."""
        return self.classes * self.class_size

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.symbols, self.units),
            "input": (3 * self.units, self.units),
            "input_bias": (3 * self.units, 1),
            "recurrent": (3 * self.units, self.units),
            "to_class": (self.classes, self.units),
            "class_bias": (self.classes, 1),
            "to_member": (self.classes, self.class_size, self.units),
            "member_bias": (self.classes, self.class_size, 1),
        }

    def _layers(self, flat: np.ndarray) -> SimpleNamespace:
        shapes = self._shapes()
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shapes[name])
                for name, part in zip(shapes, parts, strict=True)
            }
        )

    def initial_weights(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Weights that predict each symbol in proportion to its frequency, whatever came before."""
        size = sum(map(math.prod, self._shapes().values()))
        weights = (
            np.random.default_rng(seed)
            .normal(0, self.units**-0.5, size)
            .astype(np.float32)
        )
        layers = self._layers(weights)
        by_class = frequencies.reshape(self.classes, self.class_size, 1)
        layers.to_class[:], layers.to_member[:] = 0, 0
        layers.class_bias[:] = np.log(by_class.sum(axis=1) / frequencies.sum())
        layers.member_bias[:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        # The update gates start with memories from two steps to about twenty.
        layers.input_bias[: self.units, 0] = np.linspace(0, -3, self.units)
        return weights

    def _forward(
        self, layers: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
    ) -> SimpleNamespace:
        """Run over a window, and return all that the backward pass needs."""
        units = self.units
        embedded = layers.embedding[inputs]
        gates = layers.input @ embedded.transpose(0, 2, 1)
        gates += layers.input_bias
        goes_on = (inputs != END).astype(state.dtype)
        before, after, recalled = (
            np.empty((len(inputs), *state.shape), state.dtype) for _ in range(3)
        )
        for step, gate in enumerate(gates):
            state = np.multiply(state, goes_on[step], out=before[step])
            memory = layers.recurrent @ state
            switches = gate[: 2 * units]
            candidate = gate[2 * units :]
            switches[:] = 0.5 + 0.5 * np.tanh(0.5 * (switches + memory[: 2 * units]))
            candidate += np.multiply(
                switches[units:], memory[2 * units :], out=recalled[step]
            )
            np.tanh(candidate, out=candidate)
            state = np.add(
                state, switches[:units] * (candidate - state), out=after[step]
            )
        return SimpleNamespace(
            embedded=embedded,
            gates=gates,
            goes_on=goes_on,
            before=before,
            after=after,
            recalled=recalled,
        )

    def _predict(
        self, layers: SimpleNamespace, states: np.ndarray, targets: np.ndarray
    ) -> SimpleNamespace:
        """The distribution over classes, and that within each target's class, for the targets sorted by class."""
        order = np.argsort(targets.ravel(), kind="stable")
        classes, members = np.divmod(
            targets.ravel()[order].astype(np.intp), self.class_size
        )
        states = states.transpose(0, 2, 1).reshape(-1, self.units).take(order, axis=0)
        spans = [
            slice(*bounds)
            for bounds in pairwise(
                np.searchsorted(classes, np.arange(self.classes + 1)).tolist()
            )
        ]
        of_members = np.empty((self.class_size, len(order)), states.dtype)
        for to_member, bias, span in zip(
            layers.to_member, layers.member_bias, spans, strict=True
        ):
            np.add(to_member @ states[span].T, bias, out=of_members[:, span])
        columns = np.arange(len(order))
        return SimpleNamespace(
            order=order,
            states=states,
            spans=spans,
            of_classes=_softmax_in_place(
                layers.to_class @ states.T + layers.class_bias
            ),
            of_members=_softmax_in_place(of_members),
            true_class=(classes, columns),
            true_member=(members, columns),
        )

    def _output_gradient(
        self, layers: SimpleNamespace, slopes: SimpleNamespace, guess: SimpleNamespace
    ) -> np.ndarray:
        """Fill in the slopes of both softmax layers, and return that of each state, in the window's order."""
        class_errors = guess.of_classes
        member_errors = guess.of_members
        class_errors[guess.true_class] -= 1
        member_errors[guess.true_member] -= 1
        slopes.to_class[:], slopes.class_bias[:, 0] = (
            class_errors @ guess.states,
            class_errors.sum(axis=1),
        )
        of_states = class_errors.T @ layers.to_class
        for index, span in enumerate(guess.spans):
            errors = member_errors[:, span]
            slopes.to_member[index], slopes.member_bias[index, :, 0] = (
                errors @ guess.states[span],
                errors.sum(axis=1),
            )
            of_states[span] += errors.T @ layers.to_member[index]
        in_order = np.empty_like(of_states)
        in_order[guess.order] = of_states
        return in_order

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of a window's mean loss, with backpropagation cut off at its start, and its last state."""
        units = self.units
        gradient = np.zeros_like(weights)
        layers = self._layers(weights)
        slopes = self._layers(gradient)
        run = self._forward(layers, inputs, state)
        of_states = self._output_gradient(
            layers, slopes, self._predict(layers, run.after, targets)
        )
        of_states = of_states.reshape(*inputs.shape, units).transpose(0, 2, 1)

        of_gates = np.empty_like(run.gates)
        of_memory = np.empty_like(run.gates)
        carried = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            update, reset, candidate = run.gates[step].reshape(3, units, -1)
            of_update, of_reset, of_candidate = of_gates[step].reshape(3, units, -1)
            carried += of_states[step]
            replaced = carried * update
            carried -= replaced
            np.multiply(carried, run.after[step] - run.before[step], out=of_update)
            np.multiply(replaced, 1 - candidate * candidate, out=of_candidate)
            np.multiply(of_candidate * run.recalled[step], 1 - reset, out=of_reset)
            of_memory[step, : 2 * units] = of_gates[step, : 2 * units]
            np.multiply(of_candidate, reset, out=of_memory[step, 2 * units :])
            carried += layers.recurrent.T @ of_memory[step]
            carried *= run.goes_on[step]

        slopes.recurrent[:] = (of_memory @ run.before.transpose(0, 2, 1)).sum(axis=0)
        slopes.input[:] = (of_gates @ run.embedded).sum(axis=0)
        slopes.input_bias[:, 0] = of_gates.sum(axis=0).sum(axis=1)
        cells = inputs[:, None, :].astype(np.intp) * units + np.arange(units)[:, None]
        slopes.embedding.flat = np.bincount(
            cells.ravel(), (layers.input.T @ of_gates).ravel(), slopes.embedding.size
        )
        return gradient / inputs.size, run.after[-1]

    def train(self, weights: np.ndarray, symbols: np.ndarray, rate: float) -> None:
        """Improve the weights in place by one pass of Adam over texts laid end to end.

        The symbols are cut into lanes, which advance a window at a time and keep their state between windows.
        """
        lanes = int(
            np.clip(len(symbols) // (_WINDOW_STEPS * _MIN_UPDATES), 1, _MAX_LANES)
        )
        shape = (lanes, -(-len(symbols) // lanes))
        inputs, targets = (
            np.ascontiguousarray(np.resize(row, shape).T)
            for row in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.units, lanes), weights.dtype)
        mean = 0.0
        square = 0.0
        for update, start in enumerate(range(0, len(inputs), _WINDOW_STEPS), 1):
            window = slice(start, start + _WINDOW_STEPS)
            gradient, state = self.gradient(
                weights, inputs[window], targets[window], state
            )
            gradient /= max(1.0, float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM)
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient * gradient
            scale = (
                np.sqrt(square / (1 - 0.99**update)) + _DAMPING / inputs[window].size
            )
            weights -= rate / (1 - 0.9**update) * mean / scale

    def log_likelihoods(
        self, weights: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """The natural logarithm of each text's probability, for texts of these `lengths` laid end to end.

        Each text has a lane to itself, and its state is carried from window to window until it ends.
        """
        layers = self._layers(weights)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[longest_first]
        lengths = lengths[longest_first]
        state = np.zeros((self.units, len(lengths)), weights.dtype)
        totals = np.zeros(len(lengths))
        done = 0
        while lanes := int(np.count_nonzero(lengths > done)):
            steps = np.arange(
                done, min(done + max(1, _SCORED_AT_ONCE // lanes), lengths[0])
            )[:, None]
            places = starts[:lanes] + np.minimum(steps, lengths[:lanes] - 1)
            states = self._forward(layers, symbols[places - 1], state[:, :lanes]).after
            guess = self._predict(layers, states, symbols[places])
            logs = np.empty(places.size)
            logs[guess.order] = np.log(guess.of_classes[guess.true_class]) + np.log(
                guess.of_members[guess.true_member]
            )
            totals[longest_first[:lanes]] += logs.reshape(places.shape).sum(
                axis=0, where=steps < lengths[:lanes]
            )
            state, done = states[-1], done + len(steps)
        return totals
