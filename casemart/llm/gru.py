"""A byte-level bidirectional GRU for sequence labelling.

Sequences are the columns of a (time, batch) array of symbols, so one step advances all of them.
Each direction computes, from the symbol x and its previous hidden state h:

    update = sigmoid(E0[x] + h U0)        candidate = tanh(E2[x] + reset * (h U2))
    reset  = sigmoid(E1[x] + h U1)        next h    = candidate + update * (h - candidate)
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Padding symbol for short sequences. It saturates the update gate, leaving the state unchanged.
PADDING = 256

_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class BiGru:
    """Bidirectional GRU weights. All arrays except the bias have a leading direction axis."""

    embedding: np.ndarray  # gate, byte, unit
    recurrent: np.ndarray  # gate, unit, unit
    readout: np.ndarray  # label, unit
    bias: np.ndarray  # label

    @classmethod
    def random(cls, units: int, num_labels: int, rng: np.random.Generator) -> BiGru:
        embedding = rng.normal(0, 0.3, (2, 3, 256, units))
        embedding[:, 0] += np.linspace(
            -1, 3, units
        )  # Bias update gates from short to long memory.
        recurrent = rng.normal(0, units**-0.5, (2, 3, units, units))
        readout = rng.normal(0, units**-0.5, (2, num_labels, units))
        weights = embedding, recurrent, readout, np.zeros(num_labels)
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.embedding, self.recurrent, self.readout, self.bias

    @property
    def units(self) -> int:
        return self.recurrent.shape[-1]

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the label probabilities at each position, with shape (time, label, batch)."""
        return self.combine(self.sweep(0, symbols)[0], self.sweep(1, symbols)[0])

    def sweep(
        self,
        direction: int,
        symbols: np.ndarray,
        initial_state: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one direction from `initial_state` and return its partial logits and final state."""
        order, (steps, batch_size) = _DIRECTION_SLICES[direction], symbols.shape
        logits = np.empty((steps, len(self.bias), batch_size), self.bias.dtype)
        for step_logits, (state, *_) in zip(
            logits[order], self._run(direction, symbols[order], initial_state)
        ):
            np.matmul(self.readout[direction], state.T, out=step_logits)
        return logits, state

    def combine(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        return _softmax(forward + backward + self.bias[:, None])

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> tuple[float, BiGru]:
        """Return the mean cross-entropy loss and its gradient, by backpropagation through time."""
        traces = [
            [np.stack(values) for values in zip(*self._run(direction, symbols[order]))]
            for direction, order in enumerate(_DIRECTION_SLICES)
        ]
        states = np.stack(
            [trace[0][order] for trace, order in zip(traces, _DIRECTION_SLICES)]
        )
        logits = (self.readout[:, None] @ states.swapaxes(2, 3)).sum(
            axis=0
        ) + self.bias[:, None]
        probs = _softmax(logits)
        one_hot = labels[:, None] == np.arange(len(self.bias))[:, None]
        loss_weights = (symbols != PADDING)[:, None].astype(probs.dtype)
        loss_weights /= max(loss_weights.sum(), 1)
        loss = -(np.log(np.maximum(probs, 1e-30)) * one_hot * loss_weights).sum()
        logit_grads = (probs - one_hot) * loss_weights

        gradient = BiGru(*map(np.zeros_like, self.weights))
        gradient.bias[:] = logit_grads.sum(axis=(0, 2))
        gradient.readout[:] = (logit_grads @ states).sum(axis=1)
        for direction, order in enumerate(_DIRECTION_SLICES):
            state_grads = logit_grads[order].swapaxes(1, 2) @ self.readout[direction]
            self._unroll(
                direction, symbols[order], traces[direction], state_grads, gradient
            )
        return float(loss), gradient

    def _run(
        self, direction: int, symbols: np.ndarray, state: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the new state, both gates, the candidate and the product h U2 at each time step."""
        # sigmoid(v) = (tanh(v / 2) + 1) / 2, and the inner halving is folded into the weights.
        gate_scale = np.array([0.5, 0.5, 1], self.bias.dtype)[:, None, None]
        embedding = np.pad(
            self.embedding[direction] * gate_scale, ((0, 0), (0, 1), (0, 0))
        )
        embedding[0, PADDING] = 1e4
        recurrent = self.recurrent[direction] * gate_scale

        if state is None:
            state = np.zeros((symbols.shape[1], self.units), self.bias.dtype)
        for step_symbols in symbols:
            inputs = embedding.take(step_symbols, axis=1, mode="clip")
            products = state @ recurrent
            gates, candidate = inputs[:2], inputs[2]
            gates += products[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * products[2]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[0]
            state += candidate
            yield state, gates, candidate, products[2]

    def _unroll(
        self,
        direction: int,
        symbols: np.ndarray,
        trace: list[np.ndarray],
        state_grads: np.ndarray,
        gradient: BiGru,
    ) -> None:
        """Backpropagate one direction's state gradients through time, writing to `gradient`."""
        states, gates, candidates, products = trace
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        update, reset = gates[:, 0], gates[:, 1]

        # Derivatives of each state with respect to its three inputs and three recurrent products.
        d_candidate = (1 - update) * (1 - candidates**2)
        d_update = (prev_states - candidates) * update * (1 - update)
        d_reset = d_candidate * products * reset * (1 - reset)
        input_grads = np.stack([d_update, d_reset, d_candidate], axis=1)
        product_grads = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        recurrent_transposed = self.recurrent[direction].swapaxes(1, 2)
        hidden_grad = np.zeros_like(states[0])
        for step in reversed(range(len(states))):
            hidden_grad += state_grads[step]
            input_grads[step] *= hidden_grad
            product_grads[step] *= hidden_grad
            hidden_grad = hidden_grad * update[step] + (
                product_grads[step] @ recurrent_transposed
            ).sum(axis=0)

        gradient.recurrent[direction] = (
            prev_states.swapaxes(1, 2)[:, None] @ product_grads
        ).sum(axis=0)
        for gate, unit in np.ndindex(3, states.shape[-1]):
            symbol_grads = np.bincount(
                symbols.ravel(), input_grads[:, gate, :, unit].ravel(), PADDING
            )
            gradient.embedding[direction, gate, :, unit] = symbol_grads[:PADDING]


def train(
    network: BiGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.04,
) -> None:
    """Fit `network` in place with Adam, gradient clipping and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network.weights] for _ in range(2)
    )
    for step, (symbols, labels) in zip(range(1, steps + 1), batches):
        grads = network.gradients(symbols, labels)[1].weights
        clip_factor = max(1.0, np.sqrt(sum((grad**2).sum() for grad in grads)))
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network.weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_factor - first_moment)
            second_moment += 0.01 * ((grad / clip_factor) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
