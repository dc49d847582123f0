"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in numpy.

Sequences are the columns of a symbol matrix, so each time step is vectorised over the batch. Tag 0 means "outside
any span". Its emission and self-transition scores are fixed at 0, so path scores are relative to the all-outside path.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EMBEDDING_SIZE = 6
HIDDEN_SIZE = 8

BATCH_SIZE = 48
LEARNING_RATE = 0.02
MAX_GRADIENT_NORM = 5.0

# Each character is encoded as its leading UTF-8 byte. Digits share one symbol so the model cannot memorise numbers.
SYMBOL_TRANSLATION = bytes.maketrans(b"123456789", b"000000000")
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Leading bytes of Latin-1 punctuation and the General Punctuation block. Other non-ASCII characters count as letters.
PUNCTUATION_BYTES = (0xC2, 0xE2)
PADDING = ord("\n")


def _build_symbol_features() -> np.ndarray:
    """Build a feature matrix with one column per symbol.

    Letters share most of their embedding, as do whitespace characters, which helps with rare symbols.
    """
    is_letter = np.array([chr(byte).isalpha() or byte >= 0xC0 for byte in range(256)])
    is_letter[list(PUNCTUATION_BYTES)] = False
    is_space = np.array([bytes([byte]).isspace() for byte in range(256)])
    scaled_one_hot = np.diag(np.where(is_letter | is_space, 0.2, 1.0))
    return np.vstack([scaled_one_hot, is_letter, is_space]).astype(np.float32)


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols, one per code point, and each text's length. Nulls are treated as empty."""
    texts = texts.fill_null("")
    data = b"".join(texts.cast(pa.large_binary()).to_pylist()).translate(
        SYMBOL_TRANSLATION, CONTINUATION_BYTES
    )
    return np.frombuffer(data, np.uint8), pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )


class StepState(NamedTuple):
    """LSTM activations for both directions at one time step, indexed by direction, unit and sequence."""

    inputs: np.ndarray
    gates: np.ndarray
    earlier_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class Tagger(NamedTuple):
    """Model weights. `gates` and `output` have one matrix per direction; `transitions` has one row per previous tag."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, num_tags: int, rng: np.random.Generator, hidden: int = HIDDEN_SIZE
    ) -> "Tagger":
        """Create a randomly initialised tagger. `num_tags` includes tag 0."""
        weights = (
            rng.normal(0, 0.7, (EMBEDDING_SIZE, len(_build_symbol_features()))),
            rng.normal(0, 0.15, (2, 4 * hidden, EMBEDDING_SIZE + hidden + 1)),
            rng.normal(0, 0.3, (2, num_tags - 1, hidden)),
            np.full((num_tags - 1, 1), -1.0),
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def _steps(self, symbols: np.ndarray) -> Iterator[StepState]:
        """Run the LSTM in both directions and yield each step's state. Gate order: candidate, input, forget, output."""
        embeddings = self.embedding @ _build_symbol_features()
        batch_size = symbols.shape[1]
        hidden_size = self.output.shape[2]
        weights = self.gates.reshape(2, 4, hidden_size, -1).swapaxes(0, 1).copy()
        hidden = cell = np.zeros((2, hidden_size, batch_size), embeddings.dtype)
        bias_input = np.ones((2, 1, batch_size), embeddings.dtype)
        for step_symbols in np.stack([symbols, symbols[::-1]], axis=1).astype(
            np.intp, order="C"
        ):
            inputs = np.concatenate(
                [
                    embeddings.take(step_symbols, 1, mode="clip").swapaxes(0, 1),
                    hidden,
                    bias_input,
                ],
                axis=1,
            )
            gates = weights @ inputs
            # The sigmoid is a shifted and scaled tanh, so one call covers all four gates.
            np.tanh(gates, out=gates)
            gates[1:] += 1
            gates[1:] *= 0.5
            prev_cell = cell
            cell = gates[2] * cell + gates[1] * gates[0]
            tanh_cell = np.tanh(cell)
            hidden = gates[3] * tanh_cell
            yield StepState(inputs, gates, prev_cell, tanh_cell, hidden)

    def _emissions(
        self, steps: Iterator[StepState], seq_len: int, batch_size: int
    ) -> np.ndarray:
        scores = np.zeros((seq_len, len(self.transitions), batch_size), self.bias.dtype)
        scores[:, 1:] = self.bias
        for t, step in enumerate(steps):
            forward, backward = self.output @ step.hidden
            scores[t, 1:] += forward
            scores[-1 - t, 1:] += backward
        return scores

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return emission scores, indexed by position, tag and sequence."""
        return self._emissions(self._steps(symbols), *symbols.shape)

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the best tag paths from Viterbi decoding, indexed by position and sequence."""
        scores = emissions.copy()
        for t in range(1, len(scores)):
            scores[t] += (scores[t - 1][:, None] + self.transitions[:, :, None]).max(
                axis=0
            )
        # If no path has a positive score, the best path is all zeros and needs no backtracking.
        tags = np.zeros(scores[:, 0].shape, np.int8)
        positive_indices = np.flatnonzero(scores[-1].max(axis=0) > 0)
        scores = scores[:, :, positive_indices]
        transition_scores = 0
        for t in reversed(range(len(scores))):
            tags[t, positive_indices] = best_tags = (
                scores[t] + transition_scores
            ).argmax(axis=0)
            transition_scores = self.transitions[:, best_tags]
        return tags

    def _path_loss(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the CRF negative log likelihood and its gradients with respect to emissions and transitions."""
        exp_emissions = np.exp(emissions.astype(np.float64))
        exp_transitions = np.exp(self.transitions.astype(np.float64))
        alpha = exp_emissions.copy()
        beta = np.ones_like(exp_emissions)
        scales = np.empty_like(exp_emissions[:, :1])
        for t in range(len(exp_emissions)):
            if t:
                alpha[t] *= exp_transitions.T @ alpha[t - 1]
            scales[t] = alpha[t].sum(axis=0)
            alpha[t] /= scales[t]
        exp_emissions /= scales
        for t in reversed(range(1, len(exp_emissions))):
            beta[t - 1] = exp_transitions @ (exp_emissions[t] * beta[t])
        one_hot_tags = np.eye(len(exp_transitions))[tags].swapaxes(1, 2)
        transition_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
        grad_transitions = (
            exp_transitions * (alpha[:-1] @ (exp_emissions * beta)[1:].mT).sum(axis=0)
            - transition_counts
        )
        grad_transitions[0, 0] = 0
        loss = (
            np.log(scales).sum()
            - (one_hot_tags * emissions).sum()
            - (transition_counts * self.transitions).sum()
        )
        return (
            loss,
            (alpha * beta - one_hot_tags).astype(emissions.dtype),
            grad_transitions,
        )

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Tagger"]:
        """Return the total negative log likelihood of the tags and its gradient, using backpropagation through time."""
        steps = list(self._steps(symbols))
        loss, grad_emissions, grad_transitions = self._path_loss(
            self._emissions(iter(steps), *symbols.shape), tags
        )
        grad_scores = np.stack(
            [grad_emissions[:, 1:], grad_emissions[::-1, 1:]], axis=1
        )
        inputs, gates, prev_cell, tanh_cell, hidden = map(np.stack, zip(*steps))
        candidate, input_gate, forget_gate, output_gate = gates.swapaxes(0, 1)
        # Derivatives of the cell state (hidden state for the output gate) with respect to each gate's pre-activation.
        gate_operands = (
            (input_gate, candidate),
            (forget_gate, prev_cell),
            (output_gate, tanh_cell),
        )
        derivatives = [
            2 * gate * (1 - gate) * operand for gate, operand in gate_operands
        ]
        grad_gates = np.stack([(1 - candidate**2) * input_gate, *derivatives], axis=2)
        grad_gates_flat = grad_gates.reshape(len(steps), *self.gates.shape[:2], -1)
        grad_hidden = self.output.mT @ grad_scores
        dhidden_dcell = output_gate * (1 - tanh_cell**2)
        grad_inputs = np.empty_like(inputs)
        grad_cell = grad_recurrent = 0
        for t in reversed(range(len(steps))):
            grad_output = grad_hidden[t] + grad_recurrent
            grad_cell = grad_cell + grad_output * dhidden_dcell[t]
            grad_gates[t, :, :3] *= grad_cell[:, None]
            grad_gates[t, :, 3] *= grad_output
            grad_inputs[t] = self.gates.mT @ grad_gates_flat[t]
            grad_cell = grad_cell * forget_gate[t]
            grad_recurrent = grad_inputs[t, :, EMBEDDING_SIZE:-1]
        grad_embedded = (grad_inputs[:, 0] + grad_inputs[::-1, 1])[
            :, :EMBEDDING_SIZE
        ].swapaxes(0, 1)
        grad_embeddings = np.array(
            [np.bincount(symbols.ravel(), row.ravel(), 256) for row in grad_embedded]
        )
        return loss, Tagger(
            grad_embeddings @ _build_symbol_features().T,
            (grad_gates_flat @ inputs.mT).sum(axis=0),
            (grad_scores @ hidden.mT).sum(axis=0),
            grad_emissions[:, 1:].sum(axis=(0, 2))[:, None],
            grad_transitions,
        )


def train_tagger(
    symbols: np.ndarray, tags: np.ndarray, num_tags: int, num_steps: int, seed: int = 0
) -> Tagger:
    """Train a tagger with Adam for `num_steps` steps. Deterministic for a given input and seed."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.untrained(num_tags, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch = rng.integers(symbols.shape[1], size=BATCH_SIZE)
        _, gradients = tagger.loss_and_gradient(symbols[:, batch], tags[:, batch])
        norm = np.sqrt(sum((grad**2).sum() for grad in gradients))
        scale = 1 / max(BATCH_SIZE, norm / MAX_GRADIENT_NORM)
        lr = LEARNING_RATE * min(1, 3 * (1 - step / num_steps))
        for param, grad, first_moment, second_moment in zip(
            tagger, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad * scale - first_moment)
            second_moment += 0.01 * ((grad * scale) ** 2 - second_moment)
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return tagger
