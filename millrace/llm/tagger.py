"""A character-level bidirectional LSTM with a CRF layer, in NumPy.

Tags follow the BIO scheme: 0 is outside any span, 2k + 1 begins label k and 2k + 2 continues it.
Arrays are time-major with the batch dimension last, so that each step works on contiguous rows.
"""

from __future__ import annotations

import itertools
import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import offsets, runs

# (start, end, label index)
Span = tuple[int, int, int]
# (text index, start offset of the stride)
_Window = tuple[int, int]

# Each ASCII character has its own symbol. Non-ASCII characters share one, and another is padding.
_OTHER, _PADDING = 128, 129
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
)
# A symbol's embedding is its own vector plus a class vector, indexed by the class's first member.
_CHAR_CLASS_LOOKUP = np.array(
    [
        next((ord(c[0]) for c in _CHAR_CLASSES if chr(code) in c), code)
        for code in range(_OTHER)
    ]
    + [ord("a"), _PADDING]
)

# Each window scores one stride of characters, with a margin of context on both sides.
_STRIDE, _MARGIN = 384, 32
_WINDOW_BATCH_SIZE = 384
_CACHE_LINE_BYTES = 64
_IMPOSSIBLE_SCORE = np.float32(-30)


def to_symbols(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), _OTHER
    ).astype(np.uint8)


def to_batch(
    examples: Sequence[tuple[str, list[Span]]], seq_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts of at most ``seq_len`` characters as symbols and tags, centred with padding."""
    symbols = np.full((seq_len, len(examples)), _PADDING, np.uint8)
    tags = np.zeros(symbols.shape, np.int64)
    for column, (text, spans) in enumerate(examples):
        left_pad = (seq_len - len(text)) // 2
        symbols[left_pad : left_pad + len(text), column] = to_symbols(text)
        for start, end, label in spans:
            tags[left_pad + start : left_pad + end, column] = 2 * label + 2
            tags[left_pad + start, column] = 2 * label + 1
    return symbols, tags


def _aligned_array(
    values: np.ndarray | float, shape: tuple[int, ...], dtype: np.dtype
) -> np.ndarray:
    """Return a filled, cache-line-aligned array, which makes SIMD instructions a third faster."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    array = (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )
    array[:] = values
    return array


def viterbi_scores(
    emissions: np.ndarray, transitions: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per step, the score of the best path ending in each tag. The array is reused."""
    _, n_tags, batch_size = emissions.shape
    trans_scores = _aligned_array(
        transitions[:, :, None], (n_tags, n_tags, batch_size), emissions.dtype
    )
    candidates = _aligned_array(0, trans_scores.shape, emissions.dtype)
    best = _aligned_array(emissions[0], (n_tags, batch_size), emissions.dtype)
    yield best
    for scores in emissions[1:]:
        np.maximum.reduce(np.add(best[:, None], trans_scores, out=candidates), out=best)
        best += scores
        yield best


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tags for each sequence using Viterbi decoding."""
    scores = np.array([best.copy() for best in viterbi_scores(emissions, transitions)])
    tags = np.empty((len(scores), scores.shape[2]), np.int64)
    tags[-1] = scores[-1].argmax(axis=0)
    for step in range(len(scores) - 2, -1, -1):
        tags[step] = (scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags


def _chunk_transition_scores(
    chunks: Sequence[np.ndarray], transitions: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per chunk, the best score from each preceding tag (row) to each final tag (column)."""
    n_tags = len(transitions)
    for batch in itertools.batched(chunks, _WINDOW_BATCH_SIZE // n_tags):
        emissions = np.stack(batch, axis=2)
        trans_scores = transitions[:, :, None]
        best = emissions[0] + trans_scores
        for scores in emissions[1:]:
            best = (best[:, :, None] + trans_scores).max(axis=1) + scores
        yield from best.transpose(2, 0, 1)


def _decode_boundary_tags(
    chunk_scores: Iterable[np.ndarray], transitions: np.ndarray
) -> list[int]:
    """Return the best path's tags before the first chunk and at the end of each chunk."""
    best = np.where(np.arange(len(transitions)), -np.inf, 0)
    backpointers = []
    for scores in chunk_scores:
        candidates = best[:, None] + scores
        best = candidates.max(axis=0)
        backpointers.append(candidates.argmax(axis=0))
    tags = [(best + transitions[:, 0]).argmax()]
    for backpointer in reversed(backpointers):
        tags.append(backpointer[tags[-1]])
    return tags[::-1]


def viterbi_decode_chunked(
    sequences: Sequence[list[np.ndarray]], transitions: np.ndarray
) -> list[np.ndarray]:
    """Return the exact best path for each sequence of equal-length chunks, bounded by outside tags.

    Only the chunk boundary tags are decoded sequentially. Everything else is batched across
    chunks, so sequences can be of any length.
    """
    chunks = [chunk for sequence in sequences for chunk in sequence]
    chunk_scores = _chunk_transition_scores(chunks, transitions)
    boundary_tags = []
    paths = []
    for sequence in sequences:
        tags = _decode_boundary_tags(
            itertools.islice(chunk_scores, len(sequence)), transitions
        )
        boundary_tags += itertools.pairwise(tags)
    for start in range(0, len(chunks), _WINDOW_BATCH_SIZE):
        emissions = np.stack(chunks[start : start + _WINDOW_BATCH_SIZE], axis=2)
        prev_tags, end_tags = np.array(
            boundary_tags[start : start + _WINDOW_BATCH_SIZE]
        ).T
        emissions[0] += transitions[prev_tags].T
        emissions[-1, np.arange(len(transitions))[:, None] != end_tags] = -np.inf
        paths.extend(viterbi_decode(emissions, transitions).T)
    bounds = offsets([len(sequence) for sequence in sequences])
    return [
        np.concatenate(paths[start:end]) for start, end in itertools.pairwise(bounds)
    ]


def crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood of ``tags`` and its gradients using forward-backward."""
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    exp_emit = np.exp(emissions)
    exp_trans = np.exp(transitions)
    alpha = exp_emit.copy()
    beta = np.ones_like(exp_emit)
    scales = np.empty_like(exp_emit[:, :1])
    for step in range(len(exp_emit)):
        if step:
            alpha[step] *= exp_trans.T @ alpha[step - 1]
        scales[step] = alpha[step].sum(axis=0)
        alpha[step] /= scales[step]
    exp_emit /= scales
    for step in range(len(exp_emit) - 1, 0, -1):
        beta[step - 1] = exp_trans @ (exp_emit[step] * beta[step])

    gold = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(emissions.dtype)
    gold_counts = (gold[:-1] @ gold[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_trans * (
        alpha[:-1] @ (exp_emit * beta)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (gold * emissions).sum()
        - (gold_counts * transitions).sum()
    )
    return float(loss), alpha * beta - gold, expected_counts - gold_counts


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF sequence tagger.

    For direction d, ``gates[d]`` maps the hidden state, embedding and bias term to the input,
    forget and output gates and the cell candidate. ``readout[d]`` maps the state to tag scores.
    """

    own_embeddings: np.ndarray
    class_embeddings: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, n_labels: int, hidden: int = 16, embed_dim: int = 8, seed: int = 0
    ) -> Tagger:
        """Return a randomly initialised tagger that predicts no spans."""
        normal = np.random.default_rng(seed).standard_normal
        n_tags = 2 * n_labels + 1
        input_dim = hidden + embed_dim + 1
        gates = normal((2, 4 * hidden, input_dim)) / np.sqrt(2 * input_dim)
        gates[:, :, -1] = np.repeat([0, 0.5, 0, 0], hidden)
        weights = (
            np.zeros((embed_dim, _PADDING + 1)),
            normal((embed_dim, _PADDING + 1)),
            gates,
            0.1 * normal((2, n_tags, hidden)),
            -3.0 * (np.arange(n_tags) > 0)[:, None],
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def emissions(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute tag scores per symbol, recording each step on ``tape`` for backpropagation."""
        seq_len, batch_size = symbols.shape
        hidden = self.readout.shape[2]
        table = self.own_embeddings + self.class_embeddings[:, _CHAR_CLASS_LOOKUP]
        # Store both directions side by side so that each gate is one contiguous array.
        inputs = _aligned_array(1, (self.gates.shape[2], 2, batch_size), table.dtype)
        activations = _aligned_array(0, (4 * hidden, 2, batch_size), table.dtype)
        cell = _aligned_array(0, (hidden, 2, batch_size), table.dtype)
        outputs = _aligned_array(0, (2, len(self.tag_bias), batch_size), table.dtype)
        scores = _aligned_array(
            self.tag_bias, (seq_len, len(self.tag_bias), batch_size), table.dtype
        )
        state = inputs[:hidden]
        embedded = inputs[hidden:-1]
        gate_values = activations[: 3 * hidden]
        input_gate, forget_gate, output_gate, candidate = np.split(activations, 4)
        state[:] = 0
        for step, symbol_pair in enumerate(np.stack([symbols, symbols[::-1]], axis=1)):
            table.take(symbol_pair, axis=1, out=embedded, mode="wrap")
            np.matmul(self.gates, inputs.swapaxes(0, 1), out=activations.swapaxes(0, 1))
            # One tanh call covers all four activations, since (1 + tanh x) / 2 = sigmoid(2x).
            np.tanh(activations, out=activations)
            gate_values *= 0.5
            gate_values += 0.5
            if tape is not None:
                tape.append(
                    [
                        array.swapaxes(0, 1).copy()
                        for array in (inputs, activations, cell)
                    ]
                )
            cell *= forget_gate
            candidate *= input_gate
            cell += candidate
            np.tanh(cell, out=state)
            state *= output_gate
            np.matmul(self.readout, state.swapaxes(0, 1), out=outputs)
            scores[step] += outputs[0]
            scores[~step] += outputs[1]
        return scores

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute the batch loss and gradients for ``weights`` by backpropagation through time."""
        tape: list = []
        loss, grad_scores, grad_transitions = crf_loss(
            self.emissions(symbols, tape), self.transitions, tags
        )
        inputs, activations, prev_cell = map(np.stack, zip(*tape))
        input_gate, forget_gate, output_gate, candidate = np.split(
            activations, 4, axis=2
        )
        tanh_cell = np.tanh(forget_gate * prev_cell + input_gate * candidate)
        hidden = tanh_cell.shape[2]
        grad_output = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_state = self.readout.swapaxes(1, 2) @ grad_output

        dstate_dcell = output_gate * (1 - tanh_cell**2)
        grad_preact = np.stack(
            [
                2 * input_gate * (1 - input_gate) * candidate,
                2 * forget_gate * (1 - forget_gate) * prev_cell,
                2 * output_gate * (1 - output_gate) * tanh_cell,
                (1 - candidate**2) * input_gate,
            ],
            axis=2,
        )
        grad_preact_flat = grad_preact.reshape(activations.shape)
        gates_t = self.gates.swapaxes(1, 2)
        grad_input = np.zeros((len(inputs) + 1, *inputs.shape[1:]), inputs.dtype)
        grad_cell = np.zeros_like(prev_cell[0])
        for step in reversed(range(len(inputs))):
            grad_state_total = grad_state[step] + grad_input[step + 1, :, :hidden]
            grad_cell += grad_state_total * dstate_dcell[step]
            grad_preact[step, :, :2] *= grad_cell[:, None]
            grad_preact[step, :, 2] *= grad_state_total
            grad_preact[step, :, 3] *= grad_cell
            grad_input[step] = gates_t @ grad_preact_flat[step]
            grad_cell *= forget_gate[step]

        grad_embedding = (
            grad_input[:-1, 0, hidden:-1] + grad_input[-2::-1, 1, hidden:-1]
        )
        grads_by_dim = grad_embedding.swapaxes(0, 1).reshape(-1, symbols.size)
        grad_own, grad_class = (
            np.array(
                [np.bincount(keys.ravel(), grad, _PADDING + 1) for grad in grads_by_dim]
            )
            for keys in (symbols, _CHAR_CLASS_LOOKUP[symbols])
        )
        grad_gates = (grad_preact_flat @ inputs.swapaxes(2, 3)).sum(axis=0)
        grad_readout = (grad_output @ (output_gate * tanh_cell).swapaxes(2, 3)).sum(
            axis=0
        )
        grad_bias = grad_scores.sum(axis=(0, 2))[:, None]
        return loss, [
            grad_own,
            grad_class,
            grad_gates,
            grad_readout,
            grad_bias,
            grad_transitions,
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        lr: float = 0.03,
    ) -> None:
        """Train in place with Adam, decaying the learning rate to zero over the second half."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.weights] for _ in range(2)
        )
        # Lower the learning rate of per-symbol embeddings so that class features are learned first.
        lr_scales = [
            0.1 if param is self.own_embeddings else 1.0 for param in self.weights
        ]
        for step, (symbols, tags) in enumerate(itertools.islice(batches, steps), 1):
            _, grads = self.gradients(symbols, tags)
            grad_norm = np.sqrt(sum((grad**2).sum() for grad in grads))
            grad_scale = 1 / max(grad_norm, 5 * symbols.shape[1])
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = lr * min(1, 2 * (1 - step / (steps + 1))) * bias_correction
            for param, grad, first_moment, second_moment, lr_scale in zip(
                self.weights, grads, first_moments, second_moments, lr_scales
            ):
                first_moment += 0.1 * (grad * grad_scale - first_moment)
                second_moment += 0.01 * ((grad * grad_scale) ** 2 - second_moment)
                param -= (
                    lr_scale
                    * step_size
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-8)
                )

    def _windows_with_spans(
        self, texts: Sequence[str], windows: Iterable[_Window]
    ) -> Iterator[tuple[_Window, np.ndarray]]:
        """Yield each window that decodes to at least one span, with its stride's tag scores."""
        for batch in itertools.batched(windows, _WINDOW_BATCH_SIZE):
            symbols = np.full((_STRIDE + 2 * _MARGIN, len(batch)), _PADDING, np.uint8)
            for column, (text_idx, start) in enumerate(batch):
                left_pad = max(_MARGIN - start, 0)
                snippet = texts[text_idx][
                    start - _MARGIN + left_pad : start + _STRIDE + _MARGIN
                ]
                symbols[left_pad : left_pad + len(snippet), column] = to_symbols(
                    snippet
                )
            scores = self.emissions(symbols)
            # Make scores relative to the outside tag so that a path without spans scores exactly 0.
            scores -= scores[:, :1].copy()
            pad_steps, pad_columns = np.nonzero(symbols == _PADDING)
            scores[pad_steps, 1:, pad_columns] = _IMPOSSIBLE_SCORE
            *_, best = viterbi_scores(scores, self.transitions - self.transitions[0, 0])
            for column in np.flatnonzero(best.max(axis=0) > 0):
                yield batch[column], scores[_MARGIN:-_MARGIN, :, column].copy()

    def _whole_runs(
        self, texts: Sequence[str], windows: set[_Window]
    ) -> dict[_Window, np.ndarray]:
        """Apply ``_windows_with_spans``, expanding in both directions while windows contain spans.

        The search radius doubles on each pass, so even a long run needs only a few passes.
        """
        window_scores, visited, radius = {}, set(), 1
        while windows:
            hits = dict(self._windows_with_spans(texts, sorted(windows)))
            window_scores |= hits
            visited |= windows
            frontier = {
                (text_idx, start + step * distance)
                for text_idx, start in hits
                for step in (-_STRIDE, _STRIDE)
                if (text_idx, start + step) not in visited
                for distance in range(1, radius + 1)
            }
            windows = {
                (i, pos) for i, pos in frontier - visited if 0 <= pos < len(texts[i])
            }
            radius *= 2
        return window_scores

    def find_spans(
        self, texts: Sequence[str], anchors: Iterable[Iterable[int]] | None = None
    ) -> list[list[Span]]:
        """Return the spans in each full text, in order.

        Overlapping windows are first decoded independently. Each run of adjacent windows with spans
        is then decoded again as one sequence, scoring each character with the window that has the
        most context for it. This avoids conflicts between windows and spans split at a boundary.

        If ``anchors`` gives positions in each text, the search starts only from those. Spans that
        cover an anchor are the same as in a full search; other spans may be omitted.
        """
        if anchors is None:
            anchors = (range(0, len(text), _STRIDE) for text in texts)
        windows = {
            (i, pos - pos % _STRIDE)
            for i, positions in enumerate(anchors)
            for pos in positions
        }
        run_starts, sequences, next_window = [], [], None
        for (text_idx, start), scores in sorted(
            self._whole_runs(texts, windows).items()
        ):
            if (text_idx, start) != next_window:
                run_starts.append((text_idx, start))
                sequences.append([])
            sequences[-1].append(scores)
            next_window = text_idx, start + _STRIDE

        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for (text_idx, offset), tags in zip(
            run_starts, viterbi_decode_chunked(sequences, self.transitions)
        ):
            labels = (tags - 1) // 2
            # A span ends at a label change or at the next begin tag.
            starts, lengths = runs(
                np.cumsum((tags % 2 == 1) | (np.diff(labels, prepend=-1) != 0))
            )
            spans = np.column_stack(
                [offset + starts, offset + starts + lengths, labels[starts]]
            )
            spans_by_text[text_idx] += map(tuple, spans[tags[starts] > 0].tolist())
        return spans_by_text
