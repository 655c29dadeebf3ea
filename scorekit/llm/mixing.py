"""Vectorized logistic context mixing: bit predictors, a gated mixer, and an adaptive refinement stage.

An *event* is a target byte and the five preceding bytes, packed into one integer with the oldest byte
least significant. Each of the target's eight bits is predicted from the counts of zeros and ones observed
after six hashed contexts of 0 to 5 bytes, as in the PAQ compressors (Mahoney, 2005).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd

from scorekit.llm.texts import NEWLINE, SPACE, Texts, sliding_uint64

CONTEXT_BYTES = 5
N_PREDICTORS = CONTEXT_BYTES + 1

# There are only 65,793 possible short contexts, while the number of long contexts grows with the corpus.
SHORT_CONTEXTS = range(3)
LONG_CONTEXTS = range(3, N_PREDICTORS)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PADDING_BYTE = ord("\t")
_PRIOR_COUNT = np.float32(0.2)

# The gate index encodes the observation counts of the longest contexts, bucketed by these thresholds.
_GATING_PREDICTORS = 3
_COUNT_THRESHOLDS = (0.5, 4, 32, 512)

# The refinement stage has an interpolation knot at every integer logit within this range.
_LOGIT_RANGE = 12

# Per-byte lookup tables: its bits, most significant first, and each bit's prefix with a leading sentinel 1.
_BITS = (
    np.arange(256, dtype=np.int32)[:, None] >> np.arange(7, -1, -1, dtype=np.int32) & 1
)
_PATHS = np.arange(256, 512, dtype=np.int32)[:, None] >> np.arange(
    8, 0, -1, dtype=np.int32
)


def iter_event_batches(
    texts: Texts, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of at most ``batch_size`` events, along with the text offsets within each batch.

    Texts are normalised first: ASCII letters are lowercased, each word is followed by a single space,
    and a newline marks the end of the text. A long text can span several batches.
    """
    separator = bytes([SPACE, NEWLINE, *[_PADDING_BYTE] * CONTEXT_BYTES])
    joined = np.frombuffer(
        separator.join(np.split(texts.folded(), texts.offsets)), np.uint8
    )[2:]
    is_extra_space = joined == SPACE
    is_extra_space[1:] &= is_extra_space[:-1] | (joined[:-1] == _PADDING_BYTE)
    stream = joined[~is_extra_space]
    offsets = np.append(
        0,
        np.flatnonzero(stream == NEWLINE)
        + 1
        - CONTEXT_BYTES * np.arange(1, len(texts) + 1),
    )
    for start in range(0, len(stream) - CONTEXT_BYTES, batch_size):
        window = stream[start : start + CONTEXT_BYTES + batch_size]
        target_bytes = window[CONTEXT_BYTES:]
        events = sliding_uint64(window)[: len(target_bytes)][
            target_bytes != _PADDING_BYTE
        ].view(np.int64)
        events &= 256 ** (CONTEXT_BYTES + 1) - 1
        yield events, np.clip(offsets, 0, len(events))
        offsets = offsets - len(events)


def hashed(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash, so lookups that compare the full hash have no false matches."""
    return (values.view(np.uint64) * _HASH_MULTIPLIER).view(np.int64)


def _extract_target_bytes(events: np.ndarray) -> np.ndarray:
    return events >> 8 * CONTEXT_BYTES


def _hash_bit_contexts(events: np.ndarray, lengths: range) -> np.ndarray:
    """Hash each target bit's context bytes and bit prefix, flattened in (length, event, bit) order."""
    n_bytes = np.array(lengths)[:, None]
    contexts = (events & 256**CONTEXT_BYTES - 1) >> 8 * (
        CONTEXT_BYTES - n_bytes
    ) << 3 | n_bytes
    return hashed(
        contexts[..., None] << 8 | _PATHS[_extract_target_bytes(events)]
    ).ravel()


class Counters:
    """A hash table of zero and one counts for contexts of the given ``lengths``, with no eviction."""

    def __init__(self, lengths: range, contexts: np.ndarray, counts: np.ndarray):
        self.lengths = lengths
        self.contexts = pd.Index(contexts)
        # Unseen contexts resolve to index -1, so append a row of zero counts.
        self.counts = np.vstack([counts, [0, 0]])

    @classmethod
    def of(cls, events: np.ndarray, counts: np.ndarray, lengths: range) -> "Counters":
        slots, contexts = pd.factorize(_hash_bit_contexts(events, lengths))
        bits = _BITS[_extract_target_bytes(events)].ravel()
        weights = np.repeat(counts, 8)
        totals = np.zeros(2 * len(contexts), np.int64)
        for predictor_slots in np.split(slots, len(lengths)):
            np.add.at(totals, 2 * predictor_slots + bits, weights)
        return cls(lengths, contexts, totals.reshape(-1, 2))

    def before(self, events: np.ndarray) -> np.ndarray:
        """Look up the zero and one counts for each context length and each target bit of ``events``."""
        slots = self.contexts.get_indexer(_hash_bit_contexts(events, self.lengths))
        return self.counts.take(slots, axis=0).reshape(
            len(self.lengths), 8 * len(events), 2
        )


@dataclass(frozen=True)
class Opinions:
    """Mixer inputs for a batch of bits: the predictors' logits and the gates that select the mixing weights."""

    logits: np.ndarray
    gates: np.ndarray
    paths: np.ndarray
    bits: np.ndarray

    @classmethod
    def about(
        cls, events: np.ndarray, counters: Sequence[Counters], counted: bool = False
    ) -> "Opinions":
        """Compute the mixer inputs for ``events``.

        Set ``counted`` if the events are already included in ``counters`` to use leave-one-out counts.
        """
        target_bytes = _extract_target_bytes(events)
        counts = np.concatenate(
            [table.before(events) for table in counters], dtype=np.float32
        )
        zeros = counts[..., 0]
        ones = counts[..., 1]
        bits = _BITS[target_bytes].ravel().astype(np.float32)
        if counted:
            zeros, ones = zeros - (1 - bits), ones - bits
        gates = np.zeros(len(bits), np.int16)
        for n_observations in zeros[-_GATING_PREDICTORS:] + ones[-_GATING_PREDICTORS:]:
            gates *= len(_COUNT_THRESHOLDS) + 1
            for threshold in _COUNT_THRESHOLDS:
                gates += n_observations > threshold
        logits = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        return cls(logits, gates.astype(np.intp), _PATHS[target_bytes].ravel(), bits)


def _uniform_weights() -> np.ndarray:
    n_gates = (len(_COUNT_THRESHOLDS) + 1) ** _GATING_PREDICTORS
    return np.full((N_PREDICTORS, n_gates), 1 / N_PREDICTORS, np.float32)


def _zero_corrections() -> np.ndarray:
    return np.zeros(256 * (2 * _LOGIT_RANGE + 2), np.float32)


@dataclass(frozen=True)
class Mixer:
    """A gated logistic mixer with per-gate predictor ``weights`` and ``corrections`` to the mixed logit.

    Corrections are keyed by the current byte's bit prefix and interpolated between integer logits.
    """

    weights: np.ndarray = field(default_factory=_uniform_weights)
    corrections: np.ndarray = field(default_factory=_zero_corrections)

    def cost(self, inputs: Opinions) -> np.ndarray:
        """Return the coding cost of each byte, in bits."""
        mixed = self._mix(inputs)
        error_logits = self._refine(mixed, *_locate_knots(mixed, inputs.paths)) * (
            1 - 2 * inputs.bits
        )
        nats = np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
        return nats.reshape(-1, 8).sum(axis=1) / np.float32(np.log(2))

    def learn(
        self, batches: Iterable[tuple[Opinions, np.ndarray]], learning_rate: float
    ) -> None:
        """Update the parameters in place with one AdaGrad step per batch of weighted bytes."""
        parameters = (self.weights, self.corrections)
        squared_grad_sums = [np.ones(param.shape) for param in parameters]
        for inputs, sample_weights in batches:
            gradients = self._gradients(inputs, np.repeat(sample_weights, 8))
            for param, squared_grad_sum, gradient in zip(
                parameters, squared_grad_sums, gradients
            ):
                squared_grad_sum += gradient**2
                param -= learning_rate * gradient / np.sqrt(squared_grad_sum)

    def _gradients(
        self, inputs: Opinions, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mixed = self._mix(inputs)
        error = (_sigmoid(mixed) - inputs.bits) * sample_weights
        weight_grads = [
            np.bincount(inputs.gates, error * row, self.weights.shape[1])
            for row in inputs.logits
        ]
        knot, fraction = _locate_knots(mixed, inputs.paths)
        error = (
            _sigmoid(self._refine(mixed, knot, fraction)) - inputs.bits
        ) * sample_weights
        size = len(self.corrections)
        knot_grads = np.bincount(knot, error * (1 - fraction), size) + np.bincount(
            knot + 1, error * fraction, size
        )
        return np.array(weight_grads), knot_grads

    def _mix(self, inputs: Opinions) -> np.ndarray:
        return (self.weights.take(inputs.gates, axis=1) * inputs.logits).sum(axis=0)

    def _refine(
        self, mixed: np.ndarray, knot: np.ndarray, fraction: np.ndarray
    ) -> np.ndarray:
        return (
            mixed
            + self.corrections[knot] * (1 - fraction)
            + self.corrections[knot + 1] * fraction
        )


def _locate_knots(
    mixed: np.ndarray, bit_prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower knot index and the interpolation fraction for each mixed logit."""
    position = np.clip(mixed, -_LOGIT_RANGE, _LOGIT_RANGE) + _LOGIT_RANGE
    lower = np.floor(position)
    return (
        bit_prefixes * (2 * _LOGIT_RANGE + 2) + lower.astype(np.intp),
        position - lower,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
