"""A text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks that cover it completely. Each chunk's byte embeddings are
convolved, max-pooled and encoded by a hidden layer. The chunk features are then mean- and max-pooled
over the text to produce a single probability.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm import ragged
from scorekit.llm.samples import LabelledSample
from scorekit.llm.tasks import BroadcastModel, apply_text_udf
from scorekit.llm.texts import Texts

_PADDING = 256

# Chunks convolved per batch, chosen so that their activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 48

# Maximum number of chunks extracted and encoded at once, regardless of text length.
_CHUNKS_IN_MEMORY = 64 * _CHUNKS_PER_BATCH

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class QualitySettings:
    """Training reads at most ``max_rows`` labelled texts and ``max_bytes`` of text.

    Each step samples ``batch_size`` texts and up to ``chunks_per_step`` random chunks per text.
    """

    max_rows: int = 6_000
    max_bytes: int = 24 << 20
    chunk_bytes: int = 128
    filter_bytes: int = 5
    dimensions: int = 8
    filters: int = 32
    hidden: int = 16
    steps: int = 500
    batch_size: int = 32
    chunks_per_step: int = 12
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    parameters: Parameters
    settings: QualitySettings

    @classmethod
    def untrained(
        cls, settings: QualitySettings = QualitySettings()
    ) -> "QualityClassifier":
        """Initialize a model with random filters and a zeroed output layer, so every text scores 0.5."""
        rng = np.random.default_rng(settings.seed)
        fan_in = settings.filter_bytes * settings.dimensions
        parameters = {
            "embeddings": rng.normal(0, 0.5, (_PADDING + 1, settings.dimensions)),
            "filters": rng.normal(0, fan_in**-0.5, (fan_in, settings.filters)),
            "hidden": rng.normal(
                0, settings.filters**-0.5, (settings.filters, settings.hidden)
            ),
            "hidden_bias": np.zeros(settings.hidden),
            "output": np.zeros(2 * settings.hidden),
            "output_bias": np.zeros(1),
        }
        parameters["hidden"] -= parameters["hidden"].mean(axis=0)
        return cls(
            {name: values.astype(np.float32) for name, values in parameters.items()},
            settings,
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label: str = "quality",
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityClassifier":
        """Train on the texts whose ``label`` is 0 or 1. If there are none, every text scores 0.5.

        The sample is class-balanced, so the output bias is then corrected to the input's class prior.
        """
        labelled = docs.where(F.col(label).cast("double").isin(0, 1))
        sample = LabelledSample.draw(
            labelled, label, settings.max_rows, settings.max_bytes, settings.seed
        )
        model = cls.untrained(settings)
        is_positive = sample.labels.astype(float) == 1
        if len(is_positive):
            model._descend(sample.texts, is_positive)
        if is_positive.any() and not is_positive.all():
            prior_odds = (
                sample.label_rows[is_positive][0] / sample.label_rows[~is_positive][0]
            )
            model.parameters["output_bias"] += np.log(
                prior_odds * (~is_positive).sum() / is_positive.sum()
            )
        return model

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1, computed over each row's full text.

        Null or empty text is scored as one chunk of padding, and duplicate rows get the same score. Very long
        texts are processed a few thousand chunks at a time. No shuffle is required.
        """
        model_bc = BroadcastModel(docs.sparkSession, self)
        scored = apply_text_udf(
            lambda texts: {"score": model_bc.value.predict(texts)}, "score double"
        )
        return docs.withColumn("score", scored["score"])

    def predict(self, texts: Texts) -> np.ndarray:
        counts = self._chunk_counts(texts)
        offsets = ragged.lengths_to_offsets(counts)
        totals = np.zeros((len(texts), self.settings.hidden))
        maxima = np.full_like(totals, -np.inf)
        for start in range(0, offsets[-1], _CHUNKS_IN_MEMORY):
            flat_indices = np.arange(start, min(start + _CHUNKS_IN_MEMORY, offsets[-1]))
            rows = np.searchsorted(offsets, flat_indices, "right") - 1
            chunks = self._chunks(texts, rows, flat_indices - offsets[rows])
            pooled = [
                self._convolve(batch).max(axis=0) for batch in _batch_chunks(chunks)
            ]
            chunk_features = self._describe(np.concatenate(pooled))
            starts = np.flatnonzero(ragged.run_starts(rows))
            totals[rows[starts]] += np.add.reduceat(chunk_features, starts)
            maxima[rows[starts]] = np.maximum(
                maxima[rows[starts]], np.maximum.reduceat(chunk_features, starts)
            )
        return self._probability(np.hstack([totals / counts[:, None], maxima]))

    @property
    def _stride(self) -> int:
        """Step between chunks, leaving just enough overlap to cover every filter window."""
        return self.settings.chunk_bytes - self.settings.filter_bytes + 1

    def _chunk_counts(self, texts: Texts) -> np.ndarray:
        return np.maximum(
            -(
                -(np.diff(texts.offsets) + self.settings.filter_bytes - 1)
                // self._stride
            ),
            1,
        )

    def _chunks(
        self, texts: Texts, rows: np.ndarray, chunk_indices: np.ndarray
    ) -> np.ndarray:
        """Extract chunk ``chunk_indices[i]`` of text ``rows[i]``, aligning the last chunk to the end of its text.

        Texts are padded on both sides so that their first and last bytes also pass through every filter tap.
        """
        size = self.settings.chunk_bytes
        pad_width = self.settings.filter_bytes - 1
        lengths = np.diff(texts.offsets)[rows]
        starts = (
            np.minimum(
                chunk_indices * self._stride,
                np.maximum(lengths + 2 * pad_width - size, 0),
            )
            - pad_width
        )
        first = np.maximum(-starts, 0)
        stop = np.minimum(lengths - starts, size)
        in_bounds = (first[:, None] <= np.arange(size)) & (
            np.arange(size) < stop[:, None]
        )
        chunks = np.full(in_bounds.shape, _PADDING, np.int16)
        chunks[in_bounds] = texts.data[
            ragged.concat_ranges(texts.offsets[rows] + starts + first, stop - first)
        ]
        return chunks

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations with shape (position, chunk, filter)."""
        filters = self.parameters["filters"]
        embedded = (
            self.parameters["embeddings"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, len(filters), axis=1)[
            :, :: self.settings.dimensions
        ]
        # One small matrix product per position avoids a copy and stays below the BLAS threading threshold.
        return windows.transpose(1, 0, 2) @ filters

    def _head(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden features of each chunk, and the pooled features and probability of each text."""
        chunk_features = self._describe(pooled)
        means = (
            np.add.reduceat(chunk_features, offsets[:-1]) / np.diff(offsets)[:, None]
        )
        text_features = np.hstack(
            [means, np.maximum.reduceat(chunk_features, offsets[:-1])]
        )
        return chunk_features, text_features, self._probability(text_features)

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(
            pooled.astype(float) @ self.parameters["hidden"]
            + self.parameters["hidden_bias"]
        )

    def _probability(self, text_features: np.ndarray) -> np.ndarray:
        logits = (
            text_features @ self.parameters["output"] + self.parameters["output_bias"]
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def loss_and_gradient(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Parameters]:
        """Compute the mean cross-entropy loss and its gradient for a batch of chunked texts."""
        weights, settings = self.parameters, self.settings
        peaks = np.concatenate(
            [self._convolve(batch).argmax(axis=0) for batch in _batch_chunks(chunks)]
        )
        # Max pooling passes on only each filter's argmax window, so no other window has a gradient.
        positions = peaks[:, :, None] + np.arange(settings.filter_bytes)
        peak_bytes = chunks[np.arange(len(chunks))[:, None, None], positions]
        windows = (
            weights["embeddings"].take(peak_bytes, axis=0).reshape(*peaks.shape, -1)
        )
        pooled = np.einsum("cfs,sf->cf", windows, weights["filters"])
        chunk_features, text_features, probability = self._head(pooled, offsets)

        text_indices = ragged.segment_ids(offsets)
        grad_logits = (probability - labels) / len(labels)
        grad_mean, grad_max = np.hsplit(np.outer(grad_logits, weights["output"]), 2)
        is_max = chunk_features == text_features[text_indices, settings.hidden :]
        grad_max = grad_max / np.add.reduceat(is_max, offsets[:-1])
        grad_features = (grad_mean / np.diff(offsets)[:, None])[
            text_indices
        ] + grad_max[text_indices] * is_max
        grad_hidden = grad_features * (1 - chunk_features**2)
        grad_pooled = (grad_hidden @ weights["hidden"].T).astype(windows.dtype)
        n_taps = settings.filters * settings.filter_bytes
        taps = peak_bytes.reshape(len(chunks), -1).astype(int) * n_taps + np.arange(
            n_taps
        )
        grad_by_tap = np.bincount(
            taps.ravel(),
            np.repeat(grad_pooled, settings.filter_bytes),
            (_PADDING + 1) * n_taps,
        )
        loss = -np.log(np.where(labels, probability, 1 - probability) + 1e-12).mean()
        return loss, {
            "embeddings": grad_by_tap.reshape(-1, n_taps)
            @ weights["filters"].T.reshape(n_taps, -1),
            "filters": np.einsum("cfs,cf->sf", windows, grad_pooled),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": text_features.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _descend(self, texts: Texts, labels: np.ndarray) -> None:
        """Train in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to 0."""
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        n_chunks = self._chunk_counts(texts)
        moments = {
            name: np.zeros((2, *values.shape))
            for name, values in self.parameters.items()
        }
        for step in range(1, settings.steps + 1):
            batch = rng.integers(len(texts), size=settings.batch_size)
            counts = np.minimum(n_chunks[batch], settings.chunks_per_step)
            rows = np.repeat(batch, counts)
            stratified_positions = ragged.concat_ranges(
                np.zeros_like(counts), counts
            ) + rng.random(len(rows))
            chunk_indices = (
                stratified_positions * n_chunks[rows] / np.repeat(counts, counts)
            ).astype(int)
            chunks = self._chunks(texts, rows, chunk_indices)
            _, gradient = self.loss_and_gradient(
                chunks, ragged.lengths_to_offsets(counts), labels[batch]
            )
            learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
            learning_rate *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for name, (first_moment, second_moment) in moments.items():
                first_moment += 0.1 * (gradient[name] - first_moment)
                second_moment += 0.01 * (gradient[name] ** 2 - second_moment)
                self.parameters[name] -= (
                    learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
                )


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start : start + _CHUNKS_PER_BATCH]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
    ]
