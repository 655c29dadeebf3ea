"""Language identification from averaged subword embeddings (Joulin et al., 2017).

Each text is represented by the mean embedding of its words' hashed byte n-grams and classified by
a linear softmax layer. The embeddings and classifier are trained with stochastic gradient descent.
Held-out texts are then used to calibrate the probabilities and select a rejection threshold.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from scorekit.llm import ragged
from scorekit.llm.pieces import pieces
from scorekit.llm.samples import LabelledSample
from scorekit.llm.tasks import Columns, BroadcastModel, apply_text_udf
from scorekit.llm.texts import SPLIT_ON_NON_LETTERS, SPACE, Texts, sliding_uint64

UNDETERMINED = "und"

# Subword lengths in bytes. Byte pairs are few enough to index buckets directly; longer n-grams are hashed.
_SUBWORD_BYTES = (2, 3, 4, 6)
_N_BYTE_PAIRS = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 1 << 16
_MAX_PASSAGE_LENGTH = 64
_CALIBRATION_PASSAGES = 4096

# ASCII whitespace, punctuation and digits.
_WORD_END = re.compile(rb"[\s!-@\[-`{-~]")


@dataclass(frozen=True)
class LanguageSettings:
    """Training and calibration settings for language identification.

    Training samples at most ``max_rows`` labelled texts and ``max_bytes`` bytes, holding out 20% of the
    texts for calibration. The rejection threshold is the lowest confidence, at least 0.5, at which
    the accepted calibration passages reach the target ``precision``.
    """

    max_rows: int = 6_000
    max_bytes: int = 16 << 20
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 4.0
    precision: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if 1 << self.bucket_bits < _N_BYTE_PAIRS:
            raise ValueError("bucket_bits must be 16 or more")


def _buckets(words: Texts, bucket_bits: int) -> np.ndarray:
    """Return the bucket ids of each word's subwords.

    Subwords start at the leading space and at every byte of the word, and are truncated at the word boundary.
    """
    padded = np.insert(words.data, words.offsets, SPACE)
    offsets = words.offsets + np.arange(len(words) + 1)
    remaining_bytes = np.repeat(offsets[1:] + 1, np.diff(offsets)) - np.arange(
        offsets[-1]
    )
    windows = sliding_uint64(padded)[:-1].copy()
    buckets = np.empty((len(remaining_bytes), len(_SUBWORD_BYTES)), np.int32)
    buckets[:, 0] = windows % _N_BYTE_PAIRS
    for column, n_bytes in enumerate(_SUBWORD_BYTES[1:], start=1):
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, n_bytes)).view(np.uint64)
        subwords = windows << unused_bits >> unused_bits
        buckets[:, column] = subwords * _HASH_MULTIPLIER >> (64 - bucket_bits)
    return buckets.ravel()


@dataclass(frozen=True)
class _Subwords:
    """Tokenized texts, stored as indices into a vocabulary that maps each word to its subword buckets."""

    words: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    bucket_offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, bucket_bits: int) -> "_Subwords":
        words = texts.lower().words(SPLIT_ON_NON_LETTERS)
        distinct_words, word_ids = words.distinct()
        vocabulary = Texts.of(distinct_words)
        offsets = len(_SUBWORD_BYTES) * (
            vocabulary.offsets + np.arange(len(vocabulary) + 1)
        )
        buckets = np.empty(offsets[-1], np.int32)
        for batch in ragged.batch_slices(vocabulary.offsets, _HASH_BATCH_SIZE):
            buckets[offsets[batch.start] : offsets[batch.stop]] = _buckets(
                vocabulary[batch], bucket_bits
            )
        return cls(word_ids, words.offsets, buckets, offsets)

    def byte_pairs(self) -> "_Subwords":
        stride = len(_SUBWORD_BYTES)
        return replace(
            self,
            buckets=self.buckets[::stride],
            bucket_offsets=self.bucket_offsets // stride,
        )

    def summed_embeddings(
        self, embeddings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's embedding sum and subword count, computing each distinct word's sum only once."""
        subword_counts = ragged.sums(
            np.diff(self.bucket_offsets)[self.words], self.text_offsets
        )
        word_sums = ragged.sums(
            embeddings.take(self.buckets, axis=0), self.bucket_offsets
        )
        return (
            ragged.sums(
                word_sums.astype(float).take(self.words, axis=0), self.text_offsets
            ),
            subword_counts,
        )

    def passages(
        self, text_ids: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one passage per text in ``text_ids``, favouring short ones, and return the buckets and offsets."""
        n_words = np.diff(self.text_offsets)[text_ids]
        lengths = np.minimum(
            (_MAX_PASSAGE_LENGTH ** rng.random(len(text_ids))).astype(int), n_words
        )
        starts = self.text_offsets[text_ids] + rng.integers(n_words - lengths + 1)
        word_ids = self.words[ragged.concat_ranges(starts, lengths)]
        subword_counts = (
            self.bucket_offsets[word_ids + 1] - self.bucket_offsets[word_ids]
        )
        buckets = self.buckets[
            ragged.concat_ranges(self.bucket_offsets[word_ids], subword_counts)
        ]
        return (
            buckets,
            ragged.lengths_to_offsets(subword_counts)[
                ragged.lengths_to_offsets(lengths)
            ],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier.

    Logits scale with text length: a text with ``half_evidence`` subwords gets half those of a very long one.

    Softmax picks a language even for scripts unseen in training, so the score is reduced proportionally
    when fewer than half of a text's byte pairs are in ``known_pairs``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    known_pairs: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_col: str = "lang",
        settings: LanguageSettings = LanguageSettings(),
    ) -> "LanguageIdentifier":
        """Train on labelled texts that contain at least one word. If there are none, the model has no languages."""
        sample = LabelledSample.draw(
            docs, label_col, settings.max_rows, settings.max_bytes, settings.seed
        )
        subwords = _Subwords.of(sample.texts, settings.bucket_bits)
        valid_ids = np.flatnonzero(np.diff(subwords.text_offsets))
        languages = sorted(set(sample.labels[valid_ids]))
        known_pairs = np.zeros((_N_BYTE_PAIRS, 1), np.float32)
        known_pairs[subwords.byte_pairs().buckets] = 1
        if not languages:
            return cls((), np.zeros_like(known_pairs), np.zeros((1, 1)), known_pairs)
        ids_by_language = [
            valid_ids[sample.labels[valid_ids] == language] for language in languages
        ]
        # With fewer than five texts, a language is too small for a holdout and calibrates on its training texts.
        train_ids = [ids[len(ids) // 5 :] for ids in ids_by_language]
        calibration_ids = [ids[: len(ids) // 5 or None] for ids in ids_by_language]
        rng = np.random.default_rng(settings.seed)

        def sample_batches(strata: list[np.ndarray], count: int) -> Iterator[tuple]:
            text_ids = np.concatenate(strata)
            offsets = ragged.lengths_to_offsets(list(map(len, strata)))
            for _ in range(count):
                targets = rng.integers(len(strata), size=settings.batch_size)
                sampled_ids = text_ids[
                    rng.integers(offsets[targets], offsets[targets + 1])
                ]
                yield *subwords.passages(sampled_ids, rng), targets

        embeddings, weights = _descend(
            sample_batches(train_ids, settings.steps), len(languages), settings
        )
        # Project onto the subspace the classifier uses, which may have fewer dimensions than the embeddings.
        basis, weights = np.linalg.qr(weights)
        model = cls(
            tuple(map(str, languages)), embeddings @ basis, weights, known_pairs
        )
        n_batches = -(-_CALIBRATION_PASSAGES // settings.batch_size)
        return model._calibrated(
            sample_batches(calibration_ids, n_batches), settings.precision
        )

    def _calibrated(
        self, batches: Iterator[tuple], precision: float
    ) -> "LanguageIdentifier":
        pooled = [
            (_mean_pool_embeddings(self.embeddings, b, offsets), np.diff(offsets), t)
            for b, offsets, t in batches
        ]
        means, subword_counts, targets = map(np.concatenate, zip(*pooled))

        def log_loss(model: LanguageIdentifier) -> float:
            return -np.log(
                model._probabilities(means, subword_counts)[
                    np.arange(len(subword_counts)), targets
                ]
                + 1e-12
            ).sum()

        grid = product(np.geomspace(0.25, 16, 13), (0, 8, 16, 32, 64, 128, 256))
        model = min(
            (replace(self, sharpness=s, half_evidence=h) for s, h in grid), key=log_loss
        )
        probabilities = model._probabilities(means, subword_counts)
        order = np.argsort(-probabilities.max(axis=1), kind="stable")
        n_correct = np.cumsum((probabilities.argmax(axis=1) == targets)[order])
        valid_cutoffs = np.flatnonzero(
            n_correct >= precision * np.arange(1, len(order) + 1)
        )
        # Fall back to 0.5 if the labels are too noisy to reach the target precision.
        threshold = (
            probabilities[order[valid_cutoffs[-1]]].max()
            if len(valid_cutoffs) > len(order) // 2
            else 0.5
        )
        return replace(model, threshold=max(float(threshold), 0.5))

    def _probabilities(
        self, means: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        logit_scale = (
            self.sharpness
            * subword_counts
            / np.maximum(subword_counts + self.half_evidence, 1)
        )
        return _softmax(
            np.einsum("td,dl->tl", means, self.weights) * logit_scale[:, None]
        )

    def _evidence(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Compute the per-text statistics needed for prediction. They are additive across a text's chunks."""
        subwords = _Subwords.of(texts, len(self.embeddings).bit_length() - 1)
        has_letter = pc.match_substring_regex(texts.to_arrow(), r"\pL").to_numpy(
            zero_copy_only=False
        )
        n_known, n_pairs = subwords.byte_pairs().summed_embeddings(self.known_pairs)
        return (
            *subwords.summed_embeddings(self.embeddings),
            n_known[:, 0],
            n_pairs,
            has_letter,
        )

    def predict(self, texts: Texts) -> Columns:
        sums, subword_counts, n_known, n_pairs, n_letter_chunks = map(
            sum, zip(*map(self._evidence, pieces(texts, _WORD_END)))
        )
        probabilities = self._probabilities(
            sums / np.maximum(subword_counts, 1)[:, None], subword_counts
        )
        is_classifiable = (n_letter_chunks > 0) & bool(self.languages)
        known_ratio = n_known / np.maximum(n_pairs, 1)
        score = (
            is_classifiable * probabilities.max(axis=1) * np.minimum(2 * known_ratio, 1)
        )
        labels = np.array([*self.languages, UNDETERMINED], object)
        return {
            "lang_pred": labels[
                np.where(is_classifiable, probabilities.argmax(axis=1), -1)
            ],
            "score": score,
            "accepted": score >= self.threshold,
        }

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column, computed from ``text``, with the fields that :meth:`transform` adds."""
        model = BroadcastModel(spark, self)
        schema = "lang_pred string, score double, accepted boolean"
        return apply_text_udf(lambda texts: model.value.predict(texts), schema)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Predict the most likely language of each row's full text, without a shuffle.

        Adds ``lang_pred``, its probability ``score``, and ``accepted`` (whether the score meets the
        threshold). Ties are broken alphabetically. Null texts and texts without letters are labelled
        ``und``, scored 0 and rejected, as are all texts if the model has no languages. Predictions depend
        only on the row's text, so duplicate rows get the same result. Very long texts are split into
        chunks at word boundaries, and the chunk statistics are summed.
        """
        prediction = self.prediction(docs.sparkSession)
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "accepted")}
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _mean_pool_embeddings(
    embeddings: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return (
        ragged.sums(embeddings.take(buckets, axis=0), offsets)
        / np.diff(offsets)[:, None]
    )


def _descend(
    batches: Iterator[tuple], n_languages: int, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with SGD. Embeddings are zero-initialised so unseen subwords favour no language."""
    dim = settings.dimensions
    embeddings = np.zeros((1 << settings.bucket_bits, dim), np.float32)
    weights = np.random.default_rng(settings.seed).normal(
        0, dim**-0.5, (dim, n_languages)
    )
    for step, (buckets, offsets, targets) in enumerate(batches):
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        means = _mean_pool_embeddings(embeddings, buckets, offsets)
        subword_counts = np.diff(offsets)
        errors = _softmax(means @ weights)
        errors[np.arange(len(targets)), targets] -= 1
        updates = (
            errors @ weights.T * (learning_rate / subword_counts[:, None])
        ).astype(np.float32)
        weights -= learning_rate * means.T @ errors / len(targets)
        flat_indices = buckets[:, None] * dim + np.arange(dim)
        np.subtract.at(
            embeddings.reshape(-1),
            flat_indices.ravel(),
            np.repeat(updates, subword_counts, axis=0).ravel(),
        )
    return embeddings, weights.astype(np.float32)
