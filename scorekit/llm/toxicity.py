"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon maps words to classes, and the composed transducers of :mod:`scorekit.llm.abuse_grammar`
weight each clause by its insults and threats. Training learns two things from labels: which words and stems
are insults, in any language, and how clause weights and text length map to a toxicity probability. Scoring
requires no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm import ragged
from scorekit.llm.abuse_grammar import ENGLISH, Grammar, Symbol
from scorekit.llm.abuse_lexicon import Lexicon
from scorekit.llm.pieces import WHITESPACE, pieces
from scorekit.llm.punctuation import normalize_punctuation
from scorekit.llm.samples import LabelledSample
from scorekit.llm.tasks import (
    BATCH_BYTES,
    Columns,
    BroadcastModel,
    apply_text_udf,
    scan_texts,
)
from scorekit.llm.texts import SPLIT_ON_NON_LETTERS, SPACE, Texts
from scorekit.llm.transducers import Transducer
from scorekit.runtime.workspace import ScratchTable

_CLAUSE_ENDS = b".!?;\n"
_CLAUSE_END = re.compile(b"[%s]" % _CLAUSE_ENDS)
_QUOTE = ord('"')
_DELIMITER_TABLE = bytes(byte in _CLAUSE_ENDS or byte == _QUOTE for byte in range(256))

# Prior coefficients: the intercept (log-odds of a text with no matches), then the slopes for log1p of total
# weight, maximum clause weight and weight per 100 words. Training applies an L2 penalty towards these values.
_PRIOR = (-5.0, 1.5, 1.5, 1.0)
_PRIOR_STRENGTH = 0.02
_NEWTON_STEPS = 60

# Texts with more distinct words than this are down-weighted, so that no single text dominates the lexicon.
_FULL_WEIGHT_WORDS = 500
_DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most ``max_rows`` labelled texts and ``max_bytes`` in total are sampled using ``seed``."""

    max_rows: int = 8000
    max_bytes: int = 24 << 20
    seed: int = 0
    grammar: Grammar = Grammar()


@dataclass(frozen=True)
class Clauses:
    """Matched clauses of a batch. Clause ``i`` is in text ``rows[i]``, and ``n_words`` is the word count per text."""

    rows: np.ndarray
    wording: Texts
    weights: np.ndarray
    is_threat: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    transducer: Transducer
    coefficients: tuple[float, ...] = _PRIOR

    @classmethod
    def untrained(
        cls, grammar: Grammar = Grammar(), lexicon: Lexicon = Lexicon.of(ENGLISH)
    ) -> "ToxicityModel":
        return cls(lexicon, grammar.compose())

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
        lexicon: Lexicon = Lexicon.of(ENGLISH),
    ) -> "ToxicityModel":
        """Fit the model on ``docs`` joined on ``doc_id`` to ``labels``, whose ``toxic`` column is 0 or 1.

        Other label values, null texts and null ids are ignored, and texts are deduplicated.
        Returns the :meth:`untrained` model unless both classes are present.
        """
        model = cls.untrained(settings.grammar, lexicon)
        texts, toxic, base_rate = _sample_training_data(docs, labels, settings)
        if toxic.all() or not toxic.any():
            return model
        model = replace(
            model, lexicon=lexicon.learn(_count_words_by_label(texts, toxic))
        )
        features = np.vstack(
            [model._features(texts[rows]) for rows in _iter_batch_slices(texts)]
        )
        # Sampling balances the classes, so reweight to the class distribution of the full labels table.
        weights = np.where(
            toxic, base_rate / toxic.mean(), (1 - base_rate) / (~toxic).mean()
        )
        return replace(model, coefficients=_calibrate(features, toxic, weights))

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each row's full text is toxic.

        All texts with no match, including null and empty ones, get the same low score. Scores depend only on
        the text, so duplicate rows score the same. Very long texts are processed in chunks split at clause
        boundaries; a clause is only split if it is itself several megabytes long.
        """
        model = BroadcastModel(docs.sparkSession, self)
        predictions = apply_text_udf(
            lambda texts: {"score": model.value.predict(texts)}, "score double"
        )
        return docs.withColumn("score", predictions["score"])

    def matched_clauses(self, docs: DataFrame) -> DataFrame:
        """Return the matched clauses that explain each score, skipping rows with a null id.

        The columns are ``doc_id``, ``clause`` (lowercased), ``weight`` and ``is_threat``.
        """
        model = BroadcastModel(docs.sparkSession, self)

        def extract_clauses(
            batches: Iterator[tuple[np.ndarray, Texts]],
        ) -> Iterator[Columns]:
            for ids, texts in batches:
                for matches in model.value._match(texts):
                    clause = matches.wording.to_arrow().cast(pa.string())
                    score_columns = {
                        "weight": matches.weights,
                        "is_threat": matches.is_threat,
                    }
                    yield {
                        "doc_id": ids[matches.rows],
                        "clause": clause,
                        **score_columns,
                    }

        return scan_texts(
            docs,
            extract_clauses,
            "doc_id long, clause string, weight double, is_threat boolean",
        )

    def predict(self, texts: Texts) -> np.ndarray:
        return _sigmoid((self._features(texts) * self.coefficients).sum(axis=1))

    def _features(self, texts: Texts) -> np.ndarray:
        total_weight, max_weight, n_words = np.zeros((3, len(texts)))
        for clauses in self._match(texts):
            np.add.at(total_weight, clauses.rows, clauses.weights)
            np.maximum.at(max_weight, clauses.rows, clauses.weights)
            n_words += clauses.n_words
        density = 100 * total_weight / (n_words + 10)
        return np.column_stack(
            [np.ones(len(texts)), *np.log1p([total_weight, max_weight, density])]
        )

    def _match(self, texts: Texts) -> Iterator[Clauses]:
        return (
            self._match_piece(_normalize_texts(chunk))
            for chunk in pieces(texts, WHITESPACE, _CLAUSE_END)
        )

    def _match_piece(self, texts: Texts) -> Clauses:
        """Run the transducer on the clauses that contain an ``INSULT`` or ``HARM`` word, as no others can match."""
        words = texts.words(SPLIT_ON_NON_LETTERS)
        vocabulary, word_ids = words.distinct()
        classes, strengths = self.lexicon.look_up(vocabulary)
        delimiters = np.flatnonzero(texts.folded(_DELIMITER_TABLE).view(bool))
        is_quote = texts.data[delimiters] == _QUOTE
        bounds = np.union1d(delimiters[~is_quote] + 1, texts.offsets)
        triggers = words.starts[
            np.isin(classes, (Symbol.INSULT, Symbol.HARM))[word_ids]
        ]
        candidates = np.unique(np.searchsorted(bounds, triggers, "right"))
        starts = bounds[candidates - 1]
        stops = bounds[candidates]

        word_idx = _indices_within_spans(words.starts, starts, stops)
        quotes = delimiters[is_quote][
            _indices_within_spans(delimiters[is_quote], starts, stops)
        ]
        is_opening = words.data.take(quotes + 1, mode="clip") != SPACE
        punctuation = np.r_[
            np.where(is_opening, Symbol.OPEN_QUOTE, Symbol.CLOSE_QUOTE),
            np.full(len(stops), Symbol.END),
        ]
        order = np.argsort(
            np.r_[words.starts[word_idx], quotes, stops - 1], kind="stable"
        )
        outputs, weights = self.transducer.run(
            np.r_[classes[word_ids[word_idx]], punctuation][order]
        )
        weights *= np.r_[strengths[word_ids[word_idx]], np.ones(len(punctuation))][
            order
        ] * (outputs >= Symbol.ABUSE)

        offsets = np.r_[0, np.flatnonzero(outputs == Symbol.END) + 1]
        weights = ragged.sums(weights, offsets)
        is_threat = ragged.sums(outputs == Symbol.THREAT, offsets)
        starts, lengths = starts[weights > 0], (stops - starts)[weights > 0]
        clause_texts = Texts(
            texts.data[ragged.concat_ranges(starts, lengths)],
            ragged.lengths_to_offsets(lengths),
        )
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        return Clauses(
            rows,
            clause_texts,
            weights[weights > 0],
            is_threat[weights > 0],
            words.counts,
        )


def _indices_within_spans(
    positions: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the indices of the sorted ``positions`` that fall within the ``[start, stop)`` spans."""
    lo = np.searchsorted(positions, starts)
    hi = np.searchsorted(positions, stops)
    return ragged.concat_ranges(lo, hi - lo)


def _normalize_texts(texts: Texts) -> Texts:
    return Texts.of(
        pc.replace_substring_regex(
            normalize_punctuation(texts).lower().to_arrow(), r"'t\b", " not"
        )
    )


def _iter_batch_slices(texts: Texts) -> Iterator[slice]:
    return ragged.batch_slices(texts.offsets, BATCH_BYTES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[Texts, np.ndarray, float]:
    """Return sampled training texts, their boolean labels and the toxic rate across all valid labels.

    Ids are sampled from the labels first, so that a bounded set can be broadcast without shuffling the texts.
    """
    valid_df = labels.select("doc_id", F.col("toxic").cast("double")).where(
        "toxic IN (0, 1) AND doc_id IS NOT NULL"
    )
    base_rate = valid_df.agg(F.avg("toxic")).first()[0]
    sort_key = F.xxhash64("doc_id", F.lit("toxicity"), F.lit(settings.seed))
    by_label = (
        valid_df.where(f"toxic = {label}")
        .distinct()
        .orderBy(sort_key)
        .limit(settings.max_rows)
        for label in (0, 1)
    )
    sampled_labels_df = F.broadcast(reduce(DataFrame.union, by_label))
    labelled = ScratchTable(
        docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    )
    sample = LabelledSample.draw(
        labelled.rows, "toxic", settings.max_rows, settings.max_bytes, settings.seed
    )
    labelled.drop()
    keep_mask = ~_is_near_duplicate(sample.texts)
    return (
        Texts.of(sample.texts.to_arrow().filter(keep_mask)),
        sample.labels[keep_mask] == 1,
        base_rate,
    )


def _is_near_duplicate(texts: Texts) -> np.ndarray:
    """Flag texts whose sampled shingles mostly occur in earlier texts.

    Rare words repeated across near-duplicates would otherwise be learned as insults.
    """
    hashes = [np.zeros(0, np.uint64)]
    rows = [np.zeros(0, np.int64)]
    for batch in _iter_batch_slices(texts):
        for chunk in pieces(texts[batch], WHITESPACE):
            shingles = chunk.words().hashed().shingles(_DEDUP_SHINGLE_WORDS)
            is_sampled = shingles.hashes % 4 == 0
            hashes.append(shingles.hashes[is_sampled])
            rows.append(batch.start + ragged.segment_ids(shingles.offsets)[is_sampled])
    rows = np.concatenate(rows)
    _, first_idx, inverse = np.unique(
        np.concatenate(hashes), return_index=True, return_inverse=True
    )
    return (
        np.bincount(rows, np.where(rows[first_idx][inverse] < rows, 1, -1), len(texts))
        > 0
    )


def _count_words_by_label(texts: Texts, toxic: np.ndarray) -> pa.Table:
    """Return the weighted document frequency of each ``word`` in ``toxic`` and ``clean`` texts."""
    tables = []
    for batch in _iter_batch_slices(texts):
        for chunk in pieces(texts[batch], WHITESPACE):
            words = _normalize_texts(chunk).words(SPLIT_ON_NON_LETTERS)
            vocabulary, word_ids = words.distinct()
            pairs = np.sort(ragged.segment_ids(words.offsets) << 32 | word_ids)
            rows, pair_word_ids = np.divmod(pairs[ragged.run_starts(pairs)], 1 << 32)
            weights, is_toxic = (
                np.minimum(_FULL_WEIGHT_WORDS / np.bincount(rows)[rows], 1),
                toxic[batch][rows],
            )
            counts = (
                np.bincount(pair_word_ids, weights * mask, len(vocabulary)).astype(
                    float
                )
                for mask in (is_toxic, ~is_toxic)
            )
            tables.append(pa.table([vocabulary, *counts], ["word", "toxic", "clean"]))
    by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
    return by_word.aggregate([("toxic", "sum"), ("clean", "sum")]).rename_columns(
        ["word", "toxic", "clean"]
    )


def _calibrate(
    features: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression regularized towards the prior, using damped Newton steps and non-negative slopes."""
    coefficients = np.array(_PRIOR)
    lower_bounds = np.r_[-np.inf, np.zeros(len(_PRIOR) - 1)]
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = (weights * (probs - toxic)) @ features + _PRIOR_STRENGTH * (
            coefficients - _PRIOR
        )
        free = (coefficients > lower_bounds) | (gradient < 0)
        hessian = (features[:, free].T * weights * probs * (1 - probs)) @ features[
            :, free
        ]
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(free.sum()), gradient[free]
        )
        coefficients[free] = np.maximum(
            coefficients[free] - step / max(np.abs(step).max(), 1), lower_bounds[free]
        )
    return tuple(coefficients.tolist())
