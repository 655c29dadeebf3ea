"""First stage of the abuse grammar: map words to classes, including insults learned from labelled data."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorekit.llm.abuse_grammar import Symbol

_STEM_LENGTHS = range(3, 13)

# Toxic-to-clean frequency ratios: the minimum for a term to count as an insult, and the ratio at which
# its weight saturates.
_LEAST_RATIO, _FULL_RATIO = 8, 100
# Minimum log-likelihood ratio for an insult. The false positive rate is about one in a million words.
_SIGNIFICANCE_THRESHOLD = 12


@dataclass(frozen=True)
class Lexicon:
    """Maps ``words`` to their class and weight, and insult prefixes (``stems``) to their weight."""

    words: Mapping[str, tuple[Symbol, float]]
    stems: Mapping[str, float]

    @classmethod
    def of(cls, words_by_class: Mapping[Symbol, str]) -> "Lexicon":
        """Build a lexicon from a space-separated string of lowercase words for each class."""
        return cls(
            {
                word: (symbol, 1.0)
                for symbol, words in words_by_class.items()
                for word in words.split()
            },
            {},
        )

    def learn(self, counts: pa.Table) -> "Lexicon":
        """Return a lexicon with insults learned from ``counts`` added and those found to be benign removed.

        ``counts`` has one row per ``word``, with its document frequency in ``toxic`` and ``clean`` texts.
        """
        scorer = _TermScorer(
            pc.sum(counts["toxic"]).as_py(), pc.sum(counts["clean"]).as_py()
        )
        if not scorer.toxic_total or not scorer.clean_total:
            return self
        toxic = counts["toxic"].to_numpy()
        clean = counts["clean"].to_numpy()
        benign = counts["word"].filter(scorer.clears(toxic, clean))
        benign = set(
            benign.filter(
                pc.is_in(benign, pa.array(self.words, benign.type))
            ).to_pylist()
        )
        retained = {
            word: entry
            for word, entry in self.words.items()
            if entry[0] != Symbol.INSULT or word not in benign
        }
        learned = _iter_weighted_entries(counts["word"], scorer.weights(toxic, clean))
        insults = {word: (Symbol.INSULT, weight) for word, weight in learned}
        return Lexicon(
            insults | retained, {**self.stems, **dict(_stems(counts, scorer))}
        )

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and weight, using an exact match or falling back to the longest matching stem."""
        symbols = np.full(len(vocabulary), Symbol.WORD, np.int8)
        weights = np.ones(len(vocabulary))

        def apply_matches(
            keys: pa.Array, entries: Mapping[str, tuple[Symbol, float]]
        ) -> None:
            indices = (
                pc.index_in(keys, pa.array(list(entries), keys.type))
                .fill_null(-1)
                .to_numpy()
            )
            matches = np.array(list(entries.values())).reshape(-1, 2)[
                indices[indices >= 0]
            ]
            symbols[indices >= 0], weights[indices >= 0] = matches.T

        for length in sorted(set(map(len, self.stems))):
            stems = {
                stem: (Symbol.INSULT, weight)
                for stem, weight in self.stems.items()
                if len(stem) == length
            }
            apply_matches(pc.utf8_slice_codeunits(vocabulary, 0, length), stems)
        apply_matches(vocabulary, self.words)
        return symbols, weights


@dataclass(frozen=True)
class _TermScorer:
    """Scores a word or stem by comparing its toxic and clean counts with the totals over all words."""

    toxic_total: float
    clean_total: float

    def weights(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return weights between 0 and 1 based on the toxic-to-clean frequency ratio. Non-insults get 0."""
        totals = np.array([[self.toxic_total], [self.clean_total]])
        observed = np.maximum(np.stack([toxic, clean]), 1e-9)
        log_likelihood_ratio = (
            observed * np.log(observed / observed.sum(axis=0) * totals.sum() / totals)
        ).sum(axis=0)
        ratio = self._ratio(toxic, clean + 0.5)
        weights = np.log(np.clip(ratio, 1, _FULL_RATIO)) / np.log(_FULL_RATIO)
        return np.where(
            (log_likelihood_ratio >= _SIGNIFICANCE_THRESHOLD) & (ratio >= _LEAST_RATIO),
            weights,
            0,
        )

    def clears(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Flag words too common in clean texts to be insults, smoothing toxic counts that may be low by chance."""
        return (clean >= _SIGNIFICANCE_THRESHOLD) & (
            self._ratio(toxic + 1, clean + 0.5) < _LEAST_RATIO / 2
        )

    def _ratio(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        return toxic / self.toxic_total / (clean / self.clean_total)


def _iter_weighted_entries(
    entries: pa.ChunkedArray, weights: np.ndarray
) -> Iterator[tuple[str, float]]:
    return zip(entries.filter(weights > 0).to_pylist(), weights[weights > 0].tolist())


def _stems(counts: pa.Table, scorer: _TermScorer) -> Iterator[tuple[str, float]]:
    """Yield the prefixes associated with toxic texts, with their weights.

    A prefix must still qualify after excluding its most frequent next character in toxic texts, so that
    a single word cannot produce a stem.
    """

    def aggregate_by_prefix(table: pa.Table, length: int, *agg_funcs: str) -> pa.Table:
        prefixes = table.set_column(
            0, "word", pc.utf8_slice_codeunits(table["word"], 0, length)
        )
        aggregations = [
            (name, agg_func) for agg_func in agg_funcs for name in ("toxic", "clean")
        ]
        return prefixes.group_by("word", use_threads=False).aggregate(aggregations)

    for length in _STEM_LENGTHS:
        eligible = counts.filter(
            pc.greater_equal(pc.utf8_length(counts["word"]), length)
        )
        extensions = aggregate_by_prefix(eligible, length + 1, "sum").rename_columns(
            counts.column_names
        )
        stems = aggregate_by_prefix(
            extensions.sort_by([("toxic", "descending")]), length, "sum", "first"
        )
        toxic, clean, top_toxic, top_clean = (
            column.to_numpy() for column in stems.columns[1:]
        )
        residual_weights = scorer.weights(toxic - top_toxic, clean - top_clean)
        yield from _iter_weighted_entries(
            stems["word"],
            np.where(residual_weights > 0, scorer.weights(toxic, clean), 0),
        )
