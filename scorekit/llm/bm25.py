"""Per-shard BM25 inverted index for retrieving documents without replacement."""

from dataclasses import dataclass

import numpy as np

from scorekit.llm import ragged

# Standard BM25 parameters: k1 controls term frequency saturation and b controls length normalization.
_K1 = 1.2
_B = 0.75


def inverse_document_frequency(doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
    return np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))


def tf_saturation(
    term_freqs: np.ndarray, doc_lengths: np.ndarray, mean_length: float
) -> np.ndarray:
    return (
        term_freqs
        * (_K1 + 1)
        / (term_freqs + _K1 * (1 - _B + _B * doc_lengths / (mean_length or 1)))
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics for scoring a shard, including the document ``frequency`` of each of its terms."""

    n_documents: int
    mean_length: float
    frequency: np.ndarray


def _build_postings(
    terms: np.ndarray, doc_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term ids, document indices and term frequencies for the sorted, distinct (term, document) pairs."""
    pairs = terms.astype(np.int64) << 32
    pairs |= np.repeat(np.arange(len(doc_lengths), dtype=np.int32), doc_lengths)
    pairs.sort()
    starts = np.flatnonzero(ragged.run_starts(pairs))
    pairs, term_freqs = pairs[starts], np.diff(starts, append=len(pairs)).astype(
        np.int32
    )
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32), term_freqs


class Bm25Index:
    """Inverted index where document ``i`` consists of the zero-based term ids ``terms[offsets[i]:offsets[i + 1]]``.

    Postings are weighted using ``corpus_stats``, which defaults to the statistics of the indexed documents.
    """

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        corpus_stats: CorpusStatistics | None = None,
    ):
        doc_lengths = np.diff(offsets)
        posting_terms, self._documents, term_freqs = _build_postings(terms, doc_lengths)
        self._frequency = np.bincount(posting_terms)
        self._first_posting = ragged.lengths_to_offsets(self._frequency)
        corpus_stats = corpus_stats or CorpusStatistics(
            len(doc_lengths), doc_lengths.mean(), self._frequency
        )
        self._weights = tf_saturation(
            term_freqs, doc_lengths[self._documents], corpus_stats.mean_length
        )
        self._weights *= inverse_document_frequency(
            corpus_stats.frequency, corpus_stats.n_documents
        )[posting_terms]

        forward_index = np.flatnonzero((self._frequency > 1)[posting_terms])
        forward_index |= self._documents[forward_index].astype(np.int64) << 32
        forward_index.sort()
        self._own_offsets = np.searchsorted(
            forward_index, np.arange(len(offsets)) << 32
        )
        forward_index &= 0xFFFFFFFF
        self._own_terms, self._own_weights = (
            posting_terms[forward_index],
            self._weights[forward_index],
        )
        self._unused_frequency = self._frequency.copy()
        self.unused = np.ones(len(doc_lengths), bool)

    def take(self, doc_index: int) -> None:
        """Mark a document as used, excluding it from subsequent searches."""
        self.unused[doc_index] = False
        self._unused_frequency[self._own_terms[self._own(doc_index)]] -= 1

    def neighbours(self, seed_doc: int, query_terms: int) -> np.ndarray:
        """Return unused documents matching ``seed_doc``'s top-weighted terms, by descending score, then by index."""
        terms = self._own_terms[self._own(seed_doc)]
        weights = self._own_weights[self._own(seed_doc)]
        has_unused_docs = self._unused_frequency[terms] > 0
        query = terms[has_unused_docs][
            np.argsort(-weights[has_unused_docs], kind="stable")[:query_terms]
        ]
        postings = ragged.concat_ranges(
            self._first_posting[query], self._frequency[query]
        )
        scores = np.bincount(
            self._documents[postings], self._weights[postings], len(self.unused)
        )
        matches = np.flatnonzero((scores > 0) & self.unused)
        return matches[np.argsort(-scores[matches], kind="stable")]

    def _own(self, doc_index: int) -> slice:
        return slice(self._own_offsets[doc_index], self._own_offsets[doc_index + 1])
