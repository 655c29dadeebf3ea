"""Array representations of a batch of texts: UTF-8 bytes, word spans and 64-bit shingle hashes."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorekit.llm import ragged

SPACE = ord(" ")
NEWLINE = ord("\n")

# The constants of the SplitMix64 generator: its increment and its two multipliers.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps ``separators`` to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


# Translation tables that define word boundaries. Non-ASCII bytes are never separators.
SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace)
SPLIT_ON_WHITESPACE_CASED = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
SPLIT_ON_PUNCTUATION = _build_translation_table(string.whitespace + string.punctuation)
SPLIT_ON_NON_LETTERS = _build_translation_table(
    string.whitespace + string.punctuation + string.digits
)
SPLIT_ON_NON_ALPHANUMERICS = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    mixed = values + np.uint64(_GOLDEN_RATIO_64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes and offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray | Sequence[str | None]) -> "Texts":
        """Build a batch from a string column, treating nulls as empty strings."""
        if isinstance(column, pa.ChunkedArray):
            column = column.cast(pa.large_string()).combine_chunks()
        elif not isinstance(column, pa.Array):
            column = pa.array(column, pa.large_string())
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_string())
        if column.null_count:
            column = column.fill_null("")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Texts":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.LargeStringArray:
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.data)
        )

    def lower(self) -> "Texts":
        """Lowercase the texts, including non-ASCII characters."""
        return Texts.of(pc.utf8_lower(self.to_arrow()))

    def distinct(self) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Dictionary-encode the texts, returning the distinct values and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def folded(self, translation_table: bytes = SPLIT_ON_WHITESPACE) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(translation_table), np.uint8)

    def words(self, translation_table: bytes = SPLIT_ON_WHITESPACE) -> "Words":
        """Apply ``translation_table`` to the bytes, then split on spaces."""
        data = self.folded(translation_table)
        is_word_byte = data != SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        return Texts(
            self.data[self.data != SPACE],
            ragged.lengths_to_offsets(self.ends - self.starts),
        ).distinct()

    def hashed(self) -> "HashedWords":
        """Hash every word, eight bytes at a time."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = hash_uint64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra)
        byte_offsets = 8 * ragged.concat_ranges(np.ones_like(n_extra), n_extra)
        extra_blocks = (
            blocks[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        extra_hashes = hash_uint64(
            extra_blocks ^ hash_uint64(byte_offsets.view(np.uint64))
        )
        hashes[long_words] += ragged.sums(
            extra_hashes, ragged.lengths_to_offsets(n_extra)
        )
        return HashedWords(hashes + lengths.view(np.uint64), self.offsets)


@dataclass(frozen=True)
class HashedWords:
    hashes: np.ndarray
    offsets: np.ndarray

    def runs(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a position-independent polynomial hash of each word span using prefix sums."""
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(_GOLDEN_RATIO_64), out=prefix_sums[1:])
        return hash_uint64(
            (prefix_sums[stops] - prefix_sums[starts])
            * self._powers(pow(_GOLDEN_RATIO_64, -1, 2**64))[starts]
        )

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.hashes), base, np.uint64))

    def shingles(self, width: int) -> "Shingles":
        """Return all shingles of ``width`` words. A shorter text yields one shingle, or none if it has no words."""
        n_words = np.diff(self.offsets)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        starts = ragged.concat_ranges(self.offsets[:-1], counts)
        stops = starts + np.repeat(np.minimum(n_words, width), counts)
        return Shingles(
            self.runs(starts, stops), starts, stops, ragged.lengths_to_offsets(counts)
        )


@dataclass(frozen=True)
class Shingles:
    """Hashed shingles in text order. Shingle ``i`` spans the words in ``firsts[i]:stops[i]``."""

    hashes: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def sorted_unique_per_sequence(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence, returning the values and their new offsets."""
    values = values.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_first = ragged.run_starts(values)
    is_first[offsets[offsets < len(values)]] = True
    unique_offsets = offsets - np.searchsorted(np.flatnonzero(~is_first), offsets)
    return values[is_first], unique_offsets
