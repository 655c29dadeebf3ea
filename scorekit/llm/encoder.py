"""Encode whole texts to the token ids defined by a ``tokenizers`` file, minimising repeated work."""

import json
import string
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from scorekit.llm import ragged
from scorekit.llm.texts import Texts
from scorekit.llm.tokens import MergeTable

ID_TYPE = np.dtype("<u4")

# The concatenated token ids of several strings, and their offsets.
Ids = tuple[np.ndarray, np.ndarray]

_WORDS_PER_CALL = 4096
_WORDS_PER_COPY = 1 << 14
# Maximum bytes of words a worker caches across batches. Including token ids, the cache is four times this size.
_WORD_CACHE_BYTES = 8 << 20

# A run of Latin-1 letters followed by ASCII punctuation or the end of the word.
_PLAIN_STEM = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>(?:[[:punct:]].*)?)$"

# A fast path is enabled only if its output for this text matches the tokenizer's.
_PROBE_TEXT = (
    f"It's one, 2{string.whitespace}of the  ÉTÉ three-part Straße qzxjkvw?! (naïve) x1"
)


class TextEncoder:
    """Tokenizer wrapper with two fast paths for tokenizers that discard whitespace.

    Each distinct word is encoded once per batch and cached across batches until the cache is full. For
    lower-casing byte-level BPE tokenizers, plain stems are also encoded with vectorised merges, so only the
    remainder of each word goes through the library.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        words, (expected, _) = pa.array(_PROBE_TEXT.split()), self._encode_texts(
            [_PROBE_TEXT]
        )
        self._by_word = np.array_equal(self._encode_words(words)[0], expected)
        self._stems = (
            _StemMerger.of(json.loads(tokenizer_json)["model"])
            if self._by_word
            else None
        )
        if self._stems and not np.array_equal(self._encode_by_stem(words)[0], expected):
            self._stems = None
        self._known, self._known_ids = pa.array(
            [], pa.large_string()
        ), self._encode_words(words[:0])

    def encode(
        self,
        texts: Texts,
        vocabulary: pa.Array,
        word_indices: np.ndarray,
        word_offsets: np.ndarray,
    ) -> Ids:
        """Return the token ids of ``texts``, whose case-preserved words are ``vocabulary[word_indices]``."""
        if not self._by_word:
            return self._encode_texts(texts.to_arrow().to_pylist())
        ids, starts, lengths = self._look_up(vocabulary)
        # Gather in small chunks so the source indices stay in the CPU cache.
        chunks = np.split(
            word_indices, range(_WORDS_PER_COPY, len(word_indices), _WORDS_PER_COPY)
        )
        token_ids = np.concatenate(
            [
                ids.take(ragged.concat_ranges(starts[chunk], lengths[chunk]))
                for chunk in chunks
            ]
        )
        return token_ids, ragged.lengths_to_offsets(
            ragged.sums(lengths[word_indices], word_offsets)
        )

    def _look_up(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of all words, in arbitrary word order, with each word's start offset and token count."""
        positions = pc.index_in(self._known, vocabulary).fill_null(-1).to_numpy()
        is_new = np.ones(len(vocabulary), bool)
        is_new[positions[positions >= 0]] = False
        new_words = vocabulary.filter(is_new)
        new_ids = (
            self._encode_by_stem(new_words)
            if self._stems
            else self._encode_words(new_words)
        )
        ids, offsets = _concat_ids(
            ragged.take(*self._known_ids, np.flatnonzero(positions >= 0)), new_ids
        )
        if (
            len(Texts.of(self._known).data) + len(Texts.of(new_words).data)
            <= _WORD_CACHE_BYTES
        ):
            self._known, self._known_ids = pa.concat_arrays(
                [self._known, new_words]
            ), _concat_ids(self._known_ids, new_ids)
        order = np.argsort(np.r_[positions[positions >= 0], np.flatnonzero(is_new)])
        return ids, offsets[order], np.diff(offsets)[order].astype(np.int32)

    def _encode_texts(self, texts: list[str]) -> Ids:
        ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
            )
            for text in texts
        ]
        return np.concatenate(ids), ragged.lengths_to_offsets(list(map(len, ids)))

    def _encode_words(self, words: pa.Array) -> Ids:
        ids, lengths = [], []
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return np.array(ids, ID_TYPE), ragged.lengths_to_offsets(np.array(lengths, int))

    def _encode_by_stem(self, words: pa.Array) -> Ids:
        stems, suffixes = pc.extract_regex(words, _PLAIN_STEM).flatten()
        stems = pc.utf8_lower(stems).dictionary_encode()
        suffixes = pc.coalesce(suffixes, words).dictionary_encode()
        stem_ids, stem_offsets = self._stems.encode(Texts.of(stems.dictionary))
        suffix_ids, suffix_offsets = self._encode_words(suffixes.dictionary)
        # Layout: the stems, one empty sequence for words without a stem, then the suffixes.
        no_stem_index = len(stems.dictionary)
        parts = np.concatenate([stem_ids, suffix_ids]), np.concatenate(
            [stem_offsets, suffix_offsets + len(stem_ids)]
        )
        pairs = np.column_stack(
            [
                stems.indices.fill_null(no_stem_index),
                suffixes.indices.to_numpy() + no_stem_index + 1,
            ]
        )
        ids, offsets = ragged.take(*parts, pairs.ravel())
        return ids, offsets[::2]


def _concat_ids(first: Ids, second: Ids) -> Ids:
    return np.concatenate([first[0], second[0]]), np.concatenate(
        [first[1], len(first[0]) + second[1][1:]]
    )


class _StemMerger:
    """BPE encoder for strings that are a single pre-token, using an end-of-word symbol for the last byte."""

    def __init__(self, merges: MergeTable, byte_symbols: np.ndarray):
        self._merges, (self._inner, self._final) = merges, byte_symbols

    @classmethod
    def of(cls, model: dict) -> "_StemMerger | None":
        if (
            model.get("type") != "BPE"
            or not model.get("end_of_word_suffix")
            or model.get("ignore_merges")
        ):
            return None
        # Bytes whose character is not in the alphabet map to consecutive code points starting at U+0100.
        alphabet = set(ByteLevel.alphabet())
        spare_code_points = count(256)
        byte_chars = [
            chr(byte if chr(byte) in alphabet else next(spare_code_points))
            for byte in range(256)
        ]
        symbols = [
            [model["vocab"].get(c + suffix) for c in byte_chars]
            for suffix in ("", model["end_of_word_suffix"])
        ]
        if any(None in row for row in symbols):
            return None
        return cls(MergeTable(model["vocab"], model["merges"]), np.array(symbols))

    def encode(self, stems: Texts) -> Ids:
        symbols = self._inner[stems.data]
        ends = stems.offsets[1:] - 1
        symbols[ends] = self._final[stems.data[ends]]
        ids, offsets = self._merges.merge(symbols, stems.offsets)
        return ids.astype(ID_TYPE), offsets
