"""Exact byte-level BPE token counting, vectorized across pre-tokens.

The pre-tokens of a batch are concatenated into one array. Each round merges the lowest-ranked pair of
every pre-token at once. The symbols that remain when no pair can be merged are the tokens.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from scorekit.llm import ragged
from scorekit.llm.pieces import pieces
from scorekit.llm.tasks import BroadcastModel, apply_text_udf
from scorekit.llm.texts import NEWLINE, SPACE, Texts
from scorekit.runtime.files import SharedPath

_NO_RANK = np.iinfo(np.uint32).max
_SYMBOLS_PER_BATCH = 1 << 16

# Matches a visible character followed by whitespace, which always ends a pre-token.
_SEGMENT_END = re.compile(rb"(?:[!-~]|[\xc3-\xdf].)(?=[ \n])")


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON from a URI or a local path on the driver."""
    uri = path if re.match(r"\w+:/", path) else f"file://{os.path.abspath(path)}"
    return SharedPath(spark, uri).read_text()


class WordCache:
    """A per-worker cache of results for short strings, cleared when it is full."""

    def __init__(self, capacity: int = 600_000, max_word_length: int = 40):
        self._capacity = capacity
        self._longest = max_word_length
        self._known: dict = {}

    def look_up(
        self, words: list[str], compute: Callable[[list[str]], Sequence]
    ) -> list:
        """Return the result for each word, calling ``compute`` once for all cache misses."""
        results = list(map(self._known.get, words))
        if misses := [i for i, result in enumerate(results) if result is None]:
            if len(self._known) + len(misses) > self._capacity:
                self._known.clear()
            for i, result in zip(misses, compute([words[i] for i in misses])):
                results[i] = result
                if len(words[i]) <= self._longest:
                    self._known[words[i]] = result
        return results


class MergeTable:
    """The ranked merges of a BPE vocabulary."""

    def __init__(
        self, vocabulary: dict[str, int], merges: Sequence[str | Sequence[str]]
    ):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs]
        )
        self._products = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Unknown pairs get -1, which wraps to ``_NO_RANK`` as a uint32."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the resulting tokens and their offsets. Sequences must be non-empty."""
        empty = np.zeros(0, np.int32)
        finished = [(empty, empty, empty)]
        for rows in ragged.batch_slices(offsets, _SYMBOLS_PER_BATCH):
            batch_symbols = symbols[offsets[rows.start] : offsets[rows.stop]].astype(
                np.int32
            )
            lengths = np.diff(offsets[rows.start : rows.stop + 1])
            finished += self._rounds(
                np.arange(rows.start, rows.stop), lengths, batch_symbols
            )
        sequence_ids, lengths, tokens = map(np.concatenate, zip(*finished))
        return ragged.take(
            tokens, ragged.lengths_to_offsets(lengths), np.argsort(sequence_ids)
        )

    def _rounds(
        self, sequence_ids: np.ndarray, lengths: np.ndarray, symbols: np.ndarray
    ) -> Iterator[tuple]:
        """Run merge rounds, yielding the ids, lengths and symbols of the sequences that finish in each."""
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(sequence_ids):
            offsets = ragged.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_RANK
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks != _NO_RANK
            repeated_min_ranks = np.repeat(min_ranks, lengths)
            keep_mask = repeated_min_ranks != _NO_RANK
            yield sequence_ids[~is_active], lengths[~is_active], symbols[~keep_mask]

            pair_starts = _select_non_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == repeated_min_ranks))
            )
            symbols[pair_starts] = self._products[ranks[pair_starts]]
            keep_mask[pair_starts + 1] = False
            new_indices = ragged.lengths_to_offsets(keep_mask)
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            sequence_ids = sequence_ids[is_active]
            lengths = np.diff(new_indices[offsets])[is_active]

            changed = np.concatenate(
                [new_indices[pair_starts] - 1, new_indices[pair_starts]]
            )
            ranks[changed] = self._rank(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )


def _select_non_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting from the left."""
    indices = np.arange(len(pair_starts))
    run_start = np.maximum.accumulate(
        np.where(ragged.run_starts(pair_starts - indices), indices, 0)
    )
    return pair_starts[(indices - run_start) % 2 == 0]


def _split_into_segments(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts into short segments that can be tokenized independently, and return them with per-text offsets.

    A pre-token never continues from a visible character into whitespace, so it is safe to split there.
    Printable ASCII and the two-byte characters from U+00C0 are known to be visible.
    """
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > SPACE) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary[:-1] &= (data == SPACE) | (data == NEWLINE)
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Texts(data, bounds), np.searchsorted(bounds, texts.offsets)


class TokenCounter:
    """Counts tokens using a byte-level BPE definition in the ``tokenizers`` library's JSON format."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        self._merges = MergeTable(vocabulary, config["model"]["merges"])
        alphabet = ByteLevel.alphabet()
        self._byte_symbols = np.zeros(ord(max(alphabet)) + 1, np.int32)
        self._byte_symbols[list(map(ord, alphabet))] = [
            vocabulary[char] for char in alphabet
        ]
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_tokens = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        )
        self._memo = WordCache()

    def count(self, texts: Texts) -> np.ndarray:
        return sum(map(self._count_piece, pieces(texts, _SEGMENT_END)))

    def _count_piece(self, texts: Texts) -> np.ndarray:
        segments, offsets = _split_into_segments(texts)
        unique_segments, indices = segments.distinct()
        counts = self._memo.look_up(
            unique_segments.to_numpy(zero_copy_only=False).tolist(),
            self._count_segments,
        )
        return ragged.sums(np.array(counts, np.int64)[indices], offsets)

    def _count_segments(self, segments: list[str]) -> list[int]:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        pre_tokens, offsets, n_added = [], [0], []
        for segment in segments:
            parts = self._added_tokens.split(segment)
            pre_tokens += [
                pre_token for part in parts for pre_token, _ in pre_tokenize(part)
            ]
            offsets.append(len(pre_tokens))
            n_added.append(len(parts) - 1)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        _, token_offsets = self._merges.merge(
            self._byte_symbols[code_points], ragged.lengths_to_offsets(lengths)
        )
        return (np.diff(token_offsets[offsets]) + n_added).tolist()


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        or any(re.search(r"\s", token["content"]) for token in config["added_tokens"])
    ):
        raise ValueError(
            "token counting needs a plain byte-level BPE tokenizer, without a normalizer"
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, computed over each row's full ``text``.

    Both are 0 for null text. A special token in the text counts as one token, and no BOS or EOS tokens
    are added. Duplicate rows are counted separately, and very long texts are processed in chunks split
    at word boundaries. Requires no shuffle.
    """
    counter = BroadcastModel(
        docs.sparkSession,
        TokenCounter(read_tokenizer(docs.sparkSession, tokenizer_path)),
    )
    counts = apply_text_udf(
        lambda texts: {"n_tokens": counter.value.count(texts)}, "n_tokens long"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": counts["n_tokens"]})
