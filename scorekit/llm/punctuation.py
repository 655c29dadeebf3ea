"""Normalize word boundaries in any script to ASCII so that byte lookup tables can detect them."""

import unicodedata
from collections.abc import Callable

import numpy as np

from scorekit.llm import ragged
from scorekit.llm.texts import SPACE, Texts

# Non-ASCII sentence terminators and apostrophes.
_FULL_STOPS = "…。！？；؟।"
_APOSTROPHES = "‘’"

# Inclusive code point ranges of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer,
# Hiragana and Katakana, and three Han ranges.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)


def to_ascii_punctuation(character: str) -> str:
    """Map a character to ASCII punctuation or a space. Letters, combining marks and numbers are unchanged."""
    if unicodedata.category(character)[0] in "LMN":
        return character
    if character in _FULL_STOPS:
        return "."
    if character in _APOSTROPHES:
        return "'"
    return '"' if "QUOTATION MARK" in unicodedata.name(character, "") else " "


def decode_non_ascii(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, byte length and code point of each non-ASCII character in UTF-8 data."""
    starts = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[starts]
    lengths = 2 + (lead_bytes >= 0xE0).astype(np.int32) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> lengths)
    for byte_index in (1, 2, 3):
        incomplete = np.flatnonzero(lengths > byte_index)
        code_points[incomplete] = (
            code_points[incomplete] << 6 | data[starts[incomplete] + byte_index] & 0x3F
        )
    return starts, lengths, code_points


def map_code_points(
    code_points: np.ndarray, function: Callable[[str], int]
) -> np.ndarray:
    """Map each code point to a byte, calling ``function`` once per distinct character."""
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [function(chr(code_point)) for code_point in distinct.tolist()]
    return lookup[code_points]


def normalize_punctuation(texts: Texts) -> Texts:
    """Apply :func:`to_ascii_punctuation` to every non-ASCII character."""
    starts, lengths, code_points = decode_non_ascii(texts.data)
    replacements = map_code_points(
        code_points,
        lambda char: (
            ord(mapped) if (mapped := to_ascii_punctuation(char)).isascii() else 0
        ),
    )
    to_replace = np.flatnonzero(replacements)
    if not len(to_replace):
        return texts
    data = texts.data.copy()
    data[starts[to_replace]] = replacements[to_replace]
    to_drop = ragged.concat_ranges(starts[to_replace] + 1, lengths[to_replace] - 1)
    return Texts(
        np.delete(data, to_drop),
        texts.offsets - np.searchsorted(to_drop, texts.offsets),
    )


def segment_unspaced_scripts(texts: Texts) -> Texts:
    """Insert spaces around each character in ``UNSPACED_SCRIPTS`` so that it is treated as a word."""
    if texts.data.max(initial=0) < 0xE0:
        return texts
    starts, lengths, code_points = decode_non_ascii(texts.data)
    is_unspaced = np.any(
        [
            (first <= code_points) & (code_points <= last)
            for first, last in UNSPACED_SCRIPTS
        ],
        axis=0,
    )
    positions = np.union1d(
        starts[is_unspaced], starts[is_unspaced] + lengths[is_unspaced]
    )
    positions = positions[positions < len(texts.data)]
    return Texts(
        np.insert(texts.data, positions, SPACE),
        texts.offsets + np.searchsorted(positions, texts.offsets),
    )
