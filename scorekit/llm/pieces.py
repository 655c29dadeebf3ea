"""Split very long texts into chunks to keep temporary arrays small during vectorized processing."""

import re
from collections.abc import Iterator

import numpy as np

from scorekit.llm import tasks
from scorekit.llm.texts import HashedWords, Texts

WHITESPACE = re.compile(rb"\s")


def pieces(
    texts: Texts, boundary: re.Pattern, preferred: re.Pattern | None = None
) -> Iterator[Texts]:
    """Yield the batch unchanged, or in consecutive chunks if it is a single oversized text.

    A chunk ends after the first ``boundary`` match past the batch size limit, or after a ``preferred``
    match if one occurs within another batch size. No bytes are dropped.
    """
    if not _is_oversized(texts):
        yield texts
        return
    data, start = memoryview(texts.data), 0
    while start < len(data):
        limit = start + tasks.BATCH_BYTES
        match = (
            preferred
            and preferred.search(data, limit, limit + tasks.BATCH_BYTES)
            or boundary.search(data, limit)
        )
        stop = match.end() if match else len(data)
        yield Texts(texts.data[start:stop], np.array([0, stop - start]))
        start = stop


def overlapping_words(texts: Texts, shingle_size: int) -> Iterator[HashedWords]:
    """Yield hashed words for each chunk from :func:`pieces`, overlapped to preserve the full text's shingles."""
    if not _is_oversized(texts):
        yield texts.words().hashed()
        return
    buffer = np.zeros(0, np.uint64)
    has_full_shingle = False
    for chunk in pieces(texts, WHITESPACE):
        buffer = np.concatenate([buffer, chunk.words().hashed().hashes])
        if len(buffer) >= shingle_size:
            yield HashedWords(buffer, np.array([0, len(buffer)]))
            buffer = buffer[len(buffer) - shingle_size + 1 :]
            has_full_shingle = True
    if not has_full_shingle:
        yield HashedWords(buffer, np.array([0, len(buffer)]))


def _is_oversized(texts: Texts) -> bool:
    return len(texts) == 1 and len(texts.data) > tasks.BATCH_BYTES
