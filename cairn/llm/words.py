"""Words of a text and their 64-bit hashes, used inside Python tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; ``bytes.split()`` cuts UTF-8 text at exactly these bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Remembered hashes in one Python worker before the memory starts afresh.
MEMO_WORDS = 500_000

_FOLD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    if len(_hashes) > MEMO_WORDS:
        _hashes.clear()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def forget_words() -> None:
    """Free the remembered hashes."""
    _hashes.clear()


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, in order; none if there are fewer words."""
    n = len(hashes) - size + 1
    if n < 1:
        return hashes[:0]
    out = hashes[:n].copy()
    for j in range(1, size):
        out *= _FOLD
        out += hashes[j:j + n]
    return mixed(out)


def byte_slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` takes about ``most`` bytes each.

    A single longer row is a run of its own, so memory follows the longest text.
    """
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(size)
    if start < len(sizes):
        yield batch.slice(start)
