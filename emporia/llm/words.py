"""Words of whole texts as 64-bit hashes, for operators that compare word sequences."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

# A word is a run of bytes other than the ASCII white space \x20 and \x09-\x0D.
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(range(256)).lower()  # A-Z only

_STEP = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: list[str | None], lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and for each text the number of words up to its end."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join(raw) + b" "
    if lower:
        data = data.translate(_LOWER)
    points = np.frombuffer(data, np.uint8)
    white = _WHITE[points]
    before = np.concatenate(([True], white[:-1]))
    starts, ends = np.flatnonzero(before & ~white), np.flatnonzero(white & ~before)
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(points[~white])])
    return words, np.searchsorted(starts, np.cumsum([len(r) + 1 for r in raw]))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; every distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = np.fromiter((int.from_bytes(blake2b(w, digest_size=8).digest(), "little")
                            for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return distinct[coded.indices.to_numpy()]


def run_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` consecutive words from each position on; the last ``k - 1`` positions have none."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out *= _STEP
        out += hashes[j:j + n]
    return mix(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
