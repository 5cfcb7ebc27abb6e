"""Locally consistent names for word sequences, by recompression.

A round replaces every maximal run of one symbol by a symbol for the run, and
then every pair of a "left" and a "right" symbol by a symbol for the pair. A
new symbol's name is a hash of what it stands for, and the hash decides
whether it is left or right, so all tasks name alike without exchanging a
dictionary. Equal word sequences therefore get equal symbols inside, whatever
surrounds them; only near their ends can neighbours interfere. Each symbol
keeps its context: the words that settled it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from emporia.llm.words import mix, run_hashes

ROUNDS = 2
_RUN, _PAIR = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


@dataclass
class Symbols:
    """Symbols in text order: name, first word, text, and context as word positions [low, high)."""
    name: np.ndarray
    start: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray


def word_symbols(hashes: np.ndarray, text_of_word: np.ndarray) -> Symbols:
    at = np.arange(len(hashes))
    return Symbols(hashes, at, text_of_word, at, at + 1)


def _reach(s: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """How far context goes with one more symbol on the left or right; past a text's edge it has no end."""
    left, right = np.full(len(s.name), -1), np.full(len(s.name), np.iinfo(np.int64).max)
    inner = s.text[1:] == s.text[:-1]
    left[1:][inner] = s.low[:-1][inner]
    right[:-1][inner] = s.high[1:][inner]
    return left, right


def _merged(s: Symbols, first: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> Symbols:
    return Symbols(name, s.start[first], s.text[first], np.minimum(low, s.low[first]), high)


def compress_runs(s: Symbols) -> Symbols:
    changes = np.ones(len(s.name), bool)
    changes[1:] = (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])
    first = np.flatnonzero(changes)
    last = np.append(first[1:], len(s.name)) - 1
    length = (last - first + 1).astype(np.uint64)
    left, right = _reach(s)
    name = np.where(length > 1, mix(s.name[first] * _RUN + length), s.name[first])
    return _merged(s, first, name, left[first], np.maximum(right[last], s.high[last]))


def compress_pairs(s: Symbols) -> Symbols:
    is_right = (s.name >> np.uint64(17) & np.uint64(1)).astype(bool)
    opens = np.zeros(len(s.name), bool)
    opens[:-1] = ~is_right[:-1] & is_right[1:] & (s.text[1:] == s.text[:-1])
    closes = np.concatenate(([False], opens[:-1]))
    left, right = _reach(s)
    low, high = np.where(is_right & ~closes, left, s.low), np.where(is_right, s.high, right)
    first = np.flatnonzero(~closes)
    pair = opens[first]
    second = np.minimum(first + 1, len(s.name) - 1)
    name = np.where(pair, mix(s.name[first] * _PAIR + s.name[second]), s.name[first])
    return _merged(s, first, name, low[first], np.where(pair, np.maximum(s.high[second], s.high[first]), high[first]))


def window_symbols(hashes: np.ndarray, text_of_word: np.ndarray, window: int, before: int = 2, around: int = 8) -> np.ndarray:
    """A name for each run of ``window`` words, equal for equal runs in whatever texts they stand.

    It comes from the highest round of which the run settles a symbol alone.
    Short symbols are common, so a symbol counts with the ``around`` words
    about it, from ``before`` words ahead of it on, which must lie in the run,
    too; the least name of these wins. A run that crosses texts has a name
    that means nothing.
    """
    names = run_hashes(hashes, around)
    levels = [word_symbols(hashes, text_of_word)]
    for _ in range(ROUNDS):
        levels.append(compress_pairs(compress_runs(levels[-1])))
    n = max(0, len(hashes) - window + 1)
    out, open_ = np.zeros(n, np.uint64), np.arange(n)
    for s in reversed(levels):
        at, least = np.searchsorted(s.start, open_ + before), np.full(len(open_), np.iinfo(np.uint64).max)
        settled = np.zeros(len(open_), bool)
        for _ in range(window - around + 1):
            inside = np.minimum(at, len(s.name) - 1)
            fits = ((at < len(s.name)) & (s.low[inside] >= open_) & (s.high[inside] <= open_ + window)
                    & (s.start[inside] - before + around <= open_ + window))
            least[fits] = np.minimum(least[fits], names[s.start[inside[fits]] - before])
            settled |= fits
            at += 1
        out[open_[settled]] = least[settled]
        open_ = open_[~settled]
    return out
