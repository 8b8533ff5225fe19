"""Word shingles of whole texts, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from cofollow.llm.rolling import RangeHash, mix

WORDS = 5
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct five-word shingles of ``text``, A to Z lower-cased, in ascending hash order.

    A text of fewer words has one shingle, its whole word sequence; a text without
    words, or none at all, has no shingle.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = RangeHash(data).of(starts, ends)
    width = min(WORDS, len(words))
    return np.unique(_shingles(words, np.arange(len(words) - width + 1), width))


def _shingles(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The hashes of ``width`` words from each of ``starts``."""
    hashes = np.full(len(starts), width, np.uint64)
    for i in range(width):
        hashes = mix(hashes * _STEP + words[starts + i])
    return hashes


def line_shingles(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of every line of ``texts``, as ``(line, hash)`` in no order, repeated ones included.

    Lines are numbered through all texts. Short lines are cheap, as no line is handled by itself.
    """
    data = np.frombuffer("\n".join(texts).encode("utf-8", "surrogatepass").lower(), np.uint8)
    starts, ends = word_bounds(data)
    words = RangeHash(data).of(starts, ends)
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    inside = np.flatnonzero(line[WORDS - 1 :] == line[: len(line) - WORDS + 1]) if len(line) >= WORDS else np.zeros(0, np.int64)
    lines, hashes = [line[inside]], [_shingles(words, inside, WORDS)]
    numbers, first, length = np.unique(line, return_index=True, return_counts=True)
    for width in range(1, WORDS):
        short = length == width
        lines.append(numbers[short])
        hashes.append(_shingles(words, first[short], width))
    return np.concatenate(lines), np.concatenate(hashes)


def by_line(line: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays in the order of lines, then tokens."""
    order = np.argsort(tokens)
    # A narrow type is sorted in linear time.
    narrow = line.astype(np.min_scalar_type(line.max(initial=0)))
    order = order[np.argsort(narrow[order], kind="stable")]
    return line[order], tokens[order]


def line_sets(line: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of every line, in the order of :func:`by_line`."""
    line, tokens = by_line(line, tokens)
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (tokens[1:] != tokens[:-1])
    return line[new], tokens[new]


def slices(texts: Sequence[str], size: int = 1 << 20) -> Iterator[slice]:
    """Cut ``texts`` into runs of about ``size`` characters, none inside a text."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def linked(left: np.ndarray, right: np.ndarray, percent: int = 75) -> bool:
    """Whether two sorted sets overlap in at least ``percent`` of their union."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(left) + len(right) - both)
