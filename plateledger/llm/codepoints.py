"""Texts as numpy arrays of code points, many short texts at a time."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

CODE_SPACE = 0x110000


@lru_cache(maxsize=1)
def lowered() -> np.ndarray:
    """For each code point its lower-case form, or itself where that is not a single one."""
    table = np.arange(CODE_SPACE, dtype=np.uint32)
    for i in range(CODE_SPACE):
        low = chr(i).lower()
        if len(low) == 1:
            table[i] = ord(low)
    return table


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """True for each code point that is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(CODE_SPACE)), bool, CODE_SPACE)


@lru_cache(maxsize=1)
def marks() -> np.ndarray:
    """True for each combining mark, which belongs to the letter before it."""
    return np.fromiter((unicodedata.category(chr(i))[0] == "M" for i in range(CODE_SPACE)), bool, CODE_SPACE)


def packed(texts: list[str], size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts laid end to end in arrays of about ``size`` code points.

    Yields the index of the first text, the code points with three line breaks
    after each text, and the offset at which each text begins. A text longer
    than ``size`` gets an array of its own.
    """
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        if held and total + len(text) > size:
            yield first, *_joined(held)
            first, held, total = i, [], 0
        held.append(text)
        total += len(text) + 3
    if held:
        yield first, *_joined(held)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(t + "\n\n\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(np.fromiter((len(t) + 3 for t in texts), np.int64, len(texts)))
    return points, ends - np.diff(ends, prepend=0)
