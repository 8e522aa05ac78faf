"""Words and word windows of a text, as the operators of this package see them.

A word is a run of characters other than the six ASCII white-space characters, which is
exactly what ``bytes.split`` yields.
"""

from __future__ import annotations

import numpy as np
import xxhash

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a null is an empty text."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation; words of punctuation alone vanish."""
    return text_bytes(text).translate(LOWER, PUNCTUATION).split()


def word_ids(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashes, dependent on their order."""
    mixed = (left * _MULTIPLIER) ^ (right + (left >> _SHIFT))
    return (mixed ^ (mixed >> _SHIFT)) * _MULTIPLIER


def window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by doubling the run length."""
    count = len(ids) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    result, done, power, length = None, 0, ids, 1
    while True:
        if size & length:
            part = power[done:done + count]
            result = part if result is None else mix(result, part)
            done += length
        length *= 2
        if length > size:
            return result
        power = mix(power[:-(length // 2)], power[length // 2:])
