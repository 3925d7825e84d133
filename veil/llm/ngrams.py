"""Word n-grams as 64-bit hashes, for jobs that compare or count them.

Words are runs of letters, digits and underscores in lower case; punctuation and spacing don't matter.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash

from veil.llm.encoding import Remembered

_WORDS = re.compile(r"\w+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


# Each byte as plain words have it: A to Z in lower case, other letters and digits as they are, the rest of ASCII as a space.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def plain_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text: runs of ASCII letters and digits and of everything outside ASCII; only A to Z lose their case."""
    return (text or "").encode().translate(_PLAIN).split()


def token_hashes(tokens: list[str]) -> list[bytes]:
    """For each run without white space, the hashes of its words as little-endian unsigned 64-bit integers."""
    return [b"".join(xxhash.xxh64_intdigest(word).to_bytes(8, "little") for word in _WORDS.findall(token.lower()))
            for token in tokens]


def remembered_hashes() -> Remembered:
    """A memory of ``token_hashes`` for one task."""
    return Remembered(token_hashes)


def word_hashes(texts: list[str], known: Remembered) -> list[np.ndarray]:
    """The hashes of the words of each text, in order."""
    split = [text.split() for text in texts]
    known.learn(split)
    return [np.frombuffer(b"".join(map(known.__getitem__, tokens)), "<u8") for tokens in split]


def extended(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of n-grams that are each one word longer than ``grams``."""
    mixed = (grams ^ words) * _FACTOR
    return mixed ^ (mixed >> _HALF)


def n_gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for every ``n`` successive words."""
    count = max(0, len(words) - n + 1)
    grams = np.full(count, n, "<u8")
    for i in range(n):
        grams = extended(grams, words[i:i + count])
    return grams
