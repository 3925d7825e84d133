"""Tokenizers inside Spark tasks, and texts cut into pieces that encode independently.

White space always starts a new unit for the vocabularies used here, so a text cut where white space follows another
character gives the same token ids as the whole text. Pieces repeat, so tasks remember what a piece encodes to.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

# The characters that the tokenizers' patterns treat as white space (Python's own set also has U+001C to U+001F).
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_WORD = re.compile(f"[^{SPACE}]+")
_SPACE_RUN = re.compile(f"[{SPACE}][ \n]|[{SPACE}]$")
_SEPARATORS = re.compile("[\x1c-\x1f]")


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a ``.json`` file, read once per worker process, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def piece_keys(text: str) -> list[Hashable]:
    """Cut ``text`` before each white-space run; ``piece_text`` turns a key back into its piece.

    Most keys are words without their leading space, which spares a new string for each of them.
    """
    if _SPACE_RUN.search(text):
        return [(piece,) for piece in _PIECE.findall(text)]
    keys: list[Hashable] = text.replace("\n", " \n").split(" ")
    keys[0] = (keys[0],)
    return keys


def piece_text(key: Hashable) -> str:
    """The exact piece of text a key stands for."""
    if isinstance(key, tuple):
        return key[0]
    return key if key[:1] == "\n" else " " + key


def words(text: str) -> list[str]:
    """The runs without white space."""
    return _WORD.findall(text) if _SEPARATORS.search(text) else text.split()


class Remembered(dict):
    """Values of keys, computed for many new keys at once and forgotten together beyond ``limit`` entries."""

    def __init__(self, compute: Callable[[list], list], limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def learn(self, groups: list[list]) -> None:
        """Make sure every key in ``groups`` has its value."""
        new = set().union(*groups).difference(self)
        if len(self) + len(new) > self.limit:
            self.clear()
            new = set().union(*groups)
        new = list(new)
        self.update(zip(new, self.compute(new)))


def text_slices(texts: list[str | None], chars: int = 1_000_000) -> Iterator[list[str]]:
    """``texts`` in order, null as empty, in lists of about ``chars`` characters (a longer text stands alone)."""
    part, size = [], 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def joined_values(texts: list[str], known: Remembered) -> list[bytes]:
    """For each text, the byte strings that ``known`` holds for its pieces, joined in order."""
    keys = [piece_keys(text) for text in texts]
    known.learn(keys)
    return [b"".join(map(known.__getitem__, found)) for found in keys]


def byte_characters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: printable ones as themselves, others from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(hidden)) for b in range(256)]


class MergedUnits(dict):
    """Token ids of single units, merged by a tokenizer's model when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize
        self.characters = dict(enumerate(byte_characters()))

    def __missing__(self, unit: str) -> tuple[int, ...]:
        written = (unit.replace(" ", self.characters[32]) if unit.isascii()
                   else unit.encode().decode("latin-1").translate(self.characters))
        ids = self[unit] = tuple([token.id for token in self.tokenize(written)])
        return ids


def piece_ids(tokenizer: Tokenizer, pieces: list[str]) -> list[Sequence[int]]:
    """The token ids of each piece, equal to those of ``tokenizer.encode``.

    Most pieces are a Latin word, some with punctuation behind it. The tokenizers' patterns make each of the two one unit, so
    the model can merge them directly; only the other pieces need the tokenizer's normalizer and pattern.
    """
    units = MergedUnits(tokenizer)
    lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
    # A leading space is part of the unit only where the vocabulary keeps white space.
    space = " " if tokenizer.encode(" ", add_special_tokens=False).ids else ""
    found: list[Sequence[int] | None] = []
    for piece in pieces:
        word = piece.rstrip(punctuation)
        after = piece[len(word):]
        if lower:
            word = word.lower()
        # Letters below U+0250 are the same in every Unicode version and normal form.
        if word.removeprefix(space).isalpha() and (word.isascii() or max(word) < "\u0250"):
            found.append(units[word] + units[after] if after else units[word])
        else:
            found.append(None)
    others = [piece for piece, ids in zip(pieces, found) if ids is None]
    encoded = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
    return [next(encoded).ids if ids is None else ids for ids in found]


def id_bytes(tokenizer: Tokenizer, pieces: list[str], dtype: str = "<u4") -> list[bytes]:
    """The token ids of each piece as one byte string of unsigned integers."""
    found, size = piece_ids(tokenizer, pieces), np.dtype(dtype).itemsize
    data = np.fromiter(chain.from_iterable(found), dtype).tobytes()
    ends = [0, *accumulate(len(ids) * size for ids in found)]
    return [data[begin:end] for begin, end in pairwise(ends)]
