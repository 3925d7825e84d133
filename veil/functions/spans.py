"""Finding identifiers in texts: a few fixed rules and a row's own values, located in one pass over Arrow batches."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from veil.functions.arrays import SPAN_TYPE
from veil.functions.patterns import NOTE_CUES, NOTE_RULES


@cache
def characters_of(kind: str, below: int = sys.maxunicode + 1) -> str:
    """The characters of a Unicode category, such as ``L`` or ``Nd``, as ranges for the inside of a character class."""
    points = (c for c in range(below) if unicodedata.category(chr(c)).startswith(kind))
    runs = (list(run) for _, run in groupby(enumerate(points), lambda pair: pair[1] - pair[0]))
    return "".join(f"\\U{run[0][1]:08x}-\\U{run[-1][1]:08x}" for run in runs)


def with_characters(pattern: str, below: int = sys.maxunicode + 1) -> str:
    """``pattern`` with the Unicode categories (``[\\p{L}]``) and code points (``\\x{3000}``) in its character classes written out.

    With ``below`` the categories hold the characters before that one only.
    """
    pattern = re.sub(r"\\x\{(\w+)\}", lambda m: f"\\U{int(m[1], 16):08x}", pattern)
    return re.sub(r"\\p\{(\w+)\}", lambda m: characters_of(m[1], below), pattern)


ZEROS = bytes.maketrans(b"123456789", b"0" * 9)


def with_zeros(texts: pa.Array) -> pa.Array:
    """The texts with a zero for each digit from 0 to 9."""
    valid, ends, data = texts.buffers()
    data = data and pa.py_buffer(data.to_pybytes().translate(ZEROS))
    return pa.Array.from_buffers(texts.type, len(texts), [valid, ends, data], offset=texts.offset)


def places(text: str, part: str) -> Iterator[int]:
    """Where ``part`` stands in ``text``."""
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def finder(pattern: str, cues: dict[str, Iterable[int]] | None = None) -> Callable[[str, str], Iterator[re.Match]]:
    """A function that gives the non-overlapping matches of a rule, left to right, in a text and the same text with zeros for digits.

    With ``cues`` (see ``NOTE_CUES``) a match is looked for only where one can begin.

    A rule that tries each run of some characters once, such as that for addresses, is searched run by run: what follows the
    run is optional, and runs without it are left out.
    """
    by_run = re.fullmatch(r"\(\?:\\G\|\(\?<!(\[[^ ]*?\])\)\)\1\+\+(@.*)", pattern)
    if by_run:
        runs = re.compile(f"{by_run[1]}++({by_run[2]})?").finditer

        def addresses(text: str, shape: str) -> Iterator[re.Match]:
            # No run holds a space, so the first one of use begins after the last space before the first '@'.
            first = text.find("@")
            return (match for match in runs(text, text.rfind(" ", 0, first) + 1) if match[1]) if first >= 0 else iter(())

        return addresses
    rule = re.compile(pattern)
    if not cues:
        return lambda text, shape: rule.finditer(text)

    def near_cues(text: str, shape: str) -> Iterator[re.Match]:
        end = 0
        for start in sorted({at + step for cue, steps in cues.items() if cue in shape for at in places(shape, cue) for step in steps}):
            if start >= end and (match := rule.match(text, start)):
                yield match
                end = match.end()

    return near_cues


class OneCase(dict):
    """For each character the one form that stands for all its cases, worked out when first asked for. Lengths stay the same."""

    def __missing__(self, point: int) -> str:
        def single(c: str, *forms: str) -> str:
            return next((form for form in forms if len(form) == 1), c)

        c = chr(point)
        upper = single(c, c.upper(), c.title())
        self[point] = "i" if upper == "\u0130" else single(upper, upper.lower())
        return self[point]


ONE_CASE = OneCase()


def same_case(text: str) -> str:
    return text.lower() if text.isascii() else text.translate(ONE_CASE)


def in_word(c: str) -> bool:
    """Whether ``c`` is a letter, combining mark or digit."""
    return unicodedata.category(c)[0] in "LMN"


def whole_words(folded: str, value: str) -> Iterator[tuple[int, int]]:
    """Where ``value`` stands as a whole word; both come from ``same_case``."""
    start = folded.find(value)
    while start >= 0:
        end = start + len(value)
        whole = not (start and in_word(folded[start - 1])) and not (end < len(folded) and in_word(folded[end]))
        if whole:
            yield start, end
        start = folded.find(value, end if whole else start + 1)


def found_spans(text: Column, rules: dict[str, str], values: list[tuple[Column, str]]) -> Column:
    """All distinct spans of ``rules`` (label -> pattern) and of the row's own ``values`` (with their labels) in ``text``.

    Values are looked for as whole words, ignoring case. Each rule and value has its own non-overlapping matches, left to
    right; those of different ones may overlap. Null text has none.
    """
    labels = [label for _, label in values]
    cues = {label: NOTE_CUES.get(label) for label, pattern in rules.items() if pattern == NOTE_RULES.get(label)}
    # Plain texts are the most common, and short classes are searched faster.
    patterns, plain = ([(label, with_characters(pattern, below), cues.get(label)) for label, pattern in rules.items()]
                       for below in (sys.maxunicode + 1, 128))

    def spans(texts: pa.Array, *own: pa.Array) -> pa.Array:
        every, ascii_only = ([(label, finder(*rule)) for label, *rule in some] for some in (patterns, plain))
        ends_of_rows, found = [0], []
        for text, shape, *words in zip(texts.to_pylist(), with_zeros(texts).to_pylist(), *(column.to_pylist() for column in own)):
            if text:
                finders = ascii_only if text.isascii() else every
                here = {(*match.span(), label): None for label, matches in finders for match in matches(text, shape)}
                folded = same_case(text) if any(words) else ""
                for word, label in zip(words, labels):
                    if word:
                        here.update(((start, end, label), None) for start, end in whole_words(folded, same_case(word)))
                found += [(start, end, label, text[start:end]) for start, end, label in here]
            ends_of_rows.append(len(found))
        columns = list(zip(*found)) or [()] * 4
        fields = {"start_pos": pa.int32(), "end_pos": pa.int32(), "label": pa.string(), "span_text": pa.string()}
        parts = [pa.array(column, kind) for column, kind in zip(columns, fields.values())]
        return pa.ListArray.from_arrays(pa.array(ends_of_rows, pa.int32()), pa.StructArray.from_arrays(parts, list(fields)))

    spans.__annotations__ = {"texts": pa.Array, "own": pa.Array, "return": pa.Array}
    return F.arrow_udf(spans, SPAN_TYPE)(text, *(value.cast("string") for value, _ in values))
