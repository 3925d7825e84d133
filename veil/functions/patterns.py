"""Regular expressions for identifiers in clinical text, in Java syntax. ``spans.with_characters`` turns those for notes and
tokens into Python's.

Character classes are spelled out instead of ``\\b`` or ``\\w`` because Java's word boundary misreads accented
letters, and every rule must agree on what a letter is.
"""

from __future__ import annotations

from collections.abc import Iterable

# A letter, combining mark or digit of any script: the inside of a word.
WORD_CHAR = r"[\p{L}\p{M}\p{N}]"
NOT_AFTER_WORD = r"(?<![\p{L}\p{M}\p{N}])"
NOT_BEFORE_WORD = r"(?![\p{L}\p{M}\p{N}])"

# The characters before the '@' of an address, as the two kinds of text allow them. A search tries each run of them once:
# from its start, or from where the last match ended (\G). Without that, a run of n characters would be read n times.
NOTE_LOCAL_PART = r"(?:\G|(?<![\p{L}\p{Nd}._+-]))[\p{L}\p{Nd}._+-]++"
DOCUMENT_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._+-]))[A-Za-z0-9._+-]*+"

# Fixed pattern and cue rules for notes: label -> pattern. Cue words stay outside the match (lookbehind/lookahead). Each
# rule begins with the characters that can open a match, since a search skips all others quickly; what must stand before
# the match is asked for after that first character.
NOTE_RULES: dict[str, str] = {
    "DATE": (
        r"[0-9JFMASOND](?:(?<=[0-9])(?:[0-9]?/[0-9]{1,2}/[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{2})"
        r"|(?:(?<=J)(?:anuary|une|uly)|(?<=F)ebruary|(?<=M)(?:arch|ay)|(?<=A)(?:pril|ugust)|(?<=S)eptember|(?<=O)ctober"
        r"|(?<=N)ovember|(?<=D)ecember) [0-9]{1,2}, [0-9]{4})"
    ),
    "PHONE": (
        r"[0-9(+](?:(?<=[0-9])[0-9]{2}(?:-[0-9]{3}-|\.[0-9]{3}\.)[0-9]{4}|(?<=\()[0-9]{3}\) [0-9]{3}-[0-9]{4}"
        r"|(?<=\+)1 [0-9]{3} [0-9]{3} [0-9]{4})"
    ),
    "EMAIL": NOTE_LOCAL_PART + r"@[\p{L}\p{Nd}.-]+\.[\p{L}]{2,}",
    "ID": (
        r"[0-9](?:(?<=MRN[0-9])|(?<=MRN[ :#][0-9])|(?<=MRN [ :#][0-9])|(?<=MRN[:#] [0-9])|(?<=MRN [:#] [0-9]))[0-9]{4,}"
    ),
    "AGE": rf"[0-9](?:[0-9]{{0,2}}(?= years? old)|(?<=[Aa][Gg][Ee] [0-9])(?<!{WORD_CHAR}[Aa][Gg][Ee] [0-9])[0-9]{{0,2}})",
    "NAME": (
        r"[^\x00-@\[-\x7F](?:(?<=[DM]r\. [\p{Lu}])|(?<=Ms\. [\p{Lu}])|(?<=Patient [\p{Lu}]))[\p{L}\p{M}]*"
        r"(?: [\p{Lu}][\p{L}\p{M}]*)?"
    ),
}

# Where matches of these rules can begin: label -> text that stands in or before each match, with any digit written as 0 -> places
# counted from the start of that text. Few places of a note hold one, while digits and capitals are everywhere.
NOTE_CUES: dict[str, dict[str, Iterable[int]]] = {
    "DATE": {"/0/0000": (-2, -1), "/00/0000": (-2, -1), "0000-00-00": (0,), "0, 0000": range(-len("September 3"), -len("May"))},
    "PHONE": dict.fromkeys(("000-000-0000", "000.000.0000", "(000) 000-0000", "+0 000 000 0000"), (0,)),
    "ID": {"MRN": range(len("MRN"), len("MRN : ") + 1)},
    "AGE": {"0 year": (-2, -1, 0)} | dict.fromkeys(("ge 0", "GE 0", "Ge 0", "gE 0"), (len("ge "),)),
    "NAME": dict.fromkeys(("Dr. ", "Mr. ", "Ms. "), (len("Dr. "),)) | {"Patient ": (len("Patient "),)},
}

# Registry rules: a patient's own values, matched as whole words ignoring case. Column -> label.
REGISTRY_RULES: list[tuple[str, str]] = [
    ("first_name", "NAME"),
    ("last_name", "NAME"),
    ("mrn", "ID"),
    ("city", "LOCATION"),
    ("zip5", "LOCATION"),
]

# Web-document kinds, ASCII only, tried in this order at each position (one alternation, leftmost-first).
DOCUMENT_KINDS: list[tuple[str, str]] = [
    ("EMAIL", DOCUMENT_LOCAL_PART + r"@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
    ("PHONE", r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}"),
    ("IP", r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"),
    ("CARD", r"[0-9]{16}"),
]
DOCUMENT_PATTERN = "|".join(f"(?:{p})" for _, p in DOCUMENT_KINDS)

# Whitespace as Python's str.isspace() sees it, so offsets agree with ordinary Python text handling.
WS = r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NON_WS = r"[^\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
WS_NO_LF = r"[\t\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Characters that neither end a sentence nor begin a title. A class of single characters is looked up in one step, while
# ranges are tried one after the other.
PLAIN = "[abcdefghijklmnopqrstuvwxyzABCEFGHIJKLNOPQRSTUVWXYZ0123456789,;:/()%-]"

# One sentence: units that cannot end it, then its end. A sentence ends with '.', '!' or '?' and the whitespace run
# after it (not after the period of a whole-word Dr., Mr. or Ms.), or with a whitespace run holding a line feed, or
# at the end of the text. The loop is possessive; an end always matches where it stops. Characters that neither end a
# sentence nor begin a title are taken in runs.
SENTENCE = (
    rf"(?s)(?:{PLAIN}++(?: (?={PLAIN}))?+|"
    r"[^\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.!?DM]++"
    rf"|{NOT_AFTER_WORD}(?:Dr|Mr|Ms)\.{WS_NO_LF}*+(?!{WS})"
    rf"|{NOT_AFTER_WORD}(?:Dr|Mr|Ms)\.(?={WS_NO_LF}*+\n)"
    rf"|[^\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}.!?]"
    rf"|[.!?](?!{WS})"
    rf"|{WS_NO_LF}++(?={NON_WS})"
    r")*+"
    rf"(?:[.!?]{WS}++|{WS_NO_LF}*+\n{WS}*+|{WS}++\z|\z)"
)

# Pieces of a sentence that cover it without gaps: tokens, whitespace runs, and single other characters. The joined
# parts are matched possessively, so a token of any length needs no stack.
TOKEN = rf"{WORD_CHAR}+(?:[/-]{WORD_CHAR}+)*+"
TOKEN_OR_SPACE = rf"{TOKEN}|{WS}+|{NON_WS}"
