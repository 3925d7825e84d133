"""Masking rules in plain Python, as the tests' own reference."""

import regex

WORD = r"[\p{L}\p{M}\p{N}]"
MONTH = "January|February|March|April|May|June|July|August|September|October|November|December"
RULES = {
    "DATE": rf"\d{{1,2}}/\d{{1,2}}/\d{{4}}|\d{{4}}-\d\d-\d\d|(?:{MONTH}) \d{{1,2}}, \d{{4}}",
    "PHONE": r"\(\d{3}\) \d{3}-\d{4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|\+1 \d{3} \d{3} \d{4}",
    "EMAIL": r"[\p{L}\p{Nd}._+-]+@[\p{L}\p{Nd}.-]+\.\p{L}{2,}",
    "ID": r"(?<=MRN ?[:#]? ?)\d{5,}",
    "AGE": rf"\d{{1,3}}(?= years? old)|(?<=(?<!{WORD})(?i:age) )\d{{1,3}}",
    "NAME": r"(?<=(?:Dr|Mr|Ms)\. |Patient )\p{Lu}[\p{L}\p{M}]*(?: \p{Lu}[\p{L}\p{M}]*)?",
}


def whole_words(value):
    return rf"(?i)(?<!{WORD}){regex.escape(value)}(?!{WORD})"


def rule_spans(text, patient=None):
    """``{(start, end, label)}``; ``patient`` maps registry columns to values."""
    own = patient or {}
    values = [(own.get("first_name"), "NAME"), (own.get("last_name"), "NAME"), (own.get("mrn"), "ID"), (own.get("city"), "LOCATION"),
              ((own.get("zip") or "")[:5], "LOCATION")]
    patterns = [(p, label) for label, p in RULES.items()] + [(whole_words(v), label) for v, label in values if v]
    return {(*m.span(), label) for p, label in patterns for m in regex.finditer(p, text or "")}


def regions(spans):
    merged = []
    for start, end, *_ in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        elif end > start:
            merged.append([start, end])
    return merged


def masked(text, found, char="*", length=4):
    if text is None:
        return None
    parts, at = [], 0
    for start, end in found:
        parts += [text[at:start], char * (length or end - start)]
        at = end
    return "".join(parts) + text[at:]
