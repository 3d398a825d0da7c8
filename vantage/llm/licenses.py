"""Licences that texts name: identifier tags, notice phrases and licence expressions.

One Aho-Corasick automaton finds all phrases in the words of a text.  The
expression behind an identifier tag is read by a shunting-yard parser with
``WITH`` above ``AND`` above ``OR``.
"""

from __future__ import annotations

import re
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever their words stand in a row.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "isc license": "isc",
    "the unlicense": "unlicense",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "all rights reserved": "proprietary",
}

#: Beginnings of licence identifiers with their label; the longest one that fits counts.
IDENTIFIERS = {
    "mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "mpl": "mpl", "epl": "epl",
    "bsl": "bsl", "isc": "isc", "unlicense": "unlicense", "bsd": "bsd", "0bsd": "bsd", "cc-by": "cc-by", "cc0": "cc0",
}
PERMISSIVE = {"mit", "apache", "bsd", "isc", "bsl", "unlicense", "cc0", "cc-by"}
#: How freely a text under a licence can be used, from 0 to 1.
COPYLEFT_SCORE, UNKNOWN_SCORE, EXCEPTION_GAIN = 0.4, 0.5, 0.2

#: Every phrase and tag contains one of these.
_HINTS = (b"license", b"permission", b"redistribution", b"commons", b"reserved")

_TAG = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
_PART = re.compile(r"\(|\)|[a-z0-9.+:-]+")
_STRENGTH = {"or": 1, "and": 2, "with": 3}

#: ASCII capitals become small letters, ASCII that is no letter or digit a blank; other bytes stay.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


@cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **BASE_PHRASES}.items():
        found.add_word(f" {phrase} ", (label, phrase.count(" ") + 1, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def label_of(identifier: str) -> str | None:
    """The label of a licence identifier such as ``gpl-3.0-only``; null if it is not known."""
    fits = [i for i in IDENTIFIERS if identifier.startswith(i)]
    return IDENTIFIERS[max(fits, key=len)] if fits else None


def parse(expression: str) -> tuple[list[str], float] | None:
    """Labels and score of a licence expression; null if it is malformed.

    ``OR`` leaves the choice, so the better side counts; ``AND`` binds to both,
    so the worse one does; ``WITH`` names an exception that eases its licence.
    Reading stops at the first word that cannot continue the expression, so
    text behind the identifier does no harm.
    """
    output: list[tuple[list[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> bool:
        if operator not in _STRENGTH or len(output) < 2:
            return False
        (right, b), (left, a) = output.pop(), output.pop()
        if operator == "with":
            output.append((left, min(1.0, a + EXCEPTION_GAIN)))
        else:
            output.append((left + right, max(a, b) if operator == "or" else min(a, b)))
        return True

    operand_next = True
    for part in _PART.findall(expression.lower()):
        if operand_next and part == "(":
            waiting.append(part)
        elif operand_next:
            if part == ")" or part in _STRENGTH:
                return None
            label = label_of(part)
            score = UNKNOWN_SCORE if label is None else 1.0 if label in PERMISSIVE else COPYLEFT_SCORE
            output.append(([label] if label else [], score))
            operand_next = False
        elif part == ")":
            while waiting and waiting[-1] != "(":
                if not apply(waiting.pop()):
                    return None
            if not waiting:
                break
            waiting.pop()
        elif part in _STRENGTH:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[part]:
                if not apply(waiting.pop()):
                    return None
            waiting.append(part)
            operand_next = True
        else:
            break
    while waiting:
        if not apply(waiting.pop()):
            return None
    return output[0] if len(output) == 1 else None


def scan_text(text: str | None) -> dict:
    """Words, places of the base phrases, labels and score of one text."""
    low = (text or "").encode("utf-8", "surrogatepass")
    words = low.translate(_WORD_BYTES).split()
    found: dict = {"n_words": len(words), "n_base": 0, "first_word": None, "last_word": None}
    base, labels, scores = set(), set(), []
    line = b" " + b" ".join(words) + b" "
    if any(hint in line for hint in _HINTS):
        joined = line.decode("utf-8", "surrogatepass")
        blanks = at = 0
        for end, (label, length, is_base) in _automaton().iter(joined):
            labels.add(label)
            if is_base:
                blanks, at = blanks + joined.count(" ", at, end), end
                first = blanks - length
                base.add(label)
                found["n_base"] += 1
                found["first_word"] = first if found["first_word"] is None else min(first, found["first_word"])
                found["last_word"] = first if found["last_word"] is None else max(first, found["last_word"])
        for match in _TAG.finditer(low.lower()) if b"spdx" in line else ():
            if parsed := parse(match[1].decode("utf-8", "replace")):
                labels |= set(parsed[0])
                scores.append(parsed[1])
    if labels:
        # an expression says how its licences combine; notices without one all bind
        scores = scores or [
            1.0 if x in PERMISSIVE else 0.0 if x == "proprietary" else COPYLEFT_SCORE for x in labels
        ]
    found |= {"base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels))}
    found["score"] = min(scores, default=UNKNOWN_SCORE)
    return found


SCANNED = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def scan(docs: DataFrame, text: str = "text", into: str = "licence") -> DataFrame:
    """``docs`` with a struct column of the licence findings of each whole text.

    Fields: number of words, number of places of the base phrases with the
    smallest and largest first word (null without one), labels of the base
    phrases, all labels, and a score of how freely the text can be used (0.5 if
    it names no licence).  Null and empty texts have no words and no labels.
    """

    @F.pandas_udf(SCANNED)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([scan_text(t) for t in texts], columns=[c.split()[0] for c in SCANNED.split(", ")])
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(into, scanned(F.col(text)))
