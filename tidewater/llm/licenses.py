"""Licence scans: notice phrases, identifier tags and licence expressions.

A text is reduced to its words, and an Aho-Corasick automaton finds every notice
phrase in one pass over them.  Where it meets an ``SPDX-License-Identifier`` tag,
the expression behind the tag is parsed with the shunting-yard algorithm and
evaluated: ``or`` leaves the freest choice, ``and`` binds to the strictest part,
``with`` relaxes a licence by an exception.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import load

#: Notice phrases whose places are counted, and the licence that each names.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Further notices that name a licence.
MORE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
}
TAG = "spdx license identifier"

#: How freely a text under a licence may be used, from 0 to 1, by the start of the licence's name.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "apache": 1.0,
    "cc-by-nc": 0.2, "cc-by-sa": 0.6, "cc-by": 0.9, "mpl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2,
}
UNKNOWN_FREEDOM = 0.1

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_TAGGED = re.compile(r"SPDX[^0-9A-Za-z\r\n]+License[^0-9A-Za-z\r\n]+Identifier[^0-9A-Za-z(\r\n]*([^\r\n]*)", re.I)
_PART = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_STRENGTH = {"or": 1, "and": 2, "with": 3}


def freedom(licence: str) -> float:
    return next((v for name, v in FREEDOM.items() if licence.startswith(name)), UNKNOWN_FREEDOM)


def label_of(identifier: str) -> str:
    """The label of a licence identifier: lower case, without minor version and suffix."""
    name = re.sub(r"(\+|-only|-or-later|\.)+$", "", identifier.lower())
    return re.sub(r"^(apache|gpl|lgpl|agpl|mpl)-(\d+)\.\d+$", r"\1-\2", re.sub(r"^(cc-by[a-z-]*?)-\d.*$", r"\1", name))


def in_postfix(expression: str) -> list[str]:
    """Shunting-yard: the parts of a licence expression, operators after their operands.

    Reads as far as the text is an expression; what follows it is ignored.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next, at = True, 0
    while part := _PART.match(expression, at):
        token = part[1].lower() if part[1].lower() in _STRENGTH else part[1]
        if operand_next != (token == "(" or token not in (*_STRENGTH, ")")):
            break
        if token == "(":
            waiting.append(token)
        elif token == ")":
            if "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif token in _STRENGTH:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            out.append(token)
            operand_next = False
        at = part.end()
    while operand_next and waiting:  # nothing follows the last operator or bracket
        operand_next = waiting.pop() == "("
    return out + [t for t in reversed(waiting) if t != "("]


def evaluate(expression: str) -> tuple[set[str], float]:
    """The licences that an expression names and how freely its text may be used."""
    labels: set[str] = set()
    values: list[tuple[float, str]] = []
    for token in in_postfix(expression):
        if token in _STRENGTH:
            (right, name), (left, _) = values.pop(), values.pop()
            if token == "with":  # the right side is an exception, no licence
                labels.discard(label_of(name))
                values.append((max(left, 0.5), ""))
            else:
                values.append(((max if token == "or" else min)(left, right), ""))
        else:
            labels.add(label_of(token))
            values.append((freedom(label_of(token)), token))
    return labels, values[-1][0] if values else 0.0


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one text."""
    words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    n_base, first, last = 0, len(line), -1
    base, labels, scores = set(), set(), []
    for end, phrase in _automaton((*BASE_PHRASES, *MORE_PHRASES, TAG)).iter(line):
        if phrase == TAG:
            continue
        label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
        labels.add(label)
        scores.append(freedom(label))
        if phrase in BASE_PHRASES:
            base.add(label)
            n_base, start = n_base + 1, end - len(phrase) - 1
            first, last = min(first, start), max(last, start)
    if f" {TAG} " in line:
        for tag in _TAGGED.finditer(text):
            named, value = evaluate(tag[1])
            labels |= named
            scores += [value] * bool(named)
    places = [line.count(" ", 0, start) if n_base else None for start in (first, last)]
    return (len(words), n_base, *places,
            ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=0.0))


_RESULT = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
           "base_labels string, labels string, score double")


def scanned(text: Column) -> Column:
    """Struct column with the licence notices of each text; a null text counts as empty.

    ``first_word`` and ``last_word`` are the places of the first and last base
    phrase, in words from 0; ``score`` is the freedom that the strictest licence
    leaves, 0 where none is named.
    """
    @F.pandas_udf(_RESULT)
    def scan_all(texts: pd.Series) -> pd.DataFrame:
        names = [c.split()[0] for c in _RESULT.split(", ")]
        return pd.DataFrame([scan(t) for t in texts], columns=names).astype({"first_word": "Int64", "last_word": "Int64"})

    return scan_all(text)


def scan_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = load(spark, root, "documents")
    return docs.select("doc_id", scanned(F.col("text")).alias("found")).select("doc_id", "found.*")
