"""Find licence notices in texts and evaluate licence expressions."""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molforge.session import ship_package

#: Phrases that name a licence wherever they stand, and the label they give.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices. Words are lower-case and split at everything but letters and digits.
PHRASES = {
    "cc by": "cc-by", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd", "cc0": "cc0", "creative commons attribution": "cc-by", "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd", "mozilla public license": "mpl", "isc license": "isc",
    "eclipse public license": "epl", "lesser general public license": "lgpl", "affero general public license": "agpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit", "the unlicense": "unlicense",
    "boost software license": "bsl", "all rights reserved": "proprietary",
}
_TAG = "spdx license identifier"
#: Licence identifiers in expressions, without version, and their labels.
IDENTIFIERS = {
    "agpl": "agpl", "apache": "apache", "bsd": "bsd", "bsl": "bsl", "cc-by-nc-nd": "cc-by-nc-nd", "cc-by-nc-sa": "cc-by-nc-sa",
    "cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd", "cc-by-sa": "cc-by-sa", "cc-by": "cc-by", "cc0": "cc0", "epl": "epl", "gpl": "gpl",
    "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl": "mpl", "unlicense": "unlicense",
}
#: Exceptions, without version, that let users of software under a licence of ``SHARE_ALIKE`` choose their own licence.
EXCEPTIONS = {
    "autoconf-exception", "bison-exception", "classpath-exception", "font-exception", "gcc-exception", "libtool-exception",
    "linux-syscall-note", "llvm-exception", "openjdk-assembly-exception", "wxwindows-exception",
}
SHARE_ALIKE = {"agpl", "gpl", "lgpl"}
#: Licences under which a text may be used freely.
FREE = {"apache", "bsd", "bsl", "cc-by", "cc0", "isc", "mit", "unlicense"}

_SEPARATORS = bytes(0x20 if b <= 0x2F or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F else b for b in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[a-z0-9.+-]+|[()]")
#: What may follow an identifier's name: a version, its kind or country, and a plus sign.
_VERSION = re.compile(r"((-v?|v)\d[\d.]*(-clause|-only|-or-later|-[a-z]{2})?)?\+?$")
_BINDING = {"or": 1, "and": 2, "with": 3}


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """The labels in a lower-case licence expression, and whether it allows free use.

    ``or`` leaves the choice, ``and`` asks for both sides, and ``with`` adds an exception, which
    allows free use if it is one of ``EXCEPTIONS`` and the licence one of ``SHARE_ALIKE``. Unknown
    identifiers have no label and allow nothing. Operators move to a second stack until one that
    binds less tightly comes. Words after a complete expression end it; None if there is none.
    """
    values: list[tuple[set[str], bool]] = []
    operators: list[str] = []

    def reduce() -> None:
        operator, (right, free), (left, was) = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            free = was or free and left != set() and left <= SHARE_ALIKE
        else:
            free = was or free if operator == "or" else was and free
        values.append((left | right, free))

    operand = True
    for token in _TOKEN.findall(expression):
        if token == "(" and operand:
            operators.append(token)
        elif token == ")" and not operand and "(" in operators:
            while operators[-1] != "(":
                reduce()
            operators.pop()
        elif token in _BINDING and not operand:
            while operators and operators[-1] != "(" and _BINDING[operators[-1]] >= _BINDING[token]:
                reduce()
            operators.append(token)
            operand = True
        elif operand and token not in "()" and token not in _BINDING:
            name = _VERSION.sub("", token.rstrip(".-"), count=1)
            label = IDENTIFIERS.get(name)
            if operators and operators[-1] == "with":
                values.append((set(), name in EXCEPTIONS))
            else:
                values.append(({label} if label else set(), label in FREE))
            operand = False
        else:
            break
    if operand or "(" in operators:
        return None
    while operators:
        reduce()
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in ({_TAG: ""} | PHRASES | BASE_PHRASES).items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def scan_text(text: bytes, phrases: ahocorasick.Automaton) -> dict:
    """What one text says about its licence; see ``scan_licenses``."""
    lower = text.lower()
    words = lower.translate(_SEPARATORS).split()
    line = f" {b' '.join(words).decode()} "
    base, notices, starts, tagged = set(), {}, [], False
    for end, (size, label, is_base) in phrases.iter(line):
        notices[end - size] = label  # longer phrases from the same word on end later, and stand for it
        tagged |= not label
        if is_base:
            base.add(label)
            starts.append(end - size)
    labels, free = base | set(notices.values()), None
    if tagged:
        found = [x for x in map(evaluate, _EXPRESSION.findall(lower.decode())) if x]
        labels |= {label for x, _ in found for label in x}
        free = all(x for _, x in found) if found else None
    labels.discard("")
    if free is None and labels:
        free = labels <= FREE
    places = [line.count(" ", 0, start + 1) - 1 for start in (min(starts), max(starts))] if starts else [None, None]
    score = 1.0 if tagged and labels else 1 - 0.5 ** (len(starts) + len(labels))
    return {"n_words": len(words), "n_base": len(starts), "first_word": places[0], "last_word": places[1],
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "free_use": free, "score": score}


_FIELDS = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
           ("base_labels", pa.string()), ("labels", pa.string()), ("free_use", pa.bool_()), ("score", pa.float64())]


def scan_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Add what each text says about its licence.

    ``n_words``: its words; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``: how
    often, where (counted in words from 0) and which of ``BASE_PHRASES`` stand in it.
    ``labels``: all licences it names, by phrase or in an SPDX expression. ``free_use``:
    whether every expression, or else every named licence, allows free use; null if it
    names none. ``score``: how sure it is that the text states a licence, from 0 to 1.

    A null text counts as empty: no words, no labels, score 0. Input columns named as one
    of the new ones are replaced.
    """
    ship_package(df.sparkSession)

    def scan(column: pa.Array) -> pa.Array:
        phrases = _automaton()
        texts = column.cast(pa.large_binary()).to_pylist()
        return pa.array([scan_text(t or b"", phrases) for t in texts], pa.struct(_FIELDS))

    kinds = {pa.int64(): "long", pa.string(): "string", pa.bool_(): "boolean", pa.float64(): "double"}
    kind = f"struct<{', '.join(f'{name}: {kinds[t]}' for name, t in _FIELDS)}>"
    row = F.struct(*[c for c in df.columns if c not in dict(_FIELDS)]).alias("row")
    return df.select(row, F.arrow_udf(scan, kind)(F.col(text).cast("string")).alias("found")).select("row.*", "found.*")
