"""License scan: notices and licence identifier tags in documents.

An Aho-Corasick automaton finds all notice phrases and identifier tags in one pass over a
document's words. The expression after an identifier tag (``MIT OR (Apache-2.0 AND GPL-2.0-only
WITH Classpath-exception-2.0)``) is parsed with the shunting-yard method and evaluated.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.common import keyed_texts, map_texts
from tidewater.session import table

# Phrases whose places are counted, with the label that each gives.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Further notices; they add labels but are not counted as base places.
NOTICE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "eclipse public license": "epl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "all rights reserved": "all-rights-reserved",
}
IDENTIFIER_TAG = "spdx license identifier"

# Families of licence identifiers by prefix, with how much they restrict reuse (0: hardly, 1: fully).
FAMILIES = {
    "agpl": 0.9, "lgpl": 0.5, "gpl": 0.8, "apache": 0.1, "mit": 0.0, "bsd": 0.0, "isc": 0.0,
    "0bsd": 0.0, "unlicense": 0.0, "zlib": 0.0, "cc0": 0.0, "cc-by-nc": 0.9, "cc-by-nd": 0.9,
    "cc-by-sa": 0.6, "cc-by": 0.1, "mpl": 0.4, "epl": 0.5,
}
UNKNOWN_RESTRICTION = 1.0
# A linking exception ("with") lifts this share of a licence's restriction.
EXCEPTION_RELIEF = 0.5

SCHEMA = """doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string,
    labels string, score double, expressions array<string>, restriction double"""

_SEPARATORS = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256))
_TAG = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_OPERATORS = {"or": 1, "and": 2, "with": 3}


def parse_expression(text: str) -> list[str]:
    """A lower-case licence expression in postfix order, by the shunting-yard method.

    Reads as far as the expression is well formed, so that prose after it does no harm; an
    expression with no licence, or with unbalanced brackets, gives an empty list.
    """
    output, stack, n_open = [], [], 0
    n_complete, rest = 0, []  # what was output, and still to come, when the expression was last complete
    expect_licence = True
    for token in _TOKEN.findall(text):
        if expect_licence:
            if token == "(":
                stack.append(token)
                n_open += 1
                continue
            if token == ")" or token in _OPERATORS:
                break
            output.append(token)
            expect_licence = False
        elif token == ")":
            while stack and stack[-1] != "(":
                output.append(stack.pop())
            if not stack:
                break
            stack.pop()
            n_open -= 1
        elif token in _OPERATORS:
            while stack and stack[-1] != "(" and _OPERATORS[stack[-1]] >= _OPERATORS[token]:
                output.append(stack.pop())
            stack.append(token)
            expect_licence = True
        else:
            break
        if not expect_licence and not n_open:
            n_complete, rest = len(output), stack[::-1]
    return output[:n_complete] + rest


def evaluate_expression(postfix: list[str]) -> tuple[set[str], float]:
    """The licence labels of a postfix expression and how much it restricts reuse.

    ``or`` lets the user choose the freer side, ``and`` binds to the stricter one, and ``with``
    eases the licence before it.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in _OPERATORS:
            family = family_of(token)
            stack.append(({family or token}, FAMILIES.get(family, UNKNOWN_RESTRICTION)))
            continue
        (right, right_weight), (left, left_weight) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, left_weight * (1 - EXCEPTION_RELIEF)))
        else:
            choose = min if token == "or" else max
            stack.append((left | right, choose(left_weight, right_weight)))
    return stack[0]


def family_of(identifier: str) -> str | None:
    """The longest known family that an identifier starts with."""
    return max((f for f in FAMILIES if identifier == f or identifier.startswith(f + "-")), key=len, default=None)


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **NOTICE_PHRASES, IDENTIFIER_TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, phrases: ahocorasick.Automaton) -> tuple:
    """The output columns of one document, after its key."""
    raw = text.encode().lower()  # bytes: only A-Z change
    words = raw.translate(_SEPARATORS).split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")  # one character a byte
    places, base, labels, tagged = [], set(), set(), False
    for end, phrase in phrases.iter(line):
        if phrase in BASE_PHRASES:
            places.append(end - len(phrase))
            base.add(BASE_PHRASES[phrase])
        elif phrase == IDENTIFIER_TAG:
            tagged = True
        else:
            labels.add(NOTICE_PHRASES[phrase])
    expressions, restriction = [], None
    for match in _TAG.finditer(raw) if tagged else ():
        if postfix := parse_expression(match[1].decode("utf-8", "replace")):
            found, weight = evaluate_expression(postfix)
            labels |= {x.replace(",", " ") for x in found}
            restriction = max(weight, restriction or 0.0)
            expressions.append(" ".join(postfix))
    # An identifier states the licence; a named notice nearly does; several agreeing places add to it.
    score = 1.0 if expressions else 1 - 0.2 ** min(len(places) + len(labels), 8) if places or labels else 0.0
    first, last = (line.count(" ", 0, edge(places)) - 1 if places else None for edge in (min, max))
    return (len(words), len(places), first, last,
            ",".join(sorted(base)), ",".join(sorted(base | labels)), score, expressions, restriction)


def scan_licenses(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the licence notices and identifiers of its whole text.

    ``n_base`` counts the places of the base phrases; ``first_word`` and ``last_word`` are the
    smallest and largest word number where one starts (null without any). ``labels`` also holds
    what further notices and identifier tags say, ``expressions`` the parsed tags in postfix order
    and ``restriction`` the strictest of them. Null and empty texts have no words and score 0;
    repeated rows give repeated results; a null key stays null.
    """
    names = [c.split()[0] for c in SCHEMA.split(",")]
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string()), pa.float64()]

    def rows_of(ids: pa.Array, texts: pa.Array) -> dict:
        phrases = _automaton()
        found = zip(*(scan_text(x, phrases) for x in texts.to_pylist()))
        return {"doc_id": ids} | {n: pa.array(c, t) for n, t, c in zip(names[1:], types[1:], found)}

    return map_texts(keyed_texts(frame, id_col, text_col), rows_of, SCHEMA)


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(table(spark, sf_dir, "documents"))
