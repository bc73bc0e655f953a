"""Secret scan with multipart credential linking.

Some credentials are recognisable alone (an access key, a long hex string, ``password=...``).
Others are weak evidence alone: a 40-character key, a connection endpoint, a user name. Those are
reported only when complementary parts occur within one scope: the parts' scopes (intervals of
characters around each part) are joined, and a weak part counts if it meets a part of another role.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import keyed_texts, map_texts
from tidewater.session import table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")  # the runs of [0-9a-f]+ that have 32 or more characters
MIN_ASSIGNED, MIN_ACCESS = 8, 16

# Weak parts: kind, role, text without which there is none (in lower case), pattern. Alone each is
# too common to report. Unnamed keys come last: they are only looked for beside another part.
WEAK_PARTS = (
    ("user", "identifier", ("user", "login", "client"), re.compile(
        r"(?:user(?:name)?|login|client_?id)\x20{0,3}[:=]\x20{0,3}[\"']?[A-Za-z0-9_.@-]{3,}", re.IGNORECASE | re.ASCII)),
    ("endpoint", "endpoint", ("://",), re.compile(
        r"(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|ftp)://[^\s\"'<>]{4,}")),
    ("key", "secret", ("",), re.compile(
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")),
)
# Role of a part that is reported anyway; it can confirm weak parts of other roles.
BASE_ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"}
KINDS = ("assign", "access", "hex", "key", "user", "endpoint")
SCOPE_CHARS = 200

SCHEMA = """doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string,
    found array<struct<kind: string, start: int, end: int>>"""
_KEYWORDS = ("passw", "secret", "token", "api")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the credentials that are recognisable alone."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def linked_spans(text: str, base: list[tuple[int, int, int]], scope: int = SCOPE_CHARS) -> list[tuple[int, int, int]]:
    """Weak parts whose scope meets the scope of a part with another role.

    An endpoint and a user name alone are no credential: one of the linked roles must be a secret.
    A weak part wholly inside a base span is that span, not a part of its own; an endpoint that
    contains one is still an endpoint.
    """
    parts = [(start, end, BASE_ROLES[KINDS[kind]], None) for start, kind, end in base]
    starts, reach = [s for s, _, _ in base], list(accumulate((e for _, _, e in base), max, initial=0))
    lower = text.lower()
    for kind, role, signs, pattern in WEAK_PARTS:
        if kind == "key" and not parts or not any(sign in lower for sign in signs):
            continue
        parts += [(m.start(), m.end(), role, KINDS.index(kind)) for m in pattern.finditer(text)
                  if m.end() > reach[bisect_right(starts, m.start())]]
    parts.sort(key=lambda p: p[:2])
    kept, last = set(), {}
    # Merge join of the sorted intervals: the farthest end of each role so far decides for what follows,
    # and the same sweep from the right decides for what came before.
    for order, edge in ((range(len(parts)), 1), (range(len(parts) - 1, -1, -1), -1)):
        last.clear()
        for i in order:
            start, end, role, kind = parts[i]
            near, far = (start, end) if edge > 0 else (-end, -start)
            met = {r for r, reach in last.items() if r != role and near - reach <= scope}
            if kind is not None and ("secret" in met or role == "secret" and met):
                kept.add(i)
            last[role] = max(far, last.get(role, far))
    return sorted((parts[i][0], parts[i][3], parts[i][1]) for i in kept)


def scan_secrets(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scope: int = SCOPE_CHARS) -> DataFrame:
    """One row per input row with the credentials in its whole text.

    ``found`` lists kind, start and end (code points, end exclusive) of every span: base spans, and
    weak parts linked within ``scope`` characters. Spans of different kinds may overlap. Null and
    empty texts have none; repeated rows give repeated results; a null key stays null.
    """
    def joined(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def rows_of(ids: pa.Array, texts: pa.Array) -> dict:
        counts, digests, lists, found = [], [], [], []
        for text in texts.to_pylist():
            base = base_spans(text)
            spans = sorted(base + linked_spans(text, base, scope))
            counts.append([sum(k == kind for _, k, _ in base) for kind in range(3)])
            digests.append(hashlib.sha256(joined(base).encode()).hexdigest())
            lists.append(joined(spans))
            found.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans])
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        n_assign, n_access, n_hex = (pa.array(c, pa.int64()) for c in zip(*counts))
        return {"doc_id": ids, "n_assign": n_assign, "n_access": n_access, "n_hex": n_hex,
                "base_sha256": digests, "spans": lists, "found": pa.array(found, pa.list_(span))}

    return map_texts(keyed_texts(frame, id_col, text_col), rows_of, SCHEMA)


def mask_secrets(text: str, scope: int = SCOPE_CHARS, mask: str = "[credential]") -> str:
    """The text with every span that the scan reports replaced by ``mask``; overlapping ones by one."""
    base = base_spans(text)
    pieces, done = [], 0
    for start, _, end in sorted(base + linked_spans(text, base, scope)):
        if start >= done:
            pieces += [text[done:start], mask]
        done = max(done, end)
    return "".join([*pieces, text[done:]])


def masked_column(text: Column, scope: int = SCOPE_CHARS) -> Column:
    """A text column with its credentials masked; null stays null."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: mask_secrets(x, scope), na_action="ignore").astype(object)

    return masked(text)


def run_secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return scan_secrets(table(spark, sf_dir, "documents"))
