"""Keyed pseudonyms for sensitive text inside nested documents.

A pseudonym is ``PSN`` followed by the hex HMAC-SHA-256 (RFC 2104) of the
value under a secret key, so it depends only on (key, value): equal values
get equal pseudonyms everywhere, distinct values distinct ones (up to
SHA-256 collisions), and the value cannot be recovered without the key.

The key never enters a query plan. It travels inside the Python function
that Spark ships to executors, not as a literal expression, so ``explain``
output, SQL text and event logs do not contain it. Rewriting happens on
Arrow batches (``mapInArrow``): the nested arrays are rebuilt from their
offsets and validity bitmaps, so NULL and empty arrays, NULL structs and
every other field keep exactly their input values.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = "PSN"


def pseudonym_fn(key: bytes) -> Callable[[str | None], str | None]:
    """The per-value pseudonym function for one key (NULL stays NULL)."""
    def psn(value: str | None) -> str | None:
        if value is None:
            return None
        out = PREFIX + hmac.new(key, value.encode("utf-8"), hashlib.sha256).hexdigest()
        return out if out != value else out + "0"
    return psn


def pseudonym_column(col: Column, key: bytes) -> Column:
    """Pseudonyms of a flat string column (Arrow-batched Python)."""
    psn = pseudonym_fn(key)

    @F.pandas_udf("string")
    def _apply(values: pd.Series) -> pd.Series:
        return values.map(psn, na_action="ignore").astype(object)

    return _apply(col)


def _rewrite(arr: pa.Array, spec, fn) -> pa.Array:
    """Rebuild ``arr`` with ``fn`` applied to the string leaves named by ``spec``.

    ``spec`` is True at a leaf, else a dict of field name to sub-spec.
    """
    if spec is True:
        values = [fn(v) for v in arr.to_pylist()]
        return pa.array(values, type=arr.type)
    if isinstance(arr, pa.ChunkedArray):
        return pa.chunked_array([_rewrite(c, spec, fn) for c in arr.chunks], type=arr.type)
    t = arr.type
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        new_values = _rewrite(arr.values, spec, fn)
        cls = pa.LargeListArray if pa.types.is_large_list(t) else pa.ListArray
        return cls.from_arrays(arr.offsets, new_values, type=t, mask=arr.is_null() if arr.null_count else None)
    if pa.types.is_struct(t):
        children = arr.flatten()
        new_children = [
            _rewrite(children[i], spec[t.field(i).name], fn) if t.field(i).name in spec else children[i]
            for i in range(t.num_fields)
        ]
        return pa.StructArray.from_arrays(new_children, fields=list(t),
                                          mask=arr.is_null() if arr.null_count else None)
    return arr


def spec_from_paths(paths: list[str]) -> dict:
    """Turn dotted paths (arrays implied) into a rewrite spec."""
    spec: dict = {}
    for p in paths:
        node = spec
        parts = p.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = True
    return spec


def pseudonymize_documents(docs: DataFrame, doc_col: str, paths: list[str], key: bytes) -> DataFrame:
    """Replace the string fields at ``paths`` inside ``doc_col`` with keyed pseudonyms.

    The schema is unchanged; everything outside those fields is copied.
    """
    spec = {doc_col: spec_from_paths(paths)}
    psn = pseudonym_fn(key)
    schema = docs.schema

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = [
                _rewrite(batch.column(i), spec[name], psn) if name in spec else batch.column(i)
                for i, name in enumerate(batch.schema.names)
            ]
            yield pa.RecordBatch.from_arrays(cols, schema=batch.schema)

    return docs.mapInArrow(task, schema)
