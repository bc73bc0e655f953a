"""JSON Schema contracts turned into Spark schemas, and schemas listed as typed leaf paths.

Contracts are a handful of small files, so they are resolved on the driver.
Resolution rules:

* ``$ref`` wins over sibling keywords.
* ``#/definitions/X`` (or any ``#/...`` pointer) is looked up in the file
  that holds the reference.
* Any other reference names a file relative to the referring file (an empty
  or ``#/...`` fragment allowed); that file then resolves its own local
  references.
* string, integer, number and boolean become string, int, double and
  boolean; object becomes a struct in declared property order; array
  becomes an array of its items. ``[T, "null"]`` and ``["null", T]`` map
  like ``T``. ``required``, ``format``, ``enum`` and other keywords do not
  change the type. Every field is nullable.
* A union of two real types, a schema with no type, or a reference cycle
  raises :class:`SchemaContractError` naming the property path.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping

from pyspark.sql import types as T

SCALARS = {
    "string": T.StringType(),
    "integer": T.IntegerType(),
    "number": T.DoubleType(),
    "boolean": T.BooleanType(),
}


class SchemaContractError(ValueError):
    """A JSON Schema contract that cannot be turned into a Spark schema."""


class _Resolver:
    def __init__(self, files: Mapping[str, str | dict]):
        self.docs = {p: (json.loads(b) if isinstance(b, str) else b) for p, b in files.items()}

    def doc(self, path: str, where: str) -> dict:
        if path not in self.docs:
            raise SchemaContractError(f"{where}: referenced file {path} not found")
        return self.docs[path]

    def pointer(self, root: dict, fragment: str, where: str) -> dict:
        node = root
        for part in [p for p in fragment.lstrip("/").split("/") if p]:
            part = part.replace("~1", "/").replace("~0", "~")
            if not isinstance(node, dict) or part not in node:
                raise SchemaContractError(f"{where}: reference #{fragment} not found")
            node = node[part]
        return node

    def follow(self, node: dict, file: str, where: str, stack: tuple) -> tuple[dict, str, tuple]:
        """The schema that ``node`` stands for, the file that holds it, and the references passed so far."""
        while True:
            if not isinstance(node, dict):
                raise SchemaContractError(f"{where}: schema is not an object")
            if "$ref" not in node:
                return node, file, stack
            ref = node["$ref"]
            target_file, _, fragment = ref.partition("#")
            if target_file:
                target_file = posixpath.normpath(posixpath.join(posixpath.dirname(file), target_file))
            else:
                target_file = file
            key = (target_file, fragment)
            if key in stack:
                raise SchemaContractError(f"{where}: reference cycle through {ref}")
            root = self.doc(target_file, where)
            node = self.pointer(root, fragment, where) if fragment else root
            file, stack = target_file, stack + (key,)

    def inline(self, node: dict, file: str, where: str, stack: tuple) -> dict:
        node, file, stack = self.follow(node, file, where, stack)
        out = dict(node)
        if "properties" in node:
            out["properties"] = {name: self.inline(sub, file, f"{where}.{name}" if where else name, stack)
                                 for name, sub in node["properties"].items()}
        if "items" in node:
            out["items"] = self.inline(node["items"], file, f"{where}[]", stack)
        return out

    def convert(self, node: dict, file: str, where: str, stack: tuple) -> T.DataType:
        node, file, stack = self.follow(node, file, where, stack)
        kind = node.get("type")
        if kind is None:
            raise SchemaContractError(f"{where}: no type")
        if isinstance(kind, list):
            real = [k for k in kind if k != "null"]
            if len(real) != 1:
                raise SchemaContractError(f"{where}: type union {kind} is not supported")
            kind = real[0]
        if kind in SCALARS:
            return SCALARS[kind]
        if kind == "object":
            fields = []
            for name, sub in (node.get("properties") or {}).items():
                child = f"{where}.{name}" if where else name
                fields.append(T.StructField(name, self.convert(sub, file, child, stack), True))
            return T.StructType(fields)
        if kind == "array":
            items = node.get("items")
            if items is None:
                raise SchemaContractError(f"{where}: array without items")
            return T.ArrayType(self.convert(items, file, f"{where}[]", stack), True)
        raise SchemaContractError(f"{where}: unknown type {kind!r}")


def spark_schema(files: Mapping[str, str | dict], root_path: str) -> T.DataType:
    """Spark type of the contract at ``root_path``; ``files`` maps paths to JSON bodies."""
    resolver = _Resolver(files)
    return resolver.convert(resolver.doc(root_path, root_path), root_path, "", ())


def inlined_schema(files: Mapping[str, str | dict], root_path: str) -> dict:
    """The contract at ``root_path`` with every reference replaced by what it refers to."""
    resolver = _Resolver(files)
    return resolver.inline(resolver.doc(root_path, root_path), root_path, "", ())


def leaf_paths(dtype: T.DataType, prefix: str = "") -> list[tuple[str, str]]:
    """(path, type) of every leaf in depth-first declared order.

    Names are joined by ``.``; an array adds ``[]`` after its name and its
    elements continue the path (an array of scalars is a leaf itself).
    """
    out: list[tuple[str, str]] = []
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            out.extend(leaf_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name))
    elif isinstance(dtype, T.ArrayType):
        out.extend(leaf_paths(dtype.elementType, f"{prefix}[]"))
    else:
        out.append((prefix, dtype.simpleString()))
    return out


def prune(dtype: T.DataType, paths: list[str]) -> T.DataType:
    """Keep only the fields on the given dotted paths (arrays are traversed freely).

    Parsing with a pruned schema skips everything a job does not read.
    """
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(prune(dtype.elementType, paths), dtype.containsNull)
    if not isinstance(dtype, T.StructType) or not paths:
        return dtype
    heads: dict[str, list[str]] = {}
    whole: set[str] = set()
    for p in paths:
        head, _, rest = p.partition(".")
        heads.setdefault(head, [])
        if rest:
            heads[head].append(rest)
        else:
            whole.add(head)
    fields = []
    for f in dtype.fields:
        if f.name in whole:
            fields.append(f)
        elif f.name in heads:
            fields.append(T.StructField(f.name, prune(f.dataType, heads[f.name]), f.nullable))
    return T.StructType(fields)
