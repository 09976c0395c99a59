"""Types of JSON values, merged over many lines.

Integers are ``bigint``; with a fraction or exponent among them, numbers are
``double``. Objects merge field by field and arrays by element. A mix of kinds,
and a field that is only ever null, is ``string``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pandas as pd

# A type is None (only nulls so far), the name of a plain type, a list holding the type
# of an array's elements, or a dictionary of an object's fields.
JsonType = None | str | list | dict


def type_of(value: object) -> JsonType:
    if value is None:
        return None
    if isinstance(value, dict):
        return {name: type_of(own) for name, own in value.items()}
    if isinstance(value, list):
        return [reduce(merge, map(type_of, value), None)]
    return {bool: "boolean", int: "bigint", float: "double"}.get(type(value), "string")


def merge(a: JsonType, b: JsonType) -> JsonType:
    if a is None or b is None or a == b:
        return b if a is None else a
    if isinstance(a, dict) and isinstance(b, dict):
        return {name: merge(a.get(name), b.get(name)) for name in a | b}
    if isinstance(a, list) and isinstance(b, list):
        return [merge(a[0], b[0])]
    return "double" if {str(a), str(b)} == {"bigint", "double"} else "string"


def type_text(kind: JsonType) -> str:
    """The type as Spark writes it, with an object's fields sorted by name."""
    if isinstance(kind, dict):
        return "struct<" + ",".join(f"{name}:{type_text(kind[name])}" for name in sorted(kind)) + ">"
    if isinstance(kind, list):
        return f"array<{type_text(kind[0])}>"
    return kind or "string"


def fields_of_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From object lines to one row per top-level field and task, the type still as JSON."""
    found: dict[str, JsonType] = {}
    for batch in batches:
        for line in batch["line"]:
            # Integers may have more digits than Python converts; their value doesn't matter.
            fields = json.loads(line, strict=False, parse_int=lambda _: 0)
            for name, value in fields.items():
                found[name] = merge(found.get(name), type_of(value))
    yield pd.DataFrame({"field": list(found), "type": [json.dumps(t) for t in found.values()]}, dtype=object)


def fields_of_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Like :func:`fields_of_lines`, per ``day``; fields that were only null are left out."""
    found: dict[tuple[object, str], JsonType] = {}
    for batch in batches:
        for day, line in zip(batch["day"], batch["line"], strict=True):
            for name, value in json.loads(line, strict=False, parse_int=lambda _: 0).items():
                found[day, name] = merge(found.get((day, name)), type_of(value))
    rows = [(day, name, json.dumps(kind)) for (day, name), kind in found.items() if kind is not None]
    yield pd.DataFrame(rows, columns=["day", "field", "type"], dtype=object)


def merge_types(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lists of types that tasks found (column ``types``) as one final ``type`` each."""
    for batch in batches:
        merged = [type_text(reduce(merge, map(json.loads, sorted(types)), None)) for types in batch["types"]]
        yield batch.drop(columns="types").assign(type=merged)


def merge_field(rows: pd.DataFrame) -> pd.DataFrame:
    """One field's rows from all tasks as its final type."""
    merged = reduce(merge, map(json.loads, rows["type"]), None)
    return pd.DataFrame({"field": [rows["field"].iloc[0]], "type": [type_text(merged)]})
