"""Which fields a JSON document has, of which types, and how often."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from oddsforge.functions.parts import small_parts

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
PATHS = ArrayType(StructType().add("path", StringType()).add("json_type", StringType()).add("occurrences", LongType()))
ARROW_PATHS = pa.list_(pa.struct({"path": pa.string(), "json_type": pa.string(), "occurrences": pa.int64()}))


def paths(text: str) -> Counter:
    """Values of a document per path and type, at any depth, its root being ``$``.

    ``.name`` leads to an object's member (the last one of a repeated name) and
    ``[]`` to every element of an array.
    """
    found = Counter()
    # Whole numbers are read as floats too, since long ones don't read as integers.
    todo = [("$", json.loads(text, parse_int=float))]
    while todo:
        path, value = todo.pop()
        found[path, TYPES[type(value)]] += 1
        if isinstance(value, dict):
            todo += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", element) for element in value]
    return found


@F.arrow_udf(PATHS)
def json_paths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """:func:`paths` of every text; NULL for NULL.  Half of a surrogate pair in a name becomes a question mark."""
    for texts in chain.from_iterable(map(small_parts, batches)):
        yield pa.array([None if text is None else
                        [{"path": path.encode("utf-8", "replace").decode(), "json_type": kind, "occurrences": n}
                         for (path, kind), n in paths(text).items()] for text in texts.to_pylist()], ARROW_PATHS)
