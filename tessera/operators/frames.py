"""Typed pandas frames for the output of grouped-map functions.

Arrow needs a concrete column type even when a group yields no rows, so the
grouped functions build their output through :func:`typed_frame`.  Schemas
are flat DDL strings (``"db int, key string"``), parsed here without a JVM
because the functions run inside Python workers.
"""

from __future__ import annotations

import pandas as pd

_DTYPES = {
    "int": "Int32",
    "bigint": "Int64",
    "double": "float64",
    "boolean": "boolean",
    "string": object,
}


def flat_fields(schema: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a flat DDL schema string."""
    fields = []
    for part in schema.split(","):
        name, dtype = part.strip().split(None, 1)
        fields.append((name, dtype.strip().lower()))
    return fields


def typed_frame(columns: dict, schema: str) -> pd.DataFrame:
    """A pandas frame with ``columns`` (name -> list) typed as in ``schema``."""
    data = {}
    for name, dtype in flat_fields(schema):
        data[name] = pd.Series(columns.get(name, []), dtype=_DTYPES.get(dtype, object))
    return pd.DataFrame(data)
