"""Column functions over JSON document text.

Validation, canonical comparison and field typing use strict Python JSON in
Arrow-batched pandas UDFs (Spark's own JSON reader accepts trailing text and
reads ``25.0`` as an integer-valued decimal, which would blur the rules).
Reading single fields of documents that are already known to be valid stays
in the JVM through Spark's VARIANT functions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import jsondoc

FIELD_TYPES = T.ArrayType(T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("json_type", T.StringType()),
]))


@F.pandas_udf(T.BooleanType())
def is_json_object(body: pd.Series) -> pd.Series:
    """True when the whole text is one JSON object."""
    return body.map(lambda t: jsondoc.parse_object(t) is not None).astype(bool)


@F.pandas_udf(T.StringType())
def canonical_json(body: pd.Series) -> pd.Series:
    """Text equal for equal JSON values (null if the text is not JSON)."""
    return body.map(jsondoc.canonical_text)


@F.pandas_udf(T.StringType())
def oplog_body_problem(op: pd.Series, body: pd.Series) -> pd.Series:
    """Why an operation's body is unusable, or null when it is fine."""
    def check(o, text):
        if o == "delete":
            return None
        doc = jsondoc.parse_object(text)
        if doc is None:
            return "body_not_json_object"
        if o == "update" and not jsondoc.update_shape_ok(doc):
            return "bad_update_description"
        return None
    return pd.Series([check(o, t) for o, t in zip(op, body)], dtype=object)


def _types_of(text, prefix_from_set: bool):
    doc = jsondoc.parse_object(text)
    if doc is None:
        return None
    if not prefix_from_set:
        found = jsondoc.field_types(doc)
    else:
        found = set()
        for path, value in (doc.get("$set") or {}).items():
            found.add((path, jsondoc.json_type(value)))
            if isinstance(value, (dict, list)):
                found |= jsondoc.field_types({path: value})
    return [{"path": p, "json_type": t} for p, t in sorted(found)]


@F.pandas_udf(FIELD_TYPES)
def field_types(body: pd.Series) -> pd.Series:
    """Distinct (path, json_type) pairs of a document's fields."""
    return body.map(lambda t: _types_of(t, False))


@F.pandas_udf(FIELD_TYPES)
def set_field_types(body: pd.Series) -> pd.Series:
    """(path, json_type) pairs written by the ``$set`` of an update description."""
    return body.map(lambda t: _types_of(t, True))


# ---------------------------------------------------------------------------
# VARIANT access for valid documents.

def as_variant(body: Column) -> Column:
    return F.try_parse_json(body)


def at(v: Column, path: str) -> Column:
    """The value at a JSON path ('$.a.b', "$.user['$oid']"), null if missing."""
    return F.try_variant_get(v, path, "variant")


def type_of(x: Column) -> Column:
    """Spark's name for a variant value's type: STRING, BIGINT, OBJECT<..>, VOID..."""
    return F.schema_of_variant(x)


def string_at(v: Column, path: str) -> Column:
    x = at(v, path)
    return F.when(type_of(x) == "STRING", F.try_variant_get(x, "$", "string"))


def integer_at(v: Column, path: str) -> Column:
    """A JSON integer that fits 64 bits, else null (25.0 is not an integer)."""
    x = at(v, path)
    return F.when(type_of(x).isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                  F.try_variant_get(x, "$", "bigint"))


def is_number_type(t: Column) -> Column:
    return (t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
            | t.startswith("DECIMAL"))


def number_at(v: Column, path: str) -> Column:
    x = at(v, path)
    return F.when(is_number_type(type_of(x)), F.try_variant_get(x, "$", "double"))


def array_at(v: Column, path: str) -> Column:
    """Elements of an array value as ARRAY<VARIANT>, null if not an array."""
    x = at(v, path)
    return F.when(type_of(x).startswith("ARRAY"), F.try_variant_get(x, "$", "array<variant>"))


def timestamp_of_date(v: Column, path: str) -> Column:
    """An extended-JSON ``{"$date": "<ISO-8601>"}`` as a UTC timestamp.

    Null without a full date and time: Spark would complete a bare time with
    today's date.
    """
    text = string_at(v, path + "['$date']")
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), F.try_to_timestamp(text))


def trim_space(c: Column) -> Column:
    """Strip outer Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
