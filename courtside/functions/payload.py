"""Decoding endpoint payloads inside the JVM.

A body is parsed once into a VARIANT (``try_parse_json``); fields are then
read from the binary form.  Reading an object as ``map<string,string>`` keeps
what the payload rules need: whether a key is present, whether its value is an
explicit JSON null, and the text of each value (numbers as written, strings
without quotes, nested values as JSON text).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from courtside.functions.scalars import ColumnOrName, _c

OBJECT = "map<string,string>"


def parse_body(body: ColumnOrName) -> Column:
    """VARIANT of a JSON body; SQL null when the body is null, empty or not
    JSON.  The JSON literal ``null`` parses to a (non-SQL-null) variant.

    The parser ignores text after a value.  So the body is read as the first of
    two elements of an array, and counts only if the second one, its own hash,
    follows it at once.  Of a repeated key the last value counts, which is a
    setting of the session."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(_c(body))
    pair = F.try_parse_json(F.concat(F.lit("["), _c(body), F.lit(","), mark.cast("string"), F.lit("]")))
    # An array of one holds the parsed pair, since a condition and its result would each parse the body.
    return F.get(F.transform(F.array(pair), lambda p: F.when(
        variant_as(p, "$[1]", "long") == mark, variant_as(p, "$[0]", "variant"))), 0)


def is_object(variant: ColumnOrName) -> Column:
    """Whether a parsed body is a JSON object; false for null.

    Objects alone can be read as a struct, whatever their keys; the rest of the body stays unread."""
    return variant_as(variant, "$", "struct<key:variant>").isNotNull()


def variant_as(variant: ColumnOrName, path: str, type_name: str) -> Column:
    """``try_variant_get``: the value at ``path`` cast to ``type_name``, or null."""
    return F.try_variant_get(_c(variant), path, type_name)


def as_object(variant: ColumnOrName) -> Column:
    """The top-level JSON object as a string map; null for any other JSON."""
    return variant_as(variant, "$", OBJECT)


def has_key(obj: ColumnOrName, key: str) -> Column:
    return F.coalesce(F.map_contains_key(_c(obj), F.lit(key)), F.lit(False))


def field(obj: ColumnOrName, key: str) -> Column:
    """Text of ``obj[key]``; null when absent or JSON null."""
    return F.try_element_at(_c(obj), F.lit(key))


def flag(text: ColumnOrName) -> Column:
    """Starter and playing flags as doubles; JSON true/false give 1 and 0."""
    v = _c(text)
    return (F.when(v == "true", F.lit(1.0))
            .when(v == "false", F.lit(0.0))
            .otherwise(v.try_cast("double")))
