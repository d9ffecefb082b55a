"""Tolerant JSON reading and strict typed field access.

Documents are parsed once into a ``VARIANT``; malformed text becomes null
instead of failing the job.  Field getters check the JSON type, so a quoted
number is not an integer and a number is not a string.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_tolerant(text: Column) -> Column:
    """The document as a VARIANT; null when the text is not exactly one document.

    The parser stops at the end of the first value and ignores what follows.
    Inside an array and inside an object the text has to end where its value
    does: no trailing text closes both.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_object.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant"))


def is_object(doc: Column) -> Column:
    """True when the parsed document is a JSON object."""
    return F.coalesce(F.try_variant_get(doc, "$", "struct<>").isNotNull(), F.lit(False))


def _path(key: str) -> str:
    return "$." + key if key.isidentifier() else "$['" + key + "']"


def _json_type(doc: Column, key: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, _path(key), "variant"))


def string_field(doc: Column, key: str) -> Column:
    return F.when(_json_type(doc, key) == "STRING",
                  F.try_variant_get(doc, _path(key), "string"))


def integer_field(doc: Column, key: str) -> Column:
    return F.when(_json_type(doc, key) == "BIGINT",
                  F.try_variant_get(doc, _path(key), "bigint"))


def int32_field(doc: Column, key: str) -> Column:
    value = integer_field(doc, key)
    return F.when(value.between(INT_MIN, INT_MAX), value.cast("int"))


def boolean_field(doc: Column, key: str) -> Column:
    return F.when(_json_type(doc, key) == "BOOLEAN",
                  F.try_variant_get(doc, _path(key), "boolean"))


def last_top_level_key(text: Column) -> Column:
    """Last top-level key in document order; null for non-objects and ``{}``."""
    return F.try_element_at(F.json_object_keys(text), F.lit(-1))


def to_sorted_json(*cols: str) -> Column:
    """A JSON object of the named columns, keys sorted, null values omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in sorted(cols)]))
