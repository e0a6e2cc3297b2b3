"""JSON helpers over Spark's ``variant`` type.

Reply bodies are parsed once with ``parse_marked``; fields are then read
from the variant by path.  ``schema_of_variant`` tells a JSON string from a
JSON number, which a plain ``from_json`` into a string field would hide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text that was checked before into a variant; null when it isn't JSON."""
    return F.try_parse_json(text)


END_MARK = "end-of-body"


def parse_marked(text: Column) -> Column:
    """Parse text as the first element of an array that ends with a mark.

    The parser stops after one value and ignores what follows; inside the array, trailing text breaks the form that
    :func:`is_single` tests.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def is_single(marked: Column) -> Column:
    """True when the text given to :func:`parse_marked` was exactly one JSON value."""
    ended = F.try_variant_get(marked, "$[1]", "string") == END_MARK
    return F.coalesce(ended & F.variant_get(marked, "$[2]", "variant").isNull(), F.lit(False))


# A variant holds at most 128 MB, and the plain parser takes strings of at most 20 million characters.  Texts beyond this
# many bytes are therefore read in parts.
LARGE_TEXT = 16 << 20
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def is_large(text: Column) -> Column:
    return F.coalesce(F.octet_length(text) > LARGE_TEXT, F.lit(False))


def member_of_large(text: Column, name: str, list_name: str, names: list[str]) -> Column:
    """The member ``name`` of a large JSON object, in parts that each fit into a variant.

    A struct of ``single`` (the text is exactly one JSON value), ``keys`` (those of the member, if it is an object),
    ``present`` and ``is_null``, ``head`` (an object of the member's fields ``names``) and ``items`` (the elements of
    the member, or of its field ``list_name``).
    """
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":null}}]'))
    both = F.from_json(marked, "array<string>", _ANY_LENGTH)
    fields = F.from_json(both[0], "map<string,string>", _ANY_LENGTH)
    head_type = ",".join(f"`{n}`:variant" for n in names)

    def typed(member_type: str) -> Column:
        return F.from_json(marked, f"array<struct<`{name}`:{member_type}>>", _ANY_LENGTH)[0][name]

    head, items = typed(f"struct<{head_type}>"), typed(f"struct<`{list_name}`:array<variant>>")[list_name]
    return F.struct(
        F.coalesce((F.size(both) == 2) & (both[1] == f'{{"{END_MARK}":null}}'), F.lit(False)).alias("single"),
        F.map_keys(typed("map<string,string>")).alias("keys"),
        F.coalesce(F.map_contains_key(fields, name), F.lit(False)).alias("present"),
        fields[name].isNull().alias("is_null"),
        F.to_variant_object(head).alias("head"),
        F.coalesce(typed("array<variant>"), items).alias("items"),
    )


def field(value: Column, name: str) -> Column:
    """The variant at key ``name`` of an object (SQL null when absent or not an object)."""
    return F.variant_get(value, _path(name), "variant")


def _path(name: str) -> str:
    return "$." + name if name.isidentifier() else "$['" + name + "']"


def kind(value: Column) -> Column:
    """The JSON kind of a variant: STRING, VOID (JSON null), OBJECT<...>, ARRAY<...>, a number type, or null."""
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    """True when the variant is a JSON string; false for other kinds and for SQL null."""
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


def is_absent_or_null(value: Column) -> Column:
    """True when the field is absent (SQL null) or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def text(value: Column) -> Column:
    """The string inside a JSON string variant (null for other kinds)."""
    return F.when(is_string(value), F.variant_get(value, "$", "string"))


def as_array(value: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null when it is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_array(value: Column) -> Column:
    return F.coalesce(as_array(value).isNotNull(), F.lit(False))


def compact_text(value: Column) -> Column:
    """Compact JSON text of a variant, keys sorted, no white space."""
    return F.to_json(value)
