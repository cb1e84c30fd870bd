"""Tolerant readers for JSON text columns, built on Spark's VARIANT type.

Malformed JSON parses to null (``try_parse_json``); paths that do not exist or
values of the wrong shape also give null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(col: str | Column) -> Column:
    """JSON text to VARIANT; invalid JSON gives null, and so does text after the first value.

    The parser stops at the end of a value. Read as the first of two list elements, a value counts only where the
    second, a hash of the text that the text itself cannot hold, follows it at once.
    """
    text = F.col(col) if isinstance(col, str) else col
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")))
    return F.when(get(pair, "$[1]", "string") == mark, get(pair, "$[0]"))


def get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def kind(v: Column) -> Column:
    """Top-level JSON kind: object, array, string, number, boolean, null; SQL null when absent."""
    first = F.substring(F.to_json(v), 1, 1)
    return (F.when(v.isNull(), F.lit(None))
            .otherwise(F.coalesce(F.element_at(F.create_map(
                F.lit("{"), F.lit("object"), F.lit("["), F.lit("array"), F.lit('"'), F.lit("string"),
                F.lit("t"), F.lit("boolean"), F.lit("f"), F.lit("boolean"), F.lit("n"), F.lit("null")),
                first), F.lit("number"))))


def is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def as_array(v: Column) -> Column:
    """A JSON list as ``array<variant>``; null when the value is not a list."""
    return get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """A JSON object as ``map<string,variant>``; null when the value is not an object."""
    return get(v, "$", "map<string,variant>")


# JSON texts of the falsy values other than numeric zero.
_FALSY_JSON = ("null", '""', "[]", "{}", "false")


def truthy(v: Column) -> Column:
    """Python-style truthiness of a JSON value: absent, null, '', [], {}, 0 and false are false."""
    js = F.to_json(v)
    numeric_zero = js.rlike(r"^-?[0-9]") & (get(v, "$", "double") == 0)
    return F.coalesce(~js.isin(*_FALSY_JSON) & ~numeric_zero, F.lit(False))


def numeric_truthy_value(v: Column) -> Column:
    """The double of a JSON number other than 0, or of a non-empty numeric string; else null."""
    sch = F.schema_of_variant(v)
    text = get(v, "$", "string")
    num = get(v, "$", "double")
    return (F.when(sch == "STRING", F.when(F.length(text) > 0, text.try_cast("double")))
            .when(sch.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)") & (num != 0), num))


def text_field(v: Column, *keys: str) -> Column:
    """Value of the first key (in order) whose string is non-empty, else the last key's value.

    Mirrors ``d.get(k1) or d.get(k2)``: an empty first value falls through.
    """
    vals = [get(v, f'$["{k}"]', "string") for k in keys]
    out = vals[-1]
    for val in reversed(vals[:-1]):
        out = F.when(F.length(val) > 0, val).otherwise(out)
    return out
