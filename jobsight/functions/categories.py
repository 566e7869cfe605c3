"""Tolerant parsing of the categories JSON column, entirely as Spark expressions.

The column holds a JSON array of objects such as ``[{"id": 13, "category": "Legal"}]``.
Null, blank, malformed or non-array input gives an empty list. Elements that are not
objects, or lack ``id`` or ``category`` (or hold JSON null there), are skipped. The id
is converted like Python's ``int()``: integers, numbers truncated toward zero and
strings holding an integer. One kept element with an unconvertible id empties the
whole list. Names are stripped of surrounding whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsight.functions.text import strip_ws

PARSED_TYPE = "array<struct<category_id:int,category_name:string>>"


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def json_elements(c: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null for anything else."""
    return F.try_variant_get(F.try_parse_json(c), "$", "array<variant>")


def _name(element: Column) -> Column:
    """The category's name as text. A number keeps its fraction, as in ``5.0``.

    Variants drop zeros from fractions; only numbers too long for a fraction are whole.
    """
    name = F.try_variant_get(element, "$.category", "variant")
    is_fraction = F.schema_of_variant(name).rlike(r"^(DOUBLE|FLOAT|DECIMAL\((1[0-8]|[0-9]),)")
    spelled = F.when(is_fraction, F.try_variant_get(name, "$", "double").cast("string"))
    return strip_ws(spelled.otherwise(F.try_variant_get(name, "$", "string")))


def pairs_from_elements(arr: Column) -> Column:
    """The (category_id, category_name) list from an ``array<variant>`` column.

    ``arr`` should be a column reference: it is used three times, so passing the parse
    itself would parse the text three times.
    """
    kept = F.filter(
        arr,
        lambda e: _present(F.try_variant_get(e, "$.id", "variant"))
        & _present(F.try_variant_get(e, "$.category", "variant")),
    )
    bad_id = F.exists(kept, lambda e: F.try_variant_get(e, "$.id", "int").isNull())
    pairs = F.transform(
        kept,
        lambda e: F.struct(
            F.try_variant_get(e, "$.id", "int").alias("category_id"),
            _name(e).alias("category_name"),
        ),
    )
    empty = F.array().cast(PARSED_TYPE)
    return F.when(arr.isNull() | bad_id, empty).otherwise(pairs.cast(PARSED_TYPE))


def parse_categories(c: Column) -> Column:
    """Parse a categories JSON string to ``array<struct<category_id, category_name>>``.

    A self-contained expression for one-off use; on tables prefer
    ``jobsight.operators.normalize.with_parsed_categories``, which parses each value
    once.
    """
    return pairs_from_elements(json_elements(c))
