"""Parsing text that must be one JSON value and nothing else."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_json_value(text: Column) -> Column:
    """The text as VARIANT, or null unless the whole text is exactly one JSON value.

    The JSON parser stops after the first value and ignores the rest, so the text is parsed
    inside an array and inside an object: whatever follows the value breaks one of the two.
    An object that repeats a key does not parse.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))
