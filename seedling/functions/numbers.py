"""Number tokens in text and JSON, and rounding helpers."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# The Python workers run this module's kernels by value, so they need pandas
# but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A number token: optional minus, ASCII digits, optional decimal part (full-width digits are not digits).
NUMBER_TOKEN = r"-?[0-9]+(?:\.[0-9]+)?"
# JSON lexer: a string literal (with the colon that makes it a key), or a JSON number.
# Possessive repeats keep the matcher from stacking one frame per character of a long string.
JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"\s*+:?|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'
# Bare NaN tokens in value position, which strict JSON parsers reject.
BARE_NAN = r"([:\[,]\s*+)NaN(?=\s*+[,\]}])"


def clean_json(doc: Column) -> Column:
    """JSON text with bare ``NaN`` values replaced by ``null``."""
    return F.regexp_replace(doc, BARE_NAN, "$1null")


def number_tokens(text: Column) -> Column:
    """All number tokens of a text, left to right, without overlap."""
    return F.regexp_extract_all(text, F.lit(NUMBER_TOKEN), 0)


@pandas_udf(DoubleType())
def round_half_even(values: pd.Series, places: pd.Series) -> pd.Series:
    """Round each double to ``places`` decimals, half to even on the exact binary value.

    Spark's ``bround`` rounds the shortest decimal form instead (2.675 -> 2.68),
    so the exact rule is applied per Arrow batch here.
    """
    return pd.Series([None if v is None or pd.isna(v) else float(round(float(v), int(p))) for v, p in zip(values, places)])
