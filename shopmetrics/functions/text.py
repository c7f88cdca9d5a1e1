"""Text helpers that Spark has no built-in for (Arrow-batched, vectorised per batch)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(text):
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip().lower()


@F.pandas_udf(T.StringType())
def search_term(keyword: pd.Series) -> pd.Series:
    """Unicode NFKC form, trimmed of white space and lower-cased."""
    return keyword.map(_fold, na_action="ignore")
