"""Which fields and JSON types landed catalogue snapshots hold, and since when."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What JSON calls the values that Python's parser returns.
JSON_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", list: "array", dict: "object"}
#: The white space that may surround a landed line.
BLANKS = " \t\n\r\x0b\x0c"


def _no_json(name: str):
    raise ValueError(f"{name} is no JSON value")


def object_fields(text: str | None) -> list[dict]:
    """Distinct (field, json_type) of one JSON object in order; the object itself has the field None.

    Fields of inner objects are paths with dots; arrays are not entered. Of a
    repeated key the last value counts. Text that is not one JSON object, or
    is nested deeper than the parser goes, has no fields.
    """
    try:
        whole = json.loads((text or "").strip(BLANKS), parse_int=float, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return []
    if not isinstance(whole, dict):
        return []
    found, left = set(), [("", whole)]
    while left:
        prefix, node = left.pop()
        for key, value in node.items():
            found.add((prefix + key, JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                left.append((f"{prefix}{key}.", value))
    named = sorted((field.encode("utf-8", "replace").decode(), kind) for field, kind in found)
    return [{"field": None, "json_type": "object"}] + [{"field": field, "json_type": kind} for field, kind in named]


@F.pandas_udf(T.ArrayType(T.StructType().add("field", "string").add("json_type", "string")))
def fields_of(lines: pd.Series) -> pd.Series:
    return lines.map(object_fields)


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per folder, field and JSON type: lines with it, their share, and the first and last snapshot that has it.

    Lines of the same shape are counted together first, so that what is
    shuffled by field grows with the number of shapes and not of lines.
    Snapshots that landed twice count once.
    """
    shapes = (lines.select("snapshot", "line_no", fields_of("line").alias("fields")).dropDuplicates(["snapshot", "line_no"])
              .groupBy(F.regexp_extract("snapshot", "(?s)^(.*)/", 1).alias("folder"), "fields")
              .agg(F.count(F.lit(1)).alias("lines"), F.min("snapshot").alias("first"), F.max("snapshot").alias("last")))
    found = (shapes.select("folder", "lines", "first", "last", F.inline("fields")).groupBy("folder", "field", "json_type")
             .agg(F.sum("lines").alias("lines"), F.min("first").alias("first_snapshot"), F.max("last").alias("last_snapshot")))
    objects = F.max(F.when(F.col("field").isNull(), F.col("lines"))).over(Window.partitionBy("folder"))
    return (found.withColumn("line_share", F.col("lines") / objects).where(F.col("field").isNotNull())
            .select("folder", "field", "json_type", "lines", "line_share", "first_snapshot", "last_snapshot"))
