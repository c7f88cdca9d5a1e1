"""Product catalogue: API responses and landed NDJSON snapshots.

A response body should be one JSON array of product objects.  Bodies are
validated and decoded with Spark's JSON functions, one document per row, so
the work spreads over as many tasks as there are documents; nothing is parsed
on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics import schemas
from shopmetrics.session import ensure_checkpoint_dir
from shopmetrics.sources.tables import publish_folder

OUTCOMES = ["valid", "http_error", "malformed", "not_array"]


def read_fetches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CATALOG_FETCHES).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CATALOG_LINES).parquet(path)


def _complete_json(text: Column) -> Column:
    """True when the text is one complete JSON value.

    ``try_parse_json`` stops after the first value.  Only a single value is
    still valid JSON both inside an array and as the value of an object.
    """
    inside = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"v":', "}"))]
    return F.coalesce(inside[0] & inside[1], F.lit(False))


def classify_documents(fetches: DataFrame) -> DataFrame:
    """One row per distinct fetch_id with its ``outcome`` and ``element_count``.

    Outcomes, tested in order: ``http_error`` (status >= 400), ``malformed``
    (not one complete JSON value), ``not_array`` (valid JSON, not an array),
    ``valid``.  Re-delivered fetch rows are copies and count once.
    """
    docs = fetches.dropDuplicates(["fetch_id"])
    length = F.json_array_length("body")
    outcome = (F.when(F.col("status") >= 400, "http_error")
               .when(~_complete_json(F.col("body")), "malformed")
               .when(length.isNull(), "not_array")
               .otherwise("valid"))
    return docs.withColumn("outcome", outcome).withColumn(
        "element_count", F.when(F.col("outcome") == "valid", length.cast("long")))


def split_documents(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid documents, rejects with their reason in ``outcome``)."""
    classified = classify_documents(fetches)
    return (classified.where(F.col("outcome") == "valid"),
            classified.where(F.col("outcome") != "valid"))


def document_summary(fetches: DataFrame) -> DataFrame:
    """The compared columns of :func:`classify_documents`."""
    return classify_documents(fetches).select("fetch_id", "url", "status", "outcome", "element_count")


def array_elements(valid_docs: DataFrame) -> DataFrame:
    """One row per element of each valid array: ``position`` (1-based) and ``element`` (variant)."""
    return valid_docs.select(
        "*", F.posexplode(F.parse_json("body").cast("array<variant>")).alias("_pos", "element")
    ).withColumn("position", (F.col("_pos") + 1).cast("long")).drop("_pos")


def json_array_to_ndjson(valid_docs: DataFrame) -> DataFrame:
    """One JSON line per array element, for any element schema (fetch_id, position, line)."""
    return array_elements(valid_docs).select("fetch_id", "position", F.to_json("element").alias("line"))


def _json_kind(value: Column) -> Column:
    """JSON type of a variant value: BIGINT, DECIMAL(..), DOUBLE, STRING, OBJECT<..>, ..."""
    return F.schema_of_variant(value)


def _typed_field(element: Column, path: str, dtype: str) -> Column:
    """A field of a JSON object, NULL when missing, null or of another JSON type.

    Integers widen to double where a double is declared; text is returned
    decoded and unchanged.
    """
    value = F.try_variant_get(element, path, "variant")
    kind = _json_kind(value)
    if dtype == "string":
        ok = kind == "STRING"
    elif dtype == "bigint":
        ok = kind == "BIGINT"
    else:
        ok = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(ok, F.try_variant_get(value, "$", dtype))


def typed_products(element: Column) -> Column:
    """A product object (variant) as the declared product struct."""
    rating = F.try_variant_get(element, "$.rating", "variant")
    rating_struct = F.when(_json_kind(rating).startswith("OBJECT"), F.struct(
        _typed_field(rating, "$.rate", "double").alias("rate"),
        _typed_field(rating, "$.count", "bigint").alias("count")))
    return F.struct(
        _typed_field(element, "$.id", "bigint").alias("id"),
        _typed_field(element, "$.title", "string").alias("title"),
        _typed_field(element, "$.price", "double").alias("price"),
        _typed_field(element, "$.description", "string").alias("description"),
        _typed_field(element, "$.category", "string").alias("category"),
        _typed_field(element, "$.image", "string").alias("image"),
        rating_struct.alias("rating"))


def _is_object(element: Column) -> Column:
    return F.coalesce(F.schema_of_variant(element).startswith("OBJECT"), F.lit(False))


def decode_responses(fetches: DataFrame) -> DataFrame:
    """Typed product rows of every valid response: one per object element."""
    valid, _ = split_documents(fetches)
    elements = array_elements(valid).where(_is_object(F.col("element")))
    return elements.select("fetch_id", "url", "fetched_at", "position",
                           typed_products(F.col("element")).alias("p")).select(
        "fetch_id", "url", "fetched_at", "position", *[f"p.{f}" for f in schemas.PRODUCT_FIELDS])


def read_snapshots(lines: DataFrame) -> DataFrame:
    """Typed product rows from landed NDJSON lines whose trimmed text is one JSON object."""
    distinct = lines.dropDuplicates(["snapshot", "line_no"])
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    objects = distinct.where(_complete_json(text) & text.startswith("{"))
    return objects.select("snapshot", "line_no", typed_products(F.parse_json(text)).alias("p")).select(
        "snapshot", "line_no", *[f"p.{f}" for f in schemas.PRODUCT_FIELDS])


def snapshot_name(run_ts) -> str:
    """Folder name of a snapshot: ``products_<yyyy-MM-dd_HH-mm-ss>`` of the run time."""
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    return f"products_{run_ts.strftime('%Y-%m-%d_%H-%M-%S')}"


def write_snapshot(products: DataFrame, root: str, run_ts) -> str:
    """Publish product rows as NDJSON under ``<root>/products/products_<stamp>``.

    NULL fields are written explicitly.  Earlier snapshots (other run times)
    stay; a rerun with the same run time takes the place of the earlier one,
    see :func:`publish_folder`.
    """
    rows = products.select(*schemas.PRODUCT_FIELDS)
    return publish_folder(products.sparkSession, root, f"products/{snapshot_name(run_ts)}",
                          rows.write.option("ignoreNullFields", "false").json)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CATALOG_PRODUCT).json(path)


class NothingValidError(RuntimeError):
    """Raised when an ingest finds no valid document; nothing is published."""


def ingest(fetches: DataFrame, root: str, run_ts) -> DataFrame:
    """Validate, quarantine rejects, convert to NDJSON and publish one snapshot.

    Rejects go to ``<root>/rejects/<stamp>`` with their reason; the element
    lines of valid documents go to ``<root>/products/<stamp>`` as text.  Both
    folders appear only when complete, so a rerun after a stop leaves the
    same snapshot.  Documents are classified once, and stored for the steps
    that follow.  When no document is valid, nothing is written and
    :class:`NothingValidError` is raised.  Returns per-outcome counts.
    """
    spark = fetches.sparkSession
    ensure_checkpoint_dir(spark)
    classified = classify_documents(fetches).select("fetch_id", "url", "status", "fetched_at",
                                                    "body", "outcome", "element_count").checkpoint()
    summary = (classified.groupBy("outcome")
               .agg(F.count(F.lit(1)).alias("documents"),
                    F.coalesce(F.sum("element_count"), F.lit(0)).cast("long").alias("elements")))
    rows = summary.collect()  # one row per outcome: at most four
    counts = {r["outcome"]: r["documents"] for r in rows}
    if not counts.get("valid"):
        raise NothingValidError("no valid catalogue document; nothing published")
    stamp = snapshot_name(run_ts)
    rejects = (classified.where(F.col("outcome") != "valid")
               .select("fetch_id", "url", "status", "fetched_at", "outcome", "body"))
    publish_folder(spark, root, f"rejects/{stamp}", rejects.write.parquet)
    lines = json_array_to_ndjson(classified.where(F.col("outcome") == "valid"))
    publish_folder(spark, root, f"products/{stamp}", lines.select("line").write.text)
    return spark.createDataFrame([(r["outcome"], r["documents"], r["elements"]) for r in rows],
                                 "outcome string, documents bigint, elements bigint")


# Reference SQL (DuckDB) over the raw ``catalog_fetches`` / ``catalog_lines`` tables.
def _typed_sql(e: str) -> str:
    """Product fields of JSON object ``e`` with explicit JSON type checks."""
    def num(path, kinds):
        return (f"CASE WHEN json_type({e}, '{path}') IN ({kinds}) "
                f"THEN CAST(json_extract({e}, '{path}') AS {'DOUBLE' if 'DOUBLE' in kinds else 'BIGINT'}) END")

    def text(path):
        return f"CASE WHEN json_type({e}, '{path}') = 'VARCHAR' THEN json_extract_string({e}, '{path}') END"

    ints, reals = "'UBIGINT', 'BIGINT'", "'UBIGINT', 'BIGINT', 'DOUBLE'"
    return ", ".join([
        f"{num('$.id', ints)} AS id", f"{text('$.title')} AS title", f"{num('$.price', reals)} AS price",
        f"{text('$.description')} AS description", f"{text('$.category')} AS category",
        f"{text('$.image')} AS image",
        f"CASE WHEN json_type({e}, '$.rating') = 'OBJECT' THEN struct_pack(rate := {num('$.rating.rate', reals)}, "
        f"count := {num('$.rating.count', ints)}) END AS rating",
    ])


CLASSIFIED_DOCUMENTS_CTE = """
fetch_rows AS (SELECT DISTINCT ON (fetch_id) * FROM catalog_fetches ORDER BY fetch_id),
classified AS (
  SELECT *, CASE WHEN outcome = 'valid' THEN json_array_length(body) END AS element_count FROM (
    SELECT *, CASE WHEN status >= 400 THEN 'http_error'
                   WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
                   WHEN json_type(body) <> 'ARRAY' THEN 'not_array' ELSE 'valid' END AS outcome
    FROM fetch_rows)),
elements AS (
  SELECT fetch_id, url, fetched_at, i + 1 AS position, json_extract(body, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(element_count AS BIGINT))) AS i FROM classified WHERE outcome = 'valid')),
decoded AS (
  SELECT fetch_id, url, fetched_at, CAST(position AS BIGINT) AS position, """ + _typed_sql("e") + """
  FROM elements WHERE json_type(e) = 'OBJECT')
"""

SPLIT_CATALOG_DOCUMENTS_SQL = "WITH " + CLASSIFIED_DOCUMENTS_CTE + """
SELECT fetch_id, url, status, outcome, CAST(element_count AS BIGINT) AS element_count FROM classified
"""

DECODE_CATALOG_RESPONSES_SQL = "WITH " + CLASSIFIED_DOCUMENTS_CTE + "SELECT * FROM decoded"

READ_CATALOG_SNAPSHOTS_SQL = """
WITH lines AS (SELECT DISTINCT ON (snapshot, line_no) snapshot, line_no, trim(line, ' \t\n\r') AS t
               FROM catalog_lines ORDER BY snapshot, line_no)
SELECT snapshot, line_no, """ + _typed_sql("t") + """
FROM lines WHERE coalesce(json_valid(t), false) AND json_type(t) = 'OBJECT'
"""


def read_catalog_files(spark: SparkSession, paths, fmt: str = "ndjson") -> DataFrame:
    """Scan catalogue files into typed product rows with the declared schema.

    ``fmt='ndjson'`` reads one product per line; ``fmt='array'`` reads files
    that each hold one JSON array of products (one file is parsed by one
    task, so parallelism comes from the number of files).
    """
    reader = spark.read.schema(schemas.CATALOG_PRODUCT)
    if fmt == "array":
        reader = reader.option("multiLine", "true")
    elif fmt != "ndjson":
        raise ValueError(f"unknown catalogue format: {fmt}")
    return reader.json(paths)


def documents_from_files(spark: SparkSession, paths) -> DataFrame:
    """Whole files as response documents (``fetch_id`` numbered per file, ``url`` = file path)."""
    files = spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("url"), F.col("value").alias("body"))
    return files.select(F.xxhash64("url").alias("fetch_id"), "url", F.lit(200).alias("status"),
                        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), "body")


def convert_files_to_ndjson(spark: SparkSession, paths, output: str) -> DataFrame:
    """Turn JSON-array files into NDJSON text under ``output``; returns the rejected files.

    Valid arrays become one line per element (any element schema); files
    that are not one JSON array are returned with their reason and skipped.
    """
    valid, rejects = split_documents(documents_from_files(spark, paths))
    json_array_to_ndjson(valid).select("line").write.text(output)
    return rejects.select("url", "outcome")
