"""Declared schemas of the two raw inputs.

Reading with an explicit schema avoids inference and lets Spark prune nested
fields: a job that needs two fields of a hit reads only those leaves.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()
_D = T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TOTALS = _struct(("visits", _L), ("hits", _L), ("pageviews", _L), ("bounces", _L),
                 ("timeOnSite", _L), ("transactions", _L), ("transactionRevenue", _L),
                 ("newVisits", _L))

TRAFFIC_SOURCE = _struct(("source", _S), ("medium", _S), ("campaign", _S), ("adContent", _S),
                         ("keyword", _S), ("adwordsClickInfo", _struct(("adNetworkType", _S))),
                         ("isTrueDirect", _B))

DEVICE = _struct(("browser", _S), ("operatingSystem", _S), ("isMobile", _B), ("deviceCategory", _S))

GEO = _struct(("country", _S), ("city", _S))

PRODUCT = _struct(("productSKU", _S), ("v2ProductName", _S), ("v2ProductCategory", _S),
                  ("productVariant", _S), ("productBrand", _S), ("productQuantity", _L),
                  ("productPrice", _L), ("localProductRevenue", _L))

HIT = _struct(("hitNumber", _L), ("time", _L), ("type", _S), ("isEntrance", _B), ("isExit", _B),
              ("page", _struct(("pagePath", _S), ("pageTitle", _S), ("hostname", _S),
                               ("searchKeyword", _S))),
              ("eCommerceAction", _struct(("action_type", _S))),
              ("transaction", _struct(("transactionId", _S), ("transactionRevenue", _L),
                                      ("transactionTax", _L), ("transactionShipping", _L))),
              ("product", T.ArrayType(PRODUCT, True)))

# One row per delivered visit record of the session export.
VISIT_EXPORT = _struct(("fullVisitorId", _S), ("visitId", _L), ("visitNumber", _L),
                       ("visitStartTime", _L), ("date", _S), ("totals", TOTALS),
                       ("trafficSource", TRAFFIC_SOURCE), ("device", DEVICE), ("geoNetwork", GEO),
                       ("hits", T.ArrayType(HIT, True)), ("export_ts", T.TimestampNTZType()))

# Hit fields by use.  Reading only one group keeps the other leaves (page
# texts with long query strings, product arrays) out of the scan and the
# de-duplication shuffle; Spark does not prune inside ``hits`` on its own once
# the rows pass the version-resolution window.
PAGE_HIT_FIELDS = ("hitNumber", "time", "type", "isEntrance", "isExit", "page")
SHOPPING_HIT_FIELDS = ("hitNumber", "time", "eCommerceAction", "transaction", "product")


def visit_export_schema(hit_fields=None) -> T.StructType:
    """The export schema, with ``hits`` narrowed to ``hit_fields`` when given."""
    if hit_fields is None:
        return VISIT_EXPORT
    wanted = set(hit_fields)
    hit = T.StructType([f for f in HIT.fields if f.name in wanted])
    return T.StructType([T.StructField("hits", T.ArrayType(hit, True), True) if f.name == "hits" else f
                         for f in VISIT_EXPORT.fields])

# One product object of the store API.
CATALOG_PRODUCT = _struct(("id", _L), ("title", _S), ("price", _D), ("description", _S),
                          ("category", _S), ("image", _S),
                          ("rating", _struct(("rate", _D), ("count", _L))))

PRODUCT_FIELDS = [f.name for f in CATALOG_PRODUCT.fields]

# Raw API responses: one row per HTTP call.
CATALOG_FETCHES = _struct(("fetch_id", _L), ("url", _S), ("status", T.IntegerType()),
                          ("fetched_at", T.TimestampNTZType()), ("body", _S))

# Landed NDJSON snapshots: one row per line of a snapshot file.
CATALOG_LINES = _struct(("snapshot", _S), ("line_no", _L), ("line", _S))

# Which catalogue product a shop SKU is sold as, from when on, and what a unit costs.
SKU_LISTINGS = _struct(("listing_id", _L), ("productSKU", _S), ("url", _S), ("product_id", _L), ("unit_cost", _L),
                       ("valid_from", T.TimestampNTZType()))
