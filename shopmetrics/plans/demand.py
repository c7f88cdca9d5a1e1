"""What visitors search for against what the shop sells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.columns import session_id
from shopmetrics.functions.text import search_term
from shopmetrics.operators.star import PURCHASE, SHOPPING_ACTIONS
from shopmetrics.session import ensure_checkpoint_dir


def distinct_words(folded: Column) -> Column:
    """The distinct words of a folded text, sorted: runs of letters, combining marks and digits."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(folded, F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))))


def holds_all(words: Column, wanted: Column) -> Column:
    return F.size(F.array_except(wanted, words)) == 0


def searches_and_products(visits: DataFrame) -> DataFrame:
    """Visits with their search keywords (repeats count) and the products they touch or buy with their names, in place of hits."""
    keywords = F.transform(F.filter("hits", lambda h: (h["type"] == "PAGE") & h["page"]["searchKeyword"].isNotNull()),
                           lambda h: h["page"]["searchKeyword"])
    products = F.flatten(F.transform(
        F.filter("hits", lambda h: h["eCommerceAction"]["action_type"].isin(*SHOPPING_ACTIONS) & h["product"].isNotNull()),
        lambda h: F.transform(F.filter(h["product"], lambda p: p["productSKU"].isNotNull()),
                              lambda p: F.struct(p["productSKU"].alias("product_id"), p["v2ProductName"].alias("product_name"),
                                                 (h["eCommerceAction"]["action_type"] == PURCHASE).alias("bought")))))
    return visits.withColumns({"keywords": keywords, "products": F.array_distinct(products)}).drop("hits")


def matching_products(wanted: DataFrame, names: DataFrame) -> DataFrame:
    """Number of products per word list in `wanted` (`words`) that have a name with all its words.

    `names` holds `product_id` and the words of one name (`name_words`) per
    row. A product has to hold a list's rarest word, so only products with
    that word are compared. A list of one word needs no comparison: its
    products are those counted for the word. Lists without products are left out.
    """
    holders = names.select("product_id", "name_words", F.explode("name_words").alias("word"))
    frequency = holders.groupBy("word").agg(F.count_distinct("product_id").alias("n"))
    ranked = (wanted.select("words", F.explode("words").alias("word")).join(frequency, "word", "left")
              .groupBy("words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("rarest"))
              .where(F.col("rarest.n") > 0).checkpoint())
    single = ranked.where(F.size("words") == 1).select("words", F.col("rarest.n").alias("matching_products"))
    several = (ranked.where(F.size("words") > 1).select("words", F.col("rarest.word").alias("word")).join(holders, "word")
               .where(holds_all(F.col("name_words"), F.col("words")))
               .groupBy("words").agg(F.count_distinct("product_id").alias("matching_products")))
    return single.unionByName(several)


def unmet_search_demand(visits: DataFrame) -> DataFrame:
    """:func:`demand_per_term` of visits with their hits."""
    return demand_per_term(searches_and_products(visits))


def demand_per_term(visits: DataFrame) -> DataFrame:
    """Per search term: searches, searching visits, products that match it, and visits that buy one of them.

    `visits` come from :func:`searches_and_products`, which also takes export
    rows: versions of a visit are then compared without their hits.
    A product matches when one of its names holds every word of the term.
    Purchases are compared with the searches of their own visit only, by all
    names that the product has anywhere. A term without words, such as `?`,
    matches nothing.
    """
    ensure_checkpoint_dir(visits.sparkSession)
    found = (visits.select(session_id().alias("session_id"), "keywords", "products")
             .where((F.size("keywords") > 0) | (F.size("products") > 0)).checkpoint())
    searched = (found.select("session_id", F.explode("keywords").alias("keyword"))
                .select("session_id", search_term("keyword").alias("term")).where(F.col("term") != "")
                .groupBy("session_id", "term").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("words", distinct_words(F.col("term"))).checkpoint())
    touched = found.select("session_id", F.explode("products").alias("p")).select("session_id", "p.*")
    names = (touched.select("product_id", "product_name").where(F.col("product_name").isNotNull()).distinct()
             .select("product_id", distinct_words(search_term("product_name")).alias("name_words")).distinct().checkpoint())

    bought = (searched.where(F.size("words") > 0).select("session_id", "term", "words")
              .join(touched.where("bought").select("session_id", "product_id").distinct(), "session_id")
              .join(names, "product_id").where(holds_all(F.col("name_words"), F.col("words")))
              .groupBy("term").agg(F.count_distinct("session_id").alias("bought_sessions")))
    terms = searched.groupBy("term", "words").agg(F.sum("n").alias("searches"), F.count(F.lit(1)).alias("sessions"))
    matches = matching_products(searched.select("words").distinct(), names)
    return (terms.join(matches, "words", "left").join(bought, "term", "left")
            .select("term", "searches", "sessions", F.coalesce("matching_products", F.lit(0)).alias("matching_products"),
                    F.coalesce("bought_sessions", F.lit(0)).alias("bought_sessions")))
