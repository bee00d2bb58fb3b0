"""Audits of the product models and the manually maintained lookup tables they depend on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import contains_phrase
from vitrine.operators.frames import union_by_name
from vitrine.operators.patterns import with_patterns
from vitrine.sources.tables import Sources


def find_duplicate_keys(mart: DataFrame) -> DataFrame:
    """Return the mart's duplicate (product_name, brand) keys, with distinct counts showing how their rows differ."""
    # Compare ingredient lists by hash to avoid shuffling long strings.
    variants = (
        mart.withColumn("ingredients_list", F.sha2("ingredients_list", 256))
        .groupBy(*mart.columns)
        .count()
    )
    key_stats = variants.groupBy("product_name", "brand").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("variants"),
        F.count_distinct("source").alias("sources"),
        F.count_distinct("price").alias("prices"),
        F.count_distinct("ingredients_list").alias("formulas"),
    )
    return key_stats.filter("row_count > 1")


def audit_brand_patterns(listings: DataFrame, brand_mapping: DataFrame) -> DataFrame:
    """Count the titles each pattern matches: in total, as whole words, and alongside another pattern.

    Uppercase letters and Greek or Cyrillic homoglyphs are flagged because they prevent a pattern from matching.
    """
    title = F.lower("product_name")
    pattern = F.col("pattern")
    match_counts = (
        with_patterns(
            listings.select("product_name").dropna().distinct(), title, brand_mapping
        )
        .withColumn("pattern", F.explode_outer("patterns"))
        .groupBy("pattern")
        .agg(
            F.count("*").alias("titles_hit"),
            F.count_if(contains_phrase(title, pattern)).alias("whole_word_hits"),
            F.count_if(F.size("patterns") > 1).alias("contested_hits"),
        )
    )
    mapping_counts = (
        brand_mapping.dropna(subset="pattern")
        .groupBy("pattern")
        .agg(F.count("*").alias("mapping_rows"))
    )
    return (
        mapping_counts.join(match_counts, "pattern", "left")
        .fillna(0)
        .withColumn("has_capitals", F.lower(pattern) != pattern)
        .withColumn(
            "mixed_script", pattern.rlike("[a-z]") & pattern.rlike(r"[\u0370-\u04ff]")
        )
    )


def suggest_brand_patterns(
    listings: DataFrame, brand_mapping: DataFrame, min_titles: int = 2
) -> DataFrame:
    """Suggest brands missing from the mapping: first words shared by at least `min_titles` unmatched titles."""
    titles = listings.select(F.lower("product_name").alias("title")).dropna().distinct()
    matched = F.col("matched")
    return (
        with_patterns(titles, F.col("title"), brand_mapping)
        .withColumns(
            {
                "candidate": F.regexp_extract("title", r"\S+", 0),
                "matched": F.size("patterns") > 0,
            }
        )
        .filter("candidate <> ''")
        .groupBy("candidate")
        .agg(
            F.count_if(~matched).alias("unmatched_titles"),
            F.count_if(matched).alias("matched_titles"),
            F.min(F.when(~matched, F.col("title"))).alias("example"),
        )
        .filter(F.col("unmatched_titles") >= min_titles)
    )


def audit_labels(sources: Sources) -> DataFrame:
    """Classify each source's lowercased product types as unmapped, conflicting, repeated, unused or ok."""
    product_labels = union_by_name(
        sources(table).select(
            F.lit(source).alias("source"), F.lower(column).alias("label")
        )
        for source, column in (("cosmetics", "label"), ("skincare", "product_type"))
        for table in (f"{source}_products", f"{source}_enrichment")
    )
    product_counts = product_labels.groupBy("source", "label").agg(
        F.count("*").alias("product_rows")
    )
    mapping_counts = (
        sources("label_mapping")
        .groupBy("source", F.lower("raw").alias("label"))
        .agg(
            F.count("*").alias("mapping_rows"),
            F.count_distinct(F.lower("standard")).alias("standards"),
        )
    )
    status = (
        F.when(F.col("mapping_rows") == 0, "unmapped")
        .when(F.col("standards") > 1, "conflicting")
        .when(F.col("mapping_rows") > 1, "repeated")
        .when(F.col("product_rows") == 0, "unused")
        .otherwise("ok")
    )
    return (
        product_counts.join(mapping_counts, ["source", "label"], "full")
        .dropna(subset="label")
        .fillna(0)
        .withColumn("status", status)
    )
