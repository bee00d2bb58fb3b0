"""Join texts to the patterns or phrases they contain without a cross join."""

import os
import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join

MAX_COMPILED_PATTERNS = 5_000
MAX_COMPILED_WILDCARDS = 50
MAX_COMPILED_PATTERN_LENGTH = 200
ANCHOR_LENGTH = 5

_WILDCARD = "[%_]"


def pattern_join(df: DataFrame, text: Column, mapping: DataFrame) -> DataFrame:
    """Left join on `text LIKE '%' || mapping.pattern || '%'`: a row appears once per matching mapping row."""
    matches = with_patterns(df, text, mapping).withColumn(
        "pattern", F.explode_outer("patterns")
    )
    return lookup_join(matches.drop("patterns"), mapping, ["pattern"], "left")


def with_patterns(
    df: DataFrame,
    text: Column,
    mapping: DataFrame,
    max_compiled: int = MAX_COMPILED_PATTERNS,
) -> DataFrame:
    """Add `patterns`, the distinct values of `mapping.pattern` that occur in `text`.

    `%` and `_` are SQL wildcards, and there is no escape character. A pattern list within the size limits is
    compiled into a column expression, which avoids a shuffle. Larger lists are matched with an equi-join.
    """
    patterns = mapping.select("pattern").dropna()
    length_checked = patterns.select(
        F.when(F.length("pattern") <= MAX_COMPILED_PATTERN_LENGTH, F.col("pattern"))
    )
    collected = [row[0] for row in length_checked.take(max_compiled + 1)]
    if len(collected) <= max_compiled and None not in collected:
        wildcards = {pattern for pattern in collected if re.search(_WILDCARD, pattern)}
        if len(wildcards) <= MAX_COMPILED_WILDCARDS:
            matches = _find_compiled(
                F.col("_text"), set(collected) - wildcards, wildcards
            )
            return (
                df.withColumn("_text", text)
                .withColumn("patterns", matches)
                .drop("_text")
            )
    return _find_by_anchor(df.withColumn("_text", text), patterns.distinct()).drop(
        "_text"
    )


def phrase_join(df: DataFrame, phrases: DataFrame) -> DataFrame:
    """Inner join `df.words` to each `phrases.phrase` it contains as a contiguous subarray; both are word arrays.

    `start` is the 1-based position of the phrase's first word. Each phrase's join key is the word it shares with
    the fewest other phrases.
    """
    tokens = (
        phrases.select("phrase")
        .distinct()
        .select("phrase", F.posexplode("phrase").alias("_anchor", "_word"))
    )
    rarity = F.struct("count", -F.length("_word"), "_anchor", "_word")
    anchors = (
        tokens.join(tokens.groupBy("_word").count(), "_word")
        .groupBy("phrase")
        .agg(F.min(rarity).alias("rarest"))
    )
    indexed = phrases.join(anchors, "phrase").select(
        *phrases.columns, "rarest._anchor", "rarest._word"
    )
    return (
        lookup_join(
            df.select("*", F.posexplode_outer("words").alias("_offset", "_word")),
            indexed,
            ["_word"],
        )
        .withColumn("start", F.col("_offset") - F.col("_anchor") + 1)
        .filter(
            "CASE WHEN start >= 1 THEN slice(words, start, size(phrase)) = phrase END"
        )
        .drop("_offset", "_anchor", "_word")
    )


def _contains_pattern(text: Column, pattern: Column) -> Column:
    escaped_pattern = F.replace(pattern, F.lit("\\"), F.lit("\\\\"))
    return F.like(text, F.concat(F.lit("%"), escaped_pattern, F.lit("%")))


def _find_compiled(text: Column, literals: set[str], wildcards: set[str]) -> Column:
    # A regex returns only one match per position, so a pattern and its prefixes need separate regexes.
    layers = defaultdict(list)
    for literal in sorted(literals):
        layers[sum(literal[:end] in literals for end in range(len(literal)))].append(
            literal
        )
    matches = [
        F.regexp_extract_all(text, F.lit(f"(?=({_build_trie_regex(layer)}))"), 1)
        for layer in layers.values()
    ]
    empty_array = F.array().cast("array<string>")
    for pattern in map(F.lit, sorted(wildcards)):
        matches.append(
            F.when(_contains_pattern(text, pattern), F.array(pattern)).otherwise(
                empty_array
            )
        )
    return F.coalesce(F.array_distinct(F.concat(empty_array, *matches)), empty_array)


def _build_trie_regex(literals: Sequence[str]) -> str:
    """Build a regex that tests common prefixes once. `literals` must be sorted, with none a prefix of another."""
    prefix = os.path.commonprefix(literals)
    if len(literals) == 1:
        return re.escape(prefix)
    branches = groupby(
        (literal[len(prefix) :] for literal in literals), key=lambda suffix: suffix[0]
    )
    return f"{re.escape(prefix)}(?:{'|'.join(_build_trie_regex(list(branch)) for _, branch in branches)})"


def _find_by_anchor(df: DataFrame, patterns: DataFrame) -> DataFrame:
    """Equi-join on an anchor (a prefix of the pattern's longest literal segment), then verify the full pattern."""
    segments = F.transform(
        F.split("pattern", _WILDCARD), lambda x: F.struct(F.length(x), x.alias("text"))
    )
    anchored = patterns.withColumn(
        "_anchor", F.left(F.array_max(segments)["text"], F.lit(ANCHOR_LENGTH))
    )
    anchor_lengths = [
        row[0] for row in anchored.select(F.length("_anchor")).distinct().collect()
    ]
    ngrams = (
        df.select("_text")
        .dropna()
        .distinct()
        .withColumn("_length", F.explode(F.lit(anchor_lengths).cast("array<int>")))
        .withColumn("_start", F.explode(F.sequence(F.lit(1), F.length("_text") + 1)))
        .select("_text", F.substr("_text", "_start", "_length").alias("_anchor"))
    )
    matches = (
        lookup_join(ngrams, anchored, ["_anchor"])
        .filter(_contains_pattern(F.col("_text"), F.col("pattern")))
        .groupBy("_text")
        .agg(F.collect_set("pattern").alias("patterns"))
    )
    return lookup_join(df, matches, ["_text"], "left").withColumn(
        "patterns", F.coalesce("patterns", F.array())
    )
