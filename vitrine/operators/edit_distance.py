"""Exact edit distance join, based on Li, Deng, Wang and Feng (2011)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join


def edit_distance_join(texts: DataFrame, names: DataFrame, max_edits: int) -> DataFrame:
    """Join each `texts.text` to every `names.name` within `max_edits` code point edits, adding their `distance`.

    Each name is split into `max_edits + 1` segments, so at least one appears unchanged in a matching text, shifted
    by a bounded offset. An equi-join on segment and name length generates candidate pairs, and the distance is
    computed only for those.
    """
    n_segments = max_edits + 1
    start_sql = f"int(piece * name_length div {n_segments})"
    length_sql = f"int((piece + 1) * name_length div {n_segments}) - {start_sql}"
    alignments = ", ".join(
        f"struct({length_diff} AS longer_by, {segment} AS piece, {shift} AS shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )
    index = names.selectExpr(
        "name",
        "length(name) AS name_length",
        f"explode(sequence(0, {max_edits})) AS piece",
    )
    probes = (
        texts.selectExpr("text", f"inline(array({alignments}))")
        .withColumn("name_length", F.length("text") - F.col("longer_by"))
        .filter(f"name_length >= 0 AND {start_sql} + shift >= 0")
    )
    candidates = lookup_join(
        probes.withColumn(
            "content", F.expr(f"substr(text, {start_sql} + shift + 1, {length_sql})")
        ),
        index.withColumn(
            "content", F.expr(f"substr(name, {start_sql} + 1, {length_sql})")
        ),
        ["name_length", "piece", "content"],
    )
    distance = F.levenshtein("text", "name", max_edits).alias("distance")
    return (
        candidates.select("text", "name", distance).filter("distance >= 0").distinct()
    )
