"""Affix and fuzzy matching of free text against a lookup of names, implemented as equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    explode,
    explode_outer,
    floor,
    inline,
    least,
    levenshtein,
    lit,
    regexp_count,
    sequence,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)


def with_affixes(
    df: DataFrame, text_col: str, lookup: DataFrame, name_col: str
) -> DataFrame:
    """Explode the distinct whole-word prefixes and suffixes of `text_col` into `name_col`.

    Affixes with more words than any lookup name cannot match and are skipped, which keeps the
    cost linear in the text length. The full text is always included.
    """
    max_words = lookup.select(F.max(_word_count(col(name_col)))).scalar()
    word_counts = sequence(-col("_reach"), col("_reach"))
    affixes = transform(
        word_counts,
        lambda n: when(n == 0, col(text_col)).otherwise(
            call_function("substring_index", col(text_col), lit(" "), n)
        ),
    )
    return (
        df.withColumn(
            "_reach", least(_word_count(col(text_col)) - 1, zeroifnull(max_words))
        )
        .withColumn(name_col, explode_outer(array_distinct(affixes)))
        .drop("_reach")
    )


def affix_join(
    df: DataFrame, text_col: str, lookup: DataFrame, name_col: str
) -> DataFrame:
    """Join each row once to every lookup name that equals `text_col` or is a space-delimited
    prefix or suffix of it. Matching is literal and case-sensitive, with no trimming."""
    return with_affixes(df, text_col, lookup, name_col).join(lookup, name_col)


def _word_count(text: Column) -> Column:
    return regexp_count(text, lit(" ")) + 1


def fuzzy_join(
    df: DataFrame, text: Column, lookup: DataFrame, name: Column, max_distance: int
) -> DataFrame:
    """Join each row to every lookup name within `max_distance` edits, adding the edit `distance`.

    When a name is split into `max_distance + 1` segments, at least one is unchanged by the edits
    and stays at nearly the same offset (Li et al., "Pass-Join", 2011). Segments therefore serve as
    blocking keys that limit the candidate pairs without missing any match. A match is returned
    once per shared segment.
    """
    n_segments = max_distance + 1
    length = col("_length")
    segment = col("_piece")
    start = floor(length * segment / n_segments).cast("int")
    width = floor(length * (segment + 1) / n_segments).cast("int") - start
    segment_index = (
        lookup.withColumns({"_name": name, "_length": F.length(name)})
        .withColumn("_piece", explode(lit(list(range(n_segments)))))
        .withColumn("_letters", substr("_name", start + 1, width))
    )
    # Some unchanged segment i has at most i edits before it and max_distance - i edits after it.
    alignments = [
        struct(
            lit(delta).alias("_extra"),
            lit(i).alias("_piece"),
            lit(shift).alias("_shift"),
        )
        for delta in range(-max_distance, max_distance + 1)
        for i in range(n_segments)
        for shift in range(-i, i + 1)
        if abs(delta - shift) <= max_distance - i
    ]
    probes = (
        df.select("*", text.alias("_text"), inline(array(*alignments)))
        .withColumn("_length", F.length("_text") - col("_extra"))
        .withColumn("_letters", substr("_text", start + col("_shift") + 1, width))
    )
    return (
        probes.join(segment_index, ["_length", "_piece", "_letters"])
        .select(
            *df.columns,
            *lookup.columns,
            levenshtein("_text", "_name").alias("distance")
        )
        .filter(col("distance") <= max_distance)
    )
