"""Mine collocations per language: phrases that occur far more often than their parts would co-occur by chance.

Every occurrence within a text segment is counted, including overlapping ones; :mod:`~homeward.llm.word_ids` defines
words and segments. A phrase that occurs ``a`` times among ``n`` words is split in two at every position. A split whose
parts occur ``l`` and ``r`` times scores ``floor(1000 * a * n / (l * r))``, and the phrase's score is the minimum over
its splits. Counts and scores are exact.

Null texts are treated as empty and null languages as ``und``. Texts are never truncated, and rows are not deduplicated.
Ties between splits resolve to the first. Empty input produces no phrases, and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    col,
    expr,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from homeward.llm.phrase_counts import frequent_phrases
from homeward.llm.rows import adaptive_left_join
from homeward.llm.word_ids import assign_word_ids
from homeward.runtime.lineage import frees_tables
from homeward.runtime.numbering import add_running_totals
from homeward.runtime.skew import skew_join

MIN_COUNT, MAX_WORDS = 100, 5
SCORE_SCALE = 1000


@frees_tables
def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    absorbing_percent: int = 100,
) -> DataFrame:
    """Return ``(lang, phrase, count, left_count, right_count, total, score, cut)`` for the phrases in ``(lang, text)``.

    A phrase has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is dropped if it is subsumed by a
    longer phrase with at least ``absorbing_percent`` of its count. ``cut`` is the number of words before its
    lowest-scoring split, and ``total`` is the language's total word count.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "a phrase needs at least two words and at least one occurrence"
        )
    corpus = assign_word_ids(docs, min_count)
    phrases = frequent_phrases(corpus, min_count, max_words)
    # Checking one-word extensions is enough: no longer containing phrase can be more frequent than all of them.
    extensions = (
        phrases.filter("size(ids) > 2")
        .selectExpr(
            "explode(array(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids)))) AS ids",
            "count",
        )
        .groupBy("ids")
        .agg(F.max("count").alias("extended"))
    )
    candidates = phrases.join(extensions, "ids", "left").filter(
        f"(100 * extended >= {absorbing_percent} * count) IS NOT TRUE"
    )
    counts_df = adaptive_left_join(
        _with_split_counts(candidates, phrases, corpus.vocabulary),
        corpus.languages,
        "lang",
    )

    def score_split(cut: Column) -> Column:
        left = col("lefts")[cut - 1].alias("left_count")
        right = col("rights")[cut - 1].alias("right_count")
        score = split_score(col("count"), col("total"), left, right)
        return struct(score.alias("score"), cut.alias("cut"), left, right)

    min_split = array_min(
        transform(sequence(lit(1), size("lefts")), score_split)
    ).alias("weakest")
    return counts_df.select("*", min_split).select(
        "lang",
        "phrase",
        "count",
        "weakest.left_count",
        "weakest.right_count",
        "total",
        "weakest.score",
        "weakest.cut",
    )


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top phrases per language with a 1-based ``rank``, by descending score and count, then phrase bytes."""
    keyed_df = collocations.withColumn(
        "order", struct(-col("score"), -col("count"), "phrase")
    )
    return (
        add_running_totals(keyed_df, ["lang"], ["order"], rank=lit(1))
        .filter(col("rank") <= limit)
        .drop("order")
    )


def split_score(count: Column, total: Column, left: Column, right: Column) -> Column:
    """Compute the score of a split. Decimal arithmetic keeps products exact when they would overflow 64 bits."""
    count, total, left, right = (
        column.cast("decimal(19, 0)") for column in (count, total, left, right)
    )
    return call_function("div", count * total * SCORE_SCALE, left * right)


def _with_split_counts(
    candidates: DataFrame, phrases: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return ``(lang, phrase, count, lefts, rights)`` per candidate, with the prefix and suffix count of each split."""
    part_counts = vocabulary.selectExpr(
        "array(id) AS part", "count AS part_count", "lang", "string(word) AS word"
    )
    part_counts = part_counts.unionByName(
        phrases.toDF("part", "part_count"), allowMissingColumns=True
    )
    splits = "sequence(1, size(ids) - 1)"
    words = "transform(ids, id -> array(id))"
    prefixes = f"transform({splits}, cut -> slice(ids, 1, cut))"
    suffixes = f"transform({splits}, cut -> slice(ids, cut + 1, size(ids)))"
    parts = candidates.selectExpr(
        "ids",
        "count",
        f"posexplode(concat({words}, {prefixes}, {suffixes})) AS (place, part)",
    )
    return (
        skew_join(parts, part_counts, ["part"])
        .groupBy("ids", "count")
        .agg(
            F.max("lang").alias("lang"),
            expr("sort_array(collect_list((place, part_count, word))) AS parts"),
        )
        .selectExpr(
            "lang",
            "array_join(slice(parts.word, 1, size(ids)), ' ') AS phrase",
            "count",
            "slice(parts.part_count, size(ids) + 1, size(ids) - 1) AS lefts",
            "slice(parts.part_count, 2 * size(ids), size(ids) - 1) AS rights",
        )
    )
