"""Detect benchmark contamination with a prefix-filtered set join, using only DataFrame operations.

A benchmark window can occur in a document only if all its shingles do. With shingles ordered by
corpus frequency, the prefix filter therefore needs just one: the rarest. Joining on that shingle
alone keeps common phrases from pairing every item with every document. Length and positional filters
then prune the candidates that cannot fit, and the rest are verified word by word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    translate,
    xxhash64,
)

from tallybridge.llm import frames
from tallybridge.operators.scaling import (
    Checkpointed,
    get_broadcast_limit,
    lookup_join,
    checkpoint_with_stats,
)

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    shingle_words: int = 5,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A
    document word is matched if it falls within an occurrence of a window. Matching ignores ASCII
    case and punctuation. Adds ``n_words``, ``n_hit`` (the matched word count), ``item_ids`` (sorted
    strings), and ``contaminated``, which is true if at least one word and at least ``min_percent``
    percent of the words match. ``shingle_words`` tunes the filter and does not affect results.

    Null text has no words, in either input. Items with a null id still match but are not listed.
    Duplicate items count once, and each document row is scored on its own text, even if it is a
    duplicate or has a null id. An empty benchmark matches nothing, and empty ``docs`` returns no
    rows. Long texts are not truncated: the matched percentage is computed over the full text.
    """
    if min(window_words, shingle_words) < 1:
        raise ValueError("window_words and shingle_words must be at least 1")
    shingle_words = min(shingle_words, window_words)
    windows = _build_benchmark_windows(benchmark, window_words, shingle_words)
    shingles = windows.rows.withColumn(
        "at", expr("explode(sequence(0, size(words) - span))")
    ).select("passage", "at", _hash_shingle(shingle_words))
    postings = _build_postings(
        docs, shingles, sorted(windows.totals["spans"]), window_words, shingle_words
    )
    prefixes = _select_prefix_tokens(shingles, postings).join(
        windows.rows.selectExpr("passage", "size(words) AS width", "item_ids"),
        "passage",
    )
    occurrences = (
        lookup_join(postings, prefixes, ["token"])
        .withColumn("start", expr("at - offset"))
        .filter("start >= context_start AND start + width <= n_words")
        .filter(
            "array_join(slice(split(context, ' '), greatest(start - context_start, 0) + 1, width), ' ') = passage"
        )
    )
    match_stats = occurrences.groupBy(*frames.ROW_KEY).agg(
        _count_covered_positions(
            sort_array(collect_set(expr("struct(start, start + width AS end)")))
        ).alias("n_hit"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        F.max("n_words").alias("n_words"),
    )
    n_words = regexp_count(col("text").cast("string"), lit(_WORD_PATTERN))
    return frames.join_results(
        docs.withColumn("n_words", coalesce(n_words, lit(0)).cast("long")),
        frames.checkpoint_to_parquet(match_stats, "contamination"),
        lambda stats: {
            "n_hit": coalesce(stats.n_hit, lit(0)).cast("long"),
            "item_ids": coalesce(stats.item_ids, array()),
            "contaminated": coalesce(
                stats.n_hit * 100.0 >= stats.n_words * float(min_percent), lit(False)
            ),
        },
    )


def _words() -> Column:
    lowercase_text = translate(
        col("text").cast("string"), ascii_uppercase, ascii_lowercase
    )
    return regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0).alias("words")


def _hash_shingle(shingle_words: int) -> Column:
    """Hash the ``span`` elements of ``words`` starting at index ``at``."""
    words = (
        expr(f"IF({offset} < span, get(words, at + {offset}), NULL)")
        for offset in range(shingle_words)
    )
    return xxhash64(*words).alias("token")


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> Checkpointed:
    """Return the distinct benchmark windows, each with its ``item_ids`` and shingle length (``span``)."""
    windows = (
        benchmark.select(col("item_id").cast("string"), _words())
        .filter("size(words) > 0")
        .withColumn(
            "first",
            expr(
                f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1)))"
            ),
        )
        .groupBy(
            array_join(F.slice("words", col("first"), window_words), " ").alias(
                "passage"
            )
        )
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("words", split("passage", " "))
        .withColumn("span", least(size("words"), lit(shingle_words)))
    )
    return checkpoint_with_stats(windows, spans=collect_set("span"))


def _build_postings(
    docs: DataFrame,
    shingles: DataFrame,
    shingle_lengths: list[int],
    window_words: int,
    shingle_words: int,
) -> DataFrame:
    """Return every occurrence of a benchmark shingle in a document, with the surrounding words a window could cover.

    Storing this ``context`` avoids a second corpus scan during verification. If the shingles are too
    large to broadcast, only hashes are shuffled, and contexts are extracted once the matches are known.
    """
    distinct_tokens = checkpoint_with_stats(shingles.select("token").distinct())
    token_col = _hash_shingle(shingle_words)
    texts = frames.select_keyed_texts(docs)
    positions = (
        texts.select(*frames.ROW_KEY, _words())
        .withColumn("span", explode(lit(shingle_lengths).cast("array<int>")))
        .withColumn(
            "at",
            expr(
                "explode(IF(size(words) >= span, sequence(0, size(words) - span), NULL))"
            ),
        )
    )
    matches = lookup_join(positions.select("*", token_col), distinct_tokens, ["token"])
    if distinct_tokens.n_bytes > get_broadcast_limit(docs.sparkSession):
        matches_by_doc = matches.groupBy(*frames.ROW_KEY).agg(
            collect_set(struct("span", "at")).alias("places")
        )
        texts = frames.join_results(
            texts,
            frames.checkpoint_to_parquet(matches_by_doc, "hits"),
            frames.fields("places"),
        ).dropna(subset="places")
        matches = (
            texts.select("*", _words())
            .select("*", inline("places"))
            .select("*", token_col)
        )
    context_radius = f"IF(span = {shingle_words}, {window_words - shingle_words}, 0)"
    postings = matches.withColumn(
        "context_start", expr(f"greatest(at - {context_radius}, 0)")
    ).selectExpr(
        *frames.ROW_KEY,
        "size(words) AS n_words",
        "at",
        "token",
        "context_start",
        f"concat_ws(' ', slice(words, context_start + 1, span + 2 * {context_radius})) AS context",
    )
    return frames.checkpoint_to_parquet(postings, "postings")


def _select_prefix_tokens(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each window's rarest ``token`` and its ``offset``, dropping windows with a shingle absent from the corpus."""
    shingle_counts = shingles.join(
        postings.groupBy("token").count(), "token", "left"
    ).fillna({"count": 0})
    rarest = shingle_counts.groupBy("passage").agg(
        F.min(struct("count", "token", "at")).alias("rarest")
    )
    return rarest.filter("rarest.count > 0").selectExpr(
        "passage", "rarest.token", "rarest.at AS offset"
    )


def _count_covered_positions(intervals: Column) -> Column:
    """Count the positions covered by the union of the sorted intervals."""

    def merge_interval(acc: Column, interval: Column) -> Column:
        end = greatest(acc.end, interval.end)
        return struct(
            (acc.n + end - greatest(acc.end, interval.start)).alias("n"),
            end.alias("end"),
        )

    return aggregate(intervals, expr("struct(0 AS n, 0 AS end)"), merge_interval).n
