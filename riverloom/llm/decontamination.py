"""Detects benchmark contamination in training documents by searching a positional index for benchmark n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.llm.positional_index import TERMS_SQL, PositionalIndex
from riverloom.operators.skew import lookup_join
from riverloom.runtime import aliased_columns, save


def find_benchmark_matches(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 13, slop: int = 0
) -> DataFrame:
    """Return ``doc_id, item_id, first, last, exact`` for every occurrence of a benchmark n-gram.

    Each n-gram is ``window_words`` consecutive words of an ``item_id, text`` row. A shorter item yields one
    n-gram, and a null or wordless item yields none. N-grams shared by several items are searched once.
    ``slop`` allows words to be that many positions out of place, which catches lightly edited copies.
    """
    starts_sql = f"if(size(terms) = 0, NULL, sequence(1, greatest(size(terms) - {window_words} + 1, 1)))"
    ngrams = save(
        benchmark.selectExpr("item_id", f"{TERMS_SQL} AS terms")
        .selectExpr("*", f"explode({starts_sql}) AS start")
        .selectExpr(
            "item_id", f"array_join(slice(terms, start, {window_words}), ' ') AS phrase"
        )
        .distinct()
        .selectExpr("*", "unhex(md5(phrase)) AS phrase_id")
    )
    phrases = (
        ngrams.df.select("phrase_id", "phrase")
        .distinct()
        .selectExpr("phrase_id", "split(phrase, ' ') AS terms")
    )
    matches = save(
        index.search(phrases, slop).select(
            "doc_id", "phrase_id", "first", "last", "exact"
        )
    ).df
    phrase_items = ngrams.narrowed(ngrams.df.select("phrase_id", "item_id"))
    return lookup_join(matches, phrase_items, "phrase_id").select(
        "doc_id", "item_id", "first", "last", "exact"
    )


def compute_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    min_percent: int = 5,
) -> DataFrame:
    """Return one ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` row per indexed document.

    ``spans`` are the disjoint ranges of word positions covered by matches, and ``n_hit`` is their total
    word count. A document is contaminated if it has matches that cover at least ``min_percent`` of its
    words. An item with a null id still matches but is not listed. Duplicate items and documents count
    once. A null or empty text is never contaminated, an empty benchmark matches nothing, an empty index
    gives no rows, and other columns are ignored.
    """
    window_spec = "PARTITION BY doc_id ORDER BY first, last"
    prev_max_end_sql = f"max(last) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    hits = (
        find_benchmark_matches(index, benchmark, window_words, slop)
        .selectExpr("*", f"if(first <= {prev_max_end_sql} + 1, NULL, first) AS opens")
        .selectExpr("*", f"max(opens) OVER ({window_spec}) AS start")
        .groupBy("doc_id", "start")
        .agg(*aliased_columns(end="max(last) + 1", item_ids="collect_set(item_id)"))
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                n_hit="sum(end - start)",
                item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
                spans="sort_array(collect_list(struct(start, end)))",
            )
        )
    )
    return (
        index.lengths()
        .join(hits, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(spans, array()) AS spans",
            f"coalesce(100 * n_hit >= {min_percent} * n_words, false) AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that are contaminated or have a null id, preserving all columns."""
    report = compute_contamination(
        PositionalIndex.build(docs), benchmark, window_words, min_percent=min_percent
    )
    contaminated_ids = save(report.filter("contaminated").select("doc_id"))
    return docs.filter("doc_id IS NOT NULL").join(
        contaminated_ids.side(), "doc_id", "left_anti"
    )
