"""Tests for top-k lexical search. All texts are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from riverloom.llm import jobs, jobs_sql, norm_buckets
from riverloom.llm.lexical_search import Scoring, search
from riverloom.llm.norm_buckets import TopK
from riverloom.llm.words import sizes_to_offsets
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    read_sample_rows,
    run_sql,
    extract_terms,
    with_clashing_columns,
)
from tests.support.rows import collect_sorted_tuples


def items(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id string, text string").coalesce(2)
    )


def reference_search(docs, queries, k=10, saturation=8, length_weight=90):
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(doc_term_freqs)
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freq = Counter(term for _, tf in doc_term_freqs for term in tf)
    query_terms = defaultdict(set)
    results = []
    for item_id, text in queries:
        query_terms[item_id].update(extract_terms(text))
    for item_id, terms in query_terms.items():
        scores = []
        for doc_id, tf in doc_term_freqs:
            length_norm = (
                100 - length_weight + length_weight * tf.total() * n_docs // total_terms
            )
            idf_by_term = {
                term: math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
                )
                for term in terms & set(tf)
            }
            score = sum(
                idf * (10**9 * tf[term] // (1000 * tf[term] + saturation * length_norm))
                for term, idf in idf_by_term.items()
            )
            scores += [(-score, doc_id)] * (score > 0)
        results += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def measure_search_work(matrix, queries, k, shards=1):
    top_k = TopK(queries, k, np.zeros(len(queries), np.int64))
    for doc_ids in np.array_split(np.arange(len(matrix))[::-1], shards):
        row_indices, col_indices = matrix[doc_ids].nonzero()
        offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(doc_ids)))
        top_k.search(
            doc_ids, offsets, col_indices, matrix[doc_ids][row_indices, col_indices]
        )
    for query_index, query in enumerate(queries):
        scores = matrix[:, query].sum(axis=1)
        expected = [
            doc_id
            for doc_id in np.argsort(-scores, kind="stable")[:k]
            if scores[doc_id]
        ]
        actual_ids, actual_scores = top_k.best.get(query_index, ([], []))
        assert (list(actual_ids), list(actual_scores)) == (
            expected,
            list(scores[expected]),
        )
    return top_k.work


@pytest.mark.parametrize("scale", [1, 2**34 + 1])
def test_pruning_preserves_ties_with_tight_bounds(monkeypatch, scale):
    monkeypatch.setattr(norm_buckets, "_LEAST_BUCKET", 2)
    monkeypatch.setattr(norm_buckets, "_BLOCK_TERMS", 5)
    rng = np.random.default_rng(scale)
    for _ in range(30):
        matrix = rng.integers(0, 2, (200, 7)) * rng.integers(1, 3, (200, 1)) * scale
        queries = [rng.permutation(8)[: rng.integers(1, 8)] % 8 for _ in range(12)]
        measure_search_work(
            np.pad(matrix, ((0, 0), (0, 1))),
            queries,
            k=int(rng.integers(1, 30)),
            shards=3,
        )


def test_pruning_skips_most_buckets_and_scores_few_documents():
    rng = np.random.default_rng(0)
    row_scales = rng.lognormal(14, 1, (20_000, 1))
    matrix = (
        rng.random((20_000, 200)) * (rng.random((20_000, 200)) < 0.1) * row_scales
    ).astype(np.int64)
    work = measure_search_work(
        matrix, [rng.permutation(200)[:12] for _ in range(40)], k=10
    )
    assert (
        work["bounded"] < 0.2 * work["possible"]
        and work["scored"] < 0.5 * work["bounded"]
    )


@pytest.mark.parametrize(
    ("batch_bytes", "scoring"), [(1 << 20, Scoring()), (1500, Scoring(12, 75))]
)
def test_ranking_matches_brute_force(spark, batch_bytes, scoring):
    rng = random.Random(2)
    vocabulary = generate_random_words(300, 1)

    def generate_zipf_text(word_count):
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 301)], k=word_count)
        )

    docs = list(
        enumerate(
            [generate_zipf_text(rng.randrange(1, 200)) for _ in range(800)]
            + [generate_zipf_text(40)] * 400
        )
    )
    queries = [(f"q{i}", generate_zipf_text(9)) for i in range(25)] + [
        ("copies", docs[-1][1])
    ]
    results_df = search(
        create_documents_df(spark, docs), items(spark, queries), 7, scoring, batch_bytes
    )
    assert collect_sorted_tuples(results_df) == reference_search(
        docs, queries, 7, scoring.saturation, scoring.length_weight
    )


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Red_fox, RED"),
        (4, "Red_fox, RED"),
        (-5, "É é x 12"),
        (6, "red"),
    ]
    docs += [(7, "filler " * 600_000 + "needle")]
    queries = [
        ("a", "red red"),
        ("a", "fox"),
        ("b", None),
        ("c", "..."),
        ("d", "É 12 é"),
        ("e", "needle"),
        ("f", "no"),
    ]
    results_df = search(
        create_documents_df(spark, [*docs, (None, "red")], extra=True),
        items(spark, queries + queries[:1]),
    )
    assert results_df.dtypes == [
        ("item_id", "string"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(results_df) == reference_search(docs, queries)
    null_id_results_df = search(
        create_documents_df(spark, docs[:7]), items(spark, [(None, "fox")])
    )
    assert collect_sorted_tuples(null_id_results_df, "item_id", "rank", "doc_id") == [
        (None, 1, 4),
        (None, 2, 4),
    ]
    for case_docs, case_queries in (([], queries), (docs[:3], queries), (docs[:7], [])):
        assert (
            search(
                create_documents_df(spark, case_docs), items(spark, case_queries)
            ).collect()
            == []
        )


def test_job_matches_sql_and_python_reference(spark, sample):
    actual = collect_sorted_tuples(jobs.search_report(spark, sample))
    assert actual == run_sql(jobs_sql.SEARCH_SQL, sample, "documents", "benchmark")
    docs = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(sample, "documents")
    ]
    assert actual == reference_search(
        docs,
        [
            (row["item_id"], row["text"])
            for row in read_sample_rows(sample, "benchmark")
        ],
    )
