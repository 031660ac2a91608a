"""Tests for exact deduplication. All texts are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riverloom.llm import exact_dedup, jobs, jobs_sql
from riverloom.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.llm.support import create_documents_df, read_sample_rows, run_sql
from tests.support.rows import collect_sorted_tuples


def reference_duplicate_groups(rows, pick=max):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    groups = ((doc_id, ids_by_text[text or ""]) for doc_id, text in rows)
    return sorted(
        (doc_id, pick(group), len(group), doc_id == pick(group))
        for doc_id, group in groups
    )


@pytest.mark.parametrize(
    ("first_digit", "keep", "pick"), [(1, "largest", max), (3, "smallest", min)]
)
def test_distinguishes_texts_that_are_prefixes_of_each_other(
    spark, first_digit, keep, pick
):
    rng = random.Random(first_digit)
    prefixes = ["", "a" * 16, "a" * 17, "é" * 8, "a" * 50, "a" * 272]
    texts = [
        rng.choice(prefixes) + "".join(rng.choices("aé\0 ", k=n % 3))
        for n in range(600)
    ]
    groups_df = group_exact_duplicates(
        create_documents_df(spark, texts), keep, first_digit=first_digit
    )
    assert collect_sorted_tuples(groups_df) == reference_duplicate_groups(
        list(enumerate(texts)), pick
    )


def test_compares_long_texts_in_full_in_few_passes(spark, checkpoints):
    body = "long " * 400_000
    texts = [body + "a", body + "b", body + "a", body, "short"]
    assert collect_sorted_tuples(
        group_exact_duplicates(create_documents_df(spark, texts))
    ) == reference_duplicate_groups(list(enumerate(texts)))
    assert len(checkpoints) == 2 * 5
    assert not any(
        hash_name in checkpoint.plan
        for checkpoint in checkpoints
        for hash_name in ("sha", "md5", "crc32")
    )


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "x"),
        (4, "x"),
        (5, "X"),
        (6, "y"),
        (6, "z"),
        (7, "z"),
        (-8, "é"),
    ]
    docs_df = create_documents_df(spark, rows, extra=True).selectExpr(
        "*", "1 AS bucket", "2 AS unread", "3 AS keep_id"
    )
    assert collect_sorted_tuples(
        group_exact_duplicates(docs_df)
    ) == reference_duplicate_groups(rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and [
        row[0] for row in collect_sorted_tuples(deduped_df)
    ] == [-8, 2, 3, 4, 4, 5, 6, 6, 7]

    null_id_df = create_documents_df(spark, [(None, "a"), (1, "a"), (None, "b")])
    assert collect_sorted_tuples(group_exact_duplicates(null_id_df)) == [
        (None, None, 1, True),
        (None, 1, 2, False),
        (1, 1, 2, True),
    ]
    assert (
        group_exact_duplicates(create_documents_df(spark, [])).collect()
        == drop_exact_duplicates(create_documents_df(spark, [])).collect()
        == []
    )


def test_supports_text_normalization_and_passthrough_columns(spark):
    groups_df = group_exact_duplicates(
        create_documents_df(spark, ["One", "ONE ", "two"]),
        text=F.trim(F.lower("text")),
        carry=["text"],
    )
    assert collect_sorted_tuples(groups_df) == [
        (0, 1, 2, False, "One"),
        (1, 1, 2, True, "ONE "),
        (2, 2, 1, True, "two"),
    ]


def test_large_duplicate_group_is_spread_across_partitions(spark, many_partitions):
    skewed_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS carried", "0L AS bucket", "binary('same') AS unread"
    )
    partition_counts_df = (
        exact_dedup._refine_buckets(skewed_df, 256, "max")
        .groupBy(F.spark_partition_id(), "keep_id", "group_size")
        .count()
    )
    assert {(row.keep_id, row.group_size) for row in partition_counts_df.collect()} == {
        (5999, 6000)
    }
    assert partition_counts_df.agg(F.max("count")).first()[0] < 3000


def test_job_matches_sql_and_python_reference(spark, sample):
    actual = sorted(jobs.exact_duplicate_report(spark, sample).collect())
    assert actual == run_sql(jobs_sql.EXACT_DUPLICATES_SQL, sample, "documents")
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_sample_rows(sample, "documents")
    }
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }
    assert actual == [
        (*row, digests[row[0]])
        for row in reference_duplicate_groups(list(texts.items()))
    ]
