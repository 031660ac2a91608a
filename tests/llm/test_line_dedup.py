import random

import pytest

from riverloom.llm import jobs, line_dedup
from tests.llm.support import (
    create_documents_df,
    reference_line_dedup,
    collect_rows_by_key,
    read_sample_rows,
)


@pytest.mark.parametrize("min_lines, gram_lines", [(3, 2), (1, 1), (5, 2), (4, 1)])
def test_removes_all_and_only_repeated_runs(spark, min_lines, gram_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", " a\r", "", " \t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(60)] + [
        None,
        "",
        "\n",
    ]
    deduped_df = line_dedup.remove_repeated_runs(
        create_documents_df(spark, texts, extra=True), min_lines, gram_lines
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == reference_line_dedup(
        dict(enumerate(texts)), min_lines
    )


def test_finds_run_absent_from_first_document_containing_its_lines(
    spark, without_broadcasts
):
    texts = ["a\nb\nx\nb\nc\ny", "p\na\nb\nc", "a\n\nb\nc\nq"]
    rows = collect_rows_by_key(
        line_dedup.remove_repeated_runs(create_documents_df(spark, texts)), "doc_id"
    )
    assert [rows[doc_id]["removed_lines"] for doc_id in range(3)] == [
        [],
        [],
        [0, 1, 2, 3],
    ]
    assert set(
        line_dedup.find_repeated_runs(create_documents_df(spark, texts)).collect()
    ) == {(2, 0, 2, 1, 1)}


@pytest.mark.parametrize("min_lines, gram_lines", [(3, 2), (8, 1)])
def test_extends_match_to_maximal_length_in_both_directions(
    spark, min_lines, gram_lines
):
    lines = [f"line {i}" for i in range(500)]
    texts = [
        lines,
        ["own", *lines[100:400], "own too", *lines[10:30]],
        [*lines[:200], "edited", *lines[201:]],
    ]
    runs_df = line_dedup.find_repeated_runs(
        create_documents_df(spark, map("\n".join, texts)), min_lines, gram_lines
    )
    expected = [
        (1, 1, 300, 0, 100),
        (1, 302, 321, 0, 10),
        (2, 0, 199, 0, 0),
        (2, 201, 499, 0, 201),
    ]
    assert sorted(runs_df.collect()) == expected


def test_winnowing_selects_few_positions_but_covers_every_window(spark):
    text = "\n".join(f"line {i}" for i in range(3000))
    positions = sorted(
        row.position
        for row in line_dedup.winnow(create_documents_df(spark, [text]), 9, 1).collect()
    )
    assert max(b - a for a, b in zip([-1, *positions], [*positions, 3000])) <= 9
    assert len(positions) < 0.25 * 3000


def test_very_long_documents_take_linear_time(spark):
    lines = [f"line {i}" for i in range(40_000)]
    docs_df = create_documents_df(
        spark, ["\n".join(lines), "\n".join(["own", *lines[5:]]), "\n".join(lines)]
    )
    deduped_texts = dict(jobs.remove_repeated_lines(spark, docs_df, "").collect())
    assert deduped_texts == {0: "\n".join(lines), 1: "own"}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc\nd"),
        (2, "a\nb\nc\nd"),
        (3, None),
    ]
    docs_df = create_documents_df(spark, rows, extra=True).selectExpr(
        "*", "99L AS n_chars"
    )
    deduped_df = jobs.remove_repeated_lines(spark, docs_df, "")
    assert deduped_df.dtypes == docs_df.dtypes
    expected = (
        [(1, "a\nb\nc", 99, "mine")] * 2
        + [(2, "d", 1, "mine")] * 2
        + [(3, None, 99, "mine")]
    )
    assert (
        sorted(
            map(
                tuple, deduped_df.select("doc_id", "text", "n_chars", "lines").collect()
            )
        )
        == expected
    )
    assert line_dedup.remove_repeated_runs(create_documents_df(spark, [])).count() == 0


def test_report_matches_brute_force_without_python_udfs(spark, sample, assert_native):
    report_df = jobs.line_dedup_report(spark, sample)
    assert_native(report_df)
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    assert (
        dict(report_df.select("doc_id", "text").collect())
        == reference_line_dedup(texts)
        != texts
    )
