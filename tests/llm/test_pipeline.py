import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    reference_near_duplicate_groups,
    reference_ngram_matches,
    reference_line_dedup,
    read_sample_rows,
    extract_terms,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, sample_dir, docs):
    docs_df = with_clashing_columns(spark.createDataFrame(docs, SCHEMA))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.read.parquet(f"{sample_dir}/benchmark.parquet").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs_df.columns


def test_each_stage_processes_previous_stage_output(spark, sample, tmp_path):
    docs = read_sample_rows(sample, "documents")
    single_line_text = " ".join(docs[0]["text"].split())
    # Synthetic documents: two without letters, and two near-duplicates with too few lines for line deduplication.
    synthetic_texts = {
        -1: None,
        -2: "12 34",
        9001: f"{single_line_text} x",
        9002: f"{single_line_text} X",
    }
    docs += [
        dict.fromkeys(docs[0]) | {"doc_id": doc_id, "text": text}
        for doc_id, text in synthetic_texts.items()
    ]
    columns = write_tables(spark, tmp_path, sample, docs)
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.column_names == columns for output in outputs)
    lang_filtered, line_deduped, near_deduped, decontaminated = (
        {row["doc_id"]: row["text"] for row in output.to_pylist()} for output in outputs
    )

    assert not lang_filtered.keys() & {-1, -2} and len(lang_filtered) >= 0.97 * len(
        docs
    )
    assert line_deduped == {
        doc_id: text
        for doc_id, text in reference_line_dedup(lang_filtered).items()
        if text.strip()
    }
    assert near_deduped == {
        doc_id: line_deduped[doc_id]
        for doc_id in reference_near_duplicate_groups(line_deduped)[1].values()
    }
    benchmark_items = [
        (item["item_id"], item["text"])
        for item in read_sample_rows(sample, "benchmark")
    ]
    assert decontaminated == {
        doc_id: text
        for doc_id, text in near_deduped.items()
        if 20 * len(reference_ngram_matches(text, benchmark_items)[0])
        < len(extract_terms(text))
    }
    assert (
        len(lang_filtered) > len(line_deduped) > len(near_deduped) > len(decontaminated)
    )
    assert {row.doc_id for row in packed_df.collect()} == decontaminated.keys()


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("language_id", [None, 1, 1, 4, 5]),
        ("line_dedup", [1, 1, 2, 3, 4, 5]),
        ("simhash_near_dedup", [1, 2, 4]),
        ("decontamination", [1, 1, 2, 3, 4, 5]),
        ("best_fit_packing", [None, 1, 1, 2, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, sample, stage, kept):
    # Synthetic cases: duplicate rows, null text, empty text, very long text, duplicate text and a null ID.
    rows = [(1, "cold water", "en", "a", 10)] * 2 + [
        (2, None, None, None, None),
        (3, "", "en", None, 0),
    ]
    rows += [
        (4, "long river " * 100_000, None, "a", None),
        (5, "cold water", "en", "b", 10),
        (None, "x", "en", "", 1),
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "*", "map('k', 1) AS `odd.name`"
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df.coalesce(2), sample)
    if stage == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert [
        row.doc_id for row in result_df.select("doc_id").orderBy("doc_id").collect()
    ] == kept


def test_empty_input_produces_empty_output(spark, sample, tmp_path):
    write_tables(spark, tmp_path, sample, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
