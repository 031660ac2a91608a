import hashlib
import random

import pytest

from riverloom.llm import decontamination, jobs, jobs_sql, positional_index
from riverloom.llm.positional_index import PositionalIndex
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    reference_ngram_matches,
    collect_rows_by_key,
    read_sample_rows,
    run_sql,
    extract_terms,
    with_clashing_columns,
)
from tests.support.metrics import measure_max_output_rows

BENCHMARK_ITEM_WORDS = generate_random_words(20, 1)


def create_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def test_contamination_matches_brute_force(spark):
    items = [
        (10, " ".join(BENCHMARK_ITEM_WORDS)),
        (9, " ".join(BENCHMARK_ITEM_WORDS[5:])),
        (2, "ha ha"),
        (2, "ha ha"),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "Été"), (None, "nameless"), (6, "never seen")]
    texts = [
        ", ".join(BENCHMARK_ITEM_WORDS).upper(),
        " ".join(BENCHMARK_ITEM_WORDS[:12]),
        " ".join(BENCHMARK_ITEM_WORDS[:13] + generate_random_words(247, 2)),
        " ".join(BENCHMARK_ITEM_WORDS[:13] + generate_random_words(248, 2)),
        "ha ha ha, ho_ha ha",
        "ÉTé été",
        "nameless",
        " ".join(generate_random_words(50_000, 3) + BENCHMARK_ITEM_WORDS),
        None,
        "",
    ]
    index = PositionalIndex.build(create_documents_df(spark, texts, extra=True))
    rows = collect_rows_by_key(
        decontamination.compute_contamination(index, create_benchmark_df(spark, items)),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        matched_positions, matched_item_ids = reference_ngram_matches(text, items)
        row = rows[doc_id]
        assert (row["n_words"], row["n_hit"]) == (
            len(extract_terms(text)),
            len(matched_positions),
        )
        assert row["item_ids"] == sorted(matched_item_ids - {None})
        assert {
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        } == matched_positions
    assert [doc_id for doc_id in sorted(rows) if rows[doc_id]["contaminated"]] == [
        0,
        2,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(
    spark, without_broadcasts, tmp_path, slop
):
    rng = random.Random(slop)
    texts = [rng.choices("aaaabbbccd", k=30) for _ in range(20)]
    phrases = [rng.choices("abcd", k=length) for length in (1, 2, 3, 3, 4, 5)] + [
        ["a", "z"],
        [],
    ]
    PositionalIndex.build(
        create_documents_df(spark, map(" ".join, texts)), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    matches_df = index.search(
        spark.createDataFrame(
            enumerate(phrases), "phrase_id long, terms array<string>"
        ),
        slop,
    )

    expected = []
    for phrase_id, terms in enumerate(phrases[:-1]):
        rarest_index = min(
            range(len(terms)),
            key=lambda i: sum(words.count(terms[i]) for words in texts),
        )
        for doc_id, words in enumerate(texts):
            for start in (
                pos - rarest_index
                for pos, word in enumerate(words)
                if word == terms[rarest_index]
            ):
                nearest = [
                    min(
                        (
                            (abs(pos - start - i), pos)
                            for pos, word in enumerate(words)
                            if word == term
                        ),
                        default=(99, 0),
                    )
                    for i, term in enumerate(terms)
                ]
                distances, positions = zip(*nearest)
                if max(distances) <= slop:
                    expected.append(
                        (
                            phrase_id,
                            doc_id,
                            min(positions),
                            max(positions),
                            not any(distances),
                        )
                    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)


def test_common_term_phrases_keep_intermediate_rows_linear_in_postings_and_matches(
    spark, monkeypatch
):
    rng = random.Random(7)
    original_save = positional_index.save
    row_counts = []
    texts = [rng.choices("0123456789", k=1000) for _ in range(50)]
    phrases = [rng.choices("0123456789", k=13) for _ in range(950)] + [
        text[40:53] for text in texts
    ]
    index = PositionalIndex.build(create_documents_df(spark, map(" ".join, texts)))
    monkeypatch.setattr(
        positional_index,
        "save",
        lambda df, **kwargs: row_counts.append(measure_max_output_rows(df))
        or original_save(df, **kwargs),
    )
    matches_df = index.search(
        spark.createDataFrame(enumerate(phrases), "phrase_id long, terms array<string>")
    )
    assert max(measure_max_output_rows(matches_df), *row_counts) < 2 * 50_000
    assert sorted(map(tuple, matches_df.collect())) == [
        (950 + doc_id, doc_id, 40, 52, True) for doc_id in range(50)
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    benchmark_df = create_benchmark_df(spark, [(1, "b c")])
    docs_df = create_documents_df(
        spark,
        [(1, "a b c"), (1, "a b c"), (None, "x"), (2, "c b"), (3, None)],
        extra=True,
    )
    report_df = decontamination.compute_contamination(
        PositionalIndex.build(docs_df), benchmark_df
    ).select("doc_id", "n_words", "n_hit")
    assert sorted(map(tuple, report_df.collect())) == [(1, 3, 2), (2, 2, 0), (3, 0, 0)]
    clean_df = decontamination.drop_contaminated(
        docs_df, create_benchmark_df(spark, [])
    )
    assert clean_df.columns == docs_df.columns and clean_df.count() == 4
    assert (
        decontamination.drop_contaminated(
            create_documents_df(spark, []), benchmark_df
        ).count()
        == 0
    )


def test_report_matches_sql_without_python_udfs(spark, sample, assert_native):
    report_df = jobs.contamination_report(spark, sample)
    assert_native(report_df)
    rows = sorted(map(tuple, report_df.collect()))
    assert rows == run_sql(jobs_sql.CONTAMINATION_SQL, sample, "documents", "benchmark")
    assert any(row[-1] for row in rows)
    items = [
        (item["item_id"], item["text"])
        for item in read_sample_rows(sample, "benchmark")
    ]
    docs = read_sample_rows(sample, "documents")
    item_ids_by_doc = {
        doc["doc_id"]: sorted(map(str, reference_ngram_matches(doc["text"], items)[1]))
        for doc in docs
    }
    assert all(
        row[4] == hashlib.sha256(",".join(item_ids_by_doc[row[0]]).encode()).hexdigest()
        for row in rows
    )
