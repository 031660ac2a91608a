import base64
import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riverloom.llm import jobs, language_id
from riverloom.llm.words import sizes_to_offsets
from tests.llm.support import create_documents_df, collect_rows_by_key, read_sample_rows

# Synthetic training sentences, one per language.
TRAINING_TEXTS = {
    "en": "the river runs through the valley and the water is cold when the snow melts",
    "de": "der fluss fließt durch das tal und das wasser ist kalt wenn der schnee schmilzt",
    "ru": "река течёт через долину и вода холодная когда тает снег",
    "ja": "川は谷を流れる 雪がとけると 水はつめたい",
}


def fit_language_model(spark, rows):
    return language_id.fit(spark.createDataFrame(rows, "lang string, text string"))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        spark,
        [*TRAINING_TEXTS.items(), (None, "unlabelled"), ("xx", "12 34"), ("yy", None)],
    )


@settings(deadline=None, max_examples=100)
@given(st.lists(st.integers(0, 6), max_size=4), st.integers(0, 5), st.integers(0, 1000))
def test_viterbi_finds_optimal_path_for_each_text(lengths, penalty, seed):
    offsets = sizes_to_offsets(lengths)
    scores = (
        np.random.default_rng(seed).integers(-6, 1, (3, offsets[-1])).astype(np.float32)
    )
    starts, ends, states = language_id.viterbi_spans(
        scores, np.arange(offsets[-1]), offsets, penalty
    )
    labels = np.repeat(states, ends - starts)
    for start, end in pairwise(offsets):
        paths = [tuple(labels[start:end]), *product(range(3), repeat=end - start)]
        path_scores = [
            sum(scores[state, start + i] for i, state in enumerate(path))
            - penalty * np.count_nonzero(np.diff(path))
            for path in paths
        ]
        assert path_scores[0] == max(path_scores)


def test_segments_mixed_language_text_into_spans(spark, model):
    parts = [
        TRAINING_TEXTS["de"],
        "снег",
        f"{TRAINING_TEXTS['en']} 😀 und {TRAINING_TEXTS['en']}",
        "水はつめたい",
    ]
    text = " - ".join(parts)
    row = collect_rows_by_key(
        language_id.identify_languages(create_documents_df(spark, ["ä", text]), model),
        "doc_id",
    )[1]
    spans = [(span["lang"], text[span["start"] : span["end"]]) for span in row["spans"]]
    assert spans == list(zip(["de", "ru", "en", "ja"], parts))
    assert row["lang"] == "en"
    assert row["score"] == pytest.approx(
        sum(map(str.isalpha, parts[2])) / sum(map(str.isalpha, text))
    )


def test_handles_edge_case_texts(spark, model):
    assert model.languages == sorted(TRAINING_TEXTS)
    texts = [
        None,
        "",
        "12 + 3 😀",
        "ποτάμι",
        "the снег 川は谷を",
        " ".join([TRAINING_TEXTS["de"]] * 5000),
        "WATER",
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (6, "WATER"), (None, "вода")], extra=True
    )
    actual = {
        row.doc_id: (row.lang, row.score)
        for row in language_id.identify_languages(docs_df, model).collect()
    }
    undetermined = {doc_id: ("und", 0) for doc_id in range(3)}
    assert actual == undetermined | {
        3: ("de", 0),
        4: ("ja", 4 / 11),
        5: ("de", 1),
        6: ("en", 1),
        None: ("ru", 1),
    }
    filtered_df = language_id.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [0, 5, 6, 6]


def test_word_scores_match_ngram_reference_for_same_script_languages(model):
    def iter_char_ngrams(text):
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            ngrams = (
                f" {word} "[start : start + size]
                for size in range(1, 5)
                for start in range(len(word) + 3 - size)
            )
            yield from filter(str.strip, ngrams)

    candidates_by_word = {
        "Water": "de en",
        "fluss,": "de en",
        "kalter": "de en",
        "долина": "ru",
        "つめたい": "ja",
    }
    candidates_by_word["ποτάμι"] = "de en ja ru"
    scores = model._word_scores(
        language_id._WordFeatures(
            [word.encode() for word in candidates_by_word], language_id.script_table()
        )
    )
    for row, language in enumerate(model.languages):
        counts = Counter(iter_char_ngrams(TRAINING_TEXTS[language]))
        for column, (word, candidates) in enumerate(candidates_by_word.items()):
            expected = (
                sum(
                    math.log(0.99 * counts[ngram] / counts.total() + 0.01 / 2**17)
                    for ngram in iter_char_ngrams(word)
                )
                / 4
            )
            assert scores[row, column] == pytest.approx(
                expected if language in candidates else -math.inf, rel=1e-5
            )


def test_filter_drops_unknown_languages_gibberish_and_ties(spark, model, sample_root):
    tied_df = create_documents_df(spark, ["water valley долину через"])
    assert language_id.identify_languages(tied_df, model).first()[1:3] == ("en", 0.5)
    assert language_id.filter_by_language_score(tied_df, model).isEmpty()

    data_dir = str(sample_root / "sf0.01")
    # Synthetic texts: a language absent from the corpus, random letters, and base64-encoded random bytes.
    unknown_texts = [
        "rzeka płynie przez dolinę, a woda jest zimna, kiedy topnieje śnieg",
        "xqzj kkwv zzxq pqjx",
    ]
    unknown_texts.append(base64.b64encode(random.Random(1).randbytes(300)).decode())
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df = docs_df.unionByName(
        create_documents_df(spark, list(enumerate(unknown_texts, -3))),
        allowMissingColumns=True,
    )
    retained_ids = [
        row.doc_id
        for row in jobs.keep_known_languages(spark, docs_df, data_dir).collect()
    ]
    assert min(retained_ids) >= 0 and len(retained_ids) >= 0.97 * docs_df.count()


def test_fit_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="different values"):
        language_id.fit(
            spark.range(1000).selectExpr("string(id) AS lang", "'water' AS text")
        )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert (
        language_id.identify_languages(create_documents_df(spark, []), model).count()
        == 0
    )
    assert language_id.identify_languages(
        create_documents_df(spark, ["water"]), fit_language_model(spark, [])
    ).first()[1:] == ("und", 0, [], 0)


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_root, tmp_path
):
    data_dir = str(sample_root / "sf0.01")
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir, "documents")
    }
    report = collect_rows_by_key(jobs.language_report(spark, data_dir), "doc_id")
    held_out = [row for row in report.values() if row["held_out"]]
    assert (
        sum(row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out)
        >= 0.97 * len(held_out)
        > 200
    )

    masked_label_expr = f"if({jobs.IS_HELD_OUT}, 'leak', lang) AS lang"
    relabelled_df = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "doc_id", "text", masked_label_expr
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_rows_by_key(jobs.language_report(spark, str(tmp_path)), "doc_id")
        == report
    )
