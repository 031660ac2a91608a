import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riverloom.llm import jobs, packing, packing_plan
from riverloom.llm.tokenization import (
    Encoder,
    tokenize_documents,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    read_sample_rows,
)


def assert_gapless(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.integers(1, 40), st.sampled_from([1, 2, 3, 17, 10**4, 10**11]), max_size=12
    )
)
def test_plan_packs_every_piece_exactly_once(histogram):
    plan = packing_plan.plan_sequences(histogram, 40)
    packed_counts = Counter()
    for configuration, count in plan.items():
        assert sum(configuration) <= 40 and count > 0
        for length in configuration:
            packed_counts[length] += count
    assert packed_counts == histogram


def test_linear_program_finds_optimum_that_best_fit_misses():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert packing_plan.add_by_best_fit(Counter(), histogram, 100).total() == 1100
    assert sum(packing_plan.solve_relaxation(histogram, 100).values()) == pytest.approx(
        900, rel=0.002
    )
    assert packing_plan.plan_sequences(histogram, 100).total() == 900


def test_rounding_packs_most_pieces_of_large_corpus():
    lengths = np.random.default_rng(1).lognormal(4.5, 1, 50_000).astype(int) % 512 + 1
    histogram = Counter(
        {length: count * 10**6 for length, count in Counter(lengths.tolist()).items()}
    )
    _, unpacked_counts = packing_plan.round_solution(
        packing_plan.solve_relaxation(histogram, 512), histogram, 512
    )
    assert unpacked_counts.total() < 0.1 * histogram.total()
    assert (
        packing_plan.plan_sequences(histogram, 512).total()
        <= 1.0005 * lengths.sum() * 10**6 / 512
    )


@pytest.mark.parametrize(
    "name, by_word", [(jobs.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer_ids(name, by_word):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_word == by_word
    edge_cases = [
        *" \t\n\x0b\x1c\x85 ́ ~'.Σİs1a\x00",
        "<|endoftext|>",
        "'ll",
        "😀",
        "東",
    ]

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.none() | st.text() | st.lists(st.sampled_from(edge_cases)).map("".join),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == expected

    assert_ids_match()


def test_packed_sequences_round_trip_all_documents(spark):
    tokenizer_path = resolve_tokenizer_path(jobs.TOKENIZER)
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        " ".join(generate_random_words(20_000, 1)),
        *["a b c"] * 300,
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, "no id")]
    packed_df = packing.pack(
        tokenize_documents(
            create_documents_df(spark, rows, extra=True), tokenizer_path, 64, 1
        ),
        64,
    )
    assert_gapless(packed_df.collect(), 64)
    actual = Counter()
    for sequence in packing.assemble_sequences(packed_df).collect():
        pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual.update(zip(sequence.doc_ids, map(tuple, pieces)))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_packs_skewed_lengths_across_partitions(spark, many_partitions):
    pieces_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, id % 30 + 1) AS length"
    )
    rows = packing.pack(
        pieces_df.selectExpr("*", "'old' AS offset", "'mine' AS rank"), 30
    ).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 9000 and {
        row.rank for row in rows
    } == {"mine"}
    assert_gapless(rows, 30)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.pack_documents(spark, create_documents_df(spark, []), "").count() == 0
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="from 1 to 10"):
            packing.pack(
                spark.createDataFrame(
                    [(1, 0, length)], "doc_id long, piece int, length long"
                ),
                10,
            )


def test_packing_report_uses_minimum_sequence_count(spark, sample):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER))
    expected = set()
    for doc in read_sample_rows(sample, "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.add(
                (
                    doc["doc_id"],
                    piece_idx,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    rows = jobs.packing_report(spark, sample).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert assert_gapless(rows, 4096) == -(-sum(row.length for row in rows) // 4096)
