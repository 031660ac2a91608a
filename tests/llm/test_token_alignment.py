"""Tests for token alignment. The texts defined in this module are synthetic."""

import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riverloom.llm import byte_tokens, jobs
from riverloom.llm.token_alignment import (
    align_tokens,
    explode_links,
    pair_counts,
    with_link_statistics,
)
from riverloom.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    read_sample_rows,
)
from tests.support.rows import collect_sorted_tuples

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "\n",
        "a",
        " a",
        "a ",
        *["plain words, twice.\nPlain words"] * 2,
    ),
    *(
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "a \u2581 is misspelt",
        "東京 🙂 é e\u0301",
        "a\0b\r\n\t c",
        "it's 12,345",
    ),
]


def paths():
    return [resolve_tokenizer_path(name) for name in jobs.ALIGNED_TOKENIZERS]


@cache
def tokenizers():
    a_tokenizer = Tokenizer.from_file(paths()[0])
    a_tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = (byte for byte in range(256) if byte not in printable)
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    return a_tokenizer, char_to_byte, SentencePieceProcessor(model_file=paths()[1])


def reference_tokenize(text):
    """Encode the whole text with each tokenizer and return two lists of ``(id, start, end)`` with byte offsets."""
    a_tokenizer, char_to_byte, b_tokenizer = tokenizers()

    def piece_to_bytes(piece):
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("\u2581", " ").encode()
        )

    if not text:
        return [], []
    encodings = (
        [
            (i, bytes(map(char_to_byte.get, a_tokenizer.id_to_token(i))))
            for i in a_tokenizer.encode(" " + text, add_special_tokens=False).ids
        ],
        [
            (i, piece_to_bytes(b_tokenizer.id_to_piece(i)))
            for i in b_tokenizer.encode(text)
        ],
    )
    if any(
        b"".join(token_bytes for _, token_bytes in tokens) != f" {text}".encode()
        for tokens in encodings
    ):
        return [], []
    spans = (
        pairwise(accumulate((len(token_bytes) for _, token_bytes in tokens), initial=0))
        for tokens in encodings
    )
    return [
        [(i, *span) for (i, _), span in zip(tokens, bounds)]
        for tokens, bounds in zip(encodings, spans)
    ]


def reference_alignment(text):
    """Align tokens byte by byte and return ``(group, a_position, a_id, b_position, b_id)`` for each link."""
    a_tokens, b_tokens = reference_tokenize(text)
    positions_by_byte = (
        [
            position
            for position, (_, start, end) in enumerate(tokens)
            for _ in range(start, end)
        ]
        for tokens in (a_tokens, b_tokens)
    )
    links, group = [], 0
    for i, j in sorted(set(zip(*positions_by_byte))):
        links.append((group, i, a_tokens[i][0], j, b_tokens[j][0]))
        group += a_tokens[i][2] == b_tokens[j][2]
    return links


def reference_alignment_report(rows):
    alignments = [(doc_id, reference_alignment(text)) for doc_id, text in rows]
    counts = Counter((link[2], link[4]) for _, links in alignments for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, links in alignments:
        groups = {}
        for group, i, a_id, j, b_id in links:
            a_ids, b_ids = groups.setdefault(group, ({}, {}))
            a_ids[i], b_ids[j] = str(a_id), str(b_id)
        serialized_groups = ";".join(
            "|".join(",".join(side.values()) for side in sides)
            for sides in groups.values()
        )
        token_counts = [
            sum(len(sides[side]) for sides in groups.values()) for side in (0, 1)
        ]
        n_best = sum(counts[link[2], link[4]] == max_counts[link[4]] for link in links)
        yield doc_id, *token_counts, len(groups), len(
            links
        ), serialized_groups, n_best, sum(counts[link[2], link[4]] for link in links)


@pytest.mark.parametrize("whole", [False, True])
def test_chunked_encoding_matches_whole_text_encoding(monkeypatch, whole):
    monkeypatch.setattr(byte_tokens, "_CACHE_BYTES", 20_000)
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r..,!?'ab1é東\u00a0\u2003\u3000\u0085\x1c—",
        "'s",
        "the",
        "Word",
        "<|endoftext|>",
        "слово",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)
    ]
    loaded_tokenizers = [byte_tokens.load(path) for path in paths()]
    assert all(tokenizer.splits_at_words for tokenizer in loaded_tokenizers)
    loaded_tokenizers[0].splits_at_words = not whole
    encoder = byte_tokens.JointEncoder(loaded_tokenizers)
    for batch in (texts[offset : offset + 500] for offset in range(0, len(texts), 500)):
        for side, tokens in enumerate(encoder.encode(pa.array(batch))):
            actual = [
                tokens.ids[start:end].tolist() for start, end in pairwise(tokens.bounds)
            ]
            assert actual == [
                [token[0] for token in reference_tokenize(text)[side]] for text in batch
            ]


def test_links_connect_tokens_with_overlapping_byte_spans(spark):
    aligned_df = align_tokens(create_documents_df(spark, EDGE_CASE_TEXTS), *paths())
    expected = [
        (doc_id, *link)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        for link in reference_alignment(text)
    ]
    assert collect_sorted_tuples(explode_links(aligned_df)) == expected
    expected_counts = Counter((link[3], link[5]) for link in expected)
    assert {
        (row.a_id, row.b_id): row["count"] for row in pair_counts(aligned_df).collect()
    } == expected_counts


@pytest.mark.parametrize("shared_pairs", [0, 7, 1_000_000])
def test_edge_case_statistics_are_independent_of_shared_pairs_limit(
    spark, shared_pairs
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (5, "a"),
        (5, "another text"),
        (99, " ".join(generate_random_words(3000, 1))),
    ]
    docs_df = create_documents_df(spark, rows, extra=True).selectExpr(
        "*", "1 AS links", "2 AS groups"
    )
    stats_df = with_link_statistics(align_tokens(docs_df, *paths()), shared_pairs)
    assert collect_sorted_tuples(stats_df) == sorted(reference_alignment_report(rows))


def test_handles_very_long_texts_and_input_without_tokens(spark):
    rows = [(None, "unbelievable words " * 20_000), (None, "x" * 20_000)]
    assert collect_sorted_tuples(
        with_link_statistics(align_tokens(create_documents_df(spark, rows), *paths()))
    ) == sorted(reference_alignment_report(rows))
    for rows in ([], [(1, None), (2, ""), (3, "\u2581")]):
        stats_df = with_link_statistics(
            align_tokens(create_documents_df(spark, rows), *paths())
        )
        assert collect_sorted_tuples(stats_df) == [
            (doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows
        ]


def test_alignment_report_matches_reference_implementation(spark, sample):
    reference_rows = reference_alignment_report(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample, "documents")]
    )
    expected = [
        (*row[:5], *row[6:], row[5] and hashlib.sha256(row[5].encode()).hexdigest())
        for row in reference_rows
    ]
    report_df = jobs.alignment_report(spark, sample)
    assert (
        report_df.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert collect_sorted_tuples(report_df) == sorted(expected)
