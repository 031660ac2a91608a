import random
from itertools import combinations, pairwise

import pytest

from riverloom.llm import jobs, simhash
from riverloom.llm.components import connected_components
from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    reference_connected_components,
    reference_near_duplicate_groups,
    collect_rows_by_key,
    read_sample_rows,
)


def test_near_duplicate_groups_match_brute_force(spark):
    base_words = generate_random_words(1500, 1)
    near_duplicates = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 1500, 100)
    ]
    edge_cases = [
        None,
        "",
        " \t",
        "One",
        "ONE",
        "É",
        "é",
        "a b",
        "a b",
        "a b c d",
        " ".join(base_words * 50),
    ]
    texts = dict(enumerate(near_duplicates + edge_cases + near_duplicates[:2]))
    fingerprints, groups = reference_near_duplicate_groups(texts)
    rows = collect_rows_by_key(
        simhash.near_duplicate_groups(
            create_documents_df(spark, list(texts.items()), extra=True)
        ),
        "doc_id",
    )
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in rows.items()
    } == fingerprints
    assert {doc_id: row["component_id"] for doc_id, row in rows.items()} == groups
    assert len(set(groups.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize("distance, bucket_rows", [(2, 40), (3, 1000), (1, 8)])
def test_splitting_skewed_buckets_preserves_all_pairs(spark, distance, bucket_rows):
    rng = random.Random(distance)
    varying_bits = [0, 4, 8, 12, 16, 20, 21, 25, 29, 33, 62, 63]
    fingerprints = {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.3) - 2**63
        for _ in range(400)
    }
    rows = list(enumerate(fingerprints))
    pairs_df = simhash.find_near_duplicate_pairs(
        spark.createDataFrame(rows, "id long, fingerprint long"), distance, bucket_rows
    )
    all_pairs = [
        (b, a, ((x ^ y) % 2**64).bit_count())
        for (a, x), (b, y) in combinations(rows, 2)
    ]
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        pair for pair in all_pairs if pair[2] <= distance
    )


def test_connected_components_of_path_and_star_graphs(spark, without_broadcasts):
    path_nodes = random.Random(1).sample(range(300), 300)
    edges = [
        (max(pair), min(pair))
        for pair in [*pairwise(path_nodes), *((700, leaf) for leaf in range(400, 700))]
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "high long, low long")
        ).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: label for node, label in expected.items() if node != label}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(3, "a b c d"), (2, "A b  c d"), (2, "A b  c d"), (None, "x y"), (7, "x y")]
    docs_df = create_documents_df(spark, rows, extra=True)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.fingerprint) for row in deduped_df.collect()) == [
        (2, "mine"),
        (7, "mine"),
    ]
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_near_duplicate_report_matches_brute_force(spark, sample):
    fingerprints, groups = reference_near_duplicate_groups(
        {row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")}
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(map(tuple, jobs.near_duplicate_report(spark, sample).collect()))
        == expected
    )
