"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

If two fingerprints differ in at most ``d`` bits, at most ``d`` blocks differ, however the bits are
partitioned into blocks. Blocks therefore serve as join keys, and only the resulting candidate pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverloom.llm.components import connected_components
from riverloom.llm.words import iter_text_chunks, to_utf8_bytes
from riverloom.operators.skew import lookup_join
from riverloom.runtime import aliased_columns, save, ensure_parallelism

SEED = 42
_BITS = 64
_SHINGLES_PER_STEP = (1 << 16) - 1

# Number of blocks in a bucket key. Two keep random collisions rare across billions of rows.
_KEY_BLOCKS = 2


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id, fingerprint``, where each bit is the majority vote of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, and ties resolve to 0. A text shorter than ``shingle_words`` is a single
    shingle; a null or blank text has fingerprint 0. Rows with a null id are dropped, and other columns are ignored.
    """
    texts = ensure_parallelism(
        docs.filter("doc_id IS NOT NULL").selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    return texts.mapInArrow(
        partial(_fingerprint_batches, shingle_words), "doc_id long, fingerprint long"
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches):
        fingerprints = [
            _fingerprint(text, shingle_words) for text in to_utf8_bytes(batch["text"])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, bucket_rows: int = 128
) -> DataFrame:
    """Return ``high, low, distance`` for each pair of ids with a Hamming distance of at most ``max_distance``.

    ``fingerprints`` has one ``id, fingerprint`` row per distinct fingerprint. Buckets with more than
    ``bucket_rows`` rows are split before the self-join: the bits that vary within the bucket are
    partitioned into new blocks, repeatedly, until every bucket is small. Splitting never loses a pair.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    bucket_keys = ["mask", "bits"]
    pending = fingerprints.selectExpr("id", "fingerprint", "-1L AS varying")
    small_bucket_dfs = []
    while True:
        bucketed = save(
            _assign_buckets(pending, max_distance, first=not small_bucket_dfs)
        ).df
        oversized_buckets = save(
            bucketed.groupBy(*bucket_keys)
            .agg(
                *aliased_columns(
                    size="count(1)",
                    varying="bit_or(fingerprint) ^ bit_and(fingerprint)",
                )
            )
            .filter(
                f"size > {bucket_rows} AND bit_count(varying) >= {max_distance + _KEY_BLOCKS}"
            )
            .drop("size")
        )
        if not oversized_buckets.rows:
            break
        flagged = lookup_join(bucketed, oversized_buckets, bucket_keys, "left")
        small_bucket_dfs.append(flagged.filter("varying IS NULL").drop("varying"))
        pending = flagged.filter("varying IS NOT NULL")

    bucketed = reduce(DataFrame.unionByName, small_bucket_dfs, bucketed)
    right = bucketed.selectExpr(*bucket_keys, "id AS low", "fingerprint AS other")
    pairs = bucketed.join(right, bucket_keys).selectExpr(
        "id AS high", "low", "bit_count(fingerprint ^ other) AS distance"
    )
    return pairs.filter(f"high > low AND distance <= {max_distance}").distinct()


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, first: bool
) -> DataFrame:
    """Assign the ``varying`` bits to blocks round-robin and emit a bucket key per combination of masked-out blocks."""
    n_blocks = max_distance + _KEY_BLOCKS
    if first:
        block_masks = [
            sum(1 << bit for bit in range(block, _BITS, n_blocks))
            for block in range(n_blocks)
        ]
        with_blocks = fingerprints.withColumn(
            "blocks", F.lit(np.array(block_masks, np.uint64).view(np.int64))
        )
    else:
        bit_masks_sql = (
            f"transform(sequence(0, {_BITS - 1}), bit -> shiftleft(1L, bit) & varying)"
        )
        block_sql = f"aggregate(filter(array_remove({bit_masks_sql}, 0L), (bit, i) -> i % {n_blocks} = b), 0L, (x, y) -> x | y)"
        with_blocks = fingerprints.selectExpr(
            "*", f"transform(sequence(0, {n_blocks - 1}), b -> {block_sql}) AS blocks"
        )
    block_combinations = combinations(
        [f"~blocks[{block}]" for block in range(n_blocks)], max_distance
    )
    masks_sql = ", ".join(
        " & ".join(["-1L", *ignored]) for ignored in block_combinations
    )
    keyed = with_blocks.selectExpr(
        "id", "fingerprint", f"explode(array({masks_sql})) AS mask"
    )
    return (keyed if first else keyed.distinct()).selectExpr(
        "*", "fingerprint & mask AS bits"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 128,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row with a non-null id.

    ``component_id`` is the smallest ``doc_id`` in the connected component of near-duplicate fingerprints.
    Fingerprints are deduplicated before the search, so a group of exact duplicates costs a single row.
    Null and blank texts form one group, and texts are never truncated. Duplicate rows are preserved,
    empty input gives empty output, and other columns are ignored.
    """
    fingerprints = save(compute_fingerprints(docs, shingle_words)).df
    distinct_fingerprints = save(
        fingerprints.groupBy("fingerprint").agg(
            *aliased_columns(id="min(doc_id)", copies="count(1)")
        )
    ).df
    components = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance, bucket_rows)
    )
    component_lookup = (
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(component, id) AS component_id")
    )
    joined = lookup_join(fingerprints, save(component_lookup), "fingerprint", "left")
    return joined.selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group.

    All columns are preserved, regardless of name. Repeated rows are deduplicated, and rows with a null id are dropped.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    return docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
