"""Bin-packs document pieces into a near-minimal number of training sequences, without splitting them further."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverloom.llm.packing_plan import Configuration, plan_sequences
from riverloom.operators.skew import with_preceding_aggregates
from riverloom.runtime import aliased_columns, save

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id, piece, length``, replacing existing columns of those names.

    Only the length histogram is collected to the driver. The resulting plan assigns ranges of slots to each
    length, and the n-th piece of a length, ordered by ``doc_id`` and ``piece``, takes its n-th slot. Pieces are
    ranked using range partitioning, so no single task sorts all pieces of one length. The slot table is
    broadcast: each pricing pass adds at most one configuration per length, so its size depends on ``capacity``
    rather than on the row count.

    Duplicate rows each get their own slot, and empty input produces no sequences. A length that is null
    or outside 1 to ``capacity`` raises an error.
    """
    pieces_df = save(
        pieces.select("length", "doc_id", "piece", F.struct("*").alias("original"))
    ).df
    lengths = pieces_df.selectExpr(
        f"if(length BETWEEN 1 AND {capacity}, length, 0) AS length"
    )
    plan = plan_sequences(dict(lengths.groupBy("length").count().collect()), capacity)
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(plan))
    slot_index_expr = "(coalesce(rank, 0) - first_rank)"
    assigned_df = (
        with_preceding_aggregates(
            pieces_df, ["length"], ["doc_id", "piece"], rank=("sum", "1")
        )
        .join(F.broadcast(slots), "length")
        .filter("coalesce(rank, 0) BETWEEN first_rank AND end_rank - 1")
    )
    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return assigned_df.select(
        *(assigned_df["original"][name].alias(name) for name in passthrough_columns),
        *aliased_columns(
            sequence_id=f"first_sequence + {slot_index_expr} DIV per_sequence",
            offset=f"first_offset + {slot_index_expr} % per_sequence * length",
        ),
    )


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build one row per configuration and distinct length, with the rank range of the pieces assigned to it."""
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * per_sequence,
                    next_sequence_id,
                    per_sequence,
                    offset,
                )
            )
            next_rank[length] += count * per_sequence
            offset += length * per_sequence
        next_sequence_id += count
    return pa.table(
        {
            name: pa.array([slot[i] for slot in slots], pa.int64())
            for i, name in enumerate(_SLOT_COLUMNS)
        }
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one ``sequence_id, ids, doc_ids, offsets`` row per sequence."""
    sorted_parts_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return (
        packed_df.groupBy("sequence_id")
        .agg(*aliased_columns(parts=sorted_parts_expr))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
