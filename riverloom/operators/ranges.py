"""Point-in-range joins and range aggregations, implemented as equi-joins.

A point has a non-negative integer ``position``. A range is the half-open interval ``[start, until)``.
Ranges must be saved with :data:`RANGE_METRICS`, which are used to size the query plans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from riverloom.operators.skew import salted_join
from riverloom.runtime import CheckpointedTable, reaggregate_columns

RANGE_METRICS = {
    "length": "coalesce(sum(until - start), 0)",
    "longest": "coalesce(max(until - start), 1)",
}

_MAX_BUCKET_WIDTH = 4096

# Each block consists of 2**_FAN_OUT_BITS blocks of the level below.
_FAN_OUT_BITS = 4
_FAN_OUT = 1 << _FAN_OUT_BITS

# Points are shuffled in groups of 2**_STRETCH_BITS consecutive blocks, so that a task can aggregate adjacent blocks.
_STRETCH_BITS = 3

_IS_PREFIX = f"_first % {_FAN_OUT} = 0"
_IS_SUFFIX = f"_past % {_FAN_OUT} = 0"
_IS_COVERED = f"CASE WHEN {_IS_PREFIX} THEN _beyond_prefix < _past WHEN {_IS_SUFFIX} THEN _beyond_suffix >= _first END"
_IS_UNCOVERED_RUN_BLOCK = (
    f"_block >= _first AND _block < _past AND {_IS_COVERED} IS NOT TRUE"
)


def range_join(
    points: DataFrame, ranges: CheckpointedTable, *columns: str
) -> DataFrame:
    """Join each point to every range that contains it, adding the given ``columns`` of the range.

    The join key is a bucket about a quarter of the mean range length wide, so few candidate pairs are filtered out.
    """
    total_length = ranges.metrics["length"]
    bucket_width = min(
        max(total_length // max(4 * ranges.rows, 1), 1), _MAX_BUCKET_WIDTH
    )
    buckets_expr = f"explode(sequence(start div {bucket_width}, (until - 1) div {bucket_width})) AS _bucket"
    buckets = ranges.df.selectExpr(
        *columns, "start AS _start", "until AS _until", buckets_expr
    )
    buckets = replace(
        ranges, df=buckets, rows=total_length // bucket_width + 2 * ranges.rows
    )
    candidate_pairs = points.selectExpr(
        "*", f"position div {bucket_width} AS _bucket"
    ).join(buckets.side(), "_bucket")
    return candidate_pairs.filter(
        "position >= _start AND position < _until"
    ).selectExpr(*points.columns, *columns)


def aggregate_ranges(
    points: DataFrame,
    ranges: CheckpointedTable,
    on: Sequence[str] = (),
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Return a few partial aggregate rows per range, covering the points in it that match on the ``on`` columns.

    Aggregates are given as ``name=(function, expr)``, where the function is "sum", "min" or "max". Points are
    aggregated into a hierarchy of blocks, and each block gets prefix and suffix aggregates over its siblings.
    A range then decomposes into one suffix and one prefix per level, plus a few siblings at the top. No subtraction
    is involved, so maxima work the same way as sums, and a small sum is not lost to the rounding error of a large one.

    The points are shuffled once. The range endpoints are joined to them on that partitioning, and the higher levels
    are built from the block totals, which have far fewer rows.
    """
    sibling_key, stretch_expr = [
        "_stretch",
        *on,
        "_parent",
    ], f"shiftright(_parent, {_STRETCH_BITS}) AS _stretch"
    value_exprs = (f"{expr} AS {name}" for name, (_, expr) in aggregates.items())
    # Both uses of the points share one shuffle only if their filters match, so apply the join's null filter explicitly.
    leaf_blocks = (
        points.selectExpr(
            *on,
            "position AS _block",
            f"shiftright(position, {_FAN_OUT_BITS}) AS _parent",
            *value_exprs,
        )
        .selectExpr("*", stretch_expr)
        .filter(
            " AND ".join(f"{name} IS NOT NULL" for name in (*sibling_key, "_block"))
        )
        .repartition("_stretch", *on)
        .groupBy(*sibling_key, "_block")
        .agg(*reaggregate_columns(**aggregates))
    )
    leaf_runs = _split_into_sibling_runs(ranges.df, "0 AS _shift").selectExpr(
        "* EXCEPT (_parent)", stretch_expr
    )
    partials = leaf_runs.join(
        _with_running_totals(leaf_blocks, sibling_key, aggregates).hint("merge"),
        ["_stretch", *on],
    )
    partials = partials.filter(_IS_UNCOVERED_RUN_BLOCK).drop("_stretch")

    if n_upper_levels := (ranges.metrics["longest"].bit_length() - 1) // _FAN_OUT_BITS:
        levels_expr = f"explode(sequence({_FAN_OUT_BITS}, {_FAN_OUT_BITS * n_upper_levels}, {_FAN_OUT_BITS})) AS _shift"
        first_level_totals = (
            leaf_blocks.groupBy(*sibling_key)
            .agg(*reaggregate_columns(**aggregates))
            .withColumnRenamed("_parent", "_lowest")
        )
        sibling_key = [*on, "_shift", "_parent"]
        blocks = (
            first_level_totals.selectExpr("*", levels_expr)
            .selectExpr("*", f"shiftright(_lowest, _shift - {_FAN_OUT_BITS}) AS _block")
            .selectExpr("*", f"shiftright(_block, {_FAN_OUT_BITS}) AS _parent")
            .groupBy(*sibling_key, "_block")
            .agg(*reaggregate_columns(**aggregates))
        )
        blocks = _with_running_totals(blocks, sibling_key, aggregates)
        runs = replace(
            ranges,
            df=_split_into_sibling_runs(ranges.df, levels_expr),
            rows=2 * n_upper_levels * ranges.rows,
        )
        if runs.is_small():
            upper_partials = blocks.join(runs.side(), sibling_key).filter(
                _IS_UNCOVERED_RUN_BLOCK
            )
        else:
            upper_partials = salted_join(
                runs.df, blocks, sibling_key, condition=_IS_UNCOVERED_RUN_BLOCK
            )
        partials = partials.unionByName(upper_partials)
    total_exprs = (
        f"CASE WHEN {_IS_PREFIX} THEN _prefix_{name} WHEN {_IS_SUFFIX} THEN _suffix_{name} ELSE {name} END AS {name}"
        for name in aggregates
    )
    return partials.selectExpr(
        *(name for name in ranges.df.columns if name not in ("start", "until")),
        *total_exprs,
    )


def _with_running_totals(
    blocks: DataFrame,
    sibling_key: Sequence[str],
    aggregates: dict[str, tuple[str, str]],
) -> DataFrame:
    """Add inclusive prefix and suffix aggregates over each block's siblings, and the next sibling in each direction."""
    for direction, order_by in (("prefix", "_block"), ("suffix", "_block DESC")):
        window_spec = f"PARTITION BY {', '.join(sibling_key)} ORDER BY {order_by}"
        running_total_exprs = (
            f"{function}({name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS _{direction}_{name}"
            for name, (function, _) in aggregates.items()
        )
        blocks = blocks.selectExpr(
            "*",
            f"lead(_block) OVER ({window_spec}) AS _beyond_{direction}",
            *running_total_exprs,
        )
    return blocks


def _split_into_sibling_runs(ranges: DataFrame, levels_expr: str) -> DataFrame:
    """Return, per range and level, the runs ``[_first, _past)`` of blocks that are within the range but whose parent is not."""
    passthrough_columns = [
        name for name in ranges.columns if name not in ("start", "until")
    ]
    bounds = ranges.selectExpr("*", levels_expr).selectExpr(
        *passthrough_columns,
        "_shift",
        "-shiftright(-start, _shift) AS _low",
        "shiftright(until, _shift) AS _high",
        f"-(-_low & -{_FAN_OUT}) AS _inner_low",
        f"greatest(_high & -{_FAN_OUT}, _inner_low) AS _inner_high",
    )
    runs_expr = "stack(2, _low, least(_inner_low, _high), _inner_high, _high) AS (_first, _past)"
    runs = (
        bounds.filter("_low < _high")
        .selectExpr(*passthrough_columns, "_shift", runs_expr)
        .filter("_first < _past")
    )
    return runs.selectExpr("*", f"shiftright(_first, {_FAN_OUT_BITS}) AS _parent")
