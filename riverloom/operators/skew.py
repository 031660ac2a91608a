"""Joins, running aggregates and id assignment that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverloom.runtime import (
    CheckpointedTable,
    aggregate_columns,
    aliased_columns,
    save,
)

ROWS_PER_SALT = 20_000

# This many salts per shuffle partition spread a key evenly; more would only add replication.
_SALTS_PER_PARTITION = 8

_ID_BUCKETS = 1024
_BLOCKS_PER_SCAN = 50_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: str = "true",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner or left equi-join, salting each hot key of ``left`` across as many tasks as it needs.

    Only the ``right`` rows of hot keys are replicated. The first column of ``left`` determines the
    salt, so it should be unique. ``condition`` is an additional SQL join predicate.

    Every key that would fill an eighth of an average partition is salted. There can be at most
    eight such keys per partition, which bounds the size of the broadcast hot-key list.
    """
    keys = [on] if isinstance(on, str) else list(on)
    max_salts = _SALTS_PER_PARTITION * int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = F.broadcast(
        left.groupBy(*keys)
        .agg(*aliased_columns(_count="count(1)"))
        .filter(f"_count > {rows_per_salt}")
        .orderBy(F.expr("-_count"), *keys)
        .limit(max_salts)
        .selectExpr(
            *(f"{key} AS _hot_{key}" for key in keys),
            f"least(ceil(_count / {rows_per_salt}), {max_salts}) AS _salts",
        )
    )
    is_hot = F.expr(" AND ".join(f"{key} <=> _hot_{key}" for key in keys))
    right_columns = [name for name in right.columns if name not in keys]
    salted_left = left.join(hot_keys, is_hot, "left").selectExpr(
        *left.columns,
        f"pmod(xxhash64({left.columns[0]}), coalesce(_salts, 1)) AS _salt",
    )
    replicated_right = right.join(hot_keys, is_hot, "left").selectExpr(
        *right_columns,
        *(f"{key} AS _key_{key}" for key in keys),
        "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _copy",
    )
    join_condition = " AND ".join(
        [*(f"{key} = _key_{key}" for key in keys), "_salt = _copy", f"({condition})"]
    )
    return salted_left.join(replicated_right, F.expr(join_condition), how).selectExpr(
        *left.columns, *right_columns
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    condition: str = "true",
    pairs_per_task: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner equi-join in which either side, or both, may be skewed.

    The row pairs of a hot key are split into tiles: each side is salted in proportion to its row count and
    replicated for every salt of the other side. As in :func:`salted_join`, the first columns determine the
    salt and the hot-key list is bounded by the number of partitions.
    """
    max_tiles = _SALTS_PER_PARTITION * int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = F.broadcast(
        left.selectExpr(key, "true AS _is_left")
        .union(right.selectExpr(key, "false"))
        .groupBy(key)
        .agg(
            *aliased_columns(
                _lefts="double(count_if(_is_left))", _rights="count_if(NOT _is_left)"
            )
        )
        .filter(f"_lefts * _rights > {pairs_per_task}")
        .orderBy(F.expr("-_lefts * _rights"), key)
        .limit(max_tiles)
        .selectExpr(
            "*",
            f"least(ceil(_lefts * _rights / {pairs_per_task}), {max_tiles}) AS _tiles",
        )
        .selectExpr(
            "*", "least(ceil(sqrt(_tiles * _lefts / _rights)), _tiles) AS _rows"
        )
        .selectExpr(key, "_rows", "_tiles div _rows AS _columns")
    )

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return df.join(hot_keys, key, "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({df.columns[0]}), coalesce({salt_column}s, 1)) AS {salt_column}",
            f"explode(sequence(0L, coalesce({replica_column}s, 1) - 1)) AS {replica_column}",
        )

    pairs = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), [key, "_row", "_column"]
    )
    return pairs.filter(condition).select(
        *left.columns, *(name for name in right.columns if name != key)
    )


def lookup_join(
    df: DataFrame, table: CheckpointedTable, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a checkpointed table, using a broadcast join if it is small and :func:`salted_join` otherwise."""
    if not table.is_small():
        return salted_join(df, table.df, on, how)
    lookup_columns = [name for name in table.df.columns if name not in df.columns]
    return df.join(table.side(), on if isinstance(on, str) else list(on), how).select(
        *df.columns, *lookup_columns
    )


def with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    split: bool = True,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """For each ``name=(function, expression)``, add the expression's sum or max over the group's preceding rows.

    The first row of a group gets null. Rows are range-partitioned, and each range is scanned independently
    and then offset by the preceding ranges, so no task sorts a whole group. Pass ``split=False`` to skip
    the range partitioning for a table that is known to be small.
    """

    def preceding_window_sql(
        function: str,
        expression: str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
    ) -> str:
        window_spec = (
            f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
        )
        return f"{function}({expression}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    if not split:
        return df.selectExpr(
            "*",
            *(
                f"{preceding_window_sql(*spec, group, order)} AS {name}"
                for name, spec in aggregates.items()
            ),
        )

    range_keys = [*group, "_range"]
    partitioned_df = df.repartitionByRange(*map(F.expr, [*group, *order])).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    partitioned_df = save(partitioned_df).df
    offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(*aggregate_columns(**aggregates))
        .selectExpr(
            *range_keys,
            *(
                f"{preceding_window_sql(f, name, group, ['_range'])} AS _{name}"
                for name, (f, _) in aggregates.items()
            ),
        )
        .filter(" OR ".join(f"_{name} IS NOT NULL" for name in aggregates))
    )
    merge_templates = {
        "sum": "coalesce({0} + _{0}, {0}, _{0}) AS {0}",
        "max": "greatest({0}, _{0}) AS {0}",
    }
    # At most one group per range starts in an earlier range, so the offsets are small enough to broadcast.
    return (
        with_preceding_aggregates(
            partitioned_df, range_keys, order, split=False, **aggregates
        )
        .join(F.broadcast(offsets), range_keys, "left")
        .selectExpr(
            *df.columns,
            *(
                merge_templates[function].format(name)
                for name, (function, _) in aggregates.items()
            ),
        )
    )


def with_new_ids(df: DataFrame, key: str, id_column: str, offset: int) -> DataFrame:
    """Assign each row a distinct id greater than ``offset``. ``key`` must be unique.

    Each hash bucket numbers its own residue class, so the ids have gaps but need no global sort,
    and they are deterministic across task retries.
    """
    bucket = f"pmod(xxhash64({key}), {_ID_BUCKETS})"
    rank = f"bigint(row_number() OVER (PARTITION BY {bucket} ORDER BY {key}) - 1)"
    return df.selectExpr(
        "*", f"{offset}L + 1 + {rank} * {_ID_BUCKETS} + {bucket} AS {id_column}"
    )


def find_free_id_offset(used_ids: DataFrame, min_offset: int, n_rows: int) -> int:
    """Return an offset of at least ``min_offset`` at which :func:`with_new_ids` avoids ``used_ids(id)`` for ``n_rows`` rows."""
    block_size = max(n_rows, 1) * _ID_BUCKETS
    while True:
        blocks = used_ids.filter(f"id > {min_offset}L").selectExpr(
            f"(id - {min_offset}L - 1) div {block_size} AS block"
        )
        used_blocks = {
            block
            for (block,) in blocks.distinct().orderBy("block").take(_BLOCKS_PER_SCAN)
        }
        first_free_block = min(set(range(_BLOCKS_PER_SCAN + 1)) - used_blocks)
        min_offset += block_size * first_free_block
        if first_free_block < _BLOCKS_PER_SCAN:
            return min_offset
