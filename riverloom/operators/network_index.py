"""A persisted network index for looking up basins without traversing the graph.

An index is a folder of three Parquet tables, based on the node positions assigned by :mod:`index_build`:

``ranges``
    the position ranges that make up each node's basin, partitioned by a hash of the node id
``nodes``
    the node at each position and its spanning forest link, sorted and partitioned by position
``side_links``
    the links outside the spanning forest, partitioned by the position of their source node

A lookup reads the partitions that contain its outlets, then only the partitions that overlap the matching ranges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverloom.operators import index_build
from riverloom.operators.pieces import partition_network
from riverloom.operators.ranges import RANGE_METRICS, range_join
from riverloom.runtime import (
    CheckpointedTable,
    run_concurrently,
    read_json,
    save,
    write_json,
)

_SCHEMAS = {
    "ranges": "id long, start long, until long, lift long, farthest long, is_tangled boolean",
    "nodes": "id long, next_id long, is_fork boolean, root long, position long, until long, level long",
    "side_links": "position long, from_id long, to_id long",
}

# Small pages let a reader skip most of a file when filtering on a narrow range of the sort column.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


def write_index(links: DataFrame, folder: str) -> None:
    """Write an index of distinct ``links(from_id, to_id)`` to a new folder.

    Self-loops are dropped because they do not affect any basin.
    """
    links = save(links.filter("from_id <> to_id").selectExpr("from_id", "to_id"))
    pieces = partition_network(links)
    forest = index_build.build_shortest_path_forest(pieces)
    numbered = index_build.number_nodes_depth_first(forest, pieces.inner)
    nodes, heads = numbered.nodes, numbered.heads
    positioned_exits = pieces.exits.df.join(
        heads.side("id", "next_id AS kept_id", "position"), "id"
    )
    side_exits = positioned_exits.filter("to_id IS DISTINCT FROM kept_id")
    side_links = side_exits.selectExpr("position", "id AS from_id", "to_id")
    has_side_links = pieces.exits.rows > heads.metrics["linked"]
    side_subtrees = (
        index_build.compute_side_subtrees(forest, numbered, side_exits)
        if has_side_links
        else None
    )

    # Partition size and partition count both scale with the square root of the node count.
    rows_per_partition = max(20 * math.isqrt(nodes.rows), 1024)
    n_partitions = nodes.rows // rows_per_partition + 1

    def write_table(
        name: str, df: DataFrame, partition_expr: str, sort_column: str
    ) -> None:
        write_partitions(df, partition_expr, sort_column, f"{folder}/{name}")

    spark = links.df.sparkSession
    run_concurrently(
        spark,
        partial(
            write_table,
            "ranges",
            index_build.compute_basin_ranges(nodes, side_subtrees),
            f"pmod(xxhash64(id), {n_partitions})",
            "id",
        ),
        partial(
            write_table,
            "nodes",
            nodes.df.drop("top"),
            f"position div {rows_per_partition}",
            "position",
        ),
        partial(
            write_table,
            "side_links",
            side_links,
            f"position div {rows_per_partition}",
            "position",
        ),
    )
    write_json(
        spark,
        f"{folder}/layout.json",
        {"nodes": nodes.rows, "part_rows": rows_per_partition, "parts": n_partitions},
    )


@dataclass(frozen=True)
class BasinRanges:
    """The basins of a set of outlets, as ``ranges(outlet_id, start, until, lift, farthest, is_tangled)``.

    ``nodes`` and ``side_links`` are the slice of the index that covers those ranges. A basin member is
    ``level + lift`` links upstream of its outlet; in an ``is_tangled`` range this is only an upper bound.
    """

    outlets: CheckpointedTable
    ranges: CheckpointedTable
    nodes: CheckpointedTable
    side_links: DataFrame

    def members(self) -> DataFrame:
        """Return the basin members as ``outlet_id, segment_id, depth``, using a single range join."""
        joined = range_join(
            self.nodes.df.selectExpr("position", "id", "level"),
            self.ranges,
            "outlet_id",
            "lift",
        )
        return joined.selectExpr(
            "outlet_id", "id AS segment_id", "int(level + lift) AS depth"
        )

    def split(self, condition: str) -> tuple[DataFrame, BasinRanges]:
        """Return the outlets with any range matching ``condition``, and the basins of the remaining outlets."""
        matched_outlets = self.ranges.side("outlet_id", where=condition)
        remaining_ranges = self.ranges.narrowed(
            self.ranges.df.join(matched_outlets, "outlet_id", "left_anti")
        )
        return self.ranges.df.filter(condition).selectExpr("outlet_id"), replace(
            self, ranges=remaining_ranges
        )


class NetworkIndex:
    """Reader for an index written to ``folder`` by :func:`write_index`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._layout = read_json(spark, f"{folder}/layout.json")
        self.ranges, self.nodes, self._side_links = (
            spark.read.schema(f"{schema}, part int").parquet(f"{folder}/{name}")
            for name, schema in _SCHEMAS.items()
        )

    def basins_of(self, outlets: DataFrame) -> BasinRanges:
        """Look up the basin of each distinct non-null ``outlet_id``. An outlet without links is a single-node basin."""
        n_nodes = self._layout["nodes"]
        rows_per_partition = self._layout["part_rows"]
        requested = save(
            outlets.filter("outlet_id IS NOT NULL")
            .selectExpr("bigint(outlet_id) AS outlet_id")
            .distinct(),
            first="min(outlet_id)",
            last="max(outlet_id)",
            parts=f"collect_set(pmod(xxhash64(outlet_id), {self._layout['parts']}))",
        )
        stored_ranges = read_partitions(
            self.ranges, "id", **requested.metrics
        ).withColumnRenamed("id", "outlet_id")
        joined = requested.df.join(
            stored_ranges.join(requested.side(), "outlet_id", "left_semi"),
            "outlet_id",
            "left",
        )
        # Outlets missing from the index get unique synthetic positions after the last indexed position.
        outlet_ranges = joined.selectExpr(
            "*", f"{n_nodes}L + monotonically_increasing_id() AS spare"
        ).selectExpr(
            "outlet_id",
            "coalesce(start, spare) AS start",
            "coalesce(until, spare + 1) AS until",
            *(f"coalesce({name}, 0) AS {name}" for name in ("lift", "farthest")),
            "is_tangled IS TRUE AS is_tangled",
        )
        is_stored = f"start < {n_nodes}L"
        ranges = save(
            outlet_ranges,
            **RANGE_METRICS,
            first=f"min(if({is_stored}, start, NULL))",
            last=f"max(if({is_stored}, until - 1, NULL))",
            spans=f"collect_set(if({is_stored}, array(start div {rows_per_partition}, (until - 1) div {rows_per_partition}), NULL))",
            farthest="coalesce(max(farthest), 0)",
            tangled="count_if(is_tangled)",
        )
        partitions = sorted(
            {
                partition
                for first, last in ranges.metrics["spans"]
                for partition in range(first, last + 1)
            }
        )
        scan_filters = {
            "first": ranges.metrics["first"],
            "last": ranges.metrics["last"],
            "parts": partitions,
        }
        isolated_nodes = ranges.df.filter(f"NOT {is_stored}").selectExpr(
            "outlet_id",
            "NULL AS next_id",
            "false AS is_fork",
            "start AS root",
            "start",
            "until",
            "0 AS level",
        )
        nodes = read_partitions(self.nodes, "position", **scan_filters).union(
            isolated_nodes
        )
        nodes = replace(
            ranges,
            df=nodes,
            rows=len(partitions) * rows_per_partition + requested.rows,
            metrics={},
        )
        return BasinRanges(
            requested,
            ranges,
            nodes,
            read_partitions(self._side_links, "position", **scan_filters).drop(
                "position"
            ),
        )


def write_partitions(
    df: DataFrame, partition_expr: str, sort_column: str, folder: str
) -> None:
    """Write ``df`` as Parquet, with one sorted partition per value of the SQL expression ``partition_expr``."""
    partitioned = (
        df.selectExpr("*", f"{partition_expr} AS part")
        .repartition("part")
        .sortWithinPartitions("part", sort_column)
    )
    partitioned.write.options(**_PARQUET_PAGE_OPTIONS).partitionBy("part").parquet(
        folder
    )


def read_partitions(
    table: DataFrame,
    sort_column: str,
    first: int | None,
    last: int | None,
    parts: list[int],
) -> DataFrame:
    """Read the rows of partitions ``parts`` whose ``sort_column`` is between ``first`` and ``last``, inclusive.

    Both filters are pushed down to the scan.
    """
    pruned = table.filter(f"part IN ({', '.join(map(str, [-1, *parts]))})")
    return pruned.filter(F.col(sort_column).between(first, last)).drop("part")
