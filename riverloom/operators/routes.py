"""Precomputed network routes, used to look up walks without reading links or resolving forks.

Each feature with a link has one row: its branches, the chosen branch, and the next features downstream in
``ahead``. Rows are hash-partitioned by id, so a short walk reads only the partition of its start feature.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from riverloom.operators.network_index import read_partitions, write_partitions
from riverloom.operators.paths import FlowPaths
from riverloom.operators.skew import lookup_join
from riverloom.runtime import (
    CheckpointedTable,
    broadcast_limit,
    read_json,
    save,
    write_json,
)

# Each row lists 2**_DOUBLING_STEPS downstream features, or fewer where the river ends.
_DOUBLING_STEPS = 4


def write_routes(
    branches: CheckpointedTable, divergences: DataFrame, folder: str
) -> None:
    """Write a network's ``branches`` and resolved ``divergences`` to a new folder."""
    resolved = branches.narrowed(divergences).side("hydroid", "chosen_id", "decided_in")
    successors = branches.df.join(resolved, "hydroid", "left").withColumnRenamed(
        "hydroid", "id"
    )
    successors = successors.selectExpr(
        "* EXCEPT (chosen_id)", "coalesce(chosen_id, first_id) AS next_id"
    )
    routes = successors.selectExpr("*", "array(next_id) AS ahead")
    for _ in range(_DOUBLING_STEPS):
        checkpoint = save(routes.selectExpr("*", "element_at(ahead, -1) AS via"))
        continuations = checkpoint.narrowed(
            checkpoint.df.selectExpr("id AS via", "ahead")
        )
        routes = lookup_join(
            checkpoint.df.withColumnRenamed("ahead", "near"),
            continuations,
            "via",
            "left",
        )
        routes = routes.selectExpr(
            *successors.columns, "concat(near, coalesce(ahead, array())) AS ahead"
        )

    # Partition size and count both grow with the square root of the network size.
    n_partitions = math.isqrt(branches.rows) // 20 + 1
    write_partitions(
        routes, f"pmod(xxhash64(id), {n_partitions})", "id", f"{folder}/routes"
    )
    layout = {
        "schema": routes.schema.toDDL(),
        "rows": branches.rows,
        "parts": n_partitions,
        "ahead": 2**_DOUBLING_STEPS,
    }
    write_json(routes.sparkSession, f"{folder}/layout.json", layout)


class RouteStore:
    """Reader for the routes written to ``folder`` by :func:`write_routes`.

    ``branches``, ``divergences`` and ``successors`` match those of the source network.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._layout = read_json(spark, f"{folder}/layout.json")
        self.table = spark.read.schema(f"{self._layout['schema']}, part int").parquet(
            f"{folder}/routes"
        )
        routes = CheckpointedTable(
            self.table, self._layout["rows"], {}, {}, broadcast_limit(spark)
        )
        fork_columns = ("id AS hydroid", "first_id", "second_id")
        self.branches = routes.narrowed(
            self.table.selectExpr(*fork_columns, "n_targets")
        )
        self.successors = routes.narrowed(self.table.select("id", "next_id"))
        forks = self.table.filter("second_id IS NOT NULL")
        self.divergences = forks.selectExpr(
            *fork_columns, "next_id AS chosen_id", "decided_in"
        )

    def ends(self, walks: DataFrame) -> DataFrame:
        """Return ``id, n_steps, end_id`` for distinct ``walks(id, n_steps)`` of at least one step.

        A walk longer than its start's ``ahead`` list continues from the last entry by pointer jumping.
        """
        requests = save(
            walks.selectExpr("bigint(id) AS id", "n_steps"),
            first="min(id)",
            last="max(id)",
            parts=f"collect_set(pmod(xxhash64(id), {self._layout['parts']}))",
        )
        routes = read_partitions(self.table, "id", **requests.metrics).join(
            requests.side("id"), "id", "left_semi"
        )
        max_lookahead = self._layout["ahead"]
        walk_ends = requests.df.join(
            routes.select("id", "ahead"), "id", "left"
        ).selectExpr(
            "id",
            "n_steps",
            "if(ahead IS NULL, id, element_at(ahead, int(least(n_steps, size(ahead))))) AS end_id",
            f"if(size(ahead) = {max_lookahead}, greatest(n_steps - {max_lookahead}, 0), 0) AS rest",
        )
        walk_ends = save(walk_ends, longest="coalesce(max(rest), 0)")
        if not (max_remaining_steps := walk_ends.metrics["longest"]):
            return walk_ends.df.drop("rest")
        return (
            FlowPaths(self.successors, horizon=max_remaining_steps)
            .advance(walk_ends.df, "end_id", "rest")
            .drop("rest")
        )
