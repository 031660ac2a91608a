"""Shortest paths through a branching graph, in a number of iterations logarithmic in the path length."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverloom.runtime import CheckpointedTable, aliased_columns, save

# A route's score is cost * _LINK_RANGE + its link count, so a single min() orders by both.
_LINK_RANGE = 2**31
_LINK_COUNT_SQL = f"pmod(score, {_LINK_RANGE})"

# An iteration chains more than two legs only if the output cannot exceed _MAX_CHAINED_ROWS rows.
_MAX_CHAINED_JOINS = 8
_MAX_CHAINED_ROWS = 10_000_000

# Path doubling is abandoned once the number of open (unfinished) walks per edge exceeds this.
_WALKS_PER_STEP = 3

# Prunes the routes and walks that cannot be part of the result.
_RouteSelector = Callable[[DataFrame], DataFrame]


def shortest_paths(
    links: DataFrame,
    goals: DataFrame,
    max_cost: int | None = None,
    nearest_only: bool = False,
) -> CheckpointedTable:
    """Find the minimum cost from every node to every reachable goal.

    ``links(id, next_id, cost)`` are the edges, and ``goals(id, goal_id, cost)`` are the final edges to each goal.
    Costs are integers and may be negative if the graph is acyclic. With ``nearest_only``, only each node's
    nearest goal is kept, breaking ties by lowest ``goal_id``. The result has the columns
    ``id, goal_id, cost`` and the metric ``highest_cost``.

    Path doubling is fastest when branches rejoin quickly. Long runs of forks make the walks fan out, so
    the search falls back to node contraction until few enough nodes remain. Both give the same routes.
    """
    select_best = partial(
        _select_best_routes, max_cost=max_cost, nearest_only=nearest_only
    )
    edges = links.selectExpr("id", "next_id AS goal_id", "false AS done", "cost")
    graph = edges.union(goals.selectExpr("id", "goal_id", "true", "cost"))
    table = _save_walks(
        graph.selectExpr("*", f"cost * {_LINK_RANGE} + int(NOT done) AS score"),
        select_best,
    )
    max_open_walks = _WALKS_PER_STEP * table.metrics["open"]
    routes = _solve_by_doubling(table, select_best, max_open_walks)
    if routes is None:
        routes = _solve_by_contraction(table.df, select_best, max_open_walks)
    costs = routes.selectExpr(
        "id", "goal_id", f"(score - {_LINK_COUNT_SQL}) div {_LINK_RANGE} AS cost"
    )
    return save(costs, highest_cost="coalesce(max(cost), 0)")


def _select_best_routes(
    routes: DataFrame, max_cost: int | None, nearest_only: bool
) -> DataFrame:
    if max_cost is not None:
        routes = routes.filter(f"score < {(max_cost + 1) * _LINK_RANGE}")
    if not nearest_only:
        return routes.groupBy("id", "goal_id", "done").agg(
            *aliased_columns(score="min(score)")
        )
    candidates = routes.groupBy("id", "done", F.expr("if(done, NULL, goal_id)"))
    best_routes = candidates.agg(
        *aliased_columns(
            first=f"min(struct(score - {_LINK_COUNT_SQL}, goal_id, score))"
        )
    )
    return best_routes.select("id", "first.goal_id", "done", "first.score")


def _save_walks(routes: DataFrame, select_best: _RouteSelector) -> CheckpointedTable:
    max_links_sql = f"coalesce(max(if(done, {_LINK_COUNT_SQL}, NULL)), -1)"
    return save(
        select_best(routes), open="count_if(NOT done)", most_links=max_links_sql
    )


def _solve_by_doubling(
    table: CheckpointedTable,
    select_best: _RouteSelector,
    max_open_walks: float = math.inf,
) -> DataFrame | None:
    """Find the finished routes by path doubling, or return None once open walks exceed ``max_open_walks``.

    Each table holds the finished routes with fewer than n links and the open walks with exactly n.
    Self-joining it multiplies n, and is only done for the nodes where open walks end. Once no best
    route needs all n - 1 links, the last table is complete and is used to complete the earlier ones.
    """
    walk_length, previous_tables = 1, []
    while table.metrics["open"] and table.metrics["most_links"] == walk_length - 1:
        if table.metrics["open"] > max_open_walks:
            return None
        first_legs = table.df
        num_legs = _max_joins_for_fanout(table)
        if walk_length > 1:
            previous_tables.append(table)
            first_legs = first_legs.join(
                table.side("goal_id AS id", where="NOT done"), "id", "left_semi"
            )
        table = _save_walks(_chain(first_legs, table.side(), num_legs), select_best)
        walk_length = walk_length * num_legs

    routes = table.df.filter("done")
    for table in reversed(previous_tables):
        routes = _complete_routes(table, routes, select_best)
    return routes


def _complete_routes(
    table: CheckpointedTable, routes: DataFrame, select_best: _RouteSelector
) -> DataFrame:
    """Extend the open walks in ``table`` with the finished ``routes`` and return the best routes for its nodes."""
    open_walks = table.side(
        "id AS start", "goal_id AS id", "score AS lead", where="NOT done"
    )
    extended = routes.join(open_walks, "id").selectExpr(
        "start AS id", "goal_id", "done", "lead + score AS score"
    )
    return select_best(extended.unionByName(table.df.filter("done")))


def _solve_by_contraction(
    graph: DataFrame, select_best: _RouteSelector, max_open_walks: int
) -> DataFrame:
    """Replace nodes with minimum-cost shortcuts, solve the remaining graph, then route those nodes in reverse order.

    Each iteration contracts the nodes with a lower degree than all their neighbours, so no two are adjacent
    and it adds about as many shortcuts as it removes edges. Contraction stops when the number of
    remaining node pairs is at most ``max_open_walks``.
    """
    contracted_levels: list[CheckpointedTable] = []
    while True:
        table = save(select_best(graph.filter("done OR id <> goal_id")))
        edges = table.df.filter("NOT done")
        adjacency = edges.selectExpr(
            "stack(2, id, goal_id, goal_id, id) AS (id, neighbour)"
        )
        ranks = table.narrowed(
            adjacency.groupBy("id").agg(
                *aliased_columns(rank=_contraction_order_sql(len(contracted_levels)))
            )
        )
        nodes = save(
            adjacency.join(ranks.side("id AS neighbour", "rank"), "neighbour")
            .groupBy("id")
            .agg(
                *aliased_columns(
                    is_taken=f"{_contraction_order_sql(len(contracted_levels))} < min(rank)"
                )
            )
        )
        if nodes.rows**2 <= max_open_walks:
            break
        contracted_ids = nodes.side("id", where="is_taken")
        outgoing_edges = table.narrowed(
            table.df.join(contracted_ids, "id", "left_semi")
        )
        next_hops = outgoing_edges.side(
            "id AS via",
            "goal_id AS next_goal",
            "done AS next_done",
            "score AS next_score",
        )
        graph = (
            table.df.join(contracted_ids, "id", "left_anti")
            .join(
                nodes.side("id AS passed", where="is_taken"),
                F.expr("goal_id = passed AND NOT done"),
                "left",
            )
            .join(next_hops, F.expr("goal_id = via AND NOT done"), "left")
            .filter("passed IS NULL OR via IS NOT NULL")
            .selectExpr(
                "id",
                "coalesce(next_goal, goal_id) AS goal_id",
                "coalesce(next_done, done) AS done",
                "score + coalesce(next_score, 0) AS score",
            )
        )
        contracted_levels.append(outgoing_edges)

    core_edges = table.df.selectExpr(
        "* EXCEPT (score)", f"score - {_LINK_COUNT_SQL} + int(NOT done) AS score"
    )
    routes = [
        save(_solve_by_doubling(_save_walks(core_edges, select_best), select_best)).df
    ]
    for outgoing_edges in reversed(contracted_levels):
        routes.append(
            save(
                _complete_routes(
                    outgoing_edges, reduce(DataFrame.unionByName, routes), select_best
                )
            ).df
        )
    return reduce(DataFrame.unionByName, routes)


def _contraction_order_sql(seed: int) -> str:
    """Return SQL that ranks grouped nodes by approximate degree, breaking ties with a seeded hash."""
    return f"shiftleft(bigint(log(4, count(1) / 2)), 48) + shiftrightunsigned(xxhash64(id, {seed}), 16)"


def _max_joins_for_fanout(table: CheckpointedTable) -> int:
    """Return how many legs to chain, assuming each join multiplies the row count by the maximum out-degree."""
    if not table.is_small():
        return 2
    per_node = table.df.groupBy("id").agg(
        *aliased_columns(walks="count_if(NOT done)", routes="count(1)")
    )
    max_walks, max_routes = per_node.selectExpr("max(walks)", "max(routes)").collect()[
        0
    ]
    allowed_counts = (
        n
        for n in range(_MAX_CHAINED_JOINS, 2, -1)
        if table.metrics["open"] * max_walks ** (n - 2) * max_routes
        <= _MAX_CHAINED_ROWS
    )
    return next(allowed_counts, 2)


def _chain(first_legs: DataFrame, next_legs: DataFrame, num_legs: int) -> DataFrame:
    """Extend each open walk until it finishes or has ``num_legs`` legs. Walks that hit a dead end are dropped."""
    aliases = [f"leg{i}" for i in range(num_legs)]
    joins_sql = "".join(
        f" LEFT JOIN {{onward}} {alias}"
        f" ON {alias}.id = if(NOT {prev_alias}.done, {prev_alias}.goal_id, leg0.id) AND NOT {prev_alias}.done"
        for prev_alias, alias in zip(aliases, aliases[1:])
    )
    goal_sql, done_sql = (
        f"coalesce({', '.join(f'{alias}.{name}' for alias in reversed(aliases))})"
        for name in ("goal_id", "done")
    )
    score_sql = " + ".join(f"coalesce({alias}.score, 0)" for alias in aliases)
    return first_legs.sparkSession.sql(
        f"""SELECT leg0.id, {goal_sql} AS goal_id, {done_sql} AS done, {score_sql} AS score
            FROM {{starts}} leg0 {joins_sql} WHERE {done_sql} OR {aliases[-1]}.id IS NOT NULL""",
        starts=first_legs,
        onward=next_legs,
    )
