"""Selects one branch at every fork using a bounded look-ahead."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from riverloom.operators.paths import FlowPaths
from riverloom.runtime import CheckpointedTable, aliased_columns, save

# Pickle this module by value so the Arrow UDF runs on executors that don't have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOOK_AHEAD = 3

_PASSES_PER_BATCH = 3

# Forks still unresolved after this many batches belong to long dependency chains, which are then resolved in chunks.
_PLAIN_BATCHES = 4

# The reachability search deduplicates its nodes after every leg of _STEPS_PER_LEG steps.
_STEPS_PER_LEG = 4
_LEGS_PER_PASS = 3
_SEARCH_PASSES = 3

_FORK_COLUMNS = ("hydroid", "first_id", "second_id")
_CHOICE_EXPRS = (
    "coalesce(chosen_id, first_id) AS chosen_id",
    "nullif(abs(outcome), 0) AS decided_in",
)

# A fork's `ahead` map includes the fork itself, so its own choice appears there one pass after it is resolved.
_IS_NEWLY_RESOLVED = "outcome IS NOT NULL AND ahead[hydroid] IS NULL"


def get_first_two_branches(links: DataFrame) -> DataFrame:
    """Return each source's ``n_targets`` and first two targets by ``delta`` and id. ``second_id`` is null for non-forks."""
    ranked = links.selectExpr(
        "from_id AS hydroid",
        "to_id",
        "row_number() OVER (PARTITION BY from_id ORDER BY delta, to_id) AS place",
    )
    first_sql, second_sql = (f"max(if(place = {rank}, to_id, NULL))" for rank in (1, 2))
    return ranked.groupBy("hydroid").agg(
        *aliased_columns(
            first_id=first_sql, second_id=second_sql, n_targets="int(count(1))"
        )
    )


def find_reachable_branches(
    branches: CheckpointedTable,
    walks: DataFrame,
    max_steps: int,
    look_ahead: int = LOOK_AHEAD,
) -> CheckpointedTable:
    """Filter ``branches`` to those needed to evaluate ``walks(id, n_steps)`` of at most ``max_steps`` steps.

    These are the nodes a walk can reach through either branch, plus those in the look-ahead of any fork
    among them. If long walks or a long chain of forks would make the search more expensive than
    resolving the whole network, all ``branches`` are returned.
    """
    if max_steps > _STEPS_PER_LEG * _LEGS_PER_PASS * _SEARCH_PASSES:
        return branches
    branch_lookup = branches.side("hydroid", "first_id", "second_id")
    remaining_steps_sql = (
        f"if(second_id IS NULL, steps - 1, greatest(steps - 1, {look_ahead}))"
    )
    next_rows_sql = ", ".join(
        f"if(done, NULL, {branch}), {remaining_steps_sql}, false"
        for branch in ("first_id", "second_id")
    )
    nodes = walks.selectExpr("id AS hydroid", "n_steps AS steps", "false AS done")
    for _ in range(_SEARCH_PASSES):
        for _ in range(_LEGS_PER_PASS):
            for _ in range(_STEPS_PER_LEG):
                nodes = (
                    nodes.join(branch_lookup, "hydroid", "left")
                    .selectExpr(
                        f"stack(3, hydroid, steps, true, {next_rows_sql}) AS (hydroid, steps, done)"
                    )
                    .filter("hydroid IS NOT NULL AND steps > 0")
                )
            nodes = nodes.groupBy("hydroid").agg(
                *aliased_columns(most="max(2 * steps + int(done))")
            )
            nodes = nodes.selectExpr(
                "hydroid", "most div 2 AS steps", "most % 2 = 1 AS done"
            )
        reachable = save(nodes, open="count_if(NOT done)")
        if not reachable.metrics["open"]:
            return save(
                branches.df.join(reachable.side("hydroid"), "hydroid", "left_semi")
            )
        nodes = reachable.df
    return branches


def resolve_divergences(
    branches: CheckpointedTable, look_ahead: int = LOOK_AHEAD
) -> DataFrame:
    """At each fork, select the branch that the other one flows into, defaulting to the first.

    Both branches are traversed in lockstep for ``look_ahead`` steps, and ``decided_in`` is the step at
    which one reached a node the other had already visited. Traversing another fork requires that
    fork's choice, so each pass resolves the forks with no pending dependencies. If a pass resolves
    none, the remaining forks are blocked by a circular dependency and default to their first branch.
    """
    lookahead_nodes = _get_lookahead_nodes(branches, look_ahead)
    resolved_batches = []
    while True:
        # Repartition once so that all passes in a batch reuse the same shuffle of the unresolved forks.
        nodes_by_fork = lookahead_nodes.repartition("hydroid")
        outcomes = _look_ahead(nodes_by_fork, look_ahead)
        for _ in range(_PASSES_PER_BATCH - 1):
            outcomes = _look_ahead(
                _apply_branch_choices(nodes_by_fork, branches.narrowed(outcomes)),
                look_ahead,
            )
        batch_result = save(
            outcomes,
            waiting="count_if(outcome IS NULL)",
            just_settled=f"count_if({_IS_NEWLY_RESOLVED})",
        )
        if (
            not batch_result.metrics["waiting"]
            or not batch_result.metrics["just_settled"]
        ):
            break
        resolved_batches.append(batch_result.df.filter("outcome IS NOT NULL"))
        unresolved = batch_result.df.filter("outcome IS NULL").selectExpr(
            *_FORK_COLUMNS, "explode(ahead) AS (node, next_id)"
        )
        lookahead_nodes = _apply_branch_choices(unresolved, batch_result)
        if len(resolved_batches) >= _PLAIN_BATCHES:
            lookahead_nodes = _apply_branch_choices(
                lookahead_nodes,
                save(
                    _resolve_fork_chains(
                        save(_look_ahead(lookahead_nodes, look_ahead)).df, look_ahead
                    )
                ),
            )
    return reduce(DataFrame.union, resolved_batches, batch_result.df).selectExpr(
        *_FORK_COLUMNS, *_CHOICE_EXPRS
    )


def choose_branches(
    pairs: DataFrame, successors: CheckpointedTable, look_ahead: int = LOOK_AHEAD
) -> DataFrame:
    """Apply the look-ahead rule to arbitrary ``pairs(first_id, second_id)``, given resolved ``successors(id, next_id)``."""
    successor_lookup = successors.side("id AS node", "next_id")
    nodes = pairs.selectExpr(
        "0L AS hydroid",
        "first_id",
        "second_id",
        "explode(array(first_id, second_id)) AS node",
    )
    for _ in range(look_ahead):
        lookahead_nodes = nodes.join(successor_lookup, "node", "left").selectExpr(
            *_FORK_COLUMNS, "node", "coalesce(next_id, node) AS next_id"
        )
        nodes = lookahead_nodes.selectExpr(
            *_FORK_COLUMNS, "explode(array(node, next_id)) AS node"
        )
    return _look_ahead(lookahead_nodes, look_ahead).selectExpr(
        "first_id", "second_id", *_CHOICE_EXPRS
    )


def _resolve_fork_chains(forks: DataFrame, look_ahead: int) -> DataFrame:
    """Return ``hydroid, chosen_id`` for the forks whose dependencies all fall in the same Arrow batch.

    Sorting the forks by position in their dependency chain puts thousands of consecutive ones in one batch.
    """
    dependency_sql = "array_min(map_keys(map_filter(ahead, (node, next_id) -> next_id IS NULL AND node <> hydroid)))"
    chain_positions = FlowPaths(
        forks.selectExpr("hydroid AS id", f"{dependency_sql} AS next_id"),
        jump_tables=False,
    ).ends
    positioned_forks = forks.join(
        chain_positions.side("id AS hydroid", "reached", "steps"), "hydroid"
    )
    sorted_forks = positioned_forks.orderBy("reached", "steps", "hydroid").select(
        *_FORK_COLUMNS, "ahead"
    )
    return sorted_forks.mapInArrow(
        partial(_settle, look_ahead), "hydroid long, chosen_id long"
    )


def _settle(
    look_ahead: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        choices, dependents, worklist = {}, defaultdict(list), batch.to_pylist()
        while worklist:
            fork = worklist.pop()
            successors = {
                node: choices.get(node, next_id) for node, next_id in fork["ahead"]
            }
            first_path = [fork["first_id"]]
            second_path = [fork["second_id"]]
            while fork["hydroid"] not in choices:
                first_next = successors[first_path[-1]]
                second_next = successors[second_path[-1]]
                if first_next is None or second_next is None:
                    dependents[
                        first_path[-1] if first_next is None else second_path[-1]
                    ].append(fork)
                    break
                if (
                    second_next in first_path
                    or first_next in second_path
                    or len(first_path) == look_ahead
                ):
                    choices[fork["hydroid"]] = (
                        second_path[0]
                        if first_next in second_path and second_next not in first_path
                        else first_path[0]
                    )
                    worklist += dependents.pop(fork["hydroid"], [])
                first_path.append(first_next)
                second_path.append(second_next)
        columns = [
            pa.array(values, pa.int64())
            for values in (choices.keys(), choices.values())
        ]
        yield pa.record_batch(columns, ["hydroid", "chosen_id"])


def _apply_branch_choices(
    lookahead_nodes: DataFrame, outcomes: CheckpointedTable
) -> DataFrame:
    choices = outcomes.side("hydroid AS node", "chosen_id")
    return lookahead_nodes.join(choices, "node", "left").selectExpr(
        *_FORK_COLUMNS, "node", "coalesce(next_id, chosen_id) AS next_id"
    )


def _get_lookahead_nodes(branches: CheckpointedTable, look_ahead: int) -> DataFrame:
    """Return the nodes in each fork's look-ahead with their successors, which are null for nodes that are forks."""
    branch_lookup = branches.side(
        "hydroid AS node", "first_id AS one", "second_id AS other"
    )
    forks = branches.df.filter("second_id IS NOT NULL")
    nodes = forks.selectExpr(
        *_FORK_COLUMNS, "explode(array(first_id, second_id)) AS node"
    )
    for _ in range(look_ahead - 1):
        nodes = nodes.join(branch_lookup, "node", "left").selectExpr(
            *_FORK_COLUMNS, "explode(array(node, one, other)) AS node"
        )
        nodes = nodes.filter("node IS NOT NULL")
    lookahead_nodes = nodes.join(branch_lookup, "node", "left").selectExpr(
        *_FORK_COLUMNS,
        "node",
        "if(other IS NULL, coalesce(one, node), NULL) AS next_id",
    )
    return lookahead_nodes.union(forks.selectExpr(*_FORK_COLUMNS, "hydroid", "NULL"))


def _look_ahead(lookahead_nodes: DataFrame, look_ahead: int) -> DataFrame:
    """Compute each fork's ``outcome``: +k or -k if its first or second branch is selected at step k, 0 for a tie.

    ``outcome`` and ``chosen_id`` are null while a step depends on an unresolved fork.
    """
    first_path = ["first_id"]
    second_path = ["second_id"]
    step_exprs = []
    when_clauses = []
    for step in range(1, look_ahead + 1):
        first_col = f"first_{step}"
        second_col = f"second_{step}"
        step_exprs += [
            f"ahead[{first_path[-1]}] AS {first_col}",
            f"ahead[{second_path[-1]}] AS {second_col}",
        ]
        when_clauses += [
            f"WHEN {first_col} IS NULL OR {second_col} IS NULL THEN NULL",
            f"WHEN {second_col} IN ({', '.join(first_path)}) THEN {step}",
            f"WHEN {first_col} IN ({', '.join(second_path)}) THEN {-step}",
        ]
        first_path.append(first_col)
        second_path.append(second_col)
    return (
        lookahead_nodes.groupBy(*_FORK_COLUMNS)
        .agg(
            *aliased_columns(
                ahead="map_from_entries(collect_set(struct(node, next_id)))"
            )
        )
        .selectExpr(
            "*", *step_exprs, f"CASE {' '.join(when_clauses)} ELSE 0 END AS outcome"
        )
        .selectExpr(*_FORK_COLUMNS, "ahead", "outcome")
        .selectExpr(
            "*",
            "CASE WHEN outcome < 0 THEN second_id WHEN outcome >= 0 THEN first_id END AS chosen_id",
        )
    )
