"""Pointer-jumping traversal of networks in which every node has at most one successor.

A river with thousands of segments takes a few passes instead of one per segment: each pass self-joins
the table that maps a node to the node n steps downstream (Wyllie, 1979). Only jump targets are carried
into the next pass, and their number shrinks quickly as rivers merge. Together, the jump tables of all
passes support any walk, trace or upstream aggregation with two joins per pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame

from riverloom.runtime import CheckpointedTable, aliased_columns, save

# Jumps per pass. Broadcast joins are nearly free, while a shuffle join costs about as much as a pass.
BROADCAST_JUMPS, SHUFFLED_JUMPS = 12, 4

# The start node of each stride in a window.
_WINDOW_NODES_EXPR = "if(marks IS NULL, array(id), array_prepend(marks, id))"


@dataclass(frozen=True)
class JumpLevel:
    """The jump table of one pass, covering a window of ``jumps`` strides downstream of each ``id``.

    ``marks`` lists the node reached after each stride except the last, and ``reached`` is the node where the
    window ends, after ``steps`` steps. ``goes_on`` is true unless the path has ended or a cycle was detected.
    """

    table: CheckpointedTable
    stride: int
    jumps: int

    @property
    def window(self) -> int:
        return self.stride * self.jumps

    def attach(
        self, df: DataFrame, node_column: str, *columns: str, where: str | None = None
    ) -> DataFrame:
        """Left join ``columns`` of this jump table to ``df`` on ``node_column``. Unmatched rows get nulls."""
        return df.join(
            self.table.side(f"id AS {node_column}", *columns, where=where),
            node_column,
            "left",
        )


class FlowPaths:
    """All paths through ``successors(id, next_id[, weight])``, which may contain cycles.

    A path ends at a node that has no row, a null ``next_id`` or a self-loop. ``weight`` is the cost
    of the step from ``id``. Pass ``jump_tables=False`` if only :attr:`ends` is needed. Pass a
    ``horizon`` if only :meth:`advance` is needed, and for at most that many steps.
    """

    def __init__(
        self,
        successors: DataFrame | CheckpointedTable,
        jump_tables: bool = True,
        horizon: float = float("inf"),
    ):
        self.successors = (
            successors
            if isinstance(successors, CheckpointedTable)
            else save(successors)
        )
        self._weights = ["weight"] if "weight" in self.successors.df.columns else []
        self._jump_tables = jump_tables
        self.levels: list[JumpLevel] = []

        jump_columns = ["id", "reached", "steps", "lowest", *self._weights]
        starts = self.successors.df.selectExpr(
            "id",
            "coalesce(next_id, id) AS reached",
            "if(next_id <> id, 1L, 0L) AS steps",
            "coalesce(next_id, id) AS lowest",
            *(f"if(next_id <> id, {name}, 0) AS {name}" for name in self._weights),
        )
        jump_table = self.successors.narrowed(starts)
        stride = 1
        while True:
            jumps = (
                BROADCAST_JUMPS
                if jump_table.is_small(*jump_columns)
                else SHUFFLED_JUMPS
            )
            chained = self._chain(starts, jump_table.side(*jump_columns), stride, jumps)
            jump_table = save(
                chained, going_on="count_if(goes_on)", cycle_bound="count(cycle_id)"
            )
            self.levels.append(JumpLevel(jump_table, stride, jumps))
            stride *= jumps
            if not jump_table.metrics["going_on"] or stride > horizon:
                break
            jump_targets = jump_table.side("reached AS id", where=f"steps = {stride}")
            if jump_table.is_small(*jump_columns):
                starts = jump_table.df.join(jump_targets, "id", "left_semi")
            else:
                jump_table = save(
                    jump_table.df.selectExpr(*jump_columns).join(
                        jump_targets.distinct(), "id", "left_semi"
                    )
                )
                starts = jump_table.df

    @property
    def has_cycles(self) -> bool:
        return self.levels[-1].table.metrics["cycle_bound"] > 0

    @property
    def steps(self) -> DataFrame:
        """The traversed links as ``id, next_id``, prepared for use in a join."""
        return self.successors.side("id", "next_id", where="next_id <> id")

    @cached_property
    def cycle_nodes(self) -> CheckpointedTable:
        """``id, cycle_id`` for every node on a cycle, where ``cycle_id`` is the lowest id in the cycle."""
        top_table = self.levels[-1].table
        return top_table.narrowed(
            top_table.df.filter("cycle_id IS NOT NULL")
            .selectExpr("reached AS id", "cycle_id")
            .distinct()
        )

    @cached_property
    def ends(self) -> CheckpointedTable:
        """``id, reached, steps, cycle_id[, weight]`` for every node.

        If the path terminates, ``reached`` is its last node and ``cycle_id`` is null. Otherwise ``reached``
        is a node on the cycle, arrived at after every other node of the path has been visited.
        """
        sum_columns = ["steps", *self._weights]
        top_table = self.levels[-1].table
        ends = top_table.narrowed(
            top_table.df.selectExpr("id", "reached", "cycle_id", *sum_columns)
        )
        for level in reversed(self.levels[:-1]):
            remaining_paths = ends.side(
                "id AS reached",
                *(
                    f"{name} AS rest_{name}"
                    for name in ("reached", "cycle_id", *sum_columns)
                ),
            )
            full_paths = level.table.df.join(
                remaining_paths, "reached", "left"
            ).selectExpr(
                "id",
                "if(goes_on, coalesce(rest_reached, reached), reached) AS reached",
                "coalesce(cycle_id, rest_cycle_id) AS cycle_id",
                *(
                    f"{name} + if(goes_on, coalesce(rest_{name}, 0), 0) AS {name}"
                    for name in sum_columns
                ),
            )
            ends = level.table.narrowed(full_paths)
        return ends

    def advance(self, df: DataFrame, node_column: str, steps_expr: str) -> DataFrame:
        """Move ``node_column`` downstream by the number of steps given by the SQL expression ``steps_expr``.

        A walk stops at a terminal node and wraps around a cycle. It takes increasingly long windows while
        they fit, reduces the remaining steps modulo the length of any cycle, and finishes with
        increasingly short strides.
        """
        columns = df.columns

        def update_position(
            walks: DataFrame, target_expr: str, remaining_expr: str, *extra_columns: str
        ) -> DataFrame:
            return walks.selectExpr(
                *(f"{target_expr} AS {c}" if c == node_column else c for c in columns),
                f"{remaining_expr} AS _left",
                *extra_columns,
            )

        df = update_position(df, node_column, f"bigint({steps_expr})")
        for level in self.levels:
            joined = level.attach(
                df,
                node_column,
                "reached AS _to",
                "steps AS _steps",
                "cycle_id AS _cycle",
            )
            remaining_expr = f"if(_left >= _steps, if(_steps = {level.window}, _left - _steps, 0), _left)"
            df = update_position(
                joined,
                f"if(_left >= _steps, _to, {node_column})",
                remaining_expr,
                "if(_left >= _steps, _cycle, NULL) AS _lap",
            )
        if self.has_cycles:
            cycle_lengths = self.cycle_nodes.narrowed(
                self.cycle_nodes.df.groupBy("cycle_id").count()
            )
            with_cycle_length = df.join(
                cycle_lengths.side("cycle_id AS _lap", "count AS _length"),
                "_lap",
                "left",
            )
            df = update_position(
                with_cycle_length, node_column, "coalesce(_left % _length, _left)"
            )
        for level in reversed(self.levels):
            mark_expr = (
                f"get(_marks, int(_left div {level.stride} % {level.jumps}) - 1)"
            )
            joined = level.attach(df, node_column, "marks AS _marks")
            df = update_position(
                joined,
                f"coalesce({mark_expr}, {node_column})",
                f"_left % {level.stride}",
            )
        return df.drop("_left")

    def trace(
        self, starts: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Expand each row of ``starts(id, ...)`` into its downstream path, replacing ``id`` and adding ``step``.

        A path that enters a cycle revisits some nodes before it is truncated. ``keep`` may filter out rows;
        if it drops a node it must also drop all later ones, which are then never generated. Rows passed to
        ``keep`` with the same ``id`` and ``_level`` expand to the same nodes.
        """
        passthrough_columns = [name for name in starts.columns if name != "id"]
        # A path is a sequence of one window per level, and each window expands into windows of the previous level.
        visits = starts.selectExpr(
            *passthrough_columns, "id", "0L AS step", "0 AS _level"
        )
        for level_index, level in enumerate(self.levels[:-1]):
            windows_expr = f"if(_level = {level_index} AND _to IS NOT NULL, array(id, _to), array(id))"
            visits = (
                level.attach(visits, "id", "reached AS _to", where="goes_on")
                .selectExpr(
                    *passthrough_columns,
                    "step",
                    "_level",
                    f"posexplode({windows_expr}) AS (_up, id)",
                )
                .selectExpr(
                    *passthrough_columns,
                    "id",
                    f"step + _up * {level.window}L AS step",
                    "_level + _up AS _level",
                )
            )
        for level_index, level in reversed(list(enumerate(self.levels))):
            strides_expr = f"posexplode(if(_level >= {level_index}, {_WINDOW_NODES_EXPR}, array(id))) AS (_strides, id)"
            visits = keep(
                level.attach(visits, "id", "marks")
                .selectExpr(*passthrough_columns, "step", "_level", strides_expr)
                .selectExpr(
                    *passthrough_columns,
                    "id",
                    f"step + _strides * {level.stride}L AS step",
                    "_level",
                )
            )
        return visits.drop("_level")

    def accumulate(self, values: DataFrame, **aggregates: str) -> DataFrame:
        """Aggregate ``values(id, ...)`` over each node and all of its upstream nodes.

        Aggregates are given as ``column="sum"``, ``"min"`` or ``"max"``. Nodes with no value of their own or upstream
        are omitted. Sums are not valid on :attr:`cycle_nodes`; use :meth:`upstream_totals` to handle cycles.
        Partial aggregation absorbs the fan-in at large confluences.
        """
        merge_aggregates = _build_merge_aggregates(aggregates)
        # A value propagates through one window per level, starting where its window on the previous level ended.
        level_inputs = [values.selectExpr("id", *aggregates)]
        for level in self.levels[:-1]:
            jump_targets = level.table.side("id", "reached", where="goes_on")
            propagated = (
                level_inputs[-1]
                .join(jump_targets, "id")
                .selectExpr("reached AS id", *aggregates)
            )
            is_large = len(level_inputs) == 1 or not level.table.is_small(
                "id", "reached"
            )
            level_inputs.append(
                propagated.groupBy("id").agg(*merge_aggregates)
                if is_large
                else propagated
            )
        # Expand each window into windows of the previous level, and finally into individual nodes.
        totals = None
        for level in reversed(self.levels):
            window_values = (
                level_inputs.pop()
                if totals is None
                else level_inputs.pop().union(totals)
            )
            exploded = level.attach(window_values, "id", "marks").selectExpr(
                f"explode({_WINDOW_NODES_EXPR}) AS id", *aggregates
            )
            totals = exploded.groupBy("id").agg(*merge_aggregates)
        return totals

    def upstream_totals(self, values: DataFrame, **aggregates: str) -> DataFrame:
        """Like :meth:`accumulate`, but nodes on a cycle count each value in their connected component exactly once."""
        totals = self.accumulate(values, **aggregates)
        if not self.has_cycles:
            return totals
        cycle_values = values.join(
            self.ends.side("id", "cycle_id", where="cycle_id IS NOT NULL"), "id"
        )
        component_totals = cycle_values.groupBy("cycle_id").agg(
            *_build_merge_aggregates(aggregates)
        )
        cycle_node_totals = component_totals.join(
            self.cycle_nodes.side(), "cycle_id"
        ).drop("cycle_id")
        return totals.join(self.cycle_nodes.side(), "id", "left_anti").unionByName(
            cycle_node_totals
        )

    def _chain(
        self, starts: DataFrame, onward: DataFrame, stride: int, jumps: int
    ) -> DataFrame:
        """Chain ``jumps`` windows of ``stride`` steps into a single window.

        Finished paths use their own id as the join key to avoid skew on their terminal node. If the last two
        windows have the same lowest id, the path has visited that node twice, and it becomes the ``cycle_id``.
        """
        legs = [f"leg{i}" for i in range(jumps)]
        join_clauses = "".join(
            f" LEFT JOIN {{onward}} {leg}"
            f" ON {leg}.id = if({prev_leg}.steps = {stride}, {prev_leg}.reached, leg0.id) AND {prev_leg}.steps = {stride}"
            for prev_leg, leg in zip(legs, legs[1:])
        )

        def list_leg_columns(column: str, selected_legs: list[str]) -> str:
            return ", ".join(f"{leg}.{column}" for leg in selected_legs)

        def sum_over_legs(column: str) -> str:
            return " + ".join(f"coalesce({leg}.{column}, 0)" for leg in legs)

        last_leg, penultimate_leg = legs[-1], legs[-2]
        columns = [
            "leg0.id",
            f"coalesce({list_leg_columns('reached', legs[::-1])}) AS reached",
            f"least({list_leg_columns('lowest', legs)}) AS lowest",
            f"if({last_leg}.steps = {stride} AND {last_leg}.lowest = {penultimate_leg}.lowest, {last_leg}.lowest, NULL) AS cycle_id",
            *(f"{sum_over_legs(name)} AS {name}" for name in ("steps", *self._weights)),
        ]
        if self._jump_tables:
            full_strides_expr = f"int(({sum_over_legs('steps')}) div {stride})"
            columns.append(
                f"slice(array({list_leg_columns('reached', legs[:-1])}), 1, {full_strides_expr}) AS marks"
            )
        return starts.sparkSession.sql(
            f"""SELECT *, steps = {stride * jumps} AND cycle_id IS NULL AS goes_on
                FROM (SELECT {", ".join(columns)} FROM {{starts}} leg0 {join_clauses})""",
            starts=starts,
            onward=onward,
        )


def _build_merge_aggregates(aggregates: dict[str, str]) -> list[Column]:
    return aliased_columns(
        **{name: f"{function}({name})" for name, function in aggregates.items()}
    )
