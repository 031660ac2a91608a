"""Helpers for reading operator metrics from an executed physical plan."""


def collect_operator_metrics(df):
    """Execute ``df`` and return each physical operator's name, scan path (if any) and metrics."""
    df.collect()
    return _get_plan_operators(df)


def _get_plan_operators(df):
    stack = [df._jdf.queryExecution().executedPlan()]
    operators = []
    while stack:
        node = stack.pop()
        node_type, metrics = node.getClass().getSimpleName(), node.metrics()
        metric_names = ("numOutputRows", "numFiles", "dataSize")
        values = {
            name: metrics.apply(name).value()
            for name in metric_names
            if metrics.contains(name)
        }
        operators.append(
            (
                node_type,
                (
                    node.relation().location().rootPaths().mkString()
                    if "numFiles" in values
                    else ""
                ),
                values,
            )
        )
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return operators


def measure_max_output_rows(df):
    """Execute ``df`` and return the maximum output row count of any operator."""
    return max(
        metrics.get("numOutputRows", 0)
        for _, _, metrics in collect_operator_metrics(df)
    )


def get_shuffle_bytes(df):
    """Return the uncompressed size in bytes of each shuffle. ``df`` must already have been executed."""
    return [
        metrics["dataSize"]
        for name, _, metrics in _get_plan_operators(df)
        if name == "ShuffleExchangeExec"
    ]


def measure_scan(df, folder_name):
    """Execute ``df`` and return the maximum file and row counts across scans of folders named ``folder_name``."""
    scans = [
        metrics
        for _, path, metrics in collect_operator_metrics(df)
        if path.endswith(f"/{folder_name}")
    ]
    return max(scan["numFiles"] for scan in scans), max(
        scan["numOutputRows"] for scan in scans
    )
