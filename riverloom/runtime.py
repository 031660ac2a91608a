"""Session setup, reliable checkpoints and size-checked broadcasts."""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_WORD_BYTES = 8
_OBSERVATION_NAME = "saved"
_checkpoint_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("riverloom")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Graph iterations repeat many short plans, so cache their generated code and keep plan descriptions brief.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Each of these pools starts a new thread per stage until it is full, even when existing threads are idle.
        "spark.sql.broadcastExchange.maxThreadThreshold": "32",
        "spark.sql.shuffleExchange.maxThreadThreshold": "32",
        "spark.sql.resultQueryStage.maxThreadThreshold": "32",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A cluster must name one. A session on one machine may leave it unset, and then gets a folder that
    is removed when the application ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                configured_dir
                or _create_temp_dir(spark, f"file:{tempfile.gettempdir()}", "riverloom")
            )
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in the shared directory. Its contents are deleted when the application exits."""
    return f"{_create_temp_dir(spark, get_shared_dir(spark), 'scratch')}/{name}"


def _create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, path = get_file_system(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def get_file_system(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, which resolves the same way on every node."""
    fs, path = get_file_system(spark, location)
    return fs.makeQualified(path).toString()


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a small JSON file from any Hadoop-compatible file system."""
    fs, path = get_file_system(spark, location)
    with closing(fs.open(path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    fs, path = get_file_system(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(json.dumps(value, indent=1).encode())


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` arguments to aliased columns."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def aggregate_columns(**aggregates: tuple[str, str]) -> list[Column]:
    """Convert ``name=(function, expr)`` arguments to aggregate columns."""
    return aliased_columns(
        **{name: f"{function}({expr})" for name, (function, expr) in aggregates.items()}
    )


def reaggregate_columns(**aggregates: tuple[str, str]) -> list[Column]:
    """Return columns that merge partial aggregates from :func:`aggregate_columns`. Valid for "sum", "min" and "max"."""
    return aliased_columns(
        **{name: f"{function}({name})" for name, (function, _) in aggregates.items()}
    )


@dataclass(frozen=True)
class CheckpointedTable:
    """A checkpointed DataFrame with the size statistics and metrics collected while writing it."""

    df: DataFrame
    rows: int
    variable_bytes: dict[str, int]
    metrics: dict[str, Any]
    broadcast_limit: int

    def is_small(self, *columns: str) -> bool:
        """Return whether the given columns (all by default) fit within the broadcast threshold."""
        columns = columns or tuple(self.df.columns)
        fixed_bytes = self.rows * _WORD_BYTES * (len(columns) + 1)
        return (
            fixed_bytes + sum(self.variable_bytes.get(name, 0) for name in columns)
            <= self.broadcast_limit
        )

    def narrowed(self, df: DataFrame, rows: int | None = None) -> CheckpointedTable:
        """Reuse the size statistics for ``df``, which must be no larger than this table, or than ``rows`` rows if given."""
        return replace(self, df=df, rows=self.rows if rows is None else rows)

    def allowing(self, limit: int) -> CheckpointedTable:
        """Raise the broadcast threshold to at least ``limit`` bytes, unless the session has broadcasts disabled."""
        return (
            replace(self, broadcast_limit=max(self.broadcast_limit, limit))
            if self.broadcast_limit >= 0
            else self
        )

    def side(self, *columns: str, where: str | None = None) -> DataFrame:
        """Select columns (``"name"`` or ``"name AS alias"``) as the lookup side of a join.

        The result gets a broadcast hint only if its measured size is within the threshold. Otherwise
        the join shuffles, and adaptive query execution splits any skewed partitions.
        """
        columns = columns or tuple(self.df.columns)
        lookup_df = (self.df.filter(where) if where else self.df).selectExpr(*columns)
        return (
            F.broadcast(lookup_df)
            if self.is_small(*(c.split()[0] for c in columns))
            else lookup_df
        )


def save(
    df: DataFrame, session: SparkSession | None = None, **metrics: str
) -> CheckpointedTable:
    """Checkpoint ``df`` to the shared directory, computing the given SQL aggregates in the same job.

    The result is bound to ``session``, which defaults to the session of ``df``.
    """
    spark = session or df.sparkSession
    get_shared_dir(spark)
    size_exprs = {
        f.name: sql
        for f in df.schema.fields
        if (sql := _variable_size_expr(_quote_identifier(f.name), f.dataType))
    }
    size_metrics = {"_rows": "count(1)"} | {
        f"_bytes_{name}": f"sum({sql})" for name, sql in size_exprs.items()
    }
    observed_df = df.observe(
        _OBSERVATION_NAME, *aliased_columns(**size_metrics, **metrics)
    )
    checkpointed_df = observed_df.checkpoint()
    metric_values = _read_observed_metrics(observed_df)
    return CheckpointedTable(
        df=_without_size_estimate(checkpointed_df, spark),
        rows=metric_values["_rows"],
        variable_bytes={
            name: metric_values[f"_bytes_{name}"] or 0 for name in size_exprs
        },
        metrics={name: metric_values[name] for name in metrics},
        broadcast_limit=broadcast_limit(spark),
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, which is negative if broadcasts are disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def _read_observed_metrics(executed_df: DataFrame) -> dict[str, Any]:
    """Read metrics directly from the executed plan, since an ``Observation`` would block on a listener event."""
    return json.loads(
        executed_df._jdf.queryExecution()
        .observedMetrics()
        .apply(_OBSERVATION_NAME)
        .json()
    )


def _variable_size_expr(value_expr: str, data_type: DataType) -> str | None:
    """Return SQL for a value's variable-length size in bytes, or None if fixed-width. Maps must be numeric."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"octet_length({value_expr})"
    if isinstance(data_type, MapType):
        return f"{2 * _WORD_BYTES} * (2 + size({value_expr}))"
    if isinstance(data_type, ArrayType):
        fixed_size, nested = (
            f"{_WORD_BYTES}L * (2 + size({value_expr}))",
            _variable_size_expr("item", data_type.elementType),
        )
        return (
            f"aggregate({value_expr}, {fixed_size}, (total, item) -> total + coalesce({nested}, 0))"
            if nested
            else fixed_size
        )
    if isinstance(data_type, StructType):
        nested = (
            _variable_size_expr(
                f"{value_expr}.{_quote_identifier(field.name)}", field.dataType
            )
            for field in data_type
        )
        return " + ".join(
            [
                f"{_WORD_BYTES * (len(data_type) + 1)}L",
                *(f"coalesce({size}, 0)" for size in nested if size),
            ]
        )
    return None


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _without_size_estimate(
    checkpointed_df: DataFrame, spark: SparkSession
) -> DataFrame:
    """Drop the size estimate that a checkpoint inherits from its original plan.

    After an explode the estimate is too low and can trigger an unsafe broadcast. In iterative
    self-joins it is raised to a power on every iteration, until planning takes longer than execution.
    """
    jdf = checkpointed_df._jdf
    rdd = jdf.queryExecution().analyzed().rdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, jdf.schema(), False), spark
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive per-row work if it has fewer input files than there are cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 0 < len(df._jdf.inputFiles()) < n_cores else df


def repartition_by(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition with an explicit partition count so that AQE does not coalesce small, compute-heavy partitions."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *columns)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
