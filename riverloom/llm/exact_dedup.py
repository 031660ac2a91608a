"""Exact deduplication by most-significant-digit (MSD) radix partitioning, which compares bytes instead of hashes.

All documents start in one bucket. Each pass splits every unresolved bucket by the next radix *digit*, a chunk
of bytes. A bucket is resolved once it holds a single document, or once its texts are fully consumed and
therefore equal. The digit width grows with each pass, since texts with a long common prefix are likely to keep
matching: a megabyte takes four passes. Only the remaining bytes of unresolved buckets enter the next pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverloom.runtime import aliased_columns, save

_PREFIX_GROWTH_FACTOR = 16
_MAX_PREFIX_BYTES = 1 << 30
_KEEP_AGGREGATES = {"largest": "max", "smallest": "min"}


def group_exact_duplicates(
    docs: DataFrame,
    keep: str = "largest",
    text: Column | str = "text",
    carry: Sequence[Column | str] = (),
    first_digit: int = 256,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and the ``carry`` columns for every row of ``docs``.

    Rows are grouped by the UTF-8 bytes of ``text``, which may be a normalizing expression. Each group
    keeps its 'largest' or 'smallest' ``doc_id``. A null text is treated as empty, and texts of any length
    are compared in full. Every row counts towards ``group_size``, so a duplicated row counts twice and both
    copies are ``kept`` if their id is. A row with a null id is kept only if all ids in its group are null.
    Empty input gives empty output, and other columns are ignored. ``first_digit`` is the initial digit
    width in bytes; it affects the execution plan but not the result.
    """
    if keep not in _KEEP_AGGREGATES or first_digit < 1:
        raise ValueError(
            "keep must be 'largest' or 'smallest', and a digit has at least one byte"
        )
    pending = docs.select(
        F.col("doc_id"),
        F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
        F.lit(0).cast("long").alias("bucket"),
        F.coalesce(text, F.lit("")).cast("binary").alias("unread"),
    )
    resolved_dfs, width = [], first_digit
    while True:
        refined = save(
            _refine_buckets(pending, width, _KEEP_AGGREGATES[keep]),
            open="count(unread)",
        )
        resolved_dfs.append(refined.df.filter("unread IS NULL"))
        if not refined.metrics["open"]:
            break
        pending = refined.df.filter("unread IS NOT NULL")
        width = min(width * _PREFIX_GROWTH_FACTOR, _MAX_PREFIX_BYTES)
    groups = reduce(DataFrame.union, resolved_dfs)
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "carried.*"
    ).drop("_")


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "largest", text: Column | str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` whose id :func:`group_exact_duplicates` keeps, preserving all columns.

    Rows that share an id are all kept if any of them is. Only the dropped ids take part in the anti join.
    """
    keep_flags = (
        group_exact_duplicates(docs, keep, text)
        .groupBy("doc_id")
        .agg(*aliased_columns(kept="bool_or(kept)"))
    )
    dropped_ids = save(keep_flags.filter("NOT kept")).side("doc_id")
    return docs.join(
        dropped_ids, docs["doc_id"].eqNullSafe(dropped_ids["doc_id"]), "left_anti"
    )


def _refine_buckets(df: DataFrame, width: int, keep_agg: str) -> DataFrame:
    """Split each bucket by the next ``width`` bytes of its rows. ``unread`` is null where the new bucket is resolved.

    Bucket sizes are computed with partial aggregation, then joined back on a salted key. A bucket is replicated
    only for the salts present in its rows, so even a skewed bucket with a third of all rows spreads over all tasks.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.selectExpr(
        "doc_id",
        "carried",
        "bucket AS parent",
        f"substring(unread, 1, {width}) AS digit",
        f"int(pmod(xxhash64(doc_id), {num_salts})) AS salt",
        f"substring(unread, {width + 1}) AS unread",
    )
    multi_row_buckets = save(
        salted.groupBy("parent", "digit")
        .agg(
            *aliased_columns(
                size="count(1)", stays=f"{keep_agg}(doc_id)", salts="collect_set(salt)"
            )
        )
        .filter("size > 1")
        .selectExpr("*", "monotonically_increasing_id() AS bucket")
    ).df
    salted_buckets = multi_row_buckets.selectExpr(
        "* EXCEPT (salts)", "explode(salts) AS salt"
    )
    return salted.join(
        salted_buckets.hint("merge"), ["salt", "parent", "digit"], "left"
    ).selectExpr(
        "doc_id",
        "carried",
        "bucket",
        "if(size IS NULL, doc_id, stays) AS keep_id",
        "coalesce(size, 1) AS group_size",
        f"if(size > 1 AND length(digit) = {width}, unread, NULL) AS unread",
    )
