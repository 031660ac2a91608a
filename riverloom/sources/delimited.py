"""Read and write RFC 4180 CSV files, preserving every character of string values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from riverloom.operators.skew import with_preceding_aggregates
from riverloom.runtime import CheckpointedTable, aliased_columns, save

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FIELD_PATTERN = r"""(?:"[^"]*+(?:""[^"]*+)*+"|[^",\n]*+)"""


def write_csv(df: DataFrame, path: str) -> None:
    """Write one file per partition, each with a header. Nulls and empty strings are both written as empty fields."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def csv_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    """Return a reader for :func:`write_csv` output. It maps columns by position and does not split files."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True)


def read_raw_csv(
    spark: SparkSession, path: str, columns: Sequence[str], most_lines: int = 1000
) -> DataFrame:
    """Read potentially large or malformed CSV files with a header, mapping the typed ``columns`` by position.

    Files are split across tasks even if values contain line breaks. A line that forms a complete record
    is always parsed as one, so the reader resynchronizes after corrupt input. Other lines are merged only
    if at most ``most_lines`` of them form a complete record. Any remaining lines are parsed individually
    on a best-effort basis. ``broken_line`` holds the raw text of those rows and of rows with a type
    mismatch. Lines are split on LF, so a preceding CR stays in the last field.
    """
    record_predicate = (
        rf"RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(columns) - 1}}}\r?\z'"
    )
    raw_lines = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value",
        f"value {record_predicate} AS is_whole",
    )
    raw_lines = save(raw_lines, fragments="count_if(NOT is_whole)")
    lines = _add_line_numbers(raw_lines.df).filter("line > 0")
    records = lines.filter("is_whole").select("value")
    if raw_lines.metrics["fragments"]:
        fragments = save(lines.filter("NOT is_whole").select("file", "line", "value"))
        multiline_records = _assemble_multiline_records(
            fragments, record_predicate, most_lines
        )
        matched_lines = multiline_records.selectExpr(
            "file", "explode(sequence(first, last)) AS line"
        )
        unmatched_lines = fragments.df.join(
            matched_lines, ["file", "line"], "left_anti"
        ).filter(r"value RLIKE r'\S'")
        records = records.union(multiline_records.select("value")).union(
            unmatched_lines.select("value")
        )
    options = {
        name: str(value)
        for name, value in _CSV_OPTIONS.items()
        if name not in ("header", "lineSep")
    }
    schema = ", ".join([*columns, "broken_line string"])
    parsed_row = F.from_csv(
        "value", schema, options | {"columnNameOfCorruptRecord": "broken_line"}
    )
    return records.select(F.inline(F.array(parsed_row)))


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line``, the zero-based line number: the position in the split plus the line counts of earlier splits."""
    splits = lines.groupBy("file", "split").agg(
        *aliased_columns(first="min(serial)", size="count(1)")
    )
    offsets = save(
        splits.selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY file ORDER BY split) - size - first AS shift",
        )
    )
    with_offsets = lines.join(offsets.side("file", "split", "shift"), ["file", "split"])
    return with_offsets.selectExpr("*", "serial + shift AS line")


def _assemble_multiline_records(
    fragments: CheckpointedTable, record_predicate: str, most_lines: int
) -> DataFrame:
    """Reassemble records that span multiple lines, returning ``file, first, last, value``.

    Only the first and last lines of such a record have an odd number of quotes, so each candidate runs from
    one odd-quoted line to the next. If two candidates share a line, the earlier one takes precedence.
    """
    is_large = not fragments.is_small()
    lines = fragments.df.selectExpr(
        "*", """if(regexp_count(value, '"') % 2 = 1, line, NULL) AS opens"""
    )
    candidate_starts = f"explode(array_compact(array(opens, if(line - opened < {most_lines}, opened, NULL)))) AS first"
    record_text = (
        r"array_join(sort_array(collect_list(struct(line, value))).value, '\n')"
    )
    candidates = (
        with_preceding_aggregates(
            lines, ["file"], ["line"], is_large, opened=("max", "opens")
        )
        .selectExpr("*", candidate_starts)
        .groupBy("file", "first")
        .agg(*aliased_columns(last="max(line)", n_lines="count(1)", value=record_text))
        .filter(f"n_lines = last - first + 1 AND value {record_predicate}")
    )
    numbered = with_preceding_aggregates(
        candidates,
        ["file"],
        ["first"],
        is_large,
        nth=("sum", "1"),
        taken=("max", "last"),
    )
    is_chain_start = "taken IS DISTINCT FROM first"
    chain_start_agg = ("max", f"if({is_chain_start}, coalesce(nth, 0), NULL)")
    chained = with_preceding_aggregates(
        numbered, ["file"], ["first"], is_large, chain=chain_start_agg
    )
    return save(
        chained.filter(f"{is_chain_start} OR (nth - chain) % 2 = 0").select(
            "file", "first", "last", "value"
        )
    ).df
