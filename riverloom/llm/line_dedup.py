"""Deduplicates runs of lines by winnowing line hashes (Schleimer et al., 2003).

Each window of ``min_lines`` lines is fingerprinted by its minimum hash over ``gram_lines`` consecutive
lines, so identical runs share a fingerprint. Only duplicate fingerprints are joined to earlier positions
and extended in both directions. The implementation uses only built-in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverloom.operators.skew import lookup_join
from riverloom.runtime import aliased_columns, save, ensure_parallelism

_SPLIT_LINES_SQL = r"split({}, '\n')"
_TRIM_SQL = r"btrim({}, ' \t\r')"
_NON_BLANK_INDEXES_SQL = (
    f"filter(sequence(0, size(lines) - 1), i -> {_TRIM_SQL.format('lines[i]')} <> '')"
)


def winnow(docs: DataFrame, min_lines: int = 3, gram_lines: int = 2) -> DataFrame:
    """Return each document's winnowing fingerprints as ``doc_id, position, fingerprint, before, after``.

    Positions index non-blank lines only. ``before`` and ``after`` hold the hashes of up to
    ``min_lines - gram_lines`` context lines on each side of the fingerprint, nearest first.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be from 1 to min_lines")
    context_lines = min_lines - gram_lines
    trimmed_lines_sql = f"array_remove(transform({_SPLIT_LINES_SQL.format('text')}, line -> {_TRIM_SQL.format('line')}), '')"
    ngrams_sql = (
        f"transform(hashes, (hash, i) -> xxhash64(slice(hashes, i + 1, {gram_lines})))"
    )
    window_sql = f"slice(grams, i + 1, {context_lines + 1})"
    argmin_sql = f"i + int(array_position({window_sql}, array_min({window_sql}))) - 1"
    positions_sql = f"array_distinct(transform(sequence(0, size(grams) - {min_lines}), i -> {argmin_sql}))"
    return (
        ensure_parallelism(docs.filter("doc_id IS NOT NULL").select("doc_id", "text"))
        .selectExpr(
            "doc_id",
            f"transform({trimmed_lines_sql}, line -> xxhash64(line)) AS hashes",
        )
        .selectExpr("*", f"{ngrams_sql} AS grams")
        .selectExpr(
            "*",
            f"explode(if(size(hashes) >= {min_lines}, {positions_sql}, NULL)) AS position",
        )
        .selectExpr(
            "doc_id",
            "position",
            "grams[position] AS fingerprint",
            f"reverse(slice(hashes, greatest(position - {context_lines}, 0) + 1, least(position, {context_lines}))) AS before",
            f"slice(hashes, position + {gram_lines} + 1, {context_lines}) AS after",
        )
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, gram_lines: int = 2
) -> DataFrame:
    """Return previously seen runs of non-blank lines as ``doc_id, first, last, source_doc_id, source_first``.

    A passage with a single source yields one row, regardless of its length. Runs with different
    sources may overlap, and together they cover every repeated run of at least ``min_lines`` lines.
    To avoid an all-pairs join per fingerprint, each position is joined only to the earliest position
    with the same context, once for each possible window offset. This finds the same duplicate lines.
    """
    context_lines = min_lines - gram_lines
    fingerprints_df = save(winnow(docs, min_lines, gram_lines)).df
    duplicate_fingerprints = save(
        fingerprints_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    seeds_df = save(
        lookup_join(fingerprints_df, duplicate_fingerprints, "fingerprint")
        .selectExpr("*", f"explode(sequence(0, {context_lines})) AS lead")
        .filter(f"size(before) >= lead AND size(after) >= {context_lines} - lead")
        .selectExpr(
            "doc_id",
            "position",
            "before",
            "after",
            "fingerprint",
            f"xxhash64(lead, slice(before, 1, lead), slice(after, 1, {context_lines} - lead)) AS surroundings",
        )
    ).df
    join_keys = ["fingerprint", "surroundings"]
    first_occurrences = save(
        seeds_df.groupBy(*join_keys)
        .agg(
            *aliased_columns(
                source="min(struct(doc_id, position, before, after))", places="count(1)"
            )
        )
        .filter("places > 1")
        .selectExpr(
            *join_keys,
            *(
                f"source.{name} AS source_{name}"
                for name in ("doc_id", "position", "before", "after")
            ),
        )
    )
    return _chain_matches(
        lookup_join(seeds_df, first_occurrences, join_keys)
        .filter("doc_id <> source_doc_id OR position <> source_position")
        .selectExpr(
            "*",
            f"{_match_length_sql('before')} AS backward",
            f"{_match_length_sql('after')} AS forward",
        )
        .filter(f"backward + forward >= {context_lines}")
        .selectExpr(
            "doc_id",
            "position - backward AS first",
            f"position + {gram_lines - 1} + forward AS last",
            "source_doc_id",
            "source_position - position AS shift",
        )
    )


def _chain_matches(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches that have the same source document and offset."""
    group_keys = ["doc_id", "source_doc_id", "shift"]
    window_spec = f"PARTITION BY {', '.join(group_keys)} ORDER BY first, last"
    previous_end_sql = f"max(last) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        matches_df.repartition("doc_id")
        .selectExpr("*", f"if(first <= {previous_end_sql} + 1, NULL, first) AS opens")
        .selectExpr("*", f"max(opens) OVER ({window_spec}) AS start")
        .groupBy(*group_keys, "start")
        .agg(*aliased_columns(last="max(last)"))
        .selectExpr(
            "doc_id",
            "start AS first",
            "last",
            "source_doc_id",
            "start + shift AS source_first",
        )
    )


def _match_length_sql(context_col: str) -> str:
    """Build SQL that counts the consecutive lines matching the source on one side of a fingerprint."""
    match_flags_sql = (
        f"zip_with({context_col}, source_{context_col}, (own, other) -> own <=> other)"
    )
    return f"int(array_position(array_append({match_flags_sql}, false), false)) - 1"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, gram_lines: int = 2, drop_emptied: bool = False
) -> DataFrame:
    """Remove runs of ``min_lines`` or more lines already seen in a smaller ``doc_id`` or earlier in the same document.

    Returns ``doc_id, text, n_lines, removed_lines, original``: the remaining text, the original line
    count, the 0-based indices of the removed lines, and the input row as a struct to avoid column name
    collisions. Lines are trimmed before comparison. Blank lines neither count towards a run nor
    interrupt it, and are removed only from inside a removed run. A null text stays null and has zero
    lines, an empty text stays empty, and texts are never truncated. Rows with a null id are dropped,
    and empty input returns an empty result. Rows that share an id are treated as duplicates of one
    document and have the same lines removed. If ``drop_emptied`` is set, documents whose non-blank
    lines were all removed are dropped.
    """
    # Non-blank line p maps to slot 2p, and any blank lines directly after it share slot 2p + 1.
    covered_sql = "array_distinct(flatten(collect_set(sequence(2 * first, 2 * last))))"
    runs = save(
        find_repeated_runs(docs, min_lines, gram_lines)
        .groupBy("doc_id")
        .agg(*aliased_columns(covered=covered_sql))
    )
    slots_sql = (
        "filter(coalesce(covered, array()), place -> place < 2 * size(filled) - 1)"
    )
    line_ranges_sql = f"transform({slots_sql}, place -> sequence(filled[place DIV 2], filled[(place + 1) DIV 2]))"
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), i -> lines[i])"
    should_drop_sql = (
        "size(array_except(filled, removed_lines)) = 0" if drop_emptied else "false"
    )
    text_sql = rf"if(size(removed_lines) = 0, original.text, array_join({remaining_lines_sql}, '\n'))"
    return (
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", F.struct("*").alias("original"))
        .join(
            runs.side() if runs.is_small() else runs.df.hint("shuffle_hash"),
            "doc_id",
            "left",
        )
        .selectExpr("*", f"{_SPLIT_LINES_SQL.format('original.text')} AS lines")
        .selectExpr(
            "*", f"if(covered IS NULL, NULL, {_NON_BLANK_INDEXES_SQL}) AS filled"
        )
        .selectExpr(
            "*",
            f"sort_array(array_distinct(flatten({line_ranges_sql}))) AS removed_lines",
        )
        # Drop rows with explode: predicate pushdown would inline these expressions and re-split the text for every line.
        .selectExpr(
            "*", f"explode(if({should_drop_sql}, NULL, array({text_sql}))) AS text"
        )
        .selectExpr(
            "doc_id",
            "text",
            "coalesce(array_size(lines), 0) AS n_lines",
            "removed_lines",
            "original",
        )
    )
