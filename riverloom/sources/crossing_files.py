"""Read and write hydrologic unit crossings as headerless TSV, in the bulk-load text format of SQL databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Each line holds five units, each with an ID and a code. "unit" duplicates "to".
_UNIT_PREFIXES = ("to", "unit", "huc12", "next_huc12", "from")
COLUMNS = tuple(
    f"{unit}_{field}" for unit in _UNIT_PREFIXES for field in ("hydroid", "hydrocode")
)

# SQL literals for the null marker, a backslash, and each control character with its escape sequence.
_NULL = r"r'\N'"
_BACKSLASH_SQL = r"'\\'"
_ESCAPES = {r"'\t'": r"r'\t'", r"'\n'": r"r'\n'", r"'\r'": r"r'\r'"}


def export_crossings(crossings: DataFrame, path: str) -> None:
    """Write the crossings of one unit level as TSV with ten fields per line."""

    def serialize_field(name: str) -> str:
        escaped = f"replace(string({name.replace('unit_', 'to_')}), {_BACKSLASH_SQL}, repeat({_BACKSLASH_SQL}, 2))"
        for character, escape in _ESCAPES.items():
            escaped = f"replace({escaped}, {character}, {escape})"
        return f"coalesce({escaped}, {_NULL})"

    crossings.selectExpr(
        f"concat_ws(chr(9), {', '.join(map(serialize_field, COLUMNS))})"
    ).write.text(path)


def import_crossings(spark: SparkSession, path: str) -> DataFrame:
    """Read crossing files by position into the ten typed :data:`COLUMNS`. A malformed line fails the job."""
    unescaped_part = "part"
    for character, escape in _ESCAPES.items():
        unescaped_part = f"replace({unescaped_part}, {escape}, {character})"
    # Split on doubled backslashes first so that a literal backslash cannot start an escape sequence.
    unescape_template = f"array_join(transform(split({{}}, repeat({_BACKSLASH_SQL}, 4)), part -> {unescaped_part}), {_BACKSLASH_SQL})"
    fields = [
        f"nullif(get(fields, {position}), {_NULL})" for position in range(len(COLUMNS))
    ]
    typed_columns = [
        f"{unescape_template.format(field) if name.endswith('code') else f'bigint({field})'} AS {name}"
        for name, field in zip(COLUMNS, fields)
    ]
    ids_are_numeric = " AND ".join(
        f"({field} IS NULL OR try_cast({field} AS bigint) IS NOT NULL)"
        for field in fields[::2]
    )
    is_valid = f"size(fields) = {len(COLUMNS)} AND {ids_are_numeric}"
    return (
        spark.read.text(path)
        .selectExpr("value", "split(value, chr(9)) AS fields")
        .filter(
            f"if({is_valid}, true, raise_error('malformed crossing line: ' || value))"
        )
        .selectExpr(*typed_columns)
    )
