"""Helpers for comparing results regardless of row order."""

import math


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df, *columns):
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_null_safe_sort_key,
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Compare lists of dicts on the columns of ``expected``, with a relative tolerance for floats."""
    assert len(actual) == len(expected)
    if not expected:
        return
    columns = list(expected[0])
    sort_columns = [
        name
        for name in columns
        if not any(isinstance(row[name], float) for row in (*expected, *actual))
    ]

    def sort_key(row):
        return _null_safe_sort_key(row[name] for name in sort_columns)

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            c: (row[c], expected_row[c])
            for c in columns
            if not _is_close(row[c], expected_row[c], tolerance)
        }
        assert (
            not mismatches
        ), f"(actual, expected) in the row with {columns[0]} = {expected_row[columns[0]]}"


def _null_safe_sort_key(values):
    return [(value is not None, value) for value in values]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
