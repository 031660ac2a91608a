"""Unit conversions for values stored in kilometres and square kilometres."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Units per square kilometre and per kilometre.
AREA_FACTORS = {"sqkm": 1.0, "sqmi": 0.386102159, "acres": 247.105}
LENGTH_FACTORS = {"km": 1.0, "mi": 0.62137119, "ft": 3280.8}

# Segment records and polygon summaries are published with the acre factor rounded to two decimals.
ROUNDED_AREA_FACTORS = AREA_FACTORS | {"acres": 247.10}


def unit_factor_sql(column: str, factors: Mapping[str, float], default: str) -> str:
    """Return SQL for the conversion factor of the unit in ``column``. Null uses ``default``; unknown units give 1."""
    cases = " ".join(
        f"WHEN '{unit}' THEN {factor}D" for unit, factor in factors.items()
    )
    return f"(CASE coalesce({column}, '{default}') {cases} ELSE 1D END)"


def get_unit_factor(unit: str, factors: Mapping[str, float]) -> float:
    """Return the conversion factor for ``unit``. Raises ``ValueError`` for an unknown unit."""
    if unit not in factors:
        raise ValueError(f"unknown unit {unit!r}; choose from {list(factors)}")
    return factors[unit]


def convert_units(df: DataFrame, **conversions: tuple[str, str]) -> DataFrame:
    """Add one column for each ``name=(metric column, unit)``. Raises ``ValueError`` for an unknown unit."""
    factors = AREA_FACTORS | LENGTH_FACTORS
    conversion_exprs = (
        f"`{column}` * {get_unit_factor(unit, factors)}D AS `{name}`"
        for name, (column, unit) in conversions.items()
    )
    return df.selectExpr("*", *conversion_exprs)
