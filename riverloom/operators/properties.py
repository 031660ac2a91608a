"""Operators for the property store, which holds variable values for features and their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverloom.operators.skew import with_new_ids
from riverloom.runtime import run_concurrently, aliased_columns, save
from riverloom.sources.schemas import project_to_schema

HEADWATER_VARKEY = "isheadwater"
WITHDRAWAL_VARKEY = "withdrawal_mgd"


def filter_by_variable(
    properties: DataFrame, variables: DataFrame, varkey: str
) -> DataFrame:
    """Return the properties of all variables with the given ``varkey``."""
    varids = variables.filter(F.col("varkey") == varkey).selectExpr("varid")
    return properties.join(varids, "varid", "left_semi").selectExpr(*properties.columns)


def flag_features(
    ids: DataFrame,
    properties: DataFrame,
    revisions: DataFrame,
    variables: DataFrame,
    varkey: str = HEADWATER_VARKEY,
) -> DataFrame:
    """Return new properties with value 1 for the distinct ``ids(hydroid)`` that have no property for the variable.

    Uses the lowest ``varid`` matching ``varkey``, and returns no rows if there is none. New pids start above
    the maximum across both properties and revisions, because revisions retain deleted properties.
    """
    variable, max_pid_row = run_concurrently(
        ids.sparkSession,
        variables.filter(F.col("varkey") == varkey).orderBy("varid").first,
        properties.union(revisions).selectExpr("coalesce(max(pid), 0) AS pid").first,
    )
    if variable is None:
        return properties.limit(0)
    flagged = properties.filter(f"varid = {variable.varid} AND entity_type = 'feature'")
    unflagged = ids.selectExpr("hydroid").join(
        flagged.selectExpr("featureid AS hydroid").distinct(), "hydroid", "anti"
    )
    new_flags = project_to_schema(
        "feature_props",
        with_new_ids(unflagged, "hydroid", "pid", max_pid_row.pid).withColumn(
            "varname", F.lit(variable.varname)
        ),
        pid="pid",
        varid=str(variable.varid),
        propname="varname",
        propvalue="1",
        featureid="hydroid",
        entity_type="'feature'",
        bundle="'properties'",
    )
    return save(new_flags).df


def backfill_revisions(
    properties: DataFrame,
    revisions: DataFrame,
    variables: DataFrame,
    varkey: str = HEADWATER_VARKEY,
) -> DataFrame:
    """Return initial revisions: copies of the variable's properties that have no revision yet."""
    return filter_by_variable(properties, variables, varkey).join(
        revisions.selectExpr("pid").distinct(), "pid", "left_anti"
    )


def get_current_properties(
    properties: DataFrame, features: DataFrame, variables: DataFrame, as_of: int
) -> DataFrame:
    """Return the property in effect at ``as_of`` (epoch seconds) for each feature and variable.

    If several are in effect, select the latest ``startdate``, breaking ties by the highest ``pid``.
    """
    active_properties = properties.filter(
        f"""entity_type = 'feature' AND (startdate IS NULL OR startdate <= {as_of})
            AND (enddate IS NULL OR enddate > {as_of})"""
    )
    return (
        active_properties.groupBy("featureid", "varid")
        .agg(
            *aliased_columns(latest="max(struct(startdate, pid, propvalue, propcode))")
        )
        .join(features.selectExpr("hydroid AS featureid"), "featureid", "left_semi")
        .join(variables, "varid")
        .selectExpr(
            "featureid",
            "varid",
            "varkey",
            "latest.pid",
            "latest.propvalue",
            "latest.propcode",
        )
    )


def get_latest_values(
    properties: DataFrame, variables: DataFrame, varkey: str
) -> DataFrame:
    """Return ``hydroid, propvalue`` with each feature's latest value by ``pid``, ignoring start and end dates."""
    feature_properties = filter_by_variable(
        properties.filter("entity_type = 'feature'"), variables, varkey
    )
    return feature_properties.groupBy(F.expr("featureid AS hydroid")).agg(
        *aliased_columns(propvalue="max_by(propvalue, pid)")
    )
