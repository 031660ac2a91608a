"""Geometry columns, stored as 2D WKB in planar degrees alongside a bounding box.

The ``geo_*`` SQL functions run in the executor JVMs using the JTS library bundled with
Spark, so geometries are never serialized to Python. See the README for the full list.
"""

from __future__ import annotations

import threading
import weakref

from pyspark.sql import DataFrame, SparkSession

from riverloom.functions import jar

# NAD83 longitude and latitude, the coordinate system of every table.
SRID = 4269

BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
GEOMETRY_COLUMNS = ("geom", "geom_type", "n_points", "area", *BBOX_COLUMNS)

IS_POLYGON = "geom_type IN ('POLYGON', 'MULTIPOLYGON')"
IS_LINE = "geom_type IN ('LINESTRING', 'MULTILINESTRING')"
IS_VALID_POLYGON = f"(status = 'ok' AND {IS_POLYGON})"

# Error code for a parsed geometry that is not a valid polygon; null for a valid one.
POLYGON_ERROR_SQL = f"CASE WHEN status <> 'ok' THEN status WHEN NOT {IS_POLYGON} THEN 'not_a_polygon' END"

_registered_sessions: weakref.WeakSet[SparkSession] = weakref.WeakSet()
_registration_lock = threading.Lock()


def register(spark: SparkSession) -> None:
    """Register the ``geo_*`` SQL functions in this session. Repeated calls are no-ops."""
    with _registration_lock:
        if spark in _registered_sessions:
            return
        if not jar.is_current():
            raise RuntimeError(
                "the geometry jar is older than its sources; run python -m riverloom.functions.jar"
            )
        sc, java = spark.sparkContext, spark._jvm.java
        sc._jsc.addJar(jar.JAR.as_uri())
        urls = sc._gateway.new_array(java.net.URL, 1)
        urls[0] = java.net.URL(jar.JAR.as_uri())
        loader = java.net.URLClassLoader(
            urls, spark._jsparkSession.getClass().getClassLoader()
        )
        loader.loadClass("riverloom.GeometryFunctions").newInstance().register(
            spark._jsparkSession.udf()
        )
        _registered_sessions.add(spark)


def evaluate_once_sql(expression: str, name: str) -> str:
    """Return SQL that aliases an expensive expression so that a pushed-down filter cannot re-evaluate it."""
    return f"explode(array({expression})) AS {name}"


def strict_union_sql(column: str) -> str:
    """Return SQL that unions a group's geometries, raising an error where ``geo_union_agg`` would fail with null."""
    raise_error_sql = "raise_error('shapes could not be united')"
    return f"coalesce(geo_union_agg({column}), if(count({column}) > 0, {raise_error_sql}, NULL))"


def try_union_sql(column: str) -> str:
    """Return SQL that unions a group's geometries, or is null if that fails or an earlier failure left a null input."""
    return f"if(count({column}) = count(1), geo_union_agg({column}), NULL)"


def is_finite(column: str) -> str:
    """Return a SQL predicate that is false for null, NaN and infinite values, and true otherwise."""
    return f"coalesce(abs({column}) < double('infinity'), false)"


def parse(df: DataFrame, wkt: str = "wkt") -> DataFrame:
    """Parse the WKT expression ``wkt``, adding ``status`` and the :data:`GEOMETRY_COLUMNS`.

    ``status`` is 'missing', 'unreadable', 'empty', 'invalid' (by the OGC rules) or 'ok'. The
    geometry columns are populated for the last two. Malformed input never fails the job.
    """
    return _with_validated_geometry(df, f"geo_parse({wkt})")


def _with_validated_geometry(df: DataFrame, constructor_sql: str) -> DataFrame:
    register(df.sparkSession)
    return df.selectExpr("*", f"inline(array({constructor_sql}))").selectExpr(
        "* EXCEPT (shape)", "shape.*"
    )


def with_geometry_columns(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Replace the column ``geom`` with the :data:`GEOMETRY_COLUMNS` derived from the WKB expression ``geom``."""
    register(df.sparkSession)
    passthrough_cols = [name for name in df.columns if name not in GEOMETRY_COLUMNS]
    return df.selectExpr(
        *passthrough_cols, f"inline(array(geo_describe({geom})))"
    ).filter("n_points > 0")


def filter_valid_polygons(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``wkt`` is a valid, non-empty (multi)polygon, replacing it with the geometry columns."""
    return parse(df).filter(IS_VALID_POLYGON).drop("wkt", "status")


def with_polygon_area(df: DataFrame) -> DataFrame:
    """Add ``area``: the planar area of ``wkt`` in square degrees, or null if it is not a valid polygon."""
    parsed = parse(df.selectExpr("struct(*) AS given"), "given.wkt")
    return parsed.selectExpr("given.*", f"if({IS_VALID_POLYGON}, area, NULL) AS area")


def prepare_geometries(
    df: DataFrame, wkt: str = "wkt", lon_lat: tuple[str, str] | None = None
) -> DataFrame:
    """Prepare a table for spatial joins, from a WKT column or a pair of coordinate columns.

    Every row is kept and gets a ``status``. Rows that are 'ok' also get ``geom`` promoted to a
    multi-geometry, its ``geom_type``, ``srid``, bounding box and ``area``.
    """
    passthrough_cols = [name for name in df.columns if name != wkt]
    parsed = (
        _with_validated_geometry(
            df, "geo_point(double({}), double({}))".format(*lon_lat)
        )
        if lon_lat
        else parse(df, wkt)
    )
    geometry_exprs = {
        "geom_type": "if(geom_type IN ('POINT', 'LINESTRING', 'POLYGON'), 'MULTI' || geom_type, geom_type)",
        "srid": SRID,
        **{bbox_col: bbox_col for bbox_col in BBOX_COLUMNS},
        "area": "area",
        "geom": "geo_multi(geom)",
    }
    guarded_exprs = [
        f"if(status = 'ok', {sql}, NULL) AS {name}"
        for name, sql in geometry_exprs.items()
    ]
    return parsed.selectExpr(*passthrough_cols, "status", *guarded_exprs)
