"""Read and validate the publisher's flowline CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverloom.functions import geometry
from riverloom.sources.delimited import read_raw_csv
from riverloom.sources.schemas import has_digits

# Internal names and types of the 57 source columns, in file order. The headers of columns 11 and 57
# differ only in case. The "vaa" prefix marks the network's value-added attributes.
COLUMN_TYPES = dict(column.split() for column in """
    wkt string, comid bigint, fdate date, resolution string, gnis_id bigint, gnis_name string,
    lengthkm double, reachcode string, flowdir string, wbareacomi bigint, nhd_ftype string, fcode int,
    shape_leng double, enabled boolean, gnis_nbr int, shape_length double, vaa_oid bigint,
    vaa_comid bigint, vaa_fdate date, vaa_streamleve int, vaa_streamorde int, vaa_streamcalc int,
    vaa_fromnode bigint, vaa_tonode bigint, vaa_hydroseq bigint, vaa_levelpathi bigint,
    vaa_pathlength double, vaa_terminalpa bigint, vaa_arbolatesu double, vaa_divergence int,
    vaa_startflag int, vaa_terminalfl int, vaa_dnlevel int, vaa_thinnercod int, vaa_uplevelpat bigint,
    vaa_uphydroseq bigint, vaa_dnlevelpat bigint, vaa_dnminorhyd bigint, vaa_dndraincou int,
    vaa_dnhydroseq bigint, vaa_frommeas double, vaa_tomeas double, vaa_reachcode string,
    vaa_lengthkm double, vaa_fcode int, vaa_rtndiv int, vaa_outdiv int, vaa_diveffect int, vaa_vpuin int,
    vaa_vpuout int, vaa_travtime double, vaa_pathtime double, vaa_areasqkm double, vaa_totdasqkm double,
    vaa_divdasqkm double, comid_1 bigint, ftype string""".split(","))

# These columns are read as strings first because they are often malformed in the source files.
_VALIDATED_COLUMNS = ("wkt", "fdate", "enabled", "vaa_fdate")


def read_flowlines(spark: SparkSession, path: str) -> DataFrame:
    """Return deduplicated, typed rows with ``problem`` added and ``wkt`` replaced by ``geom`` and its bounding box.

    ``problem`` is null for valid rows. Otherwise it names the first failed check: 'geometry' (no parsable
    line geometry), 'fdate', 'enabled', 'reachcode' or 'layout' (wrong field count, missing comid or an
    unparsable number), and the ``raw`` struct holds the original text. A line truncated inside a quoted
    field is flagged as invalid without affecting other rows.
    """
    columns = [
        f"{name} {'string' if name in _VALIDATED_COLUMNS else data_type}"
        for name, data_type in COLUMN_TYPES.items()
    ]
    df = read_raw_csv(spark, path, columns)
    df = df.selectExpr(
        "* EXCEPT (ftype)", r"nullif(regexp_replace(ftype, r'\r\z', ''), '') AS ftype"
    )
    error_expr = f"""CASE WHEN ({geometry.IS_LINE}) IS NOT TRUE THEN 'geometry'
                       WHEN fdate IS NOT NULL AND {_try_cast_sql("fdate")} IS NULL THEN 'fdate'
                       WHEN enabled IS NOT NULL AND {_try_cast_sql("enabled")} IS NULL THEN 'enabled'
                       WHEN NOT {has_digits("reachcode", 14)} THEN 'reachcode'
                       WHEN broken_line IS NOT NULL OR comid IS NULL THEN 'layout' END"""
    return (
        geometry.parse(df.distinct())
        .selectExpr("*", f"{error_expr} AS problem")
        .selectExpr(
            *(
                f"{_try_cast_sql(name)} AS {name}"
                for name in COLUMN_TYPES
                if name != "wkt"
            ),
            "geo_multi(geom) AS geom",
            *geometry.BBOX_COLUMNS,
            "problem",
            f"if(problem IS NULL, NULL, struct({', '.join(_VALIDATED_COLUMNS)}, broken_line)) AS raw",
        )
    )


def get_quarantined_rows(flowlines: DataFrame) -> DataFrame:
    """Return the rows from :func:`read_flowlines` that failed validation, with their original values."""
    source_columns = (
        f"raw.{name}" if name in _VALIDATED_COLUMNS else name for name in COLUMN_TYPES
    )
    return flowlines.filter("problem IS NOT NULL").selectExpr(
        "problem", *source_columns, "raw.broken_line"
    )


def _try_cast_sql(name: str) -> str:
    """Return SQL that converts a column to its declared type, or to null if the value cannot be parsed."""
    if COLUMN_TYPES[name] == "date":
        is_month_day_year = (
            rf"{name} RLIKE r'\A[0-9]{{1,2}}/[0-9]{{1,2}}/(?!0000)[0-9]{{4}}\z'"
        )
        return f"if({is_month_day_year}, try_to_date({name}, 'M/d/yyyy'), NULL)"
    if COLUMN_TYPES[name] == "boolean":
        return f"(CASE lower({name}) WHEN 'true' THEN true WHEN 'false' THEN false END)"
    return name
