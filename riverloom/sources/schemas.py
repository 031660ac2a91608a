"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# The 21 classes of the 1992 National Land Cover Dataset.
NLCD_CLASSES = (
    11,
    12,
    21,
    22,
    23,
    31,
    32,
    33,
    41,
    42,
    43,
    51,
    61,
    71,
    81,
    82,
    83,
    84,
    85,
    91,
    92,
)
NLCD_COLUMNS = tuple(f"nlcd_{code}" for code in NLCD_CLASSES)
LAND_COVER_MEASURES = (*NLCD_COLUMNS, "pct_cn", "pct_mx", "sum_pct")

# Feature types of the nested hydrologic units (finest to coarsest) and of saved basins.
HUC12 = "nhd_huc12"
HUC10 = "nhd_huc10"
HUC8 = "nhd_huc8"
FULL_DRAINAGE = "nhd_full_drainage"

_PROPERTY_SCHEMA = """
    pid bigint, varid bigint, propname string, propcode string, propvalue double,
    startdate bigint, enddate bigint, featureid bigint, entity_type string, bundle string"""

SCHEMAS = {
    "features": "hydroid bigint, hydrocode string, feature_name string, ftype string, bundle string",
    "feature_geoms": "entity_id bigint, entity_type string, wkt string",
    "flow_links": """
        entity_id bigint, entity_type string, bundle string, deleted int, revision_id bigint,
        langcode string, delta int, target_id bigint""",
    "catchments": "comid bigint, areasqkm double, wkt string",
    "land_cover": "comid bigint, "
    + ", ".join(f"{name} double" for name in LAND_COVER_MEASURES),
    "flow_attrs": "comid bigint, slope double, cumdrainag double",
    "flowlines": """
        comid bigint, wkt string, fdate string, resolution string, gnis_id bigint, gnis_name string,
        lengthkm double, reachcode string, flowdir string, wbareacomi bigint, nhd_ftype string,
        fcode int, shape_leng double, enabled string, gnis_nbr int, shape_length double,
        vaa_oid bigint, vaa_comid bigint, vaa_fdate string, vaa_fromnode bigint, vaa_tonode bigint,
        vaa_hydroseq bigint, vaa_divergence int, vaa_thinnercod int, vaa_dnminorhyd bigint,
        vaa_dnhydroseq bigint, vaa_frommeas double, vaa_tomeas double, vaa_reachcode string,
        vaa_lengthkm double, vaa_fcode int, vaa_rtndiv int, vaa_outdiv int, vaa_diveffect int,
        vaa_vpuin int, vaa_vpuout int, vaa_travtime double, vaa_pathtime double,
        vaa_areasqkm double, comid_1 bigint, ftype string""",
    "flowline_tides": "comid bigint, is_tidal boolean",
    "basin_shapes": "comid bigint, wkt string",
    "variable_defs": "varid bigint, varkey string, varname string",
    "feature_props": _PROPERTY_SCHEMA,
    "prop_revisions": _PROPERTY_SCHEMA,
    "requests": """
        request_id bigint, requested_at timestamp_ntz, kind string, outlet_id bigint, lat double,
        lon double, extra_basins int, wkt string, area_units string, length_units string,
        feature_name string, ftype string, hydroid bigint, do_overwrite boolean""",
}

# Columns that share the same ID space, by table.
ID_COLUMNS = {
    "features": ("hydroid",),
    "feature_geoms": ("entity_id",),
    "flow_links": ("entity_id", "target_id"),
    "catchments": ("comid",),
    "land_cover": ("comid",),
    "flow_attrs": ("comid",),
    "flowlines": ("comid",),
    "basin_shapes": ("comid",),
    "feature_props": ("featureid",),
    "requests": ("outlet_id", "hydroid"),
}


def check_schema(df: DataFrame, table: str) -> None:
    """Raise ``ValueError`` unless ``df`` has every declared column of ``table`` with its declared type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"table {table}: " + "; ".join(mismatches))


def project_to_schema(table: str, df: DataFrame, **expressions: str) -> DataFrame:
    """Project ``df`` to the schema of ``table`` using the given SQL expressions. Unspecified columns are null."""
    fields = (column.split() for column in SCHEMAS[table].split(","))
    return df.selectExpr(
        *(
            f"CAST({expressions.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in fields
        )
    )


def has_digits(code: str, count: int | str) -> str:
    """Return a null-safe SQL predicate that checks whether the string ``code`` is exactly ``count`` ASCII digits."""
    return f"coalesce(length({code}) = {count} AND {code} NOT RLIKE '[^0-9]', false)"
