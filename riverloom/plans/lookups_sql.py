"""DuckDB SQL reference queries for the lookup jobs."""

from riverloom.plans.shared_sql import LINES, requests_subquery

SEGMENT_INFO = f"""
SELECT request_id, comid, areasqkm,
       cumdrainag * CASE area_units WHEN 'sqmi' THEN 0.386102159 WHEN 'acres' THEN 247.10 ELSE 1 END AS cumdrainag,
       land_cover.* EXCLUDE (comid), basin_shapes.wkt AS wktgeom
FROM catchments JOIN land_cover USING (comid) JOIN flow_attrs USING (comid) LEFT JOIN basin_shapes USING (comid)
JOIN {requests_subquery("info")} ON outlet_id = comid"""

SELECTED_FEATURES = """
SELECT * FROM features
WHERE ftype = 'nhd_huc12' AND bundle = 'watershed' AND hydroid IN (SELECT outlet_id FROM requests)"""

CURRENT_PROPERTIES = """
SELECT featureid, varid, varkey, pid, propvalue, propcode
FROM feature_props JOIN variable_defs USING (varid)
WHERE entity_type = 'feature' AND featureid IN (SELECT hydroid FROM features)
  AND (startdate IS NULL OR startdate <= 1711929600) AND (enddate IS NULL OR enddate > 1711929600)
QUALIFY row_number() OVER (PARTITION BY featureid, varid ORDER BY startdate DESC NULLS LAST, pid DESC) = 1"""

CONVERTED_UNITS = f"""
WITH {LINES}
SELECT comid, lengthkm * 0.62137119 AS length_mi, lengthkm * 3280.8 AS length_ft,
       areasqkm * 0.386102159 AS area_sqmi, areasqkm * 247.105 AS area_acres,
       cumdrainag * 0.386102159 AS drainage_sqmi, cumdrainag * 247.105 AS drainage_acres
FROM lines LEFT JOIN catchments USING (comid) LEFT JOIN flow_attrs USING (comid)"""
