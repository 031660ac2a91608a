"""DuckDB SQL reference implementations of the basin and river summary jobs."""

from riverloom.operators.land_use import AREA_SOURCE_COLUMNS
from riverloom.plans.shared_sql import (
    LINES,
    LINKS,
    MEMBERS,
    requests_subquery,
    upstream_search_cte,
)

BASIN_LAND_USE = f"""
WITH RECURSIVE {MEMBERS},
asked AS (
    SELECT request_id, outlet_id,
           CASE coalesce(area_units, 'sqmi') WHEN 'sqmi' THEN 0.386102159 WHEN 'acres' THEN 247.105 ELSE 1 END AS factor
    FROM {requests_subquery("basin")}),
covered AS (SELECT * FROM catchments JOIN land_cover USING (comid) JOIN members ON segment_id = comid)
SELECT request_id, count(comid) AS n_catchments,
       {", ".join(f"sum(factor * areasqkm * {percentage} / 100) AS {name}" for name, percentage in AREA_SOURCE_COLUMNS.items())},
       sum(sum_pct) / count(comid) AS sum_pct
FROM asked LEFT JOIN covered USING (outlet_id) GROUP BY request_id"""

CHANNEL_STATS = f"""
WITH RECURSIVE {MEMBERS}, {LINES},
asked AS (
    SELECT request_id, outlet_id,
           (CASE length_units WHEN 'mi' THEN 0.62137119 WHEN 'ft' THEN 3280.8 ELSE 1 END)::DOUBLE AS factor
    FROM {requests_subquery("basin")}),
channel AS (
    SELECT outlet_id, segment_id, member.lengthkm, slope, cumdrainag
    FROM members
    JOIN lines outlet ON outlet.comid = outlet_id
    JOIN lines member ON member.comid = segment_id AND member.gnis_id IS NOT DISTINCT FROM outlet.gnis_id
    JOIN flow_attrs ON flow_attrs.comid = segment_id)
SELECT request_id, count(segment_id) AS n_segments,
       sum(lengthkm * slope) / nullif(sum(lengthkm), 0) AS c_slope,
       max(cumdrainag) * factor * factor AS drainage_area,
       sum(lengthkm) * factor AS reachlen, sum(lengthkm * slope) AS length_slope_sum
FROM asked LEFT JOIN channel USING (outlet_id) GROUP BY request_id, factor"""

BASIN_CHARACTERISTICS = f"""
WITH RECURSIVE {LINKS}, {LINES}, {upstream_search_cte("members", "(SELECT comid FROM lines)", "links")},
cover AS (
    SELECT outlet_id, count(*) AS n_members,
           {", ".join(f"sum(0.386102159 * areasqkm * {percentage} / 100) AS {name}" for name, percentage in AREA_SOURCE_COLUMNS.items())},
           sum(sum_pct) / count(comid) AS sum_pct
    FROM members LEFT JOIN (SELECT * FROM catchments JOIN land_cover USING (comid)) ON comid = segment_id
    GROUP BY outlet_id),
channel AS (
    SELECT outlet_id, sum(member.lengthkm * slope) / nullif(sum(member.lengthkm), 0) AS c_slope,
           max(cumdrainag) AS drainage_area, sum(member.lengthkm) AS reachlen
    FROM members
    JOIN lines outlet ON outlet.comid = outlet_id
    JOIN lines member ON member.comid = segment_id AND member.gnis_id IS NOT DISTINCT FROM outlet.gnis_id
    JOIN flow_attrs ON flow_attrs.comid = segment_id
    GROUP BY outlet_id)
SELECT * FROM cover LEFT JOIN channel USING (outlet_id)"""

CHANNEL_PROFILES = f"""
WITH RECURSIVE {MEMBERS}, {LINES}
SELECT outlet_id, segment_id AS comid, (row_number() OVER upriver)::INT AS seq,
       sum(coalesce(member.lengthkm, 0)) OVER upriver AS distance_km,
       sum(coalesce(1000 * member.lengthkm * slope, 0)) OVER upriver AS rise_m
FROM members
JOIN lines outlet ON outlet.comid = outlet_id
JOIN lines member ON member.comid = segment_id AND member.gnis_id = outlet.gnis_id
LEFT JOIN flow_attrs ON flow_attrs.comid = segment_id
WINDOW upriver AS (PARTITION BY outlet_id ORDER BY depth, segment_id)"""

NAMED_RIVERS = f"""
WITH {LINES},
segments AS (SELECT * FROM lines JOIN flow_attrs USING (comid) WHERE gnis_id IS NOT NULL),
spellings AS (
    SELECT gnis_id, gnis_name FROM segments WHERE gnis_name IS NOT NULL GROUP BY gnis_id, gnis_name
    QUALIFY row_number() OVER (PARTITION BY gnis_id ORDER BY count(*) DESC, gnis_name) = 1)
SELECT gnis_id, spellings.gnis_name, count(*) AS n_segments, sum(lengthkm) AS reachlen,
       sum(lengthkm * slope) / nullif(sum(lengthkm), 0) AS c_slope, max(cumdrainag) AS drainage_area
FROM segments LEFT JOIN spellings USING (gnis_id) GROUP BY ALL"""
