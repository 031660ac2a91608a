"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from riverloom.plans.shared_sql import LIVE_LINKS, MEMBERS, requests_subquery

BASIN_SUMMARIES = f"""
WITH RECURSIVE {MEMBERS},
demand AS (
    SELECT outlet_id, count(*) AS n_requests, min(requested_at) AS first_at, max(requested_at) AS last_at
    FROM {requests_subquery("basin")} GROUP BY ALL),
sizes AS (
    SELECT outlet_id, count(*) AS n_members, coalesce(sum(areasqkm), 0) AS areasqkm
    FROM members LEFT JOIN catchments ON comid = segment_id GROUP BY ALL)
SELECT * FROM demand JOIN sizes USING (outlet_id)"""

OUTLET_DEMAND = """
SELECT requested_at::DATE AS request_day, outlet_id, count(DISTINCT request_id) AS n_requests,
       outlet_id IN (SELECT comid FROM basin_shapes) AS is_stored
FROM requests WHERE kind IN ('info', 'basin') AND outlet_id IS NOT NULL GROUP BY 1, 2"""

HEADWATER_STATUS = f"""
WITH {LIVE_LINKS},
units AS (SELECT * FROM features WHERE bundle = 'watershed' AND ftype IS NOT NULL),
counts AS (
    SELECT hydroid,
           (SELECT count(DISTINCT to_id) FROM live_links WHERE from_id = units.hydroid) AS n_out,
           (SELECT count(DISTINCT from_id) FROM live_links JOIN units source ON source.hydroid = from_id
            WHERE to_id = units.hydroid AND source.ftype = units.ftype) AS n_in
    FROM units)
SELECT *, n_in = 0 AS is_headwater FROM counts WHERE n_out > 0 OR n_in > 0"""
