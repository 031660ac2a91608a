"""DuckDB SQL reference queries for the table maintenance and audit jobs."""

from riverloom.plans.shared_sql import (
    LINE_LINKS,
    LINKS,
    LIVE_LINKS,
    outlets_subquery,
    upstream_search_cte,
)

_STORED_COMIDS = "(SELECT comid FROM basin_shapes)"

STORED_SHAPES = f"""
SELECT outlet_id, comid IS NOT NULL AS has_shape, wkt
FROM {outlets_subquery("info")} LEFT JOIN basin_shapes ON comid = outlet_id"""

SHAPE_PRESENCE = f"SELECT outlet_id, outlet_id IN {_STORED_COMIDS} AS has_shape FROM {outlets_subquery('basin')}"

STORE_AFTER_DELETES = (
    f"SELECT * FROM basin_shapes WHERE comid NOT IN {outlets_subquery('delete')}"
)

STALE_SHAPES = f"""
WITH RECURSIVE {LINKS}, {LINE_LINKS},
later_features AS (
    SELECT hydroid, ftype FROM features
    UNION ALL SELECT comid, ftype FROM lines WHERE comid NOT IN (SELECT hydroid FROM features)),
later_links AS (
    SELECT from_id, to_id
    FROM (SELECT from_id, to_id FROM live_links UNION SELECT from_id, to_id FROM line_links)
    JOIN later_features source ON source.hydroid = from_id
    JOIN later_features target ON target.hydroid = to_id AND target.ftype = source.ftype),
{upstream_search_cte("members", _STORED_COMIDS, "links")},
{upstream_search_cte("later_members", _STORED_COMIDS, "later_links")}
SELECT outlet_id AS comid, n_before, n_after
FROM (SELECT outlet_id, count(*) AS n_before FROM members GROUP BY ALL)
JOIN (SELECT outlet_id, count(*) AS n_after FROM later_members GROUP BY ALL) USING (outlet_id)
WHERE n_after > n_before"""

FIRST_REVISIONS = """
SELECT * FROM feature_props
WHERE varid IN (SELECT varid FROM variable_defs WHERE varkey = 'isheadwater')
  AND pid NOT IN (SELECT pid FROM prop_revisions)"""

LOADED_NETWORK = f"""
WITH {LIVE_LINKS},
pairs AS (SELECT from_id, to_id, min(delta) AS delta FROM live_links WHERE to_id IS NOT NULL GROUP BY ALL),
listed AS (SELECT from_id, list(to_id ORDER BY delta, to_id) AS targets FROM pairs GROUP BY ALL)
SELECT features.*, wkt, coalesce(targets, []) AS targets
FROM features
LEFT JOIN feature_geoms ON entity_id = hydroid AND entity_type = 'feature'
LEFT JOIN listed ON from_id = hydroid"""

LINK_PROBLEMS = f"""
WITH {LIVE_LINKS},
pairs AS (SELECT from_id, to_id, count(*) AS n_rows FROM live_links GROUP BY ALL)
SELECT from_id AS entity_id, to_id AS target_id, n_rows,
       CASE WHEN source.hydroid IS NULL THEN 'missing_source'
            WHEN to_id IS NULL THEN 'null_target'
            WHEN target.hydroid IS NULL THEN 'missing_target'
            WHEN from_id = to_id THEN 'self_link'
            WHEN source.ftype IS NULL OR source.ftype IS DISTINCT FROM target.ftype THEN 'mixed_ftype'
            WHEN n_rows > 1 THEN 'repeated' END AS problem
FROM pairs LEFT JOIN features source ON source.hydroid = from_id LEFT JOIN features target ON target.hydroid = to_id
WHERE problem IS NOT NULL"""
