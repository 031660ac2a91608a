"""DuckDB SQL reference implementations of the traversal jobs."""

from riverloom.plans.shared_sql import (
    LINKS,
    LIVE_LINKS,
    MEMBERS,
    outlets_subquery,
    upstream_closure_cte,
    upstream_search_cte,
)

_ALL_FEATURE_IDS = "(SELECT hydroid FROM features)"

NEXT_UP = f"""
WITH {LINKS}
SELECT outlet_id, from_id AS trib_id FROM {outlets_subquery("info")} JOIN links ON to_id = outlet_id"""

UPSTREAM_SEGMENTS = f"WITH RECURSIVE {MEMBERS} SELECT * FROM members"

UPSTREAM_TREE = f"""
WITH RECURSIVE {MEMBERS},
parents AS (
    SELECT child.outlet_id, child.segment_id, min(to_id) AS parent_id
    FROM members child
    JOIN links ON from_id = child.segment_id
    JOIN members parent
      ON parent.outlet_id = child.outlet_id AND parent.segment_id = to_id AND parent.depth = child.depth - 1
    GROUP BY ALL),
children AS (
    SELECT outlet_id, parent_id AS segment_id, list_sort(list(parents.segment_id)) AS tribs FROM parents GROUP BY 1, 2)
SELECT outlet_id, segment_id, parent_id, depth, coalesce(tribs, []) AS tribs
FROM members LEFT JOIN parents USING (outlet_id, segment_id) LEFT JOIN children USING (outlet_id, segment_id)"""

UPSTREAM_UNTIL_STORED = f"""
WITH RECURSIVE {LINKS},
open_links AS (SELECT * FROM links WHERE to_id NOT IN (SELECT comid FROM basin_shapes)),
{upstream_search_cte("members", outlets_subquery("basin"), "open_links")}
SELECT *, segment_id IN (SELECT comid FROM basin_shapes) AS is_stored FROM members"""

HEADWATERS = f"""
WITH {LIVE_LINKS},
units AS (SELECT * FROM features WHERE bundle = 'watershed' AND ftype IS NOT NULL)
SELECT hydroid, ftype, hydrocode
FROM units
WHERE hydroid IN (SELECT from_id FROM live_links WHERE to_id IS NOT NULL)
  AND NOT EXISTS (
      SELECT 1 FROM live_links JOIN units source ON source.hydroid = from_id
      WHERE to_id = units.hydroid AND source.ftype = units.ftype)"""

DRAINAGE_COMPONENTS = f"""
WITH RECURSIVE {LINKS},
neighbours AS (SELECT from_id, to_id FROM links UNION SELECT to_id, from_id FROM links),
lowest(hydroid, component_id) USING KEY (hydroid) AS (
    SELECT hydroid, hydroid FROM features
    UNION ALL
    SELECT to_id, min(changed.component_id)
    FROM lowest changed
    JOIN neighbours ON from_id = changed.hydroid
    JOIN recurring.lowest known ON known.hydroid = to_id AND known.component_id > changed.component_id
    GROUP BY to_id)
SELECT hydroid, component_id,
       count(*) OVER (PARTITION BY component_id) AS n_features,
       count(*) FILTER (hydroid NOT IN (SELECT from_id FROM links WHERE from_id <> to_id))
           OVER (PARTITION BY component_id) AS n_terminals
FROM lowest"""

FLOW_CYCLES = f"""
WITH RECURSIVE {LINKS}, {upstream_closure_cte("above", _ALL_FEATURE_IDS, "links")},
loops AS (
    SELECT up.outlet_id AS hydroid, min(up.segment_id) AS cycle_id, count(*) AS cycle_size
    FROM above up JOIN above down ON down.outlet_id = up.segment_id AND down.segment_id = up.outlet_id
    GROUP BY ALL),
exits AS (
    SELECT source.cycle_id
    FROM links JOIN loops source ON source.hydroid = from_id JOIN loops target ON target.hydroid = to_id
    WHERE source.cycle_id <> target.cycle_id)
SELECT *, cycle_id IN (SELECT cycle_id FROM exits) AS has_exit
FROM loops WHERE cycle_size > 1 OR hydroid IN (SELECT from_id FROM links WHERE from_id = to_id)"""

BASIN_SIZES = f"""
WITH RECURSIVE {LINKS}, {upstream_closure_cte("above", _ALL_FEATURE_IDS, "links")}
SELECT outlet_id AS hydroid, count(*) AS n_upstream FROM above GROUP BY ALL"""
