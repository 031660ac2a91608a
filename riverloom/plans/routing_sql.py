"""DuckDB SQL reference queries for the flowline routing jobs."""

from riverloom.plans.shared_sql import LINE_LINKS, upstream_closure_cte
from riverloom.sources.schemas import NLCD_COLUMNS

_ALL_FLOWLINE_IDS = "(SELECT comid FROM lines)"
_ROUTED_CTES = (
    f"{LINE_LINKS}, {upstream_closure_cte('routed', _ALL_FLOWLINE_IDS, 'main_links')}"
)
_TERMINALS = "lines WHERE comid NOT IN (SELECT from_id FROM main_links)"

FLOWLINE_LINKS = (
    f"WITH {LINE_LINKS} SELECT from_id, to_id, delta::INT AS delta FROM line_links"
)

PATH_TO_TERMINAL = f"""
WITH RECURSIVE {LINE_LINKS},
paths(comid, terminal_comid, hops, path_lengthkm) AS (
    SELECT comid, comid, 0, 0::DOUBLE FROM {_TERMINALS}
    UNION ALL
    SELECT from_id, terminal_comid, hops + 1, path_lengthkm + coalesce(lengthkm, 0)
    FROM paths JOIN lines USING (comid) JOIN main_links ON to_id = comid)
SELECT comid, terminal_comid, hops, path_lengthkm FROM lines LEFT JOIN paths USING (comid)"""

ACCUMULATED_DRAINAGE = f"""
WITH RECURSIVE {_ROUTED_CTES}, {upstream_closure_cte("above", _ALL_FLOWLINE_IDS, "line_links")},
by_any_path AS (
    SELECT outlet_id, count(*) AS n_upstream, coalesce(sum(lengthkm), 0) AS total_lengthkm,
           coalesce(sum(vaa_areasqkm), 0) AS total_areasqkm
    FROM above JOIN lines ON comid = segment_id GROUP BY ALL),
by_main_branches AS (
    SELECT outlet_id, coalesce(sum(vaa_areasqkm), 0) AS routed_areasqkm
    FROM routed JOIN lines ON comid = segment_id GROUP BY ALL)
SELECT outlet_id AS comid, * EXCLUDE (outlet_id) FROM by_any_path JOIN by_main_branches USING (outlet_id)"""

ACCUMULATED_LAND_COVER = f"""
WITH RECURSIVE {_ROUTED_CTES},
covered AS (SELECT comid AS segment_id, * EXCLUDE (comid) FROM catchments JOIN land_cover USING (comid))
SELECT outlet_id AS comid, count(covered.segment_id) AS n_catchments,
       {", ".join(f"coalesce(sum(areasqkm * {name} / 100), 0) AS {name}" for name in NLCD_COLUMNS)}
FROM routed LEFT JOIN covered USING (segment_id) GROUP BY outlet_id"""

LEVEL_PATHS = f"""
WITH RECURSIVE {_ROUTED_CTES},
sizes AS (SELECT outlet_id AS from_id, count(*) AS size FROM routed GROUP BY ALL),
tributaries AS MATERIALIZED (
    SELECT from_id, to_id,
           row_number() OVER (
               PARTITION BY to_id ORDER BY (source.gnis_id = target.gnis_id) IS NOT TRUE, size DESC, from_id
           ) = 1 AS continues
    FROM main_links JOIN sizes USING (from_id)
    JOIN lines source ON source.comid = from_id JOIN lines target ON target.comid = to_id),
stems(comid, stem_comid, stream_level) AS (
    SELECT comid, comid, 1 FROM {_TERMINALS}
    UNION ALL
    SELECT from_id, if(continues, stem_comid, from_id), stream_level + if(continues, 0, 1)
    FROM stems JOIN tributaries ON to_id = comid)
SELECT comid, stem_comid, stream_level FROM lines LEFT JOIN stems USING (comid)"""
