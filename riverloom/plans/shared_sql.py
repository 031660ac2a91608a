"""Common table expressions for the ``*_sql`` modules.

Those modules restate the results of the jobs beside them in DuckDB SQL, over views named after the
tables. The statements are written for clarity rather than scale, and the tests compare both.
"""

LIVE_LINKS = """
live_links AS (
    SELECT entity_id AS from_id, target_id AS to_id, delta
    FROM flow_links WHERE entity_type = 'feature' AND deleted = 0)"""

LINKS = f"""{LIVE_LINKS},
links AS MATERIALIZED (
    SELECT DISTINCT from_id, to_id
    FROM live_links
    JOIN features source ON source.hydroid = from_id
    JOIN features target ON target.hydroid = to_id AND target.ftype = source.ftype)"""

LINES = "lines AS (SELECT DISTINCT * FROM flowlines)"

LINE_LINKS = f"""{LINES},
line_links AS (
    SELECT source.comid AS from_id, target.comid AS to_id,
           row_number() OVER (
               PARTITION BY source.comid
               ORDER BY (target.vaa_hydroseq = source.vaa_dnhydroseq) IS NOT TRUE, target.comid) - 1 AS delta
    FROM lines source
    JOIN lines target ON target.vaa_fromnode = source.vaa_tonode AND target.comid <> source.comid),
main_links AS (SELECT from_id, to_id FROM line_links WHERE delta = 0)"""


def requests_subquery(kind: str) -> str:
    """A subquery of the distinct requests of one kind."""
    return f"(SELECT DISTINCT * FROM requests WHERE kind = '{kind}')"


def outlets_subquery(kind: str) -> str:
    """A subquery of the distinct outlets that requests of one kind name."""
    return f"(SELECT DISTINCT outlet_id FROM requests WHERE kind = '{kind}' AND outlet_id IS NOT NULL)"


def upstream_search_cte(name: str, outlets: str, links: str) -> str:
    """A breadth-first search ``name(outlet_id, segment_id, depth)`` up ``links``, to a basin's depth limit."""
    return f"""
{name}(outlet_id, segment_id, depth) USING KEY (outlet_id, segment_id) AS (
    SELECT id, id, 0 FROM {outlets} starts(id)
    UNION ALL
    SELECT DISTINCT found.outlet_id, from_id, found.depth + 1
    FROM {name} found
    JOIN {links} ON to_id = found.segment_id
    ANTI JOIN recurring.{name} seen ON seen.outlet_id = found.outlet_id AND seen.segment_id = from_id
    WHERE found.depth < 5000)"""


def upstream_closure_cte(name: str, outlets: str, links: str) -> str:
    """``name(outlet_id, segment_id)``: everything up ``links``, at any depth."""
    return f"""
{name}(outlet_id, segment_id) AS (
    SELECT id, id FROM {outlets} starts(id)
    UNION
    SELECT outlet_id, from_id FROM {name} JOIN {links} ON to_id = segment_id)"""


MEMBERS = (
    f"{LINKS}, {upstream_search_cte('members', outlets_subquery('basin'), 'links')}"
)
