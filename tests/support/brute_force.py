"""Brute-force reference implementations for results that cannot be expressed in SQL.

Requests are processed one at a time. Each public method without arguments is named after a job
and returns the expected rows, limited to the columns whose values are deterministic.
"""

import heapq
import itertools
import math
import re
from collections import Counter, defaultdict
from functools import cache, cached_property
from types import SimpleNamespace

import numpy as np

from riverloom.sources.schemas import LAND_COVER_MEASURES, NLCD_COLUMNS, SCHEMAS
from tests.support.graphs import Graph
from tests.support.worlds import read_table

HUC_CODE_LENGTHS = {"nhd_huc12": 12, "nhd_huc10": 10, "nhd_huc8": 8}
SQMI_PER_SQKM = 0.386102159


def total(terms):
    """Sum the product of each term, skipping terms with a null factor. Return None if none remain."""
    products = [math.prod(factors) for factors in terms if None not in factors]
    return sum(products) if products else None


def area_factor(units):
    return {None: SQMI_PER_SQKM, "sqmi": SQMI_PER_SQKM, "acres": 247.10}.get(units, 1.0)


class GeometryIndex(dict):
    """Geometries keyed by ID, with a linear bounding-box scan to prefilter spatial queries."""

    def __init__(self, jts, geoms):
        super().__init__(sorted((key, geom) for key, geom in geoms if geom is not None))
        self._jts, self._ids = jts, list(self)
        self._boxes = np.array([jts.box(geom) for geom in self.values()]).reshape(-1, 4)

    def near(self, geom, margin=0.0):
        xmin, ymin, xmax, ymax = self._jts.box(geom)
        west, south, east, north = self._boxes.T
        mask = (
            (west - margin <= xmax)
            & (east + margin >= xmin)
            & (south - margin <= ymax)
            & (north + margin >= ymin)
        )
        return [self._ids[i] for i in np.flatnonzero(mask)]

    def containing(self, point):
        return [key for key in self.near(point) if self[key].contains(point)]

    def shares(self, polygon):
        """Return the fraction of each geometry's area that the polygon covers."""
        candidates = self.near(polygon) if polygon else []
        ratios = {
            key: self._jts.shared_area(self[key], polygon) / self[key].getArea()
            for key in candidates
        }
        return {key: ratio for key, ratio in ratios.items() if ratio > 1e-9}


class BruteForceReference:
    def __init__(self, jts, data_dir):
        self.jts = jts
        rows = {
            name: [SimpleNamespace(**row) for row in read_table(data_dir, name)]
            for name in SCHEMAS
        }
        self.rows = rows
        self.features = {row.hydroid: row for row in rows["features"]}
        self.geoms = {
            row.entity_id: row.wkt
            for row in rows["feature_geoms"]
            if row.entity_type == "feature"
        }
        self.catchments, self.cover, self.attrs, self.lines = (
            {row.comid: row for row in rows[name]}
            for name in ("catchments", "land_cover", "flow_attrs", "flowlines")
        )
        self.store = {row.comid: row.wkt for row in rows["basin_shapes"]}
        active_links = [
            row
            for row in rows["flow_links"]
            if (row.entity_type, row.deleted) == ("feature", 0)
        ]
        ordered = sorted(
            (row.delta, row.target_id, row.entity_id)
            for row in active_links
            if row.target_id is not None
        )
        self.live = Graph((source, target) for _, target, source in ordered)
        self.net = Graph(
            (s, t)
            for _, t, s in ordered
            if self.ftype(s) is not None and self.ftype(s) == self.ftype(t)
        )
        self.locate, self.zone_shares = cache(self._locate), cache(self._zone_shares)

    def ftype(self, hydroid):
        return self.features[hydroid].ftype if hydroid in self.features else None

    def requests(self, *kinds):
        distinct = {
            row.request_id: row for row in self.rows["requests"] if row.kind in kinds
        }
        return sorted(
            distinct.values(), key=lambda row: (row.requested_at, row.request_id)
        )

    def outlets(self, kind="basin"):
        return {row.outlet_id for row in self.requests(kind)} - {None}

    def area_of(self, comid):
        return self.catchments[comid].areasqkm if comid in self.catchments else None

    def catchment_texts(self, members):
        return [
            self.catchments[comid].wkt for comid in members if comid in self.catchments
        ]

    @cached_property
    def polygons(self):
        return GeometryIndex(
            self.jts,
            (
                (comid, self.jts.usable(row.wkt))
                for comid, row in self.catchments.items()
            ),
        )

    @cached_property
    def units(self):
        unit_ids = [
            hydroid
            for hydroid in self.features
            if self.ftype(hydroid) in HUC_CODE_LENGTHS
        ]
        return GeometryIndex(
            self.jts,
            (
                (hydroid, self.jts.usable(self.geoms.get(hydroid)))
                for hydroid in unit_ids
            ),
        )

    def _point(self, lon, lat):
        return (
            self.jts.point(lon, lat)
            if None not in (lon, lat) and math.isfinite(lon + lat)
            else None
        )

    def _locate(self, lon, lat):
        point = self._point(lon, lat)
        return min(self.polygons.containing(point), default=None) if point else None

    def _zone_shares(self, wkt):
        return self.polygons.shares(self.jts.usable(wkt))

    def land_use(self, weights, factor):
        comids = [
            comid
            for comid in weights
            if comid in self.cover and comid in self.catchments
        ]
        columns = {name: name for name in NLCD_COLUMNS} | {
            "area_cn": "pct_cn",
            "area_mx": "pct_mx",
        }
        areas = {
            name: total(
                (
                    factor,
                    self.area_of(c),
                    weights[c],
                    getattr(self.cover[c], source),
                    0.01,
                )
                for c in comids
            )
            for name, source in columns.items()
        }
        mean_sum_pct = total(
            (self.cover[comid].sum_pct, 1 / len(comids)) for comid in comids
        )
        return {"n_catchments": len(comids), **areas, "sum_pct": mean_sum_pct}

    def outline(self, wkts_to_buffer, unbuffered_wkts=()):
        buffered = [
            self.jts.grown(wkt) for wkt in wkts_to_buffer if self.jts.usable(wkt)
        ]
        return self.jts.union(
            buffered
            + [self.jts.usable(wkt) for wkt in unbuffered_wkts if self.jts.usable(wkt)]
        )

    # Feature network traversal.

    def index_network(self):
        linked = [
            h for h in self.features if {*self.net.up[h], *self.net.down[h]} - {h}
        ]
        return [
            dict(hydroid=h, n_upstream=len(self.net.upstream(h, max_depth=None)))
            for h in linked
        ]

    def route_network(self):
        for hydroid in self.features:
            path = [hydroid]
            while len(path) <= 16 and self.net.down[path[-1]]:
                path.append(self.net.successor(path[-1]))
            if len(path) > 1:
                yield dict(hydroid=hydroid, next_id=path[1], ahead=path[1:])

    def next_down(self):
        return [
            dict(
                hydroid=h,
                next_id=self.net.successor(h),
                n_targets=len(self.net.down[h]),
            )
            for h in self.features
        ]

    def next_up_verified(self):
        pairs = [
            (outlet, trib)
            for outlet in self.outlets("info")
            for trib in self.net.up[outlet]
        ]
        return [
            dict(outlet_id=outlet, trib_id=trib)
            for outlet, trib in pairs
            if self.net.successor(trib) == outlet
        ]

    def resolve_divergences(self):
        columns = ("hydroid", "first_id", "second_id", "chosen_id", "decided_in")
        return [
            dict(zip(columns, (f, *self.net.down[f][:2], *self.net.choice(f))))
            for f in self.net.forks()
        ]

    def divergence_rejoin_points(self):
        columns = (
            "hydroid",
            "first_id",
            "second_id",
            "rejoin_id",
            "first_steps",
            "second_steps",
            "shorter_id",
        )
        return [
            dict(zip(columns, (f, *self.net.down[f][:2], *self.net.rejoin(f))))
            for f in self.net.forks()
        ]

    def walk_down(self):
        for row in self.requests("info"):
            if row.outlet_id is not None:
                end_id = self.net.walk(row.outlet_id, row.extra_basins)
                yield dict(
                    request_id=row.request_id, outlet_id=row.outlet_id, end_id=end_id
                )

    def downstream_trace(self):
        for outlet in self.outlets():
            distance = 0.0
            for node, step in self.net.path(outlet).items():
                distance += (
                    (self.lines[node].lengthkm or 0)
                    if step and node in self.lines
                    else 0
                )
                yield dict(
                    outlet_id=outlet, step=step, segment_id=node, distance_km=distance
                )

    def incremental_basins(self):
        outlets = self.outlets()
        members_by_outlet = defaultdict(list)
        for node in outlets | set(self.features):
            members_by_outlet[
                next((n for n in self.net.path(node) if n in outlets), None)
            ].append(node)
        for outlet in outlets:
            yield dict(
                outlet_id=outlet,
                n_segments=len(members_by_outlet[outlet]),
                local_areasqkm=sum(
                    self.area_of(node) or 0.0 for node in members_by_outlet[outlet]
                ),
                next_outlet_id=next(
                    (
                        node
                        for node in list(self.net.path(outlet))[1:]
                        if node in outlets
                    ),
                    None,
                ),
            )

    # Flowline traversal.

    @cached_property
    def line_graph(self):
        lines_by_from_node = defaultdict(list)
        for row in self.lines.values():
            if row.vaa_fromnode is not None:
                lines_by_from_node[row.vaa_fromnode].append(row)
        ranked = sorted(
            (
                source.vaa_dnhydroseq is None
                or target.vaa_hydroseq != source.vaa_dnhydroseq,
                target.comid,
                comid,
            )
            for comid, source in self.lines.items()
            for target in lines_by_from_node[source.vaa_tonode]
        )
        return Graph(
            (source, target) for _, target, source in ranked if source != target
        )

    def stream_order(self):
        main_graph = Graph(
            (comid, targets[0])
            for comid, targets in self.line_graph.down.items()
            if targets
        )

        @cache
        def compute_order(comid):
            orders, magnitudes = (
                zip(*map(compute_order, main_graph.up[comid]))
                if main_graph.up[comid]
                else ((1,), (1,))
            )
            return max(orders) + (orders.count(max(orders)) > 1), sum(magnitudes)

        for comid in self.lines:
            order, magnitude = (
                compute_order(comid)
                if len(main_graph.loop_of(comid)) == 1
                else (None, None)
            )
            yield dict(comid=comid, stream_order=order, magnitude=magnitude)

    def routing_order(self):
        sccs = {comid: self.line_graph.loop_of(comid) for comid in self.lines}

        @cache
        def compute_level(group):
            predecessors = {
                min(sccs[source])
                for c in sccs[group]
                for source in self.line_graph.up[c]
            } - {group}
            return max(map(compute_level, predecessors), default=-1) + 1

        return [
            dict(comid=comid, group_id=min(scc), wave=compute_level(min(scc)))
            for comid, scc in sccs.items()
        ]

    def import_flowline_network(self):
        for comid, row in self.lines.items():
            yield dict(
                comid=comid,
                new_feature=comid not in self.features,
                new_geometry=comid not in self.geoms
                and self.jts.of_type(row.wkt, "LineString") is not None,
                new_targets=sorted(
                    set(self.line_graph.down[comid]) - set(self.live.down[comid])
                ),
            )

    def repair_flow_network(self):
        existing_links = [
            (source, target)
            for source in self.features
            for target in self.net.down[source]
        ]
        main_graph = Graph(
            (comid, targets[0])
            for comid, targets in list(self.line_graph.down.items())
            if targets
        )
        links = list(existing_links)
        for node in self.features:
            if self.ftype(node) is not None and not set(self.net.down[node]) - {node}:
                links += [
                    (node, n)
                    for n in list(main_graph.path(node))[1:]
                    if self.ftype(n) == self.ftype(node)
                ][:1]
        actions = dict.fromkeys(links, "added") | dict.fromkeys(existing_links, "kept")

        def get_cut_priority(node, graph, scc):
            hydroseq = getattr(self.lines.get(node), "vaa_hydroseq", None)
            area = getattr(self.attrs.get(node), "cumdrainag", None)
            return (
                set(graph.down[node]) <= scc,
                hydroseq is None,
                hydroseq or 0,
                area is None,
                -(area or 0),
                node,
            )

        def cut_links(pairs, action):
            actions.update(dict.fromkeys(pairs, action))
            return Graph(pair for pair in links if actions[pair] in ("kept", "added"))

        graph = Graph(links)
        while sccs := {
            frozenset(nodes)
            for n in self.features
            if (nodes := graph.loop_of(n)) & set(graph.down[n])
        }:
            cut_nodes = {
                min(get_cut_priority(node, graph, scc) for node in scc)[-1]: scc
                for scc in sccs
            }
            graph = cut_links(
                [(n, t) for n in cut_nodes for t in graph.down[n] if t in cut_nodes[n]],
                "cut_loop",
            )
        tidal = {row.comid for row in self.rows["flowline_tides"] if row.is_tidal}
        for fork in set(graph.forks()) - tidal:
            valid_targets = set(graph.down[fork]) & set(self.line_graph.down[fork]) or {
                graph.successor(fork)
            }
            actions |= {
                (fork, target): "cut_fork"
                for target in graph.down[fork]
                if target not in valid_targets
            }
        output_links = (
            pair for pair in links if pair in existing_links or actions[pair] == "added"
        )
        return [
            dict(from_id=source, to_id=target, action=actions[source, target])
            for source, target in output_links
        ]

    # Points.

    def locate_points(self):
        for row in self.requests("locate"):
            comid = self.locate(row.lon, row.lat)
            record = dict.fromkeys(
                ("areasqkm", "cumdrainag", "wktgeom", *LAND_COVER_MEASURES)
            )
            if comid in self.cover and comid in self.attrs:
                record = vars(self.cover[comid]) | dict(
                    areasqkm=self.area_of(comid),
                    cumdrainag=total(
                        [(self.attrs[comid].cumdrainag, area_factor(row.area_units))]
                    ),
                    wktgeom=self.store.get(comid),
                )
            yield dict(request_id=row.request_id, comid=comid) | record

    def streaming_locate_points(self):
        for row in self.requests("locate"):
            comid = self.locate(row.lon, row.lat)
            gnis_attrs = {
                name: getattr(self.lines.get(comid), name, None)
                for name in ("gnis_id", "gnis_name")
            }
            yield dict(
                request_id=row.request_id,
                requested_at=row.requested_at,
                comid=comid,
                **gnis_attrs,
            )

    def snap_points_to_flowlines(self):
        lines = GeometryIndex(
            self.jts,
            (
                (c, self.jts.of_type(row.wkt, "LineString"))
                for c, row in self.lines.items()
            ),
        )
        for row in self.requests("locate"):
            point = self._point(row.lon, row.lat)
            distances = {
                comid: lines[comid].distance(point)
                for comid in (lines.near(point, 0.0101) if point else [])
            }
            min_dist = min(
                (dist for dist in distances.values() if dist <= 0.01), default=None
            )
            nearest = (
                None
                if min_dist is None
                else min(c for c, dist in distances.items() if dist - min_dist <= 1e-12)
            )
            yield dict(request_id=row.request_id, comid=nearest, distance=min_dist)

    def _sites(self):
        for hydroid, feature in sorted(self.features.items()):
            point = (
                self.jts.of_type(self.geoms.get(hydroid), "Point")
                if feature.bundle == "site"
                else None
            )
            if point and point.getGeometryType() == "Point":
                coords = point.getX(), point.getY()
                yield hydroid, coords, self.locate(*coords)

    def site_pair_confluences(self):
        def sum_km(path, end):
            return (
                sum(
                    self.lines[n].lengthkm or 0.0
                    for n in list(path)[1 : path[end] + 1]
                    if n in self.lines
                )
                + 0.0
            )

        for (a, coords_a, comid_a), (b, coords_b, comid_b) in itertools.combinations(
            self._sites(), 2
        ):
            if None not in (comid_a, comid_b) and math.dist(coords_a, coords_b) <= 0.05:
                path_a, path_b = self.net.path(comid_a), self.net.path(comid_b)
                meet_id = min(
                    path_a.keys() & path_b.keys(),
                    key=lambda n: (path_a[n] + path_b[n], n),
                    default=None,
                )
                km_a, km_b = (
                    (None, None)
                    if meet_id is None
                    else (sum_km(path_a, meet_id), sum_km(path_b, meet_id))
                )
                pair = dict(site_a=a, site_b=b, comid_a=comid_a, comid_b=comid_b)
                yield pair | dict(
                    meet_id=meet_id,
                    km_a=km_a,
                    km_b=km_b,
                    chosen_id=self.net.winner(comid_a, comid_b),
                )

    def nearest_gauges(self):
        def get_length_m(comid):
            return math.floor(
                max(getattr(self.lines.get(comid), "lengthkm", None) or 0, 0) * 1000
                + 0.5
            )

        def get_drainage(comid):
            return max(getattr(self.attrs.get(comid), "cumdrainag", None) or 0, 0)

        @cache
        def find_nearest(start, direction):
            distances, queue = {}, [(0, start)]
            while queue:
                distance, node = heapq.heappop(queue)
                if node not in distances:
                    distances[node] = distance
                    for nbr in getattr(self.net, direction)[node]:
                        heapq.heappush(
                            queue,
                            (
                                distance
                                + get_length_m(nbr if direction == "down" else node),
                                nbr,
                            ),
                        )
            reachable = [
                (distances[comid], hydroid, comid)
                for hydroid, comid in gauges
                if comid in distances
            ]
            distance, hydroid, comid = min(reachable, default=(None, None, None))
            ratio = (
                get_drainage(start) / get_drainage(comid)
                if get_drainage(start) and get_drainage(comid)
                else None
            )
            return {
                f"{direction}_gauge_id": hydroid,
                f"{direction}_m": distance,
                f"{direction}_ratio": ratio,
            }

        gauges = [
            (site, c)
            for site, _, c in self._sites()
            if self.ftype(site) == "gauge" and c is not None
        ]
        for row in self.requests("locate"):
            comid = self.locate(row.lon, row.lat)
            yield dict(request_id=row.request_id, comid=comid) | find_nearest(
                comid, "down"
            ) | find_nearest(comid, "up")

    def segment_list_report(self):
        def get_drainage(comid):
            area = getattr(self.attrs.get(comid), "cumdrainag", None)
            return -math.inf if area is None else area

        segment_lists = defaultdict(list)
        for comid, line in sorted(self.lines.items()):
            if re.fullmatch("[0-9]{14}", line.reachcode or ""):
                segment_lists[line.reachcode[:8]].append(comid)
        for list_id, members in segment_lists.items():
            outlet = max(members, key=get_drainage)
            channel = [
                c
                for c in members
                if c in self.attrs
                and self.lines[c].gnis_id == self.lines[outlet].gnis_id
            ]
            length = total((self.lines[c].lengthkm,) for c in channel)
            rise = total((self.lines[c].lengthkm, self.attrs[c].slope) for c in channel)
            dissolved = self._dissolved(outlet, self.catchment_texts(members))
            yield dict(
                list_id=list_id,
                n_members=len(members),
                **{
                    name: dissolved[name]
                    for name in ("outlet_id", "n_polygons", "area")
                },
                **self.land_use(dict.fromkeys(members, 1), SQMI_PER_SQKM),
                n_segments=len(channel),
                c_slope=rise / length if rise is not None and length else None,
                drainage_area=max(
                    {get_drainage(c) for c in channel} - {-math.inf}, default=None
                ),
                reachlen=length,
                length_slope_sum=rise,
            )

    def basin_withdrawals(self):
        varids = {
            row.varid
            for row in self.rows["variable_defs"]
            if row.varkey == "withdrawal_mgd"
        }
        sorted_props = sorted(self.rows["feature_props"], key=lambda row: row.pid)
        permits = {
            p.featureid: p.propvalue
            for p in sorted_props
            if p.varid in varids and p.entity_type == "feature"
        }
        withdrawals = defaultdict(list)
        for hydroid, _, comid in self._sites():
            withdrawals[comid].append(permits.get(hydroid) or 0.0)
        for outlet in self.outlets():
            amounts = [
                amount
                for member in self.net.upstream(outlet)
                for amount in withdrawals[member]
            ]
            yield dict(
                outlet_id=outlet, n_sites=len(amounts), withdrawal_mgd=sum(amounts, 0.0)
            )

    def _point_outlets(self):
        for row in self.requests("delineate"):
            comid = self.locate(row.lon, row.lat)
            yield row.request_id, (
                None if comid is None else self.net.walk(comid, row.extra_basins)
            )

    def point_basin_report(self):
        for request_id, outlet in self._point_outlets():
            members = {} if outlet is None else self.net.upstream(outlet)
            land_cover = self.land_use(dict.fromkeys(members, 1.0), SQMI_PER_SQKM)
            del land_cover["n_catchments"]
            joined = [
                (self.lines[c], self.attrs[c])
                for c in members
                if c in self.lines and c in self.attrs
            ]
            outlet_gnis_ids = (
                [self.lines[outlet].gnis_id] if outlet in self.lines else []
            )
            channel = [
                (line, attrs)
                for line, attrs in joined
                if line.gnis_id in outlet_gnis_ids
            ]
            length = total((line.lengthkm,) for line, _ in channel)
            yield dict(
                request_id=request_id,
                outlet_comid=outlet,
                n_members=len(members) or None,
                c_slope=(
                    total((line.lengthkm, a.slope, 1 / length) for line, a in channel)
                    if length
                    else None
                ),
                drainage_area=max(
                    (a.cumdrainag for _, a in channel if a.cumdrainag is not None),
                    default=None,
                ),
                reachlen=length,
                **land_cover,
            )

    # Zones.

    def catchment_overlap(self):
        for row in self.requests("zone"):
            for comid, ratio in self.zone_shares(row.wkt).items():
                yield dict(
                    request_id=row.request_id,
                    comid=comid,
                    areasqkm_orig=self.area_of(comid),
                    ratio=ratio,
                )

    def extract_study_areas(self):
        parsed_lines = (
            (comid, self.jts.of_type(row.wkt, "LineString"))
            for comid, row in self.lines.items()
        )
        lines = GeometryIndex(
            self.jts,
            ((comid, line) for comid, line in parsed_lines if line and line.isValid()),
        )
        sites = GeometryIndex(
            self.jts,
            (
                (hydroid, self.jts.point(*coords))
                for hydroid, coords, _ in self._sites()
            ),
        )
        for row in self.requests("zone"):
            if not (zone := self.jts.usable(row.wkt)):
                continue
            parts = [
                ("catchment", c, ratio, self.area_of(c))
                for c, ratio in self.zone_shares(row.wkt).items()
            ]
            for comid in lines.near(zone):
                ratio = (
                    self.jts.shared_length(lines[comid], zone)
                    / lines[comid].getLength()
                )
                parts += [("flowline", comid, ratio, self.lines[comid].lengthkm)] * (
                    ratio > 1e-9
                )
            parts += [
                ("site", hydroid, 1.0, None)
                for hydroid in sites.near(zone)
                if zone.covers(sites[hydroid])
            ]
            for layer, item_id, ratio, full_amount in parts:
                item = dict(request_id=row.request_id, layer=layer, item_id=item_id)
                yield item | dict(share=ratio, amount=total([(ratio, full_amount)]))

    def zone_land_use(self):
        for row in self.requests("zone"):
            land_cover = self.land_use(
                self.zone_shares(row.wkt), area_factor(row.area_units)
            )
            yield dict(request_id=row.request_id, **land_cover)

    def streaming_zone_land_use(self):
        return [
            result
            for result, row in zip(self.zone_land_use(), self.requests("zone"))
            if self.jts.usable(row.wkt)
        ]

    def zone_outlets(self):
        for row in self.requests("zone"):
            overlaps = self.zone_shares(row.wkt)
            successors = {
                comid: self.net.successor(comid)
                for comid in overlaps
                if comid in self.features
            }
            outlets = [
                comid
                for comid, target in successors.items()
                if target == comid or target not in overlaps
            ]
            drainage = {
                comid: getattr(self.attrs.get(comid), "cumdrainag", None)
                for comid in outlets
            }
            ranked = sorted(
                outlets,
                key=lambda comid: (
                    drainage[comid] is None,
                    -(drainage[comid] or 0),
                    comid,
                ),
            )
            for c in ranked:
                record = dict(
                    comid=c,
                    next_id=successors[c],
                    cumdrainag=drainage[c],
                    is_main=c == ranked[0],
                )
                yield dict(request_id=row.request_id, **record)

    def zone_contributing_area(self):
        for row in self.requests("zone"):
            overlaps = self.zone_shares(row.wkt)
            upstream_ids = self.net.upstream(*overlaps).keys() - overlaps.keys()
            yield dict(
                request_id=row.request_id,
                n_inside=len(overlaps),
                inside_areasqkm=total(
                    (self.area_of(comid), ratio) for comid, ratio in overlaps.items()
                )
                or 0.0,
                n_upstream=len(upstream_ids),
                upstream_areasqkm=total(
                    (self.area_of(comid),) for comid in upstream_ids
                )
                or 0.0,
            )

    # Basin boundaries.

    def _dissolved(self, outlet, wkts):
        row = dict(
            outlet_id=outlet,
            n_polygons=sum(self.jts.usable(wkt) is not None for wkt in wkts),
        )
        if not row["n_polygons"]:
            return row | dict(area=None, width=None, height=None)
        geom = self.outline(wkts)
        xmin, ymin, xmax, ymax = self.jts.box(geom)
        return row | dict(area=geom.getArea(), width=xmax - xmin, height=ymax - ymin)

    def dissolve_catchments(self):
        return [
            self._dissolved(outlet, self.catchment_texts(self.net.upstream(outlet)))
            for outlet in self.outlets()
        ]

    def dissolve_features(self):
        for hydroid in self.features:
            if self.ftype(hydroid) == "nhd_huc12" and set(self.net.down[hydroid]) <= {
                hydroid
            }:
                yield self._dissolved(
                    hydroid,
                    [self.geoms.get(member) for member in self.net.upstream(hydroid)],
                )

    def _from_store(self, outlet, store):
        members = self.net.upstream(outlet, stop_at=store).keys()
        unstored_ids = members - store.keys()
        stored_ids = sorted(members & store.keys())
        geom = self.outline(
            self.catchment_texts(unstored_ids), [store[comid] for comid in stored_ids]
        )
        return dict(
            n_flow_segments=len(unstored_ids),
            merged_segments=stored_ids,
            area=geom and geom.getArea(),
        )

    def dissolve_with_stored(self):
        return [
            dict(outlet_id=outlet) | self._from_store(outlet, self.store)
            for outlet in self.outlets()
        ]

    def delineate_basins(self):
        null_basin = dict.fromkeys(("n_flow_segments", "merged_segments", "area"))
        for request_id, outlet in self._point_outlets():
            basin = (
                null_basin if outlet is None else self._from_store(outlet, self.store)
            )
            yield dict(
                request_id=request_id,
                outlet_comid=outlet,
                areasqkm=self.area_of(outlet),
            ) | basin

    def refresh_basin_shapes(self):
        outlets = self.outlets("refresh")
        reusable_wkts = {
            comid: wkt for comid, wkt in self.store.items() if comid not in outlets
        }
        result = {
            comid: ("kept", self.jts.area(wkt)) for comid, wkt in self.store.items()
        }
        for outlet in outlets:
            if area := self._from_store(outlet, reusable_wkts)["area"]:
                result[outlet] = "replaced" if outlet in self.store else "added", area
        return [
            dict(comid=comid, status=status, area=area)
            for comid, (status, area) in result.items()
        ]

    def basin_polygonize(self):
        for outlet in self.outlets():
            geoms = [
                self.jts.of_type(wkt, "Polygon")
                for wkt in self.catchment_texts(self.net.upstream(outlet))
            ]
            areas = [
                area
                for area in self.jts.face_areas([geom for geom in geoms if geom])
                if area > 1e-12
            ]
            largest = max(areas, default=None)
            yield dict(
                outlet_id=outlet,
                n_faces=len(areas),
                area=sum(areas) or None,
                largest_area=largest,
            )

    def audit_stored_shapes(self):
        for comid, wkt in self.store.items():
            members, stored = self.net.upstream(comid), self.jts.usable(wkt)
            current = self.jts.union(
                [self.polygons[member] for member in members if member in self.polygons]
            )
            ratios = dict(basin_share=None, stored_share=None)
            if stored and current:
                overlap = self.jts.shared_area(current, stored)
                ratios = dict(
                    basin_share=overlap / current.getArea(),
                    stored_share=overlap / stored.getArea(),
                )
            yield dict(comid=comid, n_members=len(members)) | ratios

    # Edits.

    def _replay(self, *kinds):
        store = {comid: (None, wkt) for comid, wkt in self.store.items()}
        for row in self.requests(*kinds):
            if row.kind == "delete":
                store.pop(row.outlet_id, None)
            elif row.outlet_id is not None and self.jts.usable(row.wkt):
                if row.do_overwrite or row.outlet_id not in store:
                    store[row.outlet_id] = row.request_id, row.wkt
        return [
            dict(comid=comid, request_id=req_id, area=self.jts.area(wkt))
            for comid, (req_id, wkt) in store.items()
        ]

    def replay_outline_lookups(self):
        store = {
            comid: dict(has_shape=True, stored_by=None, withdrawn_by=None)
            for comid in self.store
        }
        not_found = dict(has_shape=False, stored_by=None, withdrawn_by=None)
        lookups = []
        for row in self.requests("info", "locate", "store", "delete", "refresh"):
            comid = (
                self.locate(row.lon, row.lat) if row.kind == "locate" else row.outlet_id
            )
            can_store = (
                row.kind == "store"
                and self.jts.usable(row.wkt)
                and (row.do_overwrite or comid not in store)
            )
            if row.kind in ("info", "locate"):
                lookups.append(
                    (
                        dict(request_id=row.request_id, comid=comid),
                        store.get(comid, not_found),
                    )
                )
            elif comid is not None and (can_store or row.kind != "store"):
                store.pop(comid, {})["withdrawn_by"] = row.request_id
                if row.kind != "delete":
                    store[comid] = dict(
                        has_shape=True, stored_by=row.request_id, withdrawn_by=None
                    )
        return [lookup | version for lookup, version in lookups]

    def store_basin_shapes(self):
        return self._replay("store")

    def streaming_shape_store(self):
        return self._replay("store", "delete")

    def upsert_features(self):
        upserts = {}
        for row in self.requests("save"):
            change = dict(
                request_id=row.request_id,
                created=row.hydroid is None,
                area=self.jts.area(row.wkt),
            )
            if row.hydroid is None:
                new = dict(
                    feature_name=row.feature_name, ftype=row.ftype, bundle="watershed"
                )
                upserts["new", row.request_id] = change | new
            elif row.hydroid in self.features and change["area"]:
                old = self.features[row.hydroid]
                upserts[row.hydroid] = change | dict(
                    feature_name=old.feature_name, ftype=old.ftype, bundle=old.bundle
                )
        return upserts.values()

    def add_merged_features(self):
        for row in self.requests("merge"):
            members = {} if row.outlet_id is None else self.net.upstream(row.outlet_id)
            geom = self.outline([self.geoms.get(member) for member in members])
            basin = len(members), geom and geom.getArea()
            if row.hydroid is None:
                values = (
                    "created",
                    row.feature_name,
                    "nhd_full_drainage" if row.ftype is None else row.ftype,
                    *basin,
                )
            elif row.hydroid in self.features:
                values = (
                    "updated",
                    self.features[row.hydroid].feature_name,
                    self.ftype(row.hydroid),
                    *basin,
                )
            else:
                values = "unknown", None, None, None, None
            yield dict(
                zip(("outcome", "feature_name", "ftype", "n_members", "area"), values),
                request_id=row.request_id,
            )

    # Hydrologic units.

    @cached_property
    def parents(self):
        enclosing = {
            hydroid: self.units.containing(geom.getInteriorPoint())
            for hydroid, geom in self.units.items()
        }
        return {
            h: [
                p
                for p in candidates
                if HUC_CODE_LENGTHS[self.ftype(p)] < HUC_CODE_LENGTHS[self.ftype(h)]
            ]
            for h, candidates in enclosing.items()
        }

    def assign_parent_units(self):
        pairs = [
            (child, parent)
            for child, parents in self.parents.items()
            for parent in parents
        ]
        return [
            dict(
                child_id=c,
                parent_id=p,
                child_ftype=self.ftype(c),
                parent_ftype=self.ftype(p),
            )
            for c, p in pairs
        ]

    def export_unit_crossings(self):
        huc12s = {unit for unit in self.parents if self.ftype(unit) == "nhd_huc12"}
        huc12_links = [
            (source, target)
            for source in huc12s
            for target in self.net.down[source]
            if target in huc12s
        ]
        for source, target in huc12_links:
            for from_id, to_id in (
                (a, b) for a in self.parents[source] for b in self.parents[target]
            ):
                if from_id != to_id and self.ftype(from_id) == self.ftype(to_id):
                    row = dict(unit_ftype=self.ftype(from_id))
                    for prefix, unit in {
                        "to": to_id,
                        "huc12": target,
                        "next_huc12": source,
                        "from": from_id,
                    }.items():
                        row |= {
                            f"{prefix}_hydroid": unit,
                            f"{prefix}_hydrocode": self.features[unit].hydrocode,
                        }
                    yield row

    def rollup_links(self):
        columns = (
            "from_hydroid",
            "to_hydroid",
            "unit_ftype",
            "from_hydrocode",
            "to_hydrocode",
        )
        counts = Counter(
            tuple(row[name] for name in columns) for row in self.export_unit_crossings()
        )
        return [
            dict(zip(columns, key), n_crossings=count) for key, count in counts.items()
        ]

    def import_crossings_as_links(self):
        for row in self.rollup_links():
            yield row | dict(
                appended=row["to_hydroid"] not in self.live.down[row["from_hydroid"]]
            )

    def _headwaters(self, level, new_targets):
        """Return a HUC level's headwaters, the headwater flag variable and the unflagged headwaters."""
        units = [
            h
            for h, row in self.features.items()
            if (row.ftype, row.bundle) == (level, "watershed")
        ]
        targets = {
            unit: self.live.down[unit] + new_targets.get(unit, []) for unit in units
        }
        headwaters = {unit for unit in units if targets[unit]} - {
            target for ids in targets.values() for target in ids
        }
        variables = [
            row for row in self.rows["variable_defs"] if row.varkey == "isheadwater"
        ]
        variable = min(variables, key=lambda row: row.varid, default=None)
        if variable is None:
            return headwaters, None, set()
        flags = [
            p
            for p in self.rows["feature_props"]
            if (p.varid, p.entity_type) == (variable.varid, "feature")
        ]
        return headwaters, variable, headwaters - {row.featureid for row in flags}

    def flag_headwaters(self):
        _, variable, unflagged = self._headwaters("nhd_huc12", {})
        common = dict(propvalue=1.0, entity_type="feature", bundle="properties")
        return [
            dict(
                featureid=unit,
                varid=variable.varid,
                propname=variable.varname,
                **common,
            )
            for unit in unflagged
        ]

    def _topology(self, level):
        crossings = Counter()
        new_targets = defaultdict(list)
        for row in self.import_crossings_as_links():
            crossings[row["from_hydroid"]] += row["n_crossings"]
            new_targets[row["from_hydroid"]] += [row["to_hydroid"]] * row["appended"]
        headwaters, _, unflagged = self._headwaters(level, new_targets)
        for unit in self.features:
            if self.ftype(unit) == level:
                row = dict(
                    hydroid=unit,
                    n_crossings=crossings[unit],
                    new_targets=sorted(new_targets[unit]),
                )
                yield row | dict(
                    is_headwater=unit in headwaters, flag_added=unit in unflagged
                )

    def build_huc10_topology(self):
        return self._topology("nhd_huc10")

    def build_huc8_topology(self):
        return self._topology("nhd_huc8")

    @cached_property
    def majority(self):
        majority_units = {}
        for hydroid in self.units:
            for comid, ratio in self.zone_shares(self.geoms[hydroid]).items():
                if ratio > 0.5:
                    majority_units.setdefault(
                        (comid, HUC_CODE_LENGTHS[self.ftype(hydroid)]), hydroid
                    )
        return majority_units

    def catchment_unit_crosswalk(self):
        for comid in self.catchments:
            yield dict(comid=comid) | {
                f"huc{n}_id": self.majority.get((comid, n))
                for n in HUC_CODE_LENGTHS.values()
            }

    def derive_huc12_links(self):
        links = [
            (source, target)
            for source in self.lines
            for target in self.line_graph.down[source]
        ]
        counts = Counter(
            tuple(self.majority.get((comid, 12)) for comid in pair) for pair in links
        )
        for (from_unit, to_unit), count in counts.items():
            if None not in (from_unit, to_unit) and from_unit != to_unit:
                is_linked = to_unit in self.live.down[from_unit]
                yield dict(
                    from_unit=from_unit,
                    to_unit=to_unit,
                    n_crossings=count,
                    is_linked=is_linked,
                )

    def unit_land_use(self):
        for hydroid, row in self.features.items():
            if row.ftype in HUC_CODE_LENGTHS:
                land_cover = self.land_use(
                    self.zone_shares(self.geoms.get(hydroid)), SQMI_PER_SQKM
                )
                yield dict(hydroid=hydroid, ftype=row.ftype, **land_cover)

    # Audits and geometry tables.

    def audit_unit_codes(self):
        for hydroid, row in self.features.items():
            if row.ftype not in ("nhd_huc12", "nhd_huc10"):
                continue
            parents = [
                p
                for p in self.parents.get(hydroid, [])
                if HUC_CODE_LENGTHS[self.ftype(p)] == HUC_CODE_LENGTHS[row.ftype] - 2
            ]
            parent = self.features[parents[0]] if len(parents) == 1 else None
            if parent is None:
                status = (
                    "several_parents"
                    if parents
                    else "no_parent" if hydroid in self.units else "no_polygon"
                )
            elif not all(
                re.fullmatch(
                    "[0-9]" * HUC_CODE_LENGTHS[unit.ftype], unit.hydrocode or ""
                )
                for unit in (row, parent)
            ):
                status = "bad_code"
            else:
                status = (
                    "ok" if row.hydrocode.startswith(parent.hydrocode) else "mismatch"
                )
            yield dict(
                hydroid=hydroid,
                n_parents=len(parents),
                parent_id=parent and parent.hydroid,
                status=status,
            )

    def audit_catchment_overlaps(self):
        for comid_a, geom in self.polygons.items():
            for comid_b in self.polygons.near(geom):
                overlap = (
                    self.jts.shared_area(geom, self.polygons[comid_b])
                    if comid_a < comid_b
                    else 0
                )
                ratios = [
                    overlap / self.polygons[comid].getArea()
                    for comid in (comid_a, comid_b)
                    if overlap
                ]
                if max(ratios, default=0) > 1e-9:
                    yield dict(
                        comid_a=comid_a,
                        comid_b=comid_b,
                        ratio_a=ratios[0],
                        ratio_b=ratios[1],
                    )

    def audit_segment_tables(self):
        tables = dict(
            catchment=self.catchments,
            land_cover=self.cover,
            flow_attrs=self.attrs,
            flowline=self.lines,
        )
        for comid in set().union(*tables.values()):
            cover_pcts = [
                getattr(self.cover[comid], name)
                for name in LAND_COVER_MEASURES[:-1]
                if comid in self.cover
            ]
            checks = {
                f"no_{name}": comid not in table for name, table in tables.items()
            } | dict(
                bad_polygon=comid in self.catchments and comid not in self.polygons,
                bad_area=comid in self.catchments and (self.area_of(comid) or 0) <= 0,
                bad_cover=cover_pcts
                and (None in cover_pcts or not 99 <= round(sum(cover_pcts), 2) <= 101),
            )
            if any(checks.values()):
                yield dict(
                    comid=comid,
                    problems=[problem for problem, failed in checks.items() if failed],
                )

    def prepare_geometries(self):
        for row in self.rows["feature_geoms"]:
            geom, details = self.jts.read(row.wkt), [None] * 6
            if geom is None:
                status = "unreadable" if (row.wkt or "").strip() else "missing"
            elif geom.isEmpty() or not geom.isValid():
                status = "empty" if geom.isEmpty() else "invalid"
            else:
                geom_type = geom.getGeometryType().upper()
                multi_type = (
                    geom_type
                    if geom_type.startswith(("MULTI", "GEOMETRY"))
                    else f"MULTI{geom_type}"
                )
                status = "ok"
                details = [multi_type, 4269, *self.jts.box(geom)]
            columns = (
                "entity_id",
                "entity_type",
                "status",
                "geom_type",
                "srid",
                "xmin",
                "ymin",
                "xmax",
                "ymax",
            )
            yield dict(zip(columns, (row.entity_id, row.entity_type, status, *details)))

    def prepare_points(self):
        for row in self.requests("locate"):
            status = "missing" if None in (row.lon, row.lat) else "invalid"
            details = [None] * 6
            if self._point(row.lon, row.lat):
                status = "ok"
                details = ["MULTIPOINT", 4269, row.lon, row.lat, row.lon, row.lat]
            columns = (
                "request_id",
                "status",
                "geom_type",
                "srid",
                "xmin",
                "ymin",
                "xmax",
                "ymax",
            )
            yield dict(zip(columns, (row.request_id, status, *details)))

    def export_geometries(self):
        for hydroid, row in self.features.items():
            geom = self.jts.read(self.geoms.get(hydroid))
            if geom is not None and not geom.isEmpty() and geom.isValid():
                attrs = {
                    name: getattr(row, name) or None
                    for name in ("hydrocode", "feature_name", "ftype")
                }
                geom_type = geom.getGeometryType().upper()
                yield dict(
                    hydroid=hydroid,
                    geom_type=geom_type,
                    n_points=geom.getNumPoints(),
                    **attrs,
                )
