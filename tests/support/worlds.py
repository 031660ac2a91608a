"""Builders for small test tables. All rivers, names, codes and invalid geometries are synthetic."""

import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riverloom.operators.network import Network
from riverloom.sources.schemas import NLCD_COLUMNS, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

BASE_TIMESTAMP = datetime(2024, 3, 1)
BOW_TIE_WKT = "POLYGON((0 0, 1 1, 1 0, 0 1, 0 0))"
INVALID_POLYGON_WKTS = [
    None,
    "",
    "  ",
    "POLYGON EMPTY",
    "POLYGON((0 0, 1 0, 1",
    "POLYGON((0 0, 1 0, 1 1))",
    "POINT(1 1)",
    BOW_TIE_WKT,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'Río "Seco", east',
    "tab\there",
    "back\\slash",
    "\\N",
    "two\nlines",
    "#1",
    "\\t",
]


def create_arrow_table(table_name, rows):
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_parquet_file(data_dir, table_name, rows):
    """Append one Parquet file to the table ``table_name``."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write every table in ``SCHEMAS``, creating empty tables for those not provided."""
    for table_name in SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def ring(points):
    return "(" + ", ".join(f"{x!r} {y!r}" for x, y in [*points, points[0]]) + ")"


def box(xmin, ymin, xmax, ymax):
    return f"POLYGON({ring([(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax)])})"


def make_link_row(source, target, delta=0, **overrides):
    return {
        "entity_id": source,
        "target_id": target,
        "delta": delta,
        "entity_type": "feature",
        "deleted": 0,
    } | overrides


def make_request_row(request_id, kind, minute=0, **fields):
    return {
        "request_id": request_id,
        "kind": kind,
        "requested_at": BASE_TIMESTAMP + timedelta(minutes=minute),
    } | fields


def make_network_tables(edges, ftypes=None, bundle="waterline"):
    """Build ``features`` and ``flow_links`` rows from edges listed in priority order."""
    node_ids = sorted({node for edge in edges for node in edge})
    return {
        "features": [
            {
                "hydroid": node,
                "ftype": (ftypes or {}).get(node, "river"),
                "bundle": bundle,
            }
            for node in node_ids
        ],
        "flow_links": [
            make_link_row(source, target, delta)
            for delta, (source, target) in enumerate(edges)
        ],
    }


def create_network(spark, edges, ftypes=None):
    return Network(
        *(
            create_df(spark, table_name, rows)
            for table_name, rows in make_network_tables(edges, ftypes).items()
        )
    )


def create_outlets_df(spark, *outlet_ids):
    return spark.createDataFrame(
        pa.table({"outlet_id": pa.array(outlet_ids, pa.int64())})
    )


def write_edge_case_dataset(data_dir, seed=7, size=12):
    return write_tables(data_dir, **_EdgeCaseDataset(random.Random(seed), size).tables)


class _EdgeCaseDataset:
    """A jittered grid of catchments that drains to one corner, with randomly injected data quality issues."""

    def __init__(self, rng, size):
        self.rng, self.size = rng, size
        self.tables = {table_name: [] for table_name in SCHEMAS}
        self.ids = iter(rng.sample(range(2**33, 2**33 + 100 * size**2), 10 * size**2))
        self.corners = {
            (x, y): (
                round(-80 + (x + rng.uniform(-0.3, 0.3)) / 100, 6),
                round(38 + (y + rng.uniform(-0.3, 0.3)) / 100, 6),
            )
            for x, y in itertools.product(range(size + 1), repeat=2)
        }
        self.cells = {
            cell: next(self.ids) for cell in itertools.product(range(size), repeat=2)
        }
        self.cells[3, 3], self.cells[4, 4] = 0, -5
        self.units = []
        self._add_rivers()
        self._add_units()
        self._add_properties()
        self._add_requests()
        for table_name in ("flow_links", "flowlines", "prop_revisions", "requests"):
            self.tables[table_name] += rng.sample(
                self.tables[table_name], len(self.tables[table_name]) // 10
            )
            rng.shuffle(self.tables[table_name])

    def _mostly(self, default, *edge_cases):
        return (
            self.rng.choice(edge_cases or [None])
            if self.rng.random() < 0.08
            else default
        )

    def _add(self, table, **row):
        self.tables[table].append(row)

    def _block(self, x, y, width):
        offsets = [(i, 0) for i in range(width)] + [(width, i) for i in range(width)]
        offsets += [(width - i, width - j) for i, j in offsets]
        return ring([self.corners[x + i, y + j] for i, j in offsets])

    def _spot(self):
        return (
            -80 + self.rng.uniform(-1, self.size + 1) / 100,
            38 + self.rng.uniform(-1, self.size + 1) / 100,
        )

    def _polygon(self):
        x, y = self._spot()
        width = self.rng.choice([0.002, 0.02, 0.05])
        corner = self.rng.randrange(self.size - 3), self.rng.randrange(self.size - 3)
        wkts = [
            box(x, y, x + width, y + width),
            f" polygon ( {ring([(x, y), (x + width / 3, y + width), (x + width, y)])} ) ",
            f"MULTIPOLYGON(({self._block(*corner, 3)}, {self._block(corner[0] + 1, corner[1] + 1, 1)}))",
            self.rng.choice(INVALID_POLYGON_WKTS),
        ]
        return self.rng.choices(wkts, [4, 3, 2, 2])[0]

    def _targets(self, x, y, grid_size):
        """Pick downstream cells: usually one neighbor towards the origin, sometimes a fork, a back edge or none."""
        downstream_cells = [
            cell for cell in [(x - 1, y), (x, y - 1), (x - 1, y - 1)] if min(cell) >= 0
        ]
        targets = self.rng.sample(
            downstream_cells,
            min(
                len(downstream_cells), self.rng.choices([0, 1, 2, 3], [1, 30, 7, 1])[0]
            ),
        )
        back_edge_cells = [
            cell
            for cell in [(x + 1, y), (x, y + 1), (x + 1, y + 1), (x, y)]
            if max(cell) < grid_size
        ]
        if self.rng.random() < 0.1:
            targets.insert(self.rng.randint(0, 1), self.rng.choice(back_edge_cells))
        return targets

    def _add_links(self, source, targets):
        for delta, target in enumerate(targets):
            overrides = self._mostly(
                {},
                {"deleted": 1},
                {"entity_type": "permit"},
                {"target_id": None},
                {"target_id": 7},
            )
            self.tables["flow_links"].append(
                make_link_row(source, target, self._mostly(delta, 0, 5)) | overrides
            )

    def _add_rivers(self):
        rng = self.rng
        targets_by_cell = {cell: self._targets(*cell, self.size) for cell in self.cells}
        junction_ids = dict(self.cells)
        for targets in targets_by_cell.values():
            for branch in targets[1:]:
                junction_ids[branch] = junction_ids[targets[0]]
        for (x, y), comid in self.cells.items():
            targets = targets_by_cell[x, y]
            self._add_links(comid, [self.cells[cell] for cell in targets])
            (x0, y0), (x1, y1) = self.corners[x, y], self.corners[x + 1, y + 1]
            if rng.random() > 0.03:
                ftype = (
                    "nhdplus_waterline"
                    if rng.random() > 0.03
                    else rng.choice([None, "canal"])
                )
                name = rng.choice(EDGE_CASE_TEXTS)
                self._add(
                    "features",
                    hydroid=comid,
                    ftype=ftype,
                    bundle="waterline",
                    feature_name=name,
                )
            entity_type = self._mostly("feature", "permit")
            self._add(
                "feature_geoms",
                entity_id=comid,
                entity_type=entity_type,
                wkt=f"LINESTRING({x1} {y1} 3, {x0} {y0} 1)",
            )
            self._add(
                "flowlines",
                comid=comid,
                wkt=self._mostly(
                    f"MULTILINESTRING (({x1} {y1} 0,{x0} {y0} 0))",
                    *INVALID_POLYGON_WKTS,
                ),
                fdate=self._mostly("7/4/2018", "2/30/2019", "2018-07-04", None, ""),
                enabled=self._mostly("TRUE", "false", "T", None),
                gnis_id=rng.choice([None, 1, 1, 2 + y // 4]),
                gnis_name=rng.choice(EDGE_CASE_TEXTS),
                lengthkm=self._mostly(rng.uniform(0.2, 3), None, 0.0),
                reachcode=self._mostly(
                    f"020{y // 6}{comid % 10**10:010d}",
                    None,
                    "6.01E+12",
                    "0200000000000x",
                ),
                fcode=rng.choice([46006, 46003, 46003, 46000, 55800, None]),
                vaa_fromnode=self._mostly(junction_ids[x, y], junction_ids[x, y], None),
                vaa_tonode=(
                    junction_ids[targets[0]] if targets else rng.choice([None, 1])
                ),
                vaa_hydroseq=self._mostly(comid + 1),
                vaa_dnhydroseq=(
                    self._mostly(self.cells[targets[0]] + 1, 0, None) if targets else 0
                ),
                vaa_divergence=rng.choice([0, 1, 2, None]),
                vaa_areasqkm=self._mostly(rng.uniform(0.5, 2)),
                ftype="nhdplus_waterline",
            )
            self._add_catchment(x, y, comid)

    def _add_catchment(self, x, y, comid):
        rng, corners = self.rng, self.corners
        (x0, y0), (x1, y1) = corners[x, y], corners[x + 1, y + 1]
        cx, cy = (x0 + x1) / 2, (y0 + y1) / 2
        edge_case_wkts = [
            None,
            f"POLYGON({ring([corners[x, y], corners[x + 1, y + 1], corners[x + 1, y], corners[x, y + 1]])})",
            f"POLYGON({self._block(x, y, 1)}, {ring([(cx, cy), (cx + 0.001, cy), (cx, cy + 0.001)])})",
            f"POLYGON({ring([(x0, y0), (x0 - 0.02, y0 - 0.013), (x0, y0), corners[x + 1, y], (x1, y1)])})",
            box(x0 - 0.004, y0 - 0.004, x1 + 0.002, y1 + 0.002),
        ]
        wkt = (
            rng.choice(edge_case_wkts)
            if rng.random() < 0.2
            else f"MULTIPOLYGON(({self._block(x, y, 1)}))"
        )
        land_cover_pcts = dict.fromkeys(NLCD_COLUMNS, 0.0) | dict(
            zip(rng.sample(NLCD_COLUMNS[:6], 3), (50.0, 30.0, 20.0))
        )
        land_cover_pcts |= {
            "nlcd_92": self._mostly(0.0),
            "pct_cn": self._mostly(0.0, 4.0),
            "pct_mx": 0.0,
        }
        row_by_table = {
            "catchments": {
                "areasqkm": self._mostly(rng.uniform(0.5, 2), None, 0.0),
                "wkt": wkt,
            },
            "land_cover": land_cover_pcts | {"sum_pct": self._mostly(100.0)},
            "flow_attrs": {
                "slope": self._mostly(rng.uniform(0.001, 0.1), None, 0.0),
                "cumdrainag": self._mostly(float(2 * self.size - x - y)),
            },
        }
        for table, row in row_by_table.items():
            if rng.random() > 0.04:
                self._add(table, comid=comid, **row)
        self._add(
            "flowline_tides", comid=comid, is_tidal=x + y < 7 if comid % 7 else None
        )
        if rng.random() < 0.08:
            self._add("basin_shapes", comid=comid, wkt=self._polygon())

    def _add_units(self):
        rng = self.rng
        for ftype, width, digits in (
            ("nhd_huc12", 2, 12),
            ("nhd_huc10", 4, 10),
            ("nhd_huc8", 6, 8),
        ):
            grid_size = self.size // width
            unit_ids = {
                cell: next(self.ids)
                for cell in itertools.product(range(grid_size), repeat=2)
            }
            for (x, y), hydroid in [*unit_ids.items(), ((1, 1), next(self.ids))]:
                huc_code = (
                    "0207000"
                    + "".join(f"{x * width // w}{y * width // w}" for w in (6, 4, 2))[
                        1:
                    ]
                )
                self.units.append(hydroid)
                self._add(
                    "features",
                    hydroid=hydroid,
                    hydrocode=(
                        huc_code[:digits]
                        if rng.random() > 0.3
                        else rng.choice(EDGE_CASE_TEXTS)
                    ),
                    ftype=ftype,
                    bundle=self._mostly("watershed", "landunit", None),
                )
                wkt = self._mostly(
                    f"POLYGON({self._block(x * width, y * width, width)})",
                    *INVALID_POLYGON_WKTS,
                )
                self._add(
                    "feature_geoms", entity_id=hydroid, entity_type="feature", wkt=wkt
                )
                if width == 2 or rng.random() < 0.3:
                    self._add_links(
                        hydroid,
                        [unit_ids[cell] for cell in self._targets(x, y, grid_size)],
                    )
        self.sites = [next(self.ids) for _ in range(25)]
        for hydroid in self.sites:
            self._add(
                "features",
                hydroid=hydroid,
                ftype="gauge" if hydroid % 2 else "well",
                bundle="site",
            )
            wkt = self._mostly(
                "POINT({} {})".format(*self._spot()), None, "POINT EMPTY"
            )
            self._add(
                "feature_geoms", entity_id=hydroid, entity_type="feature", wkt=wkt
            )

    def _add_properties(self):
        rng = self.rng
        for varid, varkey in enumerate(
            ["withdrawal_mgd", "isheadwater", "isheadwater", None], start=1
        ):
            self._add(
                "variable_defs",
                varid=varid,
                varkey=varkey,
                varname=f"It's variable {varid}",
            )
        for pid in range(1, 120):
            varid = rng.choice([1, 1, 1, 2, 3, 4, 9, None])
            row = {
                "pid": pid,
                "varid": varid,
                "propcode": rng.choice(EDGE_CASE_TEXTS),
                "propvalue": self._mostly(float(rng.randint(0, 9))),
                "startdate": rng.choice([None, 0, 1711929600, 1711929601]),
                "enddate": rng.choice([None, None, 1711929600, 1711929601]),
                "featureid": self._mostly(
                    rng.choice(self.sites if varid == 1 else self.units), None, 7
                ),
                "entity_type": self._mostly("feature", "permit"),
            }
            self._add("feature_props", **row)
            if rng.random() < 0.6:
                self._add(
                    "prop_revisions", **row | {"pid": self._mostly(pid, pid + 2000)}
                )

    def _add_requests(self):
        rng = self.rng
        counts = dict(locate=150, info=120, zone=40, basin=40, delineate=25)
        counts |= dict(store=40, merge=20, save=20, refresh=8, delete=15)
        kinds = [kind for kind, count in counts.items() for _ in range(count)]
        edited_comids = [
            row["comid"] for row in self.tables["basin_shapes"][:5]
        ] + list(self.cells.values())[:6]
        for request_id, kind in enumerate(kinds, start=1):
            candidate_ids = (
                self.units
                if kind == "merge"
                else list(self.cells.values()) + self.units[:20]
            )
            candidate_ids = (
                edited_comids
                if kind in ("store", "delete", "refresh")
                else candidate_ids
            )
            edge_case_points = (
                (None, 38.0),
                (float("nan"), 38.0),
                (-80.0, float("inf")),
                self.corners[2, 2],
            )
            lon, lat = self._mostly(self._spot(), *edge_case_points)
            fields = {
                "outlet_id": self._mostly(
                    rng.choice(candidate_ids),
                    None,
                    7,
                    self.cells[0, 0],
                    self.cells[1, 1],
                ),
                "lon": lon,
                "lat": lat,
                "extra_basins": rng.choice([None, -1, 0, 1, 2, 5, 6000, 2**31 - 1]),
                "wkt": self._polygon(),
                "area_units": rng.choice([None, "sqkm", "sqmi", "acres", "Acres"]),
                "length_units": rng.choice([None, "km", "mi", "ft", "yd"]),
                "feature_name": rng.choice(EDGE_CASE_TEXTS),
                "ftype": rng.choice([None, "study_area"]),
                "hydroid": rng.choice([None, None, 7, *self.units[:3]]),
                "do_overwrite": rng.choice([None, True, False, False]),
            }
            self.tables["requests"].append(
                make_request_row(request_id, kind, rng.randrange(12) * 500, **fields)
            )
        self.tables["requests"] += [
            make_request_row(9000 + i, "zone", wkt=box(-85.0, 30.0, -79.95, 45.0))
            for i in range(2)
        ]
