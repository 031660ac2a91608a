"""Round-trip tests for delimited text files. All rows, including the malformed ones, are synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest

from riverloom.plans import feature_store
from riverloom.sources import crossing_files
from riverloom.sources.delimited import read_raw_csv
from riverloom.sources.flowline_csv import COLUMN_TYPES, read_flowlines
from riverloom.sources.tables import Tables
from tests.support.rows import collect_sorted_tuples
from tests.support.worlds import EDGE_CASE_TEXTS, write_tables

ESCAPING_TEST_TEXTS = [
    *EDGE_CASE_TEXTS,
    "0207",
    "\\\\t",
    "ends in \\",
    '"',
    '""',
    " ",
    "null",
]
ESCAPING_TEST_TEXTS += ["a\rb", "a\r\nb", "\N{BYTE ORDER MARK}marked", "\x00"]


def test_crossing_codes_round_trip_through_export_and_import(spark, tmp_path):
    schema = ", ".join(
        f"{name} {'string' if name.endswith('code') else 'bigint'}"
        for name in crossing_files.COLUMNS
    )
    crossings_df = spark.createDataFrame(
        [(i, text) * 5 for i, text in enumerate(ESCAPING_TEST_TEXTS)], schema
    )
    crossing_files.export_crossings(crossings_df, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        crossing_files.import_crossings(spark, str(tmp_path / "out"))
    ) == collect_sorted_tuples(crossings_df)
    lines = [
        line
        for path in (tmp_path / "out").glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert (
        len(lines) == len(ESCAPING_TEST_TEXTS) and "\t".join(["0", "\\N"] * 5) in lines
    )


@pytest.mark.parametrize("line", ["1\ta\t1\ta", "x\ta" + "\t1\ta" * 4])
def test_import_raises_on_malformed_crossing_line(spark, tmp_path, line):
    (tmp_path / "crossings.tsv").write_text(line + "\n")
    with pytest.raises(Exception, match="malformed crossing line"):
        crossing_files.import_crossings(spark, str(tmp_path)).select(
            "from_hydroid"
        ).collect()


def test_exported_names_round_trip_with_standard_csv_reader(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        features=[
            {"hydroid": i, "feature_name": text}
            for i, text in enumerate(ESCAPING_TEST_TEXTS)
        ],
        feature_geoms=[
            dict(entity_id=i, entity_type="feature", wkt="point(1 2 3)")
            for i in range(len(ESCAPING_TEST_TEXTS))
        ],
    )
    exported_df = feature_store.export_geometries(
        spark, data_dir, str(tmp_path / "out")
    )
    assert collect_sorted_tuples(exported_df, "hydroid", "feature_name") == [
        (i, text or None) for i, text in enumerate(ESCAPING_TEST_TEXTS)
    ]
    names = {}
    for path in (tmp_path / "out").rglob("*.csv"):
        with path.open(newline="") as file:
            names |= {
                int(row["hydroid"]): row["feature_name"] for row in csv.DictReader(file)
            }
    assert names == {i: text or "" for i, text in enumerate(ESCAPING_TEST_TEXTS)}


def write_raw_csv(csv_dir: Path, rows, line_end):
    valid_defaults = dict(
        wkt="MULTILINESTRING ((1 2 0,3 4 0))",
        fdate="7/4/2018",
        enabled="True",
        reachcode="02070008000001",
    )
    csv_dir.mkdir()
    with (csv_dir / "flowlines.csv").open("w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(
            "FTYPE" if name == "nhd_ftype" else name for name in COLUMN_TYPES
        )
        for row in rows:
            values = (
                valid_defaults
                | dict(nhd_ftype="StreamRiver", ftype="nhdplus_waterline")
                | row
            )
            writer.writerow(
                [values.get(name) for name in COLUMN_TYPES][: row.get("n_fields")]
            )
    return str(csv_dir)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingest_casts_valid_flowlines_and_quarantines_invalid_rows(
    spark, tmp_path, line_end
):
    invalid_cases = [
        (dict(wkt="MULTILINESTRING ((1 2 0,3", fdate="never"), "geometry"),
        (dict(wkt="POINT (1 2)"), "geometry"),
        (dict(fdate="2/30/2019", enabled="T"), "fdate"),
        (dict(fdate="2018-07-04"), "fdate"),
        (dict(fdate="7/4/18"), "fdate"),
        (dict(enabled="T", reachcode=None), "enabled"),
        (dict(reachcode="6.01E+12"), "reachcode"),
        (dict(lengthkm="long"), "layout"),
        (dict(n_fields=40), "layout"),
    ]
    valid_rows = [
        dict(comid=i, gnis_name=text) for i, text in enumerate(ESCAPING_TEST_TEXTS)
    ]
    invalid_rows = [
        row | dict(comid=100 + i) for i, (row, _) in enumerate(invalid_cases)
    ]
    csv_dir = write_raw_csv(
        tmp_path / "in", valid_rows + invalid_rows + valid_rows[:3], line_end
    )
    report_df = feature_store.ingest_flowline_csv(spark, csv_dir, str(tmp_path / "out"))

    expected_problems = [
        (100 + i, problem) for i, (_, problem) in enumerate(invalid_cases)
    ]
    assert (
        collect_sorted_tuples(report_df, "comid", "problem")
        == [(i, None) for i in range(len(valid_rows))] + expected_problems
    )
    tables = Tables(spark, str(tmp_path / "out"))
    typed_df = tables["typed_flowlines"]
    assert collect_sorted_tuples(typed_df, "comid", "gnis_name") == [
        (i, text or None) for i, text in enumerate(ESCAPING_TEST_TEXTS)
    ]
    assert set(
        collect_sorted_tuples(
            typed_df, "fdate", "enabled", "reachcode", "nhd_ftype", "ftype"
        )
    ) == {
        (date(2018, 7, 4), True, "02070008000001", "StreamRiver", "nhdplus_waterline")
    }
    assert set(collect_sorted_tuples(typed_df.selectExpr("geo_text(geom)"))) == {
        ("MULTILINESTRING ((1.0 2.0, 3.0 4.0))",)
    }
    assert (102, "fdate", "2/30/2019") in collect_sorted_tuples(
        tables["quarantined_flowlines"], "comid", "problem", "fdate"
    )


def test_unterminated_quote_does_not_affect_other_rows(spark, tmp_path):
    names = {1: "one", 3: "three", 4: "two\nlines", 5: "five"}
    csv_dir = write_raw_csv(
        tmp_path / "in",
        [dict(comid=i, gnis_name=name) for i, name in names.items()],
        "\n",
    )
    path = Path(csv_dir, "flowlines.csv")
    truncated_line = '"LINESTRING(0 0, 1'
    header, first_line, second_line, *rest = path.read_text().split("\n")
    path.write_text(
        "\n".join(
            [
                header,
                first_line,
                truncated_line,
                second_line,
                truncated_line + " 1",
                *rest,
                truncated_line + " 2",
            ]
        )
    )
    flowlines_df = read_flowlines(spark, csv_dir)
    assert (
        dict(
            collect_sorted_tuples(
                flowlines_df.filter("problem IS NULL"), "comid", "gnis_name"
            )
        )
        == names
    )
    assert collect_sorted_tuples(
        flowlines_df.filter("problem IS NOT NULL"), "raw.broken_line"
    ) == [(truncated_line,), (truncated_line + " 1",), (truncated_line + " 2",)]


def test_ambiguous_boundary_line_is_assigned_to_earlier_record(
    spark, tmp_path, without_broadcasts
):
    # Each file also parses as a sequence of well-formed records when read from its second line.
    for name in "ab":
        records = (f'"{name}{i},\n",\n",\n",\n' for i in range(9))
        (tmp_path / f"{name}.csv").write_text("x,y\n" + "".join(records))
    expected = [
        (text, None, None)
        for name in "ab"
        for i in range(9)
        for text in (f"{name}{i},\n", ",\n")
    ]
    assert collect_sorted_tuples(
        read_raw_csv(spark, str(tmp_path), ["x string", "y string"])
    ) == sorted(expected)
