"""Write-then-read round trips of the sources and sinks, and the all-or-nothing publish."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldroute.plans import refresh, routes
from fieldroute.sources.output import current_version
from fieldroute.sources.snapshots import read_js_array, read_snapshot, read_visit_sheets, write_snapshot


def test_visit_sheets_read_as_text_and_keep_duplicates(spark, tmp_path):
    # Made-up workbook rows: 17 columns, check-in/out in 6-7, type in 8, customer and store in 15-16.
    header = ",".join(f"col{i}" for i in range(17))
    row = ["x"] * 17
    row[6], row[7], row[8], row[15], row[16] = "02/06/2025 09:00", "02/06/2025 09:30", "VISITA", "00000012", "0001"
    for sheet in ("SETOR NORTE", "SETOR SUL"):
        (tmp_path / f"{sheet}.csv").write_text(header + "\n" + ",".join(row) + "\n" + ",".join(row) + "\n")
    df = read_visit_sheets(spark, [str(tmp_path / "SETOR NORTE.csv"), str(tmp_path / "SETOR SUL.csv")])
    rows = df.collect()
    assert len(rows) == 4
    assert {r.sheet for r in rows} == {"SETOR NORTE", "SETOR SUL"}
    assert {(r.customer_id, r.store_id, r.check_in) for r in rows} == {("00000012", "0001", "02/06/2025 09:00")}


def test_snapshot_json_round_trip_keeps_decimals_and_escapes_text(spark, tmp_path):
    schema = "customer_key string, name string, v decimal(14,2), at timestamp_ntz"
    rows = [("1_0001", 'LOJA "A" \\ B', __import__("decimal").Decimal("1234.50"), dt.datetime(2026, 7, 20, 6, 0))]
    df = spark.createDataFrame(rows, schema)
    write_snapshot(df, str(tmp_path / "snap"))
    back = read_snapshot(spark, str(tmp_path / "snap"), df.schema).collect()
    assert [tuple(r) for r in back] == rows
    text = "".join(open(os.path.join(tmp_path / "snap", f)).read() for f in os.listdir(tmp_path / "snap")
                   if f.endswith(".json"))
    assert json.loads(text.strip())["v"] == 1234.5


def test_javascript_wrapped_array(spark, tmp_path):
    path = tmp_path / "clientes.js"
    # A made-up two-customer snapshot in the wrapped form.
    path.write_text('window.CLIENTES = [{"id": "1_0001", "fat": 10.5}, {"id": "2_0001", "fat": 3}];\n')
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("fat", T.DoubleType())])
    rows = read_js_array(spark, str(path), schema).collect()
    assert [(r.id, r.fat) for r in rows] == [("1_0001", 10.5), ("2_0001", 3.0)]


def test_route_store_round_trip(spark, sf_dir, tmp_path):
    root = str(tmp_path / "routes")
    report = {r.month: r for r in routes.route_store_write(spark, sf_dir, root).collect()}
    src = spark.read.parquet(f"{sf_dir}/route_stops.parquet")
    back = routes.read_routes(spark, root)
    assert sorted(tuple(r) for r in back.drop("month").collect()) == sorted(tuple(r) for r in src.collect())
    assert sum(r.stops for r in report.values()) == src.count()
    assert routes.read_routes(spark, root, month="1999-01").count() == 0
    assert routes.read_routes(spark, str(tmp_path / "nothing")).count() == 0


def test_refresh_publishes_together_and_keeps_old_version_on_empty_portfolio(spark, sf_dir, tmp_path):
    root = str(tmp_path / "published")
    counts = {r.output: r.row_count for r in refresh.daily_refresh(spark, sf_dir, root=root).collect()}
    first = current_version(spark, root)
    assert counts["portfolio"] > 0 and set(counts) == {"portfolio", "reps", "products"}
    with pytest.raises(refresh.EmptyPortfolioError):
        refresh.refresh(spark, sf_dir, root, as_of="2001-01-01")
    assert current_version(spark, root) == first
    again = {r.output: r.row_count for r in refresh.daily_refresh(spark, sf_dir, root=root).collect()}
    assert again == counts
