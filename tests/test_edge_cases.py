"""Hand-worked cases for odd visit cells, exact means, month ends, sheets and published files. All rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fieldroute.functions.columns import mean_minutes, territory_key, visit_time, whole_microseconds
from fieldroute.plans import orders, portfolio
from fieldroute.sources import output, snapshots


def test_long_numbers_are_no_times(spark):
    cells = ["20260720093000", "99999999999", "2958466", "46215.5"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "c string").select(visit_time("c")).collect()]
    assert got == [None, None, None, dt.datetime(2026, 7, 12, 12, 0)]


def test_exact_half_means_round_to_even(spark):
    minutes = [40.1, 40.9, 40.3, 40.7, 40.2, 40.8]  # mean 40.5
    total = F.sum(whole_microseconds("m"))
    df = spark.createDataFrame([(m,) for m in minutes], "m double")
    assert df.agg(mean_minutes(total, F.count("*"))).first()[0] == 40
    assert df.agg(mean_minutes(total + 60_000_000 * 6, F.count("*"))).first()[0] == 42


def test_accents_of_all_letters_fold(spark):
    row = spark.createDataFrame([("Ångstrṍ",)], "t string").select(territory_key("t")).first()
    assert row[0].lower() == "angstro"


def test_sheet_cells_with_line_breaks_and_quotes(spark, tmp_path):
    cells = [f"v{i}" for i in range(17)]
    cells[3] = '"first line\nsecond ""quoted"", with comma"'
    path = tmp_path / "North.csv"
    path.write_text(",".join(f"h{i}" for i in range(17)) + "\n" + ",".join(cells) + "\n")
    rows = snapshots.read_visit_sheets(spark, [str(path)]).collect()
    assert [(r.customer_id, r.store_id, r.check_in) for r in rows] == [("v15", "v16", "v6")]


def test_months_apart_compare_with_their_own_month_before(spark, small_dir):
    alone = orders.new_and_lapsed_customers(spark, small_dir, ["2026-05"]).collect()
    both = orders.new_and_lapsed_customers(spark, small_dir, ["2026-01", "2026-05"]).where("month = '2026-05'").collect()
    assert alone and sorted(map(tuple, alone)) == sorted(map(tuple, both))


def test_pointer_is_replaced_in_one_step(spark, tmp_path):
    for text in ("one", "two"):
        output.write_text(spark, f"{tmp_path}/pointer", text)
        assert output.read_text(spark, f"{tmp_path}/pointer") == text
