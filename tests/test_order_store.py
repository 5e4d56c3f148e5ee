"""The order store against the order tables, however its rows are cut into updates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldroute.plans import order_store as S
from fieldroute.plans import orders, portfolio, refresh
from fieldroute.plans import reference_sql as R
from fieldroute.sources.tables import SCHEMAS, Tables
from tests.compare import assert_same_rows


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("cutoffs", [[None], [dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 1), dt.datetime(2026, 2, 3, 4, 5), None]])
def test_store_equals_the_order_tables(spark, odd_dir, tmp_path, cutoffs):
    root = str(tmp_path / "store")
    assert_same_rows(S.order_history_store(spark, odd_dir, root, cutoffs), R.ORDER_HISTORY_STORE_SQL, odd_dir)
    for as_of in ("2026-07-20", "2025-11-30"):
        assert rows(S.stored_items(spark, root, as_of)) == rows(orders.invoiced_order_items(spark, odd_dir, as_of))
    assert_same_rows(S.order_history_store(spark, odd_dir, root), R.ORDER_HISTORY_STORE_SQL, odd_dir)


def test_a_stopped_update_leaves_nothing_behind(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    S.order_history_store(spark, small_dir, root, [dt.datetime(2026, 1, 1)])
    before = rows(S.stored_items(spark, root))
    S.update(spark, small_dir, root, S.load_state(spark, root))  # ends before its state is saved
    assert rows(S.stored_items(spark, root)) == before
    assert_same_rows(S.order_history_store(spark, small_dir, root), R.ORDER_HISTORY_STORE_SQL, small_dir)


def test_a_year_reads_only_its_months_and_shuffles_nothing(spark, sf_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "MOST_PARTS", 1)
    root = str(tmp_path / "store")
    S.order_history_store(spark, sf_dir, root)
    assert all(len(parts) <= S.MOST_PARTS for parts in S.load_state(spark, root)["months"].values())
    items = S.stored_items(spark, root, "2026-01-31")
    plan = items._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    read = {path.split("month=")[1][:7] for path in items.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert read == {f"2025-{m:02d}" for m in range(1, 13)} | {"2026-01"}
    assert "PartitionFilters" in plan and "(month#" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]


def test_nothing_is_joined_with_an_empty_store(spark):
    empty = S.read_parts(spark, "unused", "order_id string, amount long", [])
    lines = spark.range(10).select(F.col("id").cast("string").alias("order_id"))
    assert "Join" not in lines.join(empty, "order_id")._jdf.queryExecution().optimizedPlan().toString()


def test_lines_before_their_header_and_numbers_used_twice(spark, tmp_path):
    """Invented rows: a line that waits for its header, and a second header with the number of an older order."""
    stamp = dt.datetime
    lines = [(i, "01", "000000007", "01", "P", 1, 1, amount, "1", " ", stamp(2025, month, 1)) for i, amount, month in ((1, 10, 1), (2, 5, 3))]
    headers = [(1, "01", "000000007", "C1", "01", "R", "20250115", " ", stamp(2025, 2, 1)), (2, "01", " 000000007 ", "C2", "01", "R", "20251224", " ", stamp(2025, 4, 1))]
    for name, made in (("order_lines", lines), ("order_headers", headers)):
        typed = [f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in SCHEMAS[name]]
        spark.createDataFrame(made, [f.name for f in SCHEMAS[name]]).selectExpr(*typed).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = []
    for month in range(1, 6):
        S.order_history_store(spark, str(tmp_path), str(tmp_path / "store"), [stamp(2025, month, 2)])
        found.append([(r.header_recno, r.line_recno) for r in S.stored_items(spark, str(tmp_path / "store")).orderBy("header_recno", "line_recno").collect()])
    assert found == [[], [(1, 1)], [(1, 1), (1, 2)], [(1, 1), (1, 2), (2, 1), (2, 2)], [(1, 1), (1, 2), (2, 1), (2, 2)]]
    assert S.sold_items(Tables(spark, str(tmp_path)), "2025-12-31").count() == 4
