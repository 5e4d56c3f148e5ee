"""Business rules on small hand-built rows."""

import datetime as dt
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from fieldroute.functions import columns as C
from fieldroute.operators import orders as O
from fieldroute.operators import portfolio as P
from fieldroute.operators import routes as RT
from tests.fixtures import customer, header, line, rep, table

AS_OF = "2026-07-20"


def no_exclusions(spark):
    return table(spark, "routing_exclusions", [])


def test_activity_window_includes_both_ends(spark):
    h = table(spark, "order_headers", [header(1, "000000001", "00000001", "0001", "000100", "20260322"),
                                       header(2, "000000002", "00000002", "0001", "000100", "20260321"),
                                       header(3, "000000003", "00000003", "0001", "000100", "20260720"),
                                       header(4, "000000004", "00000004", "0001", "000100", "20260721")])
    ln = table(spark, "order_lines", [line(i, f"00000000{i}", "P1", "10.00") for i in range(1, 5)])
    got = {r.customer_id for r in O.active_customers(O.invoiced_order_items(h, ln, AS_OF), AS_OF).collect()}
    assert got == {"00000001", "00000003"}


def test_only_invoiced_live_lines_count_and_blank_padding_is_trimmed(spark):
    h = table(spark, "order_headers", [header(1, "000000001 ", "00000001", "0001 ", "000100", "20260701"),
                                       header(2, "000000002", "00000002", "0001", "000100", "20260701", deleted="*"),
                                       header(3, "000000003", "00000003", "0001", "000100", "20260231")])
    ln = table(spark, "order_lines", [line(1, "000000001", "P1", "10.00"),
                                      line(2, "000000001", "P2", "99.00", invoice="         "),
                                      line(3, "000000001", "P3", "5.00", invoice=None),
                                      line(4, "000000001", "P4", "7.00", deleted="*"),
                                      line(5, "000000002", "P1", "1.00"), line(6, "000000003", "P1", "1.00")])
    rows = O.invoiced_order_items(h, ln, AS_OF).collect()
    assert [(r.customer_id, r.store_id, r.product_id, r.amount) for r in rows] == [
        ("00000001", "0001", "P1", Decimal("10.00"))]


def test_mix_is_mean_of_per_order_distinct_products_and_divisor_is_12(spark):
    h = table(spark, "order_headers", [header(1, "000000001", "00000001", "0001", "000100", "20260701"),
                                       header(2, "000000002", "00000001", "0001", "000100", "20260702")])
    ln = table(spark, "order_lines", [line(1, "000000001", "A", "0.03"), line(2, "000000001", "A", "0.03"),
                                      line(3, "000000001", "B", "0.00"), line(4, "000000002", "A", "0.00")])
    m = O.customer_metrics(O.order_totals(O.invoiced_order_items(h, ln, AS_OF))).first()
    assert m.avg_mix == Decimal("1.5")
    assert m.order_count == 2
    assert m.revenue_12m == Decimal("0.06")
    assert m.monthly_revenue == Decimal("0.01")  # 0.005 rounds half away from zero


def test_owner_is_chosen_before_rep_filter_and_gets_all_revenue(spark):
    h = table(spark, "order_headers", [
        header(1, "000000001", "00000001", "0001", "000100", "20260701"),
        header(2, "000000002", "00000001", "0001", "000999", "20260710"),  # unknown rep, latest: customer drops
        header(3, "000000003", "00000002", "0001", "000200", "20260705"),
        header(4, "000000009", "00000002", "0001", "000100", "20260710"),  # same day, higher number wins
        header(5, "000000008", "00000002", "0001", "000200", "20260710")])
    ln = table(spark, "order_lines", [line(i, o, "P1", "12.00") for i, o in
                                      enumerate(["000000001", "000000002", "000000003", "000000009", "000000008"], 1)])
    cust = table(spark, "customer_master", [customer(1, "00000001", "0001"), customer(2, "00000002", "0001")])
    reps = table(spark, "rep_master", [rep(1, "000100"), rep(2, "000200")])
    port = P.customer_portfolio(h, ln, cust, reps, no_exclusions(spark), AS_OF).collect()
    assert [(r.customer_id, r.rep_id, r.revenue_12m, r.order_count) for r in port] == [
        ("00000002", "000100", Decimal("36.00"), 3)]
    excluded = {r.customer_id: r.reason for r in
                P.excluded_portfolio_rows(h, ln, cust, reps, no_exclusions(spark), AS_OF).collect()}
    assert excluded == {"00000001": "no_rep"}


def test_exclusion_reasons_in_order(spark):
    rows = [header(i, f"00000000{i}", f"0000000{i}", "0001", "000100" if i != 6 else "000300", "20260701")
            for i in range(1, 8)]
    h = table(spark, "order_headers", rows)
    ln = table(spark, "order_lines", [line(i, f"00000000{i}", "P1", "1.00") for i in range(1, 8)])
    cust = table(spark, "customer_master", [
        customer(1, "00000001", "0001", blocked=None),            # blocked when the flag is null
        customer(2, "00000002", "0001", lat=" 0"),                # no coordinates
        customer(3, "00000003", "0001"),                          # excluded customer
        customer(5, "00000005", "0001"),                          # kept
        customer(6, "00000006", "0001"),                          # rep with null territory
        customer(7, "00000007", "0001", deleted="*")])           # no live customer row
    reps = table(spark, "rep_master", [rep(1, "000100"), rep(2, "000300", territory=None)])
    ex = table(spark, "routing_exclusions", [{"kind": "customer", "customer_id": "00000003 ", "store_id": "0001",
                                              "reason": "TESTE", "added_on": dt.date(2026, 1, 1)}])
    got = {r.customer_id: r.reason for r in P.excluded_portfolio_rows(h, ln, cust, reps, ex, AS_OF).collect()}
    assert got == {"00000001": "blocked", "00000002": "no_coordinates", "00000003": "excluded_customer",
                   "00000004": "no_customer", "00000006": "no_territory", "00000007": "no_customer"}


def test_store_code_and_dates(spark):
    df = spark.createDataFrame([("2.5",), ("3.5",), ("12345",), ("",), (None,), ("7",)], "s string")
    assert [r[0] for r in df.select(C.store_code("s")).collect()] == ["0002", "0004", "12345", "0000", "0000", "0007"]
    d = spark.createDataFrame([("20260231",), ("2026021",), ("20260228",), ("",)], "d string")
    assert [r[0] for r in d.select(C.erp_date("d")).collect()] == [None, None, dt.date(2026, 2, 28), None]


def test_planner_rounding_and_labels(spark):
    df = spark.createDataFrame([(Decimal("30.00"),), (Decimal("-6.00"),), (Decimal("17.99"),)], "r decimal(28,2)")
    got = [r[0] for r in df.select(C.round_half_up_long(F.col("r") / 12)).collect()]
    assert got == [3, 0, 1]  # 2.5 -> 3, -0.5 -> 0, 1.499 -> 1
    assert spark.range(1).select(C.day_label(F.lit(dt.date(2026, 7, 6)))).first()[0] == "Seg 6/07"


def test_compact_revenue_label_matches_exact_double_rounding(spark):
    values = list(range(0, 30000, 50)) + [999, 1000, 1049, 1050, 1051, 999949, 999950, 1234567]
    df = spark.createDataFrame([(v,) for v in values], "monthly_revenue long") \
        .withColumn("name", F.lit("x")).withColumn("cls", F.lit(""))
    df = df.withColumn("rep_id", F.lit("R")).withColumn("day", F.current_date()).withColumn("stop_order", F.lit(1))
    got = [r.revenue_label for r in RT.sheet_labels(df).collect()]

    def expected(n):
        if n <= 999:
            return str(n)
        return str(Decimal(n / 1000).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) + "k"

    assert got == [expected(v) for v in values]


def test_name_label_and_class_badge(spark):
    long_name = "Á" * 30
    df = spark.createDataFrame([("R", dt.date(2026, 7, 6), 1, long_name, 10, " "), ("R", dt.date(2026, 7, 6), 2, "Á" * 26, 10, "B")],
                               "rep_id string, day date, stop_order int, name string, monthly_revenue long, cls string")
    rows = RT.sheet_labels(df).collect()
    assert rows[0].name_label == "Á" * 25 + "…" and rows[0].cls_label == "?"
    assert rows[1].name_label == "Á" * 26 and rows[1].cls_label == "B"


def test_territory_key_matches_unicode_decomposition(spark):
    names = ["  São Tomé ", "Ribeirão Preto", "ÇÕES", "Ñandú", None, "Ǆemal", "Øresund", "Ångström"]

    def fold(t):
        t = "" if t is None else t
        return "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.category(c).startswith("M")) \
            .upper().strip(" ")

    df = spark.createDataFrame([(n,) for n in names], "t string")
    got = [r[0] for r in df.select(C.territory_key("t")).collect()]
    assert got == [fold(n) for n in names]


def test_business_days_july_2026(spark):
    hol = spark.createDataFrame([(dt.date(2026, 7, 9), "FERIADO", "state"), (dt.date(2026, 7, 9), "FERIADO", "city")],
                                "day date, name string, scope string")
    days = RT.business_days(spark, ["2026-07"], hol).collect()
    assert len(days) == 22


def test_visit_times_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Made-up cells around a clock change in that zone (2026-03-08 02:00 does not exist there).
        df = spark.createDataFrame([("08/03/2026 01:30", "8/3/2026 3:30"), ("2026-03-08 02:30:00", "2026-03-08 02:40:00")],
                                   "a string, b string")
        rows = df.select(C.minutes_between(C.visit_time("a"), C.visit_time("b")).alias("m"),
                         C.visit_time("a").alias("a")).collect()
        assert [r.m for r in rows] == [120.0, 10.0]
        assert rows[1].a == dt.datetime(2026, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
