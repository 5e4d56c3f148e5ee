"""Route edits against a plain list model replayed over all requests in one global order."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from fieldroute.operators import route_edits as RE
from fieldroute.operators.route_edits import apply_requests
from fieldroute.plans import route_edits
from fieldroute.sources.tables import SCHEMAS, Tables


def list_model(stops, requests, actions):
    plans = {}
    for s in sorted(stops, key=lambda s: (s["rep_id"].strip(), s["day"], s["position"])):
        plans.setdefault((s["rep_id"].strip(), s["day"]), []).append((s["customer_id"].strip(), s["store_id"].strip()))
    seen, todo = set(), []
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        if (r["action"] or "").strip() in actions:
            todo.append(r)
    for r in todo:
        action, rep = r["action"].strip(), r["rep_id"].strip()
        if action == "clear_month":
            month = r["month"].strip()
            for key in [k for k in plans if k[0] == rep and k[1].strftime("%Y-%m") == month]:
                plans[key] = []
            continue
        if r["day"] is None:
            continue
        route = plans.setdefault((rep, r["day"]), [])
        n = len(route)
        if action == "toggle" and r["customer_id"] is not None and r["store_id"] is not None:
            stop = (r["customer_id"].strip(), r["store_id"].strip())
            if stop in route:
                route.remove(stop)
            else:
                route.append(stop)
        elif action == "remove" and r["position"] is not None and 1 <= r["position"] <= n:
            del route[r["position"] - 1]
        elif action == "move" and r["from_position"] is not None and r["to_position"] is not None \
                and 1 <= r["from_position"] <= n and 1 <= r["to_position"] <= n:
            route.insert(r["to_position"] - 1, route.pop(r["from_position"] - 1))
        elif action == "save":
            new = [(x["customer_id"].strip(), x["store_id"].strip()) for x in (r["stops"] or [])]
            if new or not r["auto_save"]:
                route[:] = new
        elif action == "clear_day":
            route.clear()
    return sorted((rep, day, i + 1, c, s) for (rep, day), route in plans.items() for i, (c, s) in enumerate(route))


CASES = {
    "route_toggle": ("toggle",),
    "route_remove": ("remove",),
    "route_move": ("move",),
    "route_save_days": ("save",),
    "route_clear": ("clear_day", "clear_month"),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_single_action_jobs_match_list_model(spark, sf_dir, name):
    stops = pq.read_table(f"{sf_dir}/route_stops.parquet").to_pylist()
    requests = pq.read_table(f"{sf_dir}/route_requests.parquet").to_pylist()
    got = sorted(tuple(r) for r in getattr(route_edits, name)(spark, sf_dir).collect())
    assert got == list_model(stops, requests, CASES[name])


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_all_requests_match_list_model(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    stops = pq.read_table(f"{base}/route_stops.parquet").to_pylist()
    requests = pq.read_table(f"{base}/route_requests.parquet").to_pylist()
    got = sorted(tuple(r) for r in route_edits.route_request_apply(spark, base, str(tmp_path)).collect())
    want = list_model(stops, requests, ("toggle", "remove", "move", "save", "clear_day", "clear_month"))
    assert got == want


def test_small_edit_sequences(spark):
    d = dt.date(2026, 7, 6)
    ts = dt.datetime(2026, 7, 1, 8, 0)
    stops = spark.createDataFrame(
        [("R1", d, 5, "A", "0001"), ("R1", d, 9, "B", "0001"), ("R1", d, 12, "C", "0001")],
        "rep_id string, day date, position int, customer_id string, store_id string")
    schema = ("request_id long, rep_id string, action string, day date, month string, customer_id string, "
              "store_id string, position int, from_position int, to_position int, "
              "stops array<struct<customer_id:string,store_id:string>>, auto_save boolean, requested_at timestamp_ntz")
    rows = [
        (1, "R1", "move", d, "2026-07", None, None, None, 1, 3, None, False, ts),            # [B, C, A]
        (2, "R1", " toggle", d, "2026-07", "C ", "0001", None, None, None, None, False, ts),  # [B, A]
        (2, "R1", " toggle", d, "2026-07", "C ", "0001", None, None, None, None, False, ts),  # redelivered copy
        (3, "R1", "remove", d, "2026-07", None, None, 7, None, None, None, False, ts),      # no-op
        (4, "R1", "toggle", d, "2026-07", "D", "0002", None, None, None, None, False, ts),  # [B, A, D]
        (5, "R1", "save", dt.date(2026, 7, 7), "2026-07", None, None, None, None, None, [], True, ts),  # ignored
    ]
    reqs = spark.createDataFrame(rows, schema)
    got = [tuple(r) for r in apply_requests(stops, reqs).orderBy("day", "position").collect()]
    assert got == [("R1", d, 1, "B", "0001"), ("R1", d, 2, "A", "0001"), ("R1", d, 3, "D", "0002")]


@pytest.mark.parametrize("actions", [("save",), ("clear_day", "clear_month"), ("save", "clear_day", "clear_month")])
def test_saves_and_clears_need_no_replay(spark, sf_dir, odd_dir, actions):
    for base in (sf_dir, odd_dir):
        t = Tables(spark, base)
        joined = RE.replace_days(t.route_stops, t.route_requests, actions)
        rows = lambda df: sorted(map(tuple, df.select(*RE.STOP_COLUMNS).collect()), key=repr)
        assert rows(joined) == rows(RE.apply_requests(t.route_stops, t.route_requests, actions))
        assert "Pandas" not in joined._jdf.queryExecution().executedPlan().toString()


def test_edits_run_without_python(spark, sf_dir):
    t = Tables(spark, sf_dir)
    plan = apply_requests(t.route_stops, t.route_requests)._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan


def test_month_clears_void_earlier_edits_only(spark):
    d, other = dt.date(2026, 7, 6), dt.date(2026, 8, 3)
    stops = spark.createDataFrame([("R1", d, 1, "A", "0001"), ("R1", other, 1, "A", "0001"), (None, d, None, "Z", None)],
                                  "rep_id string, day date, position int, customer_id string, store_id string")
    t = [dt.datetime(2026, 7, 1, 8, m) for m in range(4)]
    blank = dict.fromkeys(["month", "customer_id", "store_id", "position", "from_position", "to_position", "stops"])
    edits = [dict(request_id=1, action="toggle", day=d, customer_id="B", store_id="0001", requested_at=t[0]),
             dict(request_id=2, action="clear_month", day=None, month="2026-07", requested_at=t[1]),
             dict(request_id=3, action="toggle", day=d, customer_id="C", store_id="0001", requested_at=t[2]),
             dict(request_id=4, action="move", day=other, from_position=1, to_position=2, requested_at=None)]
    names = SCHEMAS["route_requests"].fieldNames()
    rows = [tuple({**blank, "rep_id": "R1", "auto_save": None, **e}[n] for n in names) for e in edits]
    got = apply_requests(stops, spark.createDataFrame(rows, SCHEMAS["route_requests"])).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [("R1", d, 1, "C", "0001"), ("R1", other, 1, "A", "0001"), (None, d, 1, "Z", None)], key=repr)
