"""Route edit requests applied to saved plans, for every rep and day at once.

An edit depends on the state the previous edit left, so a day's requests are
applied in order; but edits of different reps or days never interact, apart from
clears of a whole month. Each day's stops and requests are therefore gathered in
one row and folded with Spark's own array functions. Saves and clears set whole
days, so on their own they need no fold: the last one that took effect decides
each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTIONS = ("toggle", "remove", "move", "save", "clear_day", "clear_month")

STOP_SCHEMA = T.StructType([
    T.StructField("rep_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("position", T.IntegerType()), T.StructField("customer_id", T.StringType()),
    T.StructField("store_id", T.StringType())])

STOP_COLUMNS = [f.name for f in STOP_SCHEMA.fields]


def _stop(customer: Column, store: Column) -> Column:
    return F.struct(customer.alias("customer_id"), store.alias("store_id"))


def normalized_requests(requests: DataFrame, actions: tuple[str, ...] = ACTIONS) -> DataFrame:
    """Requests with trimmed text, only the given actions, each request id once."""
    r = requests.select(
        "request_id", F.trim("rep_id").alias("rep_id"), F.trim("action").alias("action"), "day",
        F.trim("month").alias("month"), F.trim("customer_id").alias("customer_id"),
        F.trim("store_id").alias("store_id"), "position", "from_position", "to_position",
        F.transform(F.coalesce("stops", F.array()), lambda s: _stop(F.trim(s["customer_id"]), F.trim(s["store_id"]))).alias("stops"),
        F.coalesce("auto_save", F.lit(False)).alias("auto_save"), "requested_at")
    return r.filter(F.col("action").isin(*actions)).dropDuplicates(["request_id"])


def _month_of(day_col: str = "day"):
    return F.date_format(day_col, "yyyy-MM")


def _requested_at() -> Column:
    """The place of a request in the order of all requests: by time, undated ones last, ties by request id."""
    return F.struct(F.col("requested_at").isNull().alias("undated"), "requested_at", "request_id")


def _after_edit(route: Column, edit: Column) -> Column:
    """The stops of one day after one request; a request that names no stop of the day leaves them as they are."""
    n = F.size(route)

    def without(place: Column) -> Column:
        return F.concat(F.slice(route, F.lit(1), place - 1), F.slice(route, place + 1, n))

    action, stop = edit["action"], _stop(edit["customer_id"], edit["store_id"])
    found = F.array_position(route, stop).cast("int")
    start, end = edit["from_position"], edit["to_position"]
    rest = without(start)
    moved = F.concat(F.slice(rest, F.lit(1), end - 1), F.slice(route, start, F.lit(1)), F.slice(rest, end, n))
    names_customer = edit["customer_id"].isNotNull() & edit["store_id"].isNotNull()
    return (F.when((action == "toggle") & names_customer & (found > 0), without(found))
            .when((action == "toggle") & names_customer, F.concat(route, F.array(stop)))
            .when((action == "remove") & edit["position"].between(1, n), without(edit["position"]))
            .when((action == "move") & start.between(1, n) & end.between(1, n), moved)
            .when((action == "save") & ((F.size(edit["stops"]) > 0) | ~edit["auto_save"]), edit["stops"])
            .when(action == "clear_day", F.slice(route, F.lit(1), F.lit(0)))
            .otherwise(route))


def apply_requests(stops: DataFrame, requests: DataFrame, actions: tuple[str, ...] = ACTIONS) -> DataFrame:
    """The plans after the requests of the given actions, in requested order.

    Requests are applied in ``requested_at`` order, ties by request id, each id
    once. Positions are renumbered 1.. after every edit; empty days have no rows,
    and a day-level edit without a day has nothing to act on. A month clear
    voids the stops and earlier requests of all its days. Everything is
    shuffled once, by rep and month if months are cleared, else by rep and day.
    """
    s = stops.filter(F.col("day").isNotNull()).select(
        F.trim("rep_id").alias("rep_id"), _month_of().alias("month"), "day",
        F.struct(F.col("position").isNull().alias("unplaced"), "position", F.trim("customer_id").alias("customer_id"),
                 F.trim("store_id").alias("store_id")).alias("stop"))
    edit = F.struct(_requested_at().alias("at"), "action", "customer_id", "store_id", "position", "from_position", "to_position",
                    "stops", "auto_save")
    r = normalized_requests(requests, actions).filter(F.col("day").isNotNull() | (F.col("action") == "clear_month"))
    r = r.select("rep_id", F.when(F.col("action") == "clear_month", F.coalesce(_month_of(), "month")).otherwise(_month_of()).alias("month"),
                 F.when(F.col("action") != "clear_month", F.col("day")).alias("day"), edit.alias("edit"))
    rows = s.unionByName(r, allowMissingColumns=True)
    if "clear_month" in actions:
        cleared = F.max(F.when(F.col("edit.action") == "clear_month", F.col("edit.at"))).over(Window.partitionBy("rep_id", "month"))
        rows = rows.withColumn("cleared", cleared).filter(
            F.col("day").isNotNull() & (F.col("cleared").isNull() | (F.col("edit.at") > F.col("cleared"))))
    days = rows.groupBy("rep_id", "month", "day").agg(F.array_sort(F.collect_list("stop")).alias("saved"),
                                                      F.array_sort(F.collect_list("edit")).alias("edits"))
    saved = F.transform("saved", lambda x: _stop(x["customer_id"], x["store_id"]))
    return days.select("rep_id", "day", F.posexplode(F.aggregate("edits", saved, _after_edit)).alias("place", "stop")).select(
        "rep_id", "day", (F.col("place") + 1).alias("position"), "stop.customer_id", "stop.store_id")


def replace_days(stops: DataFrame, requests: DataFrame, actions: tuple[str, ...] = ("save", "clear_day", "clear_month")) -> DataFrame:
    """The plans after the save and clear requests of the given actions: the same as :func:`apply_requests`, by joins.

    Each day holds what its last effective save or clear left, or its saved plan if there was none. An automatic save
    without stops has no effect; a month clear counts for every day of the month.
    """
    r = normalized_requests(requests, actions).withColumn("month", F.coalesce(_month_of(), F.col("month")))
    r = r.filter(~((F.col("action") == "save") & (F.size("stops") == 0) & F.col("auto_save")))
    at = _requested_at().alias("at")
    saved = F.when(F.col("action") == "save", F.col("stops")).alias("stops")
    days = (r.filter((F.col("action") != "clear_month") & F.col("day").isNotNull())
            .groupBy("rep_id", "day").agg(F.max_by(F.struct(at, saved), at).alias("set")))
    months = r.filter(F.col("action") == "clear_month").groupBy("rep_id", "month").agg(F.max(at).alias("cleared"))

    def on(left, right, column):
        return left["rep_id"].eqNullSafe(right["rep_id"]) & (left[column] == right[column])

    s = stops.select(F.trim("rep_id").alias("rep_id"), "day", "position", F.trim("customer_id").alias("customer_id"),
                     F.trim("store_id").alias("store_id")).filter(F.col("day").isNotNull()).withColumn("month", _month_of())
    kept = s.join(days, on(s, days, "day"), "left_anti").join(months, on(s, months, "month"), "left_anti")
    # One day's stops of one rep are a bounded group.
    place = F.row_number().over(Window.partitionBy("rep_id", "day").orderBy(F.col("position").asc_nulls_last(), "customer_id", "store_id"))
    kept = kept.select("rep_id", "day", place.alias("position"), "customer_id", "store_id")

    days = days.withColumn("month", _month_of())
    standing = days.join(months, on(days, months, "month"), "left").filter(F.col("cleared").isNull() | (F.col("set.at") > F.col("cleared")))
    new = standing.select(days["rep_id"], "day", F.posexplode("set.stops").alias("place", "stop"))
    return kept.unionByName(new.select("rep_id", "day", (F.col("place") + 1).alias("position"), "stop.customer_id", "stop.store_id"))
