"""A store of invoiced order lines, laid out by order month and kept current from newly arrived rows.

Each row of the store is a live invoiced line with the customer, rep and date of a live header of the same number.
Queries over 12 months read the folders of those months and join nothing. An update:

1. reads header and line rows stamped after the last update, and keeps the live ones in folders of 100,000 order
   numbers. Numbers are given in sequence, so new rows meet few of these folders;
2. joins new headers with all lines of these folders and older headers with new lines. Rows never change, so each pair
   of header and line is found once, however late either of them arrives;
3. adds the new pairs to their months, and merges the files of months that have gathered eight parts.

Every update writes to folders of its own, and its caller saves the returned state afterwards. After a stop the update
runs again from the old state, which knows nothing of the unfinished folders.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldroute import DEFAULT_AS_OF
from fieldroute.functions.columns import local_timestamp, month_key
from fieldroute.operators import orders as O
from fieldroute.sources.output import read_text, scratch_dir, write_text
from fieldroute.sources.tables import Tables

KEY = O.KEY
PROGRESS = "progress.json"
NUMBERS_PER_FOLDER = 100_000
MOST_PARTS = 8
HEADERS = "header_recno long, order_id string, customer_id string, store_id string, rep_id string, order_date date, row_stamp timestamp_ntz"
LINES = "line_recno long, order_id string, product_id string, quantity decimal(18,2), amount decimal(18,2), row_stamp timestamp_ntz"
ITEM_COLUMNS = ["header_recno", "line_recno", "order_id", *KEY, "rep_id", "order_date", "product_id", "quantity", "amount"]
ITEMS = ("header_recno long, line_recno long, order_id string, customer_id string, store_id string, rep_id string, order_date date, "
         "product_id string, quantity decimal(18,2), amount decimal(18,2)")


def new_part() -> str:
    """A folder name that no other update has."""
    return f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def read_parts(spark: SparkSession, folder: str, schema: str, paths: list[str]) -> DataFrame:
    """The given ``part=<name>[/<column>=<value>]`` folders below ``folder``."""
    if not paths:
        # With a limit of 0 the optimizer sees that there are no rows, and drops joins and unions with them.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", folder).parquet(*[f"{folder}/{p}" for p in paths])


def start_state() -> dict:
    """The state of an empty store: the last stamp read, the parts of received rows, and the live parts of each month."""
    return {"last_stamp": None, "received": [], "months": {}}


def load_state(spark: SparkSession, root: str) -> dict:
    text = read_text(spark, f"{root}/{PROGRESS}")
    return json.loads(text) if text else start_state()


def save_state(spark: SparkSession, root: str, state: dict) -> None:
    write_text(spark, f"{root}/{PROGRESS}", json.dumps(state))


def items_of(spark: SparkSession, root: str, months: dict[str, list[str]]) -> DataFrame:
    paths = [f"part={part}/month={month}" for month, parts in sorted(months.items()) for part in parts]
    return read_parts(spark, f"{root}/items", f"{ITEMS}, part string, month string", paths)


def update(spark: SparkSession, base_dir: str, root: str, state: dict, until=None) -> tuple[dict, DataFrame]:
    """Adds the rows stamped after the last update and up to ``until`` (None: all). Returns the new state and the pairs that were added."""
    t, part = Tables(spark, base_dir), new_part()

    def arrived(name):
        rows = t.raw(name)
        if state["last_stamp"] is not None:
            rows = rows.filter(F.col("row_stamp") > local_timestamp(state["last_stamp"]))
        return rows if until is None else rows.filter(F.col("row_stamp") <= local_timestamp(until))

    headers = O.live_headers(arrived("order_headers")).select(
        F.col("recno").alias("header_recno"), "order_id", *KEY, "rep_id", F.col("order_day").alias("order_date"), "row_stamp")
    lines = O.invoiced_lines(arrived("order_lines")).filter(F.col("branch") == O.ORDER_BRANCH).select(
        F.col("recno").alias("line_recno"), "order_id", "product_id", "quantity", "amount", "row_stamp")
    numbers = F.coalesce(F.floor(F.col("order_id").try_cast("long") / NUMBERS_PER_FOLDER).cast("long"), F.lit(-1).cast("long"))
    new, old = {}, {}
    for name, rows, schema in (("headers", headers, HEADERS), ("lines", lines, LINES)):
        folder, schema = f"{root}/received/{name}", f"{schema}, part string, numbers long"
        rows.withColumn("numbers", numbers).write.partitionBy("numbers").parquet(f"{folder}/part={part}")
        new[name] = read_parts(spark, folder, schema, [f"part={part}"]).drop("part")
        old[name] = read_parts(spark, folder, schema, [f"part={p}" for p in state["received"]]).drop("part")
    stamps = new["headers"].select("numbers", "row_stamp").unionByName(new["lines"].select("numbers", "row_stamp"))
    met = stamps.groupBy("numbers").agg(F.max("row_stamp").alias("last")).collect()
    old = {name: rows.filter(F.col("numbers").isin([r["numbers"] for r in met])) for name, rows in old.items()}

    pairs = new["headers"].drop("row_stamp").join(new["lines"].unionByName(old["lines"]).drop("row_stamp"), ["numbers", "order_id"])
    pairs = pairs.unionByName(old["headers"].drop("row_stamp").join(new["lines"].drop("row_stamp"), ["numbers", "order_id"]))
    _write_months(pairs.select(*ITEM_COLUMNS, month_key("order_date").alias("month")), f"{root}/items/part={part}")
    added = read_parts(spark, f"{root}/items", f"{ITEMS}, part string, month string", [f"part={part}"])

    months = dict(state["months"])
    for row in added.select("month").distinct().collect():
        months[row["month"]] = [*months.get(row["month"], []), part]
    crowded = {month: parts for month, parts in months.items() if len(parts) > MOST_PARTS}
    if crowded:
        merged = new_part()
        _write_months(items_of(spark, root, crowded).drop("part"), f"{root}/items/part={merged}")
        months |= {month: [merged] for month in crowded}
    last = max((r["last"] for r in met), default=None)
    stamp = until if until is not None else last if last is not None else state["last_stamp"]
    stamp = stamp.isoformat() if isinstance(stamp, dt.datetime) else stamp
    return state | {"last_stamp": stamp, "received": [*state["received"], part], "months": months}, added.select(*ITEM_COLUMNS)


def _write_months(items: DataFrame, path: str) -> None:
    # Rebalancing gives each month few files of even size, and a large month several.
    items.hint("rebalance", F.col("month")).write.partitionBy("month").parquet(path)


def stored_items(spark: SparkSession, root: str, as_of=None, months: int = O.METRIC_MONTHS) -> DataFrame:
    """The store's rows dated in the ``months`` up to ``as_of``, or all; only the folders of those months are read."""
    items = items_of(spark, root, load_state(spark, root)["months"])
    if as_of is not None:
        start, end = O.window_bounds(as_of, months=months)
        items = items.filter(F.col("month").between(month_key(start), month_key(end)) & F.col("order_date").between(start, end))
    return items.select(*ITEM_COLUMNS)


def sold_items(t: Tables, as_of=None) -> DataFrame:
    """Invoiced order items of the 12 months up to ``as_of``, or of the whole history: from the order store if ``t`` names one."""
    if t.order_store:
        return stored_items(t.spark, t.order_store, as_of)
    return O.order_items(t.order_headers, t.order_lines, as_of)


def sold_products(t: Tables, as_of) -> DataFrame:
    """``orders.order_products`` of the 12 months up to ``as_of``, written once.

    For jobs that need both customer and product totals: they read and join the order lines a single time.
    """
    reduced = O.order_products(sold_items(t, as_of))
    path = scratch_dir(t.spark, "sold_products")
    reduced.write.parquet(path)
    return t.spark.read.schema(reduced.schema).parquet(path)


#: A new store is loaded up to these stamps, one after the other; None stands for all later rows.
FIRST_LOADS = [dt.datetime(2026, 1, 1), dt.datetime(2026, 7, 1), None]


def order_history_store(spark: SparkSession, base_dir: str, root: str | None = None, cutoffs: list | None = None) -> DataFrame:
    """Brings the store in ``root`` up to date (in three loads if it is new) and reports its lines, orders and amount by month."""
    root = root or scratch_dir(spark, "order_store")
    state = load_state(spark, root)
    for until in cutoffs if cutoffs is not None else [None] if state["received"] else FIRST_LOADS:
        state, _ = update(spark, base_dir, root, state, until)
        save_state(spark, root, state)
    return items_of(spark, root, state["months"]).groupBy("month").agg(
        F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
