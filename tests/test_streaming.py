"""Streaming jobs fed in several batches, with a restart, against their batch counterparts."""

import os

import pyarrow.parquet as pq
import pytest

from fieldroute.operators.route_edits import apply_requests
from fieldroute.plans import orders
from fieldroute.sources.tables import Tables
from fieldroute.streaming.orders import order_stream_active_customers
from fieldroute.streaming.routes import route_request_stream
from fieldroute.streaming.visits import visit_stream_service_time


def split_table(src: str, dest_dir: str, parts: int, sort_by: str | None = None, prefix: str = "part"):
    """Writes the rows of one table as ``parts`` files, in ``sort_by`` order; returns the file paths."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(dest_dir, f"{prefix}-{i:03d}.parquet")
        paths.append((path, table.slice(lo, hi - lo)))
    return paths


def land(files):
    for path, table in files:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table, path)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_active_customers_stream_any_order_with_restart(spark, sf_dir, tmp_path):
    h_dir, l_dir, state = str(tmp_path / "h"), str(tmp_path / "l"), str(tmp_path / "state")
    headers = split_table(f"{sf_dir}/order_headers.parquet", h_dir, 3, "row_stamp")
    lines = split_table(f"{sf_dir}/order_lines.parquet", l_dir, 3, "row_stamp")
    # Lines land before their headers in the first run; the rest arrive after a restart.
    land(lines[:2] + headers[:1])
    order_stream_active_customers(spark, sf_dir, state=state, headers_source=h_dir, lines_source=l_dir,
                                  max_files_per_trigger=1)
    land(lines[2:] + headers[1:])
    got = order_stream_active_customers(spark, sf_dir, state=state, headers_source=h_dir, lines_source=l_dir,
                                        max_files_per_trigger=1)
    assert rows(got) == rows(orders.active_customers(spark, sf_dir))


def test_route_request_stream_with_redelivery_and_restart(spark, sf_dir, tmp_path):
    r_dir, state = str(tmp_path / "r"), str(tmp_path / "state")
    # Requests arrive shuffled out of requested order, and the first file is delivered again later.
    parts = split_table(f"{sf_dir}/route_requests.parquet", r_dir, 4, "request_id")
    parts = [parts[2], parts[0], parts[3], parts[1]]
    land(parts[:2])
    route_request_stream(spark, sf_dir, state=state, requests_source=r_dir, max_files_per_trigger=1)
    redelivered = [(os.path.join(r_dir, "again-000.parquet"), parts[0][1])]
    land(parts[2:] + redelivered)
    got = route_request_stream(spark, sf_dir, state=state, requests_source=r_dir, max_files_per_trigger=1)
    t = Tables(spark, sf_dir)
    assert rows(got) == rows(apply_requests(t.route_stops, t.route_requests))
