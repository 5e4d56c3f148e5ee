"""Small hand-built tables with the declared input schemas. All names and codes are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fieldroute.sources.tables import SCHEMAS

STAMP = dt.datetime(2026, 7, 1, 8, 0)


def table(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    full = [tuple(r.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[name])


def header(recno, order_id, customer, store, rep, date, branch="01", deleted=" "):
    return {"recno": recno, "branch": branch, "order_id": order_id, "customer_id": customer, "store_id": store,
            "rep_id": rep, "order_date": date, "deleted": deleted, "row_stamp": STAMP}


def line(recno, order_id, product, amount, invoice="000000001", branch="01", deleted=" ", quantity="1.00"):
    return {"recno": recno, "branch": branch, "order_id": order_id, "line_no": "01", "product_id": product,
            "quantity": Decimal(quantity), "unit_price": Decimal(amount), "amount": Decimal(amount),
            "invoice_id": invoice, "deleted": deleted, "row_stamp": STAMP}


def customer(recno, cid, store, lat="-21.5", lon="-47.8", blocked="2", name="LOJA TESTE", deleted=" ", branch="  "):
    return {"recno": recno, "branch": branch, "customer_id": cid, "store_id": store, "name": name, "city": "CIDADE",
            "latitude": lat, "longitude": lon, "sales_class": "A", "customer_type": "R", "tax_id": "12345678000199",
            "blocked": blocked, "deleted": deleted, "row_stamp": STAMP}


def rep(recno, rid, territory="SETOR UM", deleted=" "):
    return {"recno": recno, "branch": "  ", "rep_id": rid, "rep_name": f"REP {rid}", "territory": territory,
            "deleted": deleted}
