"""Declared schemas and readers for the input tables.

Every table is read with its schema declared, never inferred, so a drifted
extract fails at the scan instead of producing silently wrong columns. ERP text
is fixed-width: values arrive blank-padded and a blank means missing, so the
``normalized_*`` helpers trim every text column once, right after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
DBL = T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(("recno", L), ("branch", S), ("order_id", S), ("customer_id", S), ("store_id", S),
                             ("rep_id", S), ("order_date", S), ("deleted", S), ("row_stamp", TS)),
    "order_lines": _schema(("recno", L), ("branch", S), ("order_id", S), ("line_no", S), ("product_id", S),
                           ("quantity", MONEY), ("unit_price", MONEY), ("amount", MONEY), ("invoice_id", S),
                           ("deleted", S), ("row_stamp", TS)),
    "customer_master": _schema(("recno", L), ("branch", S), ("customer_id", S), ("store_id", S), ("name", S),
                               ("city", S), ("latitude", S), ("longitude", S), ("sales_class", S),
                               ("customer_type", S), ("tax_id", S), ("blocked", S), ("deleted", S),
                               ("row_stamp", TS)),
    "rep_master": _schema(("recno", L), ("branch", S), ("rep_id", S), ("rep_name", S), ("territory", S),
                          ("deleted", S)),
    "product_master": _schema(("recno", L), ("branch", S), ("product_id", S), ("description", S), ("unit", S),
                              ("product_group", S), ("deleted", S)),
    "visit_log": _schema(("sheet", S), ("rep_name", S), ("visit_date", S), ("check_in", S), ("check_out", S),
                         ("visit_type", S), ("notes", S), ("customer_id", S), ("store_id", S)),
    "field_visits": _schema(("visit_id", L), ("rep_id", S), ("customer_id", S), ("store_id", S), ("status", S),
                            ("started_at", TS), ("finished_at", TS)),
    "visit_sales": _schema(("sale_id", L), ("visit_id", L), ("product_id", S), ("quantity", MONEY), ("amount", MONEY)),
    "route_stops": _schema(("rep_id", S), ("day", D), ("position", I), ("customer_id", S), ("store_id", S),
                           ("saved_at", TS)),
    "route_requests": _schema(("request_id", L), ("rep_id", S), ("action", S), ("day", D), ("month", S),
                              ("customer_id", S), ("store_id", S), ("position", I), ("from_position", I),
                              ("to_position", I),
                              ("stops", T.ArrayType(_schema(("customer_id", S), ("store_id", S)))),
                              ("auto_save", B), ("requested_at", TS)),
    "territory_profiles": _schema(("territory", S), ("region_key", S), ("region", S), ("home_name", S),
                                  ("home_lat", DBL), ("home_lon", DBL)),
    "holidays": _schema(("day", D), ("name", S), ("scope", S)),
    "viewer_scopes": _schema(("viewer_id", S), ("role", S), ("region", S), ("rep_id", S), ("viewer_name", S)),
    "routing_exclusions": _schema(("kind", S), ("customer_id", S), ("store_id", S), ("territory", S),
                                  ("reason", S), ("added_on", D)),
}

ERP_TABLES = ("order_headers", "order_lines", "customer_master", "rep_master", "product_master")

# Branch codes: orders are entered in branch '01'; master tables are shared and
# carry a blank branch.
ORDER_BRANCH = "01"
MASTER_BRANCH = ""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table from ``base_dir`` with its declared schema.

    A table is ``<name>.parquet`` (a file or folder of parts), or a ``<name>`` folder as
    written by ``erp_extract_ingest``: partitioned by branch (and order month), so a
    filter on those columns skips whole folders. Extra columns of such a folder
    (the partition columns, ``live``, ``reason``) are read along.
    """
    path = table_path(base_dir, name)
    if _exists(spark, path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    folder = f"{base_dir.rstrip('/')}/{name}"
    extra = [T.StructField("order_month", T.StringType(), True)] if name == "order_headers" else []
    return spark.read.schema(T.StructType(list(SCHEMAS[name].fields) + extra)).parquet(folder)


class Tables:
    """Lazy access to the input tables of one folder; nothing is read until an action.

    ``erp_dir``, when given, is where the five ERP tables are read from instead,
    typically the ``normalized`` output of ``erp_extract_ingest``. ``order_store`` is
    the folder of an order store, whose rows then stand for the order tables.
    """

    def __init__(self, spark: SparkSession, base_dir: str, erp_dir: str | None = None, order_store: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.erp_dir = erp_dir
        self.order_store = order_store

    def raw(self, name: str) -> DataFrame:
        folder = self.erp_dir if (self.erp_dir and name in ERP_TABLES) else self.base_dir
        return read_table(self.spark, folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.raw(name)
        raise AttributeError(name)


def trim_text(df: DataFrame, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Trims every string column; columns in ``keep_raw`` are also kept untrimmed as ``<name>_raw``."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            if field.name in keep_raw:
                cols.append(F.col(field.name).alias(f"{field.name}_raw"))
            cols.append(F.trim(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def with_fields(schema: T.StructType, *fields: tuple[str, T.DataType | str]) -> T.StructType:
    """A copy of ``schema`` with extra fields appended (``StructType.add`` would change it in place)."""
    out = T.StructType(list(schema.fields))
    for name, dtype in fields:
        out = out.add(name, dtype)
    return out


def read_erp_jdbc(spark: SparkSession, url: str, table: str, name: str, lower_recno: int, upper_recno: int,
                  partitions: int, properties: dict | None = None) -> DataFrame:
    """Reads one ERP table straight from its database into the declared schema.

    The read is split into ``partitions`` parallel range queries on the ERP record
    number, so no single connection pulls the whole table. Column names and types
    are then aligned with :data:`SCHEMAS` so every job runs on it unchanged.
    """
    df = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
          .option("partitionColumn", "recno").option("lowerBound", lower_recno).option("upperBound", upper_recno)
          .option("numPartitions", partitions).options(**(properties or {})).load())
    lowered = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lowered[f.name]).cast(f.dataType).alias(f.name) if f.name in lowered
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
