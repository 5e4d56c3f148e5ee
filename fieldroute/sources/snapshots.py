"""Published snapshots: write them whole, read them back as rows.

Snapshots are JSON, one record per line, written with Spark's JSON writer so
text is always escaped and decimals keep their scale with a dot decimal point.
The routing web pages used a ``window.NAME = [...]`` JavaScript wrapper; that
form can be read back too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldroute.sources.tables import SCHEMAS


def write_snapshot(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Overwrites ``path`` with ``df`` (``json`` lines or ``parquet``)."""
    writer = df.write.mode("overwrite")
    if fmt == "json":
        writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").json(path)
    else:
        writer.parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Reads a published snapshot back with its declared schema."""
    if fmt == "json":
        return spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").json(path)
    return spark.read.schema(schema).parquet(path)


def read_js_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a ``window.NAME = [ {...}, ... ];`` file, one file per array.

    Each file is one record of text; the array literal is cut out with a regular
    expression and parsed with ``from_json``, so many files read in parallel.
    """
    text = spark.read.option("wholetext", True).text(path)
    body = F.regexp_extract("value", r"(?s)=\s*(\[.*\])\s*;?\s*$", 1)
    return text.select(F.inline(F.from_json(body, T.ArrayType(schema))))


def read_visit_sheets(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Workbook sheets exported as CSV (one per sheet, a header row each) as all-text rows.

    Cells are read as text, never inferred, so codes keep their leading zeros.
    Zero-based columns 6, 7, 8, 15 and 16 hold check-in, check-out, visit type,
    customer and store; the sheet name is taken from the file name. Duplicate rows
    are kept. A quoted cell may hold line breaks and doubled quotes.
    """
    width = 17
    schema = T.StructType([T.StructField(f"c{i}", T.StringType(), True) for i in range(width)])
    df = spark.read.option("header", True).option("mode", "PERMISSIVE").option("multiLine", True).option("escape", '"').schema(schema).csv(paths)
    sheet = F.url_decode(F.regexp_extract(F.input_file_name(), r"([^/]+?)(\.csv)?$", 1))
    cols = {"sheet": sheet, "rep_name": F.lit(None).cast("string"), "visit_date": F.lit(None).cast("string"),
            "check_in": F.col("c6"), "check_out": F.col("c7"), "visit_type": F.col("c8"),
            "notes": F.lit(None).cast("string"), "customer_id": F.col("c15"), "store_id": F.col("c16")}
    return df.select(*[cols[f.name].alias(f.name) for f in SCHEMAS["visit_log"].fields])
