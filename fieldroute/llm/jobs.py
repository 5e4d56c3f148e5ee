"""Jobs over the text tables: each reads its tables from a folder and returns the operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldroute.llm import decontaminate, packing, page_text, personal, quality, secrets, shards
from fieldroute.llm import near_duplicates as groups
from fieldroute.llm import repeated_text as repeats
from fieldroute.llm.common import table


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = decontaminate.contamination(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdict of each document, and a digest of its text without boilerplate lines if it is kept."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_shared_words"]
    return quality.clean_documents(table(spark, base, "documents")).select(
        "doc_id", *[f"_verdict.{m}" for m in measures], F.when(F.col("_verdict.kept"), F.sha2("text", 256)).alias("text_sha256"))


def _span_digest(found: DataFrame, kinds: list[str], listed: list[str]) -> DataFrame:
    """Counts of the pattern kinds in ``listed``, and span lists written as kind:start:end."""
    order = F.create_map(*[F.lit(x) for i, k in enumerate(kinds) for x in (k, i)])

    def written(spans):
        placed = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], order[s["kind"]], s["stop"], s["kind"])))
        return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    of_kind = F.transform("fixed", lambda s: s["kind"])
    counts = [(F.size(of_kind) - F.size(F.array_remove(of_kind, k))).cast("long").alias(f"n_{k}") for k in listed]
    return found.select("doc_id", *counts, F.sha2(written(F.col("fixed")), 256).alias("base_sha256"),
                        written(F.concat("fixed", "learned")).alias("spans"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in each document, by pattern and by learned format."""
    docs = table(spark, base, "documents")
    formats = secrets.learn_formats(docs)
    found = secrets.mark_texts(docs, lambda t: secrets.find_secrets(t, formats))
    return _span_digest(found, secrets.KINDS, ["assign", "access", "hex"])


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document, by strict pattern and by learned classifier."""
    docs = table(spark, base, "documents")
    classifier = personal.learn_spans(docs)
    found = secrets.mark_texts(docs, lambda t: personal.find_personal(t, classifier))
    return _span_digest(found, personal.KINDS, personal.KINDS)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return shards.shard(table(spark, base, "documents"), 16).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The sequence and offset of each piece of each document."""
    return packing.packed_pieces(table(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return groups.duplicate_groups(table(spark, base, "documents")).select("doc_id", "class_id")


def repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    found = repeats.without_repeats(table(spark, base, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each page and its length in code points."""
    return page_text.main_texts(table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
