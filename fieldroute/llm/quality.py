"""Quality rules: per-text measures and lines that too many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldroute.llm.common import KEY, row_key, stored
from fieldroute.session import materialize

WINDOW = 5


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds counts of words, symbols, repeated lines and repeated five-word windows to ``docs``.

    Words are runs of characters other than blank, tab, line feed, vertical tab, form feed and
    carriage return. A null text measures like an empty one.
    """
    spaces = "\t\n\x0b\f\r"
    flat = F.translate(F.coalesce(F.col(text), F.lit("")), spaces, " " * len(spaces))
    docs = docs.withColumns({"_words": F.array_remove(F.split(flat, " "), ""), "_flat": F.replace(flat, F.lit(" "), F.lit(""))})
    word = lambda i: F.get("_words", i)
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length("_flat").cast("long"),
        "n_symbols": (F.length("_flat") - F.length(F.translate("_flat", "#*$%&|<>", ""))).cast("long"),
        "_windows": F.when(F.size("_words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda i: F.xxhash64(*[word(i + k) for k in range(WINDOW)]),
        )).otherwise(F.array().cast("array<long>")),
        "_written": F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.translate(x, spaces + " ", "") != ""),
    }).drop("_words", "_flat")
    # Only texts in which some window occurs again need its places: windows sorted with their place
    # put equal ones side by side.
    again = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("w"), i.alias("i"))))
    docs = docs.withColumns({
        "_placed": F.when(again, placed),
        "n_dup_lines": (F.size("_written") - F.size(F.array_distinct("_written"))).cast("long"),
    }).drop("_windows")
    same = lambda x, i: F.coalesce(F.get("_placed", i)["w"] == x["w"], F.lit(False))
    # get() gives null for an index outside the array, so both ends need no case of their own.
    repeated = F.filter("_placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    docs = docs.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("_placed")
    covered = F.transform("_starts", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - x, F.lit(WINDOW))))
    return docs.withColumn("n_repeat_words", F.coalesce(_sum(covered), F.lit(0)).cast("long")).drop("_starts")


def _tidy(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, "\\s+", " ")))


def without_lines(text: Column, lines: Column) -> Column:
    """``text`` without the lines whose hashes are in ``lines``; a null array takes nothing away."""
    left = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(lines, F.xxhash64(_tidy(x))))
    return F.when(lines.isNull(), text).otherwise(F.array_join(left, "\n"))


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                    min_documents: int = 20, max_share: float = 0.01, min_words: int = 10,
                    min_left: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: its measures, ``base_failed``, ``n_shared_words``, ``shared_lines`` and ``kept``.

    Lines are compared in lower case with blanks joined. On each host, a line is boilerplate if at
    least ``min_documents`` documents and more than ``max_share`` of the host's documents hold it.
    Documents whose lines are all equal count once: a line is not boilerplate because the whole
    document has been copied, which is a matter for deduplication. A document is rejected if it fails
    the base rules (under ``min_words`` words, or over a fifth of its words in repeated windows), or if
    its words outside boilerplate are fewer than ``min_words`` or than ``min_left`` of all.
    ``shared_lines`` has the hashes of its boilerplate lines for :func:`without_lines`, or null.

    A null host is a host of its own; a null or empty text has no words and is rejected.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("_host"), F.col(text).alias("_text"),
                         *row_key(F.col(doc_id), F.col(host), F.col(text)))
    words = lambda line: F.size(F.array_remove(F.split(line, " "), ""))
    profile = text_measures(source, "_text").withColumn("_tidy", F.transform("_written", _tidy)).select(
        "doc_id", "_host", *KEY, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.transform("_tidy", lambda x: F.xxhash64(x)).alias("_lines"), F.transform("_tidy", words).alias("_line_words"))
    # Two numbers for each line are left of the texts; they are written once and read three times.
    profile = materialize(profile.withColumns({"_row": F.monotonically_increasing_id(), "_content": F.xxhash64("_lines")}))
    lines = profile.select("_row", "_host", "_content", F.explode(F.arrays_zip(F.col("_lines").alias("line"), F.col("_line_words").alias("words"))).alias("l")).select(
        "_row", F.coalesce("_host", F.lit("")).alias("_host"), F.col("_host").isNull().alias("_no_host"), "_content", "l.*")
    by_host = ["_host", "_no_host"]
    documents = lines.select(*by_host, "_content").distinct().groupBy(*by_host).agg(F.count("*").alias("documents"))
    common = (lines.select(*by_host, "line", "_content").distinct().groupBy(*by_host, "line").agg(F.count("*").alias("holders"))
              .where(F.col("holders") >= min_documents).join(documents, by_host)
              .where(F.col("holders") > max_share * F.col("documents")).select(*by_host, "line"))
    # A boilerplate line is by nature a hot key, so its rows are dealt over several salts. The lines are few; written
    # first, their size is known and Spark needn't shuffle all other lines to meet them while they are small.
    salts = 16
    common = stored(common).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    shared = (lines.withColumn("_salt", F.pmod(F.col("_row"), F.lit(salts)).cast("int"))
              .join(common, [*by_host, "line", "_salt"]).groupBy("_row")
              .agg(F.sum("words").alias("n_shared_words"), F.sort_array(F.collect_set("line")).alias("shared_lines")))
    left = F.col("n_words") - F.col("n_shared_words")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (profile.drop("_lines", "_line_words", "_content").join(shared, "_row", "left")
            .withColumn("n_shared_words", F.coalesce("n_shared_words", F.lit(0)).cast("long"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ((F.col("n_shared_words") == 0) | (left >= min_words) & (left >= min_left * F.col("n_words"))))
            .drop("_row", "_host"))


def clean_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", **rules) -> DataFrame:
    """The rows of ``docs`` with their boilerplate lines taken out of ``text``, and a column ``_verdict``.

    ``_verdict`` is a struct of what :func:`judge_documents` says of the row, under the same ``rules``.
    """
    judged = judge_documents(docs, doc_id, text, host, **rules)
    # Rows that agree in id, host and text share their verdict, so any one of them will do.
    judged = judged.dropDuplicates(KEY).select(*KEY, F.struct(*[c for c in judged.columns if c not in KEY]).alias("_verdict"))
    keyed = docs.withColumns(dict(zip(KEY, row_key(F.col(doc_id), F.col(host), F.col(text)))))
    return keyed.join(judged, KEY).withColumn(text, without_lines(F.col(text), F.col("_verdict.shared_lines"))).drop(*KEY)


def keep_good(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", **rules) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns and without boilerplate lines."""
    return clean_documents(docs, doc_id, text, host, **rules).where("_verdict.kept").select(*docs.columns)
