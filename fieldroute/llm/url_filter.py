"""URL filters whose lists change over time: a capture is judged by the entries active when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host of a URL without port, user name and closing full stop; null if it has none."""
    name = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(name != "", F.regexp_replace(name, r"\.+$", ""))


def validity(entries: DataFrame) -> DataFrame:
    """Turns dated list entries (domain, verdict, listed_on) into intervals (domain, verdict, since, until).

    ``listed_on`` is a time, or a day that stands for its start. An entry holds from then until the next one of
    its domain; the verdict ``none`` ends one without a successor. Of several entries of one moment, ``allow``
    wins over ``block`` over ``none``. Entries without a domain or date say nothing.
    """
    weight = F.when(F.col("verdict") == "allow", 2).when(F.col("verdict") == "block", 1).otherwise(0)
    changes = (entries.where("domain IS NOT NULL AND listed_on IS NOT NULL")
               .groupBy(F.regexp_replace(F.lower(F.trim("domain")), r"\.+$", "").alias("domain"), F.col("listed_on").cast("timestamp").alias("since"))
               .agg(F.max(weight).alias("_w")))
    following = F.lead("since").over(Window.partitionBy("domain").orderBy("since"))
    verdict = F.element_at(F.array(F.lit("none"), F.lit("block"), F.lit("allow")), F.col("_w") + 1)
    return changes.withColumn("until", following).select("domain", verdict.alias("verdict"), "since", "until")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Adds ``blocked`` and ``entry_domain`` to ``captures``, in place of columns of these names.

    An entry covers its domain and all subdomains; of several active ones the longest domain decides. The active
    entry of a domain is the latest up to the fetch time. Entries and fetch times are merged in order instead of
    joined pairwise, in two steps, so that a domain with a large share of the captures is spread over its days:
    first the entry that holds as each day begins, then the day's own entries. A capture without a host or fetch
    time meets no entry and isn't blocked.
    """
    asked = captures.select(host(F.col(url)).alias("_host"), F.col(fetched_at).cast("timestamp").alias("_at")).where(
        "_host IS NOT NULL AND _at IS NOT NULL").distinct()
    labels = F.split("_host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    intervals = validity(entries)
    lookups = asked.select("_host", "_at", F.explode(suffixes).alias("domain")).join(intervals.select("domain").distinct(), "domain", "left_semi")

    day, unknown = F.to_date("_at").alias("_day"), F.lit(None).cast("string").alias("verdict")
    moments = lookups.select("domain", "_at").distinct()
    changes = intervals.select("domain", F.col("since").alias("_at"), "verdict")
    # With changes sorted before the questions of the same moment, the last verdict seen is the active one.
    closing = changes.groupBy("domain", day).agg(F.max_by("verdict", "_at").alias("verdict")).select("domain", F.date_add("_day", 1).alias("_day"), F.lit(0).alias("_asked"), "verdict")
    days = moments.select("domain", day, F.lit(1).alias("_asked"), unknown).distinct()
    opening = closing.unionByName(days).withColumn("verdict", F.last("verdict", ignorenulls=True).over(Window.partitionBy("domain").orderBy("_day", "_asked")))
    events = (opening.where("_asked = 1").select("domain", "_day", F.col("_day").cast("timestamp").alias("_at"), F.lit(0).alias("_asked"), "verdict")
              .unionByName(changes.select("domain", day, "_at", F.lit(1).alias("_asked"), "verdict"))
              .unionByName(moments.select("domain", day, "_at", F.lit(2).alias("_asked"), unknown)))
    latest = F.last("verdict", ignorenulls=True).over(Window.partitionBy("domain", "_day").orderBy("_at", "_asked"))
    active = events.withColumn("verdict", latest).where("_asked = 2 AND verdict IN ('allow', 'block')").select("domain", "_at", "verdict")
    ruled = (lookups.join(active, ["domain", "_at"]).groupBy("_host", "_at")
             .agg(F.max(F.struct(F.length("domain").alias("n"), "domain", "verdict")).alias("_rule")))
    captures = captures.drop("blocked", "entry_domain")
    found = captures.withColumns({"_host": host(F.col(url)), "_at": F.col(fetched_at).cast("timestamp")}).join(ruled, ["_host", "_at"], "left")
    return found.select(*captures.columns, F.coalesce(F.col("_rule.verdict") == "block", F.lit(False)).alias("blocked"),
                        F.col("_rule.domain").alias("entry_domain"))
