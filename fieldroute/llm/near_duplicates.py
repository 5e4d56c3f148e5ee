"""Near-duplicate groups of documents by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldroute.llm.common import KEY, by_size, row_key, stored, text_buffers
from fieldroute.llm.words import hashed_words, mix, windows

SHINGLE = 5
REGISTERS, BAND_ROWS = 64, 4
#: Two bits of each register, as two longs.
SKETCH = ["sketch_a", "sketch_b"]
#: About as many texts, and bytes of text, on each side of a block of comparisons.
BLOCK_ROWS, BLOCK_BYTES = 128, 4 << 20
#: Similarities are sums of fractions; one that equals the threshold may come out this much lower.
ROUNDING = 1e-9
_ELEMENT_BITS = np.uint64(50)


def weighted_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct five-word shingles of each text, how often each occurs, and n + 1 offsets of the texts.

    A text of one to four words is one shingle. Hashes have 50 bits, sorted within each text.
    """
    words, first = hashed_words(data, offsets)
    grams, inside = windows(words, first, SHINGLE)
    count = np.diff(first)
    for size in range(1, SHINGLE):
        short = first[:-1][count == size]
        grams[short], inside[short] = windows(words, first, size)[0][short], True
    text_of = np.repeat(np.arange(len(count), dtype=np.uint64), count)[inside]
    both, weights = np.unique((text_of << _ELEMENT_BITS) | (grams[inside] >> np.uint64(14)), return_counts=True)
    bounds = np.searchsorted(both, np.arange(len(count) + 1, dtype=np.uint64) << _ELEMENT_BITS)
    return both & np.uint64((1 << 50) - 1), weights.astype(float), bounds


def signatures(elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """ProbMinHash: the element of the earliest arrival in each register, for every set at once.

    Each element sends arrivals to random registers as a Poisson process with its weight as the rate.
    An element stops as soon as its next arrival is later than the latest first arrival of its set's
    registers. The share of equal registers of two sets estimates their probability Jaccard similarity.
    """
    sets = len(bounds) - 1
    earliest = np.full(sets * REGISTERS, np.inf)
    winner = np.zeros(sets * REGISTERS, np.uint64)
    home = np.repeat(np.arange(sets), np.diff(bounds))
    time, step = np.zeros(len(elements)), 0
    while len(elements):
        step += 1
        draw = mix(elements * np.uint64(2 * step + 1) + np.uint64(step))
        time = time - np.log1p((draw >> np.uint64(11)) * -(2.0**-53)) / weights
        at = home * REGISTERS + (draw & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        winner[at[won]] = elements[won]
        stay = time < earliest.reshape(sets, REGISTERS).max(axis=1)[home]
        elements, weights, home, time = elements[stay], weights[stay], home[stay], time[stay]
    return winner.reshape(sets, REGISTERS)


def probability_jaccard(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two weighted sets; plain Jaccard if all weights are equal."""
    _, ia, ib = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(ia):
        return 0.0
    x, y = wa[ia], wb[ib]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    last = np.searchsorted(x / y, x / y, "right")  # common elements with a ratio up to each one's own
    xs, ys = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(y)])
    return float((1 / ((wa.sum() - xs[last]) / x + (wb.sum() - ys[-1] + ys[last]) / y)).sum())


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "_text"):
        elements, weights, bounds = weighted_shingles(*text_buffers(batch.column("_text")))
        signed = signatures(elements, weights, bounds)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements * np.uint64(2) + mix(weights.astype(np.uint64))))])
        content = mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
        # Texts without words are compared as a whole.
        for row in np.flatnonzero(np.diff(bounds) == 0):
            content[row] = int.from_bytes(hashlib.blake2b((batch.column("_text")[row].as_py() or "").encode(), digest_size=8).digest(), "little")
        bands = np.zeros((batch.num_rows, REGISTERS // BAND_ROWS), np.uint64)
        for i in range(BAND_ROWS):
            bands = mix(bands + signed[:, i::BAND_ROWS] + np.uint64(i + 1))
        bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64))
        places = np.arange(REGISTERS, dtype=np.uint64)
        sketch = [pa.array(((signed >> np.uint64(i) & np.uint64(1)) << places).sum(axis=1, dtype=np.uint64).view(np.int64)) for i in (0, 1)]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * bands.shape[1], pa.int32()), pa.array(bands.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("doc_id", *KEY)], pa.array(content.view(np.int64), mask=batch.column("_text").is_null().to_numpy(zero_copy_only=False)), pa.array(np.diff(bounds)), *sketch, lists],
            ["doc_id", *KEY, "node", "n_shingles", *SKETCH, "bands"])


def _similar(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(by_size(batches, "_text"), "_other"):
            # A text is compared with many others in turn; its shingles are made once.
            sides = []
            for c in ("_text", "_other"):
                coded = part.column(c).dictionary_encode()
                elements, weights, bounds = weighted_shingles(*text_buffers(coded.dictionary))
                sets = [(elements[i:j], weights[i:j]) for i, j in zip(bounds, bounds[1:])]
                sides.append([sets[i] for i in coded.indices.to_pylist()])
            alike = [probability_jaccard(*x, *y) >= least - ROUNDING for x, y in zip(*sides)]
            yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))
    return run


def bounded_similarity(a: np.ndarray, wa: np.ndarray, others: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """An upper bound of the probability Jaccard similarity of one set to each of ``others``.

    It is the larger weights of common elements over the larger weights of all, which is exact if
    common elements weigh the same in both.
    """
    n, sizes = len(others), [len(o[0]) for o in others]
    b, wb, of = np.concatenate([o[0] for o in others]), np.concatenate([o[1] for o in others]), np.repeat(np.arange(n), sizes)
    at = np.minimum(np.searchsorted(a, b), len(a) - 1)
    common = a[at] == b
    x, y = wa[at[common]], wb[common]
    larger = np.bincount(of[common], np.maximum(x, y), n)
    return larger / (wa.sum() + np.bincount(of, wb, n) - np.bincount(of[common], np.minimum(x, y), n))


def _linked_in_block(least: float):
    """Compares the texts of a block that ask with the others of other classes, and gives links that join all similar classes."""
    def run(block: pa.Table) -> pa.Table:
        sets = []
        for part in by_size(block.combine_chunks().to_batches(), "_text"):
            elements, weights, bounds = weighted_shingles(*text_buffers(part.column("_text")))
            sets += [(elements[i:j], weights[i:j]) for i, j in zip(bounds, bounds[1:])]
        node, label, band, *sketch = (block.column(c).to_numpy() for c in ["node", "label", "band", *SKETCH])
        asks, at_home = (block.column(c).to_numpy().astype(bool) for c in ("asks", "at_home"))
        bands = np.array(block.column("bands").to_pylist(), np.int64)
        label, links = label.copy(), []
        for i in np.flatnonzero(asks):
            # Two texts that both ask elsewhere meet twice, and once in each band they share: one meeting counts.
            rivals = np.flatnonzero(~asks & (label != label[i]) & (at_home | (node < node[i])))
            unlike = np.bitwise_count((sketch[0][rivals] ^ sketch[0][i]) | (sketch[1][rivals] ^ sketch[1][i]))
            rivals = rivals[unlike <= _most_unlike(least)]
            rivals = rivals[bands[i][(bands[rivals] == bands[i]).argmax(axis=1)] == band[i]]
            if len(rivals):
                for j in rivals[bounded_similarity(*sets[i], [sets[j] for j in rivals]) >= least - ROUNDING]:
                    if label[i] != label[j] and probability_jaccard(*sets[i], *sets[j]) >= least - ROUNDING:
                        links.append((node[i], node[j]))
                        label[label == label[j]] = label[i]
        return pa.table({c: pa.array([x[k] for x in links], pa.int64()) for k, c in enumerate("ab")})
    return run


def _links_between_classes(placed: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between all classes that still share a bucket, as (a, b).

    In each bucket, members outside its largest class ask and all members answer. Both are dealt to blocks of
    bounded size, so a hot bucket becomes many small groups and no pair of texts is a row.
    """
    placed = stored(placed.join(texts.select("node", "size"), "node"))
    classes = placed.groupBy("band", "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    blocks = [F.ceil(F.greatest(n / BLOCK_ROWS, size / BLOCK_BYTES)).cast("int") for n, size in (
        (F.sum("n") - F.max("n"), F.sum("size") - F.max_by("size", F.struct("n", "label"))), (F.sum("n"), F.sum("size")))]
    buckets = stored(classes.groupBy("band").agg(F.count("*").alias("classes"), F.max(F.struct("n", "label"))["label"].alias("_home"),
                                                 blocks[0].alias("_asking"), blocks[1].alias("_answering")).where("classes > 1"))
    members = placed.join(buckets, "band").withColumn("at_home", F.col("label") == F.col("_home"))
    mine = [F.pmod(F.xxhash64("node", F.lit(n)), F.greatest(F.col(n), F.lit(1))).cast("int") for n in ("_asking", "_answering")]
    columns = ["band", "node", "label", "at_home", *SKETCH]
    asking = members.where("NOT at_home").select(*columns, F.lit(True).alias("asks"), mine[0].alias("row"), F.explode(F.sequence(F.lit(0), F.col("_answering") - 1)).alias("column"))
    answering = members.select(*columns, F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.greatest("_asking", F.lit(1)) - 1)).alias("row"), mine[1].alias("column"))
    cells = stored(asking.unionByName(answering)).join(texts.select("node", "bands", "_text"), "node")
    return cells.groupBy("band", "row", "column").applyInArrow(_linked_in_block(least), "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The least node of the component of each linked node, as (node, label).

    Labels spread along the links and are then looked up once more, so even long chains take few passes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("_near"))
        spread = stored(labels.join(near, "node").select("node", "label", F.least("label", "_near").alias("_new")))
        if not spread.where("_new < label").limit(1).count():
            return spread.select("node", "label")
        roots = spread.select(F.col("node").alias("_at"), F.col("_new").alias("_root"))
        labels = spread.join(roots, F.col("_new") == F.col("_at")).select("node", F.col("_root").alias("label"))


def _most_unlike(least: float) -> float:
    """Registers in which the sketches of two texts with a similarity of ``least`` may differ.

    A pair at ``least`` fails only if its equal registers are 5.5 standard deviations below their mean.
    """
    agree = least + (1 - least) / 4
    return REGISTERS * (1 - agree) + 5.5 * (REGISTERS * agree * (1 - agree)) ** 0.5


def _look_alike(least: float) -> Column:
    """Whether the sketches of two nodes leave room for a similarity of ``least``."""
    unlike = [F.col(c).bitwiseXOR(F.col(f"_{c}")) for c in SKETCH]
    return F.bit_count(unlike[0].bitwiseOR(unlike[1])) <= _most_unlike(least)


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id (least doc_id of its class) and the row key.

    Two texts are linked if the probability Jaccard similarity of their five-word shingles, weighted by
    count, is at least ``least``; a class is a connected component. Texts with the same shingles are one
    node from the start. Candidates share a band of the signature. Texts without words
    share a class if they are equal. Each null text is a class of its own.

    A bucket of candidates isn't expanded into pairs. First, one member of each bucket leads and each text is compared
    with one leader, which merges what is plain. Then a few members outside the leader's class lead, and all
    of other classes are compared with them. Small buckets end here. In the others, texts of different classes
    are compared in blocks, so no candidate pair of two classes goes unseen.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), *row_key(F.col(doc_id), F.col(text)), F.col(text).alias("_text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in [*KEY, "node", "n_shingles", *SKETCH])
    profiles = stored(texts.mapInArrow(_profiles, f"doc_id {id_type}, {longs}, bands array<long>"))
    nodes = profiles.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct(*KEY)).alias("_row"), *[F.first(c).alias(c) for c in [*SKETCH, "bands"]])
    members = nodes.select("node", *SKETCH, F.explode("bands").alias("band"))
    crowded = members.groupBy("band").count().where("count > 1")
    members = stored(members.join(crowded, "band"))
    # The original of edited copies shares more bands with them than they do with each other.
    labels = stored(members.groupBy("node").agg(F.sum("count").alias("crowd")).withColumn("label", F.col("node")))
    members = members.drop("count")
    # Texts of nodes with a candidate; all later comparisons read only these.
    wanted = labels.join(nodes, "node").select("node", "_row.*", "bands")
    texts = stored(texts.join(wanted, KEY).dropDuplicates(["node"])
                   .select("node", "_text", "bands", F.octet_length("_text").cast("long").alias("size")))

    def merged(links: DataFrame) -> DataFrame:
        homes = [labels.select(F.col("node").alias(c), F.col("label").alias(f"_{c}")) for c in "ab"]
        roots = components(links.join(homes[0], "a").join(homes[1], "b").select(F.col("_a").alias("a"), F.col("_b").alias("b")))
        roots = roots.select(F.col("node").alias("label"), F.col("label").alias("_root"))
        return stored(labels.join(roots, "label", "left").select("node", "crowd", F.coalesce("_root", "label").alias("label")))

    for leaders_each in (1, 4):
        placed = members.join(labels, "node")
        draw = F.struct(-F.col("crowd"), F.xxhash64("node")).alias("draw")
        # Stored tables on both sides of a join let Spark split a hot bucket over tasks.
        open_ = stored(placed.groupBy("band").agg(F.min("label").alias("_x"), F.max("label").alias("_y"), F.min(F.struct(draw, "label")).alias("l"))
                       .where("_x < _y").select("band", F.col("l.label").alias("_home")))
        members = stored(placed.join(open_, "band"))
        leaders = (members if leaders_each == 1 else members.where("label <> _home")).groupBy("band", F.pmod(F.xxhash64("node", F.lit(leaders_each)), F.lit(leaders_each)))
        leaders = stored(leaders.agg(F.min(F.struct(draw, "node", "label", *SKETCH)).alias("l")).select(
            "band", "l.draw", *[F.col(f"l.{c}").alias(f"_{c}") for c in ["node", "label", *SKETCH]]))
        pairs = members.join(leaders, "band").where((F.col("label") != F.col("_label")) & _look_alike(least))
        if leaders_each == 1:
            pairs = pairs.groupBy("node").agg(F.min(F.struct("draw", "_node")).alias("l")).select("node", "l._node")
        else:  # nothing about these leaders is open in their buckets
            members = members.join(leaders.select("band", F.col("_node").alias("node")), ["band", "node"], "left_anti")
        pairs = stored(pairs.select(F.greatest("node", "_node").alias("a"), F.least("node", "_node").alias("b")).distinct())
        members = members.select("node", *SKETCH, "band")
        found = (pairs.join(texts.select(F.col("node").alias("b"), F.col("_text").alias("_other")), "b")
                 .join(texts.select(F.col("node").alias("a"), "_text"), "a").select("a", "b", "_text", "_other"))
        labels = merged(stored(found.mapInArrow(_similar(least), "a long, b long")))
    labels = merged(stored(_links_between_classes(members.join(labels, "node"), texts, least)))
    named = profiles.join(labels, "node", "left").withColumn("_class", F.coalesce("label", "node"))
    # Stored, so that Spark can split the join of a class that holds a large share of all rows.
    least_id = stored(named.where("_class IS NOT NULL").groupBy("_class").agg(F.min("doc_id").alias("class_id"), F.min(F.struct("doc_id", *KEY)).alias("_first")))
    own = F.col("_class").isNull()
    return named.join(least_id, "_class", "left").select(
        "doc_id", F.when(own, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), *KEY,
        (own | ((F.col(f"_first.{KEY[0]}") == F.col(KEY[0])) & (F.col(f"_first.{KEY[1]}") == F.col(KEY[1])))).alias("is_first"), own.alias("_own"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **rules) -> DataFrame:
    """The first document (least id) of each class, with all columns; of rows equal in id and text, one stays."""
    first = stored(duplicate_groups(docs, doc_id, text, **rules).where("is_first").groupBy(*KEY).agg(F.count("*").alias("n"), F.first("_own").alias("own")))
    keyed = docs.join(first.select(*[F.col(k).alias(f"_first{k}") for k in KEY], F.col("n").alias("_first_n"), F.col("own").alias("_first_own")),
                      [F.col(f"_first{k}") == v for k, v in zip(KEY, row_key(docs[doc_id], docs[text]))])
    once = "_first_n = 1 OR _first_own"
    repeated = keyed.where(f"NOT ({once})").dropDuplicates([f"_first{k}" for k in KEY])
    if first.where(f"NOT ({once.replace('_first_', '')})").limit(1).count():
        keyed = keyed.where(once).unionByName(repeated)
    return keyed.select(*docs.columns)
