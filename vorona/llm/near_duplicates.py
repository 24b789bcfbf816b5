"""Near-duplicate documents by one-permutation MinHash.

1. Every text becomes the set of its distinct word shingles, hashed.  Texts
   with equal sets form one class; only its smallest document goes on.
2. One permutation hashing: the hash range is cut into bins and each bin keeps
   its smallest hash.  An empty bin borrows from the first filled bin in a
   random order of its own (optimal densification), so short texts get as good
   a signature as long ones.  Rows of bins make up bands, bands make buckets.
3. Candidates are star-shaped: every member of a bucket is compared with the
   bucket's centre only, which bounds the pairs by the members.  The centre is
   the member that meets most others over all bands, usually the original of
   the copies.  Pairs are confirmed on the full sets, the links joined to
   components.
4. A star can miss a link between two members that are both unlike its centre.
   So texts of buckets that are still in parts are looked up by their rare
   shingles too: a prefix filter finds every pair of different parts that can
   be linked, and hardly any other.  No candidate is given up.

With 40 bands of 6 bins, two texts that share 80 % of their shingles miss each
other in every band five times in a million pairs, at 85 % six in a billion.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vorona.llm.common import written
from vorona.llm.components import connected_components
from vorona.llm.word_hashes import hash_words, lowered, mixed, text_groups, windows

BANDS, ROWS = 40, 6


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_groups(texts):
        hashes, firsts = hash_words(lowered(data), offsets)
        for a, b in zip(firsts[:-1], firsts[1:]):
            yield np.unique(windows(hashes[a:b], min(size, b - a))) if b > a else np.empty(0, np.uint64)


def _signature(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin; ``orders`` says where empty bins look, themselves first."""
    n = len(orders)
    # the top bits choose the bin, so in sorted order a bin's first hash is its smallest
    bins = ((shingles >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(n)))
    least, filled = np.zeros(n, np.uint64), np.zeros(n, bool)
    least[bins[first]], filled[bins[first]] = shingles[first], True
    source = orders[np.arange(n), filled[orders].argmax(axis=1)]
    return least[source]


def _search_orders(n: int) -> np.ndarray:
    random = np.random.default_rng(n)
    orders = np.empty((n, n), np.int64)
    for i in range(n):
        orders[i, 0], orders[i, 1:] = i, random.permutation(np.delete(np.arange(n), i))
    return orders


def _sketched(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (equal for equal sets) and one bucket per band."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = _search_orders(BANDS * ROWS)
        band = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            sizes, keys, buckets = [], [], []
            for shingles in _shingle_sets(batch.column(1), shingle):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    buckets.append(None)
                    continue
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                rows = _signature(shingles, orders).reshape(BANDS, ROWS)
                value = band
                for k in range(ROWS):
                    value = mixed(value * np.uint64(31) + rows[:, k])
                buckets.append(value.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "buckets"])

    return docs.mapInArrow(sketch, f"doc_id {id_type}, n_shingles long, set_key binary, buckets array<long>")


def _with_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row: node and its whole shingle set."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = 256  # rows of sets held at once
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                values = pa.array([s.view(np.int64) for s in _shingle_sets(part.column(1), shingle)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), values], ["node", "shingles"])

    return docs.mapInArrow(sets, f"node {id_type}, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` % of their union."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))

    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    possible = pairs.where(100 * small >= percent * large).select("a", "b").distinct()
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return possible.join(side("a"), "a").join(side("b"), "b").where(100 * common >= percent * union).select("a", "b")


def _with_centres(members: DataFrame) -> DataFrame:
    """``members`` with each bucket's centre and its set size: centre, n_centre."""
    meetings = members.groupBy(F.col("node").alias("who")).agg(F.sum("members").alias("meets"))
    centres = (members.join(meetings, F.col("node") == F.col("who")).groupBy(F.col("bucket").alias("in_bucket"))
               .agg(F.max(F.struct("meets", "node", "n")).alias("top")))
    return (members.join(centres, F.col("bucket") == F.col("in_bucket"))
            .select("bucket", "node", "n", F.col("top.node").alias("centre"), F.col("top.n").alias("n_centre")))


def _split_texts(members: DataFrame, components: DataFrame) -> DataFrame:
    """Texts of the buckets that are in parts: node, n, part, least, apart.

    ``part`` is the text's component, ``least`` the smallest set it shares a
    bucket with, ``apart`` whether it is cut off from the centre of a bucket.
    """
    of = components.select(F.col("node").alias("of"), "component")
    labelled = (members.join(of, F.col("node") == F.col("of"), "left")
                .select("bucket", "node", "n", "centre", F.coalesce("component", "node").alias("part")))
    parts = (labelled.groupBy(F.col("bucket").alias("in_bucket"))
             .agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("members"), F.min("n").alias("least"),
                  F.max(F.when(F.col("node") == F.col("centre"), F.col("part"))).alias("main"))
             # the only pair of a bucket of two has been compared
             .where("low != high and members > 2"))
    return (labelled.join(parts, F.col("bucket") == F.col("in_bucket")).groupBy("node")
            .agg(F.max("n").alias("n"), F.max("part").alias("part"), F.min("least").alias("least"), F.max(F.expr("part != main")).alias("apart")))


def _pairs_between_parts(split: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts of different parts that may be linked (a prefix filter).

    A link needs percent / (100 + percent) of both sizes together in common.
    Shingles that only one part has are in no overlap.  The others are put in
    one order for all texts, rare ones first.  The first one that two texts
    share bounds their overlap by what is left of either text from there on,
    so a text is looked up by those shingles only that leave it enough.
    """
    def enough(left: Column | str, sizes: Column) -> Column:
        return (100 + percent) * F.col(left) >= percent * sizes

    held = written(sets.withColumnRenamed("node", "of").join(split, F.col("of") == F.col("node"))
                   .select("node", "n", "part", "least", "apart", F.explode("shingles").alias("shingle")), "split-shingles")
    between = (held.groupBy(F.col("shingle").alias("common")).agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("texts"))
               .where("low != high").select("common", "texts"))
    ordered = (held.join(between, F.col("shingle") == F.col("common")).groupBy("node", "n", "part", "least", "apart")
               .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle")), asc=False).alias("rest")))
    # rare ones last here, so an element's place is the number of elements left from it on
    keys = written(ordered.select("node", "n", "part", "least", "apart", F.posexplode("rest").alias("before", "at"))
                   .select("node", "n", "part", "apart", F.col("at.shingle").alias("shingle"), (F.col("before") + 1).alias("left"), "least")
                   .where(enough("left", F.col("n") + F.col("least"))).where(100 * F.col("left") >= percent * F.col("n")), "split-keys")
    x, y = (keys.select("shingle", "apart", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "part", "left"))) for side in "xy")
    first = F.col("node_x") < F.col("node_y")
    return (x.where("apart").drop("apart").join(y.drop("apart"), "shingle")
            .where((F.col("part_x") != F.col("part_y")) & enough("left_x", F.col("n_x") + F.col("n_y")) & enough("left_y", F.col("n_x") + F.col("n_y")))
            .select(F.when(first, F.col("node_x")).otherwise(F.col("node_y")).alias("a"), F.when(first, F.col("node_y")).otherwise(F.col("node_x")).alias("b"),
                    F.col("n_x").alias("n_a"), F.col("n_y").alias("n_b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates: doc_id, n_shingles, component_id, kept.

    A text's shingles are its runs of ``shingle`` words with A-Z lower-cased;
    a shorter text is one shingle.  Texts that share at least ``percent`` % of
    all their distinct shingles are linked.  ``component_id`` is the smallest
    id that links lead to, ``kept`` is true for that document.

    One row per row of ``docs``.  Null, empty and blank texts have no shingles
    and are linked with nothing.  Rows with a null id have a null component
    and are kept.  Rows that repeat an id count as one document per text.  An
    empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = written(_sketched(texts, shingle), "shingle-sketches")
    usable = sketches.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    classes = written(usable.groupBy("set_key").agg(F.min("doc_id").alias("node")), "shingle-classes")

    placed = (classes.join(usable.withColumnRenamed("set_key", "key"), (F.col("node") == F.col("doc_id")) & (F.col("set_key") == F.col("key")))
              .select("node", F.col("n_shingles").alias("n"), F.explode("buckets").alias("bucket")))
    shared = placed.groupBy(F.col("bucket").alias("in_bucket")).agg(F.count("*").alias("members")).where("members > 1")
    members = written(placed.join(shared, F.col("bucket") == F.col("in_bucket")).select("bucket", "node", "n", "members"), "bucket-members")
    members = written(_with_centres(members), "bucket-centres")
    sets = written(_with_sets(texts.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), shingle)
                   .dropDuplicates(["node"]), "shingle-sets")

    star = members.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b"), F.col("n_centre").alias("n_a"), F.col("n").alias("n_b"))
    components = connected_components(_confirmed(star, sets, percent))
    links = written(_confirmed(_pairs_between_parts(_split_texts(members, components), sets, percent), sets, percent), "more-links")
    if not links.isEmpty():
        components = connected_components(links.unionAll(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    of_class = (classes.join(components.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left")
                .select("set_key", F.coalesce("component", "node").alias("component_id")))
    component: Column = F.coalesce("component_id", "doc_id")
    component = F.when(F.col("doc_id").isNotNull(), component)
    return (sketches.join(of_class, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns."""
    gone = near_duplicates(docs, id_col, text_col, shingle, percent).where("not kept").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs[id_col] == F.col("gone_id"), "left_anti")
