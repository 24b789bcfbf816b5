"""Sources mixed to target weights, in fixed-length blocks of words.

The words of each source are lined up in a hashed document order and cut into
blocks of equal length.  A source whose target asks for more (or fewer) words
than it has fills the matching number of slots.  Every slot draws its output
shard at random, so a source's counts over the shards are one multinomial
draw, and takes its block through a pseudorandom permutation of the source's
block numbers: one permutation per pass over the source, so no block is taken
twice before all were taken once.  Slots and blocks meet in a join on
(source, block).  All draws are hashes of the seed; reruns agree.

One source may hold most rows: documents are lined up in hashed buckets of a
source, and slots and blocks are dealt out by block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vorona.llm.common import WORD, text_or_empty, written

#: Documents of a source that are lined up within one task.
BUCKET_DOCS = 2_000
#: Slots that one row of the slot list stands for before it is dealt out.
SLOT_CHUNK = 10_000
#: Rounds of the permutation; each swaps about half of all pairs it looks at.
ROUNDS = 16


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, keep: tuple[str, ...]) -> DataFrame:
    return docs.select(*keep, F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long").alias("size"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: int = 2) -> DataFrame:
    """Words that the mix should take from each source.

    ``sized`` has source and size (words) per document.  Sources in code-point
    order, null last, weigh ``weights`` in turn and share ``share`` times all
    words.  No source gives more than ``most`` times its own words; what is
    over is shared by weight among the others.

    Returns one row per source: source, n_docs, source_size, target.  That is
    a table as long as the list of sources, so a window over all of it is fine.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    sources = (sized.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
               .withColumn("weight", weight).withColumn("cap", F.col("source_size") * most))
    # target = least(cap, level * weight) where the targets add up to the whole.  With the sources
    # sorted by cap / weight, the level is the largest one that any split into capped sources
    # before a row and open ones from it on would give.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = F.max((F.sum("source_size").over(everything) * share - F.col("before")) / F.col("open_weight")).over(everything)
    return (sources.withColumn("before", before).withColumn("open_weight", open_weight)
            .withColumn("level", level)
            .select("source", "n_docs", "source_size",
                    F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _lined_up(sized: DataFrame, targets: DataFrame, seed: int, keep: tuple[str, ...]) -> DataFrame:
    """``sized`` with each document's first word position in its source's line."""
    n_buckets = F.ceil(F.col("n_docs") / BUCKET_DOCS)
    rows = (sized.join(targets.select(F.col("source").alias("of"), "n_docs"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
            .select(*keep, "doc_id", "source", "size", "order", F.pmod("order", n_buckets).alias("bucket")))
    ends = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
            .withColumn("bucket_start", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
            .select(F.col("source").alias("of"), F.col("bucket").alias("in_bucket"), "bucket_start"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", *keep).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("end", F.sum("size").over(inside))
            .join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in_bucket")))
            .select(*keep, "doc_id", "source", "size", (F.col("bucket_start") + F.col("end") - F.col("size")).alias("start")))


def permuted(index: Column, n: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0..n-1, fixed by ``key``, applied to ``index``.

    Swap-or-not shuffle: each round pairs x with (k - x) mod n and swaps the
    two if a hash of the larger one says so.  That is a permutation for any n.
    """
    keys = F.transform(F.sequence(F.lit(1), F.lit(ROUNDS)), lambda r: F.xxhash64(r, *key))

    def swap(x: Column, k: Column) -> Column:
        partner = F.pmod(F.pmod(k, n) - x, n)
        return F.when(F.xxhash64(k, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)

    return F.aggregate(keys, index.cast("long"), swap)


def _slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot of the mix: shard, source, slot, pass, block."""
    n_blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.col("target") / F.col("source_size")
    n_slots = F.floor(passes) * n_blocks + F.round((passes - F.floor(passes)) * n_blocks).cast("long")
    counted = (targets.where(F.col("source_size") > 0)
               .select("source", n_blocks.alias("n_blocks"), n_slots.alias("n_slots")).where(F.col("n_slots") > 0))
    total = counted.agg(F.sum("n_slots")).first()[0] or 0
    n_shards = max(1, -(-total // shard_slots))
    tasks = max(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // (100 * SLOT_CHUNK))
    slot, blocks = F.col("slot"), F.col("n_blocks")
    named = [F.lit(seed), F.coalesce("source", F.lit("")), F.col("source").isNull()]
    return (counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slots") - 1, F.lit(SLOT_CHUNK).cast("long"))).alias("chunk"))
            .repartition(tasks, "source", "chunk")
            .select("source", "n_blocks", F.explode(F.sequence(F.col("chunk"), F.least(F.col("chunk") + SLOT_CHUNK, F.col("n_slots")) - 1)).alias("slot"))
            .withColumn("pass", F.floor(slot / blocks))
            .select(F.pmod(F.xxhash64(*named, slot), F.lit(n_shards)).alias("shard"), "source", "slot", "pass",
                    permuted(slot % blocks, blocks, *named, F.col("pass")).alias("block")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2, block_words: int = 64,
        shard_slots: int = 16_384, seed: int = 42, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The mix and the documents it draws on, as (documents, pieces).

    * documents, one row per row of ``docs``: doc_id, source, size (words),
      source_size, target (both of its source), start (its first word in
      the source's line) and the columns of ``docs`` named in ``keep``;
    * pieces, one row per document part and slot that takes it: source, start
      (of the document), shard, slot, pass, first and words (the part taken,
      counted in the document's words from 0).

    Source targets are those of ``source_targets``; each is met within one
    block, and no word is taken more than ``most`` times.  A null text has no
    words; such documents and empty ones have no pieces.  A null source is a
    source of its own.  Rows that repeat an id are documents of their own.
    An empty table gives two empty results; other columns are ignored.
    """
    sized = written(_sized(docs, id_col, text_col, source_col, keep), "mix-sizes")
    targets = written(source_targets(sized, weights, share, most), "mix-targets")
    lined = written(_lined_up(sized, targets, seed, keep), "mix-line")
    first_block, last_block = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    blocks = (lined.where(F.col("size") > 0)
              .select("source", "start", "size", F.explode(F.sequence(first_block, last_block)).alias("block")))
    slots = _slots(targets, block_words, shard_slots, seed).select(
        F.col("source").alias("of"), F.col("block").alias("taken_block"), "shard", "slot", "pass")
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    # slots are made from a short list of sources, which Spark would take for a table to broadcast
    pieces = (blocks.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("taken_block")))
              .select("source", "start", "shard", "slot", "pass", first.alias("first"), (end - first).alias("words")))
    documents = (lined.join(targets.select(F.col("source").alias("of"), "source_size", "target"),
                            F.col("source").eqNullSafe(F.col("of")))
                 .select(*keep, "doc_id", "source", "size", "source_size", "target", "start"))
    return documents, pieces


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, taken (words, repeats counted)."""
    documents, pieces = mix(docs, **options)
    taken = (pieces.groupBy(F.col("source").alias("of"), F.col("start").alias("at")).agg(F.sum("words").alias("taken")))
    # of the documents that start at one place only one has words
    mine = F.col("source").eqNullSafe(F.col("of")) & (F.col("start") == F.col("at")) & (F.col("size") > 0)
    return (documents.join(taken, mine, "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix as rows of ``docs``: each document once per pass that takes any of its words.

    A document taken whole keeps its text as it is; otherwise the text is the
    words taken, in order, each with the white space before it.  All columns
    of ``docs`` stay.  The rows are written first with a key of their own, so
    those with a null or repeated id are taken like any other.
    """
    row = next(name for name in ("mix_row", *(f"mix_row_{i}" for i in range(len(docs.columns)))) if name not in docs.columns)
    keyed = written(docs.withColumn(row, F.monotonically_increasing_id()), "mix-documents")
    documents, pieces = mix(keyed, id_col=id_col, text_col=text_col, keep=(row,), **options)
    parts = (pieces.groupBy(F.col("source").alias("of"), F.col("start").alias("at"), "pass")
             .agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.struct("first", "words"))).alias("parts")))
    mine = F.col("source").eqNullSafe(F.col("of")) & (F.col("start") == F.col("at")) & (F.col("size") > 0)
    chosen = documents.join(parts, mine).select(row, F.struct((F.col("taken") == F.col("size")).alias("whole"), "parts").alias(f"{row}_taken"))
    words = F.regexp_extract_all(F.col(text_col), F.lit(rf"([\x20\x09-\x0D]*{WORD})"), F.lit(1))
    taken = F.col(f"{row}_taken")
    some = F.array_join(F.flatten(F.transform(taken["parts"], lambda p: F.slice(words, (p["first"] + 1).cast("int"), p["words"].cast("int")))), "")
    text = F.when(taken["whole"], F.col(text_col)).otherwise(some).alias(text_col)
    return keyed.join(chosen, row).select(*(text if c == text_col else c for c in docs.columns))
