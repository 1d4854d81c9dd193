"""Mixing documents of several sources to target shares, on a low-discrepancy schedule.

The mix is a sequence of slots of ``block_words`` words each. A slot's van der Corput point (its number
with the bits reversed) falls into one source's interval of the cumulative targets, which spreads every
source evenly over the mix. A source's documents lie end to end in a shuffled order and are cut into
blocks of the same size; its n-th slot takes its n-th block, and a source that is to give more than it
has starts over. The order follows from a hash of what the rows hold, not from how they are stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.llm.running import totals_before
from claimcast.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
# Rows of a source that one window may hold, roughly.
ROWS_A_BLOCK = 1 << 12


@dataclass(frozen=True)
class MixSettings:
    # Weights of the sources in order of their names (by code point, null last), repeating.
    weights: tuple[int, ...] = (3, 1, 2)
    # Words of the whole mix as a share of all words there are.
    share: float = 1.5
    # Times a source may be used at most.
    max_repeats: int = 2
    block_words: int = 1024
    seed: int = 11


def word_count(text: str = "text"):
    """Words of a text: runs of other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """One row per source: ``source, number, n_docs, source_size, target``.

    Targets are in proportion to the weights, but none exceeds ``max_repeats`` times the source's size;
    what is above goes to the other sources by weight. Sorted by size per weight, the sources at their
    limit come first, which gives the common level of the others directly."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "number")
    everything = Window.partitionBy()
    weights = F.array(*[F.lit(w) for w in settings.weights])
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    ranked = (
        totals.withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.get(weights, F.pmod("number", F.lit(len(settings.weights)))).cast("double"))
        .withColumn("_limit", F.col("source_size").cast("double") * settings.max_repeats)
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(settings.share)))
    )
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levelled = ranked.withColumn(
        "_level", (F.col("_total") - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))) / F.sum("_weight").over(later)
    ).withColumn("_free", F.col("_limit") > F.col("_level") * F.col("_weight"))
    level = F.max(F.when(F.col("_free"), F.col("_level"))).over(everything)
    return levelled.withColumn("_common", level).select(
        "source",
        "number",
        "n_docs",
        "source_size",
        F.when(F.col("_common").isNull(), F.col("_limit")).otherwise(F.least("_limit", F.col("_common") * F.col("_weight"))).alias("target"),
    )


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """``number, nth, slot``: which source's n-th block each slot of the mix takes.

    The slots are listed from the sources' side: the integers of a source's interval, bit-reversed, are
    the slots whose points fall into it."""
    in_order = Window.orderBy("number")
    counted = targets.withColumn("_n", F.ceil(F.floor("target") / block_words)).withColumn(
        "_from", F.sum("_n").over(in_order) - F.col("_n")
    )
    bits = F.length(F.bin(F.sum("_n").over(Window.partitionBy())))
    chunks = (
        counted.withColumn("_bits", bits.cast("int"))
        .where("_n > 0")
        .withColumn("_chunk", F.explode(F.expr(f"sequence(_from, _from + _n - 1, {ROWS_A_BLOCK}L)")))
        .repartition("_chunk")
    )
    slots = chunks.select(
        "number",
        "_bits",
        F.explode(F.expr(f"sequence(_chunk, least(_chunk + {ROWS_A_BLOCK}L, _from + _n) - 1)")).alias("_point"),
    ).select("number", F.conv(F.reverse(F.lpad(F.bin("_point"), F.col("_bits"), F.lit("0"))), 2, 10).cast("long").alias("slot"))
    slots = slots.withColumn("_block", F.floor(F.col("slot") / ROWS_A_BLOCK))
    return totals_before(slots, "number", "_block", [F.col("slot")], {"nth": F.lit(1)}).select("number", "nth", "slot")


def mix(sizes: DataFrame, targets: DataFrame, settings: MixSettings) -> DataFrame:
    """The mix as pieces of documents: ``slot, key, repeat, first_word, words``, to be read in order of
    slot, repeat and place in the source. ``sizes``: ``key`` (unique), ``source``, ``size`` in words, and
    ``mark``, a hash that shuffles the rows.

    Documents without words give no piece. Every source gives its target, rounded down to a word."""
    shuffled = (
        sizes.where("size > 0")
        .join(targets.select(F.col("source").alias("_s"), "number", "n_docs", "source_size", "target"), F.col("source").eqNullSafe(F.col("_s")))
        .select("key", "size", "number", "source_size", "target", F.xxhash64(F.lit(settings.seed), "mark").alias("_h"), "n_docs")
        .withColumn("_bits", F.length(F.bin(F.floor(F.col("n_docs") / ROWS_A_BLOCK))).cast("int"))
        .withColumn("_block", F.expr("shiftrightunsigned(_h, 64 - _bits)"))
    )
    placed = totals_before(shuffled, "number", "_block", [F.col("_h"), F.col("key")], {"_start": F.col("size")})
    words = settings.block_words
    used = (
        placed.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(settings.max_repeats - 1))))
        .withColumn("_lo", F.col("_start") + F.col("repeat") * F.col("source_size"))
        .withColumn("_hi", F.least(F.col("_lo") + F.col("size"), F.floor("target")))
        .where("_lo < _hi")
        .withColumn("nth", F.explode(F.expr(f"sequence(_lo div {words}, (_hi - 1) div {words})")))
    )
    first = F.greatest(F.col("_lo"), F.col("nth") * words)
    return used.join(slot_schedule(targets, words).hint("merge"), ["number", "nth"]).select(
        "slot",
        "key",
        "repeat",
        (first - F.col("_lo")).alias("first_word"),
        (F.least(F.col("_hi"), (F.col("nth") + 1) * words) - first).alias("words"),
    )


def content_mark(docs: DataFrame) -> Column:
    """A hash of a row's id, source and text. Rows that share all three may swap places, which changes nothing."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("doc_id", "source", "text")])


def keyed_documents(docs: DataFrame) -> DataFrame:
    """A stored table of the rows of ``docs`` as ``doc``, each with a unique ``key`` and its ``size`` in words."""
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), content_mark(docs).alias("mark"), word_count().alias("size"), F.struct("*").alias("doc"))
    return saved(keyed, "mixing_documents")


def taken_words(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken``, where ``taken`` counts
    the words that the mix takes from it, repeats included.

    Null or empty texts have size 0 and are never taken; a null source is a source of its own. Rows that
    repeat an id or a whole row count and are taken separately. An empty table gives an empty result."""
    sized = docs.select("doc_id", "source", F.monotonically_increasing_id().alias("key"), content_mark(docs).alias("mark"), word_count().alias("size"))
    sizes = saved(sized, "mixing_sizes")
    targets = saved(source_targets(sizes, settings), "mixing_targets")
    taken = mix(sizes, targets, settings).groupBy("key").agg(F.sum("words").alias("taken"))
    return (
        sizes.join(taken.hint("merge"), "key", "left")
        .join(targets.select(F.col("source").alias("_s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("_s")))
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """The documents of the mix with the columns of ``docs``: a document appears once for each time it is
    used. Where a source's target ends inside a document, that copy ends there, and so does its n_chars.

    Each partition holds an even share of the mix in the order of its slots, so whoever reads the rows as they
    are stored, as packing does, meets the sources in turn."""
    keyed = keyed_documents(docs)
    sizes = keyed.select("key", "mark", "doc.source", "size")
    targets = saved(source_targets(sizes, settings), "mixing_targets")
    uses = mix(sizes, targets, settings).groupBy("key", "repeat").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    words = F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    partial = F.col("words") < F.col("size")
    text = F.when(partial, F.array_join(F.slice(words, 1, F.col("words").cast("int")), "")).otherwise(F.col("doc.text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(partial, F.length(text).cast("long")).otherwise(F.col("doc.n_chars"))
    in_turn = keyed.join(uses.hint("merge"), "key").sortWithinPartitions("slot", "repeat", "mark")
    return in_turn.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
