"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word shingles. Texts are
linked when their fingerprints differ in at most ``max_bits`` bits. The 64 bits are cut into blocks,
more than may be touched by that many differences, so two close fingerprints agree on some of them:
fingerprints are grouped by every choice of agreeing blocks and compared only inside such a bucket.

Copies cost nothing: equal fingerprints are one row before any comparison. A bucket never yields its
pairs, only links that keep its members connected, and a bucket with very many fingerprints is cut
into tiles that are compared two by two, so no task holds it whole."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.llm.tables import saved
from claimcast.operators.components import connected_components

HASH_SEED = 42
# Shingle hashes counted at once, so a very long text needs no more memory than this.
COUNTED_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as an unsigned 64-bit number; 0 for a text without words.

    A-Z are lower-cased, words are runs of other than ASCII white space. A text with fewer words than
    a shingle is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    wide = min(shingle_words, len(words))
    total = len(words) - wide + 1
    ones = np.zeros(64, np.int64)
    for first in range(0, total, COUNTED_AT_ONCE):
        last = min(first + COUNTED_AT_ONCE, total)
        spans = zip(starts[first:last].tolist(), ends[first + wide - 1 : last + wide - 1].tolist(), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, last - first)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """``docs`` with a column ``fingerprint``: the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.withColumn("fingerprint", of(F.col(text)))


def _forest(left: np.ndarray, right: np.ndarray, same: bool, max_bits: int) -> list[tuple[int, int]]:
    """Links between close fingerprints of two tiles, no more of them than keep the tiles' members
    connected: members are absorbed group by group, each reached member once."""
    members = left if same else np.concatenate([left, right])
    side = None if same else np.arange(len(members)) < len(left)
    waiting = np.ones(len(members), bool)
    links = []
    for seed in range(len(members)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached:
            at = reached.pop()
            rest = np.flatnonzero(waiting if same else waiting & (side != side[at]))
            near = rest[np.bitwise_count(members[rest] ^ members[at]) <= max_bits]
            waiting[near] = False
            reached += near.tolist()
            links += [(int(members[at]), int(members[x])) for x in near]
    return links


def close_links(fingerprints: DataFrame, max_bits: int, blocks: int, tile: int = 4096) -> DataFrame:
    """Links ``a, b`` that connect every two fingerprints at most ``max_bits`` bits apart, directly or
    through others. ``fingerprints``: one column of distinct longs.

    With ``blocks`` blocks, two close fingerprints agree on ``blocks - max_bits`` of them at least. More
    blocks make longer keys and smaller buckets, at more rows per fingerprint."""
    if blocks <= max_bits:
        raise ValueError("there must be more blocks than differing bits")
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen) for chosen in itertools.combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    name = fingerprints.columns[0]
    keyed = fingerprints.select(
        F.col(name).alias("f"),
        F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("choice", "key"),
    )
    counts = keyed.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counts = saved(counts.withColumn("tiles", F.ceil(F.col("n") / tile)), "simhash_buckets")
    tiles = (
        keyed.join(counts, ["choice", "key"])
        .withColumn("t", F.pmod(F.xxhash64("f"), F.col("tiles")))
        .groupBy("choice", "key", "tiles", "t")
        .agg(F.collect_list("f").alias("fs"))
    )
    lone = tiles.where("tiles = 1").select(F.col("fs").alias("left"), F.lit(None).cast("array<long>").alias("right"))
    large = saved(tiles.where("tiles > 1"), "simhash_tiles")
    pairs = (
        large.alias("a")
        .join(large.alias("b"), ["choice", "key"])
        .where("a.t <= b.t")
        .select(F.col("a.fs").alias("left"), F.when(F.col("a.t") < F.col("b.t"), F.col("b.fs")).alias("right"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for left, right in zip(batch.column(0), batch.column(1), strict=True):
                a = left.values.to_numpy().view(np.uint64)
                b = right.values.to_numpy().view(np.uint64) if right.is_valid else a
                if right.is_valid or len(a) > 2:
                    links += _forest(a, b, not right.is_valid, max_bits)
                elif int(a[0] ^ a[1]).bit_count() <= max_bits:
                    links.append((int(a[0]), int(a[1])))
            found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return lone.union(pairs).mapInArrow(compare, "a long, b long")


def near_duplicate_groups(printed: DataFrame, max_bits: int, blocks: int = 6, doc_id: str = "doc_id") -> DataFrame:
    """Adds ``component_id`` to a table with a ``fingerprint`` column: the smallest document id that can
    be reached over links, the row's own included. ``group_key``, a fingerprint, tells groups apart even
    where that id is null or repeated.

    ``printed`` is read more than once, so it should be a stored table. Texts without words, null ones
    included, have fingerprint 0 and are linked like any other. Rows that repeat an id or a whole row
    keep a row each. A group in which no row has an id gets a null component_id. An empty table gives
    an empty result."""
    ids = saved(printed.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")), "simhash_fingerprints")
    groups = connected_components(close_links(ids.select("fingerprint"), max_bits, blocks))
    placed = ids.join(groups, ids.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group_key")
    )
    smallest = placed.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    named = saved(placed.join(smallest, "group_key").select("fingerprint", "component_id", "group_key"), "simhash_groups")
    return printed.join(named.hint("merge"), "fingerprint")


def one_per_group(docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id") -> DataFrame:
    """The documents that stay when each near-duplicate group keeps its row with the smallest id, with
    their own columns."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    printed = saved(with_fingerprints(rows, shingle_words, "doc.text"), "simhash_documents")
    ids = F.col(f"doc.{doc_id}").alias("id")
    grouped = near_duplicate_groups(printed.select("row", ids, "fingerprint"), max_bits, doc_id="id")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    kept = grouped.groupBy("group_key").agg(first["row"].alias("row"))
    return printed.join(kept.hint("merge"), "row", "left_semi").select("doc.*")
