"""Phrases of two or three words that occur together more often than their parts would by chance.

All phrases are counted exactly, in counting quotient filters. Frequent words get numbers; the numbers of a
phrase are packed into one key, which an invertible permutation spreads evenly and cuts into a quotient and
a remainder. A filter keeps both in sorted order as short integers with a count, and loses nothing, since
the key can be computed back. Each block of text fills a filter of its own. The quotient's first bits say
which part of the filters of all blocks are merged in one task, so a very frequent phrase costs a task no
more than one entry a block."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcast.llm.tables import saved

# Pieces end at these characters; no phrase reaches over them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# Stands for the end of a piece; this byte never occurs in UTF-8.
END = b"\xff"
PLAIN = bytes.maketrans(PIECE_ENDS + bytes(range(65, 91)), END * len(PIECE_ENDS) + bytes(range(97, 123)))


@dataclass(frozen=True)
class CollocationSettings:
    min_count: int = 10
    # A phrase is dropped if a longer one covers at least this percentage of its occurrences.
    covered_percent: int = 50
    top: int = 2000
    # Words of text that one filter counts, and entries of all filters that one task merges, roughly.
    block_words: int = 1 << 20
    merged_entries: int = 1 << 20


def encoded_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """``lang, text`` as blocks of one language each: ``block, lang, words`` with the ``counts`` of the
    distinct words, and ``codes``, the text as places in that list from 1, with 0 at ends of pieces."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, emitted = TaskContext.get().partitionId(), 0
        blocks: dict[str, tuple[defaultdict, list[np.ndarray]]] = {}

        def finished(lang: str) -> pa.RecordBatch:
            nonlocal emitted
            numbers, parts = blocks.pop(lang)
            codes = np.concatenate(parts)
            words = pa.array(list(numbers)[1:], pa.binary()).cast(pa.string())
            counts = np.bincount(codes, minlength=len(numbers))[1:]
            emitted += 1
            one = pa.array([0, len(words)], pa.int32())
            columns = [
                pa.array([task << 32 | emitted]),
                pa.array([lang]),
                pa.ListArray.from_arrays(one, words),
                pa.ListArray.from_arrays(one, pa.array(counts, pa.int64())),
                pa.array([codes.tobytes()], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["block", "lang", "words", "counts", "codes"])

        sizes: dict[str, int] = defaultdict(int)
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary()), strict=True):
                lang = lang.as_py()
                if lang not in blocks:
                    numbers = defaultdict()
                    numbers.default_factory = numbers.__len__
                    numbers[END]
                    blocks[lang] = numbers, []
                numbers, parts = blocks[lang]
                tokens = text.as_py().translate(PLAIN).replace(END, b" \xff ").split()
                tokens.append(END)
                parts.append(np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens)))
                sizes[lang] += len(tokens)
                if sizes[lang] >= block_words:
                    sizes[lang] = 0
                    yield finished(lang)
        for lang in list(blocks):
            yield finished(lang)

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "block long, lang string, words array<string>, counts array<long>, codes binary")


def numbered(rows: DataFrame) -> DataFrame:
    """A stored table of ``rows`` with ``id``, counted from 1 without gaps."""
    rows = saved(rows.withColumn("_at", F.monotonically_increasing_id()), "phrase_words")
    part = F.shiftright("_at", 33).alias("_part")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    starts = parts.select("_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    with_id = rows.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("id", F.col("_at") + F.col("_shift"))
    return saved(with_id.drop("_at", "_part", "_shift"), "phrase_word_ids")


@dataclass(frozen=True)
class Keys:
    """Packs up to three word numbers of ``bits`` (even, at most 42) bits and permutes the result."""

    bits: int

    @property
    def half(self) -> int:
        return self.bits * 3 // 2

    def _mixed(self, x: np.ndarray, turn: int) -> np.ndarray:
        x = (x + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return x >> np.uint64(64 - self.half)

    def split(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quotient and remainder of each row of three numbers."""
        a, b, c = words.astype(np.uint64).T
        quarter = np.uint64(self.bits // 2)
        left = a << quarter | b >> quarter
        right = (b & (np.uint64(1) << quarter) - np.uint64(1)) << np.uint64(self.bits) | c
        for turn in range(4):
            left, right = right, left ^ self._mixed(right, turn)
        return left, right

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The numbers back from quotient and remainder."""
        for turn in reversed(range(4)):
            left, right = right ^ self._mixed(left, turn), left
        quarter, low = np.uint64(self.bits // 2), (np.uint64(1) << np.uint64(self.bits)) - np.uint64(1)
        middle = (left << quarter | right >> np.uint64(self.bits)) & low
        return np.stack([left >> quarter, middle, right & low], 1).astype(np.int64)


def _short(values: np.ndarray) -> bytes:
    """Non-negative numbers in as few bytes each as the largest needs."""
    return values.astype(f"<u{next(n for n in (1, 2, 4, 8) if int(values.max()) < 1 << 8 * n)}").tobytes()


def _long(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // n}").astype(np.uint64)


def counted(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal keys as one entry with the sum of their counts, sorted."""
    order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    new = np.ones(len(order), bool)
    new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
    first = np.flatnonzero(new)
    return quotients[first], remainders[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def phrase_counts(blocks: DataFrame, vocabulary: DataFrame, words_in_all: int, settings: CollocationSettings) -> DataFrame:
    """``w1, w2, w3, a``: every phrase of numbered words that occurs ``min_count`` times or more; ``w3`` is 0
    in phrases of two words."""
    top_id = vocabulary.agg(F.max("id")).first()[0] or 1
    keys = Keys(max(2, top_id.bit_length() + top_id.bit_length() % 2))
    part_bits = max(0, (2 * words_in_all // settings.merged_entries).bit_length())
    shift, least = np.uint64(max(0, keys.half - part_bits)), settings.min_count

    def fill(block: pa.Table, words: pa.Table) -> pa.Table:
        codes = np.frombuffer(block.column("codes")[0].as_py(), np.int32)
        ids = np.zeros(int(codes.max()) + 1, np.int64)
        ids[words.column("code").to_numpy()] = words.column("id").to_numpy()
        ids = np.concatenate([ids[codes], [0, 0]])
        rows = np.stack([ids[:-2], ids[1:-1], ids[2:]], 1)
        rows = rows[(rows[:, 0] > 0) & (rows[:, 1] > 0)]
        quotients, remainders = keys.split(np.concatenate([rows * [1, 1, 0], rows[rows[:, 2] > 0]]))
        quotients, remainders, counts = counted(quotients, remainders, np.ones(len(quotients), np.int64))
        parts = (quotients >> shift).astype(np.int64)
        edges = np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(parts))
        out = {"part": parts[edges[:-1]].tolist(), "n": [], "gaps": [], "remainders": [], "counts": []}
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            out["n"].append(int(b - a))
            out["gaps"].append(_short(np.diff(quotients[a:b], prepend=quotients[a] & ~((np.uint64(1) << shift) - np.uint64(1)))))
            out["remainders"].append(_short(remainders[a:b]))
            out["counts"].append(_short(counts[a:b]))
        return pa.table(out, filter_schema)

    filter_schema = pa.schema([("part", pa.int64()), ("n", pa.int64()), ("gaps", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())])

    def merge(filters: pa.Table) -> pa.Table:
        rows = filters.to_pylist()
        start = np.uint64(rows[0]["part"]) << shift
        quotients, remainders, counts = counted(
            np.concatenate([start + np.cumsum(_long(r["gaps"], r["n"])) for r in rows]),
            np.concatenate([_long(r["remainders"], r["n"]) for r in rows]),
            np.concatenate([_long(r["counts"], r["n"]).astype(np.int64) for r in rows]),
        )
        frequent = counts >= least
        words = keys.joined(quotients[frequent], remainders[frequent])
        return pa.table([*words.T, counts[frequent]], ["w1", "w2", "w3", "a"])

    in_block = blocks.select("block", "lang", F.posexplode("words").alias("code", "word"))
    ids = in_block.join(vocabulary.hint("merge"), ["lang", "word"]).select(F.col("block").alias("of_block"), (F.col("code") + 1).alias("code"), "id")
    filters = (
        blocks.select("block", "codes")
        .groupBy("block")
        .cogroup(ids.groupBy("of_block"))
        .applyInArrow(fill, "part long, n long, gaps binary, remainders binary, counts binary")
    )
    return filters.groupBy("part").applyInArrow(merge, "w1 long, w2 long, w3 long, a long")


def _score(a: str, left: str, right: str):
    """floor(1000000 * a * a / (left * right)), exact: the products need up to 38 digits."""
    wide = {c: f"cast({c} as decimal(15, 0))" for c in (a, left, right)}
    return F.expr(f"(cast({wide[a]} * {wide[a]} as decimal(30, 0)) * cast(1000000 as decimal(7, 0))) div ({wide[left]} * {wide[right]})")


def scored_phrases(grams: DataFrame, vocabulary: DataFrame, covered_percent: int) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases that no longer one covers. A phrase is as good as its
    weakest cut."""
    pairs, triples = grams.where("w3 = 0").drop("w3"), grams.where("w3 > 0")

    def word(number: int) -> DataFrame:
        names = {"id": f"w{number}", "word": f"word{number}", "n": f"n{number}"}
        return vocabulary.select(*[F.col(c).alias(new) for c, new in names.items()], *(["lang"] if number == 1 else [])).hint("merge")

    head = pairs.select("w1", "w2", F.col("a").alias("head")).hint("merge")
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("tail")).hint("merge")
    longer = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"), "a")
    longest = longer.groupBy("p.w1", "p.w2").agg(F.max("a").alias("covered")).hint("merge")
    free = pairs.join(longest, ["w1", "w2"], "left").where(F.coalesce(F.col("covered") * 100 < F.col("a") * covered_percent, F.lit(True)))
    of_two = (
        free.join(word(1), "w1")
        .join(word(2), "w2")
        .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"))
        .withColumn("score", _score("a", "l", "r"))
    )
    cuts = (
        triples.join(tail, ["w2", "w3"])
        .join(head, ["w1", "w2"])
        .join(word(1), "w1")
        .join(word(2), "w2")
        .join(word(3), "w3")
        .withColumn("first", _score("a", "n1", "tail"))
        .withColumn("second", _score("a", "head", "n3"))
    )
    weakest = F.col("first") <= F.col("second")
    of_three = cuts.select(
        "lang",
        F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"),
        "a",
        F.when(weakest, F.col("n1")).otherwise(F.col("head")).alias("l"),
        F.when(weakest, F.col("tail")).otherwise(F.col("n3")).alias("r"),
        F.least("first", "second").alias("score"),
    )
    return of_two.unionByName(of_three)


def mine_collocations(docs: DataFrame, settings: CollocationSettings | None = None) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``. ``a`` counts the phrase,
    ``l`` and ``r`` the parts at its weakest cut and ``n`` all words of the language.

    A null language counts as ``und``, a null text as empty; repeated rows count each time; columns other
    than ``lang`` and ``text`` are ignored; an empty table gives no phrases."""
    settings = settings or CollocationSettings()
    blocks = saved(encoded_blocks(docs, settings.block_words), "phrase_blocks")
    totals = saved(blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x)).alias("n")), "phrase_totals")
    words = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    frequent = words.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n")).where(F.col("n") >= settings.min_count)
    vocabulary = numbered(frequent)
    everything = totals.agg(F.sum("n")).first()[0] or 0
    grams = saved(phrase_counts(blocks, vocabulary, everything, settings), "phrase_counts")
    scored = saved(scored_phrases(grams, vocabulary, settings.covered_percent), "phrase_scores")
    # Most phrases of a large language are out after a first ranking of small shares of it.
    best_first = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    shares = scored.count() // (32 * settings.top) + 1
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shares))).orderBy(*best_first)
    kept = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= settings.top)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first))).where(F.col("rank") <= settings.top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
