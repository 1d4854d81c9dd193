"""Removing passages that repeat, by overlapping windows of three units.

A unit is a line, or a part of one: lines of more than 25 words are cut at ends of sentences, and where
none comes in time, after 25 words. So every passage of over 50 words has three units at least, even on a
single line. Every run of three consecutive units is hashed. A window that occurs earlier in the corpus (by
document id, then place in the text) marks its units, and marked units are removed. Each removed unit has an
earlier copy that stays: its first occurrence is never marked."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcast.llm.tables import saved

# Scripts written without spaces: two characters count as a word.
DENSE = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
GAP = r"[^\S\n]*+"


def _unit(word: str) -> str:
    """The rest of a line if it is short, else a sentence or more with 8 words at least, else 25 words; or a
    blank line."""
    sentence_end = r"(?<=[.!?\u2026\"'\u201d\u2019)\]]\s|[\u3002\uff01\uff1f])"
    words = rf"(?:{word}{GAP})"
    return rf"{GAP}(?:{words}{{1,25}}+(?:\n|\z)|{words}{{8,25}}?{sentence_end}|{words}{{1,25}}+)|{GAP}\n|[^\S\n]++\z"


def units(text: Column) -> Column:
    """The units of a text in order, each with the white space or newline after it; joined, they are the text."""
    # Both expressions cut lines without dense scripts alike; the plain one takes a fraction of the time.
    dense, plain = (F.regexp_extract_all(text, F.lit(_unit(w)), F.lit(0)) for w in (rf"(?:[{DENSE}]{{1,2}}+|[^\s{DENSE}]++)", r"\S++"))
    return F.when(text.rlike(f"[{DENSE}]"), dense).otherwise(plain)


def without(parts: list[str], starts: list[int], window_ends: list[int]) -> tuple[str, int]:
    """The text of the units outside the given spans, and how many lines lost something. What is left of
    different lines stays on different lines."""
    gone = np.zeros(len(parts) + 1, np.int64)
    np.add.at(gone, starts, 1)
    np.add.at(gone, np.add(window_ends, 1), -1)
    kept, line, lost, lines = [], [], False, 0
    for part, covered in zip(parts, np.cumsum(gone).tolist(), strict=False):
        if covered:
            lost = True
        else:
            line.append(part)
        if part.endswith("\n"):
            if line and covered:
                line[-1] = line[-1].rstrip() + "\n"
            kept += line
            lines += lost
            line, lost = [], False
    # The last line has no newline of its own: if nothing is left of it, the one before it goes.
    if lost and covered and line:
        line[-1] = line[-1].rstrip()
    elif lost and not line and kept:
        kept[-1] = kept[-1][:-1]
    return "".join(kept + line), lines + lost


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """The rows of ``docs`` as ``doc``, with ``text`` after removal and ``removed_lines``, the number of lines
    removed whole or in part.

    Lines end at a newline. Units are compared without white space at their ends; blank lines belong to no
    window and go when they lie inside a removed passage. A text with fewer units than a window stays as
    it is, and so do null and empty texts. Rows without an id come last in the order; rows with the same
    id are ordered by text, and rows that repeat both are treated alike. A text may end up empty."""
    at = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash")).alias("at")
    full = F.filter(
        F.transform(units(F.col("text")), lambda unit, i: F.struct(i.alias("i"), F.trim(F.translate(unit, "\n\t\r\v\f", "     ")).alias("line"))),
        lambda x: x["line"] != "",
    )
    spans = F.transform(
        F.sequence(F.lit(0), F.size("full") - window),
        lambda i: F.struct(
            # Two hashes make an accidental match unlikely even among the windows of a very large corpus.
            F.xxhash64(*[F.get("full", i + k)["line"] for k in range(window)]).alias("h1"),
            F.hash(F.lit(window), *[F.get("full", i + k)["line"] for k in range(window)]).alias("h2"),
            F.get("full", i)["i"].alias("first"),
            F.get("full", i + (window - 1))["i"].alias("last"),
        ),
    )
    lines = docs.select(at, full.alias("full"))
    windows = lines.select("at", F.explode(F.when(F.size("full") >= window, spans)).alias("w")).select("at", "w.*")
    windows = saved(windows, "line_windows")
    place = F.struct("at", "first")
    repeated = windows.groupBy("h1", "h2").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
    repeated = saved(repeated.where("earliest < latest").drop("latest"), "repeated_windows")
    covered = (
        windows.join(repeated, ["h1", "h2"])
        .where(place > F.col("earliest"))
        .groupBy(F.col("at").alias("marked_at"))
        .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("covered"))
    )
    rows = docs.select(at, F.struct("*").alias("doc")).join(
        saved(covered, "repeated_lines").hint("merge"), F.col("at").eqNullSafe(F.col("marked_at")), "left"
    )

    @F.pandas_udf("text string, removed_lines int")
    def rest(parts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if p is None else without(p.tolist(), s, e) for p, s, e in zip(parts, starts, ends, strict=True)]
        return pd.DataFrame(rows, columns=["text", "removed_lines"])

    # Only texts that lose something are cut again.
    cut = F.when(F.col("covered").isNotNull(), units(F.col("doc.text")))
    rows = rows.select("doc", "covered", rest(cut, F.col("covered.first"), F.col("covered.last")).alias("r"))
    text = F.when(F.col("covered").isNull(), F.col("doc.text")).otherwise(F.col("r.text"))
    return rows.select("doc", text.alias("text"), "r.removed_lines")
