"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts per language are gathered by Spark from labelled texts. The resulting table of log probabilities
has a fixed number of rows and one column per language, and goes to every task with the scoring code."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 16
LONGEST_GRAM = 3
# Characters that are hashed at once; longer texts are taken in overlapping stretches.
STRETCH = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_priors: np.ndarray  # (languages,)
    log_probabilities: np.ndarray  # (languages, buckets)


def _stretches(texts: list[str]) -> Iterator[tuple[np.ndarray, list[int], list[int]]]:
    """Runs of texts joined for hashing: code points, which text each stretch is of, and where each begins
    and ends (in turn). Enough zeros follow each that no n-gram reaches into the next."""
    gap = "\0" * (LONGEST_GRAM - 1)
    joined, owners, edges, at = [], [], [], 0
    for i, text in enumerate(texts):
        text = text.lower()
        for a in range(0, len(text), STRETCH):
            piece = text[a : a + STRETCH + LONGEST_GRAM - 1]
            owned = min(STRETCH, len(text) - a)
            joined.append(piece + gap)
            owners.append(i)
            edges += [at, at + owned]
            at += len(joined[-1])
            if at >= STRETCH:
                yield _code_points(joined), owners, edges
                joined, owners, edges, at = [], [], [], 0
    if joined:
        yield _code_points(joined), owners, edges


def _code_points(parts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)


def _buckets(points: np.ndarray) -> Iterator[np.ndarray]:
    """The bucket of the n-gram that starts at each character, for each length. The last characters are
    zeros and start none."""
    gram = np.zeros(len(points), np.uint32)
    for length in range(LONGEST_GRAM):
        gram = gram * np.uint32(0x01000193)
        gram[: len(points) - length] += points[length:] + np.uint32(1)
        mixed = (gram ^ gram >> np.uint32(15)) * np.uint32(0x9E3779B1)
        yield (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def train_language_model(labelled: DataFrame, max_documents: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learns from ``doc_id, text, lang``. Of more than ``max_documents`` rows, about that many are used,
    chosen by a hash of their ids, so the choice does not depend on how the table is stored."""
    usable = labelled.where("lang is not null and text is not null")
    share = min(1.0, max_documents / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 20)) < int(share * (1 << 20)) + (share == 1.0))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                documents[lang] = documents.get(lang, 0) + len(texts)
                for points, _, edges in _stretches(texts.tolist()):
                    inside = np.zeros(len(points) + 1, np.int64)
                    np.add.at(inside, edges[::2], 1)
                    np.add.at(inside, edges[1::2], -1)
                    inside = np.cumsum(inside[:-1]) > 0
                    for buckets in _buckets(points):
                        total += np.bincount(buckets[inside], minlength=1 << BUCKET_BITS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": np.append(seen, -1), "n": np.append(total[seen], documents[lang])})

    counts = chosen.select("lang", "text").mapInPandas(count, "lang string, bucket long, n long")
    found = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    table = np.zeros((len(languages), (1 << BUCKET_BITS) + 1))
    table[[languages.index(x) for x in found["lang"]], found["bucket"]] = found["n"]
    grams = table[:, :-1] + smoothing
    priors = table[:, -1] + 1.0
    return LanguageModel(
        languages, np.log(priors / priors.sum()), np.log(grams / grams.sum(1, keepdims=True)).astype(np.float32)
    )


def identify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its probability. A text that is null or has no letter
    is undetermined with score 0, and so is every text if the model has learned no language."""
    readable = [i for i, t in enumerate(texts) if t and model.languages and any(map(str.isalpha, t))]
    totals = np.zeros((len(readable), len(model.languages))) + model.log_priors
    for points, owners, edges in _stretches([texts[i] for i in readable]):
        for buckets in _buckets(points):
            for k, weights in enumerate(model.log_probabilities):
                np.add.at(totals[:, k], owners, np.add.reduceat(weights[buckets], edges, dtype=np.float64)[::2])
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if readable:
        best = totals.argmax(1)
        scores[readable] = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
        for i, k in zip(readable, best, strict=True):
            names[i] = model.languages[k]
    return names, scores


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``language``: a struct of ``lang_pred`` and ``score`` for the whole of each text."""

    @F.pandas_udf("lang_pred string, score double")
    def of(column: pd.Series) -> pd.DataFrame:
        names, scores = identify(column.tolist(), model)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return docs.withColumn("language", of(F.col(text)))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by the CRC of its id; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Trains on the labelled documents that are not held out and predicts all: ``doc_id, held_out,
    lang_pred, score``. Rows without an id are predicted but not learned from; repeated rows are
    predicted alike; an empty table gives an empty result."""
    model = train_language_model(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "language.*")
