"""From collected documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left, and the folder of the tables.
``run`` applies them in order and writes what each returns to the shared checkpoint folder, so a stage
reads stored rows and a lost executor never costs more than the current stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm import language, line_dedup, mixing, packing, simhash_dedup
from claimcast.llm.queries import tokenizer_file, with_checksums
from claimcast.llm.tables import saved
from claimcast.session import table_path

# A document stays if its language is this certain. Texts in one language score close to 1.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any letter and those whose language is uncertain. Where no document says its
    language there is none to learn, and every document with a letter stays."""
    model = language.train_language_model(docs.where(~language.held_out() & F.col("doc_id").isNotNull()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = language.with_language(docs.select(F.struct("*").alias("doc")), model, "doc.text")
    certain = (F.col("language.lang_pred") != language.UNDETERMINED) & (F.col("language.score") >= LEAST_LANGUAGE_SCORE)
    return rows.where(certain).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that occur earlier in the corpus, and documents that had nothing else."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = [
        F.when(F.col("removed_lines") > 0, changed[c]).otherwise(F.col(f"doc.`{c}`")).alias(c) if c in changed else F.col(f"doc.`{c}`")
        for c in docs.columns
    ]
    return cleaned.where("removed_lines = 0 or trim(text) != ''").select(columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash_dedup.one_per_group(docs, shingle_words=4, max_bits=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents by source until the target weights are met, some twice, some not at all."""
    return mixing.mixed_documents(docs, mixing.MixSettings())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1,024 tokens."""
    return with_checksums(packing.pack_documents(docs, tokenizer_file()))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
