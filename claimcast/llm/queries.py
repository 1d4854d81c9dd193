"""The jobs of this package over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm import chat, collocations, embedding_dedup, html_text, language, licenses, line_dedup, merkle, mixing, neighbours, packing, simhash_dedup
from claimcast.llm.tables import saved
from claimcast.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file() -> str:
    """The vocabulary that the packing job uses, from the folder in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def render_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training text of every logged conversation that is not the beginning of a longer one."""
    return chat.render_conversations(_table(spark, data_dir, "conversations"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources at their target weights takes from each document."""
    taken = mixing.taken_words(_table(spark, data_dir, "documents"), mixing.MixSettings())
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def link_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more."""
    return embedding_dedup.link_embeddings(_table(spark, data_dir, "embeddings"), cosine=0.93)


def link_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    printed = saved(simhash_dedup.with_fingerprints(docs, shingle_words=4).drop("text"), "document_fingerprints")
    grouped = simhash_dedup.near_duplicate_groups(printed, max_bits=4)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 1,024 tokens, with a checksum."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())
    return with_checksums(packed)


def with_checksums(packed: DataFrame) -> DataFrame:
    """``ids`` replaced by ``ids_crc32``, the CRC of the ids as little-endian 32-bit numbers."""
    import zlib

    fields = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())
            yield pa.RecordBatch.from_arrays([sums if f == "ids_crc32" else batch.column(f) for f in fields], fields)

    return packed.mapInArrow(digest, ", ".join(f"{f} long" for f in fields))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages of three or more lines, or over 50 words, that occur earlier."""
    cleaned = line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"))
    return cleaned.select("doc.doc_id", "text", "removed_lines")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that learned from four fifths of the labelled ones."""
    return language.identify_languages(_table(spark, data_dir, "documents"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"))


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash manifest of all documents, and which of them still match it after half of them, chosen by the
    CRC of their ids, lost their line breaks on the way."""
    breaks_lost = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    arrived = {"text": F.coalesce(breaks_lost, F.col("text"))}
    manifest = merkle.build_manifest(_table(spark, data_dir, "documents"), ("doc_id", "source", "lang", "n_chars", "text"), arrived)
    return manifest.drop("source", "path")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two or three words in each language of the documents."""
    return collocations.mine_collocations(_table(spark, data_dir, "documents"))
