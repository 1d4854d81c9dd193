"""Packing tokenised documents into sequences of fixed length with minimum bin slack.

Each document is its token ids and an end id. Whole sequences are cut off its front; what remains is
shorter than a sequence and joins a window of such remainders. A bin starts from the longest remainder
in the window. A subset-sum over the other lengths, with the reachable sums as the bits of one integer,
finds the multiset that comes closest to filling the bin, and tracing the sums back gives how many of
each length it takes.

Every task packs its own documents, so nothing is shuffled and no key can be hot. A task leaves at most
one sequence that is not full."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# Splits text before merging, as the byte-level vocabularies of this kind are defined.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A window's remainders, at most. A full window is packed down to half.
WINDOW = 4096
# Rows of a batch between the JVM and Python hold whole texts; pieces go back in batches of this many ids.
IDS_A_BATCH = 1 << 20

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"
)


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file. It gives the ids which that library gives without
    added special tokens, about five times as fast."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    kind = (spec["model"]["type"], (spec["pre_tokenizer"] or {}).get("type"), spec["normalizer"])
    if kind != ("BPE", "ByteLevel", None) or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level BPE")
    # Printable bytes stand for themselves in the file; the others are numbered from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def fill(counts: dict[int, int], room: int) -> list[int]:
    """The lengths whose sum comes closest to ``room`` without exceeding it; ``counts`` says how many
    there are of each. Long lengths are tried first, and the search ends once the room can be filled."""
    within = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in sorted((n for n, k in counts.items() if k and n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & within
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room & 1:
            break
    at, taken = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> at & 1:
            taken.append(length)
            at -= length
    return taken


class Packer:
    """Packs the documents of one task. ``full`` collects finished sequences as lists of pieces, each a
    (document, start, ids) with the document's id and number of tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_length: dict[int, list] = defaultdict(list)
        self.counts: dict[int, int] = defaultdict(int)
        self.waiting = 0
        self.full: list[list] = []

    def _put(self, piece: tuple) -> None:
        length = len(piece[2])
        self.by_length[length].append(piece)
        self.counts[length] += 1
        self.waiting += 1

    def _take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.waiting -= 1
        piece = self.by_length[length].pop()
        if not self.counts[length]:
            del self.counts[length], self.by_length[length]
        return piece

    def add(self, doc: tuple, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        self.full += [[(doc, at, ids[at : at + self.capacity])] for at in range(0, whole, self.capacity)]
        if whole < len(ids):
            self._put((doc, whole, ids[whole:].copy()))
        if self.waiting >= WINDOW:
            self.pack(WINDOW // 2)

    def pack(self, until: int = 0) -> None:
        """Fills sequences until no more than ``until`` remainders wait. When those that wait cannot fill a
        sequence exactly, one of them is cut to fit."""
        while self.waiting > until:
            sequence = [self._take(max(self.counts))]
            room = self.capacity - len(sequence[0][2])
            for length in fill(self.counts, room):
                sequence.append(self._take(length))
                room -= length
            if room and self.waiting:
                doc, start, ids = self._take(max(self.counts))
                sequence.append((doc, start, ids[:room]))
                self._put((doc, start + room, ids[room:]))
            self.full.append(sequence)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, start`` (ids of the document before the piece), ``length, ids,
    doc_tokens`` (of the document, end id included), ``sequence_id, offset`` (ids before it there).

    The ids of each document lie in exactly one piece each, whatever its length. A null or empty text is
    its end id alone. Each row is a document of its own, also if it repeats another's id or whole content.
    An empty table gives no sequences."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoding, packer = load_encoding(tokenizer_file), Packer(capacity)
        sequence_id = TaskContext.get().partitionId() << 33

        def finished() -> pa.RecordBatch:
            nonlocal sequence_id
            rows = []
            for sequence in packer.full:
                offset = 0
                for (doc_id, total), start, ids in sequence:
                    rows.append((doc_id, start, len(ids), total, sequence_id, offset))
                    offset += len(ids)
                sequence_id += 1
            ids = [p[2] for sequence in packer.full for p in sequence]
            packer.full = []
            doc_id, start, length, total, sequence, offset = zip(*rows, strict=True) if rows else [()] * 6
            ends = np.concatenate([[0], np.cumsum(length, dtype=np.int32)]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
            columns = [doc_id, start, length, pa.ListArray.from_arrays(ends, values), total, sequence, offset]
            return pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), np.uint32(end_id))
                packer.add((doc_id, len(ids)), ids)
                if len(packer.full) * capacity >= IDS_A_BATCH:
                    yield finished()
        packer.pack()
        yield finished()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
