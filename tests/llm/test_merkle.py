"""The manifest against a tree built in plain Python over small made-up rows."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from claimcast.llm import merkle

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, place int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root of a list of nodes, and each one's siblings to the left and right per level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            run = i - i % 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        at = [i // 3 for i in at]
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def brute_force(rows, tampered):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    for own in by_source.values():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
    trees = {s: climb([leaf(r, r[4]) for r in by_source[s]]) for s in names}
    root, upper = climb([trees[s][0] for s in names])
    out = []
    for s, above in zip(names, upper, strict=True):
        for row, path in zip(by_source[s], trees[s][1], strict=True):
            node = leaf(row, tampered(row))
            for left, right in path + above:
                node = h(left, node, right)
            out.append((row[0], row[1], leaf(row, row[4]), trees[s][0], root, h(*[x for step in path + above for x in step]), node, node == root))
    return out


def without_breaks(row):
    return row[4].replace("\n", "") if row[4] and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 else row[4]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_matches_plain_python(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS_A_PASS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    pick = random.Random(1)
    sizes = {None: 2, "": 1, "a": 28, "é": 9, "b": 3, "B": 10, "c": 4}
    rows = [(len(s or "x") * 1000 + 7 * i, s, pick.choice(["en", None]), i or None, pick.choice(["x\ny", "one", "", None, "é\n" * 500]), "clash", 1) for s, n in sizes.items() for i in range(n)]
    rows += [rows[5], rows[5], (None, "a", None, None, None, None, None), (rows[6][0], "a", "de", 5, "other", None, None)]
    pick.shuffle(rows)
    breaks_lost = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), COLUMNS, {"text": breaks_lost})
    assert sorted(map(repr, (tuple(r) for r in got.drop("path").collect()))) == sorted(map(repr, brute_force(rows, without_breaks)))


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert merkle.build_manifest(empty, COLUMNS, {}).count() == 0
    one = merkle.build_manifest(spark.createDataFrame([(1, "s", None, None, "t", None, None)], SCHEMA), COLUMNS, {}).first()
    assert one.leaf == one.subroot == one.root and one.verified and one.proof_sha256 == h("")
