"""Phrase counts against plain Python over made-up texts."""

import collections
import random
import re

import numpy as np

from claimcast.llm import collocations
from claimcast.llm.collocations import CollocationSettings, Keys

SCHEMA = "doc_id long, text string, lang string, block int, word string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def brute_force(rows, least, top):
    counts = collections.defaultdict(collections.Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up_rows():
    pick = random.Random(2)
    words = ["new", "York", "NEW", "city", "São", "saÕ", "x", "of", "the", "\x1f", "a b", "İ", "日本"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", " - "]
    texts = ["".join(pick.choice(words) + pick.choice(ends) for _ in range(pick.randrange(60))) for _ in range(120)]
    rows = [(i, t, pick.choice(["en", "de", None, "und"]), 1, "clash") for i, t in enumerate(texts)]
    return rows + [(1, None, "en", 1, None), (2, "", "fr", 1, None), (3, "the " * 5000, "en", 1, None), (None, None, None, None, None)] + rows[:4]


def test_phrases_match_plain_python(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for settings in (CollocationSettings(top=40), CollocationSettings(min_count=3, block_words=200, merged_entries=100)):
        got = sorted(tuple(r) for r in collocations.mine_collocations(docs, settings).collect())
        assert got == brute_force(rows, settings.min_count, settings.top)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_keys_come_back_at_every_width():
    for bits in (2, 8, 20, 42):
        words = np.random.default_rng(bits).integers(0, 1 << bits, (1000, 3))
        left, right = Keys(bits).split(words)
        assert (Keys(bits).joined(left, right) == words).all() and int(max(left.max(), right.max())) < 1 << Keys(bits).half


def test_scores_beyond_64_bits_are_exact(spark):
    a, left, right = 9 * 10**14, 10**15 - 1, 10**15 - 7
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(collocations._score("a", "l", "r")).first()
    assert row[0] == 1000000 * a * a // (left * right)
