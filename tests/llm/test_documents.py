"""Document jobs on small rows that the tests build; all texts are made up."""

import collections
import html
import os
import random
import sys
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

from claimcast.llm import chat, html_text, language, licenses, line_dedup, mixing, packing, simhash_dedup
from claimcast.llm.queries import with_checksums
from claimcast.llm.tables import saved

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, row int"
WORDS = "tree river stone cloud light green field house water night small round quick early above".split()


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(("", "s", "er")) for _ in range(words))


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "clash", 1) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, prose(i, 20 + 13 * i), f"s{i % 3}") for i in range(30)]
    rows += [(30, None, "s0"), (31, "", None), (None, prose(5, 50), None), (32, " \n\t ", "s1"), (33, prose(9, 9000), "s2")]
    return docs_of(spark, rows + rows[:3] + [(34, rows[4][1] + " end", "s1")])


def test_mix_meets_targets(odd_docs):
    rows = mixing.taken_words(odd_docs, mixing.MixSettings(block_words=64)).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken = collections.Counter()
    for r in rows:
        taken[r.source] += r.taken
    targets = {r.source: r.target for r in rows}
    sizes = {r.source: r.source_size for r in rows}
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6
    assert all(t <= 2 * sizes[s] + 1e-6 for s, t in targets.items())
    mixed = mixing.mixed_documents(odd_docs, mixing.MixSettings(block_words=64))
    assert mixed.columns == odd_docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())


def brute_fingerprint(text, wide=4):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + wide]) for i in range(max(1, len(words) - wide + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if grams else 0


def test_fingerprints_and_groups_match_brute_force(spark, odd_docs):
    printed = saved(simhash_dedup.with_fingerprints(odd_docs, 4), "test_fingerprints")
    rows = simhash_dedup.near_duplicate_groups(printed, max_bits=4).collect()
    assert len(rows) == odd_docs.count()
    prints = [r.fingerprint & (2**64 - 1) for r in rows]
    assert prints == [brute_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    for r, g in zip(rows, group, strict=True):
        ids = [x.doc_id for x, h in zip(rows, group, strict=True) if h == g and x.doc_id is not None]
        assert r.component_id == min(ids, default=None)
    kept = simhash_dedup.one_per_group(odd_docs, 4, 4)
    assert kept.count() == len(set(group)) and kept.columns == odd_docs.columns


def test_unlike_groups_with_null_or_equal_ids_keep_a_row_each(spark):
    rows = [(None, prose(i, 60), "s") for i in range(6)] + [(7, prose(10 + i, 60), "s") for i in range(4)]
    kept = simhash_dedup.one_per_group(docs_of(spark, rows + rows[:2]), 4, 4)
    assert sorted(r.text for r in kept.collect()) == sorted(t for _, t, _ in rows)


def test_close_fingerprints_are_connected_across_tiles(spark):
    pick = random.Random(3)
    centre = pick.getrandbits(63)
    near = {centre ^ sum(1 << b for b in pick.sample(range(60), 2)) for _ in range(300)}
    far = {pick.getrandbits(63) for _ in range(100)}
    table = spark.createDataFrame([(x,) for x in near | far], "f long")
    links = simhash_dedup.close_links(table, max_bits=4, blocks=6, tile=50).collect()
    assert all((r.a ^ r.b).bit_count() <= 4 for r in links)
    from claimcast.operators.components import connected_components

    groups = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.component for r in groups if r.node in near} == {min(near)} and {r.node for r in groups} >= near


def test_packing_round_trip(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(path)
    extra = docs_of(spark, [(50, "a <|endoftext|> in  the\n\n text", "s"), (51, "é" * 5000, "s")])
    every = odd_docs.union(extra)
    rows = packing.pack_documents(every, path, capacity=64).collect()
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    tokens = sum(r.length for r in rows)
    assert len(sequences) <= tokens / 64 + every.rdd.getNumPartitions() + 1
    wanted = collections.Counter(tuple([*reference.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in every.collect() if r.doc_id in (33, 50, 51))
    for doc in (33, 50, 51):
        own = sorted((r.start, r.ids) for r in rows if r.doc_id == doc)
        assert tuple(x for _, ids in own for x in ids) in wanted
    sums = with_checksums(packing.pack_documents(extra, path)).where("doc_id = 50").first()
    ids = reference.encode("a <|endoftext|> in  the\n\n text", add_special_tokens=False).ids + [0]
    assert sums.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def brute_lines(texts, window=3):
    seen, out = set(), []
    for text in texts:
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for k in range(len(full) - window + 1):
            at = full[k : k + window]
            key = tuple(lines[i].strip() for i in at)
            if key in seen:
                gone |= set(range(at[0], at[-1] + 1))
            seen.add(key)
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


def test_repeated_lines_match_brute_force(spark):
    pick = random.Random(4)
    texts = ["\n".join(pick.choice(["a", "b ", "c", "", "d", "e"]) for _ in range(pick.randrange(0, 15))) for _ in range(60)]
    rows = docs_of(spark, [*((i, t, "s") for i, t in enumerate(texts)), (99, None, "s")])
    got = {r["doc"].doc_id: r.text for r in line_dedup.remove_repeated_lines(rows).collect()}
    assert got.pop(99) is None
    assert [got[i] for i in range(60)] == brute_lines(texts)


def test_long_passages_on_one_or_two_lines_are_removed(spark):
    sentences, unbroken, dense = prose(1, 30) + ". " + prose(2, 31) + ".", prose(3, 51), "".join(chr(0x4E00 + i * 7) for i in range(160))
    two = prose(4, 20) + "\n" + prose(5, 32)
    texts = [f"first {i}\n{x}\nlast {i}" for i, x in enumerate([sentences, unbroken, dense, two] * 2)]
    # Part of a line repeats: what is left stays on its own line, with its white space.
    start = prose(6, 12) + ".  " + prose(7, 13) + ". "
    texts += [start + sentences + "\nend", "  " + prose(8, 40) + " \n\n\tx  y\n"]
    got = {r["doc"].doc_id: r for r in line_dedup.remove_repeated_lines(docs_of(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert [got[i].text for i in range(4)] == texts[:4] and got[9].text == texts[9]
    assert [got[i].text for i in range(4, 8)] == [f"first {i}\nlast {i}" for i in range(4, 8)]
    assert [got[i].removed_lines for i in range(10)] == [0, 0, 0, 0, 1, 1, 1, 2, 1, 0]
    assert got[8].text == start.rstrip() + "\nend"


def test_language_of_unseen_texts(spark):
    german = "der die das und nicht schnell wasser straße über jahr haus".split()
    rows = [(i, " ".join(random.Random(i).choices(german if i % 2 else WORDS, k=30)), "de" if i % 2 else "en") for i in range(80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(90, None, None), (91, "123 ...", None), (92, "über das wasser", None), (None, "green river", None)], labelled.schema)
    got = {r.doc_id: r for r in language.identify_languages(labelled.union(odd)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[90].lang_pred == got[91].lang_pred == "und" and got[92].lang_pred == "de" and got[None].lang_pred == "en"
    assert got[3].held_out == (zlib.crc32(b"3") % 5 == 0) and all(0 <= r.score <= 1 for r in got.values())
    assert language.identify_languages(labelled.limit(0)).count() == 0


def test_snapshots_collapse(spark):
    # Made-up chat turns: conversation 1 is the beginning of 2, 3 repeats 2, 4 only starts like them.
    talk = ["hello", "hi there", "a question", "an answer"]
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, n in ((1, 2), (2, 4), (3, 4)) for i, t in enumerate(talk[:n])]
    rows += [(4, 0, "user", "hello"), (4, 1, "assistant", "other"), (5, 0, None, None), (None, 0, "user", "lost"), (2, 1, "assistant", "hi there")]
    log = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.render_conversations(log).collect()}
    assert set(got) == {2, 4, 5} and (got[2].n_turns, got[2].n_logs) == (4, 2)
    assert got[4].text == "<|user|>\nhello\n<|end|>\n<|assistant|>\nother\n<|end|>\n"
    assert chat.render_conversations(log.limit(0)).count() == 0


def test_license_notices_are_found(spark):
    notices = {3: ("Released under the MIT License.", "MIT"), 7: ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), 9: ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0")}
    rows = [(i, prose(i, 40) + "\n" + notices.get(i, (prose(100 + i, 12),))[0], "s") for i in range(40)] + [(40, None, "s"), (41, "", "s")]
    docs = docs_of(spark, rows)
    got = {(r.doc_id, r.paragraph, r.license) for r in licenses.scan_licenses(docs).collect()}
    assert got == {(i, 1, family) for i, (_, family) in notices.items()}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_one_paragraph_may_name_two_licenses(spark):
    rows = [(i, prose(i, 40), "s") for i in range(40)] + [(50, "Licensed under the MIT License or the Apache License, Version 2.0", "s")]
    rows += [(51, "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "s")]
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(docs_of(spark, rows)).collect()}
    assert got == {(50, "MIT"), (50, "Apache-2.0"), (51, "CC-BY-NC-4.0")}


def test_main_text_of_pages(spark):
    paragraphs = [[prose(10 * i + k, 30 + k) + "." for k in range(4)] for i in range(60)]
    layout = '<html><head><title>x</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a>News</a></li></ul></nav><div class="{}">{}</div><div class="comments"><h3>Comments</h3><p>Nice one.</p></div><footer>&copy; site</footer></body></html>'
    bodies = ["".join(f"<p>{html.escape(p)} &amp;\n more</p>" for p in own) for own in paragraphs]
    pages = [(i, "u", layout.format("article-body", b)) for i, b in enumerate(bodies)] + [(70, "u", None), (71, "u", "")]
    got = {r.page_id: r for r in html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    right = sum(got[i].text == "\n".join(f"{p} & more" for p in own) for i, own in enumerate(paragraphs))
    assert right >= 57 and got[70].text == got[71].text == "" and got[70].n_chars == 0


def test_open_heads_and_empty_drawings_hide_no_text():
    def text(page):
        return "".join(t for _, t, _ in html_text.parse(page)[1]).strip()

    head = "<html><head><!-- <p>no --><title>no</title><meta content='a > b'><script>'<p>no</p>'</script>\n<link href=x>"
    for rest in ("<body><p>yes</p>", "<p>yes</p>", "yes", "</head><body><p>yes</p></body>", "</head>yes"):
        assert text(head + rest) == "yes"
    assert text('<p>a<svg class="x > y" />b</p><svg><text>no</text></svg>c') == "abc"
    assert text("<header>yes</header>") == "yes"


def test_pipeline_keeps_clean_documents(spark, odd_docs):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, ""), "test_pipeline")
        assert docs.columns == odd_docs.columns
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.agg(F.sum("length")).first()[0] > 0


def test_unlabelled_documents_pass_the_language_stage(spark, odd_docs):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.where("trim(text) rlike '[a-z]'").count() > 30


def test_wrapped_license_headers_get_their_own_name(spark):
    gnu = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
"""
    headers = {
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a
copy of this software and associated documentation files (the "Software"),
to deal in the Software without restriction""",
        "GPL-3.0": gnu.format(""),
        "AGPL-3.0": gnu.format("Affero "),
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + """
2. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products""",
    }
    rows = [(i, prose(i, 40) + "\n" + prose(100 + i, 40), "s") for i in range(40)]
    for n, mark in enumerate(("", " * ", "# ")):
        for i, text in enumerate(headers.values()):
            commented = "\n".join(mark + line for line in text.split("\n"))
            rows.append((100 + 10 * n + i, prose(200 + i, 30) + "\n\n" + commented + "\n\n" + prose(300 + i, 30), "s"))
    got = collections.defaultdict(set)
    for r in licenses.scan_licenses(docs_of(spark, rows)).collect():
        got[r.doc_id].add(r.license)
    assert got == {100 + 10 * n + i: {name} for n in range(3) for i, name in enumerate(headers)}


def brute_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Shares out words by weight; sources at their limit leave the rest to the others."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    targets, free, rest = {}, set(sizes), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if rest * weight[s] / total > most * sizes[s]}
        if not full:
            return targets | {s: rest * weight[s] / total for s in free}
        targets |= {s: most * sizes[s] for s in full}
        free, rest = free - full, rest - sum(most * sizes[s] for s in full)
    return targets


def test_mix_does_not_depend_on_how_rows_are_stored(odd_docs):
    settings = mixing.MixSettings(block_words=64)
    one, other = (mixing.taken_words(docs, settings).collect() for docs in (odd_docs.repartition(7), odd_docs.coalesce(1).orderBy(F.desc("doc_id"))))
    assert sorted(map(repr, one)) == sorted(map(repr, other))
    sizes = {r.source: r.source_size for r in one}
    assert {r.source: r.target for r in one} == pytest.approx(brute_targets(sizes))


def test_mix_and_packed_sequences_take_the_sources_in_turn(spark):
    # Sources lie one after the other in the table, and half of all words are of the last.
    docs = docs_of(spark, [(i, prose(i, 30), f"s{max(0, i // 60 - 2)}") for i in range(360)]).coalesce(1)
    mixed = saved(mixing.mixed_documents(docs, mixing.MixSettings(block_words=30)).coalesce(1), "test_mix")
    source = {r.doc_id: r.source for r in docs.collect()}
    order = [source[r.doc_id] for r in mixed.collect()]
    share = collections.Counter(order)
    for a in range(0, len(order) - 60, 60):
        part = collections.Counter(order[a : a + 60])
        assert all(abs(part[s] / 60 - n / len(order)) < 0.15 for s, n in share.items())
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sequences = collections.defaultdict(set)
    for r in packing.pack_documents(mixed, path, capacity=1024).select("sequence_id", "doc_id").collect():
        sequences[r.sequence_id].add(source[r.doc_id])
    full = sum(len(s) == len(share) for s in sequences.values())
    assert full >= 0.8 * len(sequences)


def test_no_template_is_confirmed_without_a_telling_word():
    for texts in licenses.TEMPLATES.values():
        for text in texts:
            words = text.lower().replace(",", "").split()
            pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])} | {words[-1]})
            telling = licenses.telling_words([pairs], 0.7)
            left = [p for p in pairs if not set(p.split()) & set(telling)]
            assert telling and len(left) / len(pairs) < 0.7
    # A window needs 70 of 100 different words here: without any 31 of them it has too few.
    assert len(licenses.telling_words([[f"w{i}" for i in range(100)]], 0.7)) == 31


def test_all_ordinary_text_trains_the_license_classifier(spark):
    rows = [(i, prose(i, 150) + (" open software" if i % 2 else ""), "s") for i in range(4000)]
    rows += [(5000, None, "s"), (5001, "Released under the MIT License", "s")]
    pairs = [["permission is", "is hereby", "hereby granted"], ["this software", "software and"]]
    settings = licenses.ScanSettings()
    found = licenses.ordinary_text(docs_of(spark, rows), pairs, licenses.sign_list(pairs), settings).collect()
    # Three pieces of each text, the last one with the added words; the notice is left out.
    assert {(tuple(r.signs), r.pieces) for r in found} == {((), 10000), (("software",), 2000)}
