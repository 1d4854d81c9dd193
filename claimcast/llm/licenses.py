"""Finding licence notices: a trained paragraph classifier, confirmed against templates.

Texts are read in windows of words, of single lines and of neighbouring short ones, so a notice that is wrapped
or stands in a comment is found like one on a line of its own. A window is described by its signs: the telling words
and word pairs of licence templates that it holds. A multinomial logistic regression, trained on the templates and on
all ordinary text of the corpus, names the licence family or none. Most ordinary text has few signs or none, so pieces
with equal signs are counted and trained on as one weighted row. The same counts set the probability that any licence
must reach. Then every family counts of which enough of a template's own word pairs appear in the window, so one
window may name several."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcast.llm.tables import saved

NONE = "none"
# Usual wordings of notices, by SPDX identifier. Versions are part of what tells families apart.
GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version"
)
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": (
        GNU_HEADER.format("Affero General Public License", 3),
        "This work is licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it under the terms of the GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY-4.0": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
    ),
    "CC-BY-NC-4.0": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0",
    ),
    "CC-BY-SA-4.0": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Licensed under CC BY-SA 4.0",
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related rights to this work",
        "Released under CC0 1.0 Universal Public Domain Dedication",
    ),
    "GPL-2.0": (
        GNU_HEADER.format("General Public License", 2),
        "This program is free software; you can redistribute it under the terms of the GNU General Public License, version 2",
        "This work is licensed under the GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "GPL-3.0": (
        GNU_HEADER.format("General Public License", 3),
        "This program is free software: you can redistribute it under the terms of the GNU General Public License, version 3",
        "This work is licensed under the GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL-3.0": (
        GNU_HEADER.format("Lesser General Public License", 3),
        "This library is free software: you can redistribute it under the terms of the GNU Lesser General Public License, version 3",
        "Licensed under the GNU Lesser General Public License, version 3",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Released under the MIT License",
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
}
# The first family's text is part of the second's, and does not count in a document that has both.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}
# Text with one of these speaks of licences, so it is not learned as ordinary text.
LICENCE_WORDS = ("license", "licence", "licensed", "licenses", "copyright", "copyrighted", "spdx-license-identifier")
# Words of the templates that many texts without a licence have too.
FREQUENT = {"a", "and", "any", "as", "by", "for", "from", "in", "is", "it", "may", "not", "of", "or", "that", "the", "this", "to", "under", "use", "with", "work", "you"}


@dataclass(frozen=True)
class ScanSettings:
    # Words looked at together; windows overlap by half.
    window: int = 64
    # Words of a line at most that may be one of several lines of wrapped text.
    wrapped: int = 16
    # Share of ordinary text that may be taken for a licence before the template check.
    false_alarms: float = 0.001
    least_probability: float = 0.5
    # Share of a template's word pairs that must appear in the paragraph.
    template_overlap: float = 0.7


def _words(text: Column) -> Column:
    """Lower-case runs of letters, digits, dots, plus signs and hyphens."""
    spaced = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.+\-]+|[.\-]+(?=[^\p{L}\p{N}]|$)", " ")
    return F.split(F.trim(spaced), " +")


def _pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def windows(docs: DataFrame, settings: ScanSettings) -> DataFrame:
    """``doc_id, words, lines``: every window of every line of whole texts, and windows over neighbouring short
    lines, as wrapped text has them; ``lines`` says which line each word stands on. Blank and long lines are
    a word of their own there, so no word pair reaches over them."""
    texts = docs.where("text IS NOT NULL").select("doc_id", F.transform(F.split("text", "\n"), _words).alias("text"))
    single = texts.select("doc_id", F.posexplode("text").alias("line", "words")).where("words[0] != '' OR size(words) > 1")
    single = single.select("doc_id", "words", F.array_repeat("line", F.size("words")).alias("lines"))
    short = F.transform("text", lambda words: F.when(F.size(words) <= settings.wrapped, words).otherwise(F.array(F.lit(""))))
    joined = texts.select("doc_id", short.alias("text"))
    numbers = F.transform("text", lambda words, i: F.array_repeat(i, F.size(words)))
    joined = joined.select("doc_id", F.flatten("text").alias("words"), F.flatten(numbers).alias("lines"))

    def cut(rows: DataFrame) -> DataFrame:
        size, half = settings.window, settings.window // 2
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - half), F.lit(half))
        return rows.select("doc_id", F.inline(F.transform(starts, lambda s: F.struct(F.slice("words", s, size).alias("words"), F.slice("lines", s, size).alias("lines")))))

    wrapped = F.exists(F.zip_with("words", F.slice("words", 2, settings.window), lambda a, b: (a != "") & (b != "")), lambda x: x)
    return cut(single).union(cut(joined).where((F.element_at("lines", -1) > F.get("lines", F.lit(0))) & wrapped))


def telling_words(templates: list[list[str]], overlap: float) -> list[str]:
    """Words of which any window has at least one that holds the share ``overlap`` of a template's word pairs:
    the pairs without them are too few. Windows with none need no classifier, as no template confirms them."""
    found: set[str] = set()
    for pairs in templates:
        left = pairs
        for word in sorted({w for pair in pairs for w in pair.split(" ")}, key=lambda w: (w in FREQUENT, -len(w), w)):
            if len(left) / len(pairs) < overlap:
                break
            left = [pair for pair in left if word not in pair.split(" ")]
            found.add(word)
    return sorted(found)


def _has_part(text: Column, parts: list[str]) -> Column:
    """Whether the lower-cased text contains any of ``parts``."""
    return F.exists(F.array(F.lower(text)), lambda lower: reduce(or_, [lower.contains(part) for part in parts]))


def sign_list(templates: list[list[str]]) -> list[str]:
    """The words and word pairs of templates, given as pairs, that are not made of frequent words alone."""
    pairs = {pair for template in templates for pair in template}
    found = pairs | {word for pair in pairs for word in pair.split(" ")}
    return sorted({sign for sign in found if not set(sign.split(" ")) <= FREQUENT} | set(LICENCE_WORDS))


def _signs(words: Column, signs: list[str]) -> Column:
    """Which of ``signs`` occur in ``words``, in order."""
    return F.array_sort(F.array_distinct(F.filter(F.concat(words, _pairs(words)), lambda gram: gram.isin(signs))))


def _vectors(rows: DataFrame, signs: list[str]) -> DataFrame:
    return CountVectorizerModel.from_vocabulary(signs, inputCol="signs", outputCol="features", binary=True).transform(rows)


def _notices(docs: DataFrame) -> DataFrame:
    """The templates as ``family, text``."""
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    return docs.sparkSession.createDataFrame(rows, "family string, text string")


def ordinary_text(docs: DataFrame, templates: list[list[str]], signs: list[str], settings: ScanSettings) -> DataFrame:
    """``signs, pieces``: how many pieces of the texts, of ``settings.window`` words each, hold just these signs.
    Every word of every text is in one piece. Pieces that speak of licences or hold much of a template are left
    out, as notices in the corpus must not be learned as ordinary text."""
    size = settings.window
    words = docs.where("text IS NOT NULL").select(_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words")), F.lit(size))
    pieces = words.select(F.explode(F.transform(starts, lambda s: F.slice("words", s, size))).alias("words"))
    counted = pieces.select(_signs(F.col("words"), signs).alias("signs")).groupBy("signs").agg(F.count(F.lit(1)).alias("pieces"))
    notice = F.arrays_overlap("signs", F.array(*[F.lit(w) for w in LICENCE_WORDS]))
    for template in templates:
        pairs = sorted(set(template) & set(signs))
        notice = notice | (F.size(F.array_intersect("signs", F.array(*[F.lit(p) for p in pairs]))) * 3 >= len(pairs))
    return counted.where(~notice)


def train_classifier(
    docs: DataFrame, templates: list[list[str]], signs: list[str], settings: ScanSettings
) -> tuple[LogisticRegressionModel, list[str], float]:
    """The classifier, its classes in order, and the probability that any licence must reach.

    All ordinary text together weighs as much as all templates."""
    classes = [NONE, *sorted(TEMPLATES)]
    ordinary = saved(ordinary_text(docs, templates, signs, settings), "licence_background")
    notices = _notices(docs).select("family", _signs(_words(F.col("text")), signs).alias("signs"), F.lit(1.0).alias("weight"))
    total = ordinary.agg(F.sum("pieces")).first()[0] or 1
    plain = ordinary.select(F.lit(NONE).alias("family"), "signs", (F.col("pieces") * len(templates) / total).alias("weight"))
    # Text without any sign is ordinary in every corpus.
    blank = docs.sparkSession.createDataFrame([(NONE, [], 1.0)], "family string, signs array<string>, weight double")
    label = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("family")).cast("double") - 1
    training = _vectors(notices.union(plain).union(blank), signs).select(label.alias("label"), "features", "weight")
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40, weightCol="weight").fit(saved(training, "licence_training"))
    licence = 1 - F.get(vector_to_array("probability"), F.lit(0))
    limit = model.transform(_vectors(ordinary, signs)).agg(F.percentile(licence, 1 - settings.false_alarms, F.col("pieces"))).first()[0]
    return model, classes, max(settings.least_probability, limit or 0.0)


def scan_licenses(docs: DataFrame, settings: ScanSettings = ScanSettings()) -> DataFrame:
    """The licence notices in ``docs`` (``doc_id, text``): ``doc_id, paragraph`` (a line that the notice stands
    on, from 0), ``license`` (SPDX identifier), ``probability, overlap``, one row per family and place.

    Null, empty and blank texts have none. Repeated rows are reported once for each id. An empty table
    gives an empty result."""
    schema = "doc_id long, paragraph int, license string, probability double, overlap double"
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], schema)
    templates = [r[0] for r in _notices(docs).select(F.array_distinct(_pairs(_words(F.col("text"))))).collect()]
    signs = sign_list(templates)
    model, classes, threshold = train_classifier(docs, templates, signs, settings)
    telling = telling_words(templates, settings.template_overlap)
    possible = windows(docs.where(_has_part(F.col("text"), telling)), settings)
    possible = possible.where(F.arrays_overlap("words", F.array(*[F.lit(w) for w in telling])))
    scored = model.transform(_vectors(possible.withColumn("signs", _signs(F.col("words"), signs)), signs))
    chances = vector_to_array("probability")
    likely = scored.where(1 - F.get(chances, F.lit(0)) >= threshold).select(
        "doc_id", "lines", chances.alias("chances"), _pairs(F.col("words")).alias("all"), F.array_distinct(_pairs(F.col("words"))).alias("pairs")
    )
    number = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("family")).cast("int") - 1
    notices = _notices(docs).select("family", number.alias("class"), F.array_distinct(_pairs(_words(F.col("text")))).alias("template"))
    notices = notices.agg(F.collect_list(F.struct("family", "class", "template")).alias("notices"))
    matches = F.transform(
        "notices",
        lambda n: F.struct(
            n["family"].alias("license"),
            F.get("chances", n["class"]).alias("probability"),
            F.array_intersect("pairs", n["template"]).alias("found"),
            (F.size(F.array_intersect("pairs", n["template"])) / F.size(n["template"])).alias("overlap"),
        ),
    )
    matched = likely.join(F.broadcast(notices)).select(
        "doc_id", "lines", "all", F.filter(matches, lambda m: m["overlap"] >= settings.template_overlap).alias("matches")
    )

    def explained(m: Column, other: Column) -> Column:
        """Whether another family accounts for all that was found of this one, and for more or more probably:
        the text of one version of a licence holds most of the other's."""
        better = (F.size(other["found"]) > F.size(m["found"])) | (other["probability"] > m["probability"])
        return (other["license"] != m["license"]) & (F.size(F.array_except(m["found"], other["found"])) == 0) & better

    own = F.filter("matches", lambda m: ~F.exists("matches", lambda other: explained(m, other)))
    found = matched.select("doc_id", "lines", "all", F.explode(own).alias("m"))
    # The line with the middle one of the notice's words: single pairs also occur before and after a notice.
    places = F.filter(F.zip_with("all", "lines", lambda pair, line: F.when(F.array_contains("m.found", pair), line)), lambda line: line.isNotNull())
    rows = found.select("doc_id", F.get(places, F.floor(F.size(places) / 2).cast("int")).alias("paragraph"), F.col("m.license").alias("license"), "m.probability", "m.overlap")
    # Stored, so that the texts are scanned once for both sides of the join below.
    rows = saved(rows, "licence_notices")
    longer = F.lit(None).cast("string")
    for part, whole in PART_OF.items():
        longer = F.when(F.col("license") == part, whole).otherwise(longer)
    wholes = rows.where(F.col("license").isin(*PART_OF.values())).select("doc_id", F.col("license").alias("_longer")).distinct()
    rows = rows.withColumn("_longer", longer).join(wholes, ["doc_id", "_longer"], "left_anti")
    return rows.groupBy("doc_id", "paragraph", "license").agg(F.max("probability").alias("probability"), F.max("overlap").alias("overlap"))
