"""Licence notices in documents, found by a trained classifier and confirmed by templates.

Each line of a document is a paragraph.  A multinomial logistic regression
over hashed single words and word pairs tells licence families apart from
other text.  It learns from template notices with words left out and from a
bounded sample of the documents' own paragraphs.  The probability a notice
needs is calibrated on further paragraphs, so that few that resemble no
template pass.  A predicted family counts only if a template of that family
confirms it: enough words must be common, also of those that tell licences
apart, and none may belong to another licence.  Other notices are ``unknown``.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NONE = "none"
UNKNOWN = "unknown"

# Usual wording of licence notices, by family.
TEMPLATES = {
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, "
            "or any later version."],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "BSD": ["Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0."],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                 "Licensed under CC BY-SA 4.0."],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                 "License.", "Licensed under CC BY-NC 4.0."],
    "Public domain": ["This work has been dedicated to the public domain under CC0 1.0.",
                      "This is free and unencumbered software released into the public domain."],
    "All rights reserved": ["All rights reserved.", "Copyright. All rights reserved."],
}

# Notices of licences outside these families.  They teach the unknown class.
OTHER_LICENCES = {
    "Affero": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "Eclipse": ["This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License 2.0."],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"],
    "Boost": ["Distributed under the Boost Software License, Version 1.0."],
    "CDDL": ["The contents of this file are subject to the terms of the Common Development and Distribution License."],
    "EUPL": ["Licensed under the European Union Public Licence, Version 1.2."],
}
# What a notice says besides the name of its licence; an unknown one must hold most words of one of these.
USUAL_PHRASES = ["licensed under the license", "licensed under the licence", "released under the license",
                 "distributed under the license", "under the terms of the license",
                 "permission to use copy modify distribute this software is hereby granted"]
FEATURES = 1 << 14
# Paragraphs of the documents used as examples of other text, and to calibrate on.
BACKGROUND = 20_000
# Share of the calibration paragraphs that may pass as a licence.
FALSE_SHARE = 0.001
# Share of a template's words, or of the paragraph's, that must be common.
LEAST_COMMON = 0.7
# Words that at most so many licences use tell them apart.
TELLING = 3


def words(text: Column) -> Column:
    """Lower-case words; version numbers and hyphenated names stay whole."""
    split = F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)")
    return F.filter(split, lambda w: w != "")


def _terms(paragraphs: DataFrame) -> DataFrame:
    """Adds ``terms``: words and pairs of neighbouring words."""
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return paragraphs.withColumn("terms", F.concat("words", pairs))


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, paragraph, text, words)`` for every line with a word; NULL text has none."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), r"\R")).alias("paragraph", "text"))
    return lines.withColumn("words", words(F.col("text"))).filter(F.size("words") > 0)


def _split(text: str) -> list[str]:
    """The words of a template, as ``words`` splits them."""
    return [w for w in re.split(r"[^\w.-]+|[.-]+(?=\s|$)", text.lower()) if w]


class LicenceClassifier:
    """A fitted model, its families in label order, and the probability that a family needs."""

    def __init__(self, docs: DataFrame, background: int = BACKGROUND) -> None:
        spark = docs.sparkSession
        self.families = [NONE, UNKNOWN, *TEMPLATES]
        known = [(f, t) for f, ts in TEMPLATES.items() for t in ts]
        other = [(UNKNOWN, t) for ts in OTHER_LICENCES.values() for t in ts]
        notices = spark.createDataFrame(
            [(float(self.families.index(f)), t) for f, t in known + other], "label double, text string")
        # Forty versions of each notice, each without another tenth of its words.
        versions = (notices.withColumn("version", F.explode(F.sequence(F.lit(0), F.lit(39))))
                    .withColumn("words", F.filter(words(F.col("text")), lambda w: (F.col("version") == 0)
                                                  | (F.pmod(F.hash(w, F.col("version")), F.lit(10)) > 0))))
        # A bounded sample of whole documents, chosen by a hash; lines that read like a notice are left out.
        known = F.array(*map(F.lit, sorted({w for _, t in known + other for w in _split(t)})))
        count = docs.count()
        share = min(1.0, background / 4 / max(1, count))
        sample = (paragraphs_of(docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))
                  .filter(F.size(F.array_intersect("words", known)) < 0.5 * F.size(F.array_distinct("words")))
                  .select(F.lit(0.0).alias("label"), "words", F.xxhash64("text").alias("at"))
                  .orderBy("at", "words").limit(background)  # the same ones in every run
                  .withColumn("half", F.pmod("at", F.lit(2))).persist())
        rows = versions.select("label", "words").unionByName(sample.filter("half = 0").select("label", "words"))
        self.model = Pipeline(stages=[
            HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True),
            LogisticRegression(maxIter=30, regParam=1e-4, family="multinomial")]).fit(_terms(rows))
        self.least = 0.0
        calibration = self._scored(sample.filter("half = 1"))
        limit = calibration.agg(F.percentile("notice", 1 - FALSE_SHARE)).first()[0]
        self.least = min(0.9, max(0.3, limit or 0.0))
        sample.unpersist()

    def _scored(self, paragraphs: DataFrame) -> DataFrame:
        """Adds the chance that a paragraph is a notice, its likeliest family and that family's chance."""
        scored = self.model.transform(_terms(paragraphs)).withColumn("chances", vector_to_array("probability"))
        licences = F.slice("chances", 2, len(self.families) - 1)
        return (scored.withColumn("notice", 1 - F.col("chances")[0])
                .withColumn("licence", F.array_max(licences))
                .withColumn("family", F.element_at(F.array(*map(F.lit, self.families[1:])),
                                                   F.array_position(licences, F.col("licence")).cast("int")))
                .drop("terms", "features", "rawPrediction", "probability", "prediction", "chances"))

    def find(self, paragraphs: DataFrame) -> DataFrame:
        """Licence notices with their family, its probability and the likeness to a template."""
        likely = self._scored(paragraphs).filter(F.col("notice") >= self.least)
        own = F.array_distinct("words")
        users = Counter(w for ts in [*TEMPLATES.values(), *OTHER_LICENCES.values()] for w in {w for t in ts for w in _split(t)})
        telling = {w for w, n in users.items() if n <= TELLING and not any(c.isdigit() for c in w[:-1])}

        def common(words_: set[str]) -> Column:
            return F.size(F.array_intersect(own, F.array(*map(F.lit, sorted(words_)))))

        likeness = F.lit(0.0)
        for family, texts in TEMPLATES.items():
            names = {w for t in texts for w in _split(t)}
            foreign = common(telling - names) == 0
            alike = []
            for words_ in map(set, map(_split, texts)):
                mine = words_ & telling
                told = common(mine) >= LEAST_COMMON * len(mine) if mine else F.lit(True)
                alike.append(F.when(foreign & told, common(words_) / F.least(F.size(own), F.lit(len(words_)))))
            likeness = F.when(F.col("family") == family, F.greatest(*alike, F.lit(0.0))).otherwise(likeness)
        phrases = F.greatest(*(common(set(p.split())) / len(set(p.split())) for p in USUAL_PHRASES))
        confirmed = F.col("likeness") >= LEAST_COMMON
        return (likely.withColumns({"likeness": likeness, "phrase": phrases})
                .filter(confirmed | (F.col("phrase") >= 0.8))
                .withColumn("family", F.when(confirmed, F.col("family")).otherwise(UNKNOWN))
                .withColumn("similarity", F.when(confirmed, F.col("likeness")).otherwise(F.col("phrase"))))


def licence_notices(docs: DataFrame) -> DataFrame:
    """One row per licence notice in ``docs(doc_id, text)``.

    Returns ``(doc_id, paragraph, family, probability, similarity, text)``;
    ``paragraph`` counts lines from 0.  Notices of licences outside ``TEMPLATES``
    have the family ``unknown``.  Documents without a notice have no
    row, repeated rows repeat theirs, and other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    return LicenceClassifier(docs).find(paragraphs_of(docs)).select(
        "doc_id", "paragraph", "family", F.col("licence").alias("probability"), "similarity", "text")
