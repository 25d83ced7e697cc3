"""Licence notices in texts, by a classifier of paragraphs and a check against templates.

Logistic regression over the words and word pairs of notices gives each paragraph a licence
family, ``unknown`` (terms of no known family) or ``none``.  It learns plain text from all documents.  How sure it must be of a
licence is set on paragraphs held back from training, and how sure of the family on
licences held back.  A family is reported only where the paragraph also has one of its
names, or shares enough wording with one of its clauses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.storage import materialized

#: What each family is called; a notice is confirmed by one of these names or by a clause.
NAMES = {
    "MIT": ["MIT", "MIT X11", "Expat"],
    "ISC": ["ISC", "Internet Systems Consortium"],
    "Apache": ["Apache", "Apache 2.0", "Apache Software"],
    "BSD": ["BSD", "BSD 3-Clause", "2-clause BSD", "new BSD", "simplified BSD", "BSD-style"],
    "GPL": ["GNU General Public", "GPL", "GNU GPL", "GPLv2", "GPLv3"],
    "LGPL": ["GNU Lesser General Public", "GNU Library General Public", "LGPL", "GNU LGPL", "LGPLv3"],
    "AGPL": ["GNU Affero General Public", "AGPL", "GNU AGPL", "AGPLv3"],
    "MPL": ["Mozilla Public", "MPL", "MPL 2.0"],
    "EPL": ["Eclipse Public", "EPL", "EPL 2.0"],
    "Artistic": ["Artistic", "Perl Artistic", "Artistic 2.0"],
    "Zlib": ["zlib", "zlib libpng"],
    "CC0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
    "CC-BY": ["CC BY", "CC BY 4.0", "Creative Commons Attribution"],
    "CC-BY-SA": ["CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike",
                 "Creative Commons Attribution Share Alike"],
    "CC-BY-NC": ["CC BY-NC", "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial",
                 "Creative Commons Attribution Non-Commercial"],
}
#: Licences of no family above.  They teach ``unknown``.
OTHER_NAMES = ["EUPL", "Zope Public", "Sleepycat", "Microsoft Public", "Python Software Foundation",
               "Open Font", "vendor", "Academic Free", "PostgreSQL", "commercial"]
#: Like them, but held back from training, to set how likely a family must be.
HELD_BACK_NAMES = ["CeCILL", "Common Development and Distribution", "IBM Public", "Ruby", "Open Database",
                   "university", "PHP", "Nokia Open Source", "Vim", "company"]
#: How notices name a licence, for examples of every name.
NOTICES = [
    "Released under the %s License.", "Licensed under the %s License, version 2.0.", "Licensed under %s.",
    "This work is licensed under the %s License, version 3.", "The code is under the %s license",
    "This project is licensed under the terms of the %s license.", "License: %s", "SPDX-License-Identifier: %s",
    "Distributed under the %s license, see the file LICENSE.", "Use of this source code is governed by the %s license",
    "This work is licensed under a %s 4.0 International License.", "Text is available under the %s License.",
    "You should have received a copy of the %s License along with this program.", "%s license",
    "%s", "Available under %s", "%s or later", "Free to use as %s"]
#: Clauses that mark a family without its name, or with much other wording.
CLAUSES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies."],
    "Apache": [
        "You may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer."],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation"],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1; you may not "
        "use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.mozilla.org/MPL/"],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License which accompanies this distribution."],
    "Artistic": [
        "The intent of this document is to state the conditions under which a Package may be copied, "
        "such that the Copyright Holder maintains some semblance of artistic control"],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions"],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work."],
    "unknown": [
        "All rights reserved.", "Copyright by the authors. All rights reserved.",
        "All rights reserved. No part of this work may be reproduced without written permission.",
        "This software is proprietary and confidential. Unauthorized copying is prohibited.",
        "Licensed under the terms of the license agreement that came with this product.",
        "Use is subject to the license terms. Redistribution is not permitted."],
    "none": [
        "You need a driving license and a photo to rent a car.", "He lost his license after the accident.",
        "She renewed her hunting license in autumn.", "The officer asked for his license and let him go.",
        "The license fee pays for public television.", "The city issued a license to the new restaurant.",
        "Doctors must renew their license to practise every five years."],
}
#: Words of notices.  Paragraphs that hold one are no examples of plain text.
NOTICE_WORDS = "license licensed copyright spdx gnu gpl lgpl agpl gplv2 gplv3 mozilla mpl epl bsd cc cc0".split()
#: Every notice has one of these words too, or the wording of a clause.
MARKS = NOTICE_WORDS + ("rights permission permitted proprietary reproduced redistribute redistribution "
                        "waived eclipse apache").split()
NONE, UNKNOWN = "none", "unknown"
#: What the examples of one family weigh together, and all examples of plain text.
FAMILY_WEIGHT, PLAIN_WEIGHT = 1_000.0, 10_000.0
#: Held-back paragraphs without a licence that may pass for one.
FALSE_ALARMS = 0.0005
#: Notices of held-back licences that may pass for a family before the templates are compared.
FALSE_FAMILIES = 0.1
#: Least share of word pairs that a paragraph and a clause of its family have in common,
#: of the shorter one's.
OVERLAP = 0.6
#: A paragraph is also told by having at least so many words that no notice or clause has.
OTHER_WORDS = (1, 2, 4, 8)


@dataclass(frozen=True)
class LicenseModel:
    """A fitted classifier, its classes in order, and the least sureness for a licence and a family."""

    vectorizer: CountVectorizerModel
    regression: LogisticRegressionModel
    classes: list[str]
    threshold: float
    family_threshold: float


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits; licence is spelled license."""
    return F.array_remove(F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), "[^a-z0-9\u0080-\uffff]+"), "")


def word_pairs(words: Column) -> Column:
    """Hashes of each word with the next one, the last with none."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))


def _terms(paragraphs: DataFrame) -> DataFrame:
    """``paragraphs`` (``words``) with hashed ``pairs``, and ``terms`` for the text of words and pairs together."""
    pairs = F.transform("words", lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1)))
    return paragraphs.withColumns({"pairs": word_pairs(F.col("words")), "terms": F.concat("words", pairs)})


def _table(spark: SparkSession, texts: dict[str, list[str]]) -> DataFrame:
    """One row per family and text, with its words and terms."""
    rows = F.array(*(F.struct(F.lit(family).alias("family"), F.lit(text).alias("text"))
                     for family, own in texts.items() for text in own))
    return _terms(spark.range(1).select(F.inline(rows)).withColumn("words", words_of(F.col("text"))))


def _notices(spark: SparkSession, names: dict[str, list[str]]) -> DataFrame:
    """Every way in ``NOTICES`` to name each licence."""
    notice = F.explode(F.array(*map(F.lit, NOTICES))).alias("notice")
    named = _table(spark, names).select("family", "text", notice)
    return _terms(named.withColumn("words", words_of(F.replace("notice", F.lit("%s"), F.col("text")))))


def _paragraphs(docs: DataFrame) -> DataFrame:
    """``words`` and hashed ``pairs`` of every paragraph with a word."""
    worded = F.filter(F.transform(F.split("text", r"\n"), words_of), lambda words: F.size(words) > 0)
    # Pairs are made inside the generator, so that no later expression makes them again.
    return docs.select("doc_id", F.inline(F.transform(
        worded, lambda words: F.struct(words.alias("words"), word_pairs(words).alias("pairs")))))


def _clauses(spark: SparkSession) -> list[tuple[list[str], list[int]]]:
    """Words and hashed pairs of every clause that marks a licence."""
    return [(row.words, row.pairs) for row in _table(spark, CLAUSES).where(F.col("family") != NONE).collect()]


def _may_be_notice(clauses: list[tuple[list[str], list[int]]]) -> Column:
    """False only for paragraphs without a word of ``MARKS`` that cannot overlap a clause by ``OVERLAP``.

    Such a paragraph shares no pair that holds a mark, so clauses made mostly of those are out of its reach unless
    it is shorter, and of the others it needs a share of the shortest.
    """
    shared, shortest = set(), max(len(pairs) for _, pairs in clauses)
    for words, pairs in clauses:
        free = {pair for pair, both in zip(pairs, zip(words, words[1:] + [""])) if not set(both) & set(MARKS)}
        shared |= free
        if len(free) >= OVERLAP * len(set(pairs)):
            shortest = min(shortest, len(set(pairs)))
    in_common = F.size(F.filter("pairs", lambda pair: pair.isin(*shared)))
    return _holds(MARKS) | (in_common >= OVERLAP * F.least(F.size("pairs"), F.lit(shortest)))


def _overlap(clauses: Column | str = "clauses") -> Column:
    """The largest share of word pairs that ``pairs`` and one of ``clauses`` have in common."""
    return F.coalesce(F.array_max(F.transform(clauses, lambda c: F.size(
        F.array_intersect(c, "pairs")) / F.least(F.size(c), F.size("pairs")))), F.lit(0.0))


def _holds(words: list[str]) -> Column:
    return F.arrays_overlap("words", F.array(*map(F.lit, words)))


def _features(paragraphs: DataFrame, vectorizer: CountVectorizerModel) -> DataFrame:
    """``paragraphs`` (``words`` and ``terms``) with the vector ``features`` that the classifier reads."""
    known = [term for term in vectorizer.vocabulary if " " not in term]
    others = F.size(F.filter("words", lambda word: ~word.isin(known)))
    reached = F.filter(F.array(*(F.when(others >= n, f" {n}") for n in OTHER_WORDS)), lambda mark: mark.isNotNull())
    return vectorizer.transform(_terms(paragraphs).withColumn("terms", F.concat("terms", reached)))


def train(docs: DataFrame) -> LicenseModel:
    """Fit the classifier on notices, clauses and the paragraphs of all ``docs``.

    Paragraphs that hold one of ``NOTICE_WORDS``, or share the wording of a clause, are not
    used as examples without a licence.  The others are told by the terms that they share with notices and
    clauses, and by how many other words they have.  Those alike in that count once; half of them are held back
    to set the threshold.
    """
    spark = docs.sparkSession
    written = _table(spark, CLAUSES)
    taught = (written.select("family", "words", "terms")
              .unionByName(_notices(spark, {**NAMES, UNKNOWN: OTHER_NAMES}).select("family", "words", "terms")))
    terms = sorted(row.term for row in taught.select(F.explode("terms").alias("term")).distinct().collect())
    vectorizer = CountVectorizerModel.from_vocabulary(
        terms + [f" {n}" for n in OTHER_WORDS], inputCol="terms", outputCol="features").setBinary(True)
    clauses = _clauses(spark)
    wordings = F.array(*(F.array(*map(F.lit, pairs)) for _, pairs in clauses))
    paragraphs = (_paragraphs(docs).where(~_holds(NOTICE_WORDS))
                  .where(~_may_be_notice(clauses) | (_overlap(wordings) < OVERLAP)).withColumn("marked", _holds(MARKS)))
    plain = materialized(_features(paragraphs, vectorizer).select("features", "marked").distinct(), "licenses")
    held_back = F.pmod(F.xxhash64("features"), F.lit(2)) == 0
    weights = taught.groupBy("family").agg((FAMILY_WEIGHT / F.count("*")).alias("weight"))
    learned = plain.where(~held_back)
    examples = (_features(taught.join(F.broadcast(weights), "family"), vectorizer).select("family", "features", "weight")
                .unionByName(learned.select(F.lit(NONE).alias("family"), "features", F.lit(
                    PLAIN_WEIGHT / max(1, learned.count())).alias("weight"))))
    fitted = Pipeline(stages=[
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-3, maxIter=40,
                           standardization=False)]).fit(examples)
    classes, regression = fitted.stages[0].labels, fitted.stages[1]
    model = LicenseModel(vectorizer, regression, classes, 0.0, 0.0)
    alarms = (_sureness(regression.transform(plain.where(held_back & F.col("marked"))), classes)
              .approxQuantile("sureness", [1 - FALSE_ALARMS], 0.0001))
    others = _classified(_notices(spark, {UNKNOWN: HELD_BACK_NAMES}).drop("family"), model)
    false_family = others.select(F.when(F.col("family") != UNKNOWN, F.col("family_share")).otherwise(0.0)
                                 .alias("share")).approxQuantile("share", [1 - FALSE_FAMILIES], 0.001)
    return LicenseModel(vectorizer, regression, classes, max([0.5, *alarms]), false_family[0])


def _sureness(judged: DataFrame, classes: list[str]) -> DataFrame:
    """``judged`` paragraphs with the probabilities ``p`` of ``classes``, and ``sureness``, that of any licence."""
    return (judged.withColumn("p", vector_to_array("probability"))
            .withColumn("sureness", 1 - F.element_at("p", classes.index(NONE) + 1)))


def _classified(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """``paragraphs`` with the likeliest licence class, ``sureness`` (that of any licence) and
    ``family_share`` (how much of it is that class)."""
    names = F.array(*map(F.lit, model.classes))
    return (_sureness(model.regression.transform(_features(paragraphs, model.vectorizer)), model.classes)
            .withColumn("likeliest", F.array_max(F.filter(
                F.arrays_zip(F.col("p"), names.alias("name")), lambda x: x["name"] != NONE)))
            .withColumn("family", F.col("likeliest.name"))
            .withColumn("family_share", F.try_divide("likeliest.p", "sureness"))
            .drop("p", "likeliest", "features", "rawPrediction", "probability", "prediction"))


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """The licences that each document names.

    ``docs`` has ``doc_id`` (unique) and ``text``, whose lines are its paragraphs;
    other columns are ignored.  Returned per document: ``doc_id``, ``license``
    (the surest family, ``unknown`` for terms of no family or not confirmed, null
    without any), ``score`` (its probability) and ``licenses`` (all families found, sorted).
    Null and empty texts have none.
    """
    spark = docs.sparkSession
    clauses = _table(spark, CLAUSES).groupBy("family").agg(F.collect_list("pairs").alias("clauses"))
    wording = (_table(spark, NAMES).groupBy("family").agg(F.collect_list("terms").alias("names"))
               .join(clauses, "family", "left").withColumnRenamed("family", "of"))
    named = F.exists("names", lambda name: F.size(F.array_except(name, "terms")) == 0)
    confirmed = (F.col("family_share") >= model.family_threshold) & (named | (_overlap() >= OVERLAP))
    candidates = _paragraphs(docs).where(_may_be_notice(_clauses(spark)))
    found = (_classified(candidates, model).where(F.col("sureness") >= model.threshold)
             .join(F.broadcast(wording), F.col("family") == F.col("of"), "left")
             .where(_holds(MARKS) | (_overlap() >= OVERLAP))
             .withColumn("family", F.when(confirmed, F.col("family")).otherwise(UNKNOWN))
             .groupBy(F.col("doc_id").alias("found_id"))
             .agg(F.max(F.struct("sureness", "family")).alias("best"),
                  F.sort_array(F.collect_set("family")).alias("licenses")))
    return (docs.join(found, docs["doc_id"] == found["found_id"], "left")
            .select(docs["doc_id"], F.col("best.family").alias("license"),
                    F.col("best.sureness").alias("score"),
                    F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses")))
