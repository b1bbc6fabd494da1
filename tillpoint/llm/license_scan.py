"""License notices in documents, found by voting on diagonals.

Every run of three words of every text is hashed and joined to the places of
the same run in known notices. Matches of one notice whose distance between text
and notice is equal lie on one diagonal; neighbouring diagonals (a word added or
left out) are merged into a span. A span is then verified: enough words of the
notice must stand in it, all of a short one, and all of its numbers, which tell
versions apart.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Short phrases whose every place counts, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Licenses that name their version, with the versions in use and the prefixes of their labels.
VERSIONED = [
    ("gpl", "GNU General Public License version {}", ["2", "3"]),
    ("gpl", "GNU General Public License v{}", ["2", "3"]),
    ("lgpl", "GNU Lesser General Public License version {}", ["2.1", "3"]),
    ("apache", "Apache License, Version {}", ["1.1", "2.0"]),
    ("apache", "Apache License {}", ["1.1", "2.0"]),
    ("mpl", "Mozilla Public License, v. {}", ["1.1", "2.0"]),
    ("cc-by", "Creative Commons Attribution {}", ["2.0", "2.5", "3.0", "4.0"]),
    ("cc-by", "licensed under CC BY {}", ["2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike {}", ["2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-sa", "licensed under CC BY-SA {}", ["2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-nc", "licensed under CC BY-NC {}", ["2.0", "2.5", "3.0", "4.0"]),
]

#: Other wordings of notices, and license texts without the numbers of their clauses.
NOTICES = [(f"{name}-{v if '.' in v else v + '.0'}", wording.format(v)) for name, wording, versions in VERSIONED for v in versions] + [
    ("mit", "released under the MIT license"),
    ("mit", "licensed under the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the Software), to deal in the Software without restriction"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the Software), to deal in the Software without restriction, including without limitation the"
            " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
            " permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright"
            " notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
            " provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met"),
    ("bsd-2-clause", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
                     " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and"
                     " the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("bsd-3-clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
                     " products derived from this software without specific prior written permission."),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it"
             " and redistribute it freely, subject to the following restrictions"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
            " as published by the Free Software Foundation"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,"
                  " compile, sell, or distribute this software"),
    ("public-domain", "dedicated to the public domain"),
]

#: Wordings of fewer words name a license, and must be found whole.
SHORT = 10

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word: digits, a to z and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

RUNS = "first string, second string, third string, position int, notice int, label string, is_phrase boolean, runs int, words int, numbered int, has_number boolean"


def word_array(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def notice_words(wording: str) -> list[str]:
    return re.findall(WORD, wording.translate(str.maketrans(UPPER, LOWER)))


def notice_runs(spark: SparkSession, phrases: dict[str, str], notices: list[tuple[str, str]]) -> DataFrame:
    """One row per run of three words of every notice; a phrase of two words is one run."""
    rows = []
    wordings = [(v, k, True) for k, v in phrases.items()] + [(v, k, False) for v, k in notices]
    for number, (label, wording, is_phrase) in enumerate(wordings):
        words = notice_words(wording)
        runs = [tuple(words[i: i + 3]) for i in range(max(1, len(words) - 2))]
        told = [any(map(str.isdigit, "".join(run))) for run in runs]
        rows += [(run[0], run[1], run[2] if len(run) > 2 else None, i, number, label, is_phrase, len(runs), len(words), sum(told), told[i])
                 for i, run in enumerate(runs)]
    return spark.createDataFrame(rows, RUNS).withColumn("pair", F.xxhash64("first", "second"))


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: dict[str, str] | None = None,
    notices: list[tuple[str, str]] | None = None,
    max_shift: int = 2,
    min_share: float = 0.6,
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_words``, phrase places
    (``n_base``, ``first_word``, ``last_word``, ``base_labels``), ``labels`` of
    phrases and notices together, ``score`` (best share of a wording's words that
    was found; 1 with any phrase) and ``spans``, an array of the notices found with
    label, first and last word and share.

    NULL texts are empty; ids may be NULL or repeated, as each row is judged on
    its own. Diagonals at most ``max_shift`` words apart are merged; a span
    counts with ``min_share`` of the notice's words (all, if it is short) and all
    of its numbers. Tables of notices are broadcast:
    their size is that of the lists passed in.
    """
    runs = notice_runs(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    worded = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), word_array(F.col(text_column)).alias("words")
    ).withColumn("n_words", F.size("words").cast("long"))
    shifted = worded.select(
        "row", "id", "n_words", F.col("words").alias("a"),
        F.expr("slice(words, 2, greatest(size(words), 1))").alias("b"), F.expr("slice(words, 3, greatest(size(words), 1))").alias("c"))
    places = shifted.select("row", "id", "n_words", F.posexplode_outer(F.arrays_zip("a", "b", "c")).alias("place", "near")).select(
        "row", "id", "n_words", F.coalesce("place", F.lit(0)).alias("place"),
        F.col("near.a").alias("a"), F.col("near.b").alias("b"), F.col("near.c").alias("c"))
    same = ((F.xxhash64("a", "b") == F.col("pair")) & (F.col("a") == F.col("first")) & (F.col("b") == F.col("second"))
            & (F.col("third").isNull() | (F.col("c") == F.col("third"))))
    of_notice = ("runs", "words", "numbered")
    # The first place of a text stays even without a match, so that no text is lost.
    matches = (
        places.join(F.broadcast(runs), same, "left")
        .where("notice is not null or place = 0")
        .select("row", "id", "n_words", "place", "notice", "label", "is_phrase", *of_notice, "position", "has_number", (F.col("place") - F.col("position")).alias("diagonal"))
        .repartition("row")
    )
    diagonals = matches.groupBy("row", "id", "n_words", "notice", "label", "is_phrase", *of_notice, "diagonal").agg(
        F.count("notice").alias("votes"), F.collect_set("position").alias("positions"),
        F.collect_set(F.when(F.col("has_number"), F.col("position"))).alias("numbers"), F.min("place").alias("first"), F.max("place").alias("last"))
    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    spans = (
        diagonals.withColumn("starts", (F.col("diagonal") - F.lag("diagonal").over(along) > max_shift).cast("int"))
        .withColumn("span", F.when(F.col("is_phrase"), F.col("diagonal")).otherwise(F.sum(F.coalesce("starts", F.lit(0))).over(along)))
        .groupBy("row", "id", "n_words", "notice", "label", "is_phrase", *of_notice, "span")
        .agg(F.sum("votes").alias("votes"), F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"),
             F.size(F.array_distinct(F.flatten(F.collect_list("numbers")))).alias("numbers"),
             F.min("first").cast("long").alias("first"), F.max("last").cast("long").alias("last"))
        # Sets hold places in a notice, so that they are no longer than it.
        .withColumn("found", F.size(F.array_distinct(F.flatten(F.transform("positions", lambda p: F.sequence(p, F.least(p + 2, F.col("words") - 1)))))))
        .withColumn("share", F.coalesce(F.col("found") / F.col("words"), F.lit(0.0)))
        # A span much longer than its notice holds scattered runs, not the notice.
        .withColumn("holds", (F.col("share") >= F.when(F.col("words") < SHORT, 1.0).otherwise(min_share)) & (F.col("numbers") == F.col("numbered"))
                    & (F.col("last") - F.col("first") <= 2 * F.col("runs") + max_shift))
    )
    phrase, notice = F.col("is_phrase") & (F.col("votes") == F.col("runs")), F.col("holds")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return spans.groupBy("row", "id", "n_words").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("first"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).alias("last_word"),
        joined(F.collect_set(F.when(phrase, F.col("label")))).alias("base_labels"),
        joined(F.collect_set(F.when(notice, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(notice, F.col("share"))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(notice & ~F.col("is_phrase"), F.struct("first", "last", "label", "share")))).alias("spans"),
    ).drop("row")
