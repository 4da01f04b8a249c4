"""Licence detection in a tree of files, with inheritance from licence files.

Lines and paragraphs that speak of a licence are compared with templates by the cosine of their
sparse TF-IDF vectors: short notices, usual source headers, the telling paragraphs of licence texts
and SPDX tags. Blank comment lines end a paragraph too. A file without a notice of its own takes the
licence of the nearest directory above it that has a licence file. All of it is built-in Spark
functions: each different line is scored once, and directories are resolved before files.

Defined cases: a null or empty text has no notice. A null path is a file outside any directory.
Rows that repeat an id and path are one file. Of equal scores, the licence first in the alphabet
wins. Files without any licence keep a row with nulls. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir

# Usual short notices by SPDX identifier, or by what they say where there is none.
TEMPLATES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "all-rights-reserved": "All rights reserved",
}
# Paragraphs that licence texts and source headers are known by. BSD licences share their opening.
PARAGRAPHS = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
# The GNU licences: name, version and date. Their titles and source headers differ in these only.
GNU = {
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
}
GNU_TITLE = "GNU {} Version {}, {}"
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
NOTICE = r"(?i)licen[cs]e|all rights reserved|public domain|redistribution and use|permission (is hereby granted|to use)"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([-.][\w.-]*)?$"
BLANK = r"\n[^\p{L}\p{N}\n]*\n"
LEAST_COSINE = 0.7


def builtin_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates as a table (licence, notice)."""
    notices = [*TEMPLATES.items(), *PARAGRAPHS]
    for licence, (name, version, date) in GNU.items():
        notices += [(licence, GNU_TITLE.format(name, version, date)), (licence, GNU_HEADER.format(name, version))]
    tagged = sorted({licence for licence, _ in notices} - {"all-rights-reserved"})
    notices += [(licence, f"SPDX-License-Identifier: {licence}") for licence in tagged]
    rows = ", ".join(f"('{licence}', '{notice}')" for licence, notice in notices)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS templates (licence, notice)")


def terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|\d+(?:\.\d+)*"), F.lit(0))


def notices(text: Column) -> Column:
    """The lines and paragraphs of a text that speak of a licence; null if there are none."""
    parts = F.concat(F.split(text, "\n"), F.split(text, BLANK))
    found = F.array_distinct(F.filter(parts, lambda part: F.rlike(part, F.lit(NOTICE))))
    return F.when(F.rlike(text, F.lit(NOTICE)), found)


def best_licences(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """The closest template of each distinct notice in ``lines`` (key, notice): key, licence and
    score. A notice's words travel with its key only."""
    counted = templates.select("licence", "notice", F.explode(terms(F.col("notice"))).alias("term"))
    counted = counted.groupBy("licence", "notice", "term").count()
    total = templates.count()
    rarity = counted.groupBy("term").agg(F.log(1 + total / F.count("*")).alias("idf"))
    vectors = counted.join(rarity, "term").select("licence", "notice", "term", (F.col("count") * F.col("idf")).alias("t"))
    norms = vectors.groupBy("licence", "notice").agg(F.sqrt(F.sum(F.col("t") ** 2)).alias("t_norm"))
    vectors = vectors.join(norms, ["licence", "notice"]).select(
        "licence", F.md5("notice").alias("template"), "term", (F.col("t") / F.col("t_norm")).alias("t")
    )

    words = lines.dropDuplicates(["key"]).select("key", F.explode(terms(F.col("notice"))).alias("term"))
    words = words.groupBy("key", "term").count().join(rarity, "term", "left")
    # Terms that no template has weigh as much as those that only one has.
    weight = F.col("count") * F.coalesce("idf", F.log(F.lit(1.0 + total)))
    words = words.select("key", "term", weight.alias("w"))
    norms = words.groupBy("key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    dots = words.join(vectors, "term").groupBy("key", "licence", "template").agg(F.sum(F.col("w") * F.col("t")).alias("dot"))
    scored = dots.join(norms, "key").select("key", "licence", F.round(F.col("dot") / F.col("norm"), 9).alias("score"))
    first = F.min(F.struct((-F.col("score")).alias("order"), "licence"))
    best = scored.where(F.col("score") >= LEAST_COSINE).groupBy("key").agg(first.alias("best"))
    return best.select("key", "best.licence", (-F.col("best.order")).alias("score"))


def detect(files: DataFrame, templates: DataFrame) -> DataFrame:
    """Licence of every file (doc_id, path, text): doc_id, path, licence, score and origin, which
    is ``notice`` or the directory whose licence file decides."""
    name, folder = F.regexp_extract("path", r"([^/]*)$", 1), F.regexp_replace("path", r"/?[^/]*$", "")
    is_licence = F.coalesce(F.rlike(name, F.lit(LICENCE_FILE)), F.lit(False))
    lines = files.select(
        "doc_id", "path", folder.alias("folder"), is_licence.alias("is_licence"),
        F.explode_outer(notices(F.col("text"))).alias("notice"),
    )
    # Files without a notice get a key each, so that they don't all meet in one task.
    lines = lines.withColumn("key", F.coalesce(F.md5("notice"), F.concat(F.lit("none "), "doc_id")))
    # Written, because several steps below need them and the texts are read only once.
    path = work_dir(files.sparkSession, "notices")
    lines.write.parquet(path)
    lines = files.sparkSession.read.parquet(path)
    scores = best_licences(lines.where("notice is not null").select("key", "notice"), templates)
    first = F.min(F.when(F.col("score").isNotNull(), F.struct((-F.col("score")).alias("order"), "licence")))
    own = lines.drop("notice").join(scores, "key", "left").groupBy("doc_id", "path", "folder", "is_licence").agg(first.alias("own"))

    granted = own.where("is_licence and own is not null").groupBy("folder").agg(F.min("own").alias("granted"))
    folders = own.where("own is null and folder is not null").select("folder").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    steps = folders.select(F.col("folder").alias("below"), F.posexplode(above).alias("depth", "folder"))
    nearest = F.max_by(F.struct("folder", "granted"), "depth").alias("from")
    inherited = steps.join(granted, "folder").groupBy(F.col("below").alias("folder")).agg(nearest)
    return own.join(inherited, "folder", "left").select(
        "doc_id",
        "path",
        F.coalesce("own.licence", "from.granted.licence").alias("licence"),
        (-F.coalesce("own.order", "from.granted.order")).alias("score"),
        F.when(F.col("own").isNotNull(), "notice").otherwise(F.col("from.folder")).alias("origin"),
    )
