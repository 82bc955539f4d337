"""Licences of the files of a tree: from their headers, licence files, and directories above."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import saved

GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
              "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
GNU = (("GPL-2.0", "General Public License", "2", "June 1991"), ("GPL-3.0", "General Public License", "3", "29 June 2007"),
       ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
       ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
       ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"))
# Names, headings, notices and whole texts of public licences, as headers and licence files state them.
TEMPLATES = (
    *[(path.stem, path.read_text()) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))],
    *[(licence, GNU_HEADER.format(work, name, version)) for licence, name, version, _ in GNU for work in ("program", "library")],
    *[(licence, f"GNU {name} Version {version}, {date}") for licence, name, version, date in GNU],
    ("MIT", "MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
)
NOTICE = r"(?i)licen[cs]e|copyright|public domain|permission is|redistribution"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-._][^/]*)?$"

# White space and comment marks before a line.
MARGIN = r"(?m)^[\x20\t\r/*#;%!<>|-]+"
# A line that is a comment by itself.
COMMENT_LINE = r"^[\x20\t]*(#|//|--|;|%|!)"


def notices_of(path: Column, text: Column) -> Column:
    """What a file may state its licence in: lines, paragraphs, the first block and the comment
    lines at the top that mention one, and the whole text if the file is named like a licence.
    Null if nothing mentions one."""
    plain = F.regexp_replace(text, MARGIN, "")
    # The comment ends where code begins, with or without a blank line between them.
    rows = F.split(F.ltrim(text), "\n")
    code = F.array_position(F.transform(rows, lambda row: row.rlike(COMMENT_LINE)), F.lit(False))
    comment = F.regexp_replace(F.array_join(F.slice(rows, 1, F.greatest(code - 1, F.lit(0)).cast("int")), "\n"), MARGIN, "")
    head = F.regexp_replace(F.get(F.split(F.ltrim(text), r"\n[\x20\t\r]*\n", 2), F.lit(0)), MARGIN, "")
    # Comments hold paragraphs too.
    blocks = F.filter(F.concat(F.split(plain, r"\n{2,}"), F.array(head, comment), F.split(comment, r"\n{2,}")),
                      lambda block: block.rlike(NOTICE))
    whole = F.when(path.rlike(LICENCE_FILE), F.array(plain)).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOTICE))
    return F.when(text.rlike(NOTICE), F.array_distinct(F.concat(lines, blocks, whole)))


def terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\W|$)"), "")


def nearest_templates(notices: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """The template most similar to each ``notice``: columns ``notice``, ``licence``, ``score``.

    ``notices`` has a key in ``notice`` and the words in ``said``. Notices and templates are sparse
    vectors of term counts weighed by how rare a term is among all distinct notices; the score is
    their cosine. Notices under ``least`` are left out."""
    total = notices.count()
    # Texts are shuffled once; their terms, each with a key beside it, would take more room.
    counted = (notices.repartition("notice").select("notice", F.explode(terms(F.col("said"))).alias("term"))
               .groupBy("notice", "term").count())
    rarity = counted.groupBy("term").agg((F.log((total + 1) / (F.count("*") + 1)) + 1).alias("idf"))
    weighed = counted.join(rarity, "term").select("notice", "term", (F.col("count") * F.col("idf")).alias("weight"))
    length = weighed.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    known = (templates.select("licence", F.md5("template").alias("template"), F.explode(terms(F.col("template"))).alias("term"))
             .groupBy("licence", "template", "term").count().join(rarity, "term", "left")
             .select("licence", "template", "term", (F.col("count") * F.coalesce("idf", F.log(F.lit(total + 1.0)) + 1)).alias("own")))
    whole = Window.partitionBy("template")
    known = known.withColumn("own", F.col("own") / F.sqrt(F.sum(F.col("own") ** 2).over(whole)))
    dots = (weighed.join(F.broadcast(known), "term").groupBy("notice", "licence", "template")
            .agg(F.sum(F.col("weight") * F.col("own")).alias("dot")))
    scored = dots.join(length, "notice").withColumn("score", F.col("dot") / F.col("length"))
    best = scored.groupBy("notice").agg(F.max(F.struct("score", "licence")).alias("best"))
    return best.select("notice", "best.licence", "best.score").where(F.col("score") >= least)


def file_licences(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = 0.8,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence of every file.

    Every line, paragraph and first block that mentions a licence or copyright, and every whole
    licence file, is compared with ``templates``; the best match of a file is its own licence. The licence that a file named like LICENSE or COPYING
    states holds for its directory: a file without one of its own takes that of the nearest
    directory above it. Directories, not files, are joined with their ancestors.

    One row per input row: the path, ``licence``, ``score`` (cosine), ``origin`` (``own`` or
    ``directory``) and ``directory``, where an inherited licence comes from. The last four are
    null for a file that has no licence. A null text has no notices; a null path inherits
    nothing; where matches tie, the licence later in the alphabet is taken. An empty table gives
    no rows."""
    spark: SparkSession = files.sparkSession
    parts = F.split("path", "/")
    rows = files.select(F.monotonically_increasing_id().alias("row"), F.col(path_col).alias("path"),
                        notices_of(F.coalesce(path_col, F.lit("")), F.col(text_col)).alias("notices"))
    rows = saved(rows.withColumn("folder", F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")), "notices")
    notices = rows.select("row", F.explode("notices").alias("said")).withColumn("notice", F.md5("said"))
    table = spark.createDataFrame(list(templates), "licence string, template string")
    matched = nearest_templates(saved(notices.select("notice", "said").distinct(), "distinct_notices"), table, least)
    own = notices.select("row", "notice").join(matched, "notice").groupBy("row").agg(F.max(F.struct("score", "licence")).alias("own"))
    own = saved(rows.drop("notices").join(own, "row", "left"), "own_licences")

    stated = (own.where(F.col("path").rlike(LICENCE_FILE) & F.col("own").isNotNull())
              .groupBy(F.col("folder").alias("above")).agg(F.max("own").alias("given")))
    steps = F.split("folder", "/")
    folders = own.select("folder").where("folder IS NOT NULL").distinct().select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))).alias("a"))
    inherited = (folders.select("folder", "a.*").join(stated, "above").groupBy("folder")
                 .agg(F.max(F.struct("depth", "above", "given")).alias("nearest")))
    joined = own.join(inherited, "folder", "left")
    chosen = F.coalesce("own", "nearest.given")
    from_above = F.col("own").isNull() & F.col("nearest").isNotNull()
    return joined.select(F.col("path").alias(path_col), chosen["licence"].alias("licence"), chosen["score"].alias("score"),
                         F.when(from_above, "directory").when(F.col("own").isNotNull(), "own").alias("origin"),
                         F.when(from_above, F.col("nearest.above")).alias("directory"))
