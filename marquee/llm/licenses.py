"""Licences of files in a tree, from their own notices or from the folders above them.

Notices and licence files are compared with templates by the cosine of their TF-IDF
vectors, among those whose names and versions the notice agrees with.  A file without a
notice of its own takes the licence of the nearest folder above it that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved, sized_join

RESERVED = "All-Rights-Reserved"
# The versions of each GNU licence and the dates in their titles.
GNU = [
    ("GPL", "General", {"2.0": "June 1991", "3.0": "29 June 2007"}),
    ("LGPL", "Lesser General", {"2.0": "June 1991", "2.1": "February 1999", "3.0": "29 June 2007"}),
    ("AGPL", "Affero General", {"3.0": "19 November 2007"}),
]
CREATIVE_COMMONS = ["CC-BY", "CC-BY-SA", "CC-BY-NC", "CC-BY-NC-SA", "CC-BY-ND", "CC-BY-NC-ND"]
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
# What counts only if a file has no notice that says more.
GENERAL = [RESERVED, "BSD", "Apache", "MPL", *(name for name, _, _ in GNU), *CREATIVE_COMMONS]

# Short notices as they stand in file headers, and the openings of licence files.
TEMPLATES = [
    (RESERVED, "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    ("ISC", "Licensed under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Apache", "Licensed under the Apache License."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ),
    ("MPL", "Licensed under the Mozilla Public License."),
    ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("BSD", "Licensed under the BSD License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    ("CC0-1.0", "Licensed under CC0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal Public Domain Dedication"),
]
for _name, _title, _versions in GNU:
    for _version in ("", *_versions):
        _license, _stated = (f"{_name}-{_version}", f", version {_version}") if _version else (_name, "")
        TEMPLATES += [
            (_license, f"This work is licensed under the GNU {_title} Public License{_stated}."),
            (
                _license,
                f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                f"{_title} Public License as published by the Free Software Foundation{_stated}",
            ),
            (_license, f"GNU {_title} Public License{_stated}, {_versions.get(_version, '')}"),
        ]
for _name in CREATIVE_COMMONS:
    for _version in ("", *CC_VERSIONS):
        _license = f"{_name}-{_version}" if _version else _name
        TEMPLATES += [
            (_license, f"Licensed under {_name} {_version}."),
            (_license, f"{_name} {_version} International Public License"),
            (_license, f"{_name} {_version} Unported License"),
        ]

# Spellings of one name, brought to one form in lower-case text.
SPELLINGS = [
    (r"\b(?:gnu )?lgpl", "gnu lesser general public license "),
    (r"\b(?:gnu )?agpl", "gnu affero general public license "),
    (r"\b(?:gnu )?gpl", "gnu general public license "),
    (r"\blibrary general", "lesser general"),
    (r"\bcreative commons (?:cc0|zero)", "cc0"),
    (r"\bcreative commons", "cc"),
    (r"\battribution", "by"),
    (r"\bnon-?commercial", "nc"),
    (r"\bshare-?alike", "sa"),
    (r"\bno-?deriv(?:ative)?s", "nd"),
    (r"\bv(?:ersion|\.)? ?(?=[0-9])", "version "),
    (r"\b([0-9])\.0\b", "$1"),
]
# A notice must have those names that a template has, and no limits that it lacks.
NAMES = ["apache", "mit", "isc", "bsd", "gnu", "mozilla", "cc", "cc0", "by"]
LIMITS = ["lesser", "affero", "nc", "sa", "nd"]
VERSION = r"^[0-9](?:\.[0-9])?$"

# A line with one of these words may be a notice.
NOTICE = (
    r"(?i)licen[cs]e|permission is hereby|is hereby granted|redistribution and use|neither the name|free software"
    r"|creative commons|all rights reserved|\bCC0\b|\bCC[ -]BY\b|\b[AL]?GPL"
)
LICENSE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying)(?:[.-][^/]*)?$"
# A line that goes on in lower case, with the version or within a name belongs to the one before.
SENTENCE_END = (
    r"(?<=[a-zA-Z0-9]{2}[.!?]|[0-9][.!?])\s+(?=\p{Lu})|(?<=[.!?:])\n"
    r"|\n(?![ \t#*/]*(?:\p{Ll}|Version |License,|(?:Lesser |Affero )?(?:General )?Public License))"
    r"|\s+(?=(?i:all rights reserved))"
)
LEAST_COSINE = 0.5


def _terms(text: Column) -> Column:
    text = F.lower(text)
    for spelling, name in SPELLINGS:
        text = F.regexp_replace(text, spelling, name)
    return F.filter(F.split(text, r"[^a-z0-9.]+|\.(?![0-9])"), lambda t: t != "")


def notices(files: DataFrame) -> DataFrame:
    """(path, place, terms) of every sentence or line that may be a licence notice."""
    lines = F.filter(F.split("text", SENTENCE_END), lambda line: line.rlike(NOTICE))
    marked = files.filter(F.col("text").rlike(NOTICE))
    return marked.select("path", F.posexplode(lines).alias("place", "line")).select(
        "path", "place", _terms(F.col("line")).alias("terms")
    )


def best_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """(path, license, cosine) of the closest template to any passage of a file.

    Terms are weighted by how rare they are among all passages and templates.  A passage
    matches only templates whose names and version it states.  A ``GENERAL`` licence
    yields to any other of the file, and two BSD clauses to the third.
    """
    counted = saved(
        passages.select("path", "place", F.explode("terms").alias("term"))
        .groupBy("path", "place", "term")
        .agg(F.count(F.lit(1)).alias("tf")),
        "terms",
    )
    wanted = templates.select("template", "license", F.explode(_terms(F.col("text"))).alias("term"))
    wanted = wanted.groupBy("template", "license", "term").agg(F.count(F.lit(1)).alias("tf"))
    spread = counted.select("term").union(wanted.select("term")).groupBy("term").count()
    total = passages.count() + templates.count()
    rarity = saved(spread.select("term", F.log(1 + F.lit(total) / F.col("count")).alias("idf")), "rarity")

    def weighted(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
        terms = sized_join(rows, rarity, "term").withColumn("weight", F.col("tf") * F.col("idf"))
        return terms, terms.groupBy(keys).agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
            F.collect_set(F.when(F.col("term").isin(NAMES + LIMITS), F.col("term"))).alias("names"),
            F.collect_set(F.when(F.col("term").rlike(VERSION), F.col("term"))).alias("versions"),
        )

    terms, norms = weighted(counted, ["path", "place"])
    own_terms, own_norms = weighted(wanted, ["template"])
    own = own_terms.join(own_norms, "template").select(
        "template", "license", "term", (F.col("weight") / F.col("norm")).alias("own")
    )
    rules = own_norms.select("template", F.col("names").alias("own_names"), F.col("versions").alias("own_versions"))
    limits = F.array_intersect("names", F.array(*map(F.lit, LIMITS)))
    agrees = (
        (F.size(F.array_except("own_names", "names")) == 0)
        & (F.size(F.array_except(limits, "own_names")) == 0)
        & (F.size(F.array_except("own_versions", "versions")) == 0)
    )
    says_more = (~F.col("license").isin(GENERAL)).alias("says_more")
    has_third_clause = (F.col("best.license") == "BSD-2-Clause") & F.array_contains("found", "BSD-3-Clause")
    products = terms.join(F.broadcast(own), "term").groupBy("path", "place", "template", "license")
    return (
        products.agg(F.sum(F.col("weight") * F.col("own")).alias("product"))
        .join(norms, ["path", "place"])
        .join(F.broadcast(rules), "template")
        .filter(agrees)
        .withColumn("cosine", F.col("product") / F.col("norm"))
        .filter(F.col("cosine") >= LEAST_COSINE)
        .groupBy("path")
        .agg(F.max(F.struct(says_more, "cosine", "license")).alias("best"), F.collect_set("license").alias("found"))
        .select(
            "path",
            F.when(has_third_clause, "BSD-3-Clause").otherwise(F.col("best.license")).alias("license"),
            "best.cosine",
        )
    )


def folder(path: Column) -> Column:
    """The folder of a path; empty for a path without one."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def inherited_licenses(folders: DataFrame, licensed: DataFrame) -> DataFrame:
    """(folder, license, from_folder) by the nearest licensed folder at or above each folder.

    ``licensed`` has (folder, license), one row per folder.
    """
    parts = F.split("folder", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")
    )
    steps = folders.select("folder", F.posexplode(above).alias("depth", "at"))
    known = licensed.select(F.col("folder").alias("at"), "license")
    return (
        sized_join(steps, known, "at")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "at", "license")).alias("nearest"))
        .select("folder", "nearest.license", F.col("nearest.at").alias("from_folder"))
    )


def file_licenses(files: DataFrame) -> DataFrame:
    """One row per path: path, license, found_in, cosine.

    ``files`` has path and text.  ``found_in`` is ``file`` for a notice in the file itself, else
    the folder whose licence file counts; license is null if neither exists.  Of several
    notices the closest to a template counts, and of equally close ones the last by name.
    Null texts count as empty, rows without a path are left out, and rows that repeat a
    path count as one file.
    """
    files = files.select("path", "text").filter("path is not null")
    templates = files.sparkSession.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(TEMPLATES)], "template int, license string, text string"
    )
    own = saved(best_templates(saved(notices(files), "notices"), templates), "own")
    per_folder = (
        own.filter(F.col("path").rlike(LICENSE_FILE))
        .groupBy(folder(F.col("path")).alias("folder"))
        .agg(F.max(F.struct("cosine", "license")).alias("best"))
        .select("folder", "best.license")
    )
    paths = files.select("path").distinct().withColumn("folder", folder(F.col("path")))
    inherited = saved(
        inherited_licenses(paths.select("folder").distinct(), saved(per_folder, "folders")), "inherited"
    ).withColumnRenamed("license", "above")
    answered = sized_join(sized_join(paths, own, "path", "left"), inherited, "folder", "left")
    return answered.select(
        "path",
        F.coalesce("license", "above").alias("license"),
        F.when(F.col("license").isNotNull(), "file").otherwise(F.col("from_folder")).alias("found_in"),
        "cosine",
    )
