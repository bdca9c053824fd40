from __future__ import annotations

from kestrel.llm import licenses

# A made-up source tree.
FILES = [
    ("r", "LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("r", "main.py", "print(1)"),
    ("r", "lib/a.py", "# Licensed under the Apache License, Version 2.0 (the\nx = 1"),
    ("r", "lib/b.py", None),
    ("r", "lib/deep/COPYING", "This program is free software: you can redistribute it under the terms of the GNU General Public License"),
    ("r", "lib/deep/er/c.py", ""),
    ("r", "library/d.py", "we discuss the license question at length, with no notice at all"),
    ("s", "main.py", "print(2)"),
    (None, "x.py", "print(3)"),
    ("s", None, "print(4)"),
]


def test_own_notice_then_nearest_directory(spark):
    df = spark.createDataFrame([(*f, "x", 0) for f in FILES], "repo string, path string, text string, license string, folder int")
    found = {(r["repo"], r["path"]): (r["license"], r["found_in"]) for r in licenses.file_licenses(df).collect()}
    assert found == {
        ("r", "LICENSE"): ("MIT", "LICENSE"), ("r", "main.py"): ("MIT", "LICENSE"),
        ("r", "lib/a.py"): ("Apache-2.0", "lib/a.py"), ("r", "lib/b.py"): ("MIT", "LICENSE"),
        ("r", "lib/deep/COPYING"): ("GPL-3.0", "lib/deep/COPYING"), ("r", "lib/deep/er/c.py"): ("GPL-3.0", "lib/deep/COPYING"),
        ("r", "library/d.py"): ("MIT", "LICENSE"), ("s", "main.py"): (None, None), (None, "x.py"): (None, None), ("s", None): (None, None)}
    assert licenses.file_licenses(df.limit(0)).count() == 0


def test_every_notice_is_found_in_a_comment(spark):
    notices = [(name, text) for name, group in licenses.NOTICES.items() for text in group]
    df = spark.createDataFrame([("r", str(i), f"intro\n// {text}.\ncode") for i, (_, text) in enumerate(notices)],
                               "repo string, path string, text string")
    assert {r["path"]: r["license"] for r in licenses.declared_licenses(df).collect()} == {
        str(i): name for i, (name, _) in enumerate(notices)}


def _declared(spark, texts: list[str]) -> list[str | None]:
    df = spark.createDataFrame([("r", str(i), t) for i, t in enumerate(texts)], "repo string, path string, text string")
    found = {r["path"]: r["license"] for r in licenses.declared_licenses(df).collect()}
    return [found.get(str(i)) for i in range(len(texts))]


def test_notices_across_lines_and_within_them(spark):
    # Made-up files with notices as they are usually written.
    gpl = """/* This file is part of X.
 * This program is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation{} either version {} of the License, or
 * (at your option) any later version.
 */"""
    cases = [
        (gpl.format(":", "", ",", 3), "GPL-3.0"), (gpl.format(";", "", ";", 2), "GPL-2.0"), (gpl.format(";", "Lesser ", ";", 2.1), "LGPL-2.1"),
        (gpl.format(":", "Affero ", ",", 3), "AGPL-3.0"),
        ("word " * 3000 + licenses.NOTICES["MIT"][1].replace("\n", " ") + " more" * 900, "MIT"),
        ("Copyright 2020 A. Licensed under the Apache License, Version 2.0 (see the file), with more text on this line", "Apache-2.0"),
        ("This project is licensed under the MIT License.", "MIT"),
        ("# SPDX-License-Identifier: GPL-2.0-or-later\nx", "GPL-2.0"), ("// SPDX-License-Identifier: MIT OR Apache-2.0", "MIT OR Apache-2.0"),
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"), ("Licensed under CC BY 4.0", "CC-BY-4.0"), ("Licensed under CC BY-NC-ND 3.0.", "CC-BY-NC-ND-3.0"),
        ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"), ("Licensed under the BSD 2-Clause License", "BSD-2-Clause"),
        ("The license of a driver was taken; no permission was given under the rules of version 2.", None),
    ]
    assert _declared(spark, [t for t, _ in cases]) == [name for _, name in cases]


def test_whole_license_files(spark):
    texts = licenses.full_texts()
    start = texts["GPL-3.0"].split("TERMS AND CONDITIONS")[0]
    assert _declared(spark, [*texts.values(), start]) == [*texts, "GPL-3.0"]


def test_own_notice_without_repo_or_path(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."  # made-up files
    rows = [(None, "a.py", mit), (None, "LICENSE", apache), (None, "b.py", "x"), ("r", None, mit), ("r", None, apache), ("r", None, "x")]
    found = licenses.file_licenses(spark.createDataFrame(rows, "repo string, path string, text string")).collect()
    assert sorted((str(r["repo"]), str(r["path"]), str(r["license"])) for r in found) == [
        ("None", "LICENSE", "Apache-2.0"), ("None", "a.py", "MIT"), ("None", "b.py", "None"),
        ("r", "None", "Apache-2.0"), ("r", "None", "MIT"), ("r", "None", "None")]
