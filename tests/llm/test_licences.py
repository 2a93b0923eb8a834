from supplyline.llm import licences
from supplyline.session import Workspace


def found(spark, rows):
    files = spark.createDataFrame(rows, "path string, text string")
    return [tuple(r) for r in licences.file_licences(files, Workspace(spark, "licences")).collect()]


def test_own_notice_then_nearest_folder(spark):
    rows = [("LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/LICENSE.md", "x\nReleased under the MIT License.\n"),
            ("a/b/c.txt", "nothing"), ("a/d.txt", "Words. Licensed under CC BY-NC 4.0. More words"), ("e/f/g.txt", None), ("top.txt", ""),
            ("ab/x.txt", "You need no licence to fish here."), (None, "Released under the MIT License."),
            ("h.txt", "word " * 9000 + ". This work is licensed under the GNU General Public License, version 3. the end")]
    out = {p: (licence, source) for p, licence, _, source in found(spark, rows)}
    assert out == {"LICENSE": ("Apache-2.0", None), "a/LICENSE.md": ("MIT", None), "a/b/c.txt": ("MIT", "a"), "a/d.txt": ("CC-BY-NC-4.0", None),
                   "e/f/g.txt": ("Apache-2.0", ""), "top.txt": ("Apache-2.0", ""), "ab/x.txt": ("Apache-2.0", ""), None: (None, None),
                   "h.txt": ("GPL-3.0", None)}


def test_notice_far_into_one_long_sentence(spark):
    text = "word " * 50000 + "licensed here " + "more " * 60 + "released under the MIT License " + "end " * 9
    assert found(spark, [("a", text)])[0][1] == "MIT"


GPL = """# Frob is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# Frob is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
import frob
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
int x;
"""
BSD = "Copyright (c) 2020, Someone. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted"


def test_standard_headers_and_spdx_lines(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("gpl3.py", GPL.format(3)), ("gpl2.py", GPL.format(2)), ("mpl.c", MPL), ("bsd.c", BSD),
            ("mit.c", "// SPDX-License-Identifier: MIT\n"), ("apache.c", "/* SPDX-License-Identifier: Apache-2.0 */"),
            ("two.rs", "// SPDX-License-Identifier: GPL-2.0-or-later OR MIT\nfn"), ("nd.txt", "Licensed under CC BY-ND 4.0."),
            ("other.txt", "Licensed under the Frob License, Version 2.0.")]
    out = {p: licence for p, licence, _, source in found(spark, rows) if source is None}
    assert out == {"LICENSE": "MIT", "gpl3.py": "GPL-3.0", "gpl2.py": "GPL-2.0", "mpl.c": "MPL-2.0", "bsd.c": "BSD-3-Clause", "mit.c": "MIT",
                   "apache.c": "Apache-2.0", "two.rs": "GPL-2.0 OR MIT", "nd.txt": "CC-BY-ND-4.0"}


def test_whole_texts_are_told_apart():
    notices = licences.Notices(licences.known_notices())
    for name, text in licences.known_notices():
        assert notices.best("some words before it\n" + text.replace("\n", "\n * "), 0.8)[2] == name


def test_reserved_rights_are_not_overridden_by_the_folder(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a.txt", "Some text.\nAll rights reserved."), ("b.txt", "Some text.")]
    assert {p: licence for p, licence, _, _ in found(spark, rows)} == {"LICENSE": "MIT", "a.txt": licences.RESERVED, "b.txt": "MIT"}


def test_repeated_rows_and_no_rows(spark):
    assert len(found(spark, [("a", "Released under the MIT License.")] * 2)) == 2
    assert found(spark, []) == []


def test_columns_with_the_names_of_results_and_of_steps(spark):
    files = spark.createDataFrame([("LICENSE", "Released under the MIT License."), ("a.txt", "text")], "path string, text string")
    files = files.selectExpr("*", "1 AS here", "2 AS own", "3 AS up", "4 AS licence", "5 AS similarity", "6 AS inherited_from", "7 AS folder")
    out = licences.file_licences(files, Workspace(spark, "licences"))
    assert out.columns == ["here", "own", "up", "folder", "path", "licence", "similarity", "inherited_from"]
    assert {(r.path, r.licence, r.here, r.own, r.up, r.folder) for r in out.collect()} == {("LICENSE", "MIT", 1, 2, 3, 7), ("a.txt", "MIT", 1, 2, 3, 7)}
