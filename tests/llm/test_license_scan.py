"""Tests for license detection using wording from public licenses. Copyright holders are fictional."""

from collections import Counter

from daybook.llm.corpus import read_corpus_table
from daybook.llm.license_scan import document_licenses, scan_licenses
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    count_ids,
    make_prose,
)

MIT = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Permission is hereby granted, free of charge, to any person obtaining
 * a copy of this software, to deal in it without restriction:
 *
 * The above copyright notice and this permission notice shall be
 * included in all copies or substantial portions of the Software. */"""
BSD_GRANT = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted:"
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ENDORSEMENT_CLAUSE = "3. No name may be used to endorse or promote products derived from this software without permission."
GPL = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "{}General Public License as published by the Free Software Foundation; either version {} of the License, "
    "or (at your option) any later version."
)
CASES = [
    (MIT, ["MIT"], "permissive"),
    (
        f"{BSD_GRANT}\n{BSD_SOURCE_CLAUSE}\n{BSD_BINARY_CLAUSE}",
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        f"{BSD_GRANT}\n{BSD_SOURCE_CLAUSE}\n{BSD_BINARY_CLAUSE}\n{BSD_ENDORSEMENT_CLAUSE}",
        ["BSD-3-Clause"],
        "permissive",
    ),
    (f"{BSD_BINARY_CLAUSE}\n{BSD_SOURCE_CLAUSE}\n{BSD_GRANT}", [], "unknown"),
    (
        f"{BSD_GRANT}\n{BSD_SOURCE_CLAUSE}\n{make_prose(1, 80)}\n{BSD_BINARY_CLAUSE}",
        [],
        "unknown",
    ),
    (GPL.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GPL.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "weak-copyleft"),
    (
        "This work is licenced under the GNU General Public Licence, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Name: tool\nLicense: AGPLv3+", ["AGPL-3.0-or-later"], "copyleft"),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    (
        "Licensed under the Apache License, v2.0. Art: CC BY-NC 4.0.",
        ["Apache-2.0", "CC-BY-NC-4.0"],
        "restricted",
    ),
    (
        "Creative Commons Attribution-ShareAlike 3.0 Unported",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: (MIT OR Apache-2.0 WITH LLVM-exception)",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "© Example. ALL RIGHTS RESERVED.",
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "Example licenses this file to you under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Licensed under the MIT license or the Apache License 2.0.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Licensed under either of Apache License, Version 2.0 or MIT license.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Dual licensed under the MIT and GPL licenses.",
        ["GPL-1.0-or-later", "MIT"],
        "copyleft",
    ),
    (
        "Modify it under the terms of version 2 of the GNU General Public License.",
        ["GPL-2.0-only"],
        "copyleft",
    ),
    (
        "Licensed under the GNU Lesser General Public License.",
        ["LGPL-2.0-or-later"],
        "weak-copyleft",
    ),
    (
        "Licensed under the GNU Affero General Public License.",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "Available under the Creative Commons Attribution-ShareAlike License 4.0.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "Use of this source code is governed by a BSD-style license.",
        ["LicenseRef-BSD-Style"],
        "permissive",
    ),
    ("Licensed under the New BSD License.", ["BSD-3-Clause"], "permissive"),
    ("Licensed under the Simplified BSD License.", ["BSD-2-Clause"], "permissive"),
    (
        "Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    (
        "Distributed under the zlib license. The tools are MIT licensed.",
        ["MIT", "Zlib"],
        "permissive",
    ),
    ("Released under the Unlicense.", ["Unlicense"], "public-domain"),
    ("Distributed under the Example Source License.", [], "unknown"),
    ("Should I choose the MIT license or the Apache License 2.0?", [], "none"),
    ("This code is not released under the MIT License.", [], "unknown"),
    ("Licensed under the Example Community Licence.", [], "unknown"),
    (
        "She studied at MIT and has a driving license. Copyright 2020 Example.",
        [],
        "none",
    ),
    (
        f"{make_prose(2, 100_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]


def test_license_match_requires_ordered_nearby_sentences(spark):
    actual = collect_by_id(
        scan_licenses(make_corpus(spark, [text for text, *_ in CASES]))
    )
    assert [(actual[i].licenses, actual[i].category) for i in range(len(CASES))] == [
        case[1:] for case in CASES
    ]
    assert actual[0].sentence_ids == [
        "copyright",
        "rights-reserved",
        "mit-grant",
        "mit-notice",
    ]


def test_edge_case_rows_each_return_one_row_with_no_license(spark):
    actual = scan_licenses(
        make_corpus(spark, [*EDGE_CASE_ROWS, (1, "license\n" + "# \n" * 50_000)])
    ).collect()
    assert count_ids(actual) == count_ids([*EDGE_CASE_ROWS, (1,)])
    assert all(row[1:] == ([], "none", []) for row in actual)
    assert scan_licenses(make_corpus(spark, [])).collect() == []


def test_detects_exactly_the_declared_licenses_in_sample_documents(spark, medium_dir):
    license_ids_by_phrase = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0-only",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "under the MIT License": "MIT",
    }
    expected = {
        doc.doc_id: ",".join(
            license_id
            for phrase, license_id in license_ids_by_phrase.items()
            if phrase in doc.text
        )
        for doc in read_corpus_table(spark, medium_dir).collect()
    }
    assert len(Counter(expected.values())) > 3
    assert {
        row.doc_id: row.licenses
        for row in document_licenses(spark, medium_dir).collect()
    } == expected
