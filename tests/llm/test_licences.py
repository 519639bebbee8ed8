"""Tests for licence detection. Notices follow the published licence texts, with fictional copyright holders."""

import textwrap

import pytest

from cartwarden.llm import licences, queries
from tests.llm.support import make_documents_df, generate_text, read_sample_table
from tests.support import tuples

BSD = [
    "Copyright (c) 2020 Example Ltd. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "3. Neither the name of Example Ltd. nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
]
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the “Software”), to deal in the Software without restriction, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software."
)
GNU = (
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
    "option) any later version."
)
APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."


def detect_licences(text: str) -> list[str]:
    return [
        f"{licence} {form}"
        for licence, form, _, _ in licences.LicenceDetector(200).findings(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (" ".join(BSD), "BSD-3-Clause text"),
        (" ".join(BSD[:4]), "BSD-2-Clause text"),
        (MIT, "MIT text"),
        (GNU, "LGPL-2.1-or-later notice"),
        (APACHE, "Apache-2.0 notice"),
        (MOZILLA, "MPL-2.0 notice"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later statement"),
        (
            "Hello! THIS PAGE IS LICENCED UNDER CC BY-NC-SA 4.0. Bye.",
            "CC-BY-NC-SA-4.0 statement",
        ),
    ],
    ids=lambda value: value[:24],
)
def test_detects_licence_regardless_of_line_wrapping(text, expected):
    for width in range(24, 100):
        lines = textwrap.wrap(text, width, break_long_words=False)
        assert detect_licences(
            "/*\r\n" + "".join(f" * {line}\r\n" for line in lines) + " */"
        ) == [expected], width


def test_rules_require_complete_sentences_in_order_and_within_max_gap():
    assert detect_licences(" ".join([BSD[1], BSD[3], BSD[2]])) == []
    assert (
        detect_licences(" ".join([BSD[1], BSD[2], generate_text(1, 100) + ".", BSD[3]]))
        == []
    )
    assert (
        detect_licences(
            "She asked if it was released under the MIT License. It is not licensed under GPLv3."
        )
        == []
    )


def test_scan_reports_offsets_and_most_restrictive_category(spark):
    text = f"😀 {generate_text(1, 90_000)}.  Released under the MIT License.\nLicensed under CC BY-NC 4.0."
    rows = [
        (1, text),
        (2, None),
        (3, ""),
        (None, "All rights reserved"),
        (None, "All rights reserved"),
    ]
    scanned_df = licences.scan_licences(make_documents_df(spark, rows))
    assert tuples(scanned_df, "doc_id", "licences", "category") == [
        *[(None, ["LicenseRef-All-Rights-Reserved"], "proprietary")] * 2,
        (1, ["CC-BY-NC-4.0", "MIT"], "non-commercial"),
        (2, [], None),
        (3, [], None),
    ]
    matched_texts = [
        text[finding.start : finding.end]
        for finding in scanned_df.filter("doc_id = 1").first().findings
    ]
    assert matched_texts == [
        "Released under the MIT License",
        "Licensed under CC BY-NC 4.0",
    ]
    assert licences.scan_licences(make_documents_df(spark, [])).isEmpty()


def test_sample_licences_match_substring_search(spark, sample_shop):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    texts = {
        row["doc_id"]: " ".join(row["text"].split())
        for row in read_sample_table(sample_shop, "documents")
    }
    expected = {
        doc_id: " AND ".join(name for name in notices if notices[name] in text) or None
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            tuples(queries.document_licences(spark, sample_shop), "doc_id", "licences")
        )
        == expected
    )
