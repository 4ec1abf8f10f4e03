"""Tests for license detection on standard notices. All copyright holders are fictional."""

from clustally.llm import queries
from clustally.llm.license_rules import RULES, SENTENCE_PATTERNS
from clustally.llm.licenses import scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_IDS
from tests.support.compare import assert_same_rows

COPYRIGHT_HEADER = " * Copyright (c) 2021 Example Ltd. All rights reserved.\n *\n"
GRANT_CLAUSE = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
SOURCE_CLAUSE = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.\n"""
BINARY_CLAUSE = """ * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.\n"""
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor those of its contributors may be used to
 *    endorse or promote products derived from this software.\n"""

NOTICES = {
    COPYRIGHT_HEADER
    + GRANT_CLAUSE
    + SOURCE_CLAUSE
    + BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    COPYRIGHT_HEADER
    + GRANT_CLAUSE
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    GRANT_CLAUSE + BINARY_CLAUSE + SOURCE_CLAUSE: ([], "unknown"),
    GRANT_CLAUSE
    + SOURCE_CLAUSE
    + " * Send us a postcard first.\n"
    + BINARY_CLAUSE: ([], "unknown"),
    """# Permission is hereby granted, free of charge, to any person obtaining a copy of this
    # software to deal in it, subject to the following conditions:
    #
    # The above copyright notice and this permission notice shall be included in all copies.""": (
        ["MIT"],
        "permissive",
    ),
    """This program is free software; you can redistribute it and/or modify it under the terms of
    the GNU General Public License as published by the Free Software Foundation; either version 2
    of the License, or (at your option) any later version.""": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Distributed under the GNU Lesser General Public Licence v2.1.": (
        ["LGPL-2.1"],
        "copyleft",
    ),
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: Apache-2.0\nint main() {}": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "RELEASED!! UNDER!! THE!! MIT!! LICENSE. Photos licensed under CC BY-NC-ND 3.0.": (
        ["CC-BY-NC-ND-3.0", "MIT"],
        "restricted",
    ),
    "© 2020 Beispiel GmbH. Alle Rechte vorbehalten.": (
        ["All-Rights-Reserved"],
        "reserved",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "They studied at MIT and flew an Apache.": ([], "none"),
    f"{LONG_TEXT}\nDedicated to the public domain.": (
        ["Public-Domain"],
        "public-domain",
    ),
}
SAMPLE_LINES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def test_classifies_license_notices(documents):
    rows = scan_licenses(documents(list(NOTICES))).orderBy("doc_id").collect()
    assert [(row.licenses, row.category) for row in rows] == list(NOTICES.values())
    assert (
        rows[0].sentences
        == "copyright rights-reserved bsd-grant bsd-source bsd-binary".split()
    )


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)


def test_query_detects_license_lines_without_false_positives(sample):
    texts = dict(sample.sql("SELECT doc_id, lower(coalesce(text, '')) FROM documents"))
    for row in queries.license_scan(sample.spark, sample.folder).collect():
        text = texts.pop(row.doc_id)
        expected_licenses = {
            name for line, name in SAMPLE_LINES.items() if line.lower() in text
        }
        assert expected_licenses <= set(row.licenses)
        assert "licens" in text or "reserved" in text or row.category == "none"
    assert not texts


def test_handles_edge_case_documents_and_empty_input(odd_documents, documents):
    expected = [(*doc_id, [], "none", []) for doc_id in EDGE_CASE_IDS]
    assert_same_rows(scan_licenses(odd_documents).collect(), expected)
    assert scan_licenses(documents([])).collect() == []
