"""Licence statements in texts."""

import pytest

from inkwell.llm.licence_scan import licences_of, scan_licences

APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions."""

GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""


@pytest.mark.parametrize("margin", ["", "    ", "# ", " * ", "// "])
def test_wrapped_notices(margin):
    for notice, licence in [
        (GPL, "GPL-3.0-or-later"),
        (GPL.replace("Foundation, either version 3", "Foundation; either version 2"), "GPL-2.0-or-later"),
        (GPL.replace("the GNU General", "the GNU\nGeneral"), "GPL-3.0-or-later"),
        (APACHE, "Apache-2.0"),
        (BSD, "BSD-2-Clause"),
    ]:
        text = "".join(margin + line for line in notice.splitlines(keepends=True))
        assert licences_of(f"Prose, and more\n\n{text}")[0] == [licence], text


@pytest.mark.parametrize(
    "text, licences",
    [
        ("Prose.\nReleased under the MIT License.", ["MIT"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.", ["Apache-2.0", "MIT"]),
        (APACHE, ["Apache-2.0"]),
        ("// SPDX-License-Identifier: MPL-2.0", ["mpl-2.0"]),
        ("All rights reserved.", ["all-rights-reserved"]),
        ("You need a license to drive. My version of the software is old.", []),
        ("", []),
        (None, []),
    ],
)
def test_licences(text, licences):
    assert licences_of(text)[0] == licences


def test_ordered_rules():
    assert licences_of(BSD)[0] == ["BSD-2-Clause"]
    endorsement = "\n3. Neither the name of the holder may be used to endorse or promote products."
    assert licences_of(BSD + endorsement)[0] == ["BSD-3-Clause"]


def test_rows(spark):
    rows = [(1, "x " * 100_000 + ". Released under the MIT License.", "a"), (2, "none", "b"), (3, None, "c"), (None, APACHE, "d")]
    got = scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string, licences string")).collect()
    assert {(r.doc_id, *r.licences) for r in got} == {(1, "MIT"), (None, "Apache-2.0")}
    assert scan_licences(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
