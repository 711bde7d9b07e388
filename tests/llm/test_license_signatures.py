"""Usual notices and license texts get the label of their license."""

from __future__ import annotations

from statstar.llm.license_signatures import mentions, notices
from statstar.llm.licenses import license_scan

# Wordings of real notices, around names made up for the tests.
NOTICES = {
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License\n"
    " * as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "gpl-3",
    "under the terms of the GNU Lesser General Public\n# License as published by the Free Software Foundation; either version 2.1 of the License": "lgpl-2",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following": "bsd",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that: Neither the name of "
    "Example Corp nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd,bsd-3",
    "Copyright 2020 Example Corp. All rights reserved.": "all-rights-reserved",
    "ALL RIGHTS\nRESERVED": "all-rights-reserved",
    "Not all rights reserved.": "",
    "This work is in the public domain.": "public-domain",
    "This work is not in the public domain.": "",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "Released under the MIT license.": "mit",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "Licensed under the Apache License, Version 2.0 (the \"License\")": "apache-2",
    "This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.": "mpl-2",
    "made available under the terms of the Eclipse Public License v1.0": "epl-1",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2",
    "SPDX-License-Identifier: LGPL-3.0-only": "lgpl-3",
    "Alle Rechte vorbehalten.": "all-rights-reserved",
    "Tous droits réservés.": "all-rights-reserved",
    "Todos los derechos reservados.": "all-rights-reserved",
    "Das Werk ist gemeinfrei.": "public-domain",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "no part of this book may be reproduced in any form without written permission": "all-rights-reserved",
    "We drove to MIT. License plates were checked there; he asked permission to copy the domain name under the table.": "",
    "Der Hund kam mit, und die Rechte der Nachbarn blieben gewahrt.": "",
}


def test_notices_get_their_labels(spark):
    docs = spark.createDataFrame([(k, f"Some words. {text} More words.") for k, text in enumerate(NOTICES)], "doc_id long, text string")
    rows = {row.doc_id: row.labels for row in license_scan(docs).collect()}
    assert {text: rows[k] for k, text in enumerate(NOTICES)} == NOTICES


def test_signatures_are_many_and_their_keywords_are_single_words():
    rules = mentions() + notices()
    assert len(rules) > 200
    for rule in rules:
        assert " " not in rule.keywords


def test_repeated_rows_keep_their_number(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.")] * 3 + [(None, None)], "doc_id long, text string")
    assert sorted(r.labels for r in license_scan(docs).collect()) == [""] + ["all-rights-reserved"] * 3
