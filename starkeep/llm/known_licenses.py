"""Built-in license reference data, keyed by SPDX identifier.

The texts are those published by the license stewards. They are data to match against and do not
govern this code.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Ordered from least to most restrictive.
CATEGORIES = {
    "public_domain": ("0BSD", "CC0-1.0", "Unlicense"),
    "permissive": (
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "CC-BY-4.0",
        "ISC",
        "MIT",
    ),
    "copyleft": (
        "AGPL-3.0",
        "CC-BY-SA-4.0",
        "GFDL-1.3",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ),
    "restricted": (
        "CC-BY-NC-4.0",
        "CC-BY-NC-ND-4.0",
        "CC-BY-NC-SA-4.0",
        "CC-BY-ND-4.0",
    ),
    "proprietary": (ALL_RIGHTS_RESERVED,),
}

# Precomputed `licenses.canonical_digest` values for full texts that are too long to inline.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "03fd76d9d69405ce18cb041999723430c6bbf9b01ca6e7a545a7d4e0e67b14ed",
    "CC0-1.0": "c0655b52bc39688d026bf52a98fbc8262e154fdbd9946dbf45db7dbad5e46459",
    "GFDL-1.3": "400b9f45d5fcf25d60d6e3941e0d1075bdee475eca6d07237e613e4b00438c87",
    "GPL-2.0": "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    "GPL-3.0": "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    "LGPL-2.1": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    "LGPL-3.0": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-2.0": "e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363",
}

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_CONDITION_AND_DISCLAIMER = """The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""

_ISC_CONDITION = """provided that the above copyright notice and this permission notice appear in
all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

FULL_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{_BSD_TWO_CLAUSES}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_TWO_CLAUSES}\n\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}",
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}\n\n{_ISC_DISCLAIMER}",
    "MIT": f"{_MIT_GRANT}\n\n{_MIT_CONDITION_AND_DISCLAIMER}",
}

_GNU_HEADER = """This {} is free software: you can redistribute it and/or modify it under the terms
of the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

# The paragraph of a source file header that identifies the license.
_HEADERS = {
    "AGPL-3.0": _GNU_HEADER.format("program", "Affero General", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "GPL-2.0": _GNU_HEADER.format("program", "General", "2"),
    "GPL-3.0": _GNU_HEADER.format("program", "General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("library", "Lesser General", "2.1"),
    "MIT": _MIT_GRANT,
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
        License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one
        at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# License aliases used in one-line notices, in addition to the SPDX identifier.
_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
}
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield `(license_id, text)` for every file header, full text and one-line notice variant."""
    yield from _HEADERS.items()
    for license_id, text in FULL_TEXTS.items():
        titles = (
            "",
            f"{license_id} License",
            f"The {license_id} License ({license_id})",
        )
        for title, rights_notice in product(
            titles, ("", _HEADERS[ALL_RIGHTS_RESERVED])
        ):
            yield license_id, f"{title}\n{rights_notice}\n{text}"
    for license_id in sorted(set().union(*CATEGORIES.values()) - {ALL_RIGHTS_RESERVED}):
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for subject, verb, name in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, (license_id, *_NAMES.get(license_id, ()))
        ):
            for phrase in (
                name,
                f"the {name}",
                f"the {name} License",
                f"a {name} License",
            ):
                yield license_id, f"{subject} {verb} under {phrase}."
