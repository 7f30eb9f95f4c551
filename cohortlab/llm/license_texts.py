"""The built-in licence catalogue: full texts of short public licences and standard notices for the others."""

from __future__ import annotations

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

# SPDX identifier: (category, names, version as written in notices).
LICENSES = {
    "CC0-1.0": ("public_domain", ("CC0", "Creative Commons Zero"), "1.0"),
    "Unlicense": ("public_domain", ("Unlicense",), None),
    "MIT": ("permissive", ("MIT", "Expat"), None),
    "ISC": ("permissive", ("ISC",), None),
    "BSD-2-Clause": (
        "permissive",
        ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
        None,
    ),
    "BSD-3-Clause": ("permissive", ("BSD 3-Clause", "3-Clause BSD", "New BSD"), None),
    "Apache-2.0": ("permissive", ("Apache", "Apache Software"), "2.0"),
    "CC-BY-4.0": ("permissive", ("CC BY", "Creative Commons Attribution"), "4.0"),
    "CC-BY-SA-4.0": (
        "copyleft",
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
        "4.0",
    ),
    "MPL-2.0": ("copyleft", ("MPL", "Mozilla Public"), "2.0"),
    "LGPL-2.1": ("copyleft", ("LGPL", "GNU LGPL", "GNU Lesser General Public"), "2.1"),
    "LGPL-3.0": ("copyleft", ("LGPL", "GNU LGPL", "GNU Lesser General Public"), "3.0"),
    "GPL-2.0": ("copyleft", ("GPL", "GNU GPL", "GNU General Public"), "2.0"),
    "GPL-3.0": ("copyleft", ("GPL", "GNU GPL", "GNU General Public"), "3.0"),
    "AGPL-3.0": ("copyleft", ("AGPL", "GNU AGPL", "GNU Affero General Public"), "3.0"),
    "CC-BY-NC-4.0": (
        "non_commercial",
        ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
        "4.0",
    ),
    "CC-BY-NC-SA-4.0": ("non_commercial", ("CC BY-NC-SA",), "4.0"),
    "CC-BY-NC-ND-4.0": ("non_commercial", ("CC BY-NC-ND",), "4.0"),
}

NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "Text is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# The published text of short licences, and the standard file headers of long ones.
LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    **{
        f"GPL-{version}.0": f"""This program is free software: you can redistribute it and/or modify it under the terms
of the GNU General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""
        for version in (2, 3)
    },
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def generate_catalogue_rows() -> Iterator[tuple[str, str, str]]:
    """Yield (license, category, text) for every licence text, with and without a title, and every notice variant."""
    yield ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved."
    for license_id, (category, names, version) in LICENSES.items():
        titles = [
            title for name in names for title in _build_title_variants(name, version)
        ]
        texts = [
            f"SPDX-License-Identifier: {license_id}{suffix}"
            for suffix in ("", "-only", "-or-later")
        ]
        texts += [
            f"{subject} {verb} {title}"
            for subject in NOTICE_SUBJECTS
            for verb in NOTICE_VERBS
            for title in titles
        ]
        if license_id in LICENSE_TEXTS:
            texts += [
                f"{title}\n{LICENSE_TEXTS[license_id]}"
                for title in ("", f"{names[0]} License ({names[0]})", *titles)
            ]
        yield from ((license_id, category, text) for text in texts)


def _build_title_variants(name: str, version: str | None) -> list[str]:
    if version is None:
        return [name, f"{name} License"]
    templates = (
        "{} {}",
        "{}v{}",
        "{} v{}",
        "{} {} License",
        "{} License {}",
        "{} License v{}",
    )
    return [
        template.format(name, number)
        for template in templates
        for number in (version, version.removesuffix(".0"))
    ]
