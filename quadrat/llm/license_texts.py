"""Reference texts of common licences and licence notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

{MIT_WARRANTY}"""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted"""

ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

ISC = f"""{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in
all copies.

{ISC_WARRANTY}"""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

GPL_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""

# Maps each SPDX identifier to its licence body and optional titles.
FULL_TEXTS = {
    "MIT": (MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "ISC": (ISC, ["ISC License"]),
    "0BSD": (
        f"{ISC_GRANT}.\n\n{ISC_WARRANTY}",
        ["BSD Zero Clause License", "Zero-Clause BSD"],
    ),
    "BSD-2-Clause": (f"{BSD_CONDITIONS}\n\n{BSD_WARRANTY}", ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        f"{BSD_CONDITIONS}\n\n{BSD_ENDORSEMENT}\n\n{BSD_WARRANTY}",
        ["BSD 3-Clause License"],
    ),
    "Apache-2.0": (APACHE_HEADER, []),
    "GPL-2.0-or-later": (GPL_GRANT.format(2), []),
    "GPL-3.0-or-later": (GPL_GRANT.format(3), []),
}

# One-sentence notices follow the template: subject, verb, linking phrase, licence name.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
NOTICE_VERBS = ("licensed", "released", "distributed")
NOTICE_LINKS = ("under", "under the", "under the terms of the")

# Licences that are cited by name and version.
VERSIONED_NAMES = {
    "Apache": ("Apache License", ["2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "MPL": ("Mozilla Public License", ["2.0"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "CC-BY": ("Creative Commons Attribution", ["3.0", "4.0"]),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ["4.0"]),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["4.0"],
    ),
}


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every built-in licence text and notice."""
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for license_id, (body, titles) in FULL_TEXTS.items():
        for title in ("", *titles):
            yield license_id, f"{title}\n\n{body}"
    for license_id, names in _names().items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for words in product(NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_LINKS, names):
            yield license_id, " ".join(words)


def _names() -> dict[str, list[str]]:
    names = {
        license_id: [license_id, f"{license_id} License"] for license_id in FULL_TEXTS
    }
    for family, (name, versions) in VERSIONED_NAMES.items():
        for version in versions:
            version_variants = sorted({version, version.removesuffix(".0")})
            full_names = [
                f"{name} {prefix}{v}"
                for prefix in ("", "v", "version ")
                for v in version_variants
            ]
            license_id = f"{family}-{version}"
            names[license_id] = [license_id, f"{license_id} License", *full_names]
    return names
