"""Built-in license catalog: full texts, standard file headers and one-line notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

{clauses}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
)

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Aliases that notices use for the remaining licenses, and the fragments used to build notice prefixes.
_NAMES = {
    "MIT": ("MIT", "MIT License"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "Apache 2.0",
    ),
    "MPL-2.0": (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
    "Unlicense": ("Unlicense",),
}
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed", "released", "distributed")
_PREPOSITIONS = ("under", "under the", "under the terms of the")

NOTICE_PREFIXES = tuple(
    " ".join(parts) for parts in product(_SUBJECTS, _VERBS, _PREPOSITIONS)
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def iter_license_names() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, name)`` for every license name that can follow one of the ``NOTICE_PREFIXES``."""
    yield from ((spdx_id, name) for spdx_id, names in _NAMES.items() for name in names)
    for acronym, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            variants = product(
                (name, acronym, f"GNU {acronym}"),
                ("version ", "v"),
                {version, version.removesuffix(".0")},
            )
            yield from (
                (f"{acronym}-{version}-only", f"{alias} {prefix}{number}")
                for alias, prefix, number in variants
            )
    for terms, version in product(_CREATIVE_COMMONS_LICENSES, ("3.0", "4.0")):
        full_name = "Creative Commons " + "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        for alias, suffix in product((f"CC {terms}", full_name), ("", " License")):
            yield f"CC-{terms}-{version}", f"{alias} {version}{suffix}"


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` for full licenses (with and without titles), file headers and SPDX tags."""
    bodies = [
        ("MIT", MIT),
        ("ISC", _ISC.format(condition=_ISC_CONDITION)),
        ("0BSD", _ISC.format(condition="")),
    ]
    for num_clauses, marker in product((2, 3), ("{}.", "*")):
        clauses = (
            f"{marker.format(number)} {clause}"
            for number, clause in enumerate(_BSD_CLAUSES[:num_clauses], 1)
        )
        bodies.append(
            (f"BSD-{num_clauses}-Clause", _BSD.format(clauses="\n".join(clauses)))
        )
    for (spdx_id, body), title in product(
        bodies, ("", "{0} License", "The {0} License", "The {0} License ({0})")
    ):
        yield spdx_id, f"{title.format(spdx_id)}\n\n{body}"
    yield from _read_license_files()
    yield "Apache-2.0", APACHE_HEADER
    yield "MPL-2.0", _MOZILLA_HEADER
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for acronym, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            yield f"{acronym}-{version}-or-later", _GNU_HEADER.format(
                name=name, version=version.removesuffix(".0")
            )
    for spdx_id in dict(iter_license_names()):
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"


def _read_license_files() -> Iterator[tuple[str, str]]:
    """Yield the texts in ``license_files`` with and without the "how to apply" appendix, which copies often omit."""
    for file in (files(__package__) / "license_files").iterdir():
        if not file.name.endswith(".txt"):
            continue
        spdx_id = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        yield spdx_id, text
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        if end_marker:
            yield spdx_id, terms
            yield spdx_id, terms + end_marker
        if spdx_id == "Apache-2.0":
            yield spdx_id, f"{terms}{end_marker}\n\n{APACHE_HEADER}"
