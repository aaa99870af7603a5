"""Standard texts and notices of common licences, labelled with their SPDX identifiers."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
RESERVED = "reserved"

# Ordered from least to most restrictive. Restricted licences forbid commercial use or derivatives.
TERMS = (PERMISSIVE, COPYLEFT, RESTRICTED, RESERVED)


class Template(NamedTuple):
    """A reference text or notice used to detect a licence."""

    license: str
    terms: str
    text: str


# Format strings for one-line notices; the placeholder is the licence name.
_NOTICES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
)
_SUBJECTS = ("", "This work is ", "This software is ")

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version.
"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# SPDX identifier, terms, name and standard text of the standalone licences.
_SINGLE_LICENSES = (
    ("MIT", PERMISSIVE, "the MIT License", _MIT),
    ("ISC", PERMISSIVE, "the ISC License", _ISC),
    ("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License", _BSD.format("")),
    (
        "BSD-3-Clause",
        PERMISSIVE,
        "the BSD 3-Clause License",
        _BSD.format(_BSD_THIRD_CLAUSE),
    ),
    ("Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0", _APACHE_HEADER),
    ("MPL-2.0", COPYLEFT, "the Mozilla Public License, Version 2.0", _MOZILLA_HEADER),
)

# Identifier, name and versions of the GNU licences.
_GNU_LICENSES = (
    ("GPL", "the GNU General Public License", ("2", "3")),
    ("LGPL", "the GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "the GNU Affero General Public License", ("3",)),
)

# Abbreviation, terms and name of the Creative Commons licences, and their versions.
_CREATIVE_COMMONS = (
    ("BY", PERMISSIVE, "Attribution"),
    ("BY-SA", COPYLEFT, "Attribution-ShareAlike"),
    ("BY-ND", RESTRICTED, "Attribution-NoDerivatives"),
    ("BY-NC", RESTRICTED, "Attribution-NonCommercial"),
    ("BY-NC-SA", RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", RESTRICTED, "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def standard_templates() -> list[Template]:
    """Return the full texts, file headers, one-line notices and SPDX tags of common licences."""
    templates = [
        Template("LicenseRef-All-Rights-Reserved", RESERVED, "All rights reserved"),
        Template("Unlicense", PERMISSIVE, _UNLICENSE),
        *_build_notice_templates("CC0-1.0", PERMISSIVE, "CC0 1.0"),
    ]
    for spdx_id, terms, name, text in _SINGLE_LICENSES:
        templates += [
            Template(spdx_id, terms, text),
            *_build_notice_templates(spdx_id, terms, name),
        ]
    for family, name, versions in _GNU_LICENSES:
        for version in versions:
            spdx_id = f"{family}-{float(version)}"
            templates.append(
                Template(spdx_id, COPYLEFT, _GNU_HEADER.format(name, version))
            )
            templates += _build_notice_templates(
                spdx_id, COPYLEFT, f"{name}, version {version}"
            )
    for abbrev, terms, name in _CREATIVE_COMMONS:
        for version, jurisdiction in _CREATIVE_COMMONS_VERSIONS.items():
            full_name = f"a Creative Commons {name} {version} {jurisdiction} License"
            templates += _build_notice_templates(
                f"CC-{abbrev}-{version}", terms, f"CC {abbrev} {version}", full_name
            )
    return templates


def _build_notice_templates(spdx_id: str, terms: str, *names: str) -> list[Template]:
    notices = [notice.format(name) for name in names for notice in _NOTICES]
    texts = [subject + notice for notice in notices for subject in _SUBJECTS]
    texts.append(f"SPDX-License-Identifier: {spdx_id}")
    return [Template(spdx_id, terms, text) for text in texts]
