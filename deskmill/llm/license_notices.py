"""Standard notice templates for common licenses, as (SPDX identifier, template text) pairs.

Short licenses are included in full; long ones are represented by their titles and standard headers. Double braces mark
key phrases that distinguish related licenses whose text differs only in a clause, name or version.
"""

_CREATIVE_COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC": ("Attribution-NonCommercial",),
    "BY-NC-SA": (
        "Attribution-NonCommercial-ShareAlike",
        "Attribution-NonCommercial-Share Alike",
    ),
    "BY-NC-ND": (
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ),
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_GNU = {
    "GPL-2.0": ("GNU General Public License", "version 2"),
    "GPL-3.0": ("GNU General Public License", "version 3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "version 3"),
    "AGPL-3.0": ("GNU Affero General Public License", "version 3"),
}
# The license title, and the standard header's grant with and without the "or later version" option.
_GNU_TEMPLATES = (
    "%s, %s",
    "under the terms of the {{%s}} as published by the Free Software Foundation, either {{%s}} of the License",
    "under the terms of the {{%s}} as published by the Free Software Foundation, {{%s}}",
)

# The BSD variants differ in the clauses between clause 2 and the disclaimer.
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided %s BY THE
COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
_NO_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
{{endorse or promote}} products derived from this software without specific prior written permission. THIS SOFTWARE IS
PROVIDED"""
_ADVERTISING_CLAUSE = """All {{advertising materials}} mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""
_BSD_CLAUSES = {
    "BSD-2-Clause": "{{with the distribution. THIS SOFTWARE IS PROVIDED}}",
    "BSD-3-Clause": "{{with the distribution}}. 3. " + _NO_ENDORSEMENT_CLAUSE,
    "BSD-4-Clause": "with the distribution. 3. "
    + _ADVERTISING_CLAUSE
    + " 4. "
    + _NO_ENDORSEMENT_CLAUSE,
}
# Zero-clause BSD is ISC without the attribution condition.
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is %s IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_ISC_CONDITION = """{{hereby granted, provided that}} the above copyright notice and this permission notice appear in
all copies. THE SOFTWARE"""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution."""
_APACHE_DISCLAIMER = """Unless required by applicable law or agreed to in writing, software distributed under the
License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_SOFTWARE_LICENSES = (
    ("0BSD", _ISC % "{{hereby granted. THE SOFTWARE}}"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", _APACHE_DISCLAIMER),
    *((spdx_id, _BSD % clauses) for spdx_id, clauses in _BSD_CLAUSES.items()),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    *(
        (spdx_id, template % title)
        for spdx_id, title in _GNU.items()
        for template in _GNU_TEMPLATES
    ),
    ("ISC", _ISC % _ISC_CONDITION),
    ("MIT", "under the MIT License"),
    ("MIT", _MIT),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("Zlib", _ZLIB),
)


def _build_creative_commons_templates(terms: str, version: str) -> list[str]:
    names = (
        f"{name}{suffix}"
        for name in _CREATIVE_COMMONS[terms]
        for suffix in ("", " License")
    )
    full_titles = ("Creative Commons {{%s %s}}" % (name, version) for name in names)
    return [
        f"CC {terms} {version}",
        f"creativecommons.org/licenses/{terms}/{version}",
        *full_titles,
    ]


NOTICES = (
    *_SOFTWARE_LICENSES,
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict(_SOFTWARE_LICENSES)
    ),
    *(
        (f"CC-{terms}-{version}", template)
        for terms in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
        for template in _build_creative_commons_templates(terms, version)
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
