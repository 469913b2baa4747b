"""Built-in catalogue for licence detection: full texts of short licences, and standard notices.

The texts use each licence's published wording, with copyright lines removed.
"""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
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
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GPL_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Licence texts keyed by SPDX identifier.
LICENCE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
    "GPL-2.0-or-later": _GPL_GRANT.format(version=2),
    "GPL-3.0-or-later": _GPL_GRANT.format(version=3),
    "MPL-2.0": _MPL_HEADER,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Digests of the canonicalised published texts of licences too long to include here. A second entry covers the text
# without its "how to apply" appendix. These must be regenerated if the canonical form changes.
LONG_LICENCE_DIGESTS = [
    ("Apache-2.0", "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2"),
    ("Apache-2.0", "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe"),
    (
        "Artistic-1.0-Perl",
        "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49",
    ),
    ("CC0-1.0", "39d45f9c62b038145006a228a201a41f601ba17dc8b3133443fa291466ba1913"),
    (
        "GFDL-1.2-only",
        "11b443626816c538e555b7fb60eaba9f2a83a9ecb67ad4a1663e07c118b8e550",
    ),
    (
        "GFDL-1.3-only",
        "cc84a6c6a2b84e8cde0619ed37d987e1a9b39e53ddcaf34f4735e2138dfe6e4a",
    ),
    (
        "GPL-1.0-only",
        "c306b3615801c36b1db5bea9ea7a151745b51407263b2ad066cec7e2dcf13f6b",
    ),
    (
        "GPL-1.0-only",
        "0460830f1601ab5f615dd93818221b48820590af661686bdf540c70fe3d696a4",
    ),
    (
        "GPL-2.0-only",
        "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b",
    ),
    (
        "GPL-2.0-only",
        "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39",
    ),
    (
        "GPL-3.0-only",
        "819b06c3996f37850917e7a4bd9811c4ff2e4e1b9fa0722a8cfb495eab6588cf",
    ),
    (
        "GPL-3.0-only",
        "8c24ccf35998bd73317aa0801f6e6cbd865514baf55f246a48a8e890d1abc3d1",
    ),
    (
        "LGPL-2.0-only",
        "62c306bba7828a02209a0800a2da19ae063811f86f71a2638a0ef1d8b335004f",
    ),
    (
        "LGPL-2.0-only",
        "2894b2cb46a2c83844eec54a57337498c55bc0779fe2dbdd14bc94a567a3c32e",
    ),
    (
        "LGPL-2.1-only",
        "b62d04c0ab535d82cb96aefa3f4237155d798a1f839aca5ae98ba49f03f3bc7b",
    ),
    (
        "LGPL-2.1-only",
        "303c35384a2d8ff561e8480f4d8bc87bd79ea2d92d62ba0b24d22e2c1f88f1e3",
    ),
    (
        "LGPL-3.0-only",
        "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    ),
    ("MPL-1.1", "661007e231ca5b302d4c3ee263967beb6a810bf9cb12a246d2d15ac0c31860b5"),
    ("MPL-2.0", "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b"),
]

# Creative Commons licence elements, with their valid combinations and versions.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}
# GNU licences as (short name, full name, version).
_GNU_LICENCES = (
    ("GPL", "General Public License", "2.0"),
    ("GPL", "General Public License", "3.0"),
    ("LGPL", "Lesser General Public License", "2.1"),
    ("LGPL", "Lesser General Public License", "3.0"),
    ("AGPL", "Affero General Public License", "3.0"),
)
# Licence names as they appear in prose, keyed by SPDX identifier.
LICENCE_NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "BSD-2-Clause": ["BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
    **{
        f"{short_name}-{version}-only": [
            template.format(version_label)
            for template in (
                f"GNU {full_name}, version {{}}",
                f"GNU {full_name} v{{}}",
                f"{short_name}v{{}}",
                f"{short_name} {{}}",
            )
            for version_label in (version, version.removesuffix(".0"))
        ]
        for short_name, full_name, version in _GNU_LICENCES
    },
    **{
        f"CC-{kind}-{version}": [
            f"CC {kind} {version}",
            f"Creative Commons {'-'.join(map(_CC_TERMS.get, kind.split('-')))} {version} {jurisdiction}",
        ]
        for kind in _CC_KINDS
        for version, jurisdiction in _CC_VERSIONS.items()
    },
}
# Phrases that precede the licence name in a one-line notice.
NOTICE_PREFIXES = [
    f"{subject}{verb} under {article}"
    for subject in ("", "This work is ", "This project is ")
    for verb in ("licensed", "released", "distributed")
    for article in ("", "the ", "a ")
]


def build_licence_texts() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs for all licence texts (with and without titles), notices and SPDX tags."""
    aliases = [
        (licence, name + suffix)
        for licence, names in LICENCE_NAMES.items()
        for name in names
        for suffix in ("", " License")
    ]
    titles = [
        (licence, article + name)
        for licence, name in aliases
        if licence in LICENCE_TEXTS
        for article in ("", "The ")
    ]
    return [
        *LICENCE_TEXTS.items(),
        *(
            (licence, f"{title}\n{LICENCE_TEXTS[licence]}")
            for licence, title in [*titles, ("MIT", "The MIT License (MIT)")]
        ),
        *(
            (licence, prefix + name)
            for licence, name in aliases
            for prefix in NOTICE_PREFIXES
        ),
        *(
            (licence, f"SPDX-License-Identifier: {licence}")
            for licence in LICENCE_TEXTS | LICENCE_NAMES
        ),
    ]
