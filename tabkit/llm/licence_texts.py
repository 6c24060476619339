"""Licence texts and notices that the licence scan knows, as (SPDX identifier, text).

Long texts stand in ``licence_files``, each in a file named by its identifier. Notices stand
for a licence that is kept elsewhere.
"""

import re
from importlib.resources import files
from itertools import accumulate, product

_PERMISSIVE_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
"""


def _file_texts() -> list[tuple[str, str]]:
    """The texts in ``licence_files``, also without the advice on their use that follows the terms."""
    found = []
    for file in sorted(files(__package__).joinpath("licence_files").iterdir(), key=lambda x: x.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms = re.match(r"(?s).*\bEND OF TERMS AND CONDITIONS\b", text)
        found += [(name, text)] + ([(name, terms[0]), (name, terms[0].rsplit("END OF", 1)[0])] if terms else [])
    return found


def _without_numbers(text: str) -> str:
    return re.sub(r"(?m)^\d\. ", "", text)


WHOLE_TEXTS = [
    *_file_texts(),
    ("MIT", _MIT_GRANT + _PERMISSIVE_WARRANTY),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        + _ISC_WARRANTY,
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted." + _ISC_WARRANTY,
    ),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_WARRANTY),
    ("BSD-2-Clause", _without_numbers(_BSD_CONDITIONS) + _BSD_WARRANTY),
    ("BSD-3-Clause", _without_numbers(_BSD_CONDITIONS + _BSD_ENDORSEMENT) + _BSD_WARRANTY),
]

#: Names by which notices call a licence.
_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
}
_GNU = [
    ("GPL-1.0", "GNU General Public License", "GPL", ["1"]),
    ("GPL-2.0", "GNU General Public License", "GPL", ["2", "2.0"]),
    ("GPL-3.0", "GNU General Public License", "GPL", ["3", "3.0"]),
    ("LGPL-2.0", "GNU Lesser General Public License", "LGPL", ["2", "2.0"]),
    ("LGPL-2.1", "GNU Lesser General Public License", "LGPL", ["2.1"]),
    ("LGPL-3.0", "GNU Lesser General Public License", "LGPL", ["3", "3.0"]),
    ("AGPL-3.0", "GNU Affero General Public License", "AGPL", ["3", "3.0"]),
]
_CC_PARTS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}


def _all_names() -> list[tuple[str, str]]:
    found = [(name, x) for name, called in _NAMES.items() for x in called]
    for name, full, short, versions in _GNU:
        for v in versions:
            found += [(f"{name}-only", x) for x in (f"{full}, version {v}", f"{full} v{v}", f"{full} {v}", f"{short} v{v}", f"{short} {v}")]
            found += [(f"{name}-or-later", f"{full}, version {v} or {x}") for x in ("later", "any later version")]
    for kind, (version, area) in product(("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), (("4.0", "International"), ("3.0", "Unported"))):
        full = f"Creative Commons {'-'.join(_CC_PARTS[x] for x in kind.split('-'))} {version}"
        names = [f"CC {kind} {version}", full, f"{full} License", f"{full} {area}", f"{full} {area} License"]
        found += [(f"CC-{kind}-{version}", x) for x in names]
    return found


def _gnu_notices() -> list[tuple[str, str]]:
    """The notice of the GNU licences: the grant alone, and with the paragraphs that follow it."""
    found = []
    for name, full, _, versions in _GNU:
        start = f"This program is free software: you can redistribute it and/or modify it under the terms of the {full}"
        by = "as published by the Free Software Foundation"
        warranty = (
            " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
            f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {full} for more details."
        )
        copy = f" You should have received a copy of the {full} along with this program. If not, "
        ends = [
            "",
            warranty,
            f"{warranty}{copy}see <https://www.gnu.org/licenses/>.",
            f"{warranty}{copy}write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
        ]
        for v in versions:
            later = [f"{start} {by}{x} version {v}{y}, or (at your option) any later version." for x in (", either", ",") for y in ("", " of the License")]
            only = [f"{start} {by}, version {v}{x}." for x in ("", " of the License", " only")]
            only += [f"{start} version {v}{x} {by}." for x in ("", " only", ",")] + [f"{start}, version {v}, {by}."]
            found += [(f"{name}-or-later", x + end) for x, end in product(later, ends)]
            found += [(f"{name}-only", x + end) for x, end in product(only, ends)]
    return found


_APACHE_HEADER = [
    'under the Apache License, Version 2.0 (the "License");',
    " you may not use this file except in compliance with the License.",
    " You may obtain a copy of the License at",
    " http://www.apache.org/licenses/LICENSE-2.0",
    " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    " See the License for the specific language governing permissions and limitations under the License.",
]
_APACHE_FOUNDATION = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file "
    "distributed with this work for additional information regarding copyright ownership. "
)
_APACHE_STARTS = [
    "Licensed ",
    "The ASF licenses this file to You ",
    _APACHE_FOUNDATION + "The ASF licenses this file to You ",
]
_ECLIPSE = "This program and the accompanying materials are made available under the terms of the Eclipse Public License "

NOTICES = [
    *((name, f"Licensed under the {called}.") for name, called in _all_names()),
    *_gnu_notices(),
    *(("Apache-2.0", start + x) for start in _APACHE_STARTS for x in accumulate(_APACHE_HEADER)),
    *(
        ("MPL-2.0", x)
        for x in accumulate([
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            " If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        ])
    ),
    *(
        ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file " + x)
        for x in (
            "LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)",
            "LICENSE or copy at http://www.boost.org/LICENSE_1_0.txt)",
        )
    ),
    ("EPL-2.0", _ECLIPSE + "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-2.0", _ECLIPSE + "v. 2.0 which is available at https://www.eclipse.org/legal/epl-2.0."),
    (
        "EPL-1.0",
        _ECLIPSE + "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "MIT",
        "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file or at "
        "https://opensource.org/licenses/MIT.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

LICENCE_TEXTS = [*WHOLE_TEXTS, *NOTICES]

#: All identifiers of the SPDX licence list, one per line in the file.
SPDX_IDENTIFIERS = files(__package__).joinpath("spdx_identifiers.txt").read_text(encoding="utf-8").split()
