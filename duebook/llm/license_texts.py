"""Built-in license catalogue: full texts of short licenses, standard file headers and one-line notices."""

from collections.abc import Iterator

# Ordered from least to most restrictive.
TERMS = ("permissive", "copyleft", "non-commercial", "proprietary")
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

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
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# SPDX identifier -> (terms, full name, license text or standard header if short enough to inline).
LICENSES = {
    "MIT": ("permissive", "MIT License", _MIT),
    "ISC": ("permissive", "ISC License", _ISC),
    "BSD-2-Clause": ("permissive", "Simplified BSD License", _BSD.format("")),
    "BSD-3-Clause": ("permissive", "New BSD License", _BSD.format(_NO_ENDORSEMENT)),
    "Apache-2.0": ("permissive", "Apache License 2.0", _APACHE_HEADER),
    "CC0-1.0": ("permissive", "CC0 1.0 Universal", None),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International", None),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
        None,
    ),
    "MPL-2.0": ("copyleft", "Mozilla Public License 2.0", _MPL_HEADER),
    "GPL-2.0": ("copyleft", "GNU General Public License 2.0", _GPL_HEADER.format(2)),
    "GPL-3.0": ("copyleft", "GNU General Public License 3.0", _GPL_HEADER.format(3)),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License 3.0", None),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License 3.0", None),
    "CC-BY-NC-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
        None,
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
        None,
    ),
}

# Fragments used to generate one-line notices.
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under")


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(spdx_id, terms, text)`` for every notice and for every license text, with and without a title."""
    yield ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved."
    for spdx_id, (terms, full_name, text) in LICENSES.items():
        names = dict.fromkeys(
            [
                spdx_id,
                full_name,
                spdx_id.removesuffix(".0"),
                full_name.removesuffix(".0"),
            ]
        )
        names |= dict.fromkeys(
            f"{name} License" for name in names if "License" not in name
        )
        names = [*names, *(f"the {name}" for name in names)]
        variants = [
            f"SPDX-License-Identifier: {spdx_id}{suffix}"
            for suffix in ("", "-only", "-or-later")
        ]
        variants += [
            f"{subject} {verb} {name}"
            for subject in _SUBJECTS
            for verb in _VERBS
            for name in names
        ]
        if text:
            variants += [
                f"{title}\n\n{text}"
                for title in ("", *names, f"the {full_name} ({spdx_id})")
            ]
        yield from ((spdx_id, terms, variant) for variant in variants)
