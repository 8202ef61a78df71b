"""Default templates for the license scan: full license texts, standard headers, SPDX tags and common names.

The long texts are stored verbatim in `license_texts`, named by SPDX identifier. They are reference data for matching
and do not define this library's license terms.
"""

from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a `license`, with the license's category (`kind`)."""

    license: str
    kind: str
    text: str


# SPDX identifiers grouped by license kind.
_SPDX_IDS_BY_KIND = {
    "permissive": "Apache-2.0 Artistic-1.0-Perl Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 ISC MIT MIT-0 Zlib",
    "copyleft": "AGPL-3.0 EPL-1.0 EPL-2.0 GFDL-1.2 GFDL-1.3 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0",
    "public-domain": "CC0-1.0 Unlicense",
}
_SPDX_KINDS = {
    spdx_id: kind
    for kind, spdx_ids in _SPDX_IDS_BY_KIND.items()
    for spdx_id in spdx_ids.split()
}
# Notices without a version are reported under their license family.
_FAMILY_KINDS = {
    "AGPL": "copyleft",
    "BSD": "permissive",
    "GPL": "copyleft",
    "LGPL": "copyleft",
}
_LICENSE_KINDS = _SPDX_KINDS | _FAMILY_KINDS | {"All-Rights-Reserved": "proprietary"}

# Phrases commonly used to name a license in short notices.
_LICENSE_NAMES = (
    ("AGPL", "GNU Affero General Public License"),
    ("AGPL-3.0", "Affero General Public License, version 3"),
    ("All-Rights-Reserved", "All rights reserved"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD", "under the BSD License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL", "the GNU General Public License as published by"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL", "GNU Lesser General Public License"),
    ("LGPL-3.0", "Lesser General Public License, version 3"),
    ("MIT", "under the MIT License"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Clauses used to build the short license texts.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction"""
_MIT_TERMS = """including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_BSD_GRANT = """All rights reserved. Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:"""
_BSD_CONDITIONS = """1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Standard file headers. The GNU header ends before the postal address or URL, which varies within a version.
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {title} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
_GNU_TITLES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

# Creative Commons license elements, their valid combinations, and versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


@cache
def default_templates() -> tuple[LicenseTemplate, ...]:
    variants = [
        *_full_license_texts(),
        *_license_headers(),
        *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _SPDX_KINDS),
        *_LICENSE_NAMES,
    ]
    return (
        *(LicenseTemplate(name, _LICENSE_KINDS[name], text) for name, text in variants),
        *_creative_commons_templates(),
    )


def _full_license_texts() -> Iterator[tuple[str, str]]:
    for file in sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda file: file.name
    ):
        yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
    yield "MIT", f"{_MIT_GRANT}, {_MIT_TERMS}"
    yield "BSD-2-Clause", f"{_BSD_GRANT} {_BSD_CONDITIONS} {_BSD_DISCLAIMER}"
    yield "BSD-3-Clause", f"{_BSD_GRANT} {_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"


def _license_headers() -> Iterator[tuple[str, str]]:
    yield from {
        "Apache-2.0": _APACHE_HEADER,
        "BSD": _BSD_GRANT,
        "ISC": _ISC_GRANT,
        "MIT": _MIT_GRANT,
    }.items()
    for spdx_id, (title, version) in _GNU_TITLES.items():
        yield spdx_id, _GNU_HEADER.format(title=title, version=version)


def _creative_commons_templates() -> Iterator[LicenseTemplate]:
    """Yield templates for the short code, full name and URL of each Creative Commons license."""
    for code in _CC_CODES:
        kind_by_element = {
            "NC": "non-commercial",
            "ND": "no-derivatives",
            "SA": "copyleft",
            "BY": "permissive",
        }
        kind = next(
            kind for element, kind in kind_by_element.items() if element in code
        )
        title = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
        for version in _CC_VERSIONS:
            full_name = (
                title
                if version == "4.0"
                else title.replace("NoDerivatives", "NoDerivs")
            )
            for prefix in (
                f"CC {code} ",
                f"Creative Commons {full_name} ",
                f"creativecommons.org/licenses/{code}/",
            ):
                yield LicenseTemplate(f"CC-{code}-{version}", kind, prefix + version)
