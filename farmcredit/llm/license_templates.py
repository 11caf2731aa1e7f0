"""Text templates for common licenses and license notices, labelled with their SPDX ids."""

from dataclasses import dataclass

# License categories, ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license or its notice."""

    license: str
    category: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_LICENSES = (
    ("GPL", "General", "2.0"),
    ("GPL", "General", "3.0"),
    ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3.0"),
    ("AGPL", "Affero General", "3.0"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("MIT", "permissive", "under the MIT License"),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("ISC", "permissive", "under the ISC License"),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
    LicenseTemplate("BSD-2-Clause", "permissive", "under the BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("BSD-3-Clause", "permissive", "under the BSD 3-Clause License"),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE),
    LicenseTemplate(
        "Apache-2.0", "permissive", "under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "MPL-2.0", "copyleft", "under the Mozilla Public License, Version 2.0"
    ),
    *(
        LicenseTemplate(
            f"{family}-{version}",
            "copyleft",
            template.format(name=name, version=version),
        )
        for family, name, version in _GNU_LICENSES
        for template in (_GNU, "under the GNU {name} Public License, version {version}")
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", category, text)
        for code, name, category in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for text in (
            f"licensed under CC {code} {version}",
            f"under a Creative Commons {name} {version}",
        )
    ),
    LicenseTemplate("CC0-1.0", "public_domain", "under CC0 1.0 Universal"),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    ),
)

# Text around these keywords is a match candidate. Every template has a keyword at least every 300 characters.
LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]e|copyright|reserved|permi(?:t|ssion)|redistribut|restriction|disclaimer"
    r"|creative\s+commons|public\s+domain|cc[\s-]by|cc0"
)

# Adding or removing any of these words changes which license a text refers to.
DISTINGUISHING_WORDS = frozenset(
    """not no neither nor never mit isc bsd apache mozilla gnu lesser affero cc
    sa nc nd attribution sharealike noncommercial noderivatives share commercial derivatives noderivs""".split()
)
