"""Templates for the grant clauses and notices of common licences."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


@dataclass(frozen=True)
class LicenseTemplate:
    """Licence text to search for. A match must include all `key_words`, which distinguish similarly worded licences."""

    license: str
    category: str
    text: str
    key_words: str


# Each entry is (SPDX identifier, category, {alias: key words}).
_LICENSE_NAMES = (
    ("MIT", "permissive", {"the MIT License": "MIT"}),
    ("ISC", "permissive", {"the ISC License": "ISC"}),
    ("BSD-2-Clause", "permissive", {"the BSD 2-Clause License": "BSD 2"}),
    ("BSD-3-Clause", "permissive", {"the BSD 3-Clause License": "BSD 3"}),
    (
        "Apache-2.0",
        "permissive",
        {
            "the Apache License, Version 2.0": "Apache 2",
            "the Apache 2.0 License": "Apache 2",
        },
    ),
    ("MPL-2.0", "copyleft", {"the Mozilla Public License, version 2.0": "Mozilla 2"}),
    (
        "GPL-2.0",
        "copyleft",
        {"the GNU General Public License, version 2": "GNU 2", "the GPLv2": "GPLv2"},
    ),
    (
        "GPL-3.0",
        "copyleft",
        {"the GNU General Public License, version 3": "GNU 3", "the GPLv3": "GPLv3"},
    ),
    (
        "LGPL-2.1",
        "copyleft",
        {"the GNU Lesser General Public License, version 2.1": "Lesser 2.1"},
    ),
    (
        "LGPL-3.0",
        "copyleft",
        {"the GNU Lesser General Public License, version 3": "Lesser 3"},
    ),
    (
        "AGPL-3.0",
        "copyleft",
        {"the GNU Affero General Public License, version 3": "Affero"},
    ),
    ("CC0-1.0", "public_domain", {"CC0 1.0": "CC0"}),
)

# Creative Commons 4.0 licences as (code, full name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)

# Grant clauses from the published licence texts and standard headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as
published by the Free Software Foundation, either version {version} of the License"""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""


def _build_notice_templates(
    spdx_id: str, category: str, aliases: dict[str, str]
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(
            spdx_id, category, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}"
        ),
        *(
            LicenseTemplate(spdx_id, category, f"under {alias}", key_words)
            for alias, key_words in aliases.items()
        ),
    ]


def _build_creative_commons_templates(
    code: str, name: str, category: str
) -> list[LicenseTemplate]:
    aliases = {
        f"CC {code} 4.0": f"CC {code} 4",
        f"a Creative Commons {name} 4.0 International License": f"{name} 4",
    }
    return _build_notice_templates(f"CC-{code}-4.0", category, aliases)


def _build_gnu_header_template(
    spdx_id: str, kind: str, version: str
) -> LicenseTemplate:
    return LicenseTemplate(
        spdx_id,
        "copyleft",
        _GNU.format(kind=kind, version=version),
        f"GNU {kind} {version}",
    )


TEMPLATES = (
    *(template for row in _LICENSE_NAMES for template in _build_notice_templates(*row)),
    *(
        template
        for row in _CREATIVE_COMMONS
        for template in _build_creative_commons_templates(*row)
    ),
    LicenseTemplate("MIT", "permissive", _MIT, "granted software"),
    LicenseTemplate("ISC", "permissive", _ISC, "granted fee"),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_2, "redistributions"),
    LicenseTemplate("BSD-3-Clause", "permissive", _BSD_3, "redistributions endorse"),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE, "Apache"),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA, "Mozilla"),
    LicenseTemplate("Unlicense", "public_domain", _UNLICENSE, "unencumbered"),
    _build_gnu_header_template("GPL-2.0", "General", "2"),
    _build_gnu_header_template("GPL-3.0", "General", "3"),
    _build_gnu_header_template("LGPL-2.1", "Lesser General", "2.1"),
    _build_gnu_header_template("LGPL-3.0", "Lesser General", "3"),
    _build_gnu_header_template("AGPL-3.0", "Affero General", "3"),
    LicenseTemplate(
        "All-Rights-Reserved", "reserved", "All rights reserved", "rights reserved"
    ),
)
