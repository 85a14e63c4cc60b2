"""Default licence texts and notices for the licence scanner, labelled by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a licence. ``terms`` is its category, such as permissive or copyleft."""

    license: str
    terms: str
    text: str


# Standard licence texts and file headers.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:"""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0."""
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# Format strings for one-line licence notices.
_NOTICES = ("Licensed under the {name}", "This work is licensed under the {name}")

# Each entry is (SPDX identifier, licence category, names, long-form texts).
_SINGLE_LICENSES = (
    ("MIT", "permissive", ["MIT License", "MIT"], [_MIT_GRANT]),
    ("ISC", "permissive", ["ISC License"], [_ISC_GRANT]),
    ("BSD-2-Clause", "permissive", ["BSD 2-Clause License"], [_BSD_GRANT]),
    ("BSD-3-Clause", "permissive", ["BSD 3-Clause License"], [_BSD_ENDORSEMENT]),
    (
        "Apache-2.0",
        "permissive",
        ["Apache License, Version 2.0", "Apache 2.0"],
        [_APACHE_HEADER],
    ),
    (
        "MPL-2.0",
        "copyleft",
        ["Mozilla Public License 2.0", "MPL 2.0"],
        [_MOZILLA_HEADER],
    ),
    ("Unlicense", "public-domain", ["Unlicense"], [_UNLICENSE_GRANT]),
    ("CC0-1.0", "public-domain", ["CC0 1.0 Universal", "CC0"], []),
)
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)


def _iter_licenses() -> Iterator[tuple[str, str, list[str], list[str]]]:
    yield from _SINGLE_LICENSES
    for short_name, name, versions in _GNU_LICENSES:
        for version in versions:
            names = [
                f"{alias} {version}"
                for alias in (name, short_name, f"GNU {short_name}")
            ]
            header = _GNU_HEADER.format(name=name, version=version)
            yield f"{short_name}-{version}", "copyleft", names, [header]
    for code, name, terms in _CREATIVE_COMMONS:
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            names = [
                f"CC {code} {version}",
                f"Creative Commons {name} {version} {scope} License",
            ]
            yield f"CC-{code}-{version}", terms, names, []


def _templates() -> Iterator[Template]:
    yield Template(
        "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."
    )
    for license_id, terms, names, license_texts in _iter_licenses():
        notices = [notice.format(name=name) for notice in _NOTICES for name in names]
        for text in (
            *notices,
            f"SPDX-License-Identifier: {license_id}",
            *license_texts,
        ):
            yield Template(license_id, terms, text)


TEMPLATES = tuple(_templates())
