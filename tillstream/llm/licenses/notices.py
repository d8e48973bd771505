"""Default reference notices for licence scanning."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """The standard text of a licence notice and the key phrases that every variant must contain."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that identify a licence family anywhere in a text, mapped to their labels.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# GNU licences as (short name, full name, version).
_GNU_LICENSES = (
    ("gpl", "GNU General Public License", "2"),
    ("gpl", "GNU General Public License", "3"),
    ("lgpl", "GNU Lesser General Public License", "2.1"),
    ("lgpl", "GNU Lesser General Public License", "3"),
    ("agpl", "GNU Affero General Public License", "3"),
)

# Creative Commons licences, mapping short name to full name.
_CREATIVE_COMMONS_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""


def _gnu_notices(short_name: str, name: str, version: str) -> tuple[Notice, Notice]:
    label = f"{short_name}-{float(version)}"
    header = f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name}
        as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
        later version."""
    key_phrases = (name, f"version {version}")
    return Notice(label, header, key_phrases), Notice(
        label, f"under the {name}, version {version}", key_phrases
    )


def _creative_commons_notices(short_name: str, name: str) -> tuple[Notice, Notice]:
    label = f"cc-{short_name}-4.0"
    full_name = f"Creative Commons {name} 4.0"
    return (
        Notice(
            label, f"licensed under a {full_name} International License", (full_name,)
        ),
        Notice(label, f"under CC {short_name} 4.0", (f"CC {short_name} 4.0",)),
    )


# Grant clauses and one-line notices of widely used public licences, with SPDX-style labels.
NOTICES = (
    *(notice for licence in _GNU_LICENSES for notice in _gnu_notices(*licence)),
    *(
        notice
        for names in _CREATIVE_COMMONS_LICENSES.items()
        for notice in _creative_commons_notices(*names)
    ),
    Notice(
        "apache-2.0", "under the Apache License, Version 2.0", ("Apache License", "2.0")
    ),
    Notice(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        ("Apache License", "Version 2.0"),
    ),
    Notice("mit", "under the MIT License", ("MIT License",)),
    Notice(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
        ("Permission is hereby granted, free of charge", "without restriction"),
    ),
    Notice(
        "bsd-2-clause",
        _BSD_TWO_CLAUSES,
        ("source and binary forms", "are permitted", "must retain"),
    ),
    Notice(
        "bsd-3-clause",
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
        ("source and binary forms", "are permitted", "endorse or promote"),
    ),
    Notice(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Notice(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software""",
        ("unencumbered software", "public domain"),
    ),
    Notice("cc0-1.0", "under CC0 1.0 Universal", ("CC0 1.0",)),
    Notice("all-rights-reserved", "All rights reserved", ("All rights reserved",)),
)
