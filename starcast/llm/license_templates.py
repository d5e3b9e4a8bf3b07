"""Names and standard notices used to detect public licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern that identifies a license, with key phrases in square brackets.

    Key phrases must match verbatim. If there are no brackets, the entire text is one key phrase.
    """

    label: str
    text: str


LICENSE_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

_OTHER_NAMES = (
    Template("mit", "MIT Licence"),
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd", "BSD License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of the notices that these licenses ask users to reproduce.
_NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    Template(
        "apache",
        "Licensed under the [Apache] License, Version 2.0 (the License); you may not use this file "
        "[except in compliance with] the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        "This program is [free software]: you can redistribute it and/or modify it under the terms "
        "of the [GNU General Public] License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with "
        "or without fee] is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Template(
        "zlib",
        "[Permission is granted to anyone] to use this software for any purpose, including "
        "commercial applications, and to alter it and [redistribute it freely]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
)

# SPDX short identifiers.
_SPDX = {
    "mit": ("MIT",),
    "apache": ("Apache",),
    "gpl": ("GPL",),
    "lgpl": ("LGPL",),
    "agpl": ("AGPL",),
    "mpl": ("MPL",),
    "bsd": ("BSD", "0BSD"),
    "isc": ("ISC",),
    "unlicense": ("Unlicense",),
}

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    *LICENSE_NAMES,
    *_OTHER_NAMES,
    *_NOTICES,
    *(
        Template(label, f"SPDX-License-Identifier: {identifier}")
        for label, identifiers in _SPDX.items()
        for identifier in identifiers
    ),
    *(
        Template(f"cc-{short_name.lower()}", f"{name} {version}")
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
        for version in ("2.0", "3.0", "4.0")
    ),
)
