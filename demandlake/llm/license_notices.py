"""Templates for standard license notices and grants, by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# License names used in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}

# The standard GNU license header, and the conditions shared by both BSD licenses.
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# The grant clause or standard header of each license, as published.
_GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0-or-later": _GNU_HEADER.format("", "2"),
    "GPL-3.0-or-later": _GNU_HEADER.format("", "3"),
    "LGPL-2.1-or-later": _GNU_HEADER.format("Lesser ", "2.1"),
    "LGPL-3.0-or-later": _GNU_HEADER.format("Lesser ", "3"),
    "AGPL-3.0-or-later": _GNU_HEADER.format("Affero ", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# The title at the start of each full license text.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}

# Tags that precede a license identifier in source files and package metadata.
_TAGS = ("SPDX-License-Identifier:", "License:")

TEMPLATES = (
    *(
        LicenseTemplate(license, f"under {name}")
        for license, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(license, text)
        for texts in (_GRANTS, _TITLES)
        for license, text in texts.items()
    ),
    *(
        LicenseTemplate(license, f"{tag} {license}")
        for license in _LICENSE_NAMES | _GRANTS
        for tag in _TAGS
    ),
)

# Adding or removing one of these words, or any number, makes a notice refer to a different license or to none.
DISTINGUISHING_WORDS = frozenset(
    "mit apache bsd isc mozilla mpl gnu gpl lgpl agpl lesser library affero later unlicense cc cc0 by nc nd sa "
    "attribution noncommercial noderivatives noderivs sharealike under no not never neither".split()
)

# Words that negate a notice when they appear just before it in the same sentence. "t" is the last token of "isn't".
NEGATION_WORDS = frozenset(
    "not t cannot never neither nor longer formerly previously".split()
)
