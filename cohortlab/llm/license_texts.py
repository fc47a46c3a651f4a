"""License names and notices that the license scan looks for."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

#: Phrases that name a license, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Creative Commons licenses by label, with their written names.
COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_VERSIONS = ("4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic", "1.0 Generic")

#: GNU licenses by label, with their names.
GNU = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}

#: Other standard notices that files carry (label, text).
_PLAIN_NOTICES = (
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or "
            "neighboring rights to this work"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
            "If a copy of the MPL was not distributed with this file, You can obtain one at "
            "https://mozilla.org/MPL/2.0/."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
               "this file except in compliance with the License. You may obtain a copy of the "
               "License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
               "law or agreed to in writing, software distributed under the License is distributed "
               "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express "
               "or implied. See the License for the specific language governing permissions and "
               "limitations under the License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in "
            "all copies or substantial portions of the Software."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met: Redistributions of source "
            "code must retain the above copyright notice, this list of conditions and the following "
            "disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
            "this list of conditions and the following disclaimer in the documentation and/or other "
            "materials provided with the distribution."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
)


class Notice(NamedTuple):
    """A notice to look for; where it has a ``name``, the name must stand there without a word in between."""

    label: str
    text: str
    name: str = ""


def _commons_notices() -> Iterator[Notice]:
    for label, title in COMMONS.items():
        for version in COMMONS_VERSIONS:
            yield Notice(label, f"licensed under the Creative Commons {title} {version} License",
                         f"{title} {version.split()[0]}")
            code = f"{label.replace('cc-', 'CC ').upper()} {version.split()[0]}"
            yield Notice(label, f"Licensed under {code}", code)


def _gnu_notices() -> Iterator[Notice]:
    for label, name in GNU.items():
        yield Notice(label, f"This program is free software: you can redistribute it and/or modify it under the terms "
                     f"of the {name} as published by the Free Software Foundation, either "
                     "version 3 of the License, or (at your option) any later version. This program is "
                     "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
                     "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
                     f"{name} for more details.", name)


#: All notices.
NOTICES = (*_commons_notices(), *_gnu_notices(), *(Notice(*n) for n in _PLAIN_NOTICES))
