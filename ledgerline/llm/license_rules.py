"""Signatures of licences, matched against texts reduced to lower-case words.

A rule has a label, a keyword without which it cannot match, a pattern over single-spaced
words, and a weight: how sure the wording is to put the text under that licence. Rules are in
order of priority. Families with many versions and wordings are spelled out by loops.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    weight: float


# Identifiers that a "SPDX-License-Identifier:" line may name.
SPDX_IDS = (
    "0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0 "
    "BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1 CC-BY-3.0 "
    "CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 "
    "CDDL-1.1 CECILL-2.1 CPL-1.0 ECL-2.0 EFL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 FTL GFDL-1.3-only GFDL-1.3-or-later "
    "GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later HPND ISC LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only "
    "LGPL-3.0-or-later LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 OFL-1.1 OSL-3.0 "
    "PostgreSQL Python-2.0 QPL-1.0 RPL-1.5 SSPL-1.0 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1"
).split()

# Creative Commons elements: code in labels, words in names.
CC_ELEMENTS = {
    "by-nc-sa": "attribution non ?commercial share ?alike", "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
    "by-nc": "attribution non ?commercial", "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?", "by": "attribution",
}
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")
# GNU licences: code, name, versions.
GNU = (
    ("AGPL", "affero general public license", ("3.0", "1.0")),
    ("LGPL", "(?:lesser|library) general public license", ("3.0", "2.1", "2.0")),
    ("GPL", "general public license", ("3.0", "2.0", "1.0")),
    ("GFDL", "free documentation license", ("1.3", "1.2", "1.1")),
)
# Sentences that grant or reserve rights, and names of licences without versions to spell out.
SENTENCES = (
    Rule("MIT", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software", 1.0),
    Rule("ISC", "permission", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    Rule("BSD-4-Clause", "advertising", "all advertising materials mentioning features or use of this software", 1.0),
    Rule("BSD-3-Clause", "endorse", "neither the name of .{1,80} may be used to endorse or promote products", 1.0),
    Rule("BSD-2-Clause", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted", 0.9),
    Rule("Apache-2.0", "apache", "licensed under the apache license version 2 0", 1.0),
    Rule("Apache-1.1", "apache", "apache (?:software )?license version 1 1", 1.0),
    Rule("Apache", "apache", "apache (?:software )?license", 0.7),
    Rule("MPL-2.0", "mozilla", "mozilla public license (?:v|version |v )?2 0", 1.0),
    Rule("MPL-1.1", "mozilla", "mozilla public license (?:v|version |v )?1 1", 1.0),
    Rule("MPL", "mozilla", "mozilla public license", 0.7),
    Rule("EPL-2.0", "eclipse", "eclipse public license (?:v|version |v )?2 0", 1.0),
    Rule("EPL-1.0", "eclipse", "eclipse public license (?:v|version |v )?1 0", 1.0),
    Rule("EPL", "eclipse", "eclipse public license", 0.7),
    Rule("EUPL", "european union", "european union public licen[cs]e", 0.9),
    Rule("CDDL", "common development", "common development and distribution license", 0.9),
    Rule("CPL", "common public", "common public license", 0.8),
    Rule("BSL-1.0", "boost", "boost software license", 0.9),
    Rule("BUSL", "business source", "business source license", 0.9),
    Rule("SSPL", "server side", "server side public license", 0.9),
    Rule("OFL", "open font", "(?:sil )?open font license", 0.9),
    Rule("ODbL", "open database", "open (?:data commons )?(?:open )?database license", 0.9),
    Rule("Artistic", "artistic", "artistic license", 0.8),
    Rule("Zlib", "zlib", "zlib(?: libpng)? license", 0.8),
    Rule("WTFPL", "what the", "do what the .{4} you want to public license", 1.0),
    Rule("Unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 1.0),
    Rule("PSF", "python software", "python software foundation license", 0.9),
    Rule("PostgreSQL", "postgresql", "postgresql licen[cs]e", 0.9),
    Rule("LPPL", "latex project", "latex project public license", 0.9),
    Rule("MIT", "mit", "(?:released|licensed|distributed|available) under (?:the |an )?mit(?: license)?", 1.0),
    Rule("MIT", "mit", "mit license", 0.8),
    Rule("ISC", "isc", "isc license", 0.8),
    Rule("BSD-3-Clause", "bsd", "(?:3 clause|new|modified|revised) bsd license", 0.9),
    Rule("BSD-2-Clause", "bsd", "(?:2 clause|simplified|freebsd) bsd license", 0.9),
    Rule("BSD", "bsd", "bsd(?: style)? license", 0.7),
    Rule("CC0", "cc0", "cc0(?: 1 0)?", 0.9),
    Rule("CC0", "creative commons", "creative commons (?:zero|public domain dedication)", 0.9),
    Rule("public-domain", "public domain", "(?:released|dedicated|placed) (?:in|in ?to|to) the public domain", 0.9),
    Rule("proprietary", "confidential", "proprietary and confidential", 0.9),
    Rule("proprietary", "written permission", "without (?:the )?(?:prior |express )*written permission", 0.7),
    Rule("proprietary", "may not be", "may not be (?:reproduced|copied|redistributed|published|broadcast)", 0.6),
    Rule("all-rights-reserved", "rights reserved", "all rights reserved", 0.6),
)


def _words(name: str) -> str:
    return name.lower().replace("-", " ").replace(".", " ")


def _version(version: str) -> str:
    """``3.0`` may be written without its zero, ``2.1`` may not."""
    major, minor = version.split(".")
    return f"(?:version |v |v)?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


def license_rules() -> Iterator[Rule]:
    """All rules, first in priority first."""
    for name in SPDX_IDS:
        yield Rule(name, "spdx", f"spdx license identifier {_words(name)}", 1.0)
    for code, name, versions in GNU:
        for version in versions:
            named = f"{name} (?:as published by the free software foundation )?(?:either )?{_version(version)}"
            yield Rule(f"{code}-{version}-or-later", "license", f"{named} (?:of the license )?or (?:at your option )?any later", 1.0)
            yield Rule(f"{code}-{version}", "license", named, 1.0)
            yield Rule(f"{code}-{version}", code.lower(), f"(?:gnu )?{code.lower()} {_version(version)}", 0.9)
        yield Rule(code, "license", f"gnu {name}", 0.8)
    for code, name in CC_ELEMENTS.items():
        for version in CC_VERSIONS:
            yield Rule(f"CC-{code.upper()}-{version}", "cc by", f"cc {_words(code)} {_words(version)}", 1.0)
            yield Rule(f"CC-{code.upper()}-{version}", "creative commons", f"creative commons {name} {_words(version)}", 1.0)
        yield Rule(f"CC-{code.upper()}", "cc by", f"cc {_words(code)}", 0.8)
        yield Rule(f"CC-{code.upper()}", "creative commons", f"creative commons {name}", 0.8)
    yield from SENTENCES
