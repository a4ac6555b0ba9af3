"""Licence sentence patterns, and the rules that map sentence sequences to licences.

Sentence patterns expect normalised text: lowercase, single spaces, no punctuation except the dot in a
version number, "license" instead of "licence", and no "version" before a number.
"""

GRANTED_UNDER = (
    r"(?:(?:licensed|licenses this file|released|distributed|published|provided|available|shared|modify it)"
    r" (?:to you )?under|governed by)"
)
# Matches an "or" or "and" that adds a second licence to a grant. An identifier may already have replaced the grant.
_ALSO_UNDER = r"(?:or|and)(?<=(?:>|\bunder .{1,60}) (?:or|and))"
_UNDER = (
    rf"\b(?:{GRANTED_UNDER}|{_ALSO_UNDER}|covered by|subject to|^license) "
    r"(?:the terms (?:and conditions )?of )?(?:either (?:of )?|both )?(?:the |an? )?"
)
_GNU_NAMES = {
    "AGPL": "(?:gnu )?(?:affero general public license|agpl)",
    "LGPL": "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "GPL": "(?:gnu )?(?:general public license|gpl)",
}
_GNU_NUMBER = r"(\d(?:\.[1-9])?)(?:\.0)?\b"
_GNU_FILLER = "(?: [al]?gpl)?(?: license)?(?: as published by the free software foundation)?(?: either)?"
_CREATIVE_COMMONS = r"\b(?:cc by|creative commons attribution)"
_CC_VERSION = r"(?: license)? (\d\.\d)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_CC_TERMS = {
    "BY-NC-SA": f" {_NC} {_SA}",
    "BY-NC-ND": f" {_NC} {_ND}",
    "BY-NC": f" {_NC}",
    "BY-SA": f" {_SA}",
    "BY-ND": f" {_ND}",
    "BY": "",
}

# (identifier, pattern) pairs for public licence wording. Earlier patterns take precedence; $1 is the version.
SENTENCE_PATTERNS = (
    (
        "denial",
        r"\b(?:not|never|no longer) (?:be |been )?(?:licensed|released|distributed|available) under.*",
    ),
    (
        "mit-grant",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit-notice",
        "the above copyright notice and this permission notice .{0,40}shall be included in all",
    ),
    (
        "mit-as-is",
        "the software is provided as is without warranty of any kind express or implied",
    ),
    (
        "mit-liability",
        "in no event shall the authors? (?:or copyright holders )?be liable for any claim",
    ),
    (
        "boost-grant",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    ("boost-notice", "the copyright notices in the software and this entire statement"),
    (
        "bsd-grant",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-source",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd-binary",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-advertising",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "bsd-endorsement",
        "be used to endorse or promote products derived from this software without",
    ),
    (
        "bsd-as-is",
        "this software is provided by .{1,120} as is and any express(?:ed)? or implied warranties",
    ),
    (
        "isc-grant",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    ),
    (
        "isc-notice",
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "isc-as-is",
        "the software is provided as is and .{1,60} disclaims? all warranties",
    ),
    (
        "zlib-grant",
        "permission is granted to anyone to use this software for any purpose including commercial",
    ),
    ("zlib-origin", "the origin of this software must not be misrepresented"),
    ("zlib-altered", "altered source versions must be plainly marked as such"),
    (
        "unlicense-grant",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "unlicense-freedom",
        "anyone is free to copy modify publish use compile sell or distribute this software",
    ),
    ("apache-$1", rf"{_UNDER}apache (?:software )?(?:license )?(\d)(?:\.0)?\b(?!\.)"),
    ("apache-2", r"apache license 2\.0 january 2004"),
    (
        "apache-compliance",
        "you may not use this file except in compliance with the license",
    ),
    ("apache-copy", "you may obtain a copy of the license at"),
    ("apache-as-is", "unless required by applicable law or agreed to in writing"),
    (
        "apache-see",
        "see the license for the specific language governing permissions and limitations",
    ),
    *(
        (f"{short}-$1", f"(?:{_UNDER}|^){name}{_GNU_FILLER} {_GNU_NUMBER}")
        for short, name in _GNU_NAMES.items()
    ),
    *(
        (f"{short}-$1", f"{_UNDER}{_GNU_NUMBER} of the {name}")
        for short, name in _GNU_NAMES.items()
    ),
    *(
        (f"{short.lower()}-name", rf"{_UNDER}{name}\b")
        for short, name in _GNU_NAMES.items()
    ),
    ("or-later", r"\bor (?:at your option )?(?:any )?later\b"),
    (
        "gnu-as-is",
        "is distributed in the hope that it will be useful but without any warranty",
    ),
    ("gnu-see", r"see the gnu (?:\w+ )?general public license for more details"),
    (
        "gnu-copy",
        r"you should have received a copy of the gnu (?:\w+ )?general public license",
    ),
    ("MPL-$1", rf"(?:{_UNDER}|^)(?:mozilla public license|mpl) (\d\.\d)"),
    ("EPL-$1", rf"(?:{_UNDER}|^)(?:eclipse public license|epl) (\d\.\d)"),
    (
        "mit-name",
        rf"{_UNDER}mit(?: style)?(?: licenses?\b|$|(?= <))|\b(?:is|are) mit licensed\b",
    ),
    ("mit-name", "^(?:the )?mit license(?: mit)?(?=$| copyright)"),
    ("bsd-$1-name", rf"{_UNDER}(?:bsd (?=\d clause)|(?=\d clause bsd))([234]) clause"),
    ("bsd-3-name", rf"{_UNDER}(?:new|modified|revised) bsd\b"),
    ("bsd-2-name", rf"{_UNDER}simplified bsd\b"),
    ("bsd-name", rf"{_UNDER}bsd(?: style)? licenses?\b"),
    ("isc-name", rf"{_UNDER}isc\b"),
    ("boost-name", rf"{_UNDER}boost software license\b"),
    ("zlib-name", rf"{_UNDER}zlib(?: libpng)? license\b"),
    ("unlicense-name", rf"{_UNDER}unlicense\b"),
    ("cc0-name", rf"{_UNDER}(?:cc0|creative commons (?:cc0|zero))\b|\bcc0 1\.0"),
    *(
        (f"CC-{terms}-$1", f"{_CREATIVE_COMMONS}{pattern}{_CC_VERSION}")
        for terms, pattern in _CC_TERMS.items()
    ),
    (
        "public-domain",
        "(?:released into|dedicated to|placed in(?:to)?|work is in) the public domain",
    ),
    (
        "rights-reserved",
        "all rights reserved|alle rechte vorbehalten|tous droits réservés|derechos reservados",
    ),
    ("no-copying", "unauthori[sz]ed (?:copying|reproduction|use) .{0,80}prohibited"),
    ("copyright", r"\bcopyright (?:c )?\d{4}"),
)

# Licences (by SPDX name where available) and their sentence sequences. A rule consumes the sentences it
# matches, so a licence that extends another must come first. $1 and $2 refer to capture groups in a step.
RULES = (
    (
        "BSD-4-Clause",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"),
    ),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-$1-Clause", (r"bsd-(\d)-name",)),
    ("LicenseRef-BSD-Style", ("bsd-name",)),
    ("BSL-1.0", ("boost-grant", "boost-notice")),
    ("BSL-1.0", ("boost-name",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT-0", ("mit-grant", "mit-as-is", "mit-liability")),
    ("MIT", ("mit-name",)),
    ("ISC", ("isc-grant", "isc-notice")),
    ("0BSD", ("isc-grant", "isc-as-is")),
    ("ISC", ("isc-name",)),
    ("Zlib", ("zlib-grant", "zlib-origin", "zlib-altered")),
    ("Zlib", ("zlib-name",)),
    ("Unlicense", ("unlicense-grant", "unlicense-freedom")),
    ("Unlicense", ("unlicense-name",)),
    ("Apache-$1.0", (r"apache-(\d)",)),
    ("$1-or-later", (r"([AL]?GPL-\d\.\d)", "or-later")),
    ("$1.0-or-later", (r"([AL]?GPL-\d)", "or-later")),
    ("$1-only", (r"([AL]?GPL-\d\.\d)",)),
    ("$1.0-only", (r"([AL]?GPL-\d)",)),
    ("GPL-1.0-or-later", ("gpl-name",)),
    ("LGPL-2.0-or-later", ("lgpl-name",)),
    ("AGPL-3.0-or-later", ("agpl-name",)),
    ("$1", (r"((?:MPL|EPL|CC-BY[A-Z-]*)-\d\.\d)",)),
    ("CC0-1.0", ("cc0-name",)),
    ("LicenseRef-Public-Domain", ("(?:public-domain|unlicense-grant)",)),
    ("LicenseRef-Proprietary", ("no-copying",)),
)
# Many open licences begin with this sentence, so it only applies when no other licence is found.
RESERVED_SENTENCE = "rights-reserved"
RESERVED_LICENSE = "LicenseRef-All-Rights-Reserved"

# Licence categories from least to most restrictive, mapped to patterns for their licence names.
CATEGORIES = {
    "public-domain": "CC0|Unlicense|LicenseRef-Public-Domain",
    "permissive": r"MIT|0?BSD|LicenseRef-BSD|BSL|ISC|Zlib|Apache|CC-BY-\d",
    "weak-copyleft": "LGPL|MPL|EPL",
    "copyleft": "A?GPL|CC-BY-SA",
    "unknown": None,
    "restricted": "CC-BY-N",
    "proprietary": "LicenseRef-(?:Proprietary|All-Rights-Reserved)",
}

# Substrings used as a prefilter. Every known sentence contains at least one.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "permission",
    "warrant",
    "liable",
    "reserv",
    "réservés",
    "vorbehalten",
    "domain",
    "distribut",
    "prohibited",
    "software",
    "source",
    "applicable",
    "commons",
    "under",
    "gpl",
    "mpl ",
    "epl ",
    "apache",
    "clause",
    "cc by",
    "cc-by",
    "cc0",
)
