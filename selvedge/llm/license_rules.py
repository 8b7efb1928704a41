"""Known license sentence patterns and the rules that map them to licenses.

Patterns match normalised sentences: lower-cased, with "licence" spelled "license", single spaces between words and
no punctuation except plus signs and the dots in version numbers.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "unknown",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)
UNKNOWN_SENTENCE = "Unknown"

# A sentence containing any of these is license-related, even if it matches no known pattern.
LEGAL_WORDS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "public domain",
    "creative commons",
    "cc by",
    "cc0",
    "gpl",
    "under the terms",
    "released under",
    "endorse",
    "advertising materials",
    "misrepresented",
    "source distribution",
)
GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "published under",
    "available under",
    "provided under",
    "modify it under",
    "governed by",
    "covered by",
    "subject to the terms of",
    "spdx license identifier",
)
# Prefilter keywords: any text matching a pattern below contains one of these, so all other text can be skipped.
CUES = tuple(
    dict.fromkeys(
        (
            *LEGAL_WORDS,
            *GRANT_PHRASES,
            "plainly marked",
            "unencumbered",
            "copy of the gnu",
        )
    )
)
# The only pattern without a cue. It counts only in license-related sentences, so "sooner or later" is ignored.
OR_LATER_QUALIFIER = "OrLater"

# The context that introduces a license name: a grant phrase, a tag or a title.
_GRANT = (
    rf"(?:(?<!not |never |no longer )\b(?:{'|'.join(GRANT_PHRASES)}) .{{0,100}}?"
    r"|^license |^(?:the )?(?=(?:\S+ ){1,4}license(?: version| v?\d| copyright| mit|$)))\b"
)
_VERSION = r"(?: licenses?)?(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| )"
_LICENSE_NAMES = {
    "MIT": r"mit",
    "ISC": r"isc",
    "BSD2": r"bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD3": r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "BSD": r"(?<!clause |simplified |new |modified |revised )bsd(?! \d clause)",
    "Apache": r"apache(?: software)?",
    "Zlib": r"zlib",
    "Boost": r"boost software|bsl",
    "Unlicense": r"unlicense",
    "MPL": r"mozilla public|mpl",
    "EPL": r"eclipse public|epl",
    "GPL": r"(?:gnu |(?<!lesser |library |affero ))(?:general public(?: license gpl)?|gpl)",
    "LGPL": r"(?:gnu )?(?:(?:lesser|library) (?:general public|gpl)|lgpl)",
    "AGPL": r"(?:gnu )?(?:affero (?:general public|gpl)|agpl)",
    "GFDL": r"gnu free documentation|gfdl",
    "CC0": r"cc0|creative commons zero",
}
# Creative Commons license conditions, abbreviated or spelled out, and their valid combinations.
_CC_TERMS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv(?:ative)?s",
    "SA": "sa|share ?alike",
}
_CC_KINDS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}
_CC_NAMES = {
    f"CC-{variant}": "(?:cc|creative commons)"
    + "".join(f" (?:{_CC_TERMS[term]})" for term in variant.split("-"))
    + rf"(?! (?:{'|'.join(_CC_TERMS[term] for term in ('NC', 'ND', 'SA'))})\b)"
    for variant in _CC_KINDS
}

# Sentences that name a license. Each pattern's only capture group is the version, which is appended to the identifier.
LICENSE_NAME_PATTERNS = {
    name: rf"{_GRANT}(?:{pattern})(?:{_VERSION}(\d(?:\.[1-9])?)\b|\b)"
    for name, pattern in (_LICENSE_NAMES | _CC_NAMES).items()
}
# Clauses from license texts and notices, each matched by a distinctive phrase.
LICENSE_CLAUSE_PATTERNS = {
    "MITPermission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MITNotice": r"above copyright notice and this permission notice .{0,40}shall be included",
    "MITAsIs": r"software is provided as is without warranty of any kind",
    "ISCPermission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "ISCAsIs": r"provided as is and .{0,60}disclaims? all warranties",
    "BSDPermission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSDSource": r"redistributions of source code must retain the above copyright notice",
    "BSDBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BSDAdvertising": r"all advertising materials mentioning features or use of this software",
    "BSDEndorsement": r"be used to endorse or promote products derived from this software",
    "BSDAsIs": r"software is provided .{0,100}as is and any express(?:ed)? or implied warranties",
    "ZlibPermission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": r"origin of this software must not be misrepresented",
    "ZlibAltered": r"altered source versions must be plainly marked",
    "ZlibNotice": r"this notice may not be removed or altered from any source distribution",
    "UnlicenseRelease": r"free and unencumbered software released",
    "ApacheCompliance": r"may not use this file except in compliance with the license",
    "ApacheCopy": r"may obtain a copy of the license at",
    "ApacheAsIs": r"distributed on an as is basis without warranties",
    "GNUNoWarranty": r"distributed in the hope that it will be useful but without any warranty",
    "GNUCopy": r"should have received a copy of the gnu",
    "NoLiability": r"in no event (?:shall|will) .{0,100}liable for any",
    "OrLater": r"\bor (?:at your option )?(?:any )?later\b|\d\+",
    "PublicDomain": r"\b(?:dedicated? .{0,40}to|released into|placed in(?:to)?|is in) the public domain",
    "AllRightsReserved": r"\ball rights reserved\b",
    "Copyright": r"\bcopyright (?:c |copyright )?\d{4}",
}


class LicenseRule(NamedTuple):
    license: str
    category: str
    sentences: tuple[str, ...]


def _build_version_rules(name: str, category: str, versions: str) -> list[LicenseRule]:
    """Build one rule per license version, plus one for mentions without a version."""
    versioned = [
        LicenseRule(f"{name}-{version}", category, (name + version.removesuffix(".0"),))
        for version in versions.split()
    ]
    return [*versioned, LicenseRule(name, category, (name,))]


def _build_gnu_rules(name: str, versions: str) -> list[LicenseRule]:
    *versioned, unversioned = _build_version_rules(name, "copyleft", versions)
    or_later = [
        LicenseRule(
            f"{rule.license}-or-later", rule.category, (*rule.sentences, "OrLater")
        )
        for rule in versioned
    ]
    return [*or_later, *versioned, unversioned]


_BSD = ("BSDPermission", "BSDSource", "BSDBinary")
# A rule consumes the sentences it matches, so a longer rule must precede any rule that it contains.
RULES = (
    LicenseRule("MIT", "permissive", ("MITPermission", "MITNotice", "MITAsIs")),
    LicenseRule("MIT-variant", "unknown", ("MITPermission",)),
    LicenseRule("ISC", "permissive", ("ISCPermission", "ISCAsIs")),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD, "BSDAdvertising", "BSDEndorsement", "BSDAsIs"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "BSDEndorsement", "BSDAsIs")),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD, "BSDAsIs")),
    LicenseRule("BSD-variant", "unknown", ("BSDPermission",)),
    LicenseRule(
        "Zlib",
        "permissive",
        ("ZlibPermission", "ZlibOrigin", "ZlibAltered", "ZlibNotice"),
    ),
    LicenseRule("Unlicense", "public-domain", ("UnlicenseRelease", "PublicDomain")),
    LicenseRule("Unlicense", "public-domain", ("Unlicense",)),
    LicenseRule("BSD-2-Clause", "permissive", ("BSD2",)),
    LicenseRule("BSD-3-Clause", "permissive", ("BSD3",)),
    LicenseRule("BSL-1.0", "permissive", ("Boost1",)),
    *(
        LicenseRule(name, "permissive", (name,))
        for name in ("MIT", "ISC", "BSD", "Zlib")
    ),
    *_build_version_rules("Apache", "permissive", "1.1 2.0"),
    *_build_version_rules("MPL", "copyleft", "1.1 2.0"),
    *_build_version_rules("EPL", "copyleft", "1.0 2.0"),
    *_build_gnu_rules("GPL", "1.0 2.0 3.0"),
    *_build_gnu_rules("LGPL", "2.0 2.1 3.0"),
    *_build_gnu_rules("AGPL", "3.0"),
    *_build_gnu_rules("GFDL", "1.1 1.2 1.3"),
    *_build_version_rules("CC0", "public-domain", "1.0"),
    *(
        rule
        for variant, category in _CC_KINDS.items()
        for rule in _build_version_rules(
            f"CC-{variant}", category, "1.0 2.0 2.5 3.0 4.0"
        )
    ),
    LicenseRule("Public-Domain", "public-domain", ("PublicDomain",)),
)
# Open licenses often start with "All rights reserved" too, so this rule applies only when no other rule matches.
FALLBACK_RULE = LicenseRule(
    "All-Rights-Reserved", "proprietary", ("AllRightsReserved",)
)
