"""Regex patterns for known license sentences, and rules that map their sequences to licenses.

Patterns match the standard notices of public licenses after normalization: text is lowercased,
punctuation (except dots within numbers) becomes single spaces, and ``licence`` becomes ``license``.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive. A document gets the most restrictive matching category.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "reserved")


class LicenseRule(NamedTuple):
    """``sentences`` is a pattern over consecutive sentence ids; ``?`` marks an optional one."""

    license: str
    category: str
    sentences: str


_LICENSED_UNDER = (
    "(?<!not )(?:licensed|released|distributed|published|available|provided|modify it) under "
    "(?:the terms of )?(?:the |an? )?"
)
_SPDX = "spdx license identifier "
_NAME_PREFIX = f"(?:{_LICENSED_UNDER}|{_SPDX}|^license )"
_VERSION = "(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_CREATIVE_COMMONS = "(?:cc|creative commons)(?: license)? (?:by|attribution)"

# Licenses identified by name in a single sentence: (category, name pattern, known versions).
_LICENSE_FAMILIES = {
    "AGPL": ("copyleft", "(?:gnu )?(?:affero general public license|agpl)", ["3.0"]),
    "LGPL": (
        "copyleft",
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ["2.0", "2.1", "3.0"],
    ),
    "GPL": ("copyleft", "(?:gnu )?(?:general public license|gpl)", ["2.0", "3.0"]),
    "GFDL": (
        "copyleft",
        "(?:gnu )?(?:free documentation license|gfdl)",
        ["1.2", "1.3"],
    ),
    "MPL": ("copyleft", "(?:mozilla public license|mpl)", ["1.1", "2.0"]),
    "EPL": ("copyleft", "(?:eclipse public license|epl)", ["1.0", "2.0"]),
    "Apache": ("permissive", "apache(?: software)?", ["1.1", "2.0"]),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        [],
    ),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)", []),
    "BSD": ("permissive", "bsd", []),
    "MIT": ("permissive", "(?:mit|expat)", []),
    "ISC": ("permissive", "isc", []),
    "CC0": ("public-domain", "(?:cc0|creative commons zero)", ["1.0"]),
    "Unlicense": ("public-domain", "unlicense", []),
}
_CC_ELEMENTS = {
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv\\w*",
    "SA": "sa|share ?alike",
}
_CC_CATEGORIES = {
    ("NC", "ND"): "restricted",
    ("NC", "SA"): "restricted",
    ("NC",): "restricted",
    ("ND",): "restricted",
    ("SA",): "copyleft",
    (): "permissive",
}
_LICENSE_FAMILIES |= {
    "-".join(["CC-BY", *elements]): (
        category,
        " ".join(
            [
                _CREATIVE_COMMONS,
                *(f"(?:{_CC_ELEMENTS[element]})" for element in elements),
            ]
        ),
        ["2.0", "3.0", "4.0"],
    )
    for elements, category in _CC_CATEGORIES.items()
}


def _build_name_rules() -> dict[LicenseRule, str]:
    """Build versioned and unversioned single-sentence rules and patterns for each license."""
    patterns = {}
    for family, (category, name, versions) in _LICENSE_FAMILIES.items():
        for version in versions:
            version_pattern = version.replace(".0", "(?:.0)?").replace(".", r"\.")
            rule = LicenseRule(
                f"{family}-{version}", category, f"names-{family}-{version}"
            )
            patterns[rule] = (
                rf"{_NAME_PREFIX}{name}{_VERSION}{version_pattern}(?![.\w])"
            )
        patterns[LicenseRule(family, category, f"names-{family}")] = (
            rf"{_NAME_PREFIX}{name}\b"
        )
    return patterns


# If several patterns match at the same position in a sentence, the first takes precedence.
SENTENCE_PATTERNS = {
    rule.sentences: pattern for rule, pattern in _build_name_rules().items()
} | {
    "copyright": r"\bcopyright (?:copyright |c )*[0-9]{4}",
    "rights-reserved": (
        "all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados"
    ),
    "or-later": r"(?:any later version|[0-9] or later)\b",
    "public-domain": "(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "unlicense-grant": "this is free and unencumbered software",
    "mpl-notice": r"is subject to the terms of the mozilla public license v(?:ersion)? ?2\.0",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-limits": "see the license for the specific language governing permissions",
    "gnu-details": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu-copy": "you should have received a copy of the gnu",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc-notice": "provided that the above copyright notice and this permission notice appear",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "no-warranty": r"is provided (?:\w+ ){0,8}as is|on an as is basis|without any warranty",
}

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", "bsd-grant bsd-source bsd-binary bsd-advertising"
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd-grant bsd-source bsd-binary bsd-endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary"),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice"),
    LicenseRule("MIT-0", "permissive", "mit-grant no-warranty"),
    LicenseRule("ISC", "permissive", "isc-grant isc-notice"),
    LicenseRule("0BSD", "permissive", "isc-grant no-warranty"),
    LicenseRule("Unlicense", "public-domain", "unlicense-grant public-domain?"),
    LicenseRule("MPL-2.0", "copyleft", "mpl-notice"),
    *(
        LicenseRule(
            f"{rule.license}-or-later", rule.category, f"{rule.sentences} or-later"
        )
        for rule in _build_name_rules()
        if "GPL-" in rule.license
    ),
    *_build_name_rules(),
    LicenseRule("Public-Domain", "public-domain", "public-domain"),
    LicenseRule("All-Rights-Reserved", "reserved", "rights-reserved"),
)
# Optional prefix for every rule. These sentences are consumed as part of the license they precede.
PREAMBLE = "copyright? rights-reserved?"

# Prefilter: every known sentence contains one of these, so texts and sentences with none are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "released",
    "distribut",
    "published",
    "available",
    "modify",
    "copyright",
    "©",
    "reserv",
    "réservés",
    "vorbehalten",
    "later",
    "domain",
    "software",
    "permission",
    "provided",
    "basis",
    "warrant",
    "received",
)
# A sentence that matches this and no known pattern is reported as unknown.
LEGAL_TERMS_PATTERN = (
    r"\b(?:license[ds]?|copyright(?:ed)?|redistribut\w+|warrant(?:y|ies))\b"
)
