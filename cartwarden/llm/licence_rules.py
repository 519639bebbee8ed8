"""Sentence patterns and matching rules for licence detection.

Patterns are regular expressions over normalised sentences: lowercase words and numbers without punctuation, so
"Version 2.0" becomes "version 2 0". The wording comes from the published licences and their standard notices,
and licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive for reuse.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)


class Rule(NamedTuple):
    """An ordered sequence of sentence ids that identifies a licence. Ids ending in "?" are optional."""

    licence: str
    form: str
    sentences: tuple[str, ...]


class Licence(NamedTuple):
    category: str
    name: str


def _word_gap_pattern(max_words: int) -> str:
    """Build a pattern matching up to `max_words` arbitrary words, such as the name of a copyright holder."""
    return rf"(?:\w+ ){{0,{max_words}}}?"


_VERSION_PATTERN = r"(?:version |v |v)?"
_OR_LATER_PATTERN = "or (?:at your option )?(?:any )?later(?: version)?"
_GNU_FAMILIES = {
    "GPL": ("general", ("2.0", "3.0")),
    "LGPL": ("(?:lesser|library) general", ("2.0", "2.1", "3.0")),
    "AGPL": ("affero general", ("3.0",)),
}
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|noncommercial|non commercial)",
    "ND": "(?:nd|noderivs|noderivatives|no derivatives)",
    "SA": "(?:sa|sharealike|share alike)",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}

# Matches the start of a sentence that simply names a licence. Such a sentence uses the licence id as its sentence id.
STATEMENT_PATTERN = (
    rf"(?:(?:this|the|all|content|text|code) {_word_gap_pattern(5)}(?:is|are) )?"
    r"(?:licensed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
    r"|spdx license identifier |license "
)

LICENCES = {
    "MIT": Licence("permissive", "mit"),
    "ISC": Licence("permissive", "isc"),
    "Zlib": Licence("permissive", "zlib"),
    "Apache-2.0": Licence(
        "permissive",
        rf"apache (?:software )?(?:license )?{_VERSION_PATTERN}2(?: 0)?(?: the license)?",
    ),
    "BSD-2-Clause": Licence("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": Licence(
        "permissive", "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd"
    ),
    "BSL-1.0": Licence(
        "permissive", rf"(?:bsl|boost software license) {_VERSION_PATTERN}1 0"
    ),
    "MPL-2.0": Licence(
        "copyleft", rf"(?:mpl|mozilla public license) {_VERSION_PATTERN}2(?: 0)?"
    ),
    "EPL-2.0": Licence(
        "copyleft", rf"(?:epl|eclipse public license) {_VERSION_PATTERN}2(?: 0)?"
    ),
    "Unlicense": Licence("public-domain", "unlicense"),
    "CC0-1.0": Licence(
        "public-domain", "(?:creative commons )?(?:cc0|zero)(?: 1 0)?(?: universal)?"
    ),
    "LicenseRef-All-Rights-Reserved": Licence("proprietary", "proprietary"),
}

SENTENCE_PATTERNS = {
    "rights-reserved": rf"(?:copyright {_word_gap_pattern(12)})?all rights reserved",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    rf"associated documentation files {_word_gap_pattern(60)}subject to the following conditions",
    "mit-keep-notice": rf"the above copyright notice and this permission notice {_word_gap_pattern(4)}shall be included in all "
    "copies or substantial portions of the software",
    "mit-as-is": rf"the software is provided as is without warranty of any kind {_word_gap_pattern(25)}non(?: )?infringement",
    "mit-liability": rf"in no event shall {_word_gap_pattern(60)}the use or other dealings in the software",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without "
    rf"fee is hereby granted provided that {_word_gap_pattern(10)}appear in all copies",
    "isc-as-is": rf"the software is provided as is and {_word_gap_pattern(25)}of merchantability and fitness",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met",
    "bsd-source": rf"(?:\w )?redistributions of source code must retain {_word_gap_pattern(15)}disclaimer",
    "bsd-binary": rf"(?:\w )?redistributions in binary form must reproduce {_word_gap_pattern(30)}with the distribution",
    "bsd-no-endorsement": rf"(?:\w )?(?:neither )?the names? of {_word_gap_pattern(25)}used to endorse or promote products "
    "derived from this software without specific prior written permission",
    "bsd-as-is": rf"this software is provided by {_word_gap_pattern(45)}are disclaimed",
    "bsd-liability": rf"in no event shall {_word_gap_pattern(100)}the possibility of such damage",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at https? www apache org licenses license 2 0",
    "apache-as-is": rf"unless required by applicable law or agreed to in writing {_word_gap_pattern(25)}either express or implied",
    "apache-see": "see the license for the specific language governing permissions and limitations under the license",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-copy": rf"if a copy of the mpl was not distributed with this file {_word_gap_pattern(10)}mpl 2 0",
    "zlib-as-is": "this software is provided as is without any express or implied warranty",
    "zlib-grant": rf"permission is granted to anyone to use this software for any purpose {_word_gap_pattern(20)}restrictions",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "unlicense-freedom": rf"anyone is free to copy modify publish use compile sell or {_word_gap_pattern(25)}by any means",
    "gnu-no-warranty": rf"(?:this \w+ is )?distributed in the hope that it will be useful {_word_gap_pattern(20)}"
    "particular purpose",
    "gnu-see": rf"see the gnu {_word_gap_pattern(1)}general public license for more details",
}

RULES = [
    Rule("LicenseRef-All-Rights-Reserved", "notice", ("rights-reserved",)),
    Rule(
        "MIT",
        "text",
        (
            "rights-reserved?",
            "mit-grant",
            "mit-keep-notice",
            "mit-as-is?",
            "mit-liability?",
        ),
    ),
    Rule("ISC", "text", ("rights-reserved?", "isc-grant", "isc-as-is?")),
    Rule("Zlib", "text", ("zlib-as-is", "zlib-grant")),
    Rule("Unlicense", "text", ("unlicense-release", "unlicense-freedom?")),
    Rule("MPL-2.0", "notice", ("mpl-subject", "mpl-copy?")),
    Rule(
        "Apache-2.0",
        "notice",
        (
            "rights-reserved?",
            "Apache-2.0",
            "apache-compliance",
            "apache-copy?",
            "apache-as-is?",
            "apache-see?",
        ),
    ),
]


def _add_bsd_licences() -> None:
    head = ("rights-reserved?", "bsd-grant", "bsd-source", "bsd-binary")
    tail = ("bsd-as-is?", "bsd-liability?")
    RULES.append(Rule("BSD-2-Clause", "text", (*head, *tail)))
    RULES.append(Rule("BSD-3-Clause", "text", (*head, "bsd-no-endorsement", *tail)))


def _add_gnu_licences() -> None:
    for family, (title, versions) in _GNU_FAMILIES.items():
        for version in versions:
            number_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
            # Register "or-later" first; otherwise a line break before "or" would let the shorter "only" pattern match.
            for scope, scope_pattern in (
                ("or-later", f" {_OR_LATER_PATTERN}"),
                ("only", "(?: only)?"),
            ):
                licence = f"{family}-{version}-{scope}"
                name_pattern = rf"(?:gnu )?(?:{title} public license |{family.lower()}(?: )?){_VERSION_PATTERN}{number_pattern}{scope_pattern}"
                LICENCES[licence] = Licence("copyleft", name_pattern)
                SENTENCE_PATTERNS[f"{licence}-grant"] = (
                    rf"(?:this \w+ is free software )?you can redistribute it and or modify it under the terms of the "
                    rf"gnu {title} public license (?:as published by the free software foundation )?(?:either )?"
                    rf"version {number_pattern}(?: of the license)?{scope_pattern}(?: as published by the free software foundation)?"
                )
                RULES.append(
                    Rule(
                        licence,
                        "notice",
                        (f"{licence}-grant", "gnu-no-warranty?", "gnu-see?"),
                    )
                )


def _add_cc_licences() -> None:
    for variant, category in _CC_CATEGORIES.items():
        terms_pattern = " ".join(_CC_TERMS[term] for term in variant.split("-"))
        for version in ("2.0", "2.5", "3.0", "4.0"):
            number_pattern = version.replace(".", " ")
            name_pattern = rf"(?:cc|creative commons) {terms_pattern} (?:license )?{number_pattern}(?: international| unported| generic)?"
            LICENCES[f"CC-{variant}-{version}"] = Licence(category, name_pattern)


_add_bsd_licences()
_add_gnu_licences()
_add_cc_licences()
RULES += (Rule(licence, "statement", (licence,)) for licence in LICENCES)
