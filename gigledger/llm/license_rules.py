"""Licence detection rules in priority order, from most to least specific.

Each pattern is a regular expression over normalized text: lowercase words joined by single spaces,
so ``Apache-2.0`` becomes ``apache 2 0``. A pattern must begin with a literal word, its keyword, and
is evaluated only at positions where that keyword occurs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Confidence that a matching text is actually under that licence.
WORDING, EXACT, NAMED, HINT = 1.0, 0.9, 0.7, 0.4


@dataclass(frozen=True)
class LicenseRule:
    label: str
    confidence: float
    pattern: str

    def __post_init__(self) -> None:
        if not re.match(r"[a-z0-9\x80-\U0010ffff]+( |\( |$)", self.pattern):
            raise ValueError(
                f"The pattern {self.pattern!r} must begin with a literal word."
            )

    @property
    def keyword(self) -> str:
        return re.split(r"[ (]", self.pattern)[0]


_VERSION_PREFIX = "(version |ver |v ?)?"
_LICENSE = "licen[sc]e"
_BY_FSF = "( as published by the free software foundation)?( either)?"
_OR_LATER = f"( of the {_LICENSE})? or( at your option)?( any)? later( version)?"
_GPL = f"general public {_LICENSE}{_BY_FSF}"
_CC_VERSION = "( [1-4] [05])?"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"

# Patterns for the identifier following an "SPDX-License-Identifier" tag, keyed by label.
_SPDX_PATTERNS = {
    "agpl-3.0": "agpl 3 0( only| or later)?",
    "apache-2.0": "apache 2 0",
    "bsd-2-clause": "bsd 2 clause",
    "bsd-3-clause": "bsd 3 clause",
    "bsl-1.0": "bsl 1 0",
    "cc0": "cc0 1 0",
    "epl-2.0": "epl 2 0",
    "gpl-2.0-or-later": "gpl 2 0 or later",
    "gpl-2.0": "gpl 2 0( only)?",
    "gpl-3.0-or-later": "gpl 3 0 or later",
    "gpl-3.0": "gpl 3 0( only)?",
    "isc": "isc",
    "lgpl-2.1": "lgpl 2 1( only| or later)?",
    "lgpl-3.0": "lgpl 3 0( only| or later)?",
    "mit-0": "mit 0",
    "mit": "mit",
    "mpl-2.0": "mpl 2 0",
    "unlicense": "unlicense",
    "zlib": "zlib",
}

_SIGNATURES = [
    # Wording from the licences themselves.
    (
        "mit",
        WORDING,
        "hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        WORDING,
        "permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        WORDING,
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl",
        WORDING,
        "hereby granted free of charge to any person obtaining a copy of the font",
    ),
    (
        "isc",
        WORDING,
        "permission to use copy modify and( or)? distribute this software for any",
    ),
    ("bsd", WORDING, "redistribution and use in source and binary forms"),
    (
        "bsd",
        WORDING,
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd",
        WORDING,
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-3-clause",
        WORDING,
        "endorse or promote products derived from this software without",
    ),
    (
        "bsd-4-clause",
        WORDING,
        "advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        WORDING,
        "licensed to the apache software foundation( asf)? under one or more",
    ),
    (
        "apache-2.0",
        WORDING,
        "applicable law or agreed to in writing software distributed under",
    ),
    (
        "mpl-2.0",
        WORDING,
        "source code form is subject to the terms of the mozilla public license",
    ),
    ("zlib", WORDING, "origin of this software must not be misrepresented"),
    ("zlib", WORDING, "altered source versions must be plainly marked as such"),
    ("unlicense", WORDING, "unencumbered software released into the public domain"),
    ("cc0", WORDING, "waived all copyright and related or neighbou?ring rights"),
    (
        "gfdl",
        WORDING,
        "invariant sections no front cover texts and no back cover texts",
    ),
    ("beerware", WORDING, "stuff is worth it you can buy me a beer in return"),
    ("json", WORDING, "software shall be used for good not evil"),
    (
        "fsfap",
        WORDING,
        "copying and distribution of this file with or without modification",
    ),
    (
        "postgresql",
        WORDING,
        "documentation for any purpose without fee and without a written",
    ),
    # The GNU family.
    ("agpl-3.0", EXACT, f"gnu affero {_GPL} {_VERSION_PREFIX}3( 0)?({_OR_LATER})?"),
    ("agpl-3.0", EXACT, f"agpl {_VERSION_PREFIX}3( 0)?"),
    ("agpl-3.0", EXACT, "agplv3"),
    ("lgpl-3.0", EXACT, f"gnu lesser {_GPL} {_VERSION_PREFIX}3( 0)?({_OR_LATER})?"),
    ("lgpl-2.1", EXACT, f"gnu lesser {_GPL} {_VERSION_PREFIX}2 1({_OR_LATER})?"),
    ("lgpl-2.0", EXACT, f"gnu library {_GPL}( {_VERSION_PREFIX}2( 0)?)?"),
    ("lgpl-3.0", EXACT, f"lgpl {_VERSION_PREFIX}3( 0)?"),
    ("lgpl-2.1", EXACT, f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", EXACT, "lgplv3"),
    ("lgpl-2.1", EXACT, "lgplv2 1"),
    ("gpl-3.0-or-later", EXACT, f"gnu {_GPL} {_VERSION_PREFIX}3( 0)?{_OR_LATER}"),
    ("gpl-2.0-or-later", EXACT, f"gnu {_GPL} {_VERSION_PREFIX}2( 0)?{_OR_LATER}"),
    ("gpl-3.0-or-later", EXACT, f"gpl {_VERSION_PREFIX}3( 0)?{_OR_LATER}"),
    ("gpl-2.0-or-later", EXACT, f"gpl {_VERSION_PREFIX}2( 0)?{_OR_LATER}"),
    ("gpl-3.0-or-later", EXACT, f"gplv3{_OR_LATER}"),
    ("gpl-2.0-or-later", EXACT, f"gplv2{_OR_LATER}"),
    ("gpl-3.0", EXACT, f"gnu {_GPL} {_VERSION_PREFIX}3( 0)?"),
    ("gpl-2.0", EXACT, f"gnu {_GPL} {_VERSION_PREFIX}2( 0)?"),
    ("gpl-1.0", EXACT, f"gnu {_GPL} version 1( 0)?"),
    ("gpl-3.0", EXACT, f"gpl {_VERSION_PREFIX}3( 0)?"),
    ("gpl-2.0", EXACT, f"gpl {_VERSION_PREFIX}2( 0)?"),
    ("gpl-3.0", EXACT, "gplv3"),
    ("gpl-2.0", EXACT, "gplv2"),
    ("gfdl-1.3", EXACT, f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", EXACT, f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2"),
    ("agpl", NAMED, f"gnu affero (general public {_LICENSE}|gpl)"),
    ("agpl", NAMED, f"affero (general public {_LICENSE}|gpl)"),
    ("agpl", NAMED, "gnu (org licenses )?agpl"),
    ("lgpl", NAMED, f"gnu lesser (general )?public {_LICENSE}"),
    ("lgpl", NAMED, f"lesser (general public {_LICENSE}|gpl)"),
    ("lgpl", NAMED, "gnu (org licenses )?lgpl"),
    ("gfdl", NAMED, f"gnu free documentation {_LICENSE}"),
    ("gfdl", NAMED, "gnu (org (licenses|copyleft) )?fdl"),
    ("gpl", NAMED, f"gnu (general )?public {_LICENSE}"),
    ("gpl", NAMED, "gnu (org (licenses|copyleft) )?gpl"),
    ("gpl", NAMED, "licence publique générale gnu"),
    ("gpl", NAMED, "licencia pública general( de)? gnu"),
    # Creative Commons: abbreviations, URLs, and names in four languages.
    ("cc-by-nc-nd", EXACT, f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", EXACT, f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", EXACT, f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", EXACT, f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", EXACT, f"cc by sa{_CC_VERSION}"),
    ("cc-by", EXACT, "cc by [1-4] [05]"),
    (
        "cc-by-nc-nd",
        EXACT,
        f"creativecommons org licenses by (nc nd|nd nc){_CC_VERSION}",
    ),
    ("cc-by-nc-sa", EXACT, f"creativecommons org licenses by nc sa{_CC_VERSION}"),
    ("cc-by-nc", EXACT, f"creativecommons org licenses by nc{_CC_VERSION}"),
    ("cc-by-nd", EXACT, f"creativecommons org licenses by nd{_CC_VERSION}"),
    ("cc-by-sa", EXACT, f"creativecommons org licenses by sa{_CC_VERSION}"),
    ("cc-by", EXACT, f"creativecommons org licenses by{_CC_VERSION}"),
    ("cc0", EXACT, "creativecommons org publicdomain zero( 1 0)?"),
    ("public-domain", EXACT, "creativecommons org publicdomain mark( 1 0)?"),
    ("cc-by-nc-nd", EXACT, f"commons attribution {_NC} {_ND}{_CC_VERSION}"),
    ("cc-by-nc-sa", EXACT, f"commons attribution {_NC} {_SA}{_CC_VERSION}"),
    ("cc-by-nc", EXACT, f"commons attribution {_NC}{_CC_VERSION}"),
    ("cc-by-nd", EXACT, f"commons attribution {_ND}{_CC_VERSION}"),
    ("cc-by-sa", EXACT, f"commons attribution {_SA}{_CC_VERSION}"),
    ("cc-by-nc-nd", EXACT, f"attribution {_NC} {_ND} [1-4] [05]"),
    ("cc-by-nc-sa", EXACT, f"attribution {_NC} {_SA} [1-4] [05]"),
    ("cc-by-nc", EXACT, f"attribution {_NC} [1-4] [05]"),
    ("cc-by-nd", EXACT, f"attribution {_ND} [1-4] [05]"),
    ("cc-by-sa", EXACT, f"attribution {_SA} [1-4] [05]"),
    ("cc-by", EXACT, "attribution [1-4] [05] (international|unported|generic)"),
    ("cc-by-nc-nd", EXACT, "namensnennung nicht ?kommerziell keine ?bearbeitung(en)?"),
    (
        "cc-by-nc-sa",
        EXACT,
        "namensnennung nicht ?kommerziell weitergabe unter gleichen",
    ),
    ("cc-by-nc", EXACT, "namensnennung nicht ?kommerziell"),
    ("cc-by-nd", EXACT, "namensnennung keine ?bearbeitung(en)?"),
    ("cc-by-sa", EXACT, "namensnennung weitergabe unter gleichen bedingungen"),
    (
        "cc-by-nc-nd",
        EXACT,
        "attribution pas d.utilisation commerciale pas de modification",
    ),
    (
        "cc-by-nc-sa",
        EXACT,
        "attribution pas d.utilisation commerciale partage dans les mêmes",
    ),
    ("cc-by-nc", EXACT, "attribution pas d.utilisation commerciale"),
    ("cc-by-nd", EXACT, "attribution pas de modification"),
    ("cc-by-sa", EXACT, "attribution partage dans les mêmes conditions"),
    ("cc-by-nc-nd", EXACT, "atribución no ?comercial sin ?derivadas"),
    ("cc-by-nc-sa", EXACT, "atribución no ?comercial compartir ?igual"),
    ("cc-by-nc", EXACT, "atribución no ?comercial"),
    ("cc-by-nd", EXACT, "atribución sin ?derivadas"),
    ("cc-by-sa", EXACT, "atribución compartir ?igual"),
    (
        "cc-by",
        EXACT,
        f"creative commons (attribution|namensnennung|atribución){_CC_VERSION}",
    ),
    ("cc0", EXACT, "creative commons (zero|cc0)( 1 0)?( universal)?"),
    ("cc0", EXACT, "cc0 1 0( universal)?( public domain dedication)?"),
    ("cc0", NAMED, "cc zero"),
    ("cc0", NAMED, "cc0"),
    # Permissive software licences.
    ("apache-2.0", EXACT, f"apache( software)? {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("apache-1.1", EXACT, f"apache( software)? {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-2.0", EXACT, f"apache {_VERSION_PREFIX}2( 0)? ({_LICENSE}d?|lizenz)"),
    ("apache-2.0", EXACT, "apache org licenses license 2 0"),
    ("apache", NAMED, f"apache( software)? ({_LICENSE}d?|lizenz)"),
    ("mit-0", EXACT, "mit no attribution"),
    ("mit", EXACT, "opensource org licenses? mit"),
    ("mit", EXACT, f"mit (x11 |expat |style )?({_LICENSE}d?)"),
    ("mit", NAMED, "licence mit"),
    ("mit", NAMED, "licencia mit"),
    ("mit", NAMED, f"expat {_LICENSE}"),
    ("x11", NAMED, f"x11 {_LICENSE}"),
    ("0bsd", EXACT, "bsd zero clause"),
    ("0bsd", EXACT, "0bsd"),
    ("bsd-2-clause", EXACT, "bsd (2|two) clause"),
    ("bsd-3-clause", EXACT, "bsd (3|three) clause"),
    ("bsd-4-clause", EXACT, "bsd (4|four) clause"),
    ("bsd-2-clause", EXACT, f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", EXACT, f"freebsd {_LICENSE}"),
    ("bsd-3-clause", EXACT, f"revised bsd {_LICENSE}"),
    ("bsd-3-clause", EXACT, f"modified bsd {_LICENSE}"),
    ("bsd", NAMED, f"bsd( style)? ({_LICENSE}d?|lizenz)"),
    ("isc", EXACT, f"isc {_LICENSE}"),
    ("zlib", EXACT, f"zlib( libpng)? {_LICENSE}"),
    ("libpng", NAMED, f"libpng {_LICENSE}"),
    ("bsl-1.0", EXACT, f"boost software {_LICENSE}( {_VERSION_PREFIX}1 0)?"),
    ("bsl-1.0", EXACT, "boost org license 1 0"),
    ("psf", EXACT, f"python software foundation {_LICENSE}"),
    ("psf", NAMED, f"psf {_LICENSE}"),
    ("php", NAMED, f"php {_LICENSE}( {_VERSION_PREFIX}3 01?)?"),
    ("ruby", NAMED, f"ruby {_LICENSE}"),
    ("postgresql", NAMED, f"postgresql {_LICENSE}"),
    ("openssl", NAMED, f"openssl {_LICENSE}"),
    ("openldap", NAMED, f"openldap public {_LICENSE}"),
    ("ncsa", EXACT, f"ncsa open source {_LICENSE}"),
    ("afl", EXACT, f"academic free {_LICENSE}"),
    ("ecl", EXACT, f"educational community {_LICENSE}"),
    ("upl", EXACT, f"universal permissive {_LICENSE}"),
    ("blueoak", EXACT, f"oak model {_LICENSE}"),
    ("mulanpsl", EXACT, f"mulan (psl|permissive software {_LICENSE})"),
    ("zpl", EXACT, f"zope public {_LICENSE}"),
    ("w3c", EXACT, f"w3c (software|document)( and document| notice and)? {_LICENSE}"),
    ("unicode", NAMED, f"unicode( inc)? {_LICENSE}"),
    ("ms-pl", EXACT, f"microsoft public {_LICENSE}"),
    ("artistic-2.0", EXACT, f"artistic( {_LICENSE})? {_VERSION_PREFIX}2 0"),
    ("artistic", NAMED, f"perl artistic {_LICENSE}"),
    ("artistic", NAMED, "terms as perl itself"),
    ("unlicense", EXACT, "unlicense( org)?"),
    ("wtfpl", EXACT, "wtfpl"),
    ("beerware", EXACT, f"beer ware {_LICENSE}"),
    ("beerware", NAMED, "beerware"),
    # Other copyleft licences.
    ("mpl-2.0", EXACT, f"mozilla public {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("mpl-1.1", EXACT, f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", EXACT, f"mpl {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", EXACT, f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl", NAMED, f"mozilla public {_LICENSE}"),
    ("epl-2.0", EXACT, f"eclipse public {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("epl-1.0", EXACT, f"eclipse public {_LICENSE} {_VERSION_PREFIX}1( 0)?"),
    ("epl-2.0", EXACT, f"epl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", EXACT, f"epl ({_VERSION_PREFIX}1 0|v10)"),
    ("epl", NAMED, f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", EXACT, f"eclipse distribution {_LICENSE}"),
    ("cddl", EXACT, f"common development and distribution {_LICENSE}"),
    ("cddl", EXACT, f"cddl {_VERSION_PREFIX}1 [01]"),
    ("cpl", EXACT, f"common public {_LICENSE}"),
    ("cpal", EXACT, f"common public attribution {_LICENSE}"),
    ("eupl", EXACT, f"european union public {_LICENSE}"),
    ("eupl", EXACT, f"eupl {_VERSION_PREFIX}1 [012]"),
    ("cecill", EXACT, f"cecill ([bc]|{_VERSION_PREFIX}[12]( [01])?|{_LICENSE})"),
    ("osl", EXACT, f"open software {_LICENSE}"),
    ("lppl", EXACT, f"latex project public {_LICENSE}"),
    ("apsl", EXACT, f"apple public source {_LICENSE}"),
    ("ipl", EXACT, f"ibm public {_LICENSE}"),
    ("npl", EXACT, f"netscape public {_LICENSE}"),
    ("ms-rl", EXACT, f"microsoft reciprocal {_LICENSE}"),
    ("rpl", EXACT, f"reciprocal public {_LICENSE}"),
    ("sleepycat", NAMED, f"sleepycat( public)? {_LICENSE}"),
    ("nasa", EXACT, "nasa open source agreement"),
    # Data, fonts, art and public records.
    ("odbl", EXACT, f"open( data commons open)? database {_LICENSE}"),
    ("odbl", NAMED, "odbl( 1 0)?"),
    ("odc-by", EXACT, f"open data commons attribution {_LICENSE}"),
    ("odc-by", NAMED, "odc by( 1 0)?"),
    ("pddl", EXACT, f"public domain dedication and {_LICENSE}"),
    ("cdla", EXACT, f"community data {_LICENSE} agreement"),
    ("cdla", EXACT, "cdla (permissive|sharing)"),
    ("ogl", EXACT, f"open government {_LICENSE}"),
    ("etalab", EXACT, "licence ouverte"),
    ("dl-de", EXACT, "datenlizenz deutschland"),
    ("opl", EXACT, f"open publication {_LICENSE}"),
    ("ofl", EXACT, f"open font {_LICENSE}"),
    ("ofl", EXACT, "ofl 1 [01]"),
    ("fal", EXACT, f"free art {_LICENSE}"),
    ("fal", EXACT, "licence art libre"),
    # Source-available licences with usage restrictions.
    ("sspl", EXACT, f"server side public {_LICENSE}"),
    ("sspl", EXACT, f"sspl {_VERSION_PREFIX}1( 0)?"),
    ("busl", EXACT, f"business source {_LICENSE}"),
    ("busl", EXACT, "busl 1 1"),
    ("elastic", EXACT, f"elastic {_LICENSE}"),
    ("fsl", EXACT, f"functional source {_LICENSE}"),
    (
        "polyform",
        EXACT,
        "polyform (noncommercial|small business|shield|perimeter|strict)",
    ),
    ("commons-clause", EXACT, f"commons clause {_LICENSE} condition"),
    ("hippocratic", EXACT, f"hippocratic {_LICENSE}"),
    ("rail", EXACT, "openrail( m)?"),
    ("rail", EXACT, "creativeml open ?rail( m)?"),
    # Reserved or waived rights.
    ("public-domain", EXACT, "public domain (mark|dedication)"),
    ("public-domain", NAMED, "released (in)?to the public domain"),
    ("public-domain", NAMED, "dedicated to the public domain"),
    ("public-domain", NAMED, "placed in(to)? the public domain"),
    ("proprietary", NAMED, "all rights reserved"),
    ("proprietary", NAMED, "alle rechte vorbehalten"),
    ("proprietary", NAMED, "alle rechten voorbehouden"),
    ("proprietary", NAMED, "tous droits réservés"),
    ("proprietary", NAMED, "todos (los derechos|os direitos) reservados"),
    ("proprietary", NAMED, "tutti i diritti( sono)? riservati"),
    ("proprietary", NAMED, "proprietary and confidential"),
    ("proprietary", NAMED, "confidential and proprietary"),
    (
        "proprietary",
        NAMED,
        r"unauthorized (copying|reproduction|use)( \S+){0,8} prohibited",
    ),
    (
        "proprietary",
        NAMED,
        r"reproduced( \S+){0,20} without( the)?( prior)? written permission",
    ),
    ("proprietary", NAMED, f"end user {_LICENSE} agreement"),
    ("non-commercial", NAMED, "non commercial (use|purposes) only"),
    ("non-commercial", NAMED, "noncommercial (use|purposes) only"),
    ("no-mining", NAMED, "rights for text and data mining"),
    # Low-confidence mentions.
    ("public-domain", HINT, "public domain"),
    ("public-domain", HINT, "gemeinfrei"),
    ("cc", HINT, "creative commons"),
    ("agpl", HINT, "agpl"),
    ("lgpl", HINT, "lgpl"),
    ("gpl", HINT, "gpl"),
    ("gfdl", HINT, "gfdl"),
    ("copyright", HINT, r"copyright( c| ©)? (19|20)\d\d"),
    ("copyright", HINT, r"© (19|20)\d\d"),
]

RULES = (
    *(
        LicenseRule(label, WORDING, f"spdx license identifier {pattern}")
        for label, pattern in _SPDX_PATTERNS.items()
    ),
    *(LicenseRule(*signature) for signature in _SIGNATURES),
)
