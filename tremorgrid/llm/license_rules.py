"""Detection rules for well-known licenses: SPDX tags, URLs, names and distinctive license text.

A signature is a regular expression over lower-case words separated by single spaces, with this shorthand syntax:

* words in CAPITALS are keywords, and every match must contain at least one of them as a whole word;
* `` ... `` matches up to twelve words;
* ``license`` also matches ``licence``, and ``@2.1`` matches "2.1", "v2.1" or "version 2.1", with a final ".0" optional.

Labels follow the public SPDX identifiers, in lower case and without a trailing ".0".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Rule(NamedTuple):
    """A signature evaluated only on texts containing one of its keywords. Unlabeled rules only suppress matches."""

    label: str | None
    pattern: str
    keywords: frozenset[str]
    priority: int
    confidence: float
    pinned: bool = False


class EvidenceType(NamedTuple):
    """A signature category, with its priority in overlap resolution and its confidence score."""

    priority: int
    confidence: float


DENIAL = EvidenceType(7, 0.0)
SPDX_TAG = EvidenceType(6, 1.0)
LICENSE_TEXT = EvidenceType(5, 0.95)
LICENSE_URL = EvidenceType(4, 0.9)
LICENSE_NAME = EvidenceType(3, 0.8)
LICENSE_FAMILY = EvidenceType(2, 0.6)
HINT = EvidenceType(1, 0.3)


def build_signature_rule(
    label: str | None, signature: str, evidence: EvidenceType
) -> Rule:
    """Build a rule from a signature written in this module's shorthand syntax."""
    keywords = {
        word.lower() for word in re.findall(r"\b\d*[A-Z][A-Z\d]*\b|©", signature)
    }
    if not keywords:
        raise ValueError(f"The signature has no keyword in capitals: {signature}")
    keywords |= {word.replace("license", "licence") for word in keywords}
    pattern = (
        signature.lower()
        .replace("license", "licen[cs]e")
        .replace(" ... ", "(?: [^ ]+){0,12}? ")
    )
    return Rule(
        label,
        re.sub(r"@([\d.]+)", _version_pattern, pattern),
        frozenset(keywords),
        *evidence,
    )


def build_exact_phrase_rule(label: str, phrase: str) -> Rule:
    """Build a pinned rule that reports every occurrence of a lower-case phrase, regardless of overlapping matches."""
    return Rule(
        label,
        re.escape(phrase),
        frozenset([max(phrase.split(), key=len)]),
        *LICENSE_NAME,
        pinned=True,
    )


def _version_pattern(version: re.Match) -> str:
    digits = version[1].removesuffix(".0").replace(".", " ")
    # "2" must not match the start of "2.1".
    return f"(?:version |ver |v ?)?{digits}" + (
        "(?: 0|(?! [1-9] ))" if version[1].endswith(".0") else ""
    )


BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Negations and other mentions that are not license grants.
_DENIAL_SIGNATURES = r"""
(not|never|no longer) (LICENSED|RELEASED|DISTRIBUTED|AVAILABLE|COVERED) (under|by) (the terms of )?(the |an? )?[^ ]+
(INCOMPATIBLE|COMPATIBLE) with (the )?(gnu )?([al]?gpl(v[23])?|apache|bsd|mit)
([al]?gpl(v[23])?) (INCOMPATIBLE|COMPATIBLE)
(not|no longer) in the public DOMAIN
(drivers?( s)?|driving|fishing|hunting|marriage|liquor) LICENSE
LICENSE plates?
"""

# Sentences unique to one license's text or standard notice.
_TEXT_SIGNATURES = r"""
mit              permission is HEREBY granted free of charge to any person obtaining a copy of this software
mit              this permission notice shall be included in all copies or SUBSTANTIAL portions of the software
x11              the name of the x CONSORTIUM shall not be used in advertising
isc              distribute this software for any purpose with or without fee is HEREBY granted provided that the above
0bsd             distribute this software for any purpose with or without fee is HEREBY granted the software is provided
bsd              REDISTRIBUTION and use in source and binary forms with or without modification are permitted
bsd              REDISTRIBUTIONS in binary form must reproduce the above copyright notice
bsd-3-clause     neither the names? of ... may be used to ENDORSE or promote products derived from this software
bsd-4-clause     all ADVERTISING materials mentioning features or use of this software must display
bsd-3-clause-clear  no express or implied LICENSES to any party s patent rights are granted by this license
apache-2         you may not use this file except in COMPLIANCE with the license ... (www )?apache org
apache-2         licensed to the APACHE software foundation asf under one or more contributor license agreements
apache-1.1       the end user documentation included with the REDISTRIBUTION if any must include
zlib             ALTERED source versions must be plainly marked as such
bsl-1            to any person or ORGANIZATION obtaining a copy of the software and accompanying documentation covered
unlicense        this is free and UNENCUMBERED software released into the public domain
cc0-1            has WAIVED all copyright and related or neighbou?ring rights
beerware         you can buy me a BEER in return
json             the software shall be used for good not EVIL
blessing         the author DISCLAIMS copyright to this source code in place of a legal notice here is a blessing
postgresql       for any purpose without fee and without a written agreement is HEREBY granted
hpnd             and its documentation for any purpose and without fee is HEREBY granted
ncsa             to deal with the software without RESTRICTION
fsfap            are permitted in any medium without ROYALTY provided the copyright notice and this notice are preserved
fsful            the free software foundation gives UNLIMITED permission to copy
ofl-1.1          neither the FONT software nor any of its individual components ... may be sold by itself
mpl-2            this source code form is subject to the terms of the MOZILLA public license( @2.0)?
mpl-1.1          the contents of this file are subject to the MOZILLA public license @1.1
gpl-3            the GNU general public license is a free copyleft license for software and other kinds of works
agpl-3           the gnu AFFERO general public license is a free copyleft license
lgpl-3           the gnu LESSER general public license incorporates the terms and conditions of version 3
gfdl             with no INVARIANT sections no front cover texts and no back cover texts
artistic-1-perl  under the same terms as PERL( 5)? itself
ruby             under the same terms as RUBY( itself)?
psf-2            this license agreement is between the PYTHON software foundation
openssl          this product includes software developed by the OPENSSL project
unicode          obtaining a copy of (the )?UNICODE data files
ijg              based in part on the work of the independent JPEG group
lppl             this work has the LPPL maintenance status
libpng           the PNG reference library is supplied as is
sleepycat        REDISTRIBUTIONS in any form must be accompanied by information on how to obtain complete source code
commons-clause   the license does not GRANT to you the right to sell the software
elastic-2        you may not provide the software to third parties as a HOSTED or managed service
tcl              the authors HEREBY grant permission to use copy modify distribute and license this software
fair             usage of the works is permitted provided that this INSTRUMENT is retained with the works
ogl-uk           contains public SECTOR information licensed under
us-government    (is )?a work of the (united states|u s|us) (federal )?GOVERNMENT
proprietary      (UNAUTHORIZED|UNAUTHORISED) (copying|reproduction|distribution|use) ... (is )?(strictly )?prohibited
proprietary      no part of this (publication|book|document|work|website) may be REPRODUCED
proprietary      may not be published broadcast REWRITTEN or redistributed
"""

# URLs where licenses are published.
_URL_SIGNATURES = r"""
apache-2         APACHE org licenses license 2 0
apache-1.1       APACHE org licenses license 1 1
mit              OPENSOURCE org licenses? mit
mit              mit LICENSE org
isc              OPENSOURCE org licenses? isc
bsd-2-clause     OPENSOURCE org licenses? bsd 2 clause
bsd-3-clause     OPENSOURCE org licenses? bsd 3 clause
mpl-2            MOZILLA org (en us )?mpl 2 0
epl-1            ECLIPSE org legal epl v10
epl-2            ECLIPSE org legal epl (2 0|v20)
edl-1            ECLIPSE org org documents edl v10
bsl-1            BOOST org license 1 0 txt
unlicense        UNLICENSE org
wtfpl            WTFPL net
cc0-1            CREATIVECOMMONS org publicdomain zero 1 0
cc-pdm-1         CREATIVECOMMONS org publicdomain mark 1 0
odbl-1           OPENDATACOMMONS org licenses odbl
odc-by-1         OPENDATACOMMONS org licenses by
pddl-1           OPENDATACOMMONS org licenses pddl
ofl-1.1          scripts sil org OFL|OPENFONTLICENSE org
lppl             latex project org LPPL
php-3.01         PHP net license 3 01
artistic-2       PERLFOUNDATION org artistic license 2 ?0
ogl-uk           NATIONALARCHIVES gov uk doc open government license
w3c              W3 org consortium legal (\d+ )?copyright software
blueoak-1        BLUEOAKCOUNCIL org license 1 0 0
cecill           CECILL info
mulanpsl-2       license COSCL org cn mulanpsl2
"""

# Names that identify a specific license.
_NAME_SIGNATURES = r"""
mit              (mit|expat) (style )?(LICENSE|LICENSED)|(LICENSED under( the)?|LICENSE) mit
mit-0            mit no ATTRIBUTION|mit 0 LICENSE
x11              (mit )?X11 license
isc              ISC license|licensed under (the )?ISC
0bsd             0BSD|zero clause BSD|BSD zero clause
bsd-1-clause     BSD 1 clause|1 clause BSD
bsd-2-clause     BSD (2|two) clause|(2|two) clause BSD|simplified BSD|FREEBSD license
bsd-2-clause-patent  BSD (2 clause )?(plus )?patent
bsd-3-clause     BSD (3|three) clause|(3|three) clause BSD|(new|modified|revised) BSD license
bsd-3-clause-clear  BSD 3 clause clear|clear BSD license
bsd-4-clause     BSD (4|four) clause|(4|four) clause BSD|(original|old) BSD license
apache-2         APACHE (software |public )?license @2.0|APACHE @2.0 licensed?|license(d under)? APACHE @2.0
apache-1.1       APACHE (software )?license @1.1
apache-1         APACHE (software )?license @1.0
mpl-2            (MOZILLA public license|MPL) @2.0|MPLV2
mpl-1.1          (MOZILLA public license|MPL) @1.1
mpl-1            (MOZILLA public license|MPL) @1.0
npl-1.1          NETSCAPE public license( @1.1)?
epl-2            (ECLIPSE public license|EPL) @2.0
epl-1            (ECLIPSE public license|EPL) @1.0
edl-1            ECLIPSE distribution license
cpl-1            common public LICENSE
ipl-1            IBM public license
cpal-1           common public ATTRIBUTION license|CPAL @1.0
cddl-1           (common development and DISTRIBUTION license( cddl)?|CDDL) @1.0
cddl-1.1         (common development and DISTRIBUTION license( cddl)?|CDDL) @1.1
eupl-1.1         (EUROPEAN union public license|EUPL) @1.1
eupl-1.2         (EUROPEAN union public license|EUPL) @1.2
cecill-2.1       CECILL (free software license agreement |license )?@2.1
cecill-b         CECILL b
cecill-c         CECILL c
artistic-1       ARTISTIC license @1.0
artistic-2       ARTISTIC license @2.0
clartistic       clarified ARTISTIC license
afl-2.1          (ACADEMIC free license|AFL) @2.1
afl-3            (ACADEMIC free license|AFL) @3.0
osl-2.1          (open software LICENSE|OSL) @2.1
osl-3            (open software LICENSE|OSL) @3.0
nposl-3          non profit open software LICENSE( @3.0)?
ecl-2            EDUCATIONAL community license( @2.0)?
ms-pl            MICROSOFT public license|ms pl LICENSE
ms-rl            MICROSOFT reciprocal license|ms rl LICENSE
apsl-2           APPLE public source license|APSL @2.0
bsl-1            BOOST software license
busl-1.1         business source LICENSE|BUSL @1.1
sspl-1           server side public LICENSE|SSPL @1.0
elastic-2        ELASTIC license @2.0|ELV2
fsl-1.1          FUNCTIONAL source license
commons-clause   COMMONS clause
polyform-noncommercial-1   POLYFORM non ?commercial
polyform-small-business-1  POLYFORM small business
polyform-shield-1          POLYFORM shield
prosperity-3     PROSPERITY public license
parity-7         PARITY public license
hippocratic      HIPPOCRATIC license
blueoak-1        blue OAK model license
upl-1            universal PERMISSIVE license|UPL @1.0
ncsa             (university of illinois )?NCSA (open source )?license
zlib             ZLIB (libpng )?license
libpng           LIBPNG license
curl             CURL license
openssl          OPENSSL license
oldap-2.8        OPENLDAP public license
postgresql       POSTGRESQL license
psf-2            PYTHON software foundation license|PSF license
cnri-python      CNRI (python |open source )?license
php-3.01         PHP license @3.01|version 3 01 of the PHP license
zend-2           ZEND (engine )?license
ruby             RUBY license
vim              VIM license
zpl-2.1          ZOPE public license|ZPL @2.1
qpl-1            q public LICENSE|QPL @1.0
spl-1            sun public LICENSE
sissl            sun industry standards source LICENSE|SISSL
sleepycat        SLEEPYCAT (public )?license
rpl-1.5          RECIPROCAL public license
rpsl-1           REALNETWORKS public source license
nasa-1.3         NASA open source agreement
lpl-1.02         LUCENT public license
nokia            NOKIA open source license
watcom-1         (sybase )?open WATCOM public license
efl-2            EIFFEL forum license
erlpl-1.1        ERLANG public license
ftl              FREETYPE (project )?license
imagemagick      IMAGEMAGICK license
icu              ICU license
unicode          UNICODE (inc )?license
w3c              W3C software (and document )?(notice and )?license
wxwindows        WXWINDOWS library license
lppl             LATEX project public license|LPPL @1.3c?
ofl-1.1          (sil )?open FONT license|OFL @1.1
ipa              IPA font license
ubuntu-font-1    UBUNTU font license
bitstream-vera   BITSTREAM vera (fonts? )?license
mulanpsl-2       MULAN (permissive software license|psl)
cal-1            CRYPTOGRAPHIC autonomy license
cern-ohl         CERN (open hardware license|ohl)
tapr-ohl-1       TAPR open hardware license
shl              SOLDERPAD hardware license
unlicense        the UNLICENSE
wtfpl            WTFPL
beerware         BEERWARE|BEER ware license
cc0-1            CC0|CC zero|creative COMMONS zero
cc-pdm-1         public DOMAIN mark
odbl-1           open DATABASE license|ODBL
odc-by-1         open data COMMONS attribution license|ODC by
pddl-1           public domain DEDICATION (and )?license|odc PDDL
cdla-permissive  (community data LICENSE agreement|CDLA) permissive
cdla-sharing     (community data LICENSE agreement|CDLA) sharing
c-uda-1          COMPUTATIONAL use of data agreement
o-uda-1          open use of data AGREEMENT
ogl-uk           open GOVERNMENT license
ogl-canada       open GOVERNMENT license canada
etalab-2         license OUVERTE|ETALAB (open license )?@2.0
dl-de-by-2       DATENLIZENZ deutschland namensnennung
dl-de-zero-2     DATENLIZENZ deutschland zero
nlod             NORWEGIAN license for open government data
lal              free art LICENSE|LICENSE art libre
opubl-1          open PUBLICATION license
open-game-1      open game LICENSE
openrail         OPENRAIL|(CREATIVEML|BIGSCIENCE|BIGCODE) (open )?rail
llama-community  LLAMA (\d ){0,2}community license
classpath-exception  CLASSPATH exception
gcc-exception    GCC runtime library exception
llvm-exception   LLVM exceptions?
"""

# License families with no version or variant specified, and generic rights reservations.
_FAMILY_SIGNATURES = r"""
apache           APACHE (software )?licensed?
bsd              BSD (style |like )?licensed?
mpl              MOZILLA public license
epl              ECLIPSE public license
cddl             common development and DISTRIBUTION license|CDDL
eupl             EUROPEAN union public license|EUPL
cecill           CECILL (free software )?license
artistic         (perl|under the) ARTISTIC license
afl              ACADEMIC free license
osl              open software LICENSE
elastic          ELASTIC license
creative-commons  creative COMMONS
public-domain    (released|placed|dedicated|is|are) (in|into|to) the public DOMAIN
public-domain    GEMEINFREI|dans le DOMAINE public|(de|en el) DOMINIO público
all-rights-reserved  all rights RESERVED
all-rights-reserved  alle rechte VORBEHALTEN
all-rights-reserved  tous DROITS r(é|É|e)serv(é|É|e)s
all-rights-reserved  todos (los derechos|os direitos) RESERVADOS
all-rights-reserved  tutti i diritti (sono )?RISERVATI
all-rights-reserved  alle rechten VOORBEHOUDEN
proprietary      PROPRIETARY (and )?confidential|confidential (and )?PROPRIETARY
non-commercial   for (personal (and )?)?(non COMMERCIAL|NONCOMMERCIAL) (use|purposes) only|not for COMMERCIAL use
research-only    for (RESEARCH|ACADEMIC|EDUCATIONAL) (use|purposes) only
no-ai-training   not be used (to TRAIN|for TRAINING) ... (ai|artificial intelligence|machine learning|language models?)
no-ai-training   NOAI|text and data MINING (rights )?(is |are )?(prohibited|reserved)
"""

# Weak signals that license terms apply, without identifying the license.
_HINT_SIGNATURES = r"""
copyright        (COPYRIGHT( c| ©)?|©) (19|20)\d\d
unknown-license  LICENSED under (the terms of )?(the |an? )?[^ ]+
unknown-license  see (the )?(file )?(LICENSE|COPYING)( file| txt| md)? for
unknown-license  some rights RESERVED
unknown-license  SPDX license identifier [^ ]+
dual-license     dual (LICENSE|LICENSED)
eula             end user LICENSE agreement|EULA
"""

# Maps each abbreviation to its full-name signature and versions.
_GNU_LICENSES = {
    "gpl": ("(gnu )?general public LICENSE|GNU public license", ["1.0", "2.0", "3.0"]),
    "lgpl": (
        "(gnu )?(lesser|library) (general public LICENSE|GPL)",
        ["2.0", "2.1", "3.0"],
    ),
    "agpl": ("(gnu )?AFFERO (general public license|gpl)", ["1.0", "3.0"]),
    "gfdl": ("(gnu )?free documentation LICENSE|GNU fdl", ["1.1", "1.2", "1.3"]),
}
_CC_TERMS = {
    "by": "ATTRIBUTION",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(s|atives?( works)?)",
}
_CC_VARIANTS = ["by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"]
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
_SPDX_IDS = """
MIT MIT-0 ISC 0BSD BSD-2-Clause BSD-3-Clause BSD-4-Clause Apache-1.1 Apache-2.0 MPL-1.1 MPL-2.0 EPL-1.0 EPL-2.0 CDDL-1.0
EUPL-1.2 GPL-2.0 GPL-2.0-or-later GPL-3.0 GPL-3.0-or-later LGPL-2.1 LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-or-later
AGPL-3.0 AGPL-3.0-or-later Artistic-2.0 BSL-1.0 Zlib Unlicense CC0-1.0 MS-PL NCSA PostgreSQL X11
"""


def _parse_rule_table(table: str, evidence: EvidenceType) -> Iterator[Rule]:
    return (
        build_signature_rule(*row.split(maxsplit=1), evidence)
        for row in table.strip().splitlines()
    )


def _build_spdx_rules() -> Iterator[Rule]:
    for tag in _SPDX_IDS.lower().split():
        yield build_signature_rule(
            tag.replace(".0", ""),
            f"SPDX license identifier {re.sub('[-.]', ' ', tag)}",
            SPDX_TAG,
        )


def _build_gnu_rules() -> Iterator[Rule]:
    publisher = "( as published by the free software foundation)?( either)?"
    or_later = "( of the license)? or (at your option )?(any )?(later|newer|higher)"
    for abbreviation, (full_name, versions) in _GNU_LICENSES.items():
        name = f"(({full_name})( {abbreviation})?|(gnu )?{abbreviation.upper()})"
        for version in versions:
            short_version = version.removesuffix(".0")
            label = f"{abbreviation}-{short_version}"
            compact_name = f"{abbreviation}v{short_version}".upper().replace(".", " ")
            versioned_name = f"({name}{publisher} @{version}|{compact_name}|(?=v)@{version} of the {name})"
            url_slug = (
                f"{abbreviation.replace('gfdl', 'fdl')} {version.replace('.', ' ')}"
            )
            yield build_signature_rule(
                f"{label}-or-later", versioned_name + or_later, LICENSE_NAME
            )
            yield build_signature_rule(label, versioned_name, LICENSE_NAME)
            yield build_signature_rule(
                label, f"GNU org licenses (old licenses )?{url_slug}", LICENSE_URL
            )
        yield build_signature_rule(abbreviation, name, LICENSE_FAMILY)


def _build_creative_commons_rules() -> Iterator[Rule]:
    for variant in _CC_VARIANTS:
        label = f"cc-{variant.replace(' ', '-')}"
        full_name = " ".join(_CC_TERMS[term] for term in variant.split())
        name = f"((CC|creative COMMONS) {variant}|(cc|creative commons) {full_name})"
        for version in _CC_VERSIONS:
            versioned_label = f"{label}-{version.removesuffix('.0')}"
            yield build_signature_rule(
                versioned_label, f"{name}( license)? @{version}", LICENSE_NAME
            )
            yield build_signature_rule(
                versioned_label,
                f"CREATIVECOMMONS org licenses {variant} {version.replace('.', ' ')}",
                LICENSE_URL,
            )
        yield build_signature_rule(label, name, LICENSE_NAME)


RULES = (
    *(build_exact_phrase_rule(label, phrase) for phrase, label in BASE_PHRASES.items()),
    *(
        build_signature_rule(None, signature, DENIAL)
        for signature in _DENIAL_SIGNATURES.strip().splitlines()
    ),
    *_build_spdx_rules(),
    *_parse_rule_table(_TEXT_SIGNATURES, LICENSE_TEXT),
    *_parse_rule_table(_URL_SIGNATURES, LICENSE_URL),
    *_build_gnu_rules(),
    *_build_creative_commons_rules(),
    *_parse_rule_table(_NAME_SIGNATURES, LICENSE_NAME),
    *_parse_rule_table(_FAMILY_SIGNATURES, LICENSE_FAMILY),
    *_parse_rule_table(_HINT_SIGNATURES, HINT),
)
