"""License detection rules, one per line in the format ``label; keywords; pattern``.

Each pattern is a regular expression matched against normalized text: lowercase words joined by
single spaces, so "Apache-2.0" becomes "apache 2 0". Patterns match whole words only and can
continue on an indented line. ``<name>`` expands to an entry in ``PHRASES``, ``<v2.1>`` matches any
spelling of that version, and ``<~9>`` matches up to nine arbitrary words. Every match contains one
of the rule's keywords, so they act as a prefilter: texts without any are skipped. Labels are
lowercase SPDX identifiers where one exists.
"""

import re
from typing import NamedTuple

PHRASES = {
    "license": "licen[cs]e",
    "gpl": "(gnu )?(general public <license>( gpl)?|gpl)",
    "lgpl": "(gnu )?((lesser|library) (general )?public <license>( lgpl)?|lesser gpl|lgpl)",
    "agpl": "(gnu )?(affero (general )?public <license>( agpl)?|affero gpl|agpl)",
    "gfdl": "(gnu )?(free documentation <license>|gfdl)",
    "common name": "(the |an? )?((mit|apache|bsd)( <license>)?|<agpl>|<lgpl>|<gpl>)",
    "by fsf": "as published by the free software foundation",
    "or later": "(of the <license> )?or (at your option )?(any )?(later|newer)( version)?",
    "cc by": "(creative commons|cc) (attribution|by)",
    "nc": "non ?commercial|nc",
    "sa": "share ?alike|sa",
    "nd": "no ?deriv(atives|ative works|s)|nd",
    "gnu url": "gnu org (licenses|copyleft)( old licenses)?",
    "list url": "(opensource org|choosealicense com|spdx org) licenses?",
    "spdx": "spdx license identifier",
    "bsd grant": "redistribution and use in source and binary forms with or without modification",
    "mit grant": "permission is hereby granted free of charge to any person",
    "isc grant": "distribute this software for any purpose with or without fee is hereby granted",
}

# Unversioned names of the three most common license families. Reported even when suppressed.
BASE_PHRASES = """
mit; license; mit license
apache; apache; apache license
gpl; license; general public license
"""

# Phrases that mention a license without granting it. Unlabeled, so they only suppress matches.
DISCLAIMERS = """
; under; (not|no longer|never) (licensed|released|available|distributed) under <common name>
; compatible incompatible; (in)?compatible with <common name>
; unlike instead rather; (unlike|instead of|rather than) <common name>
; formerly previously; (formerly|previously) (licensed|released) under <common name>
; compatible incompatible; gpl (in)?compatible
; domain; not (yet )?(in|part of) the public domain
; domain; public domain names?
; cc; cc by (e ?mail|mail|post|fax|mistake|default)
"""

# Machine-readable SPDX tags.
IDENTIFIERS = """
mit-0; spdx; <spdx> mit 0
mit; spdx; <spdx> mit
apache-2.0; spdx; <spdx> apache 2 0
gpl-2.0-or-later; spdx; <spdx> gpl 2 0 or later
gpl-3.0-or-later; spdx; <spdx> gpl 3 0 or later
gpl-2.0; spdx; <spdx> gpl 2 0( only)?
gpl-3.0; spdx; <spdx> gpl 3 0( only)?
lgpl-2.1-or-later; spdx; <spdx> lgpl 2 1 or later
lgpl-3.0-or-later; spdx; <spdx> lgpl 3 0 or later
lgpl-2.1; spdx; <spdx> lgpl 2 1( only)?
lgpl-3.0; spdx; <spdx> lgpl 3 0( only)?
agpl-3.0-or-later; spdx; <spdx> agpl 3 0 or later
agpl-3.0; spdx; <spdx> agpl 3 0( only)?
bsd-2-clause; spdx; <spdx> bsd 2 clause
bsd-3-clause; spdx; <spdx> bsd 3 clause
0bsd; spdx; <spdx> 0bsd
isc; spdx; <spdx> isc
mpl-2.0; spdx; <spdx> mpl 2 0
epl-2.0; spdx; <spdx> epl 2 0
bsl-1.0; spdx; <spdx> bsl 1 0
zlib; spdx; <spdx> zlib
unlicense; spdx; <spdx> unlicense
cc0-1.0; spdx; <spdx> cc0 1 0
"""

# Excerpts from license texts and their standard file headers.
WORDINGS = """
mit; hereby; <mit grant> obtaining a copy of this software
unicode; unicode; <mit grant> obtaining a copy of the unicode data files
ofl-1.1; font; <mit grant> obtaining a copy of the font software
ncsa; hereby; <mit grant> <~15> to deal with the software
bsl-1.0; hereby; <mit grant> or organization obtaining
isc; hereby; <isc grant> provided that the above copyright notice
0bsd; hereby; <isc grant> the software is provided
hpnd; hereby; and its documentation for any purpose and without fee is hereby granted
postgresql; hereby; for any purpose without fee and without a written agreement is hereby granted
bsd-4-clause; redistribution; <bsd grant> <~90> all advertising materials mentioning features
    <~70> to endorse or promote products
bsd-3-clause; redistribution; <bsd grant> <~130> to endorse or promote products
bsd-2-clause; redistribution; <bsd grant> <~40> redistributions in binary form must reproduce
bsd; redistribution; <bsd grant>
zlib; misrepresented; the origin of this software must not be misrepresented
unlicense; unencumbered; this is free and unencumbered software released into the public domain
json; evil; the software shall be used for good not evil
beerware; beer; you can buy me a beer in return
fsfap; royalty; permitted in any medium without royalty provided the copyright notice and this
    notice are preserved
blessing; blessing; in place of a legal notice here is a blessing
openssl; openssl; this product includes software developed by the openssl project
apache; apache; this product includes software developed (by|at) the apache software foundation
apache-2.0; apache; apache <license> <v2> the <license> you may not use this file except in
apache-2.0; asf; licensed to the apache software foundation asf under one or more contributor
mpl-2.0; mozilla; this source code form is subject to the terms of the mozilla public <license> <v2>
mpl-1.1; mozilla; the contents of this file are subject to the mozilla public <license> <v1.1>
gpl-2.0-or-later; foundation; <gpl> <by fsf> either <v2> <or later>
gpl-3.0-or-later; foundation; <gpl> <by fsf> either <v3> <or later>
gpl-2.0; foundation; <gpl> (<by fsf> <v2>|<v2> <by fsf>)
gpl-3.0; foundation; <gpl> (<by fsf> <v3>|<v3> <by fsf>)
lgpl-2.0-or-later; foundation; <lgpl> <by fsf> either <v2> <or later>
lgpl-2.1-or-later; foundation; <lgpl> <by fsf> either <v2.1> <or later>
lgpl-3.0-or-later; foundation; <lgpl> <by fsf> either <v3> <or later>
agpl-3.0-or-later; foundation; <agpl> <by fsf> either <v3> <or later>
cc0-1.0; waived; has waived all copyright and related or neighbou?ring rights
commons-clause; sell; the <license> does not grant to you the right to sell the software
classpath-exception-2.0; independent; permission to link this library with independent modules
proprietary; copying; unauthori[sz]ed copying of this file via any medium is strictly prohibited
all-rights-reserved; reproduced; no part of this (publication|book|work|document) may be reproduced
"""

# License URLs.
LINKS = """
apache-2.0; apache; apache org licenses license 2 0
mit; opensource choosealicense spdx; <list url> mit( license)?
isc; opensource choosealicense spdx; <list url> isc
apache-2.0; opensource choosealicense spdx; <list url> apache 2 0
bsd-2-clause; opensource choosealicense spdx; <list url> bsd 2 clause
bsd-3-clause; opensource choosealicense spdx; <list url> bsd 3 clause
gpl-2.0; gnu; <gnu url> gpl 2 0
gpl-3.0; gnu; <gnu url> gpl 3 0
lgpl-2.1; gnu; <gnu url> lgpl 2 1
lgpl-3.0; gnu; <gnu url> lgpl 3 0
agpl-3.0; gnu; <gnu url> agpl( 3 0)?
gfdl; gnu; <gnu url> fdl
mpl-2.0; mozilla; mozilla org mpl 2 0
epl-1.0; eclipse; eclipse org legal epl v10
epl-2.0; eclipse; eclipse org legal epl (2 0|v20)
bsl-1.0; boost; boost org license 1 0
ofl-1.1; sil; scripts sil org ofl
unlicense; unlicense; unlicense org
ogl-uk; nationalarchives; nationalarchives gov uk doc open government licence
cc0-1.0; creativecommons; creativecommons org publicdomain zero
public-domain; creativecommons; creativecommons org publicdomain mark
cc-by-nc-sa; creativecommons; creativecommons org licenses by nc sa
cc-by-nc-nd; creativecommons; creativecommons org licenses by nc nd
cc-by-nc; creativecommons; creativecommons org licenses by nc
cc-by-nd; creativecommons; creativecommons org licenses by nd
cc-by-sa; creativecommons; creativecommons org licenses by sa
cc-by; creativecommons; creativecommons org licenses by
"""

# License names with a version or variant.
VERSIONS = """
apache-2.0; apache asl; (apache (software )?<license>|asl) <v2>
apache-2.0; apache; apache (<v2> <license>d?|2 0)
apache-1.1; apache; apache (software )?<license> <v1.1>
apache-1.0; apache; apache (software )?<license> <v1>
agpl-3.0-or-later; affero agpl agplv3 agpl3; (<agpl> <v3>|agplv?3) <or later>
agpl-3.0; affero agpl agplv3 agpl3; <agpl> <v3>|agplv?3
agpl-1.0; affero agpl; <agpl> <v1>
lgpl-3.0-or-later; lesser library lgpl lgplv3 lgpl3; (<lgpl> <v3>|lgplv?3) <or later>
lgpl-2.1-or-later; lesser library lgpl lgplv2 lgpl2; (<lgpl> <v2.1>|lgplv?2 1) <or later>
lgpl-2.0-or-later; lesser library lgpl lgplv2 lgpl2; (<lgpl> <v2>|lgplv?2) <or later>
lgpl-3.0; lesser library lgpl lgplv3 lgpl3; <lgpl> <v3>|lgplv?3
lgpl-2.1; lesser library lgpl lgplv2 lgpl2; <lgpl> <v2.1>|lgplv?2 1
lgpl-2.0; lesser library lgpl lgplv2 lgpl2; <lgpl> <v2>|lgplv?2
gpl-3.0-or-later; general gpl gplv3 gpl3; (<gpl> <v3>|gplv?3) <or later>
gpl-2.0-or-later; general gpl gplv2 gpl2; (<gpl> <v2>|gplv?2) <or later>
gpl-3.0; general gpl gplv3 gpl3; <gpl> <v3>|gplv?3|version 3 of the <gpl>
gpl-2.0; general gpl gplv2 gpl2; <gpl> <v2>|gplv?2|version 2 of the <gpl>
gpl-1.0; general gpl; <gpl> <v1>
gfdl-1.3; documentation gfdl; <gfdl> <v1.3>
gfdl-1.2; documentation gfdl; <gfdl> <v1.2>
gfdl-1.1; documentation gfdl; <gfdl> <v1.1>
mpl-2.0; mozilla mpl; (mozilla public <license>|mpl) <v2>
mpl-1.1; mozilla mpl; (mozilla public <license>|mpl) <v1.1>
mpl-1.0; mozilla mpl; (mozilla public <license>|mpl) <v1>
epl-2.0; eclipse epl; eclipse public <license> <v2>|epl 2 0
epl-1.0; eclipse epl; eclipse public <license> <v1>|epl 1 0
cddl-1.1; distribution cddl; (common development and distribution <license>|cddl) <v1.1>
cddl-1.0; distribution cddl; (common development and distribution <license>|cddl) <v1>
eupl-1.2; european eupl; (european union public <license>|eupl) <v1.2>
eupl-1.1; european eupl; (european union public <license>|eupl) <v1.1>
artistic-2.0; artistic; artistic <license> <v2>|artistic 2 0
artistic-1.0; artistic; artistic <license> <v1>|artistic 1 0
afl-3.0; academic afl; academic free <license> <v3>|afl 3 0
afl-2.1; academic afl; academic free <license> <v2.1>|afl 2 1
osl-3.0; software osl; open software <license> <v3>|osl 3 0
ecl-2.0; educational ecl; educational community <license> <v2>|ecl 2 0
lppl-1.3c; latex lppl; (latex project public <license>|lppl) <v1.3c>
ofl-1.1; font ofl; ((sil )?open font <license>|ofl) <v1.1>
php-3.01; php; php <license> <v3.01>|version 3 01 of the php <license>
zpl-2.1; zope zpl; (zope public <license>|zpl) <v2.1>
apsl-2.0; apple apsl; (apple public source <license>|apsl) <v2>
elastic-2.0; elastic elv2; elastic <license> <v2>|elv2
busl-1.1; business busl; (business source <license>|busl) <v1.1>
mulanpsl-2.0; mulan; mulan (psl|permissive software <license>) <v2>
cecill-2.1; cecill; cecill (<license> )?<v2.1>
cecill-b; cecill; cecill b
cecill-c; cecill; cecill c
mit-0; attribution; mit no attribution( <license>)?
0bsd; bsd 0bsd; bsd (0|zero) clause|(0|zero) clause bsd|0bsd
bsd-2-clause-patent; bsd; bsd (2 clause )?(plus )?patent
bsd-3-clause-clear; bsd; bsd 3 clause clear|clear bsd <license>
bsd-2-clause; bsd freebsd; bsd (2|two) clause|(2|two) clause bsd|(simplified bsd|freebsd) <license>
bsd-3-clause; bsd; bsd (3|three) clause|(3|three) clause bsd|(new|modified|revised) bsd <license>
bsd-4-clause; bsd; bsd (4|four) clause|(4|four) clause bsd|original bsd <license>
cc-by-nc-sa-4.0; cc commons; <cc by> <nc> <sa> <v4>
cc-by-nc-sa-3.0; cc commons; <cc by> <nc> <sa> <v3>
cc-by-nc-sa-2.5; cc commons; <cc by> <nc> <sa> <v2.5>
cc-by-nc-sa-2.0; cc commons; <cc by> <nc> <sa> <v2>
cc-by-nc-nd-4.0; cc commons; <cc by> <nc> <nd> <v4>
cc-by-nc-nd-3.0; cc commons; <cc by> <nc> <nd> <v3>
cc-by-nc-4.0; cc commons; <cc by> <nc> <v4>
cc-by-nc-3.0; cc commons; <cc by> <nc> <v3>
cc-by-nd-4.0; cc commons; <cc by> <nd> <v4>
cc-by-nd-3.0; cc commons; <cc by> <nd> <v3>
cc-by-sa-4.0; cc commons; <cc by> <sa> <v4>
cc-by-sa-3.0; cc commons; <cc by> <sa> <v3>
cc-by-sa-2.5; cc commons; <cc by> <sa> <v2.5>
cc-by-sa-2.0; cc commons; <cc by> <sa> <v2>
cc-by-4.0; cc commons; <cc by> <v4>
cc-by-3.0; cc commons; <cc by> <v3>
cc-by-2.5; cc commons; <cc by> <v2.5>
cc-by-2.0; cc commons; <cc by> <v2>
cdla-permissive; cdla community; (cdla|community data <license> agreement) permissive
cdla-sharing; cdla community; (cdla|community data <license> agreement) sharing
polyform-noncommercial; polyform; polyform non ?commercial
polyform-small-business; polyform; polyform small business
polyform-shield; polyform; polyform shield
"""

# Unversioned license names.
NAMES = """
agpl; affero agpl; <agpl>
lgpl; lesser library lgpl; <lgpl>
gpl; gnu gpl; gnu (gpl|(general )?public <license>)|gpl <license>d?|under (the )?gpl
gfdl; documentation gfdl; <gfdl>
mit; license licence licensed; (mit|expat)( style)? (<license>|licensed)
mit; license licence licencia licensed; (<license>|licencia|licensed under( the)?) mit
mit; lizenz; unter der mit lizenz
x11; x11; (mit )?x11 <license>
apache; apache; apache (software )?(<license>d?|lizenz)|(<license>|licencia) apache
bsd; bsd; bsd( style| like)? (<license>d?|lizenz)|(<license>|licencia) bsd
isc; isc; isc <license>d?|<license> isc
mpl; mozilla; mozilla public <license>
epl; eclipse; eclipse public <license>
bsd-3-clause; eclipse; eclipse distribution <license>
cddl; distribution cddl; common development and distribution <license>|cddl
cpl-1.0; common; common public <license>
cpal-1.0; attribution; common public attribution <license>
ipl-1.0; ibm; ibm public <license>
eupl; european eupl; european union public <license>|eupl
cecill; cecill; cecill
artistic; perl; perl artistic <license>|same terms as perl itself
afl; academic; academic free <license>
osl; software; open software <license>
lppl; latex lppl; latex project public <license>|lppl
ofl; font; (sil )?open font <license>
ms-pl; microsoft; microsoft public <license>
ms-rl; reciprocal; microsoft reciprocal <license>
rpl; reciprocal; reciprocal public <license>
npl; netscape; netscape public <license>
qpl-1.0; q; q public <license>
spl-1.0; sun; sun public <license>
upl-1.0; permissive; universal permissive <license>
bsl-1.0; boost; boost software <license>
zlib; zlib; zlib( libpng)? <license>
ncsa; ncsa; ncsa open source <license>
psf-2.0; python psf; (python software foundation|psf) <license>
php; php; php <license>
ruby; ruby; ruby <license>|same terms as ruby
postgresql; postgresql; postgresql <license>
openssl; openssl; openssl <license>
oldap; openldap; openldap public <license>
sleepycat; sleepycat; sleepycat <license>
vim; vim; vim <license>
ftl; freetype; freetype (project )?<license>
w3c; w3c; w3c (software|document)( and document)?( notice and)? <license>
unicode; unicode; unicode (inc )?<license>
nasa-1.3; nasa; nasa open source agreement
blueoak-1.0.0; oak; blue oak model <license>
hippocratic; hippocratic; hippocratic <license>
cern-ohl; cern; cern (ohl|open hardware <license>)
sspl-1.0; server sspl; server side public <license>|sspl
busl; business; business source <license>
fsl; functional; functional source <license>
commons-clause; commons; commons clause
openrail; openrail rail; openrail|open rail m
unlicense; unlicense; unlicense
wtfpl; wtfpl; wtfpl
beerware; beerware beer; beerware|beer ware <license>
odbl-1.0; database odbl; open database <license>|odbl
odc-by-1.0; commons odc; open data commons attribution <license>|odc by
pddl-1.0; dedication; public domain dedication and <license>
ogl; government; open government <license>
etalab; ouverte; licence ouverte
dl-de; datenlizenz; datenlizenz deutschland
lal; art; free art <license>|licence art libre
llvm-exception; llvm; with llvm exceptions?
classpath-exception-2.0; classpath; classpath exception
gcc-exception; gcc; gcc runtime library exception
cc0-1.0; cc0 zero; cc0|(creative commons|cc) zero
cc-by-nc-sa; cc commons; <cc by> <nc> <sa>
cc-by-nc-nd; cc commons; <cc by> <nc> <nd>
cc-by-nc; cc commons; <cc by> <nc>
cc-by-nd; cc commons; <cc by> <nd>
cc-by-sa; cc commons; <cc by> <sa>
cc-by; cc commons; <cc by>
cc-by-sa; namensnennung; namensnennung weitergabe unter gleichen bedingungen
cc-by-nc; namensnennung; namensnennung nicht ?kommerziell
cc-by-sa; partage; attribution partage dans les mêmes conditions
cc-by-nc; commerciale; attribution pas d[ ’]utilisation commerciale
cc-by-sa; atribución reconocimiento; (atribución|reconocimiento) compartir ?igual
cc-by-nc; atribución reconocimiento; (atribución|reconocimiento) no ?comercial
"""

# Rights notices that do not name a specific license.
NOTICES = """
all-rights-reserved; reserved; all rights reserved
all-rights-reserved; vorbehalten; alle rechte vorbehalten
all-rights-reserved; droits; tous (les )?droits r[éÉe]serv[éÉe]s
all-rights-reserved; derechos; todos los derechos reservados|reservados todos los derechos
all-rights-reserved; diritti; tutti i diritti (sono )?riservati
all-rights-reserved; direitos; todos os direitos reservados
all-rights-reserved; voorbehouden; alle rechten voorbehouden
creative-commons; commons reserved; creative commons|some rights reserved
public-domain; domain; (in|into|to) the public domain|public domain (mark|dedication)
public-domain; gemeinfrei domaine dominio; gemeinfrei|dans le domaine public|de dominio público
proprietary; proprietary; proprietary and confidential|confidential and proprietary
proprietary; agreement; end user <license> agreement
non-commercial; commercial noncommercial; non ?commercial (use|purposes) only|not for commercial use
research-only; purposes; for (academic |non ?commercial )?research purposes only
no-redistribution; redistribute redistributed; (do|may) not (be )?redistributed?
no-training; train training; not be used (to train|for training) <~3> (models?|systems?)
no-training; mining; text and data mining <~4> (reserved|prohibited)
"""


class Rule(NamedTuple):
    """A license detection rule. A ``base`` rule's label is reported even when suppressed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float
    base: bool = False


def parse_rules(
    table: str, priority: int, confidence: float, base: bool = False
) -> list[Rule]:
    """Parse a table of ``label; keywords; pattern`` lines into rules."""
    rows = (
        line.split("; ", 2) for line in re.sub(r"\n +", " ", table).strip().splitlines()
    )
    return [
        Rule(
            label,
            tuple(keywords.split()),
            _expand_phrases(pattern),
            priority,
            confidence,
            base,
        )
        for label, keywords, pattern in rows
    ]


def _expand_phrases(pattern: str) -> str:
    pattern = re.sub(r"<~(\d+)> ", r"([^ ]+ ){0,\1}?", pattern)
    pattern = re.sub(r"<v(\d)>", r"(version |ver |v ?)?\1( 0)?", pattern)
    pattern = re.sub(r"<v(\d)\.(\w+)>", r"(version |ver |v ?)?\1 \2", pattern)
    return re.sub(
        r"<([a-z ]+)>", lambda match: f"({_expand_phrases(PHRASES[match[1]])})", pattern
    )


RULES = (
    *parse_rules(DISCLAIMERS, priority=8, confidence=0.0),
    *parse_rules(IDENTIFIERS, priority=7, confidence=1.0),
    *parse_rules(WORDINGS, priority=6, confidence=0.98),
    *parse_rules(LINKS, priority=5, confidence=0.95),
    *parse_rules(VERSIONS, priority=4, confidence=0.9),
    *parse_rules(NAMES, priority=3, confidence=0.75),
    *parse_rules(BASE_PHRASES, priority=2, confidence=0.6, base=True),
    *parse_rules(NOTICES, priority=1, confidence=0.5),
)
