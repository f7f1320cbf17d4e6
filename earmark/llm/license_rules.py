"""Signatures of licences in running text.

Each line of ``SIGNATURES`` reads: label, priority, regular expression. An
expression is matched against lower-case words joined by single spaces, from a
word on, and ends at the end of a word; its first word is plain text and serves as
the keyword that has to be seen before the expression is tried. Priority 1 names a
licence and its version, 2 a licence, 3 a family or a general notice. Where one
detection lies within another, the better priority stays.
"""

from __future__ import annotations

import re
from typing import NamedTuple

SIGNATURES = """
apache-1.0 1 apache (?:software )?license (?:version |v )?1 0
apache-1.0 1 apache 1 0
apache-1.1 1 apache (?:software )?license (?:version |v )?1 1
apache-1.1 1 apache 1 1
apache-2.0 1 apache (?:software )?license (?:version |v )?2(?: 0)?
apache-2.0 1 apache (?:version |v )?2 0(?: licen[sc]ed?)?
apache-2.0 1 asl (?:version |v )?2 0
apache-2.0 1 www apache org licenses license 2 0
apache 2 apache (?:software )?license
mit 2 mit license
mit 2 mit licensed
mit 2 expat license
mit 2 licensed under (?:the )?(?:terms of the )?(?:mit|expat)
mit 2 permission is hereby granted free of charge to any person obtaining a copy
mit 2 opensource org licenses mit
mit-0 1 mit no attribution
mit-0 1 mit 0 license
bsd-2-clause 1 bsd 2 clause(?: license)?
bsd-2-clause 1 2 clause bsd
bsd-2-clause 1 simplified bsd(?: license)?
bsd-2-clause 1 freebsd license
bsd-3-clause 1 bsd 3 clause(?: license)?
bsd-3-clause 1 3 clause bsd
bsd-3-clause 1 new bsd license
bsd-3-clause 1 modified bsd license
bsd-3-clause 1 revised bsd license
bsd-3-clause 1 neither the name of .{1,60} nor the names of its contributors
bsd-4-clause 1 bsd 4 clause
bsd-4-clause 1 original bsd license
bsd-4-clause 1 all advertising materials mentioning features
bsd 2 bsd license
bsd 2 bsd style license
bsd 2 redistribution and use in source and binary forms
0bsd 1 zero clause bsd
0bsd 1 0bsd
isc 2 isc license
isc 2 permission to use copy modify and or distribute this software
gpl-1.0 1 gpl (?:version |v )?1(?: 0)?
gpl-1.0 1 gplv1
gpl-1.0 1 gnu general public license (?:as published by the free software foundation )?(?:version |v )1
gpl-2.0 1 gpl (?:version |v )?2(?: 0)?
gpl-2.0 1 gplv2
gpl-2.0 1 gnu general public license (?:as published by the free software foundation )?(?:version |v )2
gpl-2.0 1 gnu gpl (?:version |v )?2
gpl-2.0-or-later 1 gpl 2 0 or later
gpl-2.0-or-later 1 gpl (?:version |v )?2(?: 0)? or (?:any )?later
gpl-2.0-or-later 1 gnu general public license (?:version |v )?2 or (?:at your option )?any later version
gpl-3.0 1 gpl (?:version |v )?3(?: 0)?
gpl-3.0 1 gplv3
gpl-3.0 1 gnu general public license (?:as published by the free software foundation )?(?:version |v )3
gpl-3.0 1 gnu gpl (?:version |v )?3
gpl-3.0-or-later 1 gpl 3 0 or later
gpl-3.0-or-later 1 gpl (?:version |v )?3(?: 0)? or (?:any )?later
gpl-3.0-or-later 1 gnu general public license (?:version |v )?3 or (?:at your option )?any later version
gpl 2 gnu general public license
gpl 2 gnu gpl
gpl 2 gnu public license
lgpl-2.0 1 lgpl (?:version |v )?2 0
lgpl-2.0 1 gnu library general public license
lgpl-2.1 1 lgpl (?:version |v )?2 1
lgpl-2.1 1 lgplv2
lgpl-2.1 1 gnu lesser general public license (?:as published by the free software foundation )?(?:version |v )2 1
lgpl-3.0 1 lgpl (?:version |v )?3(?: 0)?
lgpl-3.0 1 lgplv3
lgpl-3.0 1 gnu lesser general public license (?:as published by the free software foundation )?(?:version |v )3
lgpl 2 gnu lesser general public license
lgpl 2 lesser general public license
lgpl 2 gnu lgpl
agpl-3.0 1 agpl (?:version |v )?3(?: 0)?
agpl-3.0 1 agplv3
agpl-3.0 1 gnu affero general public license (?:as published by the free software foundation )?(?:version |v )3
agpl 2 gnu affero general public license
agpl 2 affero general public license
agpl 2 gnu agpl
gfdl-1.1 1 gnu free documentation license (?:version |v )1 1
gfdl-1.2 1 gnu free documentation license (?:version |v )1 2
gfdl-1.3 1 gnu free documentation license (?:version |v )1 3
gfdl 2 gnu free documentation license
gfdl 2 gnu fdl
mpl-1.0 1 mozilla public license (?:version |v )?1 0
mpl-1.1 1 mozilla public license (?:version |v )?1 1
mpl-1.1 1 mpl (?:version |v )?1 1
mpl-2.0 1 mozilla public license (?:version |v )?2(?: 0)?
mpl-2.0 1 mpl (?:version |v )?2 0
mpl-2.0 1 mozilla org mpl 2 0
mpl 2 mozilla public license
epl-1.0 1 eclipse public license (?:version |v )?1 0
epl-1.0 1 epl (?:version |v )?1 0
epl-2.0 1 eclipse public license (?:version |v )?2 0
epl-2.0 1 epl (?:version |v )?2 0
epl 2 eclipse public license
edl-1.0 1 eclipse distribution license
cddl-1.0 1 cddl (?:version |v )?1 0
cddl-1.1 1 cddl (?:version |v )?1 1
cddl 2 common development and distribution license
cpl-1.0 1 common public license (?:version |v )?1 0
cpl 2 common public license
cpal-1.0 1 common public attribution license
eupl-1.1 1 european union public licen[cs]e (?:version |v )?1 1
eupl-1.2 1 european union public licen[cs]e (?:version |v )?1 2
eupl-1.1 1 eupl (?:version |v )?1 1
eupl-1.2 1 eupl (?:version |v )?1 2
eupl 2 european union public licen[cs]e
cecill-2.1 1 cecill (?:version |v )?2 1
cecill-b 1 cecill b
cecill-c 1 cecill c
cecill 2 cecill(?: free software)? licen[cs]e
artistic-1.0 1 artistic license (?:version |v )?1 0
artistic-2.0 1 artistic license (?:version |v )?2 0
artistic 2 artistic license
zlib 2 zlib license
zlib 2 zlib libpng license
libpng 2 libpng license
bsl-1.0 1 boost software license(?: version 1 0)?
bsl-1.0 1 bsl 1 0
busl-1.1 1 business source license(?: (?:version )?1 1)?
busl-1.1 1 busl 1 1
sspl-1.0 1 server side public license
elastic-2.0 1 elastic license (?:version |v )?2 0
elastic 2 elastic license
unlicense 1 unlicense
unlicense 1 this is free and unencumbered software released into the public domain
wtfpl 1 wtfpl
wtfpl 1 do what the fuck you want to public license
beerware 1 beerware license
beerware 1 beer ware license
ms-pl 1 microsoft public license
ms-pl 1 ms pl
ms-rl 1 microsoft reciprocal license
psf-2.0 1 python software foundation license(?: version 2)?
psf-2.0 1 psf license(?: agreement)?
php-3.01 1 php license (?:version |v )?3 01
php 2 php license
ruby 2 ruby license
perl 2 same terms as perl itself
openssl 2 openssl license
openldap 2 openldap public license
postgresql 2 postgresql license
curl 2 curl license
ntp 2 ntp license
x11 2 x11 license
vim 2 vim license
w3c 2 w3c software notice and license
w3c 2 w3c software license
unicode 2 unicode license agreement
unicode 2 unicode license v3
ofl-1.0 1 sil open font license (?:version |v )?1 0
ofl-1.1 1 sil open font license (?:version |v )?1 1
ofl-1.1 1 ofl 1 1
ofl 2 sil open font license
ofl 2 open font license
ipa 2 ipa font license
ncsa 1 university of illinois ncsa open source license
ncsa 1 ncsa open source license
afl-3.0 1 academic free license (?:version |v )?3 0
afl 2 academic free license
osl-3.0 1 open software license (?:version |v )?3 0
osl 2 open software license
ecl-2.0 1 educational community license(?: version 2 0)?
upl-1.0 1 universal permissive license(?: version 1 0)?
apsl-2.0 1 apple public source license(?: version 2 0)?
qpl-1.0 1 q public license(?: version 1 0)?
sleepycat 1 sleepycat license
watcom-1.0 1 sybase open watcom public license
mulanpsl-2.0 1 mulan psl v2
mulanpsl-2.0 1 mulan permissive software license version 2
blueoak-1.0.0 1 blue oak model license
hippocratic 1 hippocratic license
json 1 shall be used for good not evil
odbl-1.0 1 open database license(?: (?:version |v )?1 0)?
odbl-1.0 1 odbl
odc-by-1.0 1 open data commons attribution license
pddl-1.0 1 open data commons public domain dedication
pddl-1.0 1 pddl
ogl-uk-3.0 1 open government licen[cs]e (?:version |v )?3 0
ogl-uk 2 open government licen[cs]e
cdla-permissive 1 community data license agreement permissive
cdla-sharing 1 community data license agreement sharing
openrail 1 openrail m?
openrail 1 responsible ai license
llama 1 llama (?:2 |3 )?community license
cc0-1.0 1 cc0(?: 1 0)?
cc0-1.0 1 creative commons zero
cc0-1.0 1 creative commons cc0
cc-pdm 1 public domain mark
public-domain 3 released into the public domain
public-domain 3 dedicated to the public domain
public-domain 3 in the public domain
creative-commons 3 creative commons license
creative-commons 3 creativecommons org licenses
reserved 3 some rights reserved
reserved 3 no rights reserved
copyright 3 copyright (?:c )?(?:19|20)[0-9][0-9]
copyright 3 copyright (?:by |c )
proprietary 3 proprietary and confidential
proprietary 3 unauthorized copying of this file
proprietary 3 may not be reproduced
proprietary 3 end user license agreement
non-commercial 3 for non commercial use only
non-commercial 3 for research purposes only
open-source 3 licensed under an open source license
licence-notice 3 licensed under
licence-notice 3 released under the
licence-notice 3 spdx license identifier
licence-notice 3 see the license file
licence-notice 3 see license for details
"""

# Creative Commons licences: each set of conditions in its short and its long form, for every version.
CONDITIONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Phrases that are reported wherever they stand, whatever else covers them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Rule(NamedTuple):
    keyword: str
    pattern: str
    label: str
    priority: int
    phrase: bool


def rules() -> list[Rule]:
    """Every signature with its keyword, in order of priority."""
    lines = [line.split(" ", 2) for line in SIGNATURES.strip().splitlines()]
    for short, long in CONDITIONS.items():
        words = short.replace("-", " ")
        for form in (f"cc {words}", f"creative commons {long}", f"creativecommons org licenses {words}"):
            lines.append([f"cc-{short}", "2", form])
            lines += [[f"cc-{short}-{v}", "1", f"{form} (?:international |unported |license )?{v.replace('.', ' ')}"] for v in VERSIONS]
    found = [Rule(re.match(r"[a-z0-9]+", p)[0], f"^(?:{p.strip()})(?= |$)", label, int(priority), False) for label, priority, p in lines]
    found += [Rule(p.split()[0], f"^{p}(?= |$)", label, 3, True) for p, label in PHRASES.items()]
    return sorted(found, key=lambda r: r.priority)
