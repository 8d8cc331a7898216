"""Signatures of licences and other terms of use, most telling rules first within a priority.

One rule a line, with two blanks between its fields: label, priority, keyword,
how many words before the keyword the signature begins, and a pattern over
lower-case words parted by single blanks. Priority 3 is for the plain phrases
that are always reported, 2 for a certain licence or version, 1 for general
wording.
"""

from __future__ import annotations

from typing import NamedTuple

_RULES = r"""
cc-by  3  cc  0  cc by
gpl  3  general  0  general public license
reserved  3  reserved  2  all rights reserved
apache-2.0  2  apache  0  apache license( version)? 2( 0)?
apache-2.0  2  apache  0  apache 2( 0)?( license)?
apache-1.1  2  apache  0  apache( software)? license( version)? 1 1
apache-1.0  2  apache  0  apache( software)? license( version)? 1 0
apache  1  apache  0  apache( software)? license
apache  1  apache  2  under the apache
apache-2.0  2  apache  1  www apache org licenses license 2 0
mit  2  mit  0  mit licen[sc]e
mit  2  mit  2  under the mit
mit  2  mit  1  the mit license
mit  2  charge  6  permission is hereby granted free of charge
mit-0  2  mit  0  mit no attribution( license)?
expat  1  expat  0  expat licen[sc]e
x11  2  x11  0  x11 licen[sc]e
gpl-3.0  2  gnu  0  gnu general public license( as published by the free software foundation)?( either)? version 3
gpl-2.0  2  gnu  0  gnu general public license( as published by the free software foundation)?( either)? version 2
gpl-1.0  2  gnu  0  gnu general public license( as published by the free software foundation)?( either)? version 1
gpl-3.0  2  gnu  0  gnu gpl v?( version )?3
gpl-2.0  2  gnu  0  gnu gpl v?( version )?2
gpl  1  gnu  0  gnu( general public license| gpl)
gpl-3.0  2  gplv3  0  gplv3
gpl-2.0  2  gplv2  0  gplv2
gpl-3.0  2  gpl  0  gpl (version |v )?3( 0)?
gpl-2.0  2  gpl  0  gpl (version |v )?2( 0)?
gpl  1  gpl  0  gpl
agpl-3.0  2  affero  1  gnu affero general public license version 3
agpl  1  affero  0  affero general public license
agpl-3.0  2  agpl  0  agpl (version |v )?3( 0)?
agpl-3.0  2  agplv3  0  agplv3
agpl  1  agpl  0  agpl
lgpl-3.0  2  lesser  1  gnu lesser general public license version 3
lgpl-2.1  2  lesser  1  gnu lesser general public license version 2 1
lgpl  1  lesser  0  lesser general public license
lgpl-2.0  2  library  1  gnu library general public license version 2
lgpl  1  library  0  library general public license
lgpl-3.0  2  lgpl  0  lgpl (version |v )?3( 0)?
lgpl-2.1  2  lgpl  0  lgpl (version |v )?2 1
lgpl-3.0  2  lgplv3  0  lgplv3
lgpl  1  lgpl  0  lgpl
gfdl  2  documentation  2  gnu free documentation license
gfdl  1  gfdl  0  gfdl
fsf  1  foundation  2  free software foundation
bsd-3-clause  2  bsd  0  bsd 3 clause( license)?
bsd-2-clause  2  bsd  0  bsd 2 clause( license)?
bsd-4-clause  2  bsd  0  bsd 4 clause( license)?
bsd-3-clause  2  bsd  2  3 clause bsd( license)?
bsd-2-clause  2  bsd  2  2 clause bsd( license)?
bsd-3-clause  2  bsd  1  (new|modified|revised) bsd( license)?
bsd-2-clause  2  bsd  1  (simplified|freebsd) bsd( license)?
0bsd  2  bsd  2  zero clause bsd
0bsd  2  0bsd  0  0bsd
bsd  1  bsd  0  bsd( style)? licen[sc]e
bsd-source  2  redistributions  0  redistributions of source code must retain the above copyright notice
bsd-binary  2  redistributions  0  redistributions in binary form must reproduce the above copyright notice
bsd-endorse  2  endorse  4  may be used to endorse or promote products
mpl-2.0  2  mozilla  0  mozilla public license (version |v )?2( 0)?
mpl-1.1  2  mozilla  0  mozilla public license (version |v )?1 1
mpl  1  mozilla  0  mozilla public license
mpl-2.0  2  mpl  0  mpl (version |v )?2( 0)?
mpl  1  mpl  0  mpl
epl-2.0  2  eclipse  0  eclipse public license (version |v )?2( 0)?
epl-1.0  2  eclipse  0  eclipse public license (version |v )?1( 0)?
epl  1  eclipse  0  eclipse public license
edl-1.0  2  eclipse  0  eclipse distribution license
epl-2.0  2  epl  0  epl 2 0
epl-1.0  2  epl  0  epl 1 0
cddl-1.0  2  cddl  0  cddl( version)? 1 0
cddl-1.1  2  cddl  0  cddl( version)? 1 1
cddl  1  cddl  0  cddl
cddl  2  distribution  3  common development and distribution license
cpl-1.0  2  common  0  common public license( version)? 1 0
cpl  1  common  0  common public license
cpal-1.0  2  attribution  2  common public attribution license
eupl-1.2  2  eupl  0  eupl (version |v )?1 2
eupl-1.1  2  eupl  0  eupl (version |v )?1 1
eupl  1  eupl  0  eupl
eupl  2  european  0  european union public licen[sc]e
cecill  2  cecill  0  cecill( free software license)?( agreement)?
isc  2  isc  0  isc licen[sc]e
isc  2  fee  16  permission to use copy modify and or distribute this software for any purpose with or without fee
zlib  2  zlib  0  zlib( libpng)? licen[sc]e
libpng  2  libpng  0  libpng licen[sc]e
boost-1.0  2  boost  0  boost software license( version)? 1 0
boost  1  boost  0  boost software license
bsl-1.1  2  business  0  business source license( version)? 1 1
bsl  1  business  0  business source license
sspl-1.0  2  sspl  0  sspl
sspl-1.0  2  server  0  server side public license
elastic-2.0  2  elastic  0  elastic license( version)? 2( 0)?
elastic  1  elastic  0  elastic license
unlicense  2  unlicense  0  unlicense
unlicense  2  unencumbered  2  free and unencumbered software released into the public domain
public-domain  2  domain  1  public domain
public-domain  2  domain  4  (released|placed|dedicated) (into|in|to) the public domain
public-domain  2  dedication  2  public domain dedication
wtfpl  2  wtfpl  0  wtfpl
beerware  2  beerware  0  beerware( license)?
beerware  2  beer  0  beer ware license
artistic-2.0  2  artistic  0  artistic license (version )?2( 0)?
artistic-1.0  2  artistic  0  artistic license (version )?1( 0)?
artistic  1  artistic  0  artistic license
perl  2  perl  5  under the same terms as perl( itself)?
python-2.0  2  python  0  python( software foundation)? license( version)? 2
psf  1  python  0  python( software foundation)? license
psf-2.0  2  psf  0  psf license
ruby  2  ruby  0  ruby licen[sc]e
php-3.01  2  php  0  php license( version)? 3 01
php  1  php  0  php licen[sc]e
openssl  2  openssl  0  openssl licen[sc]e
postgresql  2  postgresql  0  postgresql licen[sc]e
ncsa  2  ncsa  0  ncsa( open source)? licen[sc]e
ncsa  2  illinois  2  university of illinois( ncsa)? open source license
curl  2  curl  0  curl licen[sc]e
vim  2  vim  0  vim licen[sc]e
tcl  2  tcl  0  tcl( tk)? licen[sc]e
w3c  2  w3c  0  w3c( software)?( notice and)? licen[sc]e
ofl-1.1  2  sil  0  sil open font license( version)?( 1 1)?
ofl  1  ofl  0  ofl( 1 1)?
ubuntu-font  2  ubuntu  0  ubuntu font licen[sc]e
osl-3.0  2  osl  0  osl( version)? 3 0
osl  2  open  0  open software license
afl-3.0  2  academic  0  academic free license
ecl-2.0  2  educational  0  educational community license
ms-pl  2  microsoft  0  microsoft public license
ms-rl  2  microsoft  0  microsoft reciprocal license
ms-pl  2  ms  0  ms pl
ibm-ipl  2  ibm  0  ibm public license
intel  2  intel  0  intel( simplified)?( software| open source) license
nvidia  2  nvidia  0  nvidia( software| open model)? license
oracle-bcl  2  oracle  0  oracle binary code license
sun-bcl  2  sun  0  sun( microsystems)?( binary code| public) license
apple-apsl  2  apple  0  apple public source license
netscape  2  netscape  0  netscape public license
lucent  2  lucent  0  lucent public license
nokia  2  nokia  0  nokia open source license
sleepycat  2  sleepycat  0  sleepycat( software)? license
qpl-1.0  2  qpl  0  qpl( version)?( 1 0)?
qpl-1.0  2  q  0  q public license
zpl-2.1  2  zope  0  zope public license
json  2  evil  6  shall be used for good not evil
blueoak  2  blue  0  blue oak model license
hippocratic  2  hippocratic  0  hippocratic license
mulan-psl-2.0  2  mulan  0  mulan( permissive software license)?( psl)?
upl-1.0  2  upl  0  upl( 1 0)?
upl-1.0  2  universal  0  universal permissive license
odbl-1.0  2  odbl  0  odbl( 1 0)?
odbl-1.0  2  database  1  open database license
odc-by  2  odc  0  odc by
odc-by  2  data  1  open data commons( attribution license)?
pddl  2  pddl  0  pddl
ogl-uk  2  government  1  open government licen[sc]e
etalab  2  etalab  0  etalab( licence ouverte)?
cdla-permissive  2  cdla  0  cdla permissive
cdla-sharing  2  cdla  0  cdla sharing
openrail  2  openrail  0  openrail( m)?
openrail  2  rail  0  rail license
llama  2  llama  0  llama( [0-9]+)* community license
gemma  2  gemma  0  gemma terms of use
cc-by-nc-nd-4.0  2  cc  0  cc by nc nd 4( 0)?
cc-by-nc-sa-4.0  2  cc  0  cc by nc sa 4( 0)?
cc-by-nc-4.0  2  cc  0  cc by nc 4( 0)?
cc-by-sa-4.0  2  cc  0  cc by sa 4( 0)?
cc-by-nd-4.0  2  cc  0  cc by nd 4( 0)?
cc-by-4.0  2  cc  0  cc by 4( 0)?
cc-by-nc-nd-3.0  2  cc  0  cc by nc nd 3( 0)?
cc-by-nc-sa-3.0  2  cc  0  cc by nc sa 3( 0)?
cc-by-nc-3.0  2  cc  0  cc by nc 3( 0)?
cc-by-sa-3.0  2  cc  0  cc by sa 3( 0)?
cc-by-3.0  2  cc  0  cc by 3( 0)?
cc-by-nc-nd  1  cc  0  cc by nc nd
cc-by-nc-sa  1  cc  0  cc by nc sa
cc-by-nc  1  cc  0  cc by nc
cc-by-sa  1  cc  0  cc by sa
cc-by-nd  1  cc  0  cc by nd
cc0-1.0  2  cc0  0  cc0( 1 0)?
cc0-1.0  2  cc  0  cc 0( 1 0)?
cc0-1.0  2  creative  0  creative commons zero
cc-by-nc-nd  2  creative  0  creative commons attribution non ?commercial no ?deriv(ative)?s
cc-by-nc-sa  2  creative  0  creative commons attribution non ?commercial share ?alike
cc-by-nc  2  creative  0  creative commons attribution non ?commercial
cc-by-sa  2  creative  0  creative commons attribution share ?alike
cc-by-nd  2  creative  0  creative commons attribution no ?deriv(ative)?s
cc-by  2  creative  0  creative commons attribution
cc  1  creative  0  creative commons
cc-by  2  creativecommons  0  creativecommons org licenses by [1-4] [0-9]
cc-by-sa  2  creativecommons  0  creativecommons org licenses by sa [1-4] [0-9]
cc-by-nc  2  creativecommons  0  creativecommons org licenses by nc [1-4] [0-9]
cc-by-nc-sa  2  creativecommons  0  creativecommons org licenses by nc sa [1-4] [0-9]
cc-by-nd  2  creativecommons  0  creativecommons org licenses by nd [1-4] [0-9]
cc-by-nc-nd  2  creativecommons  0  creativecommons org licenses by nc nd [1-4] [0-9]
cc0-1.0  2  creativecommons  0  creativecommons org publicdomain zero 1 0
spdx  1  spdx  0  spdx license identifier
spdx-mit  2  spdx  0  spdx license identifier mit
spdx-apache-2.0  2  spdx  0  spdx license identifier apache 2 0
spdx-gpl  2  spdx  0  spdx license identifier gpl [1-3] [0-9]( only| or later)?
spdx-lgpl  2  spdx  0  spdx license identifier lgpl [1-3] [0-9]( only| or later)?
spdx-agpl  2  spdx  0  spdx license identifier agpl [1-3] [0-9]( only| or later)?
spdx-bsd  2  spdx  0  spdx license identifier bsd [0-4] clause
spdx-mpl  2  spdx  0  spdx license identifier mpl [12] [0-9]
spdx-isc  2  spdx  0  spdx license identifier isc
copyright  1  copyright  0  copyright( c)? [12][0-9]{3}( [12][0-9]{3})?
copyright  1  copyrighted  0  copyrighted (material|work)
copyright-owner  1  copyright  3  (owned|held) by the copyright (holder|owner)s?
proprietary  2  proprietary  0  proprietary and confidential
proprietary  2  confidential  0  confidential and proprietary
no-redistribution  2  prohibited  2  (reproduction|redistribution|copying) is prohibited
no-redistribution  2  prohibited  3  (reproduction|redistribution|copying) is strictly prohibited
no-commercial-use  2  commercial  2  not for commercial use
no-commercial-use  2  commercial  1  non commercial use( only)?
research-only  2  research  1  for research( purposes| use)? only
evaluation-only  2  evaluation  1  for evaluation( purposes| use)? only
permission-needed  2  permission  2  without written permission
permission-needed  2  permission  3  without prior written permission
permission-needed  1  permission  1  without permission
eula  2  eula  0  eula
eula  2  user  1  end user licen[sc]e agreement
as-is  1  warranty  2  without any warranty
as-is  1  warranty  1  without warranty
as-is  2  warranties  1  without warranties or conditions of any kind
dual  1  dual  0  dual licensed
licensed  1  licensed  0  licensed under
licensed  1  released  0  released under the
trademark  1  trademark  2  is a trademark
trademark  1  trademark  3  is a registered trademark
fair-use  1  fair  0  fair use
patent  1  patent  0  patent (pending|licen[sc]e)
embargo  1  embargoed  0  embargoed until
terms  1  terms  0  terms (of|and) (use|service|conditions)
"""


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    before: int
    pattern: str


RULES = tuple(
    Rule(label, int(priority), keyword, int(before), pattern)
    for label, priority, keyword, before, pattern in (line.split("  ") for line in _RULES.strip().splitlines())
)
