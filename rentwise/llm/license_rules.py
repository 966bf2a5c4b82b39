"""Signatures of licences, the most telling first.

One rule a line: label, confidence in hundredths, the words of which a match
has at least one, and a regular expression.  Expressions are matched against
whole words of text in lower case, without punctuation and with single blanks:
``Apache-2.0`` reads ``apache 2 0``.  Longer wordings stand above the shorter
ones they contain, because an earlier rule suppresses later ones inside its match.
"""

from __future__ import annotations

SIGNATURES = r"""
# Machine-readable tags
apache-2           99 spdx          spdx license identifier apache 2 0
apache-1.1         99 spdx          spdx license identifier apache 1 1
mit-0              99 spdx          spdx license identifier mit 0
mit                99 spdx          spdx license identifier mit
bsd-2-clause       99 spdx          spdx license identifier bsd 2 clause
bsd-3-clause       99 spdx          spdx license identifier bsd 3 clause
bsd-4-clause       99 spdx          spdx license identifier bsd 4 clause
0bsd               99 spdx          spdx license identifier 0bsd
isc                99 spdx          spdx license identifier isc
agpl-3             99 spdx          spdx license identifier agpl 3 0( only| or later)?
lgpl-2.1           99 spdx          spdx license identifier lgpl 2 1( only| or later)?
lgpl-3             99 spdx          spdx license identifier lgpl 3 0( only| or later)?
gpl-2              99 spdx          spdx license identifier gpl 2 0( only| or later)?
gpl-3              99 spdx          spdx license identifier gpl 3 0( only| or later)?
mpl-2              99 spdx          spdx license identifier mpl 2 0
epl-2              99 spdx          spdx license identifier epl 2 0
cc0-1              99 spdx          spdx license identifier cc0 1 0
cc-by-nc           99 spdx          spdx license identifier cc by nc \d 0
cc-by-sa           99 spdx          spdx license identifier cc by sa \d 0
cc-by              99 spdx          spdx license identifier cc by \d 0
unlicense          99 spdx          spdx license identifier unlicense
zlib               99 spdx          spdx license identifier zlib
boost-1            99 spdx          spdx license identifier bsl 1 0

# Creative Commons: the most restricted forms first
cc-by-nc-nd        97 creative      creative commons attribution non ?commercial no ?deriv(s|ative|atives)( works)?( \d \d)?( \S+){0,2} licen[cs]e
cc-by-nc-sa        97 creative      creative commons attribution non ?commercial share ?alike( \d \d)?( \S+){0,2} licen[cs]e
cc-by-nc           97 creative      creative commons attribution non ?commercial( \d \d)?( international| unported| generic)? licen[cs]e
cc-by-nd           97 creative      creative commons attribution no ?deriv(s|ative|atives)( works)?( \d \d)?( \S+){0,2} licen[cs]e
cc-by-sa           97 creative      creative commons attribution share ?alike( \d \d)?( international| unported| generic)? licen[cs]e
cc-by              97 creative      creative commons attribution( \d \d)?( international| unported| generic)? licen[cs]e
cc-by-nc-nd        90 creativecommons  creativecommons org licenses by nc nd( \d \d)?
cc-by-nc-sa        90 creativecommons  creativecommons org licenses by nc sa( \d \d)?
cc-by-nc           90 creativecommons  creativecommons org licenses by nc( \d \d)?
cc-by-nd           90 creativecommons  creativecommons org licenses by nd( \d \d)?
cc-by-sa           90 creativecommons  creativecommons org licenses by sa( \d \d)?
cc-by              90 creativecommons  creativecommons org licenses by( \d \d)?
cc0-1              90 creativecommons  creativecommons org publicdomain zero( 1 0)?
public-domain      85 creativecommons  creativecommons org publicdomain mark( 1 0)?
cc-by-nc-nd        85 cc            cc by nc nd( \d \d)?
cc-by-nc-sa        85 cc            cc by nc sa( \d \d)?
cc-by-nc           85 cc            cc by nc( \d \d)?
cc-by-nd           85 cc            cc by nd( \d \d)?
cc-by-sa           85 cc            cc by sa( \d \d)?
cc-by              75 cc            cc by( \d \d)
cc0-1              95 cc0           cc0 1 0 universal( public domain dedication)?
cc0-1              80 cc0           (released|available|licensed|dedicated|published) (under|with|by|using) (the )?cc0
cc-unspecified     60 creative      (under|with|by) an? creative commons licen[cs]e

# GNU licences: Affero, Lesser and Library before the plain one
agpl-3             97 affero        gnu affero general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?3( 0)?( of the licen[cs]e)?( or( at your option)? any later version)?
lgpl-2.1           97 lesser        gnu lesser general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?2 1( of the licen[cs]e)?( or( at your option)? any later version)?
lgpl-3             97 lesser        gnu lesser general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?3( 0)?( of the licen[cs]e)?( or( at your option)? any later version)?
lgpl-2             97 library       gnu library general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?2( 0)?( of the licen[cs]e)?( or( at your option)? any later version)?
gfdl-1.3           97 documentation gnu free documentation licen[cs]e( version)? 1 3( or any later version)?
gfdl-1.2           97 documentation gnu free documentation licen[cs]e( version)? 1 2( or any later version)?
gfdl-1.1           97 documentation gnu free documentation licen[cs]e( version)? 1 1( or any later version)?
gpl-2-classpath    97 classpath     (gnu general public licen[cs]e|gpl)( version)?( 2)?( only)? with( the)? classpath exception
gpl-3              97 general       gnu general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?3( 0)?( of the licen[cs]e)?( or( at your option)? any later version)?
gpl-2              97 general       gnu general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?2( 0)?( of the licen[cs]e)?( or( at your option)? any later version)?
gpl-1              97 general       gnu general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?1( 0)?( of the licen[cs]e)?( or( at your option)? any later version)?
agpl-3             85 agpl,agplv3,agpl3  (agpl ?v?|agpl v(ersion)? )3( 0)?( or later| only)?
lgpl-2.1           85 lgpl,lgplv2,lgpl2  (lgpl ?v?|lgpl v(ersion)? )2 1( or later| only)?
lgpl-3             85 lgpl,lgplv3,lgpl3  (lgpl ?v?|lgpl v(ersion)? )3( 0)?( or later| only)?
lgpl-2             85 lgpl,lgplv2,lgpl2  (lgpl ?v?|lgpl v(ersion)? )2( 0)?( or later| only)?
gpl-3              85 gpl,gplv3,gpl3     (gpl ?v?|gpl v(ersion)? )3( 0)?( or later| only)?
gpl-2              85 gpl,gplv2,gpl2     (gpl ?v?|gpl v(ersion)? )2( 0)?( or later| only)?
agpl               70 affero        gnu affero general public licen[cs]e
lgpl               70 lesser,library     gnu (lesser|library) general public licen[cs]e
gfdl               70 documentation gnu free documentation licen[cs]e
gpl                70 general       gnu general public licen[cs]e
gpl                60 gpl           (under|by) the( terms of the)?( gnu)? gpl
lgpl               60 lgpl          (under|by) the( terms of the)?( gnu)? lgpl
agpl               60 agpl          (under|by) the( terms of the)?( gnu)? agpl

# Apache
apache-2           98 apache        licensed under the apache licen[cs]e version 2 0( the licen[cs]e you may not use this file except in compliance with the licen[cs]e)?
apache-2           97 apache        apache licen[cs]e version 2 0 january 2004
apache-2           95 apache        apache( software)? licen[cs]e( version | v ?| )2( 0)?
apache-2           90 apache        apache org licenses license 2 0( txt| html)?
apache-2           80 apache        apache 2( 0)? licen[cs]ed?
apache-1.1         95 apache        apache( software)? licen[cs]e( version)? 1 1
apache-1           95 apache        apache( software)? licen[cs]e( version)? 1( 0)?
apache             65 apache        (under|by) the( terms of the)? apache( software)? licen[cs]e

# MIT and its relatives
mit                98 hereby        permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files( the software)? to deal in the software without restriction
mit-0              95 attribution   mit no attribution( licen[cs]e)?
mit-0              90 mit           mit 0 licen[cs]e
mit                95 mit           (under|by) the( terms of the)? mit licen[cs]e
mit                95 mit           the mit licen[cs]e( mit)?( copyright)?
mit                90 mit           opensource org licenses mit( license)?( php)?
mit                85 mit           mit licen[cs]ed?
mit                85 expat         expat licen[cs]e
x11                90 x11           (x11|mit x11|x11 mit) licen[cs]e
mit-advertising    90 enna          mit enna licen[cs]e
json               95 evil          the software shall be used for good not evil
hpnd               90 hpnd,historical  (hpnd|historical permission notice and disclaimer)( licen[cs]e)?
isc                97 isc,hereby    permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0bsd               95 hereby        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc                85 isc           isc licen[cs]ed?
ntp                85 ntp           ntp licen[cs]e
curl               85 curl          curl licen[cs]e
icu                85 icu           icu licen[cs]e
unicode            90 unicode       unicode( data files and software)? licen[cs]e( agreement)?
postgresql         90 postgresql    postgresql licen[cs]e
ncsa               95 ncsa          university of illinois ncsa open source licen[cs]e
ncsa               85 ncsa          ncsa licen[cs]e
upl-1              90 universal,upl (universal permissive licen[cs]e|upl)( upl)?( version | v ?| )1( 0)?
blueoak-1          90 oak           blue oak model licen[cs]e( 1 0 0)?

# BSD
bsd-4-clause       97 acknowledgement  all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause       96 endorse       neither the names? of( \S+){1,12} may be used to endorse or promote products derived from this software
bsd                93 redistribution redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause-patent 92 patent       bsd 2 clause plus patent( licen[cs]e)?
bsd-3-clause-clear 92 clear         (clear bsd|bsd 3 clause clear)( licen[cs]e)?
0bsd               90 0bsd,zero     (0bsd|zero clause bsd|bsd zero clause)( licen[cs]e)?
bsd-2-clause       92 bsd,freebsd   (bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)( licen[cs]e)?
bsd-2-clause       88 freebsd       freebsd licen[cs]e
bsd-3-clause       92 bsd           (bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)( licen[cs]e)?
bsd-4-clause       92 bsd           (bsd 4 clause|4 clause bsd|four clause bsd|original bsd|old bsd)( licen[cs]e)?
bsd                80 bsd           (under|by) (the|a)( terms of the)? bsd( style)? licen[cs]e
bsd                70 bsd           bsd( style)? licen[cs]ed?

# Mozilla, Eclipse, Sun and other licences of single files
mpl-2              97 mozilla       (subject to|under) the terms of the mozilla public licen[cs]e( version | v ?| )2 0
mpl-2              95 mozilla       mozilla public licen[cs]e( version | v ?| )2( 0)?
mpl-1.1            95 mozilla       mozilla public licen[cs]e( version | v ?| )1 1
mpl-1              95 mozilla       mozilla public licen[cs]e( version | v ?| )1( 0)?
mpl-2              85 mpl           mpl( version | v ?| )2( 0)?
mpl-1.1            85 mpl           mpl( version | v ?| )1 1
mpl                70 mozilla       mozilla public licen[cs]e
npl-1.1            90 netscape      netscape public licen[cs]e( version)?( 1 1)?
epl-2              95 eclipse       eclipse public licen[cs]e( version | v ?| )2( 0)?
epl-1              95 eclipse       eclipse public licen[cs]e( version | v ?| )1( 0)?
edl-1              92 eclipse       eclipse distribution licen[cs]e( v| version)?( 1 0)?
epl                70 eclipse       eclipse public licen[cs]e
cpl-1              90 common        common public licen[cs]e( v| version)?( 1 0)?
cpal-1             90 attribution   common public attribution licen[cs]e( version)?( 1 0)?
ipl-1              90 ibm           ibm public licen[cs]e( version)?( 1 0)?
cddl-1.1           95 cddl,distribution (common development and distribution licen[cs]e|cddl)( cddl)?( version | v ?| )1 1
cddl-1             95 cddl,distribution (common development and distribution licen[cs]e|cddl)( cddl)?( version | v ?| )1( 0)?
cddl               75 distribution  common development and distribution licen[cs]e
apsl-2             90 apple         apple public source licen[cs]e( version)?( 2 0)?
spl-1              88 sun           sun public licen[cs]e( version)?( 1 0)?
sissl              88 sun           sun industry standards source licen[cs]e
nokia              85 nokia         nokia open source licen[cs]e
rpsl-1             88 realnetworks  realnetworks public source licen[cs]e( v)?( 1 0)?
watcom-1           88 watcom        (sybase )?open watcom public licen[cs]e( version)?( 1 0)?

# Other copyleft and public licences
eupl-1.2           95 eupl,union    (european union public licen[cs]e|eupl)( eupl)?( version | v ?| )1 2
eupl-1.1           95 eupl,union    (european union public licen[cs]e|eupl)( eupl)?( version | v ?| )1 1
eupl               75 union         european union public licen[cs]e
osl-3              92 osl,open      (open software licen[cs]e|osl)( osl)?( version | v ?| )3( 0)?
afl-3              92 academic      academic free licen[cs]e( version | v ?| )3( 0)?
afl-2.1            92 academic      academic free licen[cs]e( version | v ?| )2 1
nposl-3            90 non           non profit open software licen[cs]e( 3 0)?
ecl-2              92 educational   educational community licen[cs]e( version)? 2( 0)?
efl-2              88 eiffel        eiffel forum licen[cs]e( version)?( 2)?
rpl-1.5            88 reciprocal    reciprocal public licen[cs]e( version)?( 1 5)?
qpl-1              88 q             q public licen[cs]e( version)?( 1 0)?
cecill-b           92 cecill        cecill b( licen[cs]e)?
cecill-c           92 cecill        cecill c( licen[cs]e)?
cecill-2.1         88 cecill        cecill( free software licen[cs]e agreement)?( version| v)?( 2 1| 2 0| 2)?
mulan-2            92 mulan         mulan (psl|permissive software licen[cs]e)( version | v ?| )2
sleepycat          90 sleepycat,berkeley (sleepycat|berkeley database) licen[cs]e
copyleft-next      88 copyleft      copyleft next( 0 3 1| 0 3 0)?
parity-7           88 parity        parity public licen[cs]e( 7 0 0)?
hippocratic-2.1    88 hippocratic   hippocratic licen[cs]e( version)?( 2 1| 3 0)?

# Languages and their communities
artistic-2         95 artistic      artistic licen[cs]e( version)? 2( 0)?
artistic-1         88 artistic      artistic licen[cs]e( version)? 1( 0)?
perl               90 perl          (under|on) the same terms as perl( 5)?( itself)?
artistic           70 artistic      artistic licen[cs]e
psf-2              95 python        python software foundation licen[cs]e( version)?( 2)?
python-2           88 python        python licen[cs]e( 2 0)?
cnri-python        88 cnri          cnri( open source)?( python)? licen[cs]e( agreement)?
zpl-2.1            90 zope          zope public licen[cs]e( version)?( 2 1| 2 0)?
ruby               88 ruby          (under|on) the same terms as ruby
ruby               80 ruby          ruby licen[cs]e
php-3.01           90 php           php licen[cs]e( version | v ?| )3 01
php-3              88 php           php licen[cs]e( version| v)?( 3 0)?
tcl                85 tcl           tcl( tk)? licen[cs]e
vim                85 vim           vim licen[cs]e
lppl-1.3           92 latex,lppl    (latex project public licen[cs]e|lppl)( version)?( 1 3c?)?

# Libraries and tools
boost-1            95 boost         boost software licen[cs]e( version)?( 1 0)?
zlib               96 misrepresented  the origin of this software must not be misrepresented
zlib-libpng        90 libpng        zlib libpng licen[cs]e
zlib               88 zlib          zlib licen[cs]e
libpng-2           88 libpng,png    (libpng|png reference library) licen[cs]e( version)?( 2)?
libtiff            85 libtiff       libtiff licen[cs]e
ijg                92 jpeg          this software is based in part on the work of the independent jpeg group
ijg                85 jpeg          independent jpeg group licen[cs]e
freetype           90 freetype      freetype( project)? licen[cs]e
info-zip           88 info          info zip licen[cs]e
bzip2              85 bzip2         bzip2 licen[cs]e
imagemagick        85 imagemagick   imagemagick licen[cs]e
openssl            92 openssl       this product includes software developed by the openssl project
openssl            85 openssl       openssl licen[cs]e
ssleay             85 ssleay        ssleay licen[cs]e
w3c                92 w3c           w3c software( notice| and document notice)?( and)? licen[cs]e
wtfpl              95 want          do what the fuck you want to public licen[cs]e( version)?( 2)?
wtfpl              88 wtfpl         wtfpl( version)?( 2)?
beerware           92 beer,beerware (the )?beer ?ware licen[cs]e
beerware           92 beer          you can buy me a beer in return
intel              85 intel         intel open source licen[cs]e
nist               88 nist          nist (public domain notice|software licen[cs]e)
ms-pl              92 microsoft     microsoft public licen[cs]e( ms pl)?
ms-rl              92 microsoft     microsoft reciprocal licen[cs]e( ms rl)?

# Public domain
unlicense          97 unencumbered  this is free and unencumbered software released into the public domain
unlicense          88 unlicense     (the unlicense|unlicense org|unlicense licen[cs]e)
public-domain      85 domain        (released|placed|dedicated|donated) (in|into|to) the public domain
public-domain      75 domain        (is|are) in the public domain
us-government      85 government    (is a )?work of the united states government

# Fonts, data and models
ofl-1.1            95 sil           sil open font licen[cs]e( version)?( 1 1)?
ofl-1.1            85 ofl           ofl( version)? 1 1
ubuntu-font-1      90 ubuntu        ubuntu font licen[cs]e( version)?( 1 0)?
odbl-1             92 database,odbl (open (data commons open )?database licen[cs]e|odbl)( odbl)?( v| version)?( 1 0)?
odc-by-1           92 odc,commons   (open data commons attribution licen[cs]e|odc by)( v| version)?( 1 0)?
pddl-1             92 pddl,dedication (open data commons )?(public domain dedication and licen[cs]e|pddl)( 1 0)?
cdla-permissive    92 cdla,community (community data licen[cs]e agreement|cdla) permissive( version)?( 2 0| 1 0)?
cdla-sharing       92 cdla,community (community data licen[cs]e agreement|cdla) sharing( version)?( 1 0)?
ogl-uk-3           90 government    open government licen[cs]e( version | v ?| )3( 0)?
ogl                80 government    open government licen[cs]e
etalab-2           88 etalab,ouverte (licence ouverte|etalab)( open licence)?( version)? 2( 0)?
dl-de-by-2         88 datenlizenz   datenlizenz deutschland namensnennung( version)?( 2 0)?
openrail-m         90 openrail,rail (creativeml )?open ?rail( m)?( licen[cs]e)?
ai2-impact         88 impact        ai2 impact licen[cs]e
free-art-1.3       88 art           free art licen[cs]e( 1 3)?

# Source available, restricted and closed
sspl-1             95 side,sspl     (server side public licen[cs]e|sspl)( sspl)?( v| version)?( 1)?
busl-1.1           95 business,busl (business source licen[cs]e|busl)( bsl)?( version)?( 1 1)?
elastic-2          92 elastic       elastic licen[cs]e( version)? 2( 0)?
elastic            80 elastic       elastic licen[cs]e
commons-clause     95 clause        commons clause( licen[cs]e)?( condition)?( v)?( 1 0)?
polyform-nc-1      92 polyform      polyform noncommercial licen[cs]e( 1 0 0)?
polyform-sb-1      92 polyform      polyform small business licen[cs]e( 1 0 0)?
polyform           75 polyform      polyform( \S+){1,2} licen[cs]e
confluent-1        88 confluent     confluent community licen[cs]e( agreement)?( version)?( 1 0)?
prosperity-3       88 prosperity    prosperity public licen[cs]e( 3 0 0)?
aladdin            88 aladdin       aladdin free public licen[cs]e
non-commercial     75 commercial,noncommercial (for )?(personal and )?non ?commercial use only
research-only      75 research,academic for (academic|research)( and (academic|research|educational))? (use|purposes) only
evaluation-only    75 evaluation    for evaluation( purposes)? only
proprietary        85 proprietary   (this (software|document|file) is )?(confidential and proprietary|proprietary and confidential)
proprietary        80 prohibited    unauthori[sz]ed (copying|reproduction|use|distribution)( \S+){0,12} (is )?strictly prohibited
proprietary        75 written       may not be (reproduced|copied|distributed)( \S+){0,16} without( \S+){0,4} written (permission|consent)
proprietary        75 eula,user     (end user licen[cs]e agreement|eula)
all-rights-reserved 50 rights       all rights reserved
"""


def parse(signatures: str) -> list[tuple[str, float, list[str], str]]:
    """Label, confidence, words and expression of each rule, in order of priority."""
    rules = [line.split(None, 3) for line in signatures.splitlines() if line and not line.startswith("#")]
    return [(label, int(percent) / 100, words.split(","), expression) for label, percent, words, expression in rules]
