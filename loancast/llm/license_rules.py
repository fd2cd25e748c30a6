"""Signatures of licence names, texts and tags, in the order in which they are preferred.

Each line holds a label, the keywords that a text must all contain for the rule
to be tried, and a pattern. Patterns are read over lower-case words with one
space between them and no punctuation: "GPL-2.0+" is "gpl 2 0", "don't" is
"don t". A match lies on whole words.
"""

RULES = r"""
# Tags in source files come first: they are exact.
mit                      | spdx mit        | spdx license identifier mit
apache-2.0               | spdx apache     | spdx license identifier apache 2 0
gpl-2.0-only             | spdx gpl        | spdx license identifier gpl 2 0(?: only)?(?! or later)
gpl-2.0-or-later         | spdx gpl        | spdx license identifier gpl 2 0 or later
gpl-3.0-only             | spdx gpl        | spdx license identifier gpl 3 0(?: only)?(?! or later)
gpl-3.0-or-later         | spdx gpl        | spdx license identifier gpl 3 0 or later
lgpl-2.1-only            | spdx lgpl       | spdx license identifier lgpl 2 1(?: only)?(?! or later)
lgpl-2.1-or-later        | spdx lgpl       | spdx license identifier lgpl 2 1 or later
lgpl-3.0-only            | spdx lgpl       | spdx license identifier lgpl 3 0(?: only)?(?! or later)
lgpl-3.0-or-later        | spdx lgpl       | spdx license identifier lgpl 3 0 or later
agpl-3.0-only            | spdx agpl       | spdx license identifier agpl 3 0(?: only)?(?! or later)
agpl-3.0-or-later        | spdx agpl       | spdx license identifier agpl 3 0 or later
bsd-2-clause             | spdx bsd        | spdx license identifier bsd 2 clause
bsd-3-clause             | spdx bsd        | spdx license identifier bsd 3 clause
mpl-2.0                  | spdx mpl        | spdx license identifier mpl 2 0
isc                      | spdx isc        | spdx license identifier isc
unlicense                | spdx unlicense  | spdx license identifier unlicense
cc0-1.0                  | spdx cc0        | spdx license identifier cc0 1 0
epl-2.0                  | spdx epl        | spdx license identifier epl 2 0
zlib                     | spdx zlib       | spdx license identifier zlib
# The Affero and Lesser licences contain the name of the general one.
agpl-3.0-or-later        | affero later    | (?:gnu )?affero general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?(?: of the license)? or (?:at your option )?any later version
agpl-3.0                 | affero          | (?:gnu )?affero general public license(?: as published by the free software foundation)?(?: agpl)? (?:version |v ?)?3(?: 0)?
agpl-1.0                 | affero          | affero general public license (?:version |v ?)?1(?: 0)?
agpl                     | affero          | (?:gnu )?affero (?:general public license|gpl)
agpl-3.0                 | agpl            | (?:gnu )?agpl (?:version |v ?)?3(?: 0)?
agpl                     | agpl            | (?:gnu )?agpl(?: licen[cs]ed?)?
agpl-3.0                 | agplv3          | agplv3
lgpl-2.1-or-later        | lesser later    | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2 1(?: of the license)? or (?:at your option )?any later version
lgpl-3.0-or-later        | lesser later    | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?(?: of the license)? or (?:at your option )?any later version
lgpl-2.1                 | lesser          | (?:gnu )?lesser general public license(?: lgpl)? (?:version |v ?)?2 1
lgpl-3.0                 | lesser          | (?:gnu )?lesser general public license(?: lgpl)? (?:version |v ?)?3(?: 0)?
lgpl                     | lesser          | (?:gnu )?lesser (?:general public license|gpl)
lgpl-2.0-or-later        | library later   | (?:gnu )?library general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2(?: 0)?(?: of the license)? or (?:at your option )?any later version
lgpl-2.0                 | library         | (?:gnu )?library general public license(?: lgpl)? (?:version |v ?)?2(?: 0)?
lgpl                     | library         | (?:gnu )?library general public license
lgpl-2.1                 | lgpl            | (?:gnu )?lgpl (?:version |v ?)?2 1
lgpl-3.0                 | lgpl            | (?:gnu )?lgpl (?:version |v ?)?3(?: 0)?
lgpl                     | lgpl            | (?:gnu )?lgpl(?: licen[cs]ed?)?
lgpl-2.1                 | lgplv2          | lgplv2 1
lgpl-3.0                 | lgplv3          | lgplv3
gfdl-1.3                 | documentation   | (?:gnu )?free documentation license (?:version |v ?)?1 3
gfdl-1.2                 | documentation   | (?:gnu )?free documentation license (?:version |v ?)?1 2
gfdl                     | documentation   | (?:gnu )?free documentation license
gfdl                     | gfdl            | (?:gnu )?gfdl
# The general licence, with its exceptions and versions.
gpl-2.0-classpath        | classpath       | (?:gpl|general public license)(?: [^ ]+){0,12}? classpath exception
gpl-3.0-gcc-exception    | gcc exception   | gcc runtime library exception
gpl-font-exception       | font exception  | (?:gpl|general public license)(?: [^ ]+){0,12}? font exception
gpl-3.0-or-later         | later general   | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?(?: of the license)? or (?:at your option )?any later version
gpl-2.0-or-later         | later general   | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2(?: 0)?(?: of the license)? or (?:at your option )?any later version
gpl-1.0-or-later         | later general   | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?1(?: 0)?(?: of the license)? or (?:at your option )?any later version
gpl-3.0                  | general public  | (?:gnu )?general public license(?: as published by the free software foundation)?(?: gpl)? (?:version |v ?)?3(?: 0)?
gpl-2.0                  | general public  | (?:gnu )?general public license(?: as published by the free software foundation)?(?: gpl)? (?:version |v ?)?2(?: 0)?
gpl-1.0                  | general public  | (?:gnu )?general public license(?: as published by the free software foundation)?(?: gpl)? (?:version |v ?)1(?: 0)?
gpl-3.0-or-later         | gpl later       | (?:gnu )?gpl (?:version |v ?)?3(?: 0)? or (?:any )?later
gpl-2.0-or-later         | gpl later       | (?:gnu )?gpl (?:version |v ?)?2(?: 0)? or (?:any )?later
gpl-3.0                  | gpl             | (?:gnu )?gpl (?:version |v ?)?3(?: 0)?
gpl-2.0                  | gpl             | (?:gnu )?gpl (?:version |v ?)?2(?: 0)?
gpl-3.0                  | gplv3           | gplv3
gpl-2.0                  | gplv2           | gplv2
gpl                      | gnu gpl         | gnu gpl(?: licen[cs]ed?)?
gpl                      | gpl             | gpl(?: licen[cs]ed?)?
# Permissive licences: full texts, then names.
mit-0                    | hereby charge   | permission is hereby granted free of charge to any person obtaining a copy(?: [^ ]+){30,60}? and to permit persons to whom the software is furnished to do so the software is provided as is
mit-advertising          | advertising     | permission is hereby granted free of charge(?: [^ ]+){60,140}? the name of [^ ]+ shall not be used in advertising
x11                      | consortium      | permission is hereby granted free of charge to any person obtaining a copy(?: [^ ]+){60,180}? except as contained in this notice the name of the x consortium
mit                      | hereby charge   | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: [^ ]+){0,90}? the software is provided as is
mit                      | hereby charge   | permission is hereby granted free of charge to any person obtaining a copy of this software
mit-0                    | mit attribution | mit no attribution
mit                      | mit             | (?:(?:released|licensed|distributed|available|published) under (?:the )?(?:terms of the )?)?(?:expat )?mit (?:open source )?(?:software )?licen[cs]e
mit                      | mit             | (?:licen[cs]ed under|under) (?:the )?mit|licen[cs]e mit
mit                      | expat           | expat licen[cs]e
x11                      | x11             | x11 licen[cs]e
isc                      | fee hereby      | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd                     | fee hereby      | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc                      | isc             | isc licen[cs]e
0bsd                     | bsd             | zero clause bsd|bsd zero clause
0bsd                     | 0bsd            | 0bsd
ntp                      | ntp             | ntp licen[cs]e
hpnd                     | historical      | historical permission notice and disclaimer
apache-2.0               | apache          | (?:licensed under (?:the )?)?apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
apache-1.1               | apache          | apache (?:software )?licen[cs]e (?:version |v ?)?1 1
apache-1.0               | apache          | apache (?:software )?licen[cs]e (?:version |v ?)?1 0
apache-2.0               | apache          | www apache org licenses license 2 0
apache-2.0               | apache          | apache 2(?: 0)?(?: licen[cs]ed?)?
apache                   | apache          | apache (?:software )?licen[cs]ed?
bsd-4-clause             | advertising     | redistribution and use in source and binary forms(?: [^ ]+){20,90}? all advertising materials mentioning features or use of this software
bsd-3-clause-clear       | patent binary   | redistribution and use in source and binary forms(?: [^ ]+){60,160}? no express or implied licenses to any party s patent rights
bsd-3-clause             | endorse binary  | redistribution and use in source and binary forms(?: [^ ]+){40,110}? may be used to endorse or promote products
bsd-2-clause             | redistribution  | redistribution and use in source and binary forms with or without modification are permitted
bsd-4-clause             | bsd             | (?:4|four) clause bsd|bsd (?:4|four) clause|original bsd licen[cs]e
bsd-3-clause             | bsd             | (?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd licen[cs]e
bsd-2-clause             | bsd             | (?:2|two) clause bsd|bsd (?:2|two) clause|(?:simplified|freebsd) bsd licen[cs]e
bsd                      | bsd             | bsd (?:style )?licen[cs]ed?
bsd                      | berkeley        | berkeley software distribution licen[cs]e
bsl-1.0                  | boost           | boost software licen[cs]e(?: (?:version |v ?)?1 0)?
zlib-acknowledgement     | acknowledgment  | this software is provided as is without any express or implied warranty(?: [^ ]+){40,100}? an acknowledgment see the following
zlib                     | misrepresented  | the origin of this software must not be misrepresented
zlib                     | zlib            | zlib(?: libpng)? licen[cs]e
libpng                   | libpng          | libpng licen[cs]e
libpng                   | png             | png reference library licen[cs]e
libtiff                  | libtiff         | libtiff licen[cs]e
ijg                      | jpeg            | independent jpeg group(?: s)? (?:licen[cs]e|software)
curl                     | curl            | curl licen[cs]e
openssl                  | openssl         | openssl licen[cs]e|this product includes software developed by the openssl project
ssleay                   | ssleay          | (?:original )?ssleay licen[cs]e
python-2.0               | python          | python software foundation licen[cs]e(?: agreement)?(?: for python 2)?
python-2.0               | psf             | psf licen[cs]e(?: agreement)?(?: for python 2)?
cnri-python              | cnri            | cnri (?:open source )?licen[cs]e agreement
ruby                     | ruby            | ruby(?: s)? licen[cs]e
php-3.01                 | php             | php licen[cs]e (?:version |v ?)?3 01
php-3.0                  | php             | php licen[cs]e (?:version |v ?)?3 0
php                      | php             | php licen[cs]e
zend-2.0                 | zend            | zend (?:engine )?licen[cs]e
tcl                      | tcl             | tcl(?: tk)? licen[cs]e
vim                      | vim             | vim licen[cs]e
postgresql               | postgresql      | postgresql licen[cs]e
unicode-dfs              | unicode         | unicode (?:inc )?licen[cs]e agreement(?: data files and software)?
unicode-3.0              | unicode         | unicode licen[cs]e v3
icu                      | icu             | icu licen[cs]e
w3c                      | w3c             | w3c (?:r )?software (?:notice and |and document notice and )?licen[cs]e
ncsa                     | ncsa            | (?:university of illinois )?ncsa open source licen[cs]e
afl-3.0                  | academic        | academic free licen[cs]e (?:version |v ?)?3 0
afl-2.1                  | academic        | academic free licen[cs]e (?:version |v ?)?2 1
afl                      | academic        | academic free licen[cs]e
ecl-2.0                  | educational     | educational community licen[cs]e(?: (?:version |v ?)?2 0)?
upl-1.0                  | universal       | universal permissive licen[cs]e
ms-pl                    | microsoft       | microsoft public licen[cs]e
ms-rl                    | microsoft       | microsoft reciprocal licen[cs]e
artistic-2.0             | artistic        | artistic licen[cs]e (?:version |v ?)?2(?: 0)?
artistic-1.0             | artistic        | artistic licen[cs]e (?:version |v ?)?1(?: 0)?
artistic                 | artistic        | artistic licen[cs]e
perl                     | perl            | same terms as perl(?: itself)?
beerware                 | beerware        | beerware licen[cs]e
beerware                 | beer            | beer ware licen[cs]e|buy me a beer in return
wtfpl                    | wtfpl           | wtfpl
wtfpl                    | fuck            | do what the fuck you want to public licen[cs]e
unlicense                | unencumbered    | this is free and unencumbered software released into the public domain
unlicense                | unlicense       | (?:the )?unlicense(?: org)?
json                     | evil            | the software shall be used for good not evil
fsfap                    | copying royalty | copying and distribution of this file with or without modification are permitted in any medium without royalty
fsf-unlimited            | unlimited       | this file is free software the free software foundation gives unlimited permission
blueoak-1.0.0            | blue oak        | blue oak model licen[cs]e(?: 1 0 0)?
mulan-psl-2.0            | mulan           | mulan (?:psl|permissive software licen[cs]e)(?: (?:version |v ?)?2)?
openldap                 | openldap        | openldap public licen[cs]e
intel                    | intel           | intel (?:open source|simplified software) licen[cs]e
naist-2003               | nara            | nara institute of science and technology
cecill-2.1               | cecill          | cecill(?: free software)?(?: licen[cs]e)?(?: agreement)? (?:version |v ?)?2 1
cecill-b                 | cecill          | cecill b
cecill-c                 | cecill          | cecill c
cecill                   | cecill          | cecill
# Weak copyleft.
mpl-2.0                  | mozilla         | (?:this source code form is subject to the terms of the )?mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?
mpl-1.1                  | mozilla         | mozilla public licen[cs]e (?:version |v ?)?1 1
mpl-1.0                  | mozilla         | mozilla public licen[cs]e (?:version |v ?)?1 0
mpl                      | mozilla         | mozilla public licen[cs]e
mpl-2.0                  | mpl             | mpl (?:version |v ?)?2(?: 0)?
mpl-1.1                  | mpl             | mpl (?:version |v ?)?1 1
npl                      | netscape        | netscape public licen[cs]e
epl-2.0                  | eclipse         | eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?
epl-1.0                  | eclipse         | eclipse public licen[cs]e (?:version |v ?)?1(?: 0)?
epl                      | eclipse         | eclipse public licen[cs]e
edl-1.0                  | eclipse         | eclipse distribution licen[cs]e
cpl-1.0                  | common          | common public licen[cs]e(?: (?:version |v ?)?1 0)?
ipl-1.0                  | ibm             | ibm public licen[cs]e(?: (?:version |v ?)?1 0)?
cddl-1.1                 | cddl            | cddl (?:version |v ?)?1 1
cddl-1.0                 | cddl            | cddl (?:version |v ?)?1(?: 0)?
cddl                     | cddl            | cddl
cddl                     | development     | common development and distribution licen[cs]e
cpal-1.0                 | attribution     | common public attribution licen[cs]e
eupl-1.2                 | european        | european union public licen[cs]e (?:version |v ?)?1 2
eupl-1.1                 | european        | european union public licen[cs]e (?:version |v ?)?1 1
eupl                     | european        | european union public licen[cs]e
eupl                     | eupl            | eupl(?: v?1 [0-2])?
osl-3.0                  | open            | open software licen[cs]e (?:version |v ?)?3 0
osl                      | open            | open software licen[cs]e
apsl-2.0                 | apple           | apple public source licen[cs]e(?: (?:version |v ?)?2 0)?
qpl-1.0                  | public          | q public licen[cs]e
lppl-1.3c                | latex           | latex project public licen[cs]e (?:version |v ?)?1 3c?
lppl                     | latex           | latex project public licen[cs]e
sleepycat                | sleepycat       | sleepycat (?:public )?licen[cs]e
sissl                    | sun             | sun industry standards source licen[cs]e
spl-1.0                  | sun             | sun public licen[cs]e
rpl-1.5                  | reciprocal      | reciprocal public licen[cs]e
nasa-1.3                 | nasa            | nasa open source agreement
ofl-1.1                  | font            | (?:sil )?open font licen[cs]e(?: (?:version |v ?)?1 1)?
gust-font                | gust            | gust font licen[cs]e
bitstream-vera           | vera            | bitstream vera(?: fonts?)? (?:copyright|licen[cs]e)
# Source available and commercial terms.
sspl-1.0                 | server          | server side public licen[cs]e
sspl-1.0                 | sspl            | sspl
busl-1.1                 | business        | business source licen[cs]e(?: 1 1)?
elastic-2.0              | elastic         | elastic licen[cs]e(?: 2 0)?
confluent                | confluent       | confluent community licen[cs]e
commons-clause           | commons         | commons clause(?: licen[cs]e)?
polyform-noncommercial   | polyform        | polyform noncommercial
polyform-small-business  | polyform        | polyform small business
polyform                 | polyform        | polyform [^ ]+ licen[cs]e
bigscience-openrail-m    | bigscience      | bigscience (?:rail|open ?rail m?) ?licen[cs]e
openrail                 | openrail        | openrail(?: m)?
openrail                 | responsible     | responsible ai licen[cs]e
eula                     | eula            | eula
eula                     | end user        | end user licen[cs]e agreement
proprietary              | proprietary     | (?:proprietary and confidential|confidential and proprietary)
proprietary              | proprietary     | proprietary licen[cs]e
# Works other than software.
cc0-1.0                  | creative        | creative commons (?:cc0|zero)(?: 1 0)?(?: universal)?
cc0-1.0                  | cc0             | cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd-4.0          | attribution     | (?:creative commons )?attribution non ?commercial no ?deriv(?:ative|ativ)?e?s?(?: works)? 4 0
cc-by-nc-sa-4.0          | attribution     | (?:creative commons )?attribution non ?commercial share ?alike 4 0
cc-by-nc-4.0             | attribution     | (?:creative commons )?attribution non ?commercial 4 0
cc-by-nc-nd              | attribution     | creative commons attribution non ?commercial no ?deriv(?:ative|ativ)?e?s?
cc-by-nc-sa              | attribution     | creative commons attribution non ?commercial share ?alike
cc-by-nc                 | attribution     | creative commons attribution non ?commercial
cc-by-sa-4.0             | sharealike      | (?:creative commons )?attribution sharealike 4 0
cc-by-sa-3.0             | sharealike      | (?:creative commons )?attribution sharealike 3 0
cc-by-sa                 | sharealike      | creative commons attribution sharealike
cc-by-sa                 | share alike     | creative commons attribution share alike
cc-by-nd                 | attribution     | creative commons attribution no ?deriv(?:ative|ativ)?e?s?
cc-by-4.0                | attribution     | creative commons attribution 4 0
cc-by-3.0                | attribution     | creative commons attribution 3 0
cc-by                    | attribution     | creative commons attribution
cc-by-nc-nd-4.0          | cc nc nd        | cc by nc nd 4 0
cc-by-nc-nd-3.0          | cc nc nd        | cc by nc nd 3 0
cc-by-nc-nd              | cc nc nd        | cc by nc nd
cc-by-nc-sa-4.0          | cc nc sa        | cc by nc sa 4 0
cc-by-nc-sa-3.0          | cc nc sa        | cc by nc sa 3 0
cc-by-nc-sa              | cc nc sa        | cc by nc sa
cc-by-nc-4.0             | cc nc           | cc by nc 4 0
cc-by-nc-3.0             | cc nc           | cc by nc 3 0
cc-by-nc                 | cc nc           | cc by nc
cc-by-sa-4.0             | cc sa           | cc by sa 4 0
cc-by-sa-3.0             | cc sa           | cc by sa 3 0
cc-by-sa-2.5             | cc sa           | cc by sa 2 5
cc-by-sa                 | cc sa           | cc by sa
cc-by-nd-4.0             | cc nd           | cc by nd 4 0
cc-by-nd                 | cc nd           | cc by nd
cc-by-4.0                | cc by           | cc by 4 0
cc-by-3.0                | cc by           | cc by 3 0
cc-by-2.5                | cc by           | cc by 2 5
cc-by-2.0                | cc by           | cc by 2 0
creative-commons         | creative        | creative commons(?: licen[cs]ed?)?
odbl-1.0                 | database        | open (?:data commons open )?database licen[cs]e
odc-by-1.0               | commons         | open data commons attribution licen[cs]e
pddl-1.0                 | dedication      | public domain dedication and licen[cs]e
cdla-permissive-2.0      | community       | community data licen[cs]e agreement permissive (?:version )?2 0
cdla-permissive          | community       | community data licen[cs]e agreement permissive
cdla-sharing             | community       | community data licen[cs]e agreement sharing
ogl-uk-3.0               | government      | open government licen[cs]e (?:version |v ?)?3 0
ogl-uk                   | government      | open government licen[cs]e
etalab-2.0               | ouverte         | licence ouverte(?: open licen[cs]e)?(?: (?:version )?2 0)?
dl-de-by-2.0             | datenlizenz     | datenlizenz deutschland namensnennung
free-art-1.3             | art             | free art licen[cs]e|licence art libre
public-domain            | domain          | (?:in|into|to) the public domain|public domain (?:work|dedication|mark)
us-government-work       | government      | work of the (?:united states|u s) government
# What says only that there is a licence or a right.
permission-required      | permission      | (?:may not be|no part of this [^ ]+ may be) (?:reproduced|copied)(?: [^ ]+){0,16}? without (?:the )?(?:prior )?(?:written )?permission
license-file             | details         | see (?:the )?licen[cs]e(?: md| txt)?(?: file)? for (?:more )?details
license-file             | information     | see (?:the )?licen[cs]e(?: md| txt)?(?: file)? for (?:more )?information
license-file             | copying         | see (?:the )?(?:file )?copying for (?:more )?(?:details|information)
copyright                | copyright       | copyright (?:c )?(?:19|20)[0-9]{2}
"""
