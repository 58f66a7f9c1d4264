"""Signature rules for license texts.

One rule per line: label, level, keyword, pattern. Patterns match whole words of a text that was
lower-cased and whose words are separated by single spaces. A rule is tried only on texts
that hold its keyword at the start of a word. Levels: 1 a mention, 2 a license named in full, 3 a notice or a
passage of the license itself. ``{v}`` lines are written out for each version listed.
"""

RULES = """
cc-by | 1 | cc by | cc by
gpl | 1 | general public license | general public license
reserved | 1 | all rights reserved | all rights reserved
apache | 1 | apache | apache(?: software)? licen[sc]e
apache | 1 | apache | licensed under apache
apache-2.0 | 2 | apache | apache(?: software)? licen[sc]e(?: version)? v?2(?: 0)?
apache-2.0 | 2 | apache | apache v?2(?: 0)?(?: licen[sc]ed?)
apache-1.1 | 2 | apache | apache(?: software)? licen[sc]e(?: version)? v?1 1
apache-1.0 | 2 | apache | apache(?: software)? licen[sc]e(?: version)? v?1 0
apache-2.0 | 3 | apache | licensed under the apache licen[sc]e version 2 0
apache-2.0 | 3 | apache | you may obtain a copy of the license at https? www apache org licenses license 2 0
apache-2.0 | 3 | licen | unless required by applicable law or agreed to in writing software distributed under the license
apache-2.0 | 3 | licen | see the license for the specific language governing permissions and limitations
mit | 1 | mit licen | mit licen[sc]ed?
mit | 2 | mit licen | (?:licensed|released|distributed|available) under the (?:terms of the )?mit licen[sc]e
mit | 2 | mit licen | the mit license mit
mit-x11 | 2 | licen | (?:mit x11|x11) licen[sc]e
mit-0 | 2 | licen | mit (?:no attribution|0) licen[sc]e
mit | 3 | permission | permission is hereby granted free of charge to any person obtaining a copy
mit | 3 | permission | the above copyright notice and this permission notice shall be included in all copies
expat | 2 | licen | expat licen[sc]e
isc | 2 | licen | isc licen[sc]e
isc | 3 | permission | permission to use copy modify and or distribute this software for any purpose
0bsd | 2 | 0bsd | 0bsd(?: licen[sc]e)?
0bsd | 2 | bsd | (?:zero clause bsd|bsd zero clause)(?: licen[sc]e)?
bsd | 1 | bsd | bsd(?: style)? licen[sc]ed?
bsd-2-clause | 2 | bsd | (?:2|two) clause bsd(?: licen[sc]e)?
bsd-2-clause | 2 | bsd | bsd 2 clause(?: licen[sc]e)?
bsd-2-clause | 2 | bsd | (?:simplified|freebsd) bsd licen[sc]e
bsd-3-clause | 2 | bsd | (?:3|three) clause bsd(?: licen[sc]e)?
bsd-3-clause | 2 | bsd | bsd 3 clause(?: licen[sc]e)?
bsd-3-clause | 2 | bsd | (?:new|modified|revised) bsd licen[sc]e
bsd-4-clause | 2 | bsd | (?:4|four) clause bsd(?: licen[sc]e)?
bsd-4-clause | 2 | bsd | (?:original|old) bsd licen[sc]e
bsd | 3 | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | 3 | endorse | may be used to endorse or promote products derived from this software
bsd-4-clause | 3 | advertising | all advertising materials mentioning features or use of this software must display
gpl | 1 | gpl | (?:gnu )?gpl
gpl | 2 | general public license | gnu general public license
gpl-{v}.0 | 2 | general public license | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) {v}(?: 0)? | 1 2 3
gpl-{v}.0 | 2 | gpl | (?:gnu )?gpl ?v?{v}(?: 0)? | 1 2 3
gpl-{v}.0-only | 2 | gpl | gpl {v} 0 only | 1 2 3
gpl-{v}.0-or-later | 2 | gpl | gpl ?v?{v}(?: 0)? or (?:later|any later version) | 1 2 3
gpl-{v}.0-or-later | 3 | general public license | general public license as published by the free software foundation either version {v} of the license or at your option any later version | 2 3
gpl-{v}.0-only | 3 | general public license | under the terms of version {v} of the gnu general public license | 2 3
gpl | 3 | general public license | you should have received a copy of the gnu general public license
gpl | 3 | licen | this program is free software you can redistribute it and or modify it under the terms of
lgpl | 1 | lgpl | (?:gnu )?lgpl
lgpl | 2 | general public license | gnu (?:lesser|library) general public license
lgpl-2.1 | 2 | lgpl | (?:gnu )?lgpl ?v?2 1
lgpl-2.1 | 2 | general public license | (?:lesser|library) general public license (?:version|v) 2 1
lgpl-{v}.0 | 2 | lgpl | (?:gnu )?lgpl ?v?{v}(?: 0)? | 2 3
lgpl-{v}.0 | 2 | general public license | (?:lesser|library) general public license (?:version|v) {v}(?: 0)? | 2 3
lgpl-2.1-or-later | 2 | lgpl | lgpl ?v?2 1 or later
lgpl-3.0-or-later | 2 | lgpl | lgpl ?v?3(?: 0)? or later
agpl | 1 | agpl | (?:gnu )?agpl
agpl | 2 | general public license | (?:gnu )?affero general public license
agpl-3.0 | 2 | agpl | (?:gnu )?agpl ?v?3(?: 0)?
agpl-3.0 | 2 | general public license | affero general public license (?:version|v) 3(?: 0)?
agpl-3.0-or-later | 2 | agpl | agpl ?v?3(?: 0)? or later
gfdl | 1 | gfdl | gfdl
gfdl | 2 | licen | (?:gnu )?free documentation licen[sc]e
gfdl-1.{v} | 2 | licen | free documentation licen[sc]e version 1 {v} | 1 2 3
creative-commons | 1 | creative commons | creative commons(?: licen[sc]ed?)?
cc0 | 1 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0 | 2 | creative commons | creative commons (?:zero|cc0)(?: 1 0)?(?: universal)?
cc0 | 3 | waive | has waived all copyright and related or neighboring rights
cc-by-sa | 2 | cc by | cc by sa
cc-by-nc | 2 | cc by | cc by nc
cc-by-nd | 2 | cc by | cc by nd
cc-by-nc-sa | 2 | cc by | cc by nc sa
cc-by-nc-nd | 2 | cc by | cc by nc nd
cc-by-{v} | 2 | cc by | cc by {v} 0 | 1 2 3 4
cc-by-sa-{v} | 2 | cc by | cc by sa {v} 0 | 1 2 3 4
cc-by-nc-{v} | 2 | cc by | cc by nc {v} 0 | 1 2 3 4
cc-by-nd-{v} | 2 | cc by | cc by nd {v} 0 | 1 2 3 4
cc-by-nc-sa-{v} | 2 | cc by | cc by nc sa {v} 0 | 1 2 3 4
cc-by-nc-nd-{v} | 2 | cc by | cc by nc nd {v} 0 | 2 3 4
cc-by | 2 | creative commons | creative commons attribution(?: licen[sc]e)?
cc-by-{v} | 2 | creative commons | creative commons attribution {v} 0(?: international| unported| generic)?(?: licen[sc]e)? | 1 2 3 4
cc-by-sa | 2 | creative commons | creative commons attribution share ?alike(?: licen[sc]e)?
cc-by-sa-{v} | 2 | creative commons | creative commons attribution share ?alike {v} 0(?: international| unported| generic)?(?: licen[sc]e)? | 1 2 3 4
cc-by-nc | 2 | creative commons | creative commons attribution non ?commercial(?: licen[sc]e)?
cc-by-nc-{v} | 2 | creative commons | creative commons attribution non ?commercial {v} 0(?: international| unported| generic)?(?: licen[sc]e)? | 1 2 3 4
cc-by-nd | 2 | creative commons | creative commons attribution no ?deriv(?:atives|s)(?: licen[sc]e)?
cc-by-nc-sa | 2 | creative commons | creative commons attribution non ?commercial share ?alike(?: {v} 0)?(?: licen[sc]e)? | 2 3 4
cc-by-nc-nd | 2 | creative commons | creative commons attribution non ?commercial no ?deriv(?:atives|s)(?: {v} 0)?(?: licen[sc]e)? | 2 3 4
cc-by | 3 | creativecommons | creativecommons org licenses by [1-4] [05]
cc-by-sa | 3 | creativecommons | creativecommons org licenses by sa [1-4] [05]
cc-by-nc | 3 | creativecommons | creativecommons org licenses by nc [1-4] [05]
cc-by-nd | 3 | creativecommons | creativecommons org licenses by nd [1-4] [05]
cc-by-nc-sa | 3 | creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd | 3 | creativecommons | creativecommons org licenses by nc nd [1-4] [05]
cc0 | 3 | creativecommons | creativecommons org publicdomain zero 1 0
public-domain | 1 | public domain | public domain
public-domain | 2 | public domain | (?:released|dedicated|placed|published) (?:in|into|to) the public domain
public-domain | 3 | public domain | this work (?:is|has been) (?:released|dedicated|placed) (?:in|into|to) the public domain
unlicense | 2 | unlicense | (?:the )?unlicense
unlicense | 3 | public domain | this is free and unencumbered software released into the public domain
wtfpl | 2 | wtfpl | wtfpl(?: version 2)?
mpl | 1 | mozilla | mozilla public licen[sc]e
mpl-1.{v} | 2 | mozilla | mozilla public licen[sc]e (?:version|v) 1 {v} | 0 1
mpl-2.0 | 2 | mozilla | mozilla public licen[sc]e(?: (?:version|v))? 2(?: 0)?
mpl-2.0 | 3 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
epl | 1 | eclipse | eclipse public licen[sc]e
epl-{v}.0 | 2 | eclipse | eclipse public licen[sc]e(?: (?:version|v))? {v}(?: 0)? | 1 2
edl-1.0 | 2 | eclipse | eclipse distribution licen[sc]e(?: v? ?1 0)?
cddl | 1 | licen | common development and distribution licen[sc]e
cddl-1.{v} | 2 | licen | common development and distribution licen[sc]e(?: (?:version|v))? 1 {v} | 0 1
cpl-1.0 | 2 | licen | common public licen[sc]e(?: version 1 0)?
eupl | 1 | licen | european union public licen[sc]e
eupl-1.{v} | 2 | licen | european union public licen[sc]e (?:version|v) ?1 {v} | 0 1 2
artistic | 1 | licen | artistic licen[sc]e
artistic-{v}.0 | 2 | licen | artistic licen[sc]e(?: version)? {v}(?: 0)? | 1 2
perl | 2 | licen | same terms as perl itself(?: licen[sc]e)?
python-2.0 | 2 | licen | python software foundation licen[sc]e(?: version 2)?
php-3.01 | 2 | licen | php licen[sc]e(?: version 3 01)?
ruby | 2 | licen | ruby licen[sc]e
zlib | 2 | licen | zlib(?: libpng)? licen[sc]e
zlib | 3 | implied warranty | this software is provided as is without any express or implied warranty in no event will the authors be held liable
boost-1.0 | 2 | licen | boost software licen[sc]e(?: version 1 0)?
ofl-1.1 | 2 | licen | sil open font licen[sc]e(?: version 1 1)?
odbl | 2 | licen | open database licen[sc]e(?: v? ?1 0)?
odc-by | 2 | licen | open data commons attribution licen[sc]e
pddl | 2 | licen | public domain dedication and licen[sc]e
ogl-uk | 2 | licen | open government licen[sc]e(?: v? ?[123] 0)?
etalab | 2 | licen | licence ouverte(?: open licence)?
openrail | 2 | licen | (?:creative ml )?open ?rail(?: m)? licen[sc]e
afl | 2 | licen | academic free licen[sc]e(?: v? ?[123] [01])?
osl | 2 | licen | open software licen[sc]e(?: v? ?[123] [01])?
ms-pl | 2 | licen | microsoft public licen[sc]e
ms-rl | 2 | licen | microsoft reciprocal licen[sc]e
bsl-1.1 | 2 | licen | business source licen[sc]e(?: 1 1)?
sspl | 2 | licen | server side public licen[sc]e(?: v? ?1)?
elastic-2.0 | 2 | licen | elastic licen[sc]e(?: 2 0)?
commons-clause | 2 | licen | commons clause licen[sc]e condition
postgresql | 2 | licen | postgresql licen[sc]e
openssl | 2 | licen | openssl licen[sc]e
curl | 2 | licen | curl licen[sc]e
ncsa | 2 | licen | university of illinois ncsa open source licen[sc]e
w3c | 2 | licen | w3c software(?: notice)?(?: and)? licen[sc]e
latex | 2 | licen | latex project public licen[sc]e
free-art | 2 | licen | free art licen[sc]e
beerware | 2 | licen | beer ?ware licen[sc]e
proprietary | 1 | proprietary | proprietary(?: and confidential)?(?: licen[sc]e)
proprietary | 3 | copy | unauthori[sz]ed copying of this file via any medium is strictly prohibited
proprietary | 3 | permission | no part of this publication may be reproduced .{0,120}without (?:the )?prior written permission
reserved | 2 | all rights reserved | copyright (?:c )?(?:[12][0-9]{3} )+.{0,60}?all rights reserved
copyright | 1 | copyright | copyright (?:c )?[12][0-9]{3}(?: [12][0-9]{3})?
spdx | 1 | spdx | spdx license identifier
licensed | 1 | licen | licen[sc]ed under
"""


def signature_rules() -> list[tuple[str, int, str, str]]:
    """``(label, level, keyword, pattern)`` of every rule, with versions written out."""
    rules = []
    for line in RULES.strip().splitlines():
        label, level, keyword, pattern, *versions = (part.strip() for part in line.split(" | "))
        for v in versions[0].split() if versions else [""]:
            rules.append((label.replace("{v}", v), int(level), keyword, pattern.replace("{v}", v)))
    return rules
