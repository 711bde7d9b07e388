r"""Signatures of licenses: how identifiers, notices, license texts and mere names are worded.

Wordings are regular expressions over lower-case text in which a space stands
for whatever parts words within a sentence, so line breaks, comment marks, commas
and hyphens don't matter: ``cc by 4 0`` matches ``CC-BY 4.0``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Strengths: a match inside one of the same or a lower number is dropped.
IDENTIFIER, NOTICE, NAME = 0, 1, 2
CONFIDENCE = {IDENTIFIER: 1.0, NOTICE: 0.9, NAME: 0.5}

# Label of wordings that look like a notice and say that it doesn't hold.
NO_LICENSE = ""


class Signature(NamedTuple):
    label: str
    strength: int
    keywords: str  # single words, parted by |, of which every match holds one
    wording: str


# Families: label, keywords of the name, names in texts, SPDX identifiers.
# A family without a version gives way to one with a version, as its match is shorter.
FAMILIES = [
    ("mit", "mit", r"mit( expat| x11)?", r"mit"),
    ("mit-0", "mit", r"mit (no attribution|0)", r"mit 0"),
    ("apache", "apache", r"apache( software| public)?", r"apache"),
    ("apache-1", "apache", r"apache( software)?( license)?( version)? v?1 [01]", r"apache 1 [01]"),
    ("apache-2", "apache|asl", r"apache( software)?( license)?( version)? v?2( 0)?|asl v?2( 0)?", r"apache 2 0"),
    ("gpl", "gpl|general", r"(gnu )?(general public license|gpl)", r"gpl"),
    ("gpl-2", "gpl|general", r"(gnu )?(general public license|gpl)( version)? ?v?2( 0)?", r"gpl 2 0( only| or later)?"),
    ("gpl-3", "gpl|general", r"(gnu )?(general public license|gpl)( version)? ?v?3( 0)?", r"gpl 3 0( only| or later)?"),
    ("lgpl", "lgpl|general", r"(gnu )?((lesser|library) general public license|lgpl)", r"lgpl"),
    ("lgpl-2", "lgpl|general", r"(gnu )?((lesser|library) general public license|lgpl)( version)? ?v?2( [01])?", r"lgpl 2 [01]( only| or later)?"),
    ("lgpl-3", "lgpl|general", r"(gnu )?(lesser general public license|lgpl)( version)? ?v?3( 0)?", r"lgpl 3 0( only| or later)?"),
    ("agpl-3", "agpl|affero", r"(gnu )?(affero general public license|agpl)( version)?( ?v?3( 0)?)?", r"agpl 3 0( only| or later)?"),
    ("gfdl", "fdl|documentation", r"(gnu )?(free documentation license|gfdl|fdl)( version)?( v?1 [1-3])?", r"gfdl 1 [1-3]( only| or later)?"),
    ("bsd", "bsd", r"(berkeley )?bsd( style)?", r"bsd"),
    ("bsd-0", "bsd", r"(0|zero) clause bsd|bsd (0|zero) clause", r"0bsd"),
    ("bsd-2", "bsd", r"(simplified|freebsd|2 clause|two clause) bsd|freebsd|bsd (2|two) clause", r"bsd 2 clause"),
    ("bsd-3", "bsd", r"(new|modified|revised|3 clause|three clause) bsd|bsd (3|three) clause", r"bsd 3 clause"),
    ("bsd-4", "bsd", r"(original|old|4 clause|four clause) bsd|bsd (4|four) clause", r"bsd 4 clause"),
    ("isc", "isc", r"isc", r"isc"),
    ("mpl-1", "mpl|mozilla", r"(mozilla public license|mpl)( version)? ?v?1 [01]", r"mpl 1 [01]"),
    ("mpl-2", "mpl|mozilla", r"(mozilla public license|mpl)( version)? ?v?2( 0)?", r"mpl 2 0"),
    ("epl-1", "epl|eclipse", r"(eclipse public license|epl)( version)?( v)? ?1( 0)?", r"epl 1 0"),
    ("epl-2", "epl|eclipse", r"(eclipse public license|epl)( version)?( v)? ?2( 0)?", r"epl 2 0"),
    ("eupl", "eupl|european", r"(european union public licen[cs]e|eupl)( v?1 [0-2])?", r"eupl 1 [0-2]"),
    ("cddl", "cddl|development", r"(common development and distribution license|cddl)( version)?( v?1 [01])?", r"cddl 1 [01]"),
    ("cpl-1", "cpl|common", r"common public license( version)?( v?1 0)?", r"cpl 1 0"),
    ("artistic-1", "artistic", r"(perl )?artistic( license)?( version)?( 1 0)?", r"artistic 1 0( perl)?"),
    ("artistic-2", "artistic", r"artistic( license)?( version)? 2( 0)?", r"artistic 2 0"),
    ("zlib", "zlib", r"zlib( libpng)?", r"zlib"),
    ("boost-1", "boost|bsl", r"boost( software)?( license)?( version)?( 1 0)?", r"bsl 1 0"),
    ("unlicense", "unlicense", r"unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("ofl-1", "ofl|font", r"(sil )?(open font license|ofl)( version)?( v?1 1)?", r"ofl 1 1"),
    ("odbl-1", "odbl|database", r"(open (data commons )?(open )?database license|odbl)( v?1 0)?", r"odbl 1 0"),
    ("python", "python|psf", r"(psf|python software foundation|python)( license)?( version 2)?", r"(psf|python) 2 0"),
    ("php-3", "php", r"php( license)?( version)?( v?3 0[01]?)?", r"php 3 0[01]?"),
    ("ruby", "ruby", r"ruby", r"ruby"),
    ("postgresql", "postgresql", r"postgresql", r"postgresql"),
    ("ms-pl", "ms|microsoft", r"microsoft public license|ms pl", r"ms pl"),
    ("busl-1", "busl|bsl|business", r"(business source license|busl|bsl)( version)? 1 1", r"busl 1 1"),
    ("sspl-1", "sspl|server", r"(server side public license|sspl)( version)?( v?1)?", r"sspl 1 0"),
    ("ogl-3", "ogl|government", r"open government licen[cs]e( version)?( v?3( 0)?)?", r"ogl uk 3 0"),
    ("cc0", "cc|commons", r"cc0( 1 0)?|cc zero|creative commons (zero|0)|cc0 1 0 universal", r"cc0 1 0"),
    ("cc-by", "cc|commons", r"(cc|creative commons) (by|attribution)( [1-4] \d)?", r"cc by [1-4] \d"),
    ("cc-by-sa", "cc|commons", r"(cc|creative commons) (by|attribution) (sa|share ?alike)( [1-4] \d)?", r"cc by sa [1-4] \d"),
    ("cc-by-nd", "cc|commons", r"(cc|creative commons) (by|attribution) (nd|no ?deriv[a-z]*( works)?)( [1-4] \d)?", r"cc by nd [1-4] \d"),
    ("cc-by-nc", "cc|commons", r"(cc|creative commons) (by|attribution) (nc|non ?commercial)( [1-4] \d)?", r"cc by nc [1-4] \d"),
    ("cc-by-nc-sa", "cc|commons", r"(cc|creative commons) (by|attribution) (nc|non ?commercial) (sa|share ?alike)( [1-4] \d)?", r"cc by nc sa [1-4] \d"),
    ("cc-by-nc-nd", "cc|commons", r"(cc|creative commons) (by|attribution) (nc|non ?commercial) (nd|no ?deriv[a-z]*( works)?)( [1-4] \d)?", r"cc by nc nd [1-4] \d"),
]

# How texts use the name or the identifier of a family.
_USES = [
    (IDENTIFIER, r"spdx license identifier ({id})"),
    (NOTICE, r"(licen[cs]ed|released|distributed|published|(made )?available|provided|issued|offered) under( an?| the)?( terms( and conditions)? of)?( an?| the)? ({name})( international| unported| universal)?( public)?( licen[cs]e)?"),
    (NOTICE, r"(subject to|governed by|covered by)( the)?( terms( and conditions)? of)?( the)? ({name})( licen[cs]e)?|licen[cs]e ({name})( licen[cs]e)?"),
    (NAME, r"({name}) licen[cs]e[sd]?|licen[cs]ed? (as|is|of)( the)? ({name})"),
]

# Notices and passages of license texts that stand for themselves: keywords, label, wording.
NOTICES = [
    # MIT and relatives
    ("permission", "mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("permission", "mit", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("permission", "isc", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("permission", "isc", r"permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("permission", "bsd-0", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("permission", "boost-1", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("permission", "postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("permission", "hpnd", r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("permission", "ofl-1", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("permission", "unicode", r"permission is hereby granted free of charge to any person obtaining a copy of( the)? (unicode )?data files"),
    ("permission", "zlib", r"permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("permission", "gfdl", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("permission", "all-rights-reserved", r"(may not|no part( of this [a-z]+)? may) be (reproduced|copied|distributed|republished|redistributed|used)( [a-z]+){0,14} without( [a-z]+){0,4} (written )?permission"),
    ("permission", "all-rights-reserved", r"(reproduction|redistribution|republication)( [a-z]+){0,8} without( [a-z]+){0,4} permission( [a-z]+){0,6} (is )?(strictly )?(prohibited|forbidden)"),
    # BSD
    ("redistribut", "bsd", r"redistribution and use in source and binary forms with or without modification are permitted provided that"),
    ("redistribut", "bsd-2", r"redistributions in binary form must reproduce the above copyright notice"),
    ("endorse", "bsd-3", r"neither the names? of( [a-z0-9]+){1,12} may be used to endorse or promote products derived from this software"),
    ("endorse", "bsd-3", r"names? of( [a-z0-9]+){1,10} may not be used to endorse or promote products derived from this software"),
    ("advertising", "bsd-4", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("redistribut", "apache-1", r"redistributions of any form whatsoever must retain the following acknowledgment"),
    # GNU
    ("gnu", "gpl", r"(under the terms of )?the gnu general public license( as published by the free software foundation)?"),
    ("gnu", "gpl-1", r"gnu general public license as published by the free software foundation either version 1"),
    ("gnu", "gpl-2", r"under the terms of( version 2 of)? the gnu general public license( version 2)? as published by the free software foundation( either)? version 2( of the license)?"),
    ("gnu", "gpl-2", r"under the terms of( the)? (version 2 of the gnu general public license|gnu general public license version 2)( only)?( as published by the free software foundation)?"),
    ("gnu", "gpl-3", r"under the terms of the gnu general public license as published by the free software foundation( either)? version 3( of the license)?"),
    ("gnu", "gpl-3", r"under the terms of( the)? (version 3 of the gnu general public license|gnu general public license version 3)( only)?( as published by the free software foundation)?"),
    ("gnu", "gpl-2", r"gnu general public license version 2 june 1991"),
    ("gnu", "gpl-3", r"gnu general public license version 3 29 june 2007"),
    ("gnu", "lgpl-2", r"under the terms of the gnu (lesser|library) general public license as published by the free software foundation( either)? version 2( [01])?( of the license)?"),
    ("gnu", "lgpl-3", r"under the terms of the gnu lesser general public license as published by the free software foundation( either)? version 3( of the license)?"),
    ("gnu", "lgpl-2", r"gnu (lesser|library) general public license version 2( [01])? (february 1999|june 1991)"),
    ("gnu", "lgpl-3", r"gnu lesser general public license version 3 29 june 2007"),
    ("gnu", "agpl-3", r"under the terms of the gnu affero general public license as published by the free software foundation( either)? version 3( of the license)?"),
    ("gnu", "agpl-3", r"gnu affero general public license version 3 19 november 2007"),
    # Apache, Mozilla, Eclipse and others that name themselves
    ("apache", "apache-2", r"licensed under the apache license version 2( 0)?( the license)?"),
    ("apache", "apache-2", r"apache license version 2( 0)?( january 2004)?"),
    ("apache", "apache-2", r"www apache org licenses license 2 0"),
    ("apache", "apache-2", r"licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("mozilla", "mpl-2", r"this source code form is subject to the terms of the mozilla public license( v[.]?)? 2 0"),
    ("mozilla", "mpl-1", r"the contents of this file are subject to the mozilla public license version 1 [01]"),
    ("eclipse", "epl-1", r"this program and the accompanying materials are made available under the terms of the eclipse public license v1 0"),
    ("eclipse", "epl-2", r"this program and the accompanying materials are made available under the terms of the eclipse public license( v)? 2 0"),
    ("contents", "cddl", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("perl", "artistic-1", r"(redistribute it and or modify it )?under the same terms as perl( itself)?"),
    ("fuck", "wtfpl", r"do what the fuck you want to( public license)?"),
    ("beer", "beerware", r"you can buy me a beer in return|the beer ware license"),
    ("altered", "zlib", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("evil", "json", r"the software shall be used for good not evil"),
    ("font", "ofl-1", r"this font software is licensed under the sil open font license( version 1 1)?"),
    # Creative Commons
    ("creativecommons", "cc-by", r"creativecommons org licenses by [1-4] \d"),
    ("creativecommons", "cc-by-sa", r"creativecommons org licenses by sa [1-4] \d"),
    ("creativecommons", "cc-by-nd", r"creativecommons org licenses by nd [1-4] \d"),
    ("creativecommons", "cc-by-nc", r"creativecommons org licenses by nc [1-4] \d"),
    ("creativecommons", "cc-by-nc-sa", r"creativecommons org licenses by nc sa [1-4] \d"),
    ("creativecommons", "cc-by-nc-nd", r"creativecommons org licenses by nc nd [1-4] \d"),
    ("creativecommons", "cc0", r"creativecommons org publicdomain zero 1 0"),
    ("creativecommons", "public-domain", r"creativecommons org publicdomain mark 1 0"),
    ("waived", "cc0", r"has waived all copyright and related or neighbou?ring rights"),
    # Public domain
    ("domain", "public-domain", r"(is|are|was|were|now|work|software|code|text|file)( hereby)?( released| placed| dedicated| put)? (in|into|to) the public domain"),
    ("domain", "public-domain", r"(release|place|dedicate|put)[sd]?( [a-z]+){1,6} (in|into|to) the public domain"),
    ("domain", "public-domain", r"public domain (work|software|code|text|dedication|notice)"),
    ("domain", NO_LICENSE, r"(not|never|isn t|aren t|nothing)( [a-z]+){0,5} (in|into|to) the public domain"),
    ("unencumbered", "unlicense", r"this is free and unencumbered software released into the public domain"),
    ("anyone", "unlicense", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("copyright", "public-domain", r"no (known )?copyright( restrictions)?( is claimed| exists?)?"),
    ("gemeinfrei", "public-domain", r"(ist|sind|gilt als|gelten als) gemeinfrei"),
    ("gemeinfrei", NO_LICENSE, r"(ist|sind)( [a-zäöüß]+)? nicht( mehr)? gemeinfrei"),
    ("domaine", "public-domain", r"(est|sont|versée?s?|placée?s?|tombée?s?)( [a-z]+)? (dans le|au|du) domaine public"),
    ("dominio", "public-domain", r"(es|son|está|están)( de| en el)? dominio público"),
    ("domínio", "public-domain", r"(é|são|está|estão)( de| em| no)? domínio público"),
    ("dominio", "public-domain", r"(è|sono)( di| nel)? pubblico dominio|(è|sono) di dominio pubblico"),
    # Reserved rights
    ("reserved", "all-rights-reserved", r"all rights( are)?( hereby)? reserved"),
    ("reserved", NO_LICENSE, r"(not|no longer) all rights( are)? reserved"),
    ("vorbehalten", "all-rights-reserved", r"alle rechte( sind)? vorbehalten"),
    ("droits", "all-rights-reserved", r"tous( les)? droits( sont)? réservés"),
    ("derechos", "all-rights-reserved", r"(quedan )?(todos los derechos reservados|reservados todos los derechos)"),
    ("direitos", "all-rights-reserved", r"todos os direitos( são)? reservados"),
    ("diritti", "all-rights-reserved", r"tutti i diritti( sono)? riservati"),
    ("proprietary", "all-rights-reserved", r"(this|the) (software|document|material|file|code|information) (is|contains)( the)?( confidential and)? proprietary( and confidential)?( information)?"),
    ("confidential", "all-rights-reserved", r"proprietary and confidential( unauthori[sz]ed (copying|use|distribution))?"),
    ("personal", "non-commercial", r"(free )?for personal(( and| or)? (non ?commercial|educational))? use only"),
    ("commercial", "non-commercial", r"(not (be used )?for|no|prohibits?|without) commercial use|non ?commercial use only|for non ?commercial use"),
    ("evaluation", "evaluation-only", r"for evaluation( purposes)? only|evaluation license agreement"),
    ("licen", "eula", r"end user licen[cs]e agreement"),
    ("academic", "academic-only", r"for academic( and| or)?( research| non ?commercial)?( use| purposes)? only"),
]


def mentions() -> list[Signature]:
    """Signatures of texts that name a license or give its identifier."""
    return [
        Signature(label, strength, keywords, use.format(name=name, id=identifier))
        for strength, use in _USES for label, keywords, name, identifier in FAMILIES
    ]


def notices() -> list[Signature]:
    """Signatures of notices and license texts."""
    return [Signature(label, NOTICE, keywords, wording) for keywords, label, wording in NOTICES]


# Letters and digits, with everything beyond ASCII, make up words.
_LETTER = r"0-9a-z\x{80}-\x{10FFFF}"
_GAP = rf"(?:[^{_LETTER}.!?]|\.(?!\s)){{1,24}}+"


def pattern(wording: str) -> str:
    """The regular expression for lower-case text that a wording stands for."""
    grouped = re.sub(r"\((?!\?)", "(?:", wording)
    spaced = grouped.replace(" ?", f"(?:{_GAP})?").replace(" ", _GAP)
    return rf"(?<![{_LETTER}])(?:{spaced})(?![{_LETTER}])"
