"""Recognise licences by their sentences, with SQL functions only.

Known sentences of a text become identifiers, and their sequence is matched
against ordered rules. Sentences that only name a licence ("released under ...")
are known by how they begin, and identified by the names in them.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sentences of well-known licences and of the notices that name them. What stands in angle brackets differs from text to text.
SENTENCES = {
    "apache_conditions": "You may not use this file except in compliance with the License.",
    "apache_named": "Licensed under the Apache License, Version 2.0.",
    "apache_named_file": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "bsd_advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd_author": "<The name of the author> may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd_binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd_names": "Neither the name of <the copyright holder> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd_source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "boost_text": "Boost Software License - Version 1.0 - August 17th, 2003",
    "cc0_text": "CC0 1.0 Universal",
    "cc0_waiver": "has waived all copyright and related or neighboring rights to",
    "cc_by_named": "Licensed under CC BY 4.0.",
    "cc_by_nc_named": "Licensed under CC BY-NC 4.0.",
    "cc_by_sa_named": "Licensed under CC BY-SA 4.0.",
    "agpl_3_text": "GNU Affero General Public License Version 3, 19 November 2007",
    "apache_text": "Apache License Version 2.0, January 2004",
    "epl_2_text": "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM",
    "gpl_2_text": "GNU General Public License Version 2, June 1991",
    "gpl_3_text": "GNU General Public License Version 3, 29 June 2007",
    "lgpl_2_1_text": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl_3_text": "GNU Lesser General Public License Version 3, 29 June 2007",
    "mpl_2_text": "Mozilla Public License Version 2.0 1. Definitions",
    "mpl_2_notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense_text": "This is free and unencumbered software released into the public domain.",
    "zlib_grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "zero_bsd_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED",
    "gpl_3_named": "This work is licensed under the GNU General Public License, version 3.",
    "isc_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mit_grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit_kept": "The above copyright notice and this permission notice <(including the next paragraph)> shall be included in all copies or substantial portions of the Software.",
    "mit_named": "Released under the MIT License.",
}
#: Licences and the sentences that must follow each other. Where several rules fit, the one with most sentences counts.
RULES = [
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_author"]),
    ("BSD-4-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("MIT", ["mit_grant", "mit_kept"]),
    ("MIT", ["mit_named"]),
    ("ISC", ["isc_grant"]),
    ("Apache-2.0", ["apache_named_file", "apache_conditions"]),
    ("Apache-2.0", ["apache_named"]),
    ("Apache-2.0", ["apache_text"]),
    ("GPL-3.0", ["gpl_3_named"]),
    ("CC-BY-4.0", ["cc_by_named"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_named"]),
    ("CC-BY-SA-4.0", ["cc_by_sa_named"]),
    ("GPL-3.0", ["gpl_3_text"]),
    ("GPL-2.0", ["gpl_2_text"]),
    ("LGPL-3.0", ["lgpl_3_text"]),
    ("LGPL-2.1", ["lgpl_2_1_text"]),
    ("AGPL-3.0", ["agpl_3_text"]),
    ("MPL-2.0", ["mpl_2_text"]),
    ("MPL-2.0", ["mpl_2_notice"]),
    ("EPL-2.0", ["epl_2_text"]),
    ("BSL-1.0", ["boost_text"]),
    ("Zlib", ["zlib_grant"]),
    ("0BSD", ["zero_bsd_grant"]),
    ("CC0-1.0", ["cc0_text"]),
    ("CC0-1.0", ["cc0_waiver"]),
    ("Unlicense", ["unlicense_text"]),
]


def _names() -> dict[str, str]:
    """Regular expressions for the names that notices give to licences, in plain words."""
    version = r"(?: version)?(?: ?v)? ?"
    out = {
        "MIT": r"(?:mit|expat)(?! 0)", "ISC": "isc", "0BSD": "0bsd|zero clause bsd", "Zlib": "zlib", "Unlicense": "unlicense",
        "BSD-3-Clause": "bsd (?:license )?(?:3|three)(?: clause)?|(?:3|three) clause bsd|(?:new|modified|revised) bsd",
        "BSD-2-Clause": "bsd (?:license )?(?:2|two)(?: clause)?|(?:2|two) clause bsd|simplified bsd|freebsd",
        "BSD-4-Clause": "bsd (?:license )?(?:4|four)(?: clause)?|(?:4|four) clause bsd|original bsd",
        "Apache-2.0": f"(?:apache|asl)(?: software)?(?: public)?(?: license)?{version}2(?: 0)?",
        "MPL-2.0": f"(?:mozilla public license|mpl)(?: mpl)?{version}2(?: 0)?",
        "EPL-2.0": f"(?:eclipse public license|epl)(?: epl)?{version}2(?: 0)?",
        "BSL-1.0": f"(?:boost software license|boost license|bsl)(?: bsl)?{version}1(?: 0)?",
        "CC0-1.0": "cc0(?: 1 0)?|creative commons zero",
    }
    published = r"(?: as published by the free software foundation(?: inc)?)?(?: either)?"
    for short, kind, versions in (("gpl", "(?<!lesser )(?<!library )(?<!affero )", "23"), ("lgpl", "(?:lesser|library) ", ("2", "2 1", "3")), ("agpl", "affero ", "3")):
        for number in versions:
            name = f"(?:{kind}general public licen[sc]e|{short})(?: {short})?(?: licen[sc]e)?"
            exact = number if number == "2 1" else f"{number}(?: 0)?+(?! [1-9]\\b)"
            stated = f"(?:{name}{published}{version}{exact}|version {exact} of the (?:gnu )?{name})(?: only)?+(?: of the licen[sc]e)?+"
            later = "(?: or(?: at your option)?(?: any)? (?:later|newer))"
            spdx = f"{short.upper()}-{number.replace(' ', '.') if ' ' in number else number + '.0'}"
            out[f"{spdx}-or-later"] = stated + later
            out[spdx] = f"(?:{stated})\\b(?!{later})"
    for parts in ("", "nc", "sa", "nd", "nc sa", "nc nd"):
        words = {"nc": " non ?commercial", "sa": " share ?alike", "nd": " no ?deriv(?:ative)?s?(?: works)?"}
        long = "".join(words[x] for x in parts.split())
        short = f"by {parts}".strip()
        for number in ("4 0", "3 0", "2 5", "2 0", "1 0"):
            out[f"CC-{short.replace(' ', '-').upper()}-{number.replace(' ', '.')}"] = (
                f"(?:cc|creative commons|licenses) {short}{version}{number}|attribution{long}(?: international| unported| generic)?(?: public)?(?: licen[sc]e)?(?: cc {short})?{version}{number}"
            )
    return out


#: Licences by the names that notices use.
NAMES = _names()
#: Words that introduce the names of licences, and the words that such names are made of.
_STATED = (
    r"(?:(?:licen[sc]ed|released|distributed|published|available|provided|covered|governed|offered|shared|redistribute it and or modify it|licenses this file to you)"
    r" (?:under|by)|spdx licen[sc]e identifier)"
)
_NAMING = (
    "0bsd|a|affero|agpl|alike|an|and|any|apache|as|asl|at|attribution|boost|both|bsd|bsl|by|cc|cc0|clause|commercial|commons|conditions|creative|creativecommons|derivatives"
    "|derivs|eclipse|either|epl|expat|following|foundation|four|free|freebsd|general|generic|gnu|gpl|html|https?|inc|international|isc|later|lesser|lgpl|library|licen[sc]es?"
    "|mit|modified|mozilla|mpl|nc|nd|new|newer|no|noderivatives|noderivs|non|noncommercial|of|only|open|opensource|option|or|org|original|public|published|revised|sa|share|sharealike"
    "|simplified|software|source|terms|the|three|two|txt|unlicense|unported|v|version|with|works|www|your|zero|zlib|exception|classpath|gcc|llvm"
    "|[al]?gplv?[0-9]|apachev?2|mplv?2|v?[0-9]"
)
#: A field or heading such as "License: MIT", and what it says.
_FIELD = r"(?m)^[^\w\n]*+licen[sc]e[\"'* ]*+(?:[:=]|\r?\n)\W*+([^\n]+)"
#: Comment marks that are words; all others vanish with the punctuation.
_WORD_MARKS = r"(?m)^[^\w\n]*+(?:dnl|rem)\b"
#: The GNU licences end with sample notices after "name of author" and speak of works under each other; neither states a licence.
_NOT_DENIED = r"(?<!not )(?<!not be )(?<!never )(?<!no longer )"
_NOTICE = (
    rf" (?={_STATED} ){_NOT_DENIED}(?<!name of author this (?:program|library) is free software you can )(?<!covered work with a work )"
    rf"{_STATED}(?= (?!the free software foundation))"
)
#: Every notice, field and rule has one of these words, so a text without them has no licence. Fixed words are found much faster than patterns.
HINTS = [
    "licen", "permission", "redistribut", "cc0", "neighboring", "unencumbered",
    "released", "distributed", "published", "available", "provided", "covered", "governed", "offered", "shared",
]
#: The first word that no name has, and all after it.
_AFTER_NAMES = rf"(?s)\b(?!(?:{_NAMING})\b)\w.*"


def _words(text: str) -> str:
    return re.sub("[^a-z0-9]+", " ", text.lower()).strip()


def _parts(name: str) -> list[str]:
    """The fixed parts of a sentence in plain words, with "" for what differs from text to text."""
    return [_words(part) if k % 2 == 0 else "" for k, part in enumerate(re.split("<([^>]*)>", SENTENCES[name])) if k % 2 or _words(part)]


#: Identifiers of all fixed parts of sentences.
_IDS = {part: f"{name}.{k}" for name in SENTENCES for k, part in enumerate(_parts(name)) if part}
_LONGEST_FIRST = sorted(_IDS, key=len, reverse=True)
_KNOWN = r" (?:{}|(?=licensed|released|this){}(?:{}))\b".format(
    "|".join(x for x in _LONGEST_FIRST if "_named" not in _IDS[x]), _NOT_DENIED, "|".join(x for x in _LONGEST_FIRST if "_named" in _IDS[x])
)
#: Between two sentences that follow each other: nothing, or the number of a list item.
_ITEM = r"^(?: \w{1,3})?$"
#: Stands for any other text in a sequence of identifiers.
_OTHER = " ?"


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licenses``: the licences found in each text, first by their own texts, then by notices.

    Known are MIT, ISC, Zlib, 0BSD, BSD (2, 3 and 4 clauses), Apache 2.0, GPL 2
    and 3, LGPL 2, 2.1 and 3, AGPL 3, MPL 2.0, EPL 2.0, BSL 1.0, CC0, the
    Unlicense, and the Creative Commons licences from BY to BY-NC-ND, 1.0 to
    4.0. They are found by their own texts and by notices: "licensed under ...",
    "License: ..." and SPDX lines. A notice counts whatever work it speaks of;
    one that leaves the version open, such as "under the GPL", names none.

    Only words count, not case, punctuation, line breaks, indentation, comment
    marks or the numbers of list items, so a licence is found in any layout.
    Null and empty texts, and texts without a known licence, get an empty
    list. Other columns are passed on; one named ``licenses`` is replaced.
    """
    fields = lambda t: F.regexp_extract_all(t, F.lit(_FIELD), F.lit(1))
    lower = F.array(F.lower(F.coalesce(docs[text], F.lit(""))))
    searched = F.filter(lower, lambda t: reduce(or_, [F.contains(t, F.lit(x)) for x in HINTS]))
    plain = F.transform(searched, lambda t: _plain(F.concat_ws("\n; licensed under ", F.concat(F.lit("\n"), t), fields(t))))
    found = F.transform(plain, lambda t: F.concat(_by_rules(_sentence_ids(t)), _by_notices(t)))
    return docs.withColumn("licenses", F.array_distinct(F.flatten(found)))


def _lookup(values: dict[str, str]):
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def _sentence_ids(text):
    """The identifiers of the known sentences in their order, with a mark where other text follows."""
    known = F.regexp_extract_all(text, F.lit(_KNOWN), F.lit(0))
    after = F.slice(F.split(text, _KNOWN), F.lit(2), F.size(known))
    ids = _lookup(_IDS)
    step = lambda sentence, rest: F.concat(F.lit(" "), ids[F.ltrim(sentence)], F.when(rest.rlike(_ITEM), "").otherwise(_OTHER))
    return F.concat_ws("", F.zip_with(known, after, step))


def _by_rules(ids):
    """The licences whose rules the sequence of identifiers meets."""
    rules = {}
    for license_name, names in sorted(RULES, key=lambda rule: -len(rule[1])):
        parts = [(part, _IDS.get(part)) for name in names for part in _parts(name)]
        pattern = "".join(re.escape(f" {key}") if part else rf"(?:{re.escape(_OTHER)})?" for part, key in parts)
        rules["".join(f" {key}" for part, key in parts if part)] = (license_name, pattern)
    met = F.regexp_extract_all(ids, F.lit("(?:" + "|".join(pattern for _, pattern in rules.values()) + ")(?= |$)"), F.lit(0))
    names = _lookup({key: license_name for key, (license_name, _) in rules.items()})
    return F.transform(met, lambda found: names[F.replace(found, F.lit(_OTHER), F.lit(""))])


def _by_notices(text):
    """The licences named where the text states one."""
    names = [(name, rf"\b(?:{p})\b") for name, p in NAMES.items()]
    stated = F.split(text, _NOTICE)
    notices = F.slice(stated, F.lit(2), F.size(stated))
    return F.flatten(F.transform(notices, lambda notice: _passed(F.regexp_replace(notice, _AFTER_NAMES, ""), names)))


def _passed(text, tests: list[tuple[str, str]]):
    """The names of those regular expressions that the text has."""
    return F.array_compact(F.array(*[F.when(text.rlike(p), F.lit(name)) for name, p in tests]))


def _plain(text):
    """The words of a lower-case text, with one space before each; "GPLv3+" becomes "gplv3 or later"."""
    text = F.regexp_replace(text, _WORD_MARKS, " ")
    return F.regexp_replace(F.regexp_replace(text, r"(gpl[^\s+]{0,8}[0-9])\+", "$1 or later"), "[^a-z0-9]+", " ")
