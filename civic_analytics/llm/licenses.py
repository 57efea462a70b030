"""Licence notices in documents, recognised by their sentences.

Known sentences of licence texts have identifiers, and a licence rule is a sequence of identifiers.
Each document is cut into sentences, these are normalised and looked up, and the rules are matched
with the identifiers in the order in which they occur. All of it happens inside the document's row:
nothing is shuffled, and only DataFrame functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and notices, by identifier. Case, punctuation and line breaks don't count.
SENTENCES = {
    "mit-name": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-title": "MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-name": "Licensed under the Apache License, Version 2.0.",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "gpl-name": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-redistribute": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl-redistribute": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "agpl-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "cc-by-name": "Licensed under CC BY 4.0.",
    "cc-by-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-name": "Licensed under CC BY-SA 4.0.",
    "cc-by-sa-notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-name": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-notice": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "apache-copyright-grant": "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
    "gpl3-preamble": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "gpl2-preamble": "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure the software is free for all its users.",
    "agpl-preamble": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software.",
    "lgpl3-preamble": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "mpl-grant": "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved.",
}

#: Names of licences in titles and in notices such as "Distributed under the MIT License", by SPDX identifier.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPLv3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal License", "CC0 1.0 Universal", "CC0 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPLv2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPLv3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPLv2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPLv3", "LGPLv3"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "MPL 2.0"],
    "Unlicense": ["The Unlicense", "Unlicense"],
    "Zlib": ["zlib License"],
}

#: Licences by the sentence sequences that show them. Other text may stand between the sentences.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-title"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-name"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0", ["gpl-name"]),
    ("GPL-3.0-or-later", ["gpl-redistribute"]),
    ("GPL-2.0-or-later", ["gpl2-redistribute"]),
    ("LGPL-2.1-or-later", ["lgpl-redistribute"]),
    ("AGPL-3.0-or-later", ["agpl-redistribute"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("Unlicense", ["unlicense"]),
    # whole licence texts, of which some end with the notice to put into source files
    ("Apache-2.0", ["apache-copyright-grant"]),
    ("GPL-3.0", ["gpl3-preamble", "gpl-redistribute"]),
    ("GPL-3.0", ["gpl3-preamble"]),
    ("GPL-2.0", ["gpl2-preamble", "gpl2-redistribute"]),
    ("GPL-2.0", ["gpl2-preamble"]),
    ("AGPL-3.0", ["agpl-preamble", "agpl-redistribute"]),
    ("AGPL-3.0", ["agpl-preamble"]),
    ("LGPL-3.0", ["lgpl3-preamble"]),
    ("MPL-2.0", ["mpl-grant"]),
] + [(name, [f"named-{name}"]) for name in NAMES] + [(f"{name}-or-later", [f"named-{name}-or-later"]) for name in NAMES if "GPL" in name]

#: A sentence ends at a stop, colon, question or exclamation mark before white space, at a line without letters
#: and digits, as in comments, before a grant, which often follows a copyright line that has no stop, and before a
#: pointer to the licence file.
SENTENCE_END = r"[.!?:](?=[^\p{L}\p{N}\s]*+(\s|$))|\n[^\p{L}\p{N}\n]*+\n|\s(?=Permission\s+(?:is|to)\s|Redistribution\s+and\s|[Ss]ee\s+(?:the\s+)?[^\p{L}\p{N}\s]?LICEN[SC]E)"
MARK = "\u0001"

#: A licence tag in a source file, with one licence or two, and what it is read as: a sentence for each.
TAG_NAME = "SPDX-License-Identifier"
LATER = rf"({TAG_NAME}:[ \t]*\(?[\w.-]+)\+"
TAG = rf"{TAG_NAME}:[ \t]*\(?([\w.-]+)(?:[ \t]+(?:OR|AND)[ \t]+([\w.-]+))?"
TAG_SENTENCES = f"{MARK}spdx $1{MARK}spdx $2{MARK}"

#: The many ways to begin a notice that names a licence, in plain words. All are read as "under".
NOTICE = r"^(?:(?:this|the) \w+ (?:is|are) )?(?:licensed|released|distributed|available|published|provided) under (?:the terms of )?(?:the )?"


def _plain(text: str) -> str:
    """A known sentence as :func:`sentences` would give it; of one with a colon inside, the part after it."""
    text = re.split(r":\s", text)[-1]
    return " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())


def _known() -> dict[str, str]:
    """Identifiers by plain sentence: the sentences above, and titles, notices and tags that name a licence."""
    known = {}
    for license, names in NAMES.items():
        versions = {license: license, f"{license}-only": license, f"{license}-or-later": f"{license}-or-later"}
        for tag, meant in versions.items() if "GPL" in license else [(license, license)]:
            known[_plain(f"spdx {tag}")] = f"named-{meant}"
        for name in map(_plain, names):
            known[f"under {name}"] = f"named-{license}"
            if "license" in name.split():
                known[name] = f"named-{license}"
    return known | {_plain(text): name for name, text in SENTENCES.items()}


def sentences(text: Column) -> Column:
    """The text's sentences as arrays of lines, without case and punctuation."""
    text = F.translate(text, MARK, " ")
    # few texts have tags; a plus sign after a licence means "or later"
    tagged = F.regexp_replace(F.regexp_replace(text, LATER, "$1-or-later"), TAG, TAG_SENTENCES)
    marked = F.regexp_replace(F.when(F.contains(text, F.lit(TAG_NAME)), tagged).otherwise(text), SENTENCE_END, MARK)
    plain = F.regexp_replace(F.lower(marked), f"[^\\p{{L}}\\p{{N}}{MARK}\n]+", " ")
    return F.split(plain, MARK)


def recognised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, licenses, sentences) of each row of ``docs``.

    ``sentences`` has the identifiers of the known sentences in the order of the text, and
    ``licenses`` the distinct licences whose rules they match, sorted. Rules with more sentences
    match first and use their sentences up, so a rule's beginning isn't reported beside it. A
    sentence that a line break alone parts from the text before it is recognised too.

    NULL and empty texts have no licences. Each row is scanned for itself, so repeated rows stay.
    """
    identifiers = _known()
    known = F.create_map(*[F.lit(x) for pair in identifiers.items() for x in pair])
    whole = lambda s: F.trim(F.translate(F.regexp_replace(s, " ?\n ?", " "), "\n", " "))
    last_line = lambda s: F.trim(F.substring_index(F.rtrim(s), "\n", -1))
    notice = lambda s: F.when(F.contains(s, F.lit(" under ")), F.regexp_replace(s, NOTICE, "under "))
    readings = lambda s: [whole(s), last_line(s), notice(whole(s)), notice(last_line(s))]
    identifier = lambda s: F.coalesce(*[F.try_element_at(known, reading) for reading in readings(s)])
    shortest = min(map(len, identifiers))
    found = F.filter(F.transform(F.filter(sentences(F.coalesce(text_col, F.lit(""))), lambda s: F.length(s) >= shortest), identifier), lambda i: i.isNotNull())
    rules = sorted(RULES, key=lambda rule: -len(rule[1]))
    rules = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(f"|{'||'.join(ids)}|").alias("ids")) for name, ids in rules])
    start = F.struct(F.array_join(F.transform("sentences", lambda i: F.concat(F.lit("|"), i, F.lit("|"))), "").alias("left"), F.array().cast("array<string>").alias("licenses"))

    def match(state: Column, rule: Column) -> Column:
        used = F.struct(F.replace(state["left"], rule["ids"], F.lit("")).alias("left"), F.array_append(state["licenses"], rule["license"]).alias("licenses"))
        return F.when(F.contains(state["left"], rule["ids"]), used).otherwise(state)

    matched = F.aggregate(rules, start, match, lambda state: F.array_sort(F.array_distinct(state["licenses"])))
    rows = docs.select(F.col(id_col), found.alias("sentences"))
    return rows.select(id_col, F.when(F.size("sentences") > 0, matched).otherwise(F.array().cast("array<string>")).alias("licenses"), "sentences")
