"""Licence recognition by sentences and ordered rules, in Spark expressions.

A text is split into sentences, and those that aren't known into lines, since
a notice often stands on a line of its own. A sentence is reduced to lower-case
letters and digits and looked up among the known licence sentences, which are
split in the same way. The identifiers that a text holds, in order, are matched
against rules, each an ordered list of identifiers. Line breaks, comment signs
and spacing don't matter.

Recognised by their notices: MIT, ISC, 0BSD, BSD-2-Clause, BSD-3-Clause, Zlib,
BSL-1.0, Apache-2.0, MPL-2.0, Unlicense, GPL 2 and 3, LGPL 2.1 and 3, AGPL 3,
CC0 1.0, CC BY, BY-SA, BY-ND, BY-NC, BY-NC-SA and BY-NC-ND 4.0, and "All rights
reserved." (`proprietary`). `SPDX-License-Identifier:` lines declare whatever
licences they name. Other licences give no result, as if there were none.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import table

# Known licence sentences by identifier, as the licences word them.
SENTENCES = {
    "mit_notice": ("Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."),
    "mit_grant": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    ),
    "mit_condition": ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",),
    "isc_grant": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "0bsd_grant": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",),
    "zlib_grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ),
    "bsl_grant": (
        'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:',
    ),
    "unlicense_notice": ("This is free and unencumbered software released into the public domain.",),
    "bsd_opening": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",),
    "bsd_source": ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",),
    "bsd_binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    "bsd_names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    "apache_notice": ('Licensed under the Apache License, Version 2.0 (the "License");', "Licensed under the Apache License, Version 2.0."),
    "gpl3_notice": ("This work is licensed under the GNU General Public License, version 3.", "This program is licensed under the GNU General Public License, version 3."),
    "gpl3_grant": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    ),
    "gpl2_grant": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    "gpl2_only_grant": ("you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",),
    "gpl2_notice": ("This work is licensed under the GNU General Public License, version 2.", "This program is licensed under the GNU General Public License, version 2."),
    "lgpl3_grant": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    ),
    "lgpl21_grant": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    "agpl3_grant": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    ),
    "mpl2_notice": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc_by_nc_notice": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc_by_notice": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc_by_sa_notice": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc_by_nd_notice": ("Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "cc_by_nc_sa_notice": ("Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    "cc_by_nc_nd_notice": ("Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    "cc0_notice": ("Licensed under CC0 1.0.",),
    "reserved": ("All rights reserved.",),
}

# How a sentence ends that names its holder, so that its beginning varies.
ENDINGS = {"bsd_names": "be used to endorse or promote products derived from this software without specific prior written permission."}

# Licences by the ordered sentences that declare them. Sentences follow each
# other directly; "not" before the last one means that it must not follow.
RULES = (
    ("MIT", ("mit_notice",)),
    ("MIT", ("mit_grant", "mit_condition")),
    ("ISC", ("isc_grant",)),
    ("0BSD", ("0bsd_grant",)),
    ("Zlib", ("zlib_grant",)),
    ("BSL-1.0", ("bsl_grant",)),
    ("Unlicense", ("unlicense_notice",)),
    ("BSD-2-Clause", ("bsd_opening", "bsd_source", "bsd_binary", "not bsd_names")),
    ("BSD-3-Clause", ("bsd_opening", "bsd_source", "bsd_binary", "bsd_names")),
    ("Apache-2.0", ("apache_notice",)),
    ("GPL-3.0", ("gpl3_notice",)),
    ("GPL-3.0-or-later", ("gpl3_grant",)),
    ("GPL-2.0", ("gpl2_notice",)),
    ("GPL-2.0-only", ("gpl2_only_grant",)),
    ("GPL-2.0-or-later", ("gpl2_grant",)),
    ("LGPL-3.0-or-later", ("lgpl3_grant",)),
    ("LGPL-2.1-or-later", ("lgpl21_grant",)),
    ("AGPL-3.0-or-later", ("agpl3_grant",)),
    ("MPL-2.0", ("mpl2_notice",)),
    ("CC-BY-NC-4.0", ("cc_by_nc_notice",)),
    ("CC-BY-4.0", ("cc_by_notice",)),
    ("CC-BY-SA-4.0", ("cc_by_sa_notice",)),
    ("CC-BY-ND-4.0", ("cc_by_nd_notice",)),
    ("CC-BY-NC-SA-4.0", ("cc_by_nc_sa_notice",)),
    ("CC-BY-NC-ND-4.0", ("cc_by_nc_nd_notice",)),
    ("CC0-1.0", ("cc0_notice",)),
    ("proprietary", ("reserved",)),
)

SENTENCE_END = r"(?<! v)[.;:!?][\"')]*\s+|\n[\s#*/;-]*\n"
_OTHER = r"[^a-z0-9]+"

# A line that names licences: "SPDX-License-Identifier: (MIT OR Apache-2.0)".
SPDX = "SPDX-License-Identifier:"
_SPDX_ID = r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+){0,9}\+?"
_SPDX_TERMS = rf"{SPDX}[ \t]*(\(*{_SPDX_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{_SPDX_ID}\)*){{0,200}})"
_SPDX_LICENCE = rf"(?<![\w.+-])(?<!WITH[ \t]{{1,9}})(?!(?:AND|OR|WITH|NONE|NOASSERTION)(?![\w.+-])){_SPDX_ID}"


def _normal(sentence: str) -> str:
    """A sentence as lower-case letters and digits only."""
    return re.sub(_OTHER, "", sentence.lower())


def _parts(sentence: str) -> list[str]:
    """The normalised parts of a known sentence, split as texts are."""
    return [p for p in map(_normal, re.split(SENTENCE_END, sentence)) if p]


def _known() -> dict[str, str]:
    """Identifier by normalised sentence part. The parts of a sentence that is
    split are numbered; a part of several sentences has its first identifier."""
    known: dict[str, str] = {}
    for name, sentences in SENTENCES.items():
        for parts in map(_parts, sentences):
            for k, part in enumerate(parts, 1):
                known.setdefault(part, name if len(parts) == 1 else f"{name}_{k}")
    return known


def sentence_ids(text: Column, known: dict[str, str]) -> Column:
    """The identifiers of the known sentences of a text, in order."""
    names = F.map_from_arrays(F.array(*map(F.lit, known)), F.array(*map(F.lit, known.values())))

    def identifier(piece: Column) -> Column:
        normal = F.regexp_replace(F.lower(piece), _OTHER, "")
        by_ending = [F.when(normal.endswith(_normal(ending)), F.lit(name)) for name, ending in ENDINGS.items()]
        return F.coalesce(F.try_element_at(names, normal), *by_ending)

    def identifiers(sentence: Column) -> Column:
        return F.when(identifier(sentence).isNotNull(), F.array(identifier(sentence))).otherwise(F.transform(F.split(sentence, r"\n"), identifier))

    return F.array_compact(F.flatten(F.transform(F.split(text, SENTENCE_END), identifiers)))


def _declares(ids: Column, rule: tuple[str, ...], known: dict[str, str]) -> Column:
    pattern = " "
    for name in rule:
        wordings = {"".join(f"{known[part]} " for part in _parts(s)) for s in SENTENCES[name.removeprefix("not ")]}
        pattern += f"(?{'!' if name.startswith('not ') else ':'}{'|'.join(sorted(wordings))})"
    return F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" ")).rlike(pattern)


def spdx_licences(text: Column) -> Column:
    """The licences that the SPDX lines of a text name, without exceptions."""
    terms = F.regexp_extract_all(text, F.lit(_SPDX_TERMS), F.lit(1))
    named = F.flatten(F.transform(terms, lambda t: F.regexp_extract_all(t, F.lit(_SPDX_LICENCE), F.lit(0))))
    return F.when(text.contains(SPDX), named).otherwise(F.array().cast("array<string>"))


def recognise(df: DataFrame, text: str = "text", licences: str = "licences", sentences: str = "licence_sentences") -> DataFrame:
    """`df` with the licences each text declares, sorted, and the identifiers
    of its licence sentences in order, instead of the text.

    Null and empty texts declare none. Columns with the new names are replaced."""
    kept = [F.col(f"`{c}`") for c in df.columns if c not in (text, licences, sentences)]
    whole, known, none = F.coalesce(F.col(text), F.lit("")), _known(), F.array().cast("array<string>")
    ids, spdx = (f"__{name}_{uuid.uuid4().hex[:8]}" for name in ("ids", "spdx"))
    found = df.select(*kept, sentence_ids(whole, known).alias(ids), spdx_licences(whole).alias(spdx))
    declared = F.array_compact(F.array(*(F.when(_declares(F.col(ids), rule, known), F.lit(name)) for name, rule in RULES)))
    noticed = F.when(F.size(ids) == 0, none).otherwise(declared)
    return found.select(*kept, F.array_sort(F.array_distinct(F.concat(noticed, spdx))).alias(licences), F.col(ids).alias(sentences))


def run_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document declares, with the sentences found."""
    return recognise(table(spark, data_dir, "documents").select("doc_id", "text"))
