"""Finding license statements: sentences are looked up among known ones, then rules match their order."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The expressions below are for sentences in lower case without punctuation. A plain space in them also stands for the
# end of a line or sentence; SPACE stands for one between words of a sentence only.
SPACE = r"[\x20\r]"
OPEN_WORD = r"(?!(?:not|never|no|nor|if|unless|whether|that|cannot|isn|wasn|aren)\b)[a-z0-9+]+"
SUBJECT = rf"(?:(?:{OPEN_WORD}{SPACE}){{1,12}}?(?:is|are|was|were|been){SPACE}(?:(?:also|now|hereby|dual|made|free|open){SPACE})*)?"
UNDER = (rf"(?:{SUBJECT}(?:licensed|released|distributed|available|provided|published|covered|shared|(?:free )?software) "
         rf"(?:under|by)|(?:{OPEN_WORD}{SPACE}){{1,12}}?licenses this (?:file|work|software) to you under) "
         "(?:the |a |an )?(?:terms (?:and conditions )?of )?(?:the |a |an )?")
REMARK = rf"(?: the license)?(?:{SPACE}(?:see|please|which|by|for|c|copyright|full|with|as|unless|except)\b[^\n]*)?"
FOUNDATION = "as published by the free software foundation"
LATER = r"(?:\+| or (?:at your option )?(?:any )?(?:later|newer)(?: versions?)?)"


def version(number: str) -> str:
    """``number``, such as ``2 0``, with or without a word for "version" and a final zero."""
    return f"(?: version | ?v ?| )?{number.removesuffix(' 0')}" + ("(?: 0)?" if number.endswith(" 0") else "")


# GNU licenses: identifier, long name, short name and version.
GNU = [
    ("GPL-2.0", "general public license", "gpl", "2 0"),
    ("GPL-3.0", "general public license", "gpl", "3 0"),
    ("LGPL-2.0", "(?:library|lesser) general public license", "lgpl", "2 0"),
    ("LGPL-2.1", "lesser general public license", "lgpl", "2 1"),
    ("LGPL-3.0", "lesser general public license", "lgpl", "3 0"),
    ("AGPL-3.0", "affero general public license", "agpl", "3 0"),
]
# Terms of the Creative Commons licenses, by their part of the identifier.
COMMONS = {
    "BY": "(?:by|attribution)",
    "BY-SA": "(?:by|attribution) (?:sa|share ?alike)",
    "BY-ND": "(?:by|attribution) (?:nd|no ?deriv(?:ative)?s)",
    "BY-NC": "(?:by|attribution) (?:nc|non ?commercial)",
    "BY-NC-SA": "(?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)",
    "BY-NC-ND": "(?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s)",
}
# How licenses are named, by SPDX identifier.
NAMES = {
    "MIT": "(?:mit|expat)(?: x11)?",
    "Apache-2.0": f"apache(?: software)?(?: license)?{version('2 0')}",
    "ISC": "isc",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)",
    "BSD-4-Clause": "(?:bsd 4 clause|(?:4|four) clause bsd|original bsd)",
    "MPL-2.0": f"(?:mozilla public license|mpl){version('2 0')}",
    "EPL-1.0": f"(?:eclipse public license|epl){version('1 0')}",
    "EPL-2.0": f"(?:eclipse public license|epl){version('2 0')}",
    "BSL-1.0": f"(?:boost software license{version('1 0')}|bsl 1 0|boost(?: software)?)",
    "Zlib": "zlib(?: libpng)?",
    "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero|zero)(?: v?1 0)?(?: universal)?(?: public domain dedication)?",
    "OFL-1.1": f"(?:sil open font license|ofl){version('1 1')}",
    "Unlicense": "unlicense",
} | {
    f"{name}-{when}": f"(?:gnu )?(?:{long}|{short}){version(number)}{later}"
    for name, long, short, number in GNU for when, later in (("or-later", LATER), ("only", "(?: only)?"))
} | {
    f"CC-{terms}-{number}": f"(?:cc|creative commons) {words} {number.replace('.', ' ')}"
                            "(?: international| unported| generic)?(?: public)?"
    for (terms, words), number in product(COMMONS.items(), ("2.0", "2.5", "3.0", "4.0"))
}

# Sentences that name a license: what stands before and after its name. Tags may start on any line.
NOTICES = {
    "notice": (r"(?<=\n)(?=[^\n]*(?:under|licens))" + UNDER, "(?: license)?" + REMARK),
    "licensed": (rf"(?<=\n)(?=[^\n]*licensed){SUBJECT}", " licensed" + REMARK),
    "tag": (r"(?<=[\n\r])(?:the |project |software )?(?:spdx )?license(?: identifier)?(?: is)? (?:the )?", "(?: license)?"),
    "choice": (r"(?<=\n)(?:or|and) ", "(?: license)?"),
}

# Sentences of license texts and standard headers, by identifier.
SENTENCES = {
    "apache-condition": "you may not use this (?:file|work|software|project|product|code|library) except in compliance "
                        "with the license",
    "apache-copy": "you may obtain a copy of the license (?:in the license file or )?at "
                   "https? (?:www )?apache org licenses license 2 0(?: txt| html)?",
    "apache-warranty": "unless required by applicable law or agreed to in writing (?:this )?software distributed under "
                       "the license is distributed on an as is basis without warranties or conditions of any kind "
                       "either express or implied",
    "apache-limits": "see the license for the specific language governing permissions and limitations under the license",
    "apache-title": "apache license version 2 0 january 2004(?: https? www apache org licenses)?",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "(?:of the )?associated documentation files? the software to deal in the software without restriction "
                 "including without limitation the rights to use copy modify merge publish distribute sublicense and or "
                 "sell copies of the software and to permit persons to whom the software is furnished to do so subject "
                 "to the following conditions",
    "mit-condition": "the above copyright notices? and this permission notice (?:including the next paragraph )?shall be "
                     "included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee "
                 "is hereby granted provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "bsd-grant": "redistribution and use in source and binary forms(?: of the software as well as documentation)? with "
                 "or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions? of source code must retain the (?:above )?copyright notices?(?: s)? this list of "
                  "conditions and the following disclaimer(?: in this position and unchanged| immediately at the "
                  "beginning of the file without modification)?(?: and)?",
    "bsd-binary": "redistributions? in binary form must reproduce the (?:above )?copyright notices?(?: s)? this list of "
                  "conditions and the following disclaimer in the documentation and or other materials provided with "
                  "the distribution(?: and)?",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following "
                       "acknowledge?ment this product includes software developed(?: [a-z0-9+]+){1,40}?",
    "bsd-names": "(?:neither )?the names? of (?:[a-z0-9+]+ ){0,40}?may (?:not )?be used to endorse or promote products "
                 "derived from this software without (?:specific )?prior written permission",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
                   "software and accompanying documentation covered by this license the software to use reproduce display "
                   "distribute execute and transmit the software and to prepare derivative works of the software and to "
                   "permit third parties to whom the software is furnished to do so all subject to the following",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications "
                  "and to alter it and redistribute it freely subject to the following restrictions",
    "cc0-waiver": "to the extent possible under law (?:[a-z0-9+]+ ){1,30}?waived all copyright and related or neighboring "
                  "rights to(?: [a-z0-9+]+){1,30}?",
    "gpl-2-title": "gnu general public license version 2 june 1991",
    "gpl-3-title": "gnu general public license version 3 29 june 2007",
    "mpl-header": "this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
} | {
    f"{name}-{when}-grant": "(?:(?:this )?[a-z0-9+]+ is free software )?you can redistribute it and or modify it under the "
                            f"terms of (?:the gnu {long} (?:{FOUNDATION} (?:either )?version {n}|version {n} {FOUNDATION})"
                            f"|version {n} of the gnu {long} {FOUNDATION})(?: of the license)?{later}"
    for name, long, _, number in GNU for n in (number.removesuffix(" 0"),)
    for when, later in (("or-later", LATER), ("only", "(?: only)?"))
}

# License of each rule and the sentences that must follow one another. Longer rules win over rules they contain.
RULES = [
    ("Apache-2.0", ("notice Apache-2.0", "apache-condition", "apache-copy", "apache-warranty", "apache-limits")),
    ("Apache-2.0", ("notice Apache-2.0", "apache-condition", "apache-copy")),
    ("Apache-2.0", ("notice Apache-2.0", "apache-condition")),
    ("Apache-2.0", ("apache-condition", "apache-copy")),
    ("Apache-2.0", ("apache-title",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("ISC", ("isc-grant",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("GPL-2.0-only", ("gpl-2-title",)),
    ("GPL-3.0-only", ("gpl-3-title",)),
    ("MPL-2.0", ("mpl-header",)),
    ("Unlicense", ("unlicense",)),
    *((f"{name}-{when}", (f"{name}-{when}-grant",)) for name, *_ in GNU for when in ("or-later", "only")),
    *((name, (f"{kind} {name}",)) for kind in NOTICES for name in NAMES),
]

# Ends of sentences, choices between licenses, and ends of lines; "wrapped" where a line goes on in the next one.
CUT = re.compile(r"""[.;:!?\n ](?:(?<=[.;:!?])["')\]*_`.;:!?]*(?=\s|$)|(?<=\ )(?=(?:OR|AND)\s)"""
                 r"|(?P<wrapped>(?<=\n)(?=[^a-zA-Z0-9\n]*(?:(?:dnl|REM)\s+)?[a-z]))|(?<=\n))")
WORD = re.compile("[a-z0-9+]+")
LIST_MARK = r"(?:\d{1,2}|[a-z]|i{2,3}|iv)"
LONE_MARK = re.compile(LIST_MARK)
# What may surround the words of a piece: punctuation, comment marks made of letters, and the mark of a list item.
BEFORE = re.compile(rf"[^a-z0-9]*(?:(?:dnl|rem)\s[^a-z0-9]*)?(?:{LIST_MARK}\)\s+)?", re.I)
AFTER = re.compile(r"[^a-zA-Z0-9+]*$")


def normalised_sentences(text: str) -> tuple[str, list[int], list[tuple[int, int]]]:
    """The sentences of ``text`` as lower-case words, where each piece starts in that, and its place in ``text``.

    A line break ends a piece as well: ``\\r`` follows it if the sentence seems to go on, else ``\\n``.
    """
    pieces, starts, places, size, at, end_mark = ["\n"], [], [], 1, 0, ""
    for cut in (*CUT.finditer(text), None):
        stop = cut.start() if cut else len(text)
        at = BEFORE.match(text, at, stop).end()
        words = WORD.findall(text[at:stop].lower().replace("licence", "license"))
        if words and not (len(words) == 1 and LONE_MARK.fullmatch(words[0])):
            if starts:
                pieces.append(end_mark)
                size += 1
            starts.append(size)
            places.append((at, stop))
            pieces.append(" ".join(words))
            size, end_mark = size + len(pieces[-1]), "\r"
        if cut and cut.lastgroup != "wrapped":
            end_mark = "\n"
        at = cut.end() if cut else stop
    return "".join(pieces) + "\n", starts, places


def sentence_lookup(sentences: dict[str, str], names: dict[str, str]) -> tuple[list[str], re.Pattern[str]]:
    """Identifiers of all known sentences, and one expression with an empty group after each in the same order."""
    known = [rf"(?<=\n)(?:{'|'.join(f'{words}()' for words in sentences.values())})"]
    known += [f"{before}(?:{'|'.join(f'{name}{after}()' for name in names.values())})" for before, after in NOTICES.values()]
    spaced = "|".join(known).replace(" ?", r"[ \n\r]?").replace(" ", r"[ \n\r]").replace(r"[[ \n\r]\n\r]", r"[ \n\r]")
    return [*sentences, *(f"{kind} {name}" for kind in NOTICES for name in names)], re.compile(rf"[\n\r](?:{spaced})(?=[\n\r])")


def known_sentences(text: str, identifiers: list[str], lookup: re.Pattern[str]) -> list[tuple[str, int, int]]:
    """``(identifier, start, end)`` of each known sentence of ``text``, and ``("", ...)`` for others between them."""
    plain, starts, places = normalised_sentences(text)
    found, after = [], 0
    for match in lookup.finditer(plain):
        first, last = bisect_left(starts, match.start() + 1), bisect_right(starts, match.end() - 1) - 1
        if found and first > after:
            found.append(("", places[after][0], places[first - 1][1]))
        end = places[last][0] + AFTER.search(text[slice(*places[last])]).start()
        found.append((identifiers[match.lastindex - 1], places[first][0], end))
        after = last + 1
    return found


def match_rules(names: list[str], rules: list[tuple[str, tuple[str, ...]]]) -> list[tuple[str, int, int]]:
    """``(license, first, last)`` positions in ``names`` where a rule's sentences follow one another.

    Goes from left to right and takes the longest rule at each place; ties go to the earlier rule.
    """
    ordered, matches, at = sorted(rules, key=lambda rule: -len(rule[1])), [], 0
    while at < len(names):
        rule = next((r for r in ordered if tuple(names[at:at + len(r[1])]) == r[1]), None)
        if rule:
            matches.append((rule[0], at, at + len(rule[1]) - 1))
        at += len(rule[1]) if rule else 1
    return matches


def scan_licenses(documents: DataFrame, sentences: dict[str, str] = SENTENCES, names: dict[str, str] = NAMES,
                  rules: list[tuple[str, tuple[str, ...]]] = RULES) -> DataFrame:
    """``doc_id, license, start, end, sentences`` of each license statement in ``doc_id, text``.

    A sentence counts only as a whole, so "never released under the MIT license"
    is no statement. ``start`` and ``end`` count characters of the text. Documents without a
    statement, null texts and empty ones give no row; repeated rows give theirs again.
    """
    identifiers, lookup = sentence_lookup(sentences, names)
    kind = documents.schema["doc_id"].dataType

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = known_sentences(text.as_py() or "", identifiers, lookup)
                order = [name for name, _, _ in found]
                for license_name, first, last in match_rules(order, rules):
                    rows.append({"doc_id": doc_id, "license": license_name, "start": found[first][1],
                                 "end": found[last][2], "sentences": order[first:last + 1]})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", batch.schema.field("doc_id").type), ("license", pa.string()), ("start", pa.int64()),
                ("end", pa.int64()), ("sentences", pa.list_(pa.string()))]))

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind.simpleString()}, license string, start long, end long, sentences array<string>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license statement found in the whole texts of ``documents``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
