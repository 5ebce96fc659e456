"""Finds licence statements with ordered signature rules.

Every rule is a regular expression over a text's normalised words. Its keywords must occur in
the text before the expression is tried, so that most texts cost only a few plain searches. Rules of a
higher priority state more: an identifier tag or a grant says more than a bare name. A
detection that lies inside one of a higher priority, or inside a longer one of its own, is
suppressed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame

from costscope.llm.frames import map_texts

#: Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, keyword and name of each licence, as words in lower case without punctuation.
LICENSES = [
    ("afl-3.0", "academic", r"academic free licen[sc]e(?: v(?:ersion)? ?3(?: 0)?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?:{published} v(?:ersion)? ?3(?: 0)?)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e v(?:ersion)? ?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[sc]e v?(?:ersion)? ?2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e(?: v?(?:ersion)? ?1(?: 0)?)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e v?(?:ersion)? ?2(?: 0)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd) licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|modified|revised) bsd|bsd 3 clause|3 clause bsd) licen[sc]e"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd) licen[sc]e"),
    ("0bsd", "bsd", r"(?:zero clause bsd|bsd zero clause|0bsd) licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?: v?(?:ersion)? ?1(?: 0)?)?"),
    ("busl-1.1", "business", r"business source licen[sc]e(?: v?(?:ersion)? ?1 1)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?(?: public domain dedication| licen[sc]e)?"),
    ("cddl-1.0", "distribution", r"common development and distribution licen[sc]e(?: v?(?:ersion)? ?1(?: 0)?)?"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)? licen[sc]e(?: agreement)?(?: v?(?:ersion)? ?2 1)?"),
    ("cpl-1.0", "common public", r"common public licen[sc]e(?: v?(?:ersion)? ?1(?: 0)?)?"),
    ("ecl-2.0", "educational", r"educational community licen[sc]e(?: v?(?:ersion)? ?2(?: 0)?)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e v?(?:ersion)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e v?(?:ersion)? ?2(?: 0)?"),
    ("eupl-1.2", "european", r"european union public licen[sc]e(?: v?(?:ersion)? ?1 2)?"),
    ("gfdl-1.3", "documentation", r"(?:gnu )?free documentation licen[sc]e(?: v?(?:ersion)? ?1 3)?"),
    ("gpl-1.0", "general public", r"(?:gnu )?general public licen[sc]e{published} v?(?:ersion)? ?1(?: 0)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[sc]e{published} v?(?:ersion)? ?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[sc]e{published} v?(?:ersion)? ?3(?: 0)?"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public licen[sc]e(?:{published} v?(?:ersion)? ?2(?: 0)?)?"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[sc]e{published} v?(?:ersion)? ?2 1"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[sc]e{published} v?(?:ersion)? ?3(?: 0)?"),
    ("lppl-1.3c", "latex", r"latex project public licen[sc]e(?: v?(?:ersion)? ?1 3c?)?"),
    ("mit-license", "mit", r"(?:mit|expat) licen[sc]e"),
    ("mit-0", "mit", r"mit (?:0|no attribution) licen[sc]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e v?(?:ersion)? ?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e v?(?:ersion)? ?2(?: 0)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("ncsa", "illinois", r"university of illinois ncsa(?: open source)? licen[sc]e"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[sc]e(?: v?(?:ersion)? ?1(?: 0)?)?"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[sc]e(?: v?(?:ersion)? ?1 1)?"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("osl-3.0", "open software", r"open software licen[sc]e(?: v?(?:ersion)? ?3(?: 0)?)?"),
    ("php-3.01", "php", r"php licen[sc]e(?: v?(?:ersion)? ?3 01)?"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("psf-2.0", "python", r"python software foundation licen[sc]e(?: v?(?:ersion)? ?2(?: 0)?)?"),
    ("sspl-1.0", "server side", r"server side public licen[sc]e(?: v?(?:ersion)? ?1(?: 0)?)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("w3c", "w3c", r"w3c software(?: notice and)? licen[sc]e"),
    ("wtfpl", "what the", r"do what the f \w+ you want to public licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e"),
    ("apache", "apache", r"apache (?:software )?licen[sc]e"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("cc", "creative commons", r"creative commons licen[sc]e"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[sc]e"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e(?: v?(?:ersion)? ?2 1)?"),
]

PUBLISHED = r"(?: as published by the free software foundation)?(?: either)?"

#: Label, keyword and short name of licences whose short names mean nothing else.
SHORT_NAMES = [
    *(
        (f"{name}-{version}.{minor}", name, rf"(?:gnu )?{name} ?v?(?:ersion)? ?{version}{'' if minor else '(?: 0)?'}{f' {minor}' if minor else ''}(?: or later| only)?(?: licen[sc]e)?")
        for name, version, minor in [("agpl", 3, 0), ("gpl", 1, 0), ("gpl", 2, 0), ("gpl", 3, 0), ("lgpl", 2, 0), ("lgpl", 2, 1), ("lgpl", 3, 0)]
    ),
    *((name, name, rf"(?:gnu )?{name}(?: licen[sc]e)?") for name in ("agpl", "gpl", "lgpl")),
    ("bsd-2-clause", "bsd", r"bsd 2 clause|2 clause bsd"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause|3 clause bsd"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause|4 clause bsd"),
    ("cddl-1.0", "cddl", r"cddl(?: v?1(?: 0)?)?"),
    ("eupl-1.2", "eupl", r"eupl(?: v?1 2)?"),
    ("mpl-1.1", "mpl", r"mpl ?v?1 1"),
    ("mpl-2.0", "mpl", r"mpl ?v?2(?: 0)?"),
    ("odbl-1.0", "odbl", r"odbl(?: v?1(?: 0)?)?"),
    ("sspl-1.0", "sspl", r"sspl(?: v?1(?: 0)?)?"),
]

#: Short names that are also other words, so they count only in a statement about a licence.
WORDS_TOO = [
    ("apache-2.0", "apache", r"apache v?2(?: 0)?"),
    ("apache", "apache", r"apache"),
    ("artistic-2.0", "artistic", r"artistic 2(?: 0)?"),
    ("bsd", "bsd", r"bsd"),
    ("epl-1.0", "epl", r"epl v?1(?: 0)?"),
    ("epl-2.0", "epl", r"epl v?2(?: 0)?"),
    ("isc", "isc", r"isc"),
    ("mit-license", "mit", r"mit"),
    ("zlib", "zlib", r"zlib"),
]

CC_PARTS = {
    "by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s(?: works)?",
}


def creative_commons() -> list[tuple[str, str, str]]:
    """Label, keyword and name of each Creative Commons licence, in its short and its long form."""
    names = []
    for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
        long = " ".join(CC_PARTS[part] for part in kind.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = version.replace(".", " ")
            ending = rf"v?(?:ersion)? ?{number}(?: (?:international|unported|generic))?(?: public)?"
            names.append((f"cc-{kind}-{version}", "cc by", rf"cc {kind.replace('-', ' ')} {ending}(?: licen[sc]e)?"))
            names.append((f"cc-{kind}-{version}", "attribution", rf"creative commons {long} {ending}(?: licen[sc]e)?|{long} {ending} licen[sc]e"))
        names.append((f"cc-{kind}", "cc by", rf"cc {kind.replace('-', ' ')}(?: licen[sc]e)?"))
        names.append((f"cc-{kind}", "creative commons", rf"creative commons {long}(?: licen[sc]e)?"))
    return names


#: Label and characteristic sentence of licence texts. Its first words are the keyword.
SENTENCES = [
    ("mit-license", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)?(?: to deal in the software without restriction)?"),
    ("ncsa", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)? to deal with the software without restriction"),
    ("bsl-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("ofl-1.1", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", r"redistribution and use in source and binary forms(?: \w+){1,120}? neither the name(?: \w+){1,20}? may be used to endorse or promote products"),
    ("bsd-4-clause", r"redistribution and use in source and binary forms(?: \w+){1,90}? all advertising materials mentioning features(?: \w+){1,80}? may be used to endorse or promote products"),
    ("apache-2.0", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[sc]e"),
    ("gpl", r"everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed"),
    ("wtfpl", r"everyone is permitted to copy and distribute verbatim or modified copies of this license document"),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", r"the person who associated a work with this deed has dedicated the work to the public domain"),
]

#: Priority, score and wording of each kind of statement about a licence.
STATEMENTS = [
    (4, 1.0, r"spdx licen[sc]e identifier {identifier}(?: or later| only)?"),
    (3, 0.95, r"(?:is |are )?(?:dual )?(?:licen[sc]ed|released|distributed|published|made available) (?:to you )?under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{name}"),
    (3, 0.95, r"(?:redistribute|modify|use|copy) (?:it|this \w+) (?:and or modify it )?under the terms of (?:the )?{name}"),
    (2, 0.8, r"(?:subject to|governed by|see|read|copy of|accept) (?:the )?(?:terms of )?(?:the )?{name}"),
    (1, 0.6, r"{name}"),
]

SEPARATORS = bytes(c for c in range(0x80) if not chr(c).isalnum())
NORMALISED = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))


@dataclass(frozen=True)
class SignatureRule:
    label: str
    keywords: tuple[bytes, ...]
    priority: int
    score: float
    pattern: re.Pattern


@lru_cache(maxsize=1)
def signature_rules() -> tuple[SignatureRule, ...]:
    """One rule for each name and kind of statement, and for each sentence; highest priority first."""

    def rule(label: str, keywords: tuple[str, ...], priority: int, score: float, wording: str) -> SignatureRule:
        return SignatureRule(label, tuple(k.encode() for k in keywords), priority, score, re.compile(rf"(?<= )(?:{wording})(?= )".encode()))

    # A long name holds the word licence; other names are known by their own keyword.
    names = [(label, (keyword, "licen") if "licen[sc]e" in name else (keyword,), name.replace("{published}", PUBLISHED), True) for label, keyword, name in LICENSES]
    names += [(label, (keyword,), name, True) for label, keyword, name in SHORT_NAMES + creative_commons()]
    names += [(label, (keyword, "licen"), rf"{name}(?: licen[sc]e)?", False) for label, keyword, name in WORDS_TOO]
    rules = [rule(label, (" ".join(sentence.split()[:3]),), 4, 1.0, sentence) for label, sentence in SENTENCES]
    for priority, score, wording in STATEMENTS:
        if "{identifier}" in wording:
            for label in dict.fromkeys([x[0] for x in names]):
                identifier = re.sub(r"[^a-z0-9]+", " ", label.removesuffix("-license"))
                rules.append(rule(label, (f"identifier {identifier}",), priority, score, wording.format(identifier=identifier)))
            continue
        for label, keywords, name, alone in names:
            if alone or priority > 2:
                rules.append(rule(label, keywords, priority, score, wording.replace("{name}", f"(?:{name})")))
    return tuple(sorted(rules, key=lambda one: -one.priority))


@lru_cache(maxsize=1)
def rules_by_keyword() -> dict[bytes, list[SignatureRule]]:
    """The rules under the first keyword of each."""
    found: dict[bytes, list[SignatureRule]] = {}
    for one in signature_rules():
        found.setdefault(one.keywords[0], []).append(one)
    return found


PHRASE = re.compile(("(?<= )(?:" + "|".join(PHRASES) + ")(?= )").encode())


def unsuppressed(found: list[tuple]) -> list[tuple]:
    """Detections (start, end, priority, ...) that lie in no stronger or longer one, by place."""
    kept: list[tuple] = []
    for priority in sorted({d[2] for d in found}, reverse=True):
        stronger, reach, at, own = sorted(kept), -1, 0, []
        for d in sorted((d for d in found if d[2] == priority), key=lambda d: (d[0], -d[1])):
            while at < len(stronger) and stronger[at][0] <= d[0]:
                reach, at = max(reach, stronger[at][1]), at + 1
            if d[1] > reach:
                own.append(d)
                reach = d[1]
        kept += own
    return sorted(kept)


def scan(text: str | None) -> tuple[int, list[dict], list[dict]]:
    """The number of words, the phrases and the detections of a text; places count words from 0."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(NORMALISED).split()
    joined = b" " + b" ".join(words) + b" "
    found = [
        (m.start(), m.end(), rule.priority, rule.label, rule.score)
        for keyword, rules in rules_by_keyword().items()
        if keyword in joined
        for rule in rules
        if all(other in joined for other in rule.keywords[1:])
        for m in rule.pattern.finditer(joined)
    ]
    word_at = WordPlaces(joined)
    phrases = [{"label": PHRASES[m[0].decode()], "start": word_at(m.start())} for m in PHRASE.finditer(joined)]
    word_at = WordPlaces(joined)
    detections = [
        {"label": label, "start": (first := word_at(start)), "end": first + joined.count(b" ", start, end) + 1, "score": score}
        for start, end, _, label, score in unsuppressed(found)
    ]
    return len(words), phrases, detections


class WordPlaces:
    """Turns ascending character places into word places, with one pass over the text in all."""

    def __init__(self, joined: bytes):
        self.joined, self.at, self.words = joined, 0, -1

    def __call__(self, place: int) -> int:
        self.words += self.joined.count(b" ", self.at, place)
        self.at = place
        return self.words


def scan_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, phrases, detections) for each row of ``docs``.

    ``phrases`` has the label and first word of every fixed phrase. ``detections`` has the
    label, the first word, the word after the last, and the score of every signature that was
    not suppressed. A null text is an empty one and has neither.
    """
    fields = (
        "n_words long, phrases array<struct<label: string, start: long>>, "
        "detections array<struct<label: string, start: long, end: long, score: double>>"
    )
    return map_texts(docs, fields, lambda: scan)
