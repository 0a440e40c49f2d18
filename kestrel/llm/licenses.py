"""Licence statements in documents, found by ordered signature rules.

A rule is a pattern over a text's words, with a label, a priority and keywords. A text is
reduced to its words once. Rules for a licence's name run only on texts that speak of
licences or terms and hold a keyword of that very licence; most texts hold none. Where
detections overlap, one that lies inside another of equal or higher priority is dropped: the
licence text that names an older licence stays one detection.

Words are runs of ASCII letters, digits and non-ASCII characters, A-Z read as a-z, so line
breaks and punctuation inside a statement do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from kestrel.llm.text import ALPHANUMERIC

#: Phrases that are always counted, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_V = "(?: ?version| ?v)? ?"  # between a name and its number: GPLv3, GPL version 3, GPL-3
_LATER = "( 0)?( only| or later)?"

#: Licence names as patterns over words: keywords of a family, and its labels, most specific first.
NAMES = (
    (("gpl", "general public"), {
        "agpl-3": f"(gnu )?(affero general public license|agpl){_V}3{_LATER}",
        "agpl": "(gnu )?(affero general public license|agpl)",
        "lgpl-3": f"(gnu )?(lesser general public license|lgpl){_V}3{_LATER}",
        "lgpl-2.1": f"(gnu )?(lesser general public license|lgpl){_V}2 1( only| or later)?",
        "lgpl-2": f"(gnu )?(library general public license|lgpl){_V}2{_LATER}",
        "lgpl": "(gnu )?(lesser general public license|lgpl)",
        "gpl-3": f"(gnu )?(general public license|gpl){_V}3{_LATER}",
        "gpl-2": f"(gnu )?(general public license|gpl){_V}2{_LATER}",
        "gpl-1": f"(gnu )?(general public license|gpl){_V}1{_LATER}",
        "gpl": "(gnu )?(general public license|gpl)"}),
    (("gfdl", "free documentation"), {
        "gfdl-1.3": f"(gnu )?(free documentation license|gfdl){_V}1 3",
        "gfdl-1.2": f"(gnu )?(free documentation license|gfdl){_V}1 2",
        "gfdl": "(gnu )?(free documentation license|gfdl)"}),
    (("apache",), {
        "apache-2": f"apache( software)?( license)?{_V}2( 0)?",
        "apache-1.1": f"apache( software)?( license)?{_V}1 1",
        "apache-1": f"apache( software)?( license)?{_V}1 0"}),
    ((" mit ", " expat "), {"mit-0": "mit( no attribution| 0)", "mit": "(mit|expat)"}),
    ((" x11 ",), {"x11": "x11"}),
    (("bsd",), {
        "bsd-4-clause": "(original bsd|bsd 4 clause|4 clause bsd)",
        "bsd-3-clause": "(modified bsd|new bsd|revised bsd|bsd 3 clause|3 clause bsd)",
        "bsd-2-clause": "(simplified bsd|freebsd|bsd 2 clause|2 clause bsd)",
        "bsd-0-clause": "(zero clause bsd|0bsd|bsd zero clause)",
        "bsd": "bsd"}),
    ((" isc ",), {"isc": "isc"}),
    ((" mpl", "mozilla"), {
        "mpl-2": f"(mozilla public license|mpl){_V}2( 0)?",
        "mpl-1.1": f"(mozilla public license|mpl){_V}1 1",
        "mpl": "(mozilla public license|mpl)"}),
    ((" epl", "eclipse"), {
        "epl-2": f"(eclipse public license|epl){_V}2( 0)?",
        "epl-1": f"(eclipse public license|epl){_V}1( 0)?"}),
    ((" cddl", "common development"), {
        "cddl-1.1": f"(common development and distribution license|cddl){_V}1 1",
        "cddl-1": f"(common development and distribution license|cddl){_V}1( 0)?"}),
    ((" eupl", "european union public"), {
        "eupl-1.2": f"(european union public licen[cs]e|eupl){_V}1 2",
        "eupl-1.1": f"(european union public licen[cs]e|eupl){_V}1 1"}),
    (("artistic",), {
        "artistic-2": f"(perl )?artistic license{_V}2( 0)?",
        "artistic-1": f"(perl )?artistic license{_V}1( 0)?"}),
    # Two licences share a short name; only one of them has a version 1.1.
    ((" bsl", " busl", "business source", "boost software"), {
        "busl-1.1": f"(business source license|busl|bsl){_V}1 1",
        "boost-1": f"(boost software license|bsl){_V}1( 0)?"}),
    (("zlib",), {"zlib": "zlib( libpng)?"}),
    (("unlicense",), {"unlicense": "unlicense"}),
    (("wtfpl", "what the fuck"), {"wtfpl": "(wtfpl|do what the fuck you want to public license)"}),
    (("postgresql",), {"postgresql": "postgresql"}),
    (("python software", " psf"), {"python-2": f"(python software foundation license|psf){_V}2( 0)?"}),
    (("openssl",), {"openssl": "openssl"}),
    (("open font", " ofl"), {"ofl-1.1": f"(sil )?(open font license|ofl){_V}1 1"}),
    (("open database", "odbl"), {"odbl-1": f"(open database license|odbl){_V}1( 0)?"}),
    (("open data commons", " odc "), {"odc-by-1": f"(open data commons attribution license|odc by){_V}1( 0)?"}),
    (("public domain dedication", " pddl"), {"pddl-1": f"(public domain dedication and license|pddl){_V}1( 0)?"}),
    (("microsoft", " ms "), {
        "ms-pl": "(microsoft public license|ms pl)", "ms-rl": "(microsoft reciprocal license|ms rl)"}),
    ((" ncsa ",), {"ncsa": "(university of illinois ncsa|ncsa)( open source)?"}),
    (("open software license", " osl"), {"osl-3": f"(open software license|osl){_V}3( 0)?"}),
    (("academic free", " afl"), {"afl-3": f"(academic free license|afl){_V}3( 0)?"}),
    (("cecill",), {"cecill-2.1": f"cecill{_V}2 1"}),
    (("server side public", " sspl"), {"sspl-1": f"(server side public license|sspl)({_V}1)?"}),
    (("elastic license",), {"elastic-2": f"elastic license{_V}2( 0)?"}),
    (("cc0", "creative commons", " cc by"), {
        "cc0-1": "(cc0|creative commons zero)( 1 0)?",
        "cc-by-nc-nd": "(cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s)( \\d 0)?",
        "cc-by-nc-sa": "(cc by nc sa|creative commons attribution non ?commercial share ?alike)( \\d 0)?",
        "cc-by-nc": "(cc by nc|creative commons attribution non ?commercial)( \\d 0)?",
        "cc-by-nd": "(cc by nd|creative commons attribution no ?deriv(ative)?s)( \\d 0)?",
        "cc-by-sa": "(cc by sa|creative commons attribution share ?alike)( \\d 0)?",
        "cc-by": "(cc by|creative commons attribution)( \\d 0)?"}),
)

#: Names that mean something else as well, so that "covered by" them says nothing.
AMBIGUOUS = {"mit", "x11", "isc", "ncsa", "zlib", "openssl", "postgresql", "bsd"}

_TERMS = "terms( and conditions)? of( the)? "
#: Ways to state a licence around its name, with priority and confidence. The last one is for unambiguous names.
STATEMENTS = (
    ("(released|licensed|distributed|available|published|provided|covered|redistribute it and or modify it)"
     " under( the)?( terms( and conditions)?( of)?( the)?)? {name}( licen[cs]e)?", 2, 0.95),
    (f"(covered|governed) by( the)? ({_TERMS}{{name}}|{{name}} licen[cs]e)", 2, 0.95),
    ("licen[cs]e {name}", 3, 0.8),
    ("{name} (international )?licen[cs]e", 3, 0.8),
    ("(covered|governed) by( the)? {name}", 2, 0.95),
)
#: A text that states a licence by its name holds one of these.
ANCHORS = (b"licen", b" under ", b" covered by ", b" governed by ")

#: Sentences of licence texts and other notices that name no licence.
CLAUSES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "permission"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution"),
    ("bsd-3-clause", "neither the name of .{1,80} may be used to endorse or promote products", "endorse"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display", "advertising"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event", "warranty"),
    ("boost-1", "permission is hereby granted free of charge to any person or organization obtaining a copy", "permission"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered"),
    ("gpl", "this program is free software you can redistribute it and or modify it", "redistribute"),
    ("gpl", "everyone is permitted to copy and distribute verbatim copies", "verbatim"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license", "mozilla"),
    ("ofl-1.1", "this font software is licensed under the sil open font license", "font"),
    ("public-domain", "(released into|dedicated to|placed in|is in) the public domain", "public domain"),
    ("all-rights-reserved", "all rights reserved", "rights reserved"),
)


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: re.Pattern
    priority: int
    confidence: float


def _whole(pattern: str) -> re.Pattern:
    return re.compile(f"(?<= )(?:{pattern})(?= )".encode())


#: Rules for sentences, and for names by family, each with the keywords that call for them.
SENTENCE_RULES = [(keyword.encode(), Rule(label, _whole(pattern), 1, 0.9)) for label, pattern, keyword in CLAUSES]
NAME_RULES = [
    ([k.encode() for k in keywords],
     [Rule(label, _whole(text.format(name=f"(?:{name})")), priority, confidence)
      for text, priority, confidence in STATEMENTS for label, name in labels.items()
      if not (text == STATEMENTS[-1][0] and label in AMBIGUOUS)])
    for keywords, labels in NAMES]
#: A name right behind "SPDX-License-Identifier:" or an AND or OR of its expression.
SPDX_RULES = [Rule(label, re.compile(f"(?:{name})(?= )".encode()), 1, 1.0) for _, labels in NAMES for label, name in labels.items()]
RULES = sorted([rule for _, rule in SENTENCE_RULES] + [rule for _, rules in NAME_RULES for rule in rules] + SPDX_RULES,
               key=lambda rule: rule.priority)
_PLACE = {id(rule): i for i, rule in enumerate(RULES)}
_SPDX = re.compile(b" spdx license identifier ")
_OPERATOR = re.compile(b"(?: with(?: [^ ]+){1,6}?)? (?:and|or) ")  # WITH names an exception, not a licence
_BASE = {phrase.encode(): label for phrase, label in BASE_PHRASES.items()}
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if ALPHANUMERIC[b] else 32 for b in range(256))


def _spdx_names(words: bytes) -> Iterator[tuple[int, int, Rule]]:
    """The licences in SPDX expressions; of several that fit a name, the one that takes most of it."""
    for start in _SPDX.finditer(words):
        at = start.end()
        while at:
            fits = [(m.end(), -i, rule) for i, rule in enumerate(SPDX_RULES) if (m := rule.pattern.match(words, at))]
            if not fits:
                break
            end, _, rule = max(fits, key=lambda f: f[:2])
            yield at, end, rule
            more = _OPERATOR.match(words, end)
            at = more.end() if more else 0


def _detections(words: bytes) -> Iterator[tuple[int, int, Rule]]:
    rules = [rule for keyword, rule in SENTENCE_RULES if keyword in words]
    if any(anchor in words for anchor in ANCHORS):
        rules += [rule for keywords, own in NAME_RULES if any(k in words for k in keywords) for rule in own]
    for rule in rules:
        for m in rule.pattern.finditer(words):
            yield *m.span(), rule
    if b" spdx " in words:
        yield from _spdx_names(words)


def suppress_contained(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Detections (start, end, rule) that do not lie inside one of equal or higher priority.

    Of equal intervals the one whose rule comes first stays.
    """
    kept, reach = [], {}
    for start, end, rule in sorted(found, key=lambda f: (f[0], -f[1], f[2].priority, _PLACE[id(f[2])])):
        if not any(priority <= rule.priority and to >= end for priority, to in reach.items()):
            kept.append((start, end, rule))
        reach[rule.priority] = max(end, reach.get(rule.priority, 0))
    return kept


def scan_text(text: bytes) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one text in UTF-8."""
    words = b" " + b" ".join(text.translate(_TO_WORDS).split()) + b" "
    n_words = max(0, words.count(b" ") - 1) if len(words) > 2 else 0
    places, base = [], set()
    for phrase, label in _BASE.items():
        if phrase in words:
            at = [m.start() for m in re.finditer(b"(?<= )(?=" + phrase + b" )", words)]
            places += at
            base |= {label} if at else set()
    kept = suppress_contained(list(_detections(words)))
    labels = base | {rule.label for _, _, rule in kept}
    score = max([rule.confidence for _, _, rule in kept] + [0.9] * bool(base), default=0.0)
    first, last = ((words.count(b" ", 0, at) - 1 for at in (min(places), max(places))) if places else (None, None))
    return n_words, len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        rows = [scan_text(t.as_py() or b"") for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds))],
            names=["doc_id", *names])


def find_licenses(documents: DataFrame) -> DataFrame:
    """One row per document with the licences that its text states.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases in ``BASE_PHRASES``),
    ``first_word`` and ``last_word`` (the first and last of these places, in words from 0,
    or null), ``base_labels``, ``labels`` (those and the ones that the other rules find;
    both sorted, joined by commas) and ``score`` (confidence of the surest detection).

    Null and blank texts have no words and no labels. Rows are judged each for itself;
    further columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
               "base_labels string, labels string, score double")
