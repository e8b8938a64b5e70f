"""Licence scan: matching statistics of files against a suffix automaton of licence texts.

One automaton holds every word sequence of all templates.  A file runs through
it word by word; at each word the automaton knows the longest sequence ending
there that occurs in some template.  Long matches are chained, in the order of the
template, and a template of which enough is covered becomes a label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflow.llm.common import map_keeping_ids, table, text_or_empty

_WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _gnu(name: str, version: str, dated: str, opening: str) -> str:
    """The short and the usual notice of a GNU licence, its title and how its text begins."""
    later = "" if name.startswith("general") else " or later"  # a mere mention of a longer name is no notice
    return f"""this work is licensed under the gnu {name} version {version}{later}

this program is free software you can redistribute it and or modify it under the terms of the gnu {name} as published by
the free software foundation either version {version} of the license or at your option any later version

gnu {name} version {version} {dated}

{opening}"""


#: Passages of public licences and of their notices, of which a file may hold a part; blank lines divide them.
#: Licences that differ in few words are all listed, so that each file matches its own one longest.
TEMPLATES = {
    "mit": """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files to deal in the software without restriction

including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the
software and to permit persons to whom the software is furnished to do so subject to the following conditions the above
copyright notice and this permission notice shall be included in all copies or substantial portions of the software""",
    "apache-2": """licensed under the apache license version 2 0 the license you may not use this file except in compliance
with the license

unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is
basis without warranties or conditions of any kind either express or implied see the license for the specific language
governing permissions and limitations under the license

apache license version 2 0 january 2004 http www apache org licenses terms and conditions for use reproduction and
distribution 1 definitions license shall mean the terms and conditions for use reproduction and distribution as defined by
sections 1 through 9 of this document

grant of copyright license subject to the terms and conditions of this license each contributor hereby grants to you a
perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works
of publicly display publicly perform sublicense and distribute the work and such derivative works in source or object form""",
    "bsd": """redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met

redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
in the documentation and or other materials provided with the distribution""",
    "gpl-1": """this program is free software you can redistribute it and or modify it under the terms of the gnu general public
license as published by the free software foundation either version 1 or at your option any later version""",
    "gpl-2": _gnu("general public license", "2", "june 1991 copyright c 1989 1991 free software foundation inc", """\
the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general
public license is intended to guarantee your freedom to share and change free software to make sure the software is free for
all its users"""),
    "gpl-3": _gnu("general public license", "3", "29 june 2007 copyright c 2007 free software foundation inc https fsf org", """\
the gnu general public license is a free copyleft license for software and other kinds of works the licenses for most software
and other practical works are designed to take away your freedom to share and change the works by contrast the gnu general
public license is intended to guarantee your freedom to share and change all versions of a program to make sure it remains
free software for all its users"""),
    "agpl-3": _gnu("affero general public license", "3",
                   "19 november 2007 copyright c 2007 free software foundation inc https fsf org", """\
the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed
to ensure cooperation with the community in the case of network server software the licenses for most software and other
practical works are designed to take away your freedom to share and change the works by contrast our general public licenses
are intended to guarantee your freedom to share and change all versions of a program to make sure it remains free software for
all its users"""),
    "lgpl-2": _gnu("library general public license", "2", "june 1991 copyright c 1991 free software foundation inc", """\
the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general
public licenses are intended to guarantee your freedom to share and change free software to make sure the software is free for
all its users this license the library general public license applies to some specially designated free software foundation
software"""),
    "lgpl-2.1": _gnu("lesser general public license", "2.1", "february 1999 copyright c 1991 1999 free software foundation inc", """\
the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general
public licenses are intended to guarantee your freedom to share and change free software to make sure the software is free for
all its users this license the lesser general public license applies to some specially designated software packages"""),
    "lgpl-3": _gnu("lesser general public license", "3",
                   "29 june 2007 copyright c 2007 free software foundation inc https fsf org", """\
this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general
public license supplemented by the additional permissions listed below"""),
    "mpl-1.1": """the contents of this file are subject to the mozilla public license version 1 1 the license you may not use this
file except in compliance with the license

software distributed under the license is distributed on an as is basis without warranty of any kind either express or implied
see the license for the specific language governing rights and limitations under the license""",
    "mpl-2": """this source code form is subject to the terms of the mozilla public license v 2 0

if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0

mozilla public license version 2 0 1 definitions 1 1 contributor means each individual or legal entity that creates
contributes to the creation of or owns covered software""",
}


def words(text: str) -> list[str]:
    return _WORD.findall(text.translate(_LOWER))


class LicenceAutomaton:
    """A suffix automaton over the words of several texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.phrases = [(tuple(words(p)), label) for p, label in phrases.items()]
        self.templates = [(tuple(words(t)), label) for label, text in templates.items() for t in text.split("\n\n")]
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # template: a position after which these sequences end there
        texts = [p for p, _ in self.phrases] + [t for t, _ in self.templates]
        for k, text in enumerate(texts):
            at = 0
            for i, word in enumerate(text):
                at = self._extend(at, word)
                self.ends[at].setdefault(k, i + 1)
        # Sequences end wherever a longer one that ends with them does.
        for at in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            for k, i in self.ends[at].items():
                self.ends[self.link[at]].setdefault(k, i)
        # The phrases that end where a state's sequences end: a chain of suffixes, shortest last.
        whole = {self._state(p): k for k, (p, _) in enumerate(self.phrases) if p}
        self.closes: list[tuple[int, ...]] = [()] * len(self.link)
        for at in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            own = (whole[at],) if at in whole else ()
            self.closes[at] = own + self.closes[self.link[at]]

    def _new(self, length: int, link: int, step: dict[str, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(step)
        self.ends.append({})
        return len(self.length) - 1

    def _split(self, at: int, word: str, after: int) -> int:
        """Give the sequences of ``after`` that are as short as those coming from ``at`` a state of their own."""
        if self.length[after] == self.length[at] + 1:
            return after
        own = self._new(self.length[at] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = own
        while at >= 0 and self.next[at].get(word) == after:
            self.next[at][word] = own
            at = self.link[at]
        return own

    def _extend(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, at = self._new(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word, self.next[at][word])
        return new

    def _state(self, text: tuple[str, ...]) -> int:
        at = 0
        for word in text:
            at = self.next[at][word]
        return at

    def scan(self, text: list[str], min_match: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """The places (start, phrase) of whole phrases, and long matches (template, start, start there, words)."""
        following, link, lengths, known = self.next, self.link, self.length, self.next[0]
        places, matches, at, n = [], [], 0, 0
        for i, word in enumerate(text):
            if word not in known:
                if n >= min_match:
                    self._note(matches, at, n, i)
                at = n = 0
                continue
            if word not in following[at]:
                if n >= min_match:
                    self._note(matches, at, n, i)
                while word not in following[at]:
                    at = link[at]
                n = lengths[at]
            at, n = following[at][word], n + 1
            for k in self.closes[at]:
                if len(self.phrases[k][0]) <= n:
                    places.append((i + 1 - len(self.phrases[k][0]), k))
        if n >= min_match:
            self._note(matches, at, n, len(text))
        return places, matches

    def _note(self, matches: list, at: int, n: int, end: int) -> None:
        first = len(self.phrases)
        for k, i in self.ends[at].items():
            if k >= first:
                matches.append((k - first, end - n, i - n, n))

    def chains(self, matches: list[tuple[int, int, int, int]]) -> list[tuple[str, float, list[tuple[int, int, int]]]]:
        """Matches of one template in its order: label, share of the template, and spans (start, start there, words)."""
        found = []
        for k in sorted({m[0] for m in matches}):
            size, label = len(self.templates[k][0]), self.templates[k][1]
            chain_at, spans = (0, 0), []
            for _, start, there, n in sorted(m for m in matches if m[0] == k):
                if not spans or there < chain_at[1] or start > chain_at[0] + size:  # another copy begins
                    spans = []
                    found.append((label, size, spans))
                spans.append((start, there, n))
                chain_at = (start + n, there + n)
        return [(label, min(1.0, sum(n for _, _, n in spans) / size), spans) for label, size, spans in found]


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  min_match: int = 4, min_covered: float = 0.6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Find licence phrases and larger parts of licence templates in every text.

    Words are runs of digits, letters and non-ASCII characters, with A to Z in
    lower case.  Returns the id, ``n_words``, ``n_base`` (places of whole phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, null without
    any), ``base_labels``, ``labels`` (also of templates covered to at least
    ``min_covered``), ``score``: 1 with a phrase, else the largest share covered, and
    ``passages``: every chain of matches with a template, however short, as its ``label``, the
    ``share`` of the template, and ``spans`` (``start`` in the text and ``there`` in the template, in ``words``).
    A null text is empty; repeated rows and null ids are kept; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = LicenceAutomaton(phrases, templates)
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                found = words(text)
                places, matches = automaton.scan(found, min_match)
                passages = automaton.chains(matches)
                base = {automaton.phrases[k][1] for _, k in places}
                labels = base | {label for label, share, _ in passages if share >= min_covered}
                starts = [start for start, _ in places] or [None]
                rows.append((len(found), len(places), min(starts), max(starts), ",".join(sorted(base)),
                             ",".join(sorted(labels)), 1.0 if base else max((share for _, share, _ in passages), default=0.0),
                             [{"label": label, "share": share, "spans": [dict(zip(("start", "there", "words"), s)) for s in spans]}
                              for label, share, spans in passages]))
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "passages"]
            found = pd.DataFrame(rows, columns=names, index=batch.index)
            yield batch.join(found.astype({"first_word": "Int64", "last_word": "Int64"}))

    return map_keeping_ids(
        docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")), run,
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double,"
        " passages array<struct<label: string, share: double, spans: array<struct<start: long, there: long, words: long>>>>",
        "doc_id").withColumnRenamed("doc_id", id_col)


def licence_scan(spark, folder: str) -> DataFrame:
    """Licence labels of all documents."""
    return scan_licences(table(spark, folder, "documents")).drop("passages")
