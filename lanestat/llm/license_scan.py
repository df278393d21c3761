"""Find licences by templates with optional and replaceable parts.

A template is plain wording with markup: ``[[ ... ]]`` may be absent and
``{{n}}`` stands for up to n words of any kind, such as a holder's name.  Each
template becomes an automaton over words.  It accepts a passage only when the
mandatory wording matches exactly, in order, with nothing else between.
Letters count without case, punctuation and white space not at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lanestat.llm.rolling import word_spans

# Short phrases that name a licence, and the label each one gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: [[1]] Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. [[2]] Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. ")
_BSD_ADVERTISING = (
    "[[3]] All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by {{20}} ")
_BSD_ENDORSEMENT = (
    "[[3]] [[4]] Neither the name of {{12}} nor the names of {{6}} contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. ")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY {{12}} \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, "
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {{12}} "
    "BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
    "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE")

# Notices that put a text under a licence, and whole licence texts.
TEMPLATES = {
    "apache-2.0": "licensed under the Apache License[[,]] Version 2.0 [[(the \"License\")]]",
    "gpl-2.0": "[[licensed]] under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation]] [[either]] version 2 [[of the License]]",
    "gpl-3.0": "[[licensed]] under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation]] [[either]] version 3 [[of the License]]",
    "mit-notice": "[[released]] [[licensed]] under the [[terms of the]] MIT License",
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files [[(the \"Software\")]], to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all "
        "copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {{12}} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER "
        "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
        "OTHER DEALINGS IN THE SOFTWARE"),
    "cc-by-4.0": "licensed under [[a]] [[the]] CC BY 4.0",
    "cc-by-sa-4.0": "licensed under [[a]] [[the]] CC BY-SA 4.0",
    "cc-by-nc-4.0": "licensed under [[a]] [[the]] CC BY-NC 4.0",
    "bsd-2-clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "bsd-4-clause": _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "isc": (
        "Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS "
        "PROVIDED \"AS IS\" AND {{12}} [[DISCLAIMS]] [[DISCLAIM]] ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {{12}} BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
        "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE"),
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions: [[1]] The origin of this software must not be misrepresented; you must not claim that you "
        "wrote the original software. If you use this software in a product, an acknowledgment in the product documentation "
        "would be appreciated but is not required. [[2]] Altered source versions must be plainly marked as such, and must not "
        "be misrepresented as being the original software. [[3]] This notice may not be removed or altered from any source "
        "distribution"),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author "
        "or authors of this software dedicate any and all copyright interest in the software to the public domain"),
    "bsl-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license [[(the \"Software\")]] to use, reproduce, display, distribute, "
        "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to "
        "whom the Software is furnished to do so, all subject to the following: The copyright notices in the Software and "
        "this entire statement, including the above license grant, this restriction and the following disclaimer, must be "
        "included in all copies of the Software, in whole or in part, and all derivative works of the Software, unless such "
        "copies or derivative works are solely in the form of machine-executable object code generated by a source language "
        "processor"),
    "lgpl-2.1": "under the [[terms of the]] GNU Lesser General Public License [[as published by the Free Software Foundation]] [[either]] version 2.1 [[of the License]]",
    "lgpl-3.0": "under the [[terms of the]] GNU Lesser General Public License [[as published by the Free Software Foundation]] [[either]] version 3 [[of the License]]",
    "agpl-3.0": "under the [[terms of the]] GNU Affero General Public License [[as published by the Free Software Foundation]] [[either]] version 3 [[of the License]]",
    "mpl-2.0": "terms of the Mozilla Public License [[v.]] [[version]] 2.0",
}

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

RESULT = ("doc_id long, n_words long, phrases array<struct<label: string, word: long>>, "
          "matches array<struct<label: string, first: long, last: long>>")


def words_of(text: str) -> list[bytes]:
    return _WORD.findall(text.encode().translate(_LOWER))


class Automaton:
    """States are places in the template; a step reads one word."""

    ANY = None

    def __init__(self, template: str):
        self.steps: list[list[tuple[bytes | None, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        at = 0
        for optional, number, plain in re.findall(r"\[\[(.*?)\]\]|\{\{(\d+)\}\}|((?:(?!\[\[|\{\{).)+)", template):
            begin = at
            for word in words_of(optional or plain):
                at = self._add(at, word)
            if optional:
                self.skips[begin].append(at)
            elif number:
                inner = [begin]
                for _ in range(int(number)):
                    at = self._add(at, self.ANY)
                    inner.append(at)
                for state in inner[:-1]:
                    self.skips[state].append(at)
        self.accept = at
        self.opening = {word for state in self._reach({0}) for word, _ in self.steps[state]}
        # A word that every accepted passage holds: texts without it are passed over.
        mandatory = re.sub(r"\[\[.*?\]\]|\{\{\d+\}\}", " ", template)
        self.needs = max(words_of(mandatory), key=len)

    def _add(self, state: int, word: bytes | None) -> int:
        self.steps.append([])
        self.skips.append([])
        self.steps[state].append((word, len(self.steps) - 1))
        return len(self.steps) - 1

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def longest(self, words: list[bytes], first: int) -> int | None:
        """The last word of the longest accepted passage that starts at ``first``."""
        states, last = self._reach({0}), None
        for at in range(first, len(words)):
            states = self._reach({to for s in states for word, to in self.steps[s] if word is self.ANY or word == words[at]})
            if not states:
                break
            if self.accept in states:
                last = at
        return last


def scan_text(text: str, phrases: dict[tuple[bytes, ...], str], automata: dict[str, Automaton]):
    """Phrase places and template matches of one text."""
    words = words_of(text)
    places: dict[bytes, list[int]] = {}
    wanted = {p[0] for p in phrases} | {w for a in automata.values() for w in (*a.opening, a.needs)}
    for at, word in enumerate(words):
        if word in wanted:
            places.setdefault(word, []).append(at)
    found = [{"label": label, "word": at} for phrase, label in phrases.items()
             for at in places.get(phrase[0], ()) if tuple(words[at:at + len(phrase)]) == phrase]
    matches = []
    for label, automaton in automata.items():
        if automaton.needs not in places:
            continue
        end = -1
        for first in sorted({at for word in automaton.opening for at in places.get(word, ())}):
            if first > end and (last := automaton.longest(words, first)) is not None:
                matches.append({"label": label, "first": first, "last": last})
                end = last
    return found, matches


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> DataFrame:
    """Licence phrases and accepted templates of every document.

    A null text is empty.  ``phrases`` of the result has every place where a
    phrase's words stand next to each other, overlapping ones included;
    ``matches`` has the passages that a template accepts, the longest from
    each start, not overlapping within one template.  Places are word numbers
    from 0.  An empty table gives an empty result.
    """
    by_words = {tuple(words_of(p)): label for p, label in (phrases or PHRASES).items()}
    texts = templates or TEMPLATES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = {label: Automaton(t) for label, t in texts.items()}
        # A text with none of these letter runs can't match anything.
        needs = {max(p, key=len) for p in by_words} | {a.needs for a in automata.values()}
        hint = re.compile(b"|".join(sorted(map(re.escape, needs))))
        types = [pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])),
                 pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))]
        for batch in batches:
            counts, found, matches = [], [], []
            for text in batch.column(1):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                counts.append(len(word_spans(np.frombuffer(raw, np.uint8), _SEPARATOR)[0]))
                hit = hint.search(raw.translate(_LOWER))
                a, b = scan_text(raw.decode(), by_words, automata) if hit else ([], [])
                found.append(a)
                matches.append(b)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, types[0]), pa.array(matches, types[1])],
                names=["doc_id", "n_words", "phrases", "matches"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, RESULT)


def license_report(scanned: DataFrame) -> DataFrame:
    """Labels and places per document.

    The score is 1 where a template accepts a notice, 0.5 where a phrase only
    names a licence, and 0 elsewhere.
    """
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    any_phrase = F.size("phrases") > 0
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels("phrases.label").alias("base_labels"), labels("phrases.label", "matches.label").alias("labels"),
        F.when(F.size("matches") > 0, 1.0).when(any_phrase, 0.5).otherwise(0.0).alias("score"))
