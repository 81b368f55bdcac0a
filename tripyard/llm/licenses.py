"""Licence notices in texts: exact phrases, and templates with optional and replaceable regions.

A template is the wording of a notice in a small markup. ``[...]`` is a region
that may be missing, ``{n}`` stands for any 0 to n words, and all other words
are mandatory and must match exactly. A template compiles into an automaton over
words. It runs only where its first two words stand, which a hash comparison
over the whole text finds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.llm.text import Chunk, chunks, words

# Phrases whose mere presence is reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# The wording of whole licences, file headers and short notices, by label. Versions such as 2.0 are two words.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license version 2 0"],
    "apache": ["licensed under the apache license [version {2}]"],
    "apache-2.0-header": [
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
        "you may obtain a copy of the license at {9} unless required by applicable law or agreed to in writing software distributed "
        "under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied "
        "see the license for the specific language governing permissions and limitations under the license"],
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
        "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
        "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
        "furnished to do so subject to the following conditions the above copyright notice and this permission notice [including the "
        "next paragraph] shall be included in all copies or substantial portions of the software the software is provided as is "
        "without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for "
        "a particular purpose and noninfringement in no event shall {8} be liable for any claim damages or other liability whether "
        "in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other "
        "dealings in the software"],
    "gpl-notice": [
        "this work is licensed under the gnu general public license [version {2}]",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu [lesser] general public "
        "license as published by the free software foundation [either] version {2} [of the license] [or at your option any later "
        "version] this program is distributed in the hope that it will be useful but without any warranty without even the implied "
        "warranty of merchantability or fitness for a particular purpose see the gnu [lesser] general public license for more details"],
    "cc-by-nc": ["licensed under cc by nc [{2}]",
                 "licensed under [a] creative commons attribution noncommercial [{2}] [international] license"],
    "isc": [
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies the software is provided as is "
        "and {8} disclaims all warranties with regard to this software including all implied warranties of merchantability and "
        "fitness in no event shall {8} be liable for any special direct indirect or consequential damages or any damages whatsoever "
        "resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising "
        "out of or in connection with the use or performance of this software"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
                "distributed with this file you can obtain one at"],
}

# The licences with two and with three conditions share all but the third one.
_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and "
    "the following disclaimer in the documentation and or other materials provided with the distribution")
_NO_ENDORSEMENT = ("[3] neither the name of {10} nor the names of its contributors may be used to endorse or promote products derived "
                   "from this software without specific prior written permission")
_DISCLAIMER = (
    "this software is provided by {10} as is and any express or implied warranties including but not limited to the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {10} be liable for any "
    "direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute "
    "goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether in "
    "contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if "
    "advised of the possibility of such damage")
TEMPLATES |= {"bsd-2-clause": [f"{_CONDITIONS} {_DISCLAIMER}"], "bsd-3-clause": [f"{_CONDITIONS} {_NO_ENDORSEMENT} {_DISCLAIMER}"]}

NOTICE_TYPE = ("struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:array<string>,"
               "labels:array<string>,score:double>")
ARROW_TYPE = pa.struct([(c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")]
                       + [(c, pa.list_(pa.string())) for c in ("base_labels", "labels")] + [("score", pa.float64())])


def word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words(Chunk(0, data, np.array([0, len(data)]))).hash


@dataclass(frozen=True)
class Automaton:
    """Steps between states: by one exact word, by any word, or without a word."""

    exact: dict[int, tuple[int, int]]
    any_word: dict[int, int]
    free: dict[int, tuple[int, ...]]
    last: int
    opening: tuple[int, int]

    def closure(self, states: set[int]) -> set[int]:
        open_states, seen = list(states), set(states)
        while open_states:
            for state in self.free.get(open_states.pop(), ()):
                if state not in seen:
                    seen.add(state)
                    open_states.append(state)
        return seen

    def longest(self, text: list[int]) -> int:
        """How many of the words, from the first on, the longest accepted notice has; 0 if none is accepted."""
        states, accepted = self.closure({0}), 0
        for at, word in enumerate(text):
            states = self.closure({self.exact[s][1] for s in states if s in self.exact and self.exact[s][0] == word}
                                  | {self.any_word[s] for s in states if s in self.any_word})
            if not states:
                break
            if self.last in states:
                accepted = at + 1
        return accepted


def compile_template(template: str) -> Automaton:
    """The automaton of a template, which must open with two mandatory words."""
    exact: dict[int, tuple[int, int]] = {}
    any_word: dict[int, int] = {}
    free: dict[int, tuple[int, ...]] = {}
    state, regions, opening = 0, [], []
    for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
        if len(opening) < 2 and part[0] in "[]{":
            raise ValueError(f"a template must open with two mandatory words: {template!r}")
        if part == "[":
            regions.append(state)
        elif part == "]":
            begin = regions.pop()
            free[begin] = (*free.get(begin, ()), state)
        elif part[0] == "{":
            begin = state
            for _ in range(int(part[1:-1])):
                any_word[state] = state + 1
                state += 1
            for skipped in range(begin, state):
                free[skipped] = (*free.get(skipped, ()), state)
        else:
            hashed = word_hashes(part).tolist()
            if len(hashed) != 1:
                raise ValueError(f"not one word: {part!r}")
            exact[state] = hashed[0], state + 1
            state += 1
            opening += hashed
            continue
        # The region's border is a state of its own, so that later steps don't start inside it.
        free[state] = (*free.get(state, ()), state + 1)
        state += 1
    if regions or len(opening) < 2:
        raise ValueError(f"unfinished template: {template!r}")
    return Automaton(exact, any_word, free, state, (opening[0], opening[1]))


@lru_cache(maxsize=8)
def _compiled(phrases: tuple, templates: tuple):
    return ([(word_hashes(p), label) for p, label in phrases],
            [(compile_template(t), label) for label, texts in templates for t in texts])


def _places(hashes: np.ndarray, left: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase stand in a row, inside one text."""
    at = np.flatnonzero(hashes == phrase[0])
    at = at[left[at] >= len(phrase)]
    for step in range(1, len(phrase)):
        at = at[hashes[at + step] == phrase[step]]
    return at


def license_notices(text: Column, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES) -> Column:
    """The licence wording of a text.

    ``n_base`` counts all places where a phrase stands, ``first_word`` and
    ``last_word`` are the smallest and largest first word of one (null without
    any), ``base_labels`` the phrases' labels and ``labels`` those of the
    accepted templates too, distinct and sorted. ``score`` is the share of the
    words that belong to licence wording. Words are lower-cased runs of ASCII
    letters and digits and non-ASCII characters. A null or empty text has none.
    """
    key = tuple(sorted(phrases.items())), tuple((k, tuple(v)) for k, v in sorted(templates.items()))

    @F.arrow_udf(NOTICE_TYPE)
    def notices(texts: pa.Array) -> pa.Array:
        known_phrases, known_templates = _compiled(*key)
        out = []
        for chunk in chunks(texts):
            found = words(chunk)
            text_of, left, counts = found.text_of(), found.left(), np.diff(found.offsets)
            cover = np.zeros(len(found.start) + 1, dtype=np.int64)
            base: dict[int, list[tuple[int, str]]] = {}
            more: dict[int, set[str]] = {}
            for phrase, label in known_phrases:
                at = _places(found.hash, left, phrase)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + len(phrase), -1)
                for row, word in zip(text_of[at].tolist(), (at - found.offsets[text_of[at]]).tolist(), strict=True):
                    base.setdefault(row, []).append((word, label))
            for automaton, label in known_templates:
                for at in _places(found.hash, left, np.array(automaton.opening, np.uint64)).tolist():
                    # No notice is longer than its automaton has states.
                    length = automaton.longest(found.hash[at:at + min(int(left[at]), automaton.last + 1)].tolist())
                    if length:
                        more.setdefault(int(text_of[at]), set()).add(label)
                        cover[at] += 1
                        cover[at + length] -= 1
            covered = np.append(0, np.cumsum(np.cumsum(cover[:-1]) > 0))
            for row, n in enumerate(counts.tolist()):
                own, labels = base.get(row, []), more.get(row, set())
                wording = int(covered[found.offsets[row + 1]] - covered[found.offsets[row]])
                places, kinds = [w for w, _ in own], {x for _, x in own}
                out.append({"n_words": n, "n_base": len(own), "first_word": min(places, default=None),
                            "last_word": max(places, default=None), "base_labels": sorted(kinds),
                            "labels": sorted(kinds | labels), "score": wording / n if n else 0.0})
        return pa.array(out, ARROW_TYPE)

    return notices.asNondeterministic()(text.cast("string"))
