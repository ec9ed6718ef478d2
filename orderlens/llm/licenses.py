"""License notices found by matching templates with optional and replaceable regions.

A template is the wording of a notice in a small markup:

* ``plain words`` must stand there, in this order;
* ``[[ ... ]]`` encloses words that may be missing;
* ``{{n}}`` stands for up to ``n`` words of any kind (a name, a year, a version).

Each template is compiled into a token automaton.  A text is accepted where
the automaton runs from its first to its last mandatory word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import stream_rows

#: Short names by which a text refers to a license, with their labels.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Notices of common licenses, with SPDX-like labels.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("cc-by-4.0", "licensed under [[a]] [[the]] [[creative commons]] cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under [[a]] [[the]] [[creative commons]] cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under [[a]] [[the]] [[creative commons]] cc by sa 4 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl-notice", "terms of the gnu general public license as published by the free software foundation"),
    ("mit-notice", "[[this work is]] released under the mit license"),
    ("lgpl-notice", "terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl-notice", "terms of the gnu affero general public license as published by the free software foundation"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("cc0-1.0", "cc0 1 0 universal"),
    ("all-rights-reserved", "[[copyright {{6}}]] all rights reserved"),
)

#: Whole licenses, from the first condition to the end of the disclaimer.
_BSD_START = """
redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice
this list of conditions and the following disclaimer in the documentation and or other materials provided with the
distribution
"""
_BSD_NAMES = """
[[3]] neither the name of {{12}} nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission
"""
_BSD_END = """
this software is provided by {{12}} as is and any express or implied warranties including but not limited to the
implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {{12}} be
liable for any direct indirect incidental special exemplary or consequential damages including but not limited to
procurement of substitute goods or services loss of use data or profits or business interruption however caused and on
any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any
way out of the use of this software even if advised of the possibility of such damage
"""
TEXTS = (
    (
        "mit-text",
        """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the rights
to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to
whom the software is furnished to do so subject to the following conditions the above copyright notice and this
permission notice [[including the next paragraph]] shall be included in all copies or substantial portions of the
software the software is provided as is without warranty of any kind express or implied including but not limited to
the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {{12}} be
liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of
or in connection with the software or the use or other dealings in the software
""",
    ),
    (
        "isc-text",
        """
permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted
provided that the above copyright notice and this permission notice appear in all copies the software is provided as
is and {{12}} disclaims all warranties with regard to this software including all implied warranties of merchantability
and fitness in no event shall {{12}} be liable for any special direct indirect or consequential damages or any damages
whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious
action arising out of or in connection with the use or performance of this software
""",
    ),
    ("bsd-2-clause", _BSD_START + _BSD_END),
    ("bsd-3-clause", _BSD_START + _BSD_NAMES + _BSD_END),
)

#: A-Z become lower case; ASCII characters other than letters and digits separate words.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def normal_words(data: bytes) -> list[bytes]:
    return data.translate(_NORMAL).split()


@dataclass(frozen=True)
class Automaton:
    """States 0..end; ``steps[s]`` has (word or None for any word, next state), ``skips[s]`` what costs no word."""

    label: str
    steps: tuple[tuple[tuple[bytes | None, int], ...], ...]
    skips: tuple[tuple[int, ...], ...]
    needed: bytes

    def closure(self, states: set[int]) -> set[int]:
        found, todo = set(states), list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return found

    def end_of_match(self, words: Sequence[bytes], start: int) -> int:
        """End of the shortest match that begins at ``start``, or -1."""
        states, last = self.closure({0}), len(self.steps) - 1
        for i in range(start, len(words)):
            states = self.closure({to for s in states for word, to in self.steps[s] if word is None or word == words[i]})
            if last in states:
                return i + 1
            if not states:
                return -1
        return -1

    def first_words(self) -> set[bytes | None]:
        return {word for s in self.closure({0}) for word, _ in self.steps[s]}


def compile_template(label: str, markup: str) -> Automaton:
    """The automaton of a template; it must hold a mandatory word."""
    steps: list[list[tuple[bytes | None, int]]] = [[]]
    skips: list[list[int]] = [[]]
    opened: list[int] = []
    runs: list[list[bytes]] = [[]]

    def state() -> int:
        steps.append([])
        skips.append([])
        return len(steps) - 1

    for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", markup):
        here = len(steps) - 1
        if part == "[[":
            opened.append(here)
            runs.append([])
        elif part == "]]":
            skips[opened.pop()].append(here)
            runs.append([])
        elif part.startswith("{{"):
            free = [here] + [state() for _ in range(int(part[2:-2]))]
            for a, b in zip(free, free[1:]):
                steps[a].append((None, b))
                skips[a].append(free[-1])
            runs.append([])
        else:
            for word in normal_words(part.encode()):
                steps[len(steps) - 1].append((word, len(steps)))
                state()
                if not opened:
                    runs[-1].append(word)
    needed = max((b" ".join(run) for run in runs), key=len)
    if opened or not needed:
        raise ValueError(f"template {label!r} needs closed regions and a mandatory word")
    return Automaton(label, tuple(map(tuple, steps)), tuple(map(tuple, skips)), b" " + needed + b" ")


def matches(automata: Sequence[Automaton], words: Sequence[bytes]) -> list[tuple[str, int, int]]:
    """Every (label, first word, end) at which an automaton accepts, by template and place."""
    joined = b" " + b" ".join(words) + b" "
    found = []
    for automaton in automata:
        if automaton.needed not in joined:  # no match is possible without its mandatory words
            continue
        starts = automaton.first_words()
        for i, word in enumerate(words):
            if (word in starts or None in starts) and (end := automaton.end_of_match(words, i)) > 0:
                found.append((automaton.label, i, end))
    return found


def scan(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES + TEXTS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: places of phrases and notices, their labels and the share of licensed wording.

    ``phrase_places`` and ``notice_places`` are arrays of (label, start, end),
    counted in words.  ``coverage`` is the share of the text's words that lie
    in any of them.  NULL and empty texts have no words, no places and
    coverage 0.
    """
    short = [compile_template(label, markup) for label, markup in phrases]
    full = [compile_template(label, markup) for label, markup in notices]

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, value in found:
            words = normal_words(bytes(value or b""))
            places = [matches(automata, words) for automata in (short, full)]
            covered = {i for part in places for _, start, end in part for i in range(start, end)}
            yield key, len(words), *([dict(zip(("label", "start", "end"), x)) for x in part] for part in places), len(covered) / max(1, len(words))

    kind = docs.schema[id_column].dataType.simpleString()
    place = "array<struct<label: string, start: long, end: long>>"
    return stream_rows(
        docs.select(F.col(id_column), F.col(text).cast("binary")),
        rows,
        f"{id_column} {kind}, n_words long, phrase_places {place}, notice_places {place}, coverage double",
    )
