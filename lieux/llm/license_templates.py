"""License wording in documents, matched by templates compiled into token automata.

A template is the license's wording with two kinds of markup: ``[[...]]`` encloses words that may be
left out, ``{{n}}`` stands for up to n words of any kind. Everything else is mandatory and must match
word by word. All candidate places of a batch walk through an automaton together.
"""

from __future__ import annotations

import re
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lieux.llm import textmap

# Phrases that name a license by themselves.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]

MIT = """
permission is hereby granted free of charge to any person obtaining a copy of this {{12}} to deal in the software without restriction
including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to
permit persons to whom the software is furnished to do so subject to the following conditions
the above copyright notice and this permission notice [[including the next paragraph]] shall be included in all copies or substantial
portions of the software
the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and noninfringement in no event shall {{20}} be liable for any claim damages or other
liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other
dealings in the software"""

# With two clauses, or with those on names and on advertising too.
BSD = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
{{1}} redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
{{1}} redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the
documentation and or other materials provided with the distribution
[[{{1}} all advertising materials mentioning features or use of this software must display the following {{1}} this product includes
software developed by {{30}}]]
[[{{1}} neither the {{30}} may be used to endorse or promote products derived from this software without specific prior written permission]]
[[{{1}} the {{20}} may not be used to endorse or promote products derived from this software without specific prior written permission]]
this software is provided by {{20}} as is and any express or implied warranties including but not limited to the implied warranties of
merchantability and fitness for a particular purpose are disclaimed in no event shall {{20}} be liable for any direct indirect incidental
special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or
profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort including
negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"""

APACHE_NOTICE = """
licensed under [[the terms of]] the apache license [[,]] version 2.0
[[the license you may not use {{6}} except in compliance with the license you may obtain a copy of the license at {{1}} www apache org
licenses license 2 0 {{2}} unless required by applicable law or agreed to in writing software distributed under the license is distributed
on an as is basis without warranties or conditions of any kind either express or implied see the license for the specific language
governing permissions and limitations under the license]]"""

GPL_NOTICE = """
redistribute it and or modify it under the terms [[and conditions]] of the gnu general public license
[[as published by the free software foundation]] [[either]] version %s [[of the license]] [[as published by the free software foundation]]
[[or at your option any later version]]
[[{{8}} distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or
fitness for a particular purpose see the gnu general public license for more details]]
[[you should have received a copy of the gnu general public license along with {{8}} if not see {{1}} www gnu org licenses]]
[[you should have received a copy of the gnu general public license along with {{8}} if not write to the free software foundation {{20}} usa]]"""


def whole_text(name: str, first: str) -> str:
    """The license stored as ``name``, from the words ``first`` to the end of its terms."""
    text = (resources.files("lieux.llm") / "licenses" / f"{name}.txt").read_text(encoding="utf-8")
    end = "END OF TERMS AND CONDITIONS"
    return text[text.index(first):text.index(end) + len(end)]


# Whole licenses, and the notices by which files and documents refer to one.
NOTICES = [
    ("apache-2.0", APACHE_NOTICE),
    ("apache-2.0", whole_text("apache-2.0", "TERMS AND CONDITIONS")),
    ("mit", "[[released]] [[licensed]] [[distributed]] under the mit license"),
    ("mit", MIT),
    ("bsd", BSD),
    ("gpl-3.0", "licensed under the [[terms of the]] gnu general public license [[as published by the free software foundation]] "
                "[[either]] version 3"),
    ("gpl-3.0", GPL_NOTICE % 3),
    ("gpl-3.0", whole_text("gpl-3.0", "Everyone is permitted")),
    ("gpl-2.0", "licensed under the [[terms of the]] gnu general public license [[as published by the free software foundation]] "
                "[[either]] version 2"),
    ("gpl-2.0", GPL_NOTICE % 2),
    # Older copies name the Library license here.
    ("gpl-2.0", whole_text("gpl-2.0", "Everyone is permitted").replace("GNU Lesser", "GNU {{1}}")),
    ("cc-by-nc", "[[licensed under]] cc by nc {{2}}"),
    ("cc-by-sa", "[[licensed under]] cc by sa {{2}}"),
    ("creative-commons", "licensed under a creative commons {{6}} license"),
    ("copyright-notice", "copyright {{8}} all rights reserved"),
]

MATCHES = T.ArrayType(T.StructType([T.StructField("template", T.IntegerType()), T.StructField("label", T.StringType()),
                                    T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


class Automaton:
    """States wait for one word each; ``step`` moves every walker of a batch by one word."""

    def __init__(self, template: str):
        self.words: list[int] = []  # what a state waits for; 0 for any word
        leaps: list[tuple[int, int]] = []  # a state that may be left out, and the state after the region
        opened = 0
        for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{},]+", template):
            if part == "[[":
                opened = len(self.words)
            elif part == "]]":
                leaps.append((opened, len(self.words)))
            elif part.startswith("{{"):
                for _ in range(int(part[2:-2])):
                    leaps.append((len(self.words), len(self.words) + 1))
                    self.words.append(0)
            else:
                for word in re.findall(r"[^\W_]+", part):
                    self.words.append(textmap.hash_word(word))
        n = len(self.words)
        reach: list[set[int]] = [set()] * (n + 1)  # states that are open once a state is
        after: dict[int, list[int]] = {}
        for a, b in leaps:
            after.setdefault(a, []).append(b)
        for state in range(n, -1, -1):
            reach[state] = {state}.union(*(reach[b] for b in after.get(state, []) if b > state))
        self.open = np.array([b for r in reach for b in sorted(r)])  # of all states in turn
        self.n_open = np.array([len(r) for r in reach])
        self.open_from = np.cumsum(self.n_open) - self.n_open
        self.start = self.open[:self.n_open[0]]
        self.waits = np.array([*self.words, 0], dtype=np.uint64)
        self.first = self.waits[self.start[self.start < n]]

    def run(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, end) of the longest match from each place where there is one."""
        n = len(self.words)
        at = np.flatnonzero(np.isin(hashes, self.first))
        limit = bounds[np.searchsorted(bounds, at, "right")]
        ends = np.zeros(len(at), np.int64)
        # One entry per walker and state it is in.
        walkers, states = np.repeat(np.arange(len(at)), len(self.start)), np.tile(self.start, len(at))
        step = 0
        while len(walkers):
            through = walkers[states == n]
            ends[through] = at[through] + step
            going = (states < n) & (at[walkers] + step < limit[walkers])
            walkers, states = walkers[going], states[going]
            waits = self.waits[states]
            taken = (waits == hashes[at[walkers] + step]) | (waits == 0)
            walkers, states = walkers[taken], states[taken] + 1
            count = self.n_open[states]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            opened = self.open[np.repeat(self.open_from[states], count) + nth]
            walkers, states = np.divmod(np.unique(np.repeat(walkers, count) * (n + 1) + opened), n + 1)
            step += 1
        return at[ends > at], ends[ends > at]


def find_licenses(docs: DataFrame, keep: list[str], text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Columns ``keep`` of every document, then n_words and matches.

    A match names the template (its place in ``templates``), its label and the words it covers (from
    0, end exclusive). Each place where a template's mandatory wording stands gives its longest match;
    matches of different templates may overlap. A null or blank text has no words and no matches.
    """
    templates = [*PHRASES, *NOTICES] if templates is None else templates
    automata = [Automaton(text) for _, text in templates]
    kind = pa.list_(pa.struct([("template", pa.int32()), ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(texts: pa.Array) -> list[pa.Array]:
        n_words, found = [], [[] for _ in range(len(texts))]
        seen = 0
        for data, offsets in textmap.pieces(texts):
            hashes, bounds = textmap.words(data, offsets, textmap.ALNUM)
            n_words.append(np.diff(bounds))
            for i, ((label, _), automaton) in enumerate(zip(templates, automata, strict=True)):
                starts, ends = automaton.run(hashes, bounds)
                owner = np.searchsorted(bounds, starts, "right") - 1
                for t, a, b in zip(owner.tolist(), (starts - bounds[owner]).tolist(), (ends - bounds[owner]).tolist(), strict=True):
                    found[seen + t].append({"template": i, "label": label, "start": a, "end": b})
            seen += len(offsets) - 1
        return [pa.array(np.concatenate(n_words), pa.int64()), pa.array(found, kind)]

    fields = [T.StructField(textmap.fresh_name(docs, "n_words"), T.LongType()),
              T.StructField(textmap.fresh_name(docs, "matches"), MATCHES)]
    return textmap.map_text(docs, text_col, keep, fields, run)
