"""License detection by templates with optional and replaceable regions.

A template is the wording of a license or notice.  ``[[...]]`` marks words that
may be missing, ``{{n}}`` a place for up to n words of any kind (names, years).
All other words must stand in the text exactly and in order.  Each template is
compiled into an automaton over words, which runs from every place where the
template's opening words stand.

Short phrases that merely name a license are counted as well.  A null text has
no words; texts are scanned whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a license, and their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Wordings of licenses and notices by label.
TEMPLATES = {
    "apache-2.0-notice": "licensed under the apache license [[, ]] version 2.0 [[(the license)]]",
    "bsd-3-clause": """redistribution and use in source and binary forms [[, ]] with or without modification [[, ]]
        are permitted provided that the following conditions are met {{3}} redistributions of source code must retain
        the above copyright notice [[, ]] this list of conditions and the following disclaimer {{3}} redistributions
        in binary form must reproduce the above copyright notice [[, ]] this list of conditions and the following
        disclaimer in the documentation and or other materials provided with the distribution {{3}} neither the name
        of {{20}} nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission""",
    "cc-by-nc-4.0-notice": "licensed under [[a]] [[the]] cc by nc 4.0 [[international]] [[license]]",
    "gpl-3.0-notice": """licensed under the [[terms of the]] [[gnu]] general public license [[as published by the free
        software foundation]] [[either]] version 3""",
    "isc": """permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is
        hereby granted provided that the above copyright notice and this permission notice appear in all copies""",
    "mit-notice": "[[is]] released under the mit license",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of {{8}} and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright
        notice and this permission notice [[including the next paragraph]] shall be included in all copies or
        substantial portions of the software""",
}

# Bytes of words: digits, lower-case letters and everything beyond ASCII; capitals become lower-case.
_FOLD = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32
              for b in range(256))
RESULT = ("phrases array<struct<label:string,start:long>>, matches array<struct<label:string,start:long,stop:long>>, "
          "n_words long")


def word_line(text: str | None) -> bytes:
    """The words of ``text``, each between single spaces."""
    return b" " + b"".join(w + b" " for w in (text or "").encode("utf-8", "replace").translate(_FOLD).split())


class Automaton(NamedTuple):
    """``steps[k]``: (word, next state) or (None, next state) for any word; ``skips[k]``: states reached freely."""

    steps: list[list[tuple[bytes | None, int]]]
    skips: list[list[int]]
    opening: bytes
    longest: bytes


def compile_template(template: str) -> Automaton:
    """The automaton of a template; its last state accepts."""
    steps, skips, runs, run = [[]], [[]], [], []

    def extend(word: bytes | None) -> int:
        steps[-1].append((word, len(steps)))
        steps.append([])
        skips.append([])
        return len(steps) - 1

    for optional, anything, wording in re.findall(r"\[\[(.*?)\]\]|\{\{(\d+)\}\}|((?:(?!\[\[|\{\{).)+)", template, re.S):
        start = len(steps) - 1
        if wording:
            for word in word_line(wording).split():
                extend(word)
                run.append(word)
            continue
        if run:
            runs.append(run)
            run = []
        if anything:
            places = [start] + [extend(None) for _ in range(int(anything))]
            for place in places[:-1]:
                skips[place].append(places[-1])
        else:
            for word in word_line(optional).split():
                extend(word)
            if len(steps) - 1 > start:
                skips[start].append(len(steps) - 1)
    runs += [run] if run else []
    line = lambda words: b" " + b" ".join(words) + b" "
    return Automaton(steps, skips, line(runs[0]), line(max(runs, key=len)))


def accepted_length(automaton: Automaton, words: list[bytes], start: int) -> int | None:
    """Length of the longest run of words from ``start`` that the automaton accepts."""
    def closed(states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for to in automaton.skips[todo.pop()]:
                if to not in states:
                    states.add(to)
                    todo.append(to)
        return states

    final, states, at, found = len(automaton.steps) - 1, closed({0}), start, None
    while states:
        if final in states:
            found = at - start
        if at == len(words):
            break
        states = closed({to for s in states for word, to in automaton.steps[s] if word is None or word == words[at]})
        at += 1
    return found


def _places(line: bytes, phrase: bytes) -> list[int]:
    """Index of the first word of every occurrence of ``phrase``, counted along the line once."""
    found, at, index, before = [], line.find(phrase), 0, 0
    while at >= 0:
        index += line.count(b" ", before, at)
        before = at
        found.append(index)
        at = line.find(phrase, at + 1)
    return found


def scan_text(text: str | None, phrases: dict[bytes, str], automata: dict[str, Automaton]) -> tuple:
    """(phrase places, template matches, number of words) of one text."""
    line = word_line(text)
    named = [(label, at) for phrase, label in phrases.items() for at in _places(line, phrase)]
    matches, split = [], None
    for label, automaton in automata.items():
        if automaton.longest not in line:
            continue
        split = split or line.split()
        for at in _places(line, automaton.opening):
            length = accepted_length(automaton, split, at)
            if length is not None:
                matches.append((label, at, at + length))
    return named, matches, line.count(b" ") - 1


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``docs`` without its text, with the columns of ``RESULT``: phrase places, template matches, word count.

    Starts and stops count words from 0.  Columns named like the new ones are replaced.
    """
    compiled = {label: compile_template(t) for label, t in templates.items()}
    lines = {word_line(p): label for p, label in phrases.items()}
    kept = [c for c in docs.columns if c not in (text_col, "phrases", "matches", "n_words")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [scan_text(text, lines, compiled) for text in batch["__text"]]
            out = batch[kept].copy()
            out["phrases"] = [[{"label": a, "start": b} for a, b in f[0]] for f in found]
            out["matches"] = [[{"label": a, "start": b, "stop": c} for a, b, c in f[1]] for f in found]
            out["n_words"] = [f[2] for f in found]
            yield out

    return docs.select(*kept, F.col(text_col).alias("__text")).mapInPandas(scan, f"{fields}, {RESULT}")
