"""Passages that repeat with a fixed period, found in time nearly linear in the text.

A suffix automaton takes in a text word by word. Its states form a tree in which
the path from a text's newest state to the root holds all endings of the text so
far, the longest first. Each state knows where its words last ended. A new word
recolours that whole path to its own place; a link-cut tree does this segment by
segment, each segment being endings with the same last place. If an ending of
length L last ended d words ago, the text ends in L + d words of period d. Where
the next word breaks the period, that is a whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run repeats its period at least this often and has at least so many words.
REPEATS = 4
WORDS = 6

RUNS_TYPE = (
    "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: binary>"
)


def runs_in(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a sequence of word numbers, in order."""
    size = 2 * len(words) + 1
    length, link = [0] * size, [-1] * size
    following: list[dict[int, int]] = [{}]
    # The link-cut tree. Each path of one colour is a splay tree by depth, and its
    # top node alone holds the colour: the place where the path's words last ended.
    above, left, right, last = [-1] * size, [-1] * size, [-1] * size, [-1] * size
    found = []

    def rotate(node: int) -> None:
        parent = above[node]
        top = above[parent]
        if left[parent] == node:
            inner = left[parent] = right[node]
            right[node] = parent
        else:
            inner = right[parent] = left[node]
            left[node] = parent
        if inner >= 0:
            above[inner] = parent
        if top >= 0 and left[top] == parent:
            left[top] = node
        elif top >= 0 and right[top] == parent:
            right[top] = node
        else:
            last[node] = last[parent]
        above[parent], above[node] = node, top

    def splay(node: int) -> None:
        parent = above[node]
        while parent >= 0 and (left[parent] == node or right[parent] == node):
            top = above[parent]
            if top >= 0 and (left[top] == parent or right[top] == parent):
                rotate(parent if (left[top] == parent) == (left[parent] == node) else node)
            rotate(node)
            parent = above[node]

    newest = 0
    for place, word in enumerate(words):
        state, before = len(following), newest
        following.append({})
        length[state] = length[newest] + 1
        newest = state
        while before >= 0 and word not in following[before]:
            following[before][word] = state
            before = link[before]
        if before < 0:
            link[state] = 0
        else:
            known = following[before][word]
            if length[known] > length[before] + 1:
                # Part of what `known` stands for now also ends here: its shorter
                # endings become a state of their own, right above it.
                splay(known)
                part = len(following)
                following.append(following[known].copy())
                length[part], link[part], link[known] = length[before] + 1, link[known], part
                above[part], left[part], left[known] = known, left[known], part
                if left[part] >= 0:
                    above[left[part]] = part
                while before >= 0 and following[before].get(word) == known:
                    following[before][word] = part
                    before = link[before]
                known = part
            link[state] = above[state] = known
        # Recolour the path from the new state to the root.
        below, node = state, above[state]
        while node >= 0:
            splay(node)
            ended = last[node]
            period, same = place - ended, length[node]
            if (
                same >= (REPEATS - 1) * period
                and same + period >= WORDS
                and (place + 1 == len(words) or words[place + 1] != words[place + 1 - period])
            ):
                found.append((place + 1 - same - period, same + period, period))
            if right[node] >= 0:
                last[right[node]] = ended
            right[node] = below
            below, node = node, above[node]
        last[below] = place
    return sorted(found)


def _stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Parts of the text outside which no run can lie: every three neighbouring words
    of a run occur three times or more."""
    if len(words) < WORDS:
        return []
    count = int(words.max()) + 1
    triples = (words[:-2] * count + words[1:-1]) * count + words[2:]
    ordered = np.sort(triples)
    frequent = ordered[2:][ordered[2:] == ordered[:-2]]
    if not len(frequent):
        return []
    place = np.searchsorted(frequent, triples).clip(max=len(frequent) - 1)
    inside = np.r_[False, frequent[place] == triples, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return [(b, e + 2) for b, e in edges.reshape(-1, 2).tolist() if e + 2 - b >= WORDS]


def runs_and_rest(text: bytes | None) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a whole text by start and period, and its words without what a run
    repeats, joined by single spaces."""
    words = (text or b"").split()
    numbers: dict[bytes, int] = {}
    numbered = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    runs = [
        (begin + start, length, period)
        for begin, end in _stretches(numbered)
        for start, length, period in runs_in(numbered[begin:end].tolist())
    ]
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return runs, b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """A struct of `runs` and `collapsed` for each whole text.

    Words are what white space of ASCII separates, numbered from 0. A run is a
    stretch of words of smallest period `period` that is at least four periods and six
    words long and that no neighbouring word continues. `collapsed` has the text's
    words but for those that a run repeats. A null text has no words."""

    @F.arrow_udf(RUNS_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ends, runs, collapsed = [0], [], []
            for text in texts:
                own, rest = runs_and_rest(text.as_py())
                runs += own
                ends.append(len(runs))
                collapsed.append(rest)
            fields = np.array(runs, np.int64).reshape(-1, 3).T
            rows = pa.StructArray.from_arrays(
                [pa.array(f) for f in fields], ["start", "length", "period"]
            )
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows), pa.array(collapsed, pa.binary())],
                ["runs", "collapsed"],
            )

    return search(text.cast("binary"))
