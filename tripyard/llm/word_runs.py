"""Runs: stretches of words that repeat with a period, such as a phrase said over and over.

The period of every run shows in a Lyndon word, the smallest rotation of its
repeated phrase, under some order of the words or under the reverse order. The
grouping phase of a suffix sorter finds the longest Lyndon word at each position
as it goes: groups of suffixes are taken from the largest to the smallest, and
each suffix lengthens the one before it that is still waiting. Each of these
Lyndon words is then extended to both sides as far as its period lasts.

A run of four or more periods lies in a stretch in which each word stands again
within a quarter of the stretch. Only such stretches are grouped, which is all
that ordinary prose is spared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.llm.text import NOT_SPACE, RollingHash, Words, chunks, mix, words

# A run has at least so many periods, and so many words.
LEAST_PERIODS = 4
LEAST_WORDS = 6

RUNS_TYPE = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"
RUN_ARROW = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
ARROW_TYPE = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN_ARROW)), ("collapsed", pa.string())])


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word at each position; a code's value is its rank.

    Positions wait in groups of equal Lyndon words, so far as they are known,
    chained from the largest group down. All that a taken position's word
    still needs has been taken before it. The nearest position to the left that
    is still waiting ends right before it and takes it in; of those that wait
    in one group, the more equal words they take in, the larger they become.
    """
    n = len(codes)
    length, before, after = [1] * n, list(range(-1, n - 1)), list(range(1, n + 1))
    members: list[list[int]] = [[] for _ in range(max(codes, default=-1) + 1)]
    for at, code in enumerate(codes):
        members[code].append(at)
    group, below, above = list(codes), list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    above[-1:] = [-1]
    top = len(members) - 1
    while top >= 0:
        taken: dict[int, int] = {}
        for at in members[top]:
            if group[at] == top:
                left, right = before[at], after[at]
                if left >= 0:
                    after[left] = right
                    taken[left] = taken.get(left, 0) + 1
                if right < n:
                    before[right] = left
                group[at], size = -1, length[at]
        grown: dict[tuple[int, int], list[int]] = {}
        for left, count in taken.items():
            length[left] += count * size
            grown.setdefault((count, group[left]), []).append(left)
        highest: dict[int, int] = {}
        for (_, old), own in sorted(grown.items()):
            under, new = highest.get(old, old), len(members)
            members.append(own)
            below.append(under)
            above.append(above[under])
            if above[under] >= 0:
                below[above[under]] = new
            above[under] = new
            highest[old] = new
            for at in own:
                group[at] = new
        top = below[top]
    return length


def _stretches(found: Words) -> list[tuple[int, int]]:
    """Where runs can be: in which stretches each word stands again within a quarter of the stretch."""
    n = len(found.hash)
    text = found.text_of()
    key = mix(found.hash + text.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    step = np.where(key[order[1:]] == key[order[:-1]], np.diff(order), n)
    away = np.full(n, n)
    away[order[1:]] = step
    away[order[:-1]] = np.minimum(away[order[:-1]], step)
    at = np.arange(n)
    while len(at):
        cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1
        size = np.diff(np.concatenate([[0], cut, [len(at)]]))
        held = np.repeat(size, size)
        stays = (held >= LEAST_WORDS) & (away[at] * LEAST_PERIODS <= held)
        if stays.all():
            begins = np.append(0, cut)
            return list(zip(at[begins].tolist(), (at[begins] + size).tolist(), strict=True))
        at = at[stays]
    return []


def word_runs(hashes: np.ndarray) -> np.ndarray:
    """The runs of one sequence of word hashes as rows (start, length, period), by start and period."""
    n = len(hashes)
    _, rank = np.unique(hashes, return_inverse=True)
    ranges, found = RollingHash(mix(hashes)), []
    for codes in (rank, rank.max(initial=0) - rank):
        period, at = np.array(lyndon_lengths(codes.tolist()), dtype=np.int64), np.arange(n)
        # In a run of several periods one of its Lyndon words is followed by a copy.
        twice = at + 2 * period <= n
        at, period = at[twice], period[twice]
        same = ranges.of(at, at + period) == ranges.of(at + period, at + 2 * period)
        at, period = at[same], period[same]
        # The longest common extension to each side, by halving steps.
        right, left = 2 * period, np.zeros(len(at), dtype=np.int64)
        for step in 1 << np.arange(n.bit_length())[::-1]:
            ok = np.flatnonzero(at + right + step <= n)
            end = at[ok] + right[ok]
            ok = ok[ranges.of(end - period[ok], end - period[ok] + step) == ranges.of(end, end + step)]
            right[ok] += step
            ok = np.flatnonzero(at - left - step >= 0)
            begin = at[ok] - left[ok]
            ok = ok[ranges.of(begin - step, begin) == ranges.of(begin - step + period[ok], begin + period[ok])]
            left[ok] += step
        found.append(np.stack([at - left, right + left, period], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[(runs[:, 1] >= LEAST_WORDS) & (runs[:, 1] >= LEAST_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_phrases(text: Column) -> Column:
    """The runs of a text and the text without their repetitions.

    A run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS``
    periods that no neighbouring word continues: ``start`` is its first word,
    from 0, and ``period`` its smallest. ``collapsed`` holds the words, joined
    by one space, but those that some run has after its first period. Words are
    parted by ASCII white space. A null or empty text has no words.
    """
    @F.arrow_udf(RUNS_TYPE)
    def runs(texts: pa.Array) -> pa.Array:
        out = []
        for chunk in chunks(texts):
            found = words(chunk, NOT_SPACE, lower=False)
            own: dict[int, list[np.ndarray]] = {}
            for begin, end in _stretches(found):
                row = int(np.searchsorted(found.offsets, begin, side="right")) - 1
                of_stretch = word_runs(found.hash[begin:end])
                own.setdefault(row, []).append(of_stretch + [begin - found.offsets[row], 0, 0])
            for row in range(len(chunk)):
                held = chunk.data[chunk.offsets[row]:chunk.offsets[row + 1]].tobytes().split()
                rows = np.concatenate(own[row]) if row in own else np.zeros((0, 3), np.int64)
                if len(rows):
                    cover = np.zeros(len(held) + 1, dtype=np.int64)
                    np.add.at(cover, rows[:, 0] + rows[:, 2], 1)
                    np.add.at(cover, rows[:, 0] + rows[:, 1], -1)
                    kept = [held[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                else:
                    kept = held
                out.append({"n_words": len(held), "runs": [dict(zip(("start", "length", "period"), r, strict=True)) for r in rows.tolist()],
                            "collapsed": b" ".join(kept).decode()})
        return pa.array(out, ARROW_TYPE)

    return runs.asNondeterministic()(text.cast("string"))
