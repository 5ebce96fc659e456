"""Finds stretches of text that repeat with a period, and collapses each to its first period.

A run that repeats at least ``MIN_REPEATS`` times has each of its words at least that often. So a
word that is rarer within a segment is in none of the segment's runs, and splits it. Its parts
are split again by their own counts until nothing is rare. Most texts vanish here. What survives
is scanned for runs at the lags at which its words recur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from costscope.llm.frames import map_texts

MIN_REPEATS = 4
MIN_WORDS = 6


def frequent_segments(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches whose every word is frequent within the stretch itself."""
    todo = [(0, len(codes))]
    while todo:
        start, end = todo.pop()
        _, place, counts = np.unique(codes[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[place] < MIN_REPEATS)
        if not len(rare):
            yield start, end
            continue
        starts = start + np.concatenate([[0], rare + 1])
        ends = start + np.concatenate([rare, [end - start]])
        long_enough = ends - starts >= MIN_WORDS
        todo += zip(starts[long_enough].tolist(), ends[long_enough].tolist())


def equal_ahead(one: np.ndarray, other: np.ndarray) -> int:
    """How many of the first values are equal, at a cost in proportion to that number."""
    at, step = 0, 64
    while at < len(one):
        differ = np.flatnonzero(one[at : at + step] != other[at : at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return len(one)


def lag_scan(codes: np.ndarray) -> dict[tuple[int, int], int]:
    """The period of each run, by its (start, end).

    Periods are searched from ``low`` to twice that at a time. A window of ``2 * low`` words inside
    a run is found again exactly one period later, and never earlier. Every run holds such a window at
    one place in ``low``, so only those are tried. The run is as far as the words equal those one lag on.
    """
    found: dict[tuple[int, int], int] = {}
    size, low, names = len(codes), 1, codes
    while low * MIN_REPEATS <= size:
        # Equal names stand for equal windows, now of 2 * low words.
        _, names = np.unique(names[:-low] * (int(names.max()) + 1) + names[low:], return_inverse=True)
        order = np.argsort(names, kind="stable")
        lag = np.zeros(len(names), dtype=np.int64)
        again = names[order[1:]] == names[order[:-1]]
        lag[order[:-1][again]] = np.diff(order)[again]
        tried = np.arange(0, len(names), low)
        tried = tried[(lag[tried] >= low) & (lag[tried] < 2 * low) & (lag[tried] * MIN_REPEATS <= size)]
        scanned: dict[int, int] = {}
        for at, period in zip(tried.tolist(), lag[tried].tolist()):
            if at < scanned.get(period, 0):
                continue
            start = at - equal_ahead(codes[:at][::-1], codes[period : at + period][::-1])
            same = at + equal_ahead(codes[at : size - period], codes[at + period :])
            scanned[period] = same
            if same + period - start >= max(MIN_WORDS, MIN_REPEATS * period):
                found[start, same + period] = period
        low *= 2
    return found


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period.

    A run is as long as its period holds, its period is the smallest it has, and it has at least
    ``MIN_REPEATS`` periods and ``MIN_WORDS`` words.
    """
    if len(words) < MIN_WORDS:
        return []
    code = {word: i for i, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(code.__getitem__, words), dtype=np.int64, count=len(words))
    return sorted(
        (first + start, end - start, period)
        for first, last in frequent_segments(codes)
        for (start, end), period in lag_scan(codes[first:last]).items()
    )


def collapse_text(text: str | None) -> tuple[list[dict], str]:
    """The runs, and the words that are in no run's later periods, joined by spaces."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    runs = sorted(find_runs(words), key=lambda run: (run[0], run[2]))
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    found = [{"start": start, "length": length, "period": period} for start, length, period in runs]
    return found, b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``docs``.

    ``runs`` holds start, length and period of every run in words, by start and period. Words are
    parted by ASCII white space; upper and lower case differ. A text without words, or a null one,
    has no runs and collapses to an empty text. Other columns are not used, and repeated rows
    give repeated results.
    """
    run = "struct<start: long, length: long, period: long>"
    return map_texts(docs, f"runs array<{run}>, collapsed string", lambda: collapse_text)
