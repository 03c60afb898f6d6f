"""Passages that repeat the same words over and over.

A run is a stretch of words in which words `period` apart are the same, taken
as long as it goes, with the smallest such period. It counts if it is at least
four periods and six words long.

Every word of such a run occurs at least four times in it. So a text is first
split at the words that occur less often within it; pieces become shorter, more
of their words become too rare, and the splitting goes on until nothing changes.
Ordinary text falls apart within a few rounds. Only pieces that survive are
compared with themselves at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import mix

REPEATS, SHORTEST = 4, 6
#: Words that are split together, and comparisons made together.
GROUP_WORDS, GROUP_PAIRS = 1 << 15, 1 << 20
_BASE = 0x9E3779B97F4A7C15
RUNS = "array<struct<start: long, length: long, period: long>>"


def repetitive_segments(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (first word, word after the last) of the texts that end at `ends`
    in which every word occurs at least REPEATS times."""
    found = []
    begin, stop = np.append(0, ends[:-1]), ends
    while True:
        long = stop - begin >= SHORTEST
        begin, stop = begin[long], stop[long]
        if not len(begin):
            return sorted(found)
        size = stop - begin
        segment = np.repeat(np.arange(len(begin)), size)
        at = np.arange(len(segment)) + (begin - np.cumsum(size) + size)[segment]
        _, word, counts = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        rare = counts[word] < REPEATS
        split = np.bincount(segment, rare, len(begin)) > 0
        found += zip(begin[~split].tolist(), stop[~split].tolist())
        # What is left of the others are the stretches between their rare words.
        kept = ~rare & split[segment]
        at, segment = at[kept], segment[kept]
        new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
        begin, stop = at[new], at[np.append(new[1:], len(at))[:len(new)] - 1] + 1


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)), dtype=np.uint64)


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) of a stretch of words.

    A run with period q holds three neighbouring blocks of q words that begin at
    multiples of q. Fingerprints of such blocks are compared for all lags first, so
    a whole comparison is made only for lags at which blocks repeat.
    """
    n = len(words)
    power = _powers(_BASE, n)
    inverse = _powers(pow(_BASE, -1, 1 << 64), n)
    total = np.append(np.uint64(0), np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * power[:n], dtype=np.uint64))
    lags = np.arange(1, n // REPEATS + 1)
    blocks = n // lags
    runs = []
    reach = np.zeros(n, np.int64)   # how far the runs go that begin up to a word
    first = 0
    while first < len(lags):
        last = max(int(np.searchsorted(np.cumsum(blocks[first:]), GROUP_PAIRS)) + first, first + 1)
        number = blocks[first:last]
        lag = np.repeat(lags[first:last], number)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(number) - number, number)) * lag
        block = (total[at + lag] - total[at]) * inverse[at]
        same = (block[:-2] == block[1:-1]) & (block[:-2] == block[2:]) & (lag[:-2] == lag[2:])
        at, lag = at[:-2][same], lag[:-2][same]
        first = last
        while len(at):
            # Blocks inside a known run only show a multiple of its period.
            fresh = reach[at] < at + 3 * lag
            at, lag = at[fresh], lag[fresh]
            if not len(at):
                break
            q = int(lag[0])
            differs = np.flatnonzero(words[q:] != words[:-q])
            begin, stop = np.append(0, differs + 1), np.append(differs, n - q) + q
            new = (stop - begin >= max(SHORTEST, REPEATS * q)) & (reach[begin] < stop)
            runs += [(a, b - a, q) for a, b in zip(begin[new].tolist(), stop[new].tolist())]
            reach[begin[new]] = stop[new]
            reach = np.maximum.accumulate(reach)
            at, lag = at[lag > q], lag[lag > q]
    return runs


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The runs of each of the texts that end at `ends`, by start and period.
    Equal words have equal numbers."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in ends]
    for begin, stop in repetitive_segments(words, ends):
        text = int(np.searchsorted(ends, begin, "right"))
        before = begin - (int(ends[text - 1]) if text else 0)
        runs[text] += [(a + before, n, q) for a, n, q in scan_lags(words[begin:stop])]
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        while first < batch.num_rows:
            texts, ends, numbers, words = [], [], {}, []
            while first + len(texts) < batch.num_rows and len(words) < GROUP_WORDS:
                texts.append((batch.column("text")[first + len(texts)].as_py() or "").encode().split())
                words += [numbers.setdefault(w, len(numbers)) for w in texts[-1]]
                ends.append(len(words))
            found = find_runs(np.array(words, np.int64), np.array(ends, np.int64))
            for i, runs in enumerate(found):
                if runs:
                    kept = np.ones(len(texts[i]), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    texts[i] = [texts[i][k] for k in np.flatnonzero(kept)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(texts)),
                 pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string()),
                 pa.array([[{"start": a, "length": n, "period": q} for a, n, q in runs] for runs in found],
                          pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])))],
                ["doc_id", "collapsed", "runs"])
            first += len(texts)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and cut each down to its first period.

    Takes `doc_id` and `text`; other columns are ignored. Words are parted by ASCII
    white space and compared exactly. Returns per row `doc_id`, `collapsed` (the
    words that stay, with a space between them) and `runs` (`start`, `length` and
    `period` in words, by start, then period). Texts that are NULL, empty or without
    words give an empty text and no runs. Repeated rows are treated alike.
    """
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, collapsed string, runs {RUNS}")
