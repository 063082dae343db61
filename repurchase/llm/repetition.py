"""Stretches of a text that repeat with a fixed period, found while words are appended.

A square is a stretch of words followed by itself. Its first half holds a whole block of a power
of two words, on a multiple of that number, whose copy lies one period further on. So each
completed block becomes a catcher for periods of two to four times its size: every word that
arrives ends a stretch of that size, whose fingerprint is compared with those of the two catchers
at that distance. Where they agree, the words themselves tell how far the repetition reaches back,
and words to come carry it on; squares that overlap with one period thus merge into one run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.llm.texts import map_batches

MIN_LENGTH = 12  # words
_SHORT = 8  # periods below are followed word by word, without catchers
_TOGETHER = 1 << 17  # words of short texts that are searched at once
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Run(NamedTuple):
    """Words ``start`` to ``start + length`` equal those ``period`` before, from the second period on."""

    start: int
    length: int
    period: int


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from the beginning."""
    start, step, size = 0, 16, min(len(a), len(b))
    while start < size:
        end = min(size, start + step)
        differ = a[start:end] != b[start:end]
        first = int(differ.argmax())
        if differ[first]:
            return start + first
        start, step = end, step * 4
    return size


class RunFinder:
    """Finds all runs of at least ``min_length`` words and two periods in a growing sequence.

    ``longest`` says how long a run can be, if that is known. Words are numbers, alike if equal.
    """

    def __init__(self, min_length: int = MIN_LENGTH, longest: int | None = None):
        self.min_length, self.longest = min_length, longest
        self.words = np.zeros(0, np.int64)
        self.prints: dict[int, tuple[int, np.ndarray]] = {}  # by size of stretches: the first one kept, and fingerprints
        self.open: dict[int, int] = {}  # by period: the first word of a repetition that lasts to the end
        self.found: dict[tuple[int, int], int] = {}  # smallest period by first word and end

    def append(self, words: np.ndarray) -> None:
        """Take in the next words; any split of a sequence finds the same runs."""
        before = len(self.words)
        self.words = np.concatenate([self.words, words])
        for period, start in list(self.open.items()):
            del self.open[period]
            self._follow(max(start, before - period - 1), period, start)
        for period in range(1, _SHORT):
            self._watch_short(period, max(0, before - period - self.min_length))
        size, last = 1, self.longest or len(self.words)
        while 4 * size <= min(last, len(self.words)):
            self._watch(size)
            self._forget(size // 2)
            size *= 2
        self._forget(size // 2)

    def runs(self) -> list[Run]:
        """All runs of the words so far, by start, then period."""
        whole = dict(self.found)
        for period, start in sorted(self.open.items(), reverse=True):
            if self._is_run(len(self.words) - start, period):
                whole[start, len(self.words)] = min(period, whole.get((start, len(self.words)), period))
        return sorted(Run(start, end - start, period) for (start, end), period in whole.items())

    def _is_run(self, length: int, period: int) -> bool:
        return length >= max(self.min_length, 2 * period)

    def _follow(self, at: int, period: int, start: int | None = None) -> None:
        """Note how far the words around ``at`` equal those one ``period`` later."""
        if period in self.open and self.open[period] <= at:
            return
        end = at + _agree(self.words[at:-period], self.words[at + period :]) + period
        if start is None:
            start = at - _agree(self.words[:at][::-1], self.words[period : at + period][::-1])
        if end == len(self.words):
            self.open[period] = start
        elif self._is_run(end - start, period):
            self.found[start, end] = min(period, self.found.get((start, end), period))

    def _watch_short(self, period: int, start: int) -> None:
        """Look for repetitions of a short period from word ``start`` on."""
        same = np.flatnonzero(self.words[start:-period] == self.words[start + period :])
        enough = max(self.min_length - period, period)
        whole = np.flatnonzero(same[enough - 1 :] - same[: max(0, len(same) - enough + 1)] == enough - 1)
        for place in whole[np.diff(whole, prepend=-2) > 1].tolist():
            self._follow(start + int(same[place]), period)

    def _watch(self, size: int) -> None:
        """Fingerprint the stretches of ``size`` words that new words end, and show them to the catchers."""
        first, prints = self.prints.get(size, (0, np.zeros(0, np.uint64)))
        start, end = first + len(prints), len(self.words) - size + 1
        if size == 1:
            new = self.words[start:end].astype(np.uint64) * _FACTOR
        else:
            below, halves = self.prints[size // 2]
            new = halves[start - below : end - below] * _FACTOR + halves[start - below + size // 2 : end - below + size // 2]
            new ^= new >> np.uint64(32)
        prints = np.concatenate([prints, new]) if len(prints) else new
        if 2 * size >= _SHORT:
            for back in (2, 3):
                self._catch(size, back, first, prints, max(start, back * size))
        self.prints[size] = first, prints

    def _forget(self, size: int) -> None:
        """Drop fingerprints that no later word needs: those before the last catchers of their size."""
        first, prints = self.prints.get(size, (0, self.words[:0]))
        kept = (len(self.words) // size - 8) * size if size else 0
        if kept > first:
            self.prints[size] = kept, prints[kept - first :].copy()

    def _catch(self, size: int, back: int, first: int, prints: np.ndarray, start: int) -> None:
        """Compare stretches from ``start`` on with the block that began ``back`` blocks before their own."""
        end = first + len(prints)
        if start >= end:
            return
        block = start // size
        blocks = prints[(block - back) * size - first : end - back * size - first : size]
        caught = np.flatnonzero(np.repeat(blocks, size)[start - block * size :][: end - start] == prints[start - first :]) + start
        if not len(caught):
            return
        caught = caught[~np.isin(caught - size, caught)]  # of one repetition, the first block is enough
        blocks = (caught // size - back) * size
        periods = caught - blocks
        ends = caught + size
        known = [(s, e, p) for (s, e), p in self.found.items() if e - s >= 3 * size]
        known += [(s, len(self.words), p) for p, s in self.open.items() if self._is_run(len(self.words) - s, p)]
        new = np.ones(len(caught), bool)
        for s, e, p in known:  # multiples of a known period say nothing new
            if p <= 2 * size:
                new &= (blocks < s) | (ends > e) | (periods % p != 0)
        for at, period in zip(blocks[new].tolist(), periods[new].tolist()):
            self._follow(at, period)


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").split()


def text_runs(texts: list[list[bytes]], min_length: int = MIN_LENGTH) -> list[list[Run]]:
    """The runs of each text, given by its words. Short texts are searched in one sequence, parted by words of their own."""
    found: list[list[Run]] = []
    for start, end in _groups([len(text) for text in texts]):
        group = texts[start:end]
        codes = {word: code for code, word in enumerate(set().union(*group))}
        joined = np.full(sum(map(len, group)) + len(group), -1, np.int64)
        starts, place = [], 0
        for number, text in enumerate(group, 1):
            starts.append(place)
            joined[place : place + len(text)] = np.fromiter(map(codes.__getitem__, text), np.int64, len(text))
            place += len(text) + 1
            joined[place - 1] = -number
        finder = RunFinder(min_length, max(map(len, group)))
        finder.append(joined)
        runs: list[list[Run]] = [[] for _ in group]
        for run in finder.runs():
            number = int(np.searchsorted(starts, run.start, "right")) - 1
            runs[number].append(run._replace(start=run.start - starts[number]))
        found += runs
    return found


def _groups(sizes: list[int]) -> Iterator[tuple[int, int]]:
    start, held = 0, 0
    for end, size in enumerate(sizes):
        if held and held + size > _TOGETHER:
            yield start, end
            start, held = end, 0
        held += size + 1
    if held:
        yield start, len(sizes)


def collapsed(text: list[bytes], runs: list[Run]) -> list[bytes]:
    """``text`` with only the first period of each run."""
    if not runs:
        return text
    keep = np.ones(len(text), bool)
    for run in runs:
        keep[run.start + run.period : run.start + run.length] = False
    return [word for word, kept in zip(text, keep.tolist()) if kept]


def without_repetition(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with each run in ``text`` cut down to its first period.

    The words left of a text with runs are joined by one space. Texts without runs, null ones and
    other columns stay as they are.
    """
    at = docs.columns.index("text")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            split = [_words(text or "") for text in texts]
            for number, runs in enumerate(text_runs(split, min_length)):
                if runs:
                    texts[number] = b" ".join(collapsed(split[number], runs)).decode()
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(cut, docs.schema)


_REPORT = "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def repetition_report(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Per row of ``docs`` how many runs its text has, the longest one, and digests of all runs and of the text without them.

    Words stand between ASCII white space and are numbered from 0. Of runs equally long the first counts,
    then the one with the smaller period. Texts without runs, null and empty ones among them, have nulls there.
    ``runs_sha256`` is of lines start,length,period; ``collapsed_sha256`` of the words left, joined by one space.
    """

    def report(batch: pa.RecordBatch) -> dict:
        texts = [_words(text or "") for text in batch["text"].to_pylist()]
        found = text_runs(texts, min_length)
        longest = [min(runs, key=lambda run: (-run.length, run.start, run.period), default=None) for runs in found]
        return {
            "doc_id": batch["doc_id"],
            "n_runs": list(map(len, found)),
            **{name: [run and getattr(run, name) for run in longest] for name in Run._fields},
            "exponent_milli": [run and 1000 * run.length // run.period for run in longest],
            "runs_sha256": [sha256("".join(f"{r.start},{r.length},{r.period}\n" for r in sorted(runs, key=lambda r: (r.start, r.period))).encode()).hexdigest() for runs in found],
            "collapsed_sha256": [sha256(b" ".join(collapsed(text, runs))).hexdigest() for text, runs in zip(texts, found)],
        }

    return map_batches(docs.select("doc_id", F.col("text")), report, _REPORT)
