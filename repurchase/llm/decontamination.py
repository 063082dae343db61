"""Passages of test items in training texts, found by a suffix automaton.

The automaton holds every run of words of all items. A text's words lead through it one by
one, and its state always tells the longest run ending there that some item has too. Where
that run covers a window of an item, its words are a leak: they can be marked, cut out, or
cost the whole text its place.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.llm.texts import checkpointed, read_table

WINDOW = 10  # words
WORDS_AT_ONCE = 200_000  # of items in one automaton, which bounds a worker's memory
_LEAKS = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<long>>"

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Capitals A to Z become small, other ASCII characters but digits and letters spaces.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and all characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(_FOLDED).split()


class Leaks(NamedTuple):
    """Words of a text that items have too: spans of word numbers, end exclusive, and the items' ids."""

    spans: list[tuple[int, int]]
    items: set[int]


class SuffixAutomaton:
    """All runs of words of several items; states stand for runs with the same places in the items."""

    def __init__(self, items: Iterable[tuple[int | None, list[bytes]]], window: int = WINDOW):
        self.next, self.link, self.length = [{}], [0], [0]
        items = [(item, text) for item, text in items if text]
        for _, text in items:
            last = 0
            for word in text:
                last = self._append(last, word)
        self._mark_windows(items, window)

    def _state(self, length: int, follows: dict[bytes, int], link: int) -> int:
        self.next.append(follows)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _append(self, last: int, word: bytes) -> int:
        """The state of the run at ``last`` with ``word`` behind it, made if it isn't there."""
        if word in self.next[last]:
            return self._exact(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while word not in self.next[last]:
            self.next[last][word] = new
            if last == 0:
                return new
            last = self.link[last]
        self.link[new] = self._exact(last, word)
        return new

    def _exact(self, last: int, word: bytes) -> int:
        """The state after ``last`` and ``word``, parted from longer runs that have more places in common."""
        to = self.next[last][word]
        if self.length[to] == self.length[last] + 1:
            return to
        part = self._state(self.length[last] + 1, dict(self.next[to]), self.link[to])
        self.link[to] = part
        while self.next[last].get(word) == to:
            self.next[last][word] = part
            if last == 0:
                break
            last = self.link[last]
        return part

    def _mark_windows(self, items: list[tuple[int | None, list[bytes]]], window: int) -> None:
        """Note for each state the windows that its runs end with.

        ``ends`` has, for states of windows, their length and the ids of their items; ``nearest``
        has the first such state on the way from a state to shorter runs (0: none).
        """
        self.ends: dict[int, tuple[int, set[int]]] = {}
        for item, text in items:
            size, state = min(window, len(text)), 0
            for number, word in enumerate(text, 1):
                state = self.next[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if number >= size:
                    self.ends.setdefault(state, (size, set()))[1].update([] if item is None else [item])
        self.nearest = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.ends else self.nearest[self.link[state]]

    def leaks(self, text: list[bytes]) -> Leaks:
        """Stretches of ``text`` covered by windows, and the items that these are from."""
        follows, nearest, spans, items = self.next, self.nearest, [], set()
        state = matched = 0
        for end, word in enumerate(text, 1):
            to = follows[state].get(word)
            while to is None and state:
                state = self.link[state]
                matched = self.length[state]
                to = follows[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            if found := nearest[state]:
                start = end
                while found:
                    size, owners = self.ends[found]
                    if size <= matched:
                        start = min(start, end - size)
                        items |= owners
                    found = nearest[self.link[found]]
                if start < end:
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        return Leaks(spans, items)


def automata(items: DataFrame, window: int = WINDOW, words_at_once: int = WORDS_AT_ONCE) -> Iterator[SuffixAutomaton]:
    """Automata over all of ``items`` (``item_id``, ``text``), each of about ``words_at_once`` words.

    Items are fetched one after the other. Longer ones are cut into pieces that share all windows.
    """
    held, size = [], 0
    for item, text in items.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        text = words(text)
        for start in range(0, max(1, len(text) - window + 1), words_at_once):
            held.append((item, text[start : start + words_at_once + window - 1]))
            size += len(held[-1][1])
            if size >= words_at_once:
                yield SuffixAutomaton(held, window)
                held, size = [], 0
    if held:
        yield SuffixAutomaton(held, window)


def _found(automaton: SuffixAutomaton) -> Column:
    """The leaks of column ``text``, together with those already in column ``leaks``."""

    @F.arrow_udf(_LEAKS)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for text, before in zip(texts, earlier.to_pylist()):
            text = words(text.as_py() or "")
            spans, items = automaton.leaks(text)
            if before:
                items |= set(before["items"])
                spans = _merged(spans + [(span["start"], span["end"]) for span in before["spans"]])
            rows.append({"n_words": len(text), "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items)})
        return pa.array(rows, _arrow_type())

    return find("text", "leaks")


def _arrow_type() -> pa.DataType:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.int64()))])


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _with_leaks(rows: DataFrame, items: DataFrame, window: int, words_at_once: int) -> DataFrame:
    """``rows`` with ``leaks``; items beyond one automaton take a pass over ``rows`` for each."""
    rows = rows.withColumn("leaks", F.lit(None).cast(_LEAKS))
    pending = None
    for automaton in automata(items, window, words_at_once):
        if pending is not None:
            rows = checkpointed(rows.withColumn("leaks", _found(pending)))
        pending = automaton
    return rows.withColumn("leaks", _found(pending or SuffixAutomaton([], window)))


def leaked_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``spans`` of leaked words and the ``items`` they are from.

    A leak is any occurrence of ``window`` consecutive words of an item, or of a whole shorter item.
    Null and empty texts have no words, on either side. Repeated rows each get a row; items that
    share an id are named once, and those without an id leave their spans only.
    """
    found = _with_leaks(docs.select("doc_id", "text"), items, window, words_at_once)
    return found.select("doc_id", "leaks.*")


def decontaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5, words_at_once: int = WORDS_AT_ONCE
) -> DataFrame:
    """``docs`` with all leaked spans cut out of ``text``, and without texts that consist of leaks by more than ``max_coverage``.

    Texts without leaks, null ones and other columns stay as they are.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_without(text, found) if found else text for text, found in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    found = _with_leaks(docs.select(F.struct("*").alias("row"), docs["text"].alias("text")), items, window, words_at_once)
    leaked = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    kept = found.where(leaked <= F.col("leaks.n_words") * max_coverage)
    return kept.select(F.col("row").withField("text", cut("text", "leaks.spans")).alias("row")).select("row.*")


def _without(text: str, spans: list[dict]) -> str:
    places, parts, end = [match.span() for match in _WORD.finditer(text)], [], 0
    for span in spans:
        parts.append(text[end : places[span["start"]][0]])
        end = places[span["end"] - 1][1]
    return "".join([*parts, text[end:]])


def leak_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, leaked ``n_hit``, ``n_items`` and their digest, ``contaminated``."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return leaked_spans(docs, items, window).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def run_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is from benchmark items, so that these can still measure a model trained on it."""
    return leak_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
