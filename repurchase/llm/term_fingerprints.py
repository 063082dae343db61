"""Document fingerprints from the terms that tell documents apart (I-Match).

Terms in very many documents say little and terms in very few are often slips, so only
those within a band of document frequencies form the lexicon. A text's distinct lexicon
terms are sorted and hashed, once for the whole lexicon and once for each of several random
subsets of it. A small edit changes some of these hashes and leaves others, and the share
that two texts have in common tells how like they are.

The band's lower end is a share of all documents. A corpus whose texts have ``t`` distinct
terms on average therefore has at most ``t / least_share`` of them, whatever its size, which
bounds the lexicon that every task holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh64_intdigest

from repurchase.llm.texts import Memo, checkpointed, id_and_text, map_batches, read_table

SUBSETS = 64
#: Subset 0 is the whole lexicon. The others hold a quarter to a 1024th of it, seven of each
#: size, so that texts of any length have several with one to three of their terms: few
#: enough to outlive an edit of half the text, and enough to tell it from another one.
HALVINGS = [0] + [2 + i % 9 for i in range(SUBSETS - 1)]
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, SUBSETS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.array([64 - max(1, halvings) for halvings in HALVINGS], np.uint64)
_TERM = re.compile(r"\w+")


def terms(text: str) -> set[str]:
    """The distinct lower-cased words of a text."""
    return set(_TERM.findall(text.lower()))


def lexicon(docs: DataFrame, least_share: float = 0.0005, most_share: float = 0.2) -> np.ndarray:
    """Hashes, sorted, of the terms in at least and at most these shares of all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            hashes = np.fromiter((xxh64_intdigest(term) for term in held), np.uint64, len(held)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(list(held.values()), pa.int64())], ["term", "texts"])

        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                held.update(terms(text))
                if len(held) > 1_000_000:
                    yield rows()
                    held.clear()
        yield rows()

    texts = id_and_text(docs).select("text")
    total = docs.count()
    found = texts.mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    band = found.where((F.col("texts") >= max(2, least_share * total)) & (F.col("texts") <= max(2, most_share * total)))
    return np.sort(band.select("term").toPandas()["term"].to_numpy(np.int64))


def _in_subsets(values: np.ndarray) -> np.ndarray:
    """Whether each term, given by its hash, belongs to each subset.

    A term is in a subset if the leading bits of its hash times the subset's own odd factor are zero.
    """
    blocks = np.split(values[:, None], range(4096, len(values), 4096))  # a product takes eight times the room of its answer
    inside = np.concatenate([block * _FACTORS >> _SHIFTS == 0 for block in blocks])
    inside[:, 0] = True
    return inside


class Fingerprinter:
    """Hashes the lexicon terms of texts, subset by subset."""

    def __init__(self, known: np.ndarray):
        self.known = set(known.view(np.uint64).tolist())
        self.hashes = Memo(self._hash, limit=500_000)

    def _hash(self, term: str) -> int | None:
        """The hash of a lexicon term, None for others."""
        value = xxh64_intdigest(term)
        return value if value in self.known else None

    def fingerprint(self, text: str) -> bytes:
        """A 32-bit hash for each subset, 0 if the text has none of its terms.

        A text without lexicon terms is told by all its terms instead, so that such texts differ too.
        """
        words = terms(text)
        hashes = [h for h in map(self.hashes.__getitem__, words) if h is not None] or list(map(xxh64_intdigest, words))
        values = np.sort(np.array(hashes, np.uint64))
        subsets, places = np.nonzero(_in_subsets(values).T)
        ends = np.searchsorted(subsets, np.arange(SUBSETS + 1)) * values.itemsize
        own, prints = values[places].tobytes(), np.zeros(SUBSETS, ">u4")
        for i in np.flatnonzero(np.diff(ends)):
            prints[i] = max(1, xxh32_intdigest(own[ends[i] : ends[i + 1]]))
        return prints.tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Share of subsets with equal hashes, among those in which either text has terms; 1 for two texts without words."""
    a, b = np.frombuffer(one, ">u4"), np.frombuffer(other, ">u4")
    used = (a != 0) | (b != 0)
    return float((a == b)[used].mean()) if used.any() else 1.0


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compared(prints: Fingerprinter, row: tuple, following: tuple) -> dict:
    """``row`` and ``following``: id, text and fingerprint of a document and the next."""
    doc_id, text, own = row
    changed = edited(text, following[1])
    other = prints.fingerprint(changed)
    return {
        "doc_id": doc_id, "n_chars": len(text), "edited_sha256": sha256(changed.encode("utf-8", "replace")).hexdigest(),
        "fingerprint": own, "edited_fingerprint": other, "near_edited": likeness(own, other), "near_next": likeness(own, following[2]),
    }


def fingerprint_stability(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """How far each document's fingerprint moves under a heavy edit, against that of another document.

    Per row of ``docs``: ``doc_id``, ``n_chars``, the digest and fingerprint of the text edited with the
    next document by descending ``doc_id`` (after the last, the first), and the likeness of the
    document's ``fingerprint`` to the edited text's and the next document's. Null texts are empty,
    null ids come last, rows of one id are in an order of their texts. A table of one row is its own next.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = _RESULT + ", part long, first binary, last binary"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def pack(batch: pa.RecordBatch) -> dict:
        packer = zstandard.ZstdCompressor()
        return {"doc_id": batch["doc_id"], "packed": [packer.compress(t.encode("utf-8", "replace")) for t in batch["text"].to_pylist()]}

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        prints, unpacker = Fingerprinter(known), zstandard.ZstdDecompressor()
        before, first = None, None
        for batch in batches:
            rows = []
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), batch["packed"].to_pylist()):
                text = unpacker.decompress(packed).decode()
                row = doc_id, text, prints.fingerprint(text)
                if before is None:
                    first = packed
                else:
                    rows.append(_compared(prints, before, row))
                before = row
            yield pa.RecordBatch.from_pylist(rows, arrow)
        if before is not None:  # its next document is the first of another partition
            end = {"doc_id": before[0], "part": TaskContext.get().partitionId(), "first": first, "last": packed}
            yield pa.RecordBatch.from_pylist([end], arrow)

    def join_ends(batch: pa.RecordBatch) -> dict:
        prints, unpacker = Fingerprinter(known), zstandard.ZstdDecompressor()
        rows = []
        for row in batch.to_pylist():
            text, following = (unpacker.decompress(row[x]).decode() for x in ("last", "next"))
            rows.append(_compared(prints, (row["doc_id"], text, prints.fingerprint(text)), (None, following, prints.fingerprint(following))))
        return {name: [row[name] for row in rows] for name in arrow.names[:7]}

    packed = map_batches(id_and_text(docs), pack, "doc_id long, packed binary")
    ordered = packed.repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"), "packed")
    compared = checkpointed(ordered.mapInArrow(compare, schema))
    inner = compared.where("part is null").select(arrow.names[:7])
    ends = compared.where("part is not null").select("doc_id", "part", "first", "last")
    by_part = Window.orderBy("part")  # a row for each partition
    following = F.coalesce(F.lead("first").over(by_part), F.first("first").over(by_part))
    ends = map_batches(ends.select("doc_id", "last", following.alias("next")), join_ends, _RESULT)
    hexed = {name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")}
    return inner.union(ends).withColumns(hexed)


def run_fingerprint_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and measure how well fingerprints tell edits from other texts."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprint_stability(docs, lexicon(docs))
