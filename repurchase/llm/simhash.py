"""SimHash near-duplicates: fingerprints of word shingles, linked at a few differing bits.

Fingerprints are cut into blocks. Two that differ in at most ``d`` bits share all but
``d`` blocks, so each fingerprint is filed under every choice of that many blocks and
compared with those filed alike. Equal fingerprints count once, however many documents
share them. Should very many different fingerprints meet under one key, they are linked
through the values one or more flipped bits away instead, which costs a fixed number of
rows for each and finds the same links.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from repurchase.llm.components import connected_components
from repurchase.llm.texts import checkpointed, id_and_text, map_batches, read_table

BITS, SEED = 64, 42
_BLOCK = 1 << 16  # shingles whose bits are spread out at once


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of the text's lower-cased word shingles, as a signed 64-bit integer."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = max(1, len(words) - shingle_words + 1)
    shingles = shingles if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.dtype(">u8"), count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, _BLOCK):
        block = hashes[start : start + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) per row, and other columns of ``docs`` but ``text``; null and empty texts have 0."""
    others = [name for name in docs.columns if name != "text"]

    def compute(batch: pa.RecordBatch) -> dict:
        prints = [fingerprint(t or "", shingle_words) for t in batch.column("text").to_pylist()]
        return {name: batch.column(name) for name in others} | {"fingerprint": prints}

    schema = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in others)
    return map_batches(docs, compute, f"{schema}, fingerprint long")


def _masks(blocks: int, shared: int) -> Iterable[int]:
    """A signed 64-bit mask for each choice of ``shared`` of the ``blocks`` blocks."""
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:])]
    for chosen in combinations(parts, shared):
        mask = sum(chosen)
        yield mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_pairs(values: DataFrame, max_bits: int = 2, blocks: int = 5, largest_group: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at most ``max_bits`` apart.

    Groups under one key of up to ``largest_group`` values are compared in pairs. Values of
    larger groups are linked through common neighbours: two values within ``max_bits``
    have a value in common that is within half of that, rounded up, from each. Those links
    connect the same values, if not each pair directly.
    """
    masks = [
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("key"))
        for i, mask in enumerate(_masks(blocks, blocks - max_bits))
    ]
    filed = values.select("fingerprint", F.explode(F.array(*masks)).alias("at")).select("fingerprint", "at.*")
    shared = filed.groupBy("choice", "key").agg(F.count("*").alias("members")).where("members > 1")
    filed = checkpointed(filed.join(shared, ["choice", "key"]))
    small, large = filed.where(F.col("members") <= largest_group), filed.where(F.col("members") > largest_group)
    others = small.select("choice", "key", F.col("fingerprint").alias("b"))
    pairs = (
        small.withColumnRenamed("fingerprint", "a").join(others, ["choice", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )
    if large.isEmpty():
        return pairs.distinct()
    return pairs.union(_linked_by_neighbours(large.select("fingerprint").distinct(), max_bits)).distinct()


def _linked_by_neighbours(values: DataFrame, max_bits: int) -> DataFrame:
    """Links between values that share a neighbour; for odd ``max_bits`` one side reaches a bit less far."""
    near, far = max_bits // 2, max_bits - max_bits // 2
    signed = [1 << bit for bit in range(BITS - 1)] + [-(1 << (BITS - 1))]
    flips = [
        F.struct(F.lit(sum(bits)).cast("long").alias("flip"), F.lit(n).alias("distance"))
        for n in range(far + 1)
        for bits in combinations(signed, n)
    ]
    around = values.select("fingerprint", F.explode(F.array(*flips)).alias("by")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("by.flip")).alias("value"), "by.distance"
    )
    # A value reached from within ``near`` may be linked with all that reach it within ``far``.
    centre = around.where(F.col("distance") <= near).groupBy("value").agg(F.min("fingerprint").alias("a"))
    return around.join(centre, "value").where("a != fingerprint").select("a", F.col("fingerprint").alias("b"))


def _grouped(marked: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """``fingerprint``, ``first`` and ``rows``: the least ``order`` and the rows of ``marked`` in its group."""
    values = checkpointed(marked.groupBy("fingerprint").agg(F.min(order).alias("first"), F.count("*").alias("copies")))
    linked = connected_components(close_pairs(values, max_bits))
    members = values.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first", "copies"
    )
    groups = members.groupBy("component").agg(F.min("first").alias("first"), F.sum("copies").alias("rows"))
    return members.drop("first").join(groups, "component").select("fingerprint", "first", "rows")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links between
    fingerprints at most ``max_bits`` apart; a document without links has its own. Null and
    empty texts have fingerprint zero and are linked like others. A row without ``doc_id`` takes
    part but never names a group, so a group of such rows alone has a null ``component_id``.
    Repeated rows each get a row; an empty table gives none.
    """
    marked = checkpointed(fingerprints(id_and_text(docs), shingle_words))
    named = _grouped(marked, F.col("doc_id"), max_bits).where("rows > 1")
    return marked.join(named, "fingerprint", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("rows") > 1, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest ``doc_id``, nulls last.

    Each row is judged by its own text, also where rows share an id; of those the one whose text has
    the smallest hash stays. So every text stays or has a near copy that does, whatever the order of
    rows. An empty table stays empty.
    """
    own = [F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("number"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest")]
    marked = checkpointed(fingerprints(docs.select(*own, F.coalesce("text", F.lit("")).alias("text")), shingle_words))
    key = ["unnamed", "number", "digest"]
    kept = _grouped(marked, F.struct(*key), max_bits).select("first.*").distinct()
    kept = checkpointed(marked.join(kept, key).groupBy(*key).agg(F.count("*").alias("copies")))
    rows = docs.select(F.struct("*").alias("row"), *own)
    once = rows.join(kept.where("copies = 1"), key, "left_semi").select("row")
    several = kept.where("copies > 1")
    if not several.isEmpty():  # rows alike in id and text, told apart by nothing that matters
        once = once.union(rows.join(several, key, "left_semi").groupBy(*key).agg(F.first("row").alias("row")).select("row"))
    return once.select("row.*")


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near copies, to train on each text once."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
