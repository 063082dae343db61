"""How far the sources of a corpus differ in their words, language by language.

Each source of a language gives every common term a share, counts being smoothed so that a
missing term has a small share too. Two sources differ by the sum of the differences of their
shares. These sums are found row by row, as in Gustavson's sparse matrix product: a source
scatters its terms through an index from terms to sources into one dense row of sums, so pairs
of entries are added up where they meet and never listed. Terms that either source lacks are
settled beforehand from the shares of missing terms.

The index is cut into blocks of terms. Sums over blocks add up, so a language with most of the
words is spread over many tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repurchase.llm.texts import checkpointed, read_table

SCALE = 1_000_000_000  # shares are whole numbers of this part
SMOOTHING = 5  # added to each count
ENTRIES = 200_000  # of the index in one block
_HELD = 400_000  # terms that a task counts before it passes them on

#: Capitals A to Z become small, other ASCII characters but letters spaces.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: its ``count`` and the number ``docs`` of documents that have it.

    Each source also has a row with an empty term, so that those without any are known.
    """
    schema = "lang string, source string, term string, count long, docs long"
    kinds = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("count", pa.int64()), ("docs", pa.int64())])

    def rows(lang: str, source: str, counts: Counter, documents: Counter) -> pa.RecordBatch:
        terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
        names = [pa.repeat(pa.scalar(name, pa.string()), len(terms)) for name in (lang, source)]
        numbers = [pa.array(counts.values(), pa.int64()), pa.array(map(documents.__getitem__, counts), pa.int64())]
        return pa.record_batch([*names, terms, *numbers], schema=kinds)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: (Counter({b"": 0}), Counter()))
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                counts, documents = held[lang, source]
                terms, before = text.encode("utf-8", "replace").translate(_LETTERS).split(), len(counts)
                counts.update(terms)
                documents.update(set(terms))
                size += len(counts) - before
                if size > _HELD:
                    yield from (rows(*names, *both) for names, both in held.items())
                    held.clear()
                    size = 0
        yield from (rows(*names, *both) for names, both in held.items())

    filled = docs.select(*(F.coalesce(docs[name], F.lit("")).alias(name) for name in ("lang", "source", "text")))
    # Dealt by language and term alone, which also serves the sums over a language's sources.
    dealt = filled.mapInArrow(count, schema).repartition("lang", "term")
    return dealt.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term, from the names of its count and the total; exact for any counts."""
    return (1 + F.expr(f"(cast({SCALE} as decimal(10,0)) * ({count} + {SMOOTHING})) div ({total} + {SMOOTHING} * terms)")).alias("share")


def term_shares(docs: DataFrame, min_docs: int = 30) -> tuple[DataFrame, DataFrame]:
    """Shares of all terms that at least ``min_docs`` documents of their language have, and the sources.

    The first table has ``lang``, ``source``, ``term``, ``count``, ``share`` and the language's ``lang_share``, for counts
    above 0; the second has ``lang``, ``source``, the number of the language's ``terms``, the ``share`` of a missing one
    (null if the language has no terms) and ``entries``, the size of the language's index.
    """
    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumns({"lang_docs": F.sum("docs").over(of_term), "lang_count": F.sum("count").over(of_term)})
    first = F.row_number().over(of_term.orderBy("source")) == 1
    counts = checkpointed(counts.where((F.col("term") == "") | (F.col("lang_docs") >= min_docs)).withColumn("first", first))

    real = F.col("term") != ""
    totals = counts.groupBy("lang", "source").agg(
        F.sum(F.when(real, F.col("count")).otherwise(0)).alias("total"),
        F.count(F.when(real, 1)).alias("own"), F.count(F.when(real & F.col("first"), 1)).alias("new"),
    )
    by_lang = Window.partitionBy("lang")
    sums = {"terms": F.sum("new"), "lang_total": F.sum("total"), "entries": F.sum("own")}
    totals = checkpointed(totals.withColumns({name: total.over(by_lang) for name, total in sums.items()}))
    missing = F.when(F.col("terms") > 0, _share("0", "total")).alias("share")
    shares = counts.where(real).join(totals, ["lang", "source"]).select(
        "lang", "source", "term", "count", _share("count", "total"), _share("lang_count", "lang_total").alias("lang_share")
    )
    return shares, totals.select("lang", "source", "terms", missing, "entries")


def block_differences(sources: np.ndarray, terms: np.ndarray, shares: np.ndarray, missing: np.ndarray, rows: Iterable[int]) -> Iterator[np.ndarray]:
    """For each source of ``rows`` the sums of differences to all sources over the terms of one block.

    An entry of the index is a source's number, a term's number and the share; ``missing`` has each source's
    share of a missing term. All sums are whole numbers below 2 ** 53, which floating point keeps exactly.
    """
    order, count = np.argsort(terms, kind="stable"), len(missing)
    sources, shares = sources[order], shares[order]
    _, starts, row_of, sizes = np.unique(terms[order], return_index=True, return_inverse=True, return_counts=True)
    own, by_source = np.bincount(sources, minlength=count), np.argsort(sources, kind="stable")
    places_of = np.split(by_source, np.cumsum(own)[:-1])
    for one in rows:
        places, apart = places_of[one], np.abs(missing[one] - missing)
        sums = (len(starts) - own[one] - own) * apart  # as if no term were in both
        sums += np.bincount(sources, np.abs(shares - missing[one]), count).astype(np.int64)
        mine = np.sort(shares[places])
        below, running = np.searchsorted(mine, missing), np.r_[0, np.cumsum(mine)]
        sums += running[-1] - 2 * running[below] + missing * (2 * below - len(mine))
        # The terms' rows of the index, one after the other, correct what was assumed of terms in both.
        found = sizes[row_of[places]]
        met = np.repeat(starts[row_of[places]] - np.cumsum(found) + found, found) + np.arange(found.sum())
        other, share = sources[met], np.repeat(shares[places], found)
        change = np.abs(share - shares[met]) - np.abs(share - missing[other]) - np.abs(missing[one] - shares[met]) + apart[other]
        yield sums + np.bincount(other, change, count).astype(np.int64)


def source_distances(shares: DataFrame, sources: DataFrame, entries: int = ENTRIES, rows: int = 1000) -> DataFrame:
    """Per ``lang``, ``source`` and ``other`` source of the language: ``value``, the sum of differences of all shares.

    A task takes about ``entries`` entries of a language's index and ``rows`` of its sources.
    """

    def compare(index: pa.Table, peers: pa.Table) -> pa.Table:
        names, numbers, terms = peers["source"].combine_chunks(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(index):
            numbers = pa.compute.index_in(index["source"], names).to_numpy()
            terms = index["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        mine = np.flatnonzero(peers["own"].to_numpy())
        found = block_differences(numbers, terms, index["share"].to_numpy(), peers["share"].fill_null(0).to_numpy(), mine)
        one, other = np.repeat(mine, len(names)), np.tile(np.arange(len(names)), len(mine))
        value = np.concatenate([np.zeros(0, np.int64), *found])
        pairs = one != other
        columns = [pa.repeat(peers["lang"][0], pairs.sum()), names.take(pa.array(one[pairs])), names.take(pa.array(other[pairs])), pa.array(value[pairs])]
        return pa.Table.from_arrays(columns, names=["lang", "source", "other", "value"])

    hashed = lambda name, parts: F.pmod(F.xxhash64(name), parts).cast("int")
    sizes = sources.groupBy("lang").agg(
        F.ceil((F.first("entries") + 1) / entries).cast("int").alias("blocks"), F.ceil(F.count("*") / rows).cast("int").alias("parts")
    )
    numbers = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    index = shares.select("lang", "source", "term", "share").join(sizes, "lang").withColumn("block", hashed("term", F.col("blocks")))
    index = index.withColumn("part", numbers("parts")).drop("blocks", "parts")
    peers = sources.join(sizes, "lang").withColumn("own_part", hashed("source", F.col("parts")))
    peers = peers.withColumn("block", numbers("blocks")).withColumn("part", numbers("parts"))
    peers = peers.select("lang", "source", "share", "block", "part", F.col("own_part") == F.col("part"))
    peers = peers.toDF("lang", "source", "share", "block", "part", "own")  # columns of their own, as both sides come from one table
    keys = ["lang", "block", "part"]
    sums = index.groupBy(*keys).cogroup(peers.groupBy(*keys)).applyInArrow(compare, "lang string, source string, other string, value long")
    return sums.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """What sets each source of a language apart: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks all other sources of the language by the difference of their shares, the furthest first; part
    ``term`` the ``top_terms`` that the source uses more than its language does. Ties are in order of the item. A null
    language, source or text counts as an empty one. Sources without common terms are at distance 0 from each other
    where their language has none. Repeated rows count each time; an empty table gives no rows.
    """
    shares, sources = term_shares(docs, min_docs)
    shares = checkpointed(shares)
    pairs = source_distances(shares, sources).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    more = shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(more.select("*", rank).where(F.col("rank") <= top_terms))


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of all documents, to find those whose words are unlike the rest."""
    return source_divergence(read_table(spark, data_dir, "documents"))
