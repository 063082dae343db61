"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in a shuffled order. A document's virtual finish time is
the number of words that its source has sent up to it, divided by the source's weight; a
source that is through starts again, up to ``max_repeats`` times. The mix is the queue of
all documents by finish time. It is cut off at the time when it reaches the size of the whole
corpus, each source's last document going to the side that brings the source nearer its target.

A place in the shuffled order is a hash of the document's id, so what the mix takes can be
told from one threshold for each source and repeat, and when a document finishes from the
words that its source sends before each of a fixed number of places. Both tables are small, so
texts cross the network only once, to put the mix itself in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repurchase.llm.texts import broadcast_if_small, checkpointed, read_table

WEIGHTS = (5, 2, 1)
SLICES = 1 << 10  # of each source's order
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _keyed(docs: DataFrame) -> list[Column]:
    """A source key that sorts null last, and the place in the source's shuffled order."""
    key = F.coalesce(F.concat(F.lit("0"), docs["source"]), F.lit("1"))
    return [key.alias("source_key"), F.xxhash64(docs["doc_id"], F.lit("mix")).alias("place")]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """Per ``source_key`` of ``sizes`` (with ``size``): ``source_size``, ``weight``, ``target`` and ``level``.

    Sources in code-point order, null last, weigh ``weights`` in turn. They share the size of
    all sources by weight; none gets more than ``max_repeats`` times its own, and what is over
    goes to the others by weight. ``level`` is the words for each unit of weight at which all
    is given out: the largest of the levels at which the first 0, 1, 2 ... sources to run dry are.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    everything, dry = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("dry_at", "source_key")
    most = F.col("source_size") * max_repeats
    gone = F.coalesce(F.sum(most).over(dry.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(dry.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sources.withColumn("weight", weight)
        .withColumn("dry_at", most / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - gone) / left)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(most.cast("double"), F.col("weight") * F.col("level")))
        .select("source_key", "source_size", "weight", "target", "level")
    )


def _slice(place: Column) -> Column:
    return F.shiftright(place, 54)  # SLICES in the order of places


def slice_sums(sizes: DataFrame) -> DataFrame:
    """Per ``source_key`` and ``slice`` of its order: ``words`` in it and the source's words ``before`` it."""
    earlier = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sizes.groupBy("source_key", _slice(F.col("place")).alias("slice")).agg(F.sum("size").alias("words"))
    return sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))


def mix_thresholds(sizes: DataFrame, slices: DataFrame, targets: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Per ``source_key``: ``last_places``, the last place that each pass of the source gets into the mix.

    ``sizes`` has ``source_key``, ``place`` and ``size``. A pass that doesn't get in has null. A document is in
    if its source is nearer the target with it. The end of a pass is looked for in the slice where it must be,
    then in one of SLICES parts of that slice, so that only a millionth of a source's documents are put in order.
    """
    keys = ["source_key", "pass", "left"]
    last_of = lambda parts, name: parts.where("before < left").groupBy(*keys).agg(F.max(F.struct(name, "before")).alias("at")).select(*keys, "at.*")
    passes = targets.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    passes = passes.select("source_key", "pass", (F.col("target") - F.col("source_size") * F.col("pass")).alias("left"))
    coarse = checkpointed(last_of(slices.join(passes, "source_key"), "slice"))

    placed = sizes.withColumns({"slice": _slice(F.col("place")), "part": F.shiftright("place", 44)})
    parts = placed.join(broadcast_if_small(coarse), ["source_key", "slice"]).groupBy(*keys, "before", "part").agg(F.sum("size").alias("words"))
    earlier = F.sum("words").over(Window.partitionBy("source_key", "pass").orderBy("part")) - F.col("words")
    fine = checkpointed(last_of(parts.withColumn("before", F.col("before") + earlier), "part"))

    rows = placed.join(broadcast_if_small(fine), ["source_key", "part"]).groupBy(*keys, "before", "part", "place").agg(F.sum("size").alias("size"))
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("source_key", "pass").orderBy("place")) - F.col("size") / 2
    ends = rows.withColumn("taken", middle <= F.col("left")).groupBy("source_key", "pass", "before", "part").agg(F.max(F.when(F.col("taken"), F.col("place"))).alias("last"))
    last = F.coalesce("last", F.when(F.col("before") > 0, F.shiftleft("part", 44) - 1))  # if none is taken, all before the part are
    return ends.groupBy("source_key").agg(F.array(*[F.max(F.when(F.col("pass") == n, last)) for n in range(max_repeats)]).alias("last_places"))


def _repeats() -> Column:
    """How often the mix takes a document at ``place``."""
    return F.coalesce(F.size(F.filter("last_places", lambda last: F.col("place") <= last)), F.lit(0))


def _thresholds(docs: DataFrame, weights: tuple[int, ...], max_repeats: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes of all documents, sums of slices, and per source its target and thresholds."""
    sizes = checkpointed(docs.select("doc_id", *_keyed(docs), word_count(docs["text"]).alias("size")))
    targets = checkpointed(source_targets(sizes, weights, max_repeats))
    slices = checkpointed(slice_sums(sizes))
    return sizes, slices, checkpointed(targets.join(mix_thresholds(sizes, slices, targets, max_repeats), "source_key", "left"))


def mix_table(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words.

    A null or empty text has size 0 and takes no room. Documents without a source form one
    source. Rows with one ``doc_id`` are taken or left together; the order depends on ids
    alone, so reruns agree. An empty table gives an empty mix.
    """
    sizes, _, sources = _thresholds(docs, weights, max_repeats)
    return sizes.join(broadcast_if_small(sources), "source_key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _repeats()).alias("taken")
    )


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """The mix itself in order of finish times: rows of ``docs`` with all their columns, each as often as the mix takes it.

    Within a slice of its source's order a document's time follows from its place, as if words were spread evenly.
    Nulls, repeated rows and empty tables are dealt with as in ``mix_table``; ties are in order of source and place.
    """
    _, slices, sources = _thresholds(docs, weights, max_repeats)
    keyed = docs.select(F.struct("*").alias("row"), *_keyed(docs)).join(broadcast_if_small(sources), "source_key")
    keyed = keyed.where(_repeats() > 0).withColumn("slice", _slice(F.col("place")))  # the rest isn't shuffled
    share = (F.col("place") - F.shiftleft("slice", 54)) / float(1 << 54)
    finish = (F.col("before") + F.col("words") * share) / F.col("weight")
    timed = keyed.join(broadcast_if_small(slices), ["source_key", "slice"]).withColumn("finish", finish)
    pass_time = F.col("source_size") / F.col("weight")
    finishes = F.transform("last_places", lambda last, n: F.when(F.col("place") <= last, F.col("finish") + pass_time * n))
    taken = timed.select("row", "source_key", "place", F.explode(F.array_compact(finishes)).alias("finish"))
    return taken.orderBy("finish", "source_key", "place").select("row.*")


def run_mix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes of each when sources are weighted 5, 2, 1 in turn."""
    return mix_table(read_table(spark, data_dir, "documents"))
