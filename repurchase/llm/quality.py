"""Text quality by compression.

Two zstandard dictionaries are built from blocks of good and of bad labelled texts. A text
that shares habits with one side compresses better with its dictionary, so the difference
of both sizes, divided by the text's length, tells how it was written. A logistic curve
fitted on other labelled texts turns this into the chance that the text is good.

Texts are compressed in short blocks: in a long run the compressor would learn a text's own
habits and both dictionaries would stop mattering.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.llm.texts import checkpointed, id_and_text, map_batches, read_table

BLOCK = 256  # bytes compressed at once
DICTIONARY = 1 << 16  # bytes
SAMPLES = 16_000  # blocks that a dictionary is built from
DIFFERENCES = -0.03, 0.07  # beyond these, a larger difference tells no more
THRESHOLD = 0.3


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries of bad and good text, and the curve from size difference to score."""

    bad: bytes
    good: bytes
    intercept: float = 0.0
    slope: float = 0.0

    def __getstate__(self) -> dict:
        return {key: value for key, value in self.__dict__.items() if key != "_compressors"}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        def prepared(content: bytes) -> zstandard.ZstdCompressor:
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=3)
            return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)

        return [prepared(self.bad), prepared(self.good)]

    def difference(self, text: str) -> float:
        """Compressed size with bad less that with good text, for each byte; 0 for an empty text."""
        if not text:
            return 0.0
        blocks = _blocks(text)
        bad, good = (sum(len(c.compress(block)) for block in blocks) for c in self._compressors)
        return float(np.clip((bad - good) / sum(map(len, blocks)), *DIFFERENCES))

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """The chance that each text is good."""
        differences = np.array([self.difference(text or "") for text in texts], float)
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * differences, -30, 30)))


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY, sum(map(len, samples)) // 8), samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY:] or b"\n" * 8


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method on scaled values."""
    scale = x.std() or 1.0
    design, weights = np.stack([np.ones(len(x)), x / scale], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - chance) - ridge * weights
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1] / scale)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> CompressionClassifier:
    """Fit on at most ``max_rows`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1), chosen by a hash.

    Half of them build the dictionaries, half the curve, as a text would score too well with a
    dictionary that holds it. Without texts of both labels, every text gets the share of good ones.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    chosen = usable.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "quality").limit(max_rows)
    texts = checkpointed(id_and_text(docs).join(F.broadcast(chosen), "doc_id").where("text != ''"))
    for_curve = F.col("place") % 2 == 0

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(q, b) for q, t in zip(batch["quality"].to_pylist(), batch["text"].to_pylist()) for b in _blocks(t)]
            yield pa.RecordBatch.from_arrays([pa.array([q for q, _ in rows], pa.int32()), pa.array([b for _, b in rows], pa.binary())], ["quality", "block"])

    blocks = texts.where(~for_curve).select("text", F.col("quality").cast("int").alias("quality")).mapInArrow(cut, "quality int, block binary")
    samples = [
        [row["block"] for row in blocks.where(F.col("quality") == label).orderBy(F.xxhash64("block"), "block").limit(SAMPLES).collect()]
        for label in (0, 1)
    ]
    model = CompressionClassifier(*map(_dictionary, samples))

    def differences(batch: pa.RecordBatch) -> dict:
        return {"x": [model.difference(t) for t in batch["text"].to_pylist()], "y": batch["quality"]}

    measured = map_batches(texts.where(for_curve).select("text", "quality"), differences, "x double, y double").toPandas().sort_values(["x", "y"])
    if not all(samples) or measured["y"].nunique() < 2:
        good = texts.agg(F.avg("quality")).first()[0]
        good = min(max(0.5 if good is None else good, 1e-6), 1 - 1e-6)
        return CompressionClassifier(model.bad, model.good, float(np.log(good / (1 - good))))
    return CompressionClassifier(model.bad, model.good, *_logistic(measured["x"].to_numpy(), measured["y"].to_numpy()))


def held_out(doc_id: Column) -> Column:
    """The fifth of all ids that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, model: CompressionClassifier, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1: good).

    Null and empty texts get the curve's score at no difference. Repeated rows each get a row.
    """

    def score(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "score": model.scores(batch["text"].to_pylist())}

    scored = map_batches(id_and_text(docs), score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, model: CompressionClassifier, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``threshold`` or more."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch["text"].to_pylist()) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def fitted_classifier(spark: SparkSession, data_dir: str, docs: DataFrame) -> CompressionClassifier:
    """The classifier learnt from ``docs`` and the labels in ``data_dir`` that aren't held out."""
    labels = read_table(spark, data_dir, "labels")
    return fit_quality(docs, labels.where(~held_out(labels["doc_id"])))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality as people would label it, to leave out junk."""
    docs = read_table(spark, data_dir, "documents")
    return quality_scores(docs, fitted_classifier(spark, data_dir, docs))
