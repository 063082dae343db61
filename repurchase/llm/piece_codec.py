"""SentencePiece ids of whole texts and the texts they decode to, by streaming Viterbi.

Reading a text from left to right, the encoder keeps for every boundary the piece
that ends there on the best path, with a pointer to the boundary before it. Under a
byte-pair model a path may only go on with pieces that can stand beside each other,
which leaves one path to each boundary. As no piece is longer than ``longest``, only
boundaries of that window can still be extended. Once their paths all go back to one
boundary, the ids before it are final: they are given out and forgotten, so memory
does not depend on a text's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from repurchase.llm.pieces import UNKNOWN, PieceModel, model_path, piece_model
from repurchase.llm.texts import Memo, id_and_text, map_batches, read_table


class PieceCodec:
    """Encodes and decodes texts exactly as the sentencepiece library does."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.tree: dict = {}  # pieces by their characters; a node holds the piece that ends there under ""
        for piece in model.ids:
            node = self.tree
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = piece
        self.chunk_ids = Memo(lambda chunk: np.fromiter(self.stream(chunk), np.int32).tobytes(), limit=400_000)

    def _ids(self, piece: str, char: str) -> list[int]:
        return [self.model.ids[piece]] if piece else [self.model.byte_ids[b] for b in char.encode("utf-8", "replace")]

    def stream(self, chars: Iterable[str]) -> Iterator[int]:
        """Ids of the text that ``chars`` spell, given out as soon as they are final."""
        tree, stays, window = self.tree, self.model.stays, self.model.longest
        best = {0: (0, UNKNOWN, "")}  # boundary: the one before it, the piece between, its last character
        opened: list[tuple[int, dict]] = []  # places from which a piece may still grow, with the node reached since
        done = at = 0
        for at, char in enumerate(chars, 1):
            opened.append((at - 1, tree))
            grown, step = [], None
            for start, node in opened:
                if (node := node.get(char)) is None:
                    continue
                grown.append((start, node))
                if step is None and (piece := node.get("")) and ((before := best[start][1]) == UNKNOWN or stays[before, piece]):
                    step = start, piece, char
            best[at], opened = step or (at - 1, UNKNOWN, char), grown
            if at - done >= 2 * window:
                ends = {at, *(start for start, _ in opened)}
                while len(ends) > 1:  # all surviving paths, followed back until they meet
                    ends.add(best[last := max(ends)][0])
                    ends.remove(last)
                meet = ends.pop()
                yield from self._path(best, done, meet)
                for boundary in range(done, meet):
                    del best[boundary]
                done = meet
        yield from self._path(best, done, at)

    def _path(self, best: dict, start: int, end: int) -> list[int]:
        steps = []
        while end > start:
            before, piece, char = best[end]
            steps.append((piece, char))
            end = before
        return [i for piece, char in reversed(steps) for i in self._ids(piece, char)]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers; words met before are looked up."""
        return b"".join(map(self.chunk_ids.__getitem__, self.model.chunks(text)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` spell, without the leading space that encoding adds."""
        return b"".join(map(self.model.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


@cache
def codec(path: str) -> PieceCodec:
    """The codec of the model at ``path``, kept by each worker process."""
    return PieceCodec(piece_model(path))


def encoded_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``ids`` (array of int), ``n_ids`` and ``decodes_back``.

    ``decodes_back`` is false where decoding gives another text: the model writes the
    character U+2581 and a space alike. A null or empty text has no ids and decodes back
    to an empty one; repeated rows each get a row; an empty table gives none.
    """

    def encode(batch: pa.RecordBatch) -> dict:
        own, spelled, same = codec(model_file), [], []
        for text in batch.column("text").to_pylist():
            spelled.append(ids := own.encode(text))
            same.append(own.decode(np.frombuffer(ids, np.int32).tolist()) == text)
        sizes = np.array([len(ids) // 4 for ids in spelled], np.int64)
        starts = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return {
            "doc_id": batch.column("doc_id"),
            "ids": pa.ListArray.from_arrays(starts, pa.array(np.frombuffer(b"".join(spelled), np.int32))),
            "n_ids": sizes,
            "decodes_back": same,
        }

    return map_batches(id_and_text(docs), encode, "doc_id long, ids array<int>, n_ids long, decodes_back boolean")


def decoded_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` that each row's ``ids`` spell; null ids give an empty text."""

    def decode(batch: pa.RecordBatch) -> dict:
        own = codec(model_file)
        return {"doc_id": batch.column("doc_id"), "text": [own.decode(ids or []) for ids in batch.column("ids").to_pylist()]}

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id long, text string")


def run_encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them again."""
    return encoded_pieces(read_table(spark, data_dir, "documents"), model_path())
