"""Token counts of whole texts by a deterministic transducer compiled from a
SentencePiece byte-pair model.

The transducer reads characters. Its state holds, for each place at which a piece
may still be open, the text since then, the piece before it and the tokens counted
since; each transition carries the number of tokens that it adds to the count, which
can be negative where a longer piece replaces shorter ones. States are compiled when
first met, as matchers of regular expressions do, and forgotten past a fixed number.

Texts are cut into chunks that no piece crosses. A chunk's map from entry state to
exit state and count is then the same for all entry states, so that maps compose by
adding: one prefix sum over all chunks of a batch gives every document's count.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from repurchase.llm.pieces import UNKNOWN, PieceModel, model_path, piece_model
from repurchase.llm.texts import Memo, id_and_text, map_batches, read_table

START = ((UNKNOWN, UNKNOWN, 0),)


class CountingTransducer:
    """Counts a text's tokens by reading it once from left to right."""

    def __init__(self, model: PieceModel, max_states: int = 100_000):
        self.model, self.max_states = model, max_states
        self.numbers, self.states, self.moves = {}, [], []
        self.chunk_counts = Memo(self.count)
        self._number(START)

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    def _compile(self, state: tuple, char: str) -> tuple[tuple, int]:
        """The state after ``char`` and the tokens that this transition adds."""
        model, last, added = self.model, None, len(char.encode("utf-8", "replace"))
        grown = []
        for opened, before, since in state:
            piece = opened + char
            if last is None and piece in model.ids and model.follows(before, piece):
                last, added = piece, 1 - since
            if piece in model.prefixes:
                grown.append((piece, before, since))
        still_open = [(piece, before, since + added) for piece, before, since in grown]
        return (*still_open, (UNKNOWN, last or UNKNOWN, 0)), added

    def count(self, text: str) -> int:
        """Tokens of ``text``, which is read as it is, without a leading space."""
        if len(self.states) > self.max_states:
            self.numbers, self.states, self.moves = {}, [], []
            self._number(START)
        moves, at, total = self.moves, 0, 0
        for char in text:
            move = moves[at].get(char)
            if move is None:
                state, added = self._compile(self.states[at], char)
                move = moves[at][char] = self._number(state), added
            at = move[0]
            total += move[1]
        return total

    def count_texts(self, texts: list[str]) -> np.ndarray:
        """Token count of each text: a prefix sum over the counts of all chunks."""
        counts, ends = [0], []
        for text in texts:
            counts.extend(map(self.chunk_counts.__getitem__, self.model.chunks(text)))
            ends.append(len(counts) - 1)
        return np.diff(np.cumsum(counts)[ends], prepend=0) if ends else np.zeros(0, np.int64)


@cache
def transducer(path: str) -> CountingTransducer:
    """The transducer of the model at ``path``, kept by each worker process."""
    return CountingTransducer(piece_model(path))


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts equal those of the sentencepiece library without begin and end tokens. A
    null or empty text has none; repeated rows each get a row; an empty table gives none.
    ``model_file`` must be readable at this path on every executor.
    """

    def count(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text")
        tokens = transducer(model_file).count_texts(texts.to_pylist())
        return {
            "doc_id": batch.column("doc_id"),
            "n_bytes": pc.binary_length(texts),
            "n_tokens": tokens,
            "over_limit": tokens > limit,
        }

    return map_batches(id_and_text(docs), count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, to budget training runs and find texts over the context length."""
    return token_counts(read_table(spark, data_dir, "documents"), model_path())
