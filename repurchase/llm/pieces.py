"""Vocabulary of a SentencePiece byte-pair model and the rule for adjacent pieces.

Merging pairs in order of their scores gives every text one segmentation. It can
be told locally: a sequence of pieces is that segmentation exactly if each two
neighbours, merged alone, stay as they are. So the last piece of every prefix is
unique, which lets both the counting transducer and the Viterbi encoder read a
text from left to right without a merge queue.
"""

from __future__ import annotations

import os
import re
from functools import cache

from repurchase.llm.texts import Memo

SPACE = "▁"  # what the model writes for a space
UNKNOWN = ""  # stands for a character outside the vocabulary, spelled in byte pieces

#: Runs that no piece crosses: letters, or other characters but line breaks, with the spaces before them.
CHUNK = re.compile(rf"{SPACE}*(?:[^\W\d_²]+|(?:[^\w{SPACE}\n]|[\d_²])+)|{SPACE}+|\n")


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceModel:
    """Pieces, their ids and scores, from a byte-pair model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = proto.ModelProto.SentencePiece
        spec = model.normalizer_spec
        if model.trainer_spec.model_type != proto.TrainerSpec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError("needs a byte-pair model with byte fallback")
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("needs a model that keeps texts as they are, after one leading space")
        self.ids, self.scores, self.bytes = {}, {}, [b""] * len(model.pieces)
        self.byte_ids = [0] * 256
        for i, piece in enumerate(model.pieces):
            if piece.type == kinds.NORMAL:
                self.ids[piece.piece], self.scores[piece.piece] = i, piece.score
                self.bytes[i] = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == kinds.BYTE:
                self.byte_ids[value := int(piece.piece[1:-1], 16)] = i
                self.bytes[i] = bytes([value])
        if crossing := [piece for piece in self.ids if len(CHUNK.findall(piece)) > 1]:
            raise ValueError(f"texts can't be cut at words: the model has pieces such as {crossing[:20]}")
        self.prefixes = {piece[:n] for piece in self.ids for n in range(1, len(piece))}
        self.longest = max(map(len, self.ids))
        self.stays = Memo(lambda pair: self.merged(pair[0] + pair[1]) == list(pair))

    def chunks(self, text: str) -> list[str]:
        """``text`` as the model reads it, cut where no piece can cross."""
        return CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored pair merges first, the leftmost of equals."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can stand after ``before`` (UNKNOWN also at the start)."""
        return before == UNKNOWN or self.stays[before, piece]


@cache
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, read once in each process."""
    return PieceModel(path)
