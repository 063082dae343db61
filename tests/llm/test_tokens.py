"""Token counts, pieces and token files against the tokenizer libraries, on made-up texts."""

import random
import zlib

import numpy as np
import pytest

from repurchase.llm import piece_codec, pieces, token_counts, token_files

ODD = [
    None, "", " ", "a", "  two  spaces ", "tab\tand\nline\r\n", "▁marker ▁", "<s> </s> <unk> <0x0A> <|endoftext|>",
    "日本語" * 40, "🙂é́ ½5 x²", " " * 70 + "x" + " " * 33, "a" * 5000, "it's don't 'll", "\x1c\x1d a\xa0 b", "same", "same",
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    parts = ["th", "er", "in", "the", " ", "  ", "ing", "s", "\n", ".", "1", "é", "日", "T", "'"]
    return ODD + ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(2000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int")


@pytest.fixture(scope="module")
def library_ids(texts):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=pieces.model_path()).encode([t or "" for t in texts])


def test_counts_equal_the_library(docs, texts, library_ids):
    rows = token_counts.token_counts(docs, pieces.model_path(), limit=1000).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [len(ids) for ids in library_ids]
    assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in texts]
    assert [r["over_limit"] for r in rows] == [len(ids) > 1000 for ids in library_ids]


def test_counts_stay_right_when_states_are_forgotten(texts, library_ids):
    counter = token_counts.CountingTransducer(pieces.piece_model(pieces.model_path()), max_states=50)
    assert counter.count_texts([t or "" for t in texts]).tolist() == [len(ids) for ids in library_ids]


def test_ids_equal_the_library_and_decode_back(docs, texts, library_ids):
    encoded = piece_codec.encoded_pieces(docs, pieces.model_path())
    rows = encoded.orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == library_ids
    assert all(r["decodes_back"] == ("▁" not in (t or "")) for r, t in zip(rows, texts))
    decoded = piece_codec.decoded_pieces(encoded, pieces.model_path()).orderBy("doc_id").collect()
    assert [r["text"] for r in decoded] == [(t or "").replace("▁", " ") for t in texts]


def test_long_text_without_spaces_is_given_out_as_it_is_read():
    codec = piece_codec.codec(pieces.model_path())
    read = 0

    def chars():
        nonlocal read
        for char in "ation" * 2000:
            read += 1
            yield char

    ids = codec.stream(chars())
    next(ids)
    assert read < 100
    assert sum(1 for _ in ids) > 1000


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    folder = f"file://{tmp_path}/tokens"
    files = token_files.write_token_files(docs, token_files.tokenizer_path(), folder, length=64)
    rows = token_files.read_token_files(files, folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(token_files.tokenizer_path())
    ids = [x.ids + [0] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    assert [r["n_tokens"] for r in rows] == [len(x) for x in ids]
    assert [r["start"] for r in rows] == (np.cumsum([len(x) for x in ids]) - [len(x) for x in ids]).tolist()
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(np.array(x, "<u4")) for x in ids]
    first = files.orderBy("part").first()
    sequence, mask = token_files.SequenceFile(f"{tmp_path}/tokens/{first['file']}.tokens.arrow").sequence(1)
    assert sequence.tolist() == sum(ids, [])[64:128] and mask.all()


def test_empty_table(spark, docs, tmp_path):
    none = docs.limit(0)
    assert token_counts.token_counts(none, pieces.model_path()).count() == 0
    assert piece_codec.encoded_pieces(none, pieces.model_path()).count() == 0
    files = token_files.write_token_files(none, token_files.tokenizer_path(), str(tmp_path))
    assert token_files.read_token_files(files, str(tmp_path)).count() == 0
