"""What each stage of the corpus pipeline makes of its input."""

import os
import re
from collections import Counter

import corpus_pipeline
from repurchase.llm import mixing, piece_codec, pieces, simhash
from repurchase.llm.texts import read_table


def test_every_stage_takes_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, results = read_table(spark, folder, "documents").cache(), {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = stage(spark, docs, folder).cache()
        if name != "pieces":
            assert results[name].columns == docs.columns
            before, docs = docs, results[name]
            if name == "near_duplicates":
                groups = simhash.near_duplicate_groups(before)
                assert Counter(r["doc_id"] for r in docs.collect()) == Counter(r[0] for r in groups.select("component_id").distinct().collect())
            if name == "mixing":
                taken = {r["doc_id"]: r["taken"] / r["size"] for r in mixing.mix_table(before).collect() if r["taken"]}
                assert Counter(r["doc_id"] for r in docs.collect() if r["text"].strip()) == taken
    first = read_table(spark, folder, "documents")
    assert 0.5 < results["quality"].count() / first.count() < 1 and results["quality"].exceptAll(first).count() == 0
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert any(mail.search(r["text"]) for r in results["near_duplicates"].collect())
    assert not any(mail.search(r["text"]) for r in results["personal_data"].collect())
    decoded = piece_codec.decoded_pieces(results["pieces"], pieces.model_path()).collect()
    assert sorted(r["text"] for r in decoded) == sorted(r["text"] for r in results["mixing"].collect())
