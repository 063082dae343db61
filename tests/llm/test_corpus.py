"""Corpus operators against brute force, on rows made up for these tests."""

import random
import re
import textwrap
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh32_intdigest, xxh64_intdigest

from repurchase.llm import license_scan, mixing, neighbours, personal_data, quality, simhash, term_fingerprints
from repurchase.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string, fingerprint int"


def frame(spark, rows):
    return spark.createDataFrame([(i, text, source, "x", -1) for i, text, source in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(200)]
    texts += texts[:30] + [t + " more" for t in texts[:30]] + [None, "", " \n", "One two", "one TWO"]
    return [(i, t, draw.choice(["b", "a", "é", "zz", None])) for i, t in enumerate(texts)] + [(None, "no id", "a"), (5, texts[5], "b")]


def test_mix_takes_each_source_near_its_target(spark, rows):
    got = mixing.mix_table(frame(spark, rows)).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    weights = dict(zip(["a", "b", "zz", "é", None], (5, 2, 1, 5, 2)))
    fixed, left = {}, dict(weights)
    while True:  # share, stop those above three times their size, and share the rest again
        rest = sum(sizes.values()) - sum(fixed.values())
        targets = {s: rest * w / sum(left.values()) for s, w in left.items()}
        if not (over := [s for s in left if targets[s] > 3 * sizes[s]]):
            break
        fixed |= {s: 3 * sizes[s] for s in over}
        left = {s: w for s, w in left.items() if s not in over}
    wanted = {(round(t, 3), sizes[s]) for s, t in (fixed | targets).items()}
    assert {(round(r["target"], 3), r["source_size"]) for r in got} == wanted
    assert len(got) == len(rows) and all(r["taken"] in {n * r["size"] for n in range(4)} for r in got)
    for size, target in {(r["source_size"], r["target"]) for r in got}:
        assert abs(sum(r["taken"] for r in got if r["source_size"] == size) - target) <= 250
    taken = sum(r["taken"] // r["size"] for r in got if r["size"])
    assert mixing.mixed(frame(spark, rows)).where("trim(text) rlike '[a-z]'").count() == taken


def test_mix_interleaves_sources_by_weight(spark):
    docs = frame(spark, [(i, "word", "a" if i < 300 else "b") for i in range(600)])
    sent = {"a": 0, "b": 0}
    for row in mixing.mixed(docs).collect():
        sent[row["source"]] += 1
        assert abs(sent["a"] / 5 - sent["b"] / 2) <= 1
    assert sum(sent.values()) in (599, 600) and sent["a"] > 300


def test_near_duplicate_groups_equal_brute_force(spark, rows):
    got = simhash.near_duplicate_groups(frame(spark, rows)).collect()
    values = {int(r["fingerprint"], 16) for r in got}
    group = {v: v for v in values}
    for a in sorted(values):
        for b in values:
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {v: new if g == old else g for v, g in group.items()}
    ids = {}
    for r in got:
        ids.setdefault(group[int(r["fingerprint"], 16)], set()).add(r["doc_id"])
    assert all(r["component_id"] == min((i for i in ids[group[int(r["fingerprint"], 16)]] if i is not None), default=None) for r in got)
    kept = simhash.without_near_duplicates(frame(spark, rows))
    assert kept.where("doc_id is not null").count() == len({min(i - {None}) for i in ids.values() if i - {None}})
    assert kept.columns == ["doc_id", "text", "source", "size", "fingerprint"]


def test_no_text_without_a_near_copy_is_lost(spark):
    one, other = "one text that stands here for all to read", "another text that nobody else has ever had"
    rows = [(1, one, "a"), (7, one, "a"), (7, other, "b"), (None, other + " before", "c"), (None, other, "d"), (9, None, "e"), (9, "", "f"), (9, None, "e")]
    for order in (rows, rows[::-1], rows[2:] + rows[:2]):
        kept = simhash.without_near_duplicates(frame(spark, order)).collect()
        assert sorted((r["doc_id"], r["text"]) for r in kept if r["text"] and r["doc_id"]) == [(1, one), (7, other)]
        assert len(kept) == 4 and sum(not r["text"] for r in kept) == 1 and sum(r["doc_id"] is None for r in kept) == 1
    assert simhash.without_near_duplicates(frame(spark, rows).limit(0)).count() == 0


def test_mix_ends_each_source_as_near_its_target_as_documents_allow(spark):
    # One long document at the end of a source's order is taken only if that brings the source nearer its target.
    draw = random.Random(6)
    docs = [(i, "w " * (400 if i % 50 == 0 else draw.randint(0, 9)), "abc"[i % 7 % 3]) for i in range(700)]
    got = mixing.mix_table(frame(spark, docs)).collect()
    for target in {r["target"] for r in got}:
        taken = sum(r["taken"] for r in got if r["target"] == target)
        assert abs(taken - target) <= 200


def test_large_groups_are_linked_like_small_ones(spark):
    draw = random.Random(3)
    centre = draw.getrandbits(63)
    values = {centre ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for _ in range(150)} | {draw.getrandbits(63) for _ in range(50)}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for bits in (1, 2, 3):
        found = [set(map(tuple, connected_components(simhash.close_pairs(table, bits, largest_group=n)).collect())) for n in (1000, 1)]
        assert found[0] == found[1]


def test_licenses_are_found_in_any_spelling(spark):
    known = license_scan.known_licenses(spark)
    mit = known.where("license = 'MIT'").orderBy("text").collect()[0]["text"]
    texts = ["Copyright (c) 2020 Jo\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence"), "some text\nReleased under the MIT Licence\nmore", mit + " but", None, ""]
    got = license_scan.license_scan(frame(spark, [(i, t, None) for i, t in enumerate(texts)]), known).orderBy("doc_id").collect()
    assert [r["license"] for r in got] == ["MIT", None, None, None, None]
    assert got[1]["notices"] == ["MIT"] and not got[3]["notices"]


def test_reserved_rights_are_a_notice(spark):
    texts = ["some text\nAll rights reserved.\nmore", "some text\nmore", "All Rights Reserved", "© 2020 Jo. All rights reserved.\nsome text", "Copyright 2020 Jo"]
    got = license_scan.license_scan(frame(spark, [(i, t, None) for i, t in enumerate(texts)]), license_scan.known_licenses(spark)).orderBy("doc_id").collect()
    assert [r["notices"] for r in got] == [["All-Rights-Reserved"], [], ["All-Rights-Reserved"], ["All-Rights-Reserved"], []]
    assert got[0]["digest"] == got[1]["digest"] and got[2]["digest"] is None


def test_long_licenses_are_found_however_their_lines_break(spark):
    known = license_scan.known_licenses(spark)
    longest = {}
    for r in known.collect():
        longest[r["license"]] = max(longest.get(r["license"], ""), r["text"], key=len)
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    texts = [(name, longest[name]) for name in names]
    for width in (50, 66, 100, 10_000):
        wrapped = lambda part: part if re.search("(?im)^\\W*copyright (\\(c|\\[)", part) else textwrap.fill(part, width, break_on_hyphens=False, break_long_words=False)
        texts += [(name, "\n\n".join(map(wrapped, longest[name].split("\n\n")))) for name in names]
    texts += [("GPL-2.0", re.sub("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307", longest["GPL-2.0"]))]
    texts += [(name, longest[name].split("END OF TERMS")[0]) for name in ("Apache-2.0", "GPL-3.0")]
    texts += [(None, longest["GPL-3.0"] + "\nand more")]
    got = license_scan.license_scan(frame(spark, [(i, t, None) for i, (_, t) in enumerate(texts)]), known).orderBy("doc_id").collect()
    assert [r["license"] for r in got] == [name for name, _ in texts]


def test_quality_scores_tell_held_out_junk(spark):
    draw = random.Random(2)
    good = lambda: " ".join("".join(draw.choices(["ta", "ri", "so", "len"], k=3)) for _ in range(150)).capitalize() + "."
    bad = lambda: " ".join("".join(draw.choices("$%&!#X", k=6)) for _ in range(150))
    docs = frame(spark, [(i, bad() if i % 4 == 0 else good(), None) for i in range(400)])
    labels = spark.range(400).selectExpr("id as doc_id", "cast(id % 4 != 0 as int) as quality")
    model = quality.fit_quality(docs, labels.where(~quality.held_out(labels["doc_id"])))
    held = quality.quality_scores(docs, model).where("held_out").collect()
    assert held and all(r["predicted"] == (r["doc_id"] % 4 != 0) for r in held)
    assert quality.good_documents(docs, model).count() == 300
    odd = frame(spark, [(1, None, None), (None, "", None)])
    assert len({r["score"] for r in quality.quality_scores(odd, model).collect()}) == 1
    alone = quality.fit_quality(docs, labels.limit(0))
    assert {r["score"] for r in quality.quality_scores(odd, alone).collect()} == {0.5}


def test_usual_formats_equal_their_patterns():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")

    def passes(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == 1:
            return all(int(part) <= 255 for part in text.split("."))
        if kind == 2:
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    draw = random.Random(4)
    parts = ["1", "2", "25", "4111111111111111", ".", " ", "-", "+", "(", "@", "a", "b.c", "é", "@x.y", "\n", "٣"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        wanted = sorted((m.start(), kind, m.end()) for kind, p in enumerate(patterns) for m in re.finditer(p, text) if passes(kind, m[0]))
        assert [tuple(s) for s in personal_data.base_spans(text)] == wanted


def test_personal_data_is_redacted_and_plain_text_left(spark):
    # Made-up addresses and credentials.
    texts = ["write jo.doe@mail.example.com or call (246) 555-1219 now", "password=5ad0749aeeb4fff3e7", "On 2021-12-27 we sold 1 000 000 items", None, ""]
    clean = personal_data.redacted(frame(spark, [(i, t, None) for i, t in enumerate(texts)]), personal_data.span_model()).orderBy("doc_id").collect()
    assert [r["text"] for r in clean] == ["write [EMAIL] or call [NUMBER] now", "password=[SECRET]", texts[2], None, ""]
    spans = personal_data.personal_spans(frame(spark, [(1, texts[0], None)]), personal_data.span_model()).first()
    assert spans["n_email"] == 1 and spans["base_sha256"] == sha256(b"email:6:29").hexdigest()
    assert spans["spans"].startswith("email:6:29,number:")


def test_values_after_credential_words_are_redacted():
    # Made-up credentials.
    token = "".join(random.Random(6).choices("ABCDEFGHabcdefgh0123456789", k=300))
    texts = {
        "password=hunter2": "password=[SECRET]", "login with pwd: correcthorse today": "login with pwd: [SECRET] today",
        '{"password": "blue-Door!"}': '{"password": "[SECRET]"}', "PASSWORD = 'open the gate'": "PASSWORD = '[SECRET]'",
        f"session token={token}": "session token=[SECRET]", f"it was {token} then": "it was [SECRET] then",
        "secret token:  blue-door": "secret token:  [SECRET]", 'password="hunter2': 'password="[SECRET]',
        "the secret garden has a token gate": None, "your password is wrong again": None, "They pass the old mill": None, "compass: north": None,
    }
    model = personal_data.span_model()
    assert {t: personal_data.redact(t, model.spans(t)) for t in texts} == {t: clean or t for t, clean in texts.items()}


def test_tokens_accounts_and_machines_are_found_whole():
    # Made-up credentials, accounts with right check digits, and addresses, in sentences of this test.
    draw, model = random.Random(11), personal_data.span_model()
    pick = lambda chars, n: "".join(draw.choices(chars, k=n))
    mixed, hexed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "0123456789abcdef"

    def account():
        number = pick("0123456789", 18)  # D is 13 and E is 14
        whole = f"DE{98 - int(number + '131400') % 97:02}{number}"
        return draw.choice([whole, " ".join(textwrap.wrap(whole, 4))])

    private = {
        "SECRET": lambda: draw.choice(["ghp_", "glpat-", "sk-"]) + pick(mixed, 36),
        "ACCOUNT": account,
        "MACHINE": lambda: ":".join(pick(hexed, 4) for _ in range(8)),
    }
    public = [lambda: pick(hexed, 40), lambda: pick(hexed, 64), lambda: "3.10.12-beta", lambda: "12:30:45", lambda: "-".join(pick(hexed, n) for n in (8, 4, 4, 4, 12)), lambda: "std::vector"]
    for kind, make in private.items():
        texts = [f"Yesterday {make()} was seen by all of us" for _ in range(200)]
        wanted = f"Yesterday [{kind}] was seen by all of us"
        assert sum(personal_data.redact(t, model.spans(t)) == wanted for t in texts) >= 195
    texts = [f"Yesterday {make()} was seen by all of us" for make in public for _ in range(100)]
    assert sum(personal_data.redact(t, model.spans(t)) != t for t in texts) <= 6


def _brute_fingerprint(text, lexicon):
    words = set(re.findall(r"\w+", text.lower()))
    hashes = sorted(xxh64_intdigest(w) for w in (words & lexicon or words))
    own = []
    for factor, halvings in zip(term_fingerprints._FACTORS.tolist(), term_fingerprints.HALVINGS):
        members = [h for h in hashes if halvings == 0 or h * factor % 2**64 < 2 ** (64 - halvings)]
        own.append(max(1, xxh32_intdigest(b"".join(h.to_bytes(8, "little") for h in members))) if members else 0)
    return own


def test_fingerprints_equal_brute_force(spark, rows):
    rows = [(i, t, None) for i, t in {i: t for i, t, _ in rows if i is not None}.items()]
    rows += [(900, " ".join(f"w{i}" for i in range(10_000)), None), (901, "x" * 100_000, None)]
    docs = frame(spark, rows)
    got = {r["doc_id"]: r for r in term_fingerprints.fingerprint_stability(docs, term_fingerprints.lexicon(docs)).collect()}
    texts = {i: t or "" for i, t, _ in rows}
    found = Counter(w for t in texts.values() for w in set(re.findall(r"\w+", t.lower())))
    lexicon = {w for w, n in found.items() if 2 <= n <= 0.2 * len(texts)}
    order = sorted(texts, reverse=True)
    assert got.keys() == texts.keys()
    for i, following in zip(order, order[1:] + order[:1]):
        text, half = texts[i], len(texts[i]) // 2
        changed = text[: len(text) - half] + texts[following][:half]
        own, edited, other = (_brute_fingerprint(t, lexicon) for t in (text, changed, texts[following]))
        alike = lambda a, b: sum(x == y != 0 for x, y in zip(a, b)) / sum(x + y > 0 for x, y in zip(a, b)) if any(a + b) else 1
        assert got[i]["n_chars"] == len(text) and got[i]["edited_sha256"] == sha256(changed.encode()).hexdigest()
        for name, wanted in (("fingerprint", own), ("edited_fingerprint", edited)):
            assert got[i][name] == "".join(f"{h:08x}" for h in wanted)
        assert got[i]["near_edited"] == pytest.approx(alike(own, edited)) and got[i]["near_next"] == pytest.approx(alike(own, other))


def test_fingerprints_with_repeated_and_missing_ids(spark, rows):
    docs = frame(spark, rows)
    got = term_fingerprints.fingerprint_stability(docs, term_fingerprints.lexicon(docs)).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(i for i, _, _ in rows)
    alone = term_fingerprints.fingerprint_stability(docs.limit(1), np.zeros(0, np.int64)).first()
    assert alone["near_next"] == 1.0


def test_fingerprints_tell_edited_texts_from_others(spark, sf01):
    got = term_fingerprints.run_fingerprint_stability(spark, sf01).selectExpr("avg(cast(near_edited > near_next as int)) share").first()
    assert got["share"] > 0.9


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(1500, 8)).round(3)
    vectors[100:200] = vectors[0]  # a group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 8), (2100, [float("nan")] * 8), (7, vectors[7].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    single = vectors.astype(np.float32).astype(float)
    unit = single / np.linalg.norm(single, axis=1, keepdims=True)
    near = (unit @ unit.T).round(12)
    np.fill_diagonal(near, -2)
    wanted = {i: np.lexsort((np.arange(1500), -near[i]))[:5].tolist() for i in range(0, 1500, 50)}
    assert got.keys() == wanted.keys()
    assert sum(len(set(got[i]) & set(wanted[i])) for i in wanted) >= 0.9 * 5 * len(wanted)
    assert got[100] == [0, 101, 102, 103, 104]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_neighbours_are_found_among_thousands_of_lists(spark):
    vectors = np.random.default_rng(5).normal(size=(20_000, 24))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(20_000), "embedding": list(vectors)}))
    centroids = neighbours.fit_centroids(table, per_list=5)
    assert len(centroids.vectors) > 3000
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), centroids=centroids).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit[::100] @ unit.T
    near[np.arange(200), np.arange(0, 20_000, 100)] = -2
    wanted = {(100 * i, j) for i, row in enumerate(near) for j in np.argsort(-row)[:5].tolist()}
    assert len(wanted & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(wanted)


def test_empty_tables(spark):
    none = frame(spark, [])
    assert mixing.mix_table(none).count() == 0 and mixing.mixed(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert license_scan.license_scan(none, license_scan.known_licenses(spark)).count() == 0
    assert term_fingerprints.fingerprint_stability(none, term_fingerprints.lexicon(none)).count() == 0
    assert personal_data.personal_spans(none, personal_data.span_model()).count() == 0
