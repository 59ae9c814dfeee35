"""Each text operator against a plain version of itself, on small made-up rows with odd cases."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitflow.llm.bpe import decode_ids, encode_texts
from transitflow.llm.decontamination import PassageIndex, find_benchmark_copies
from transitflow.llm.language import fit_language_model, predict_languages
from transitflow.llm.licenses import TEMPLATES, scan_licenses
from transitflow.llm.near_duplicates import near_duplicates, pairs_around, shared_by_texts
from transitflow.llm.personal_data import find_formats, find_personal_data, redact
from transitflow.llm.quality_model import fit_quality_model, with_statistics
from transitflow.llm.quality_rules import judge_measured, text_measures
from transitflow.llm.shared_passages import remove_shared_passages

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "word " * 3000), (6, "same text here"), (7, "same text here")]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(vocabulary)}" for _ in range(words))


def test_encoding_equals_the_tokenizers_library(rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, (8, "It's  a <|endoftext|> test, naïve 日本語 🙂\n\n 123"), (9, "a" * 3000)]
    encoded = encode_texts(rows(texts), path)
    found = {r["doc_id"]: r for r in encoded.collect()}
    library = Tokenizer.from_file(path)
    for key, text in texts:
        assert np.frombuffer(found[key]["ids"], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert {r["doc_id"]: r["text"] for r in decode_ids(encoded, path).collect()} == {k: t or "" for k, t in texts}


def test_language_model_tells_held_out_texts_apart(spark):
    sounds = {"aa": "lo mi ra to ne", "bb": "krz sch pft ung ach"}  # two made-up languages
    make = lambda name, k: " ".join("".join(random.Random(k * 9 + j).choices(sounds[name].split(), k=2)) for j in range(30))
    docs = spark.createDataFrame([(k, make(name, k), name) for k in range(80) for name in sounds], "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 60"))
    found = predict_languages(docs.where("doc_id >= 60").select("doc_id", "text", "lang"), model)
    assert found.where("score < 0 or score > 1").count() == 0
    assert found.groupBy("lang_pred").count().count() == 2
    odd = {r["doc_id"]: r["lang_pred"] for r in predict_languages(spark.createDataFrame([(1, None), (2, "123 !")], "doc_id long, text string"), model).collect()}
    assert odd == {1: "und", 2: "und"}


def test_rules_count_as_stated_and_reject_noise(rows):
    noisy = " ".join(f"w{k}%%%" for k in range(200))
    texts = [*ODD, (8, "a b c x\na b c x\n# $"), *[(100 + k, prose(k, 120, 5000)) for k in range(40)], *[(200 + k, noisy + prose(k, 3)) for k in range(8)]]
    found = {r["doc_id"]: r for r in judge_measured(text_measures(rows(texts))).collect()}
    assert (found[8]["n_words"], found[8]["word_chars"], found[8]["n_symbols"], found[8]["n_dup_lines"], found[8]["n_repeat_words"]) == (10, 10, 2, 1, 8)
    assert found[5]["base_failed"] and found[1]["base_failed"] and not found[1]["kept"]
    assert all(found[100 + k]["kept"] for k in range(40))
    assert not any(found[200 + k]["kept"] for k in range(8))


def test_quality_model_learns_from_positives_and_unlabelled(spark, rows):
    docs = rows([(k, prose(k, 80, 5000) if k % 4 else " ".join(f"w{j}$$$" for j in range(80))) for k in range(400)])
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 400, 3)], "doc_id long, quality int")
    statistics = with_statistics(docs)
    model = fit_quality_model(statistics, labels)
    wrong = statistics.withColumn("s", model.score()).where((F.col("s") >= 0.5) != (F.col("doc_id") % 4 > 0)).count()
    assert wrong <= 8


def test_personal_data_is_found_in_place_and_hidden(rows):
    # Made-up addresses and numbers.
    text = "é write a.b@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111 at 10.0.0.256 and 10.0.0.25"
    found = find_personal_data(rows([*ODD, (8, text), (8, text)])).where("doc_id = 8")
    spans = found.first()["spans"]
    assert found.count() == 2
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in spans] == [
        ("email", "a.b@mail.example.com"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25"),
    ]
    hidden = found.select(redact(F.lit(text), F.col("spans")).alias("t")).first()["t"]
    assert hidden == "é write <email> or <phone>, card <card> at 10.0.0.256 and <ip>"


def test_edited_benchmark_passages_are_found(spark, rows):
    passage = prose(1, 40)
    edited = passage.replace("w1", "v1", 2)
    docs = rows([*ODD, (8, prose(2, 200) + " " + passage + " " + prose(3, 50)), (9, edited + " end"), (10, prose(4, 300))])
    items = spark.createDataFrame([(7, passage), (8, None), (9, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_benchmark_copies(docs, items).collect()}
    assert set(found) == {(8, 7), (9, 7)} and found[8, 7] == 0 and found[9, 7] > 0


def test_identifiers_in_groups_are_learned_whole(rows):
    # Made-up addresses and numbers.
    known = [(k, f"please call +1 555 010 99{k} or +1 555 010 88{k} today") for k in range(10, 30)]
    texts = {
        1: ("please call (555) 010 9999", "please call <learned>"),
        2: ("please call 555 - 010 9999 or 010 8888 today", "please call <learned> or <learned> today"),
        3: ("please call 555 0100 / a.b@mail.example.com now", "please call <learned> <email> now"),
        4: ("we saw 12 of 30 birds", "we saw 12 of 30 birds"),
    }
    docs = rows(known + [(k, text) for k, (text, _) in texts.items()])
    found = find_personal_data(docs).where("doc_id < 10").join(docs, "doc_id").select("doc_id", redact(F.col("text"), F.col("spans")).alias("t"))
    assert {r["doc_id"]: r["t"] for r in found.collect()} == {k: hidden for k, (_, hidden) in texts.items()}


def test_passages_are_found_in_texts_that_begin_or_end_inside_them():
    passage = prose(1, 60)[:200]
    index = PassageIndex.build([(7, passage)], 0.08)
    parts = [passage[k:] for k in range(17)] + [passage[: 200 - k] for k in range(17)]
    parts = [p for p in parts if p == p.strip()]
    for texts in (parts, [x for p in parts for x in (prose(2, 90), p)]):  # alone and behind other texts
        assert {texts[found[0]] for found in index.search(texts)} == set(parts)
    assert all(index.search([p]) for p in parts)


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(rows, words, percent):
    texts = list(ODD)
    for group in range(6):
        base = prose(group, 60 + 40 * group).split()
        for copy in range(12):
            changed, chosen = list(base), random.Random(group * 100 + copy)
            for _ in range(chosen.randrange(6)):
                changed[chosen.randrange(len(changed))] = f"n{chosen.randrange(10**6)}"
            texts.append((100 * group + copy + 10, " ".join(changed)))
    sets = {}
    for key, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = {key: key for key in sets}
    for _ in sets:  # smallest keys travel along links until nothing changes
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(rows(texts), words=words, percent=percent).collect()}
    assert found == {key: (len(sets[key]), group[key]) for key in sets}


def test_signatures_are_made_and_sent_once(spark):
    made = spark.sparkContext.accumulator(0)

    def sign(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    # Texts 0 to 99 share a signature with the next or the previous one; text 1 is a copy of text 0.
    rows = [(node // 2, node) for node in range(100)] + [(1000 + node, node) for node in range(100)]
    signed = spark.createDataFrame(rows, "value long, node long").mapInArrow(sign, "value long, node long")
    classes = spark.createDataFrame([(node,) for node in range(100) if node != 1], "node long")
    found = shared_by_texts(signed, classes).collect()
    assert sorted(map(tuple, found)) == [(node // 2, node) for node in range(100) if node != 1]
    assert made.value == len(rows)


@pytest.mark.parametrize("percent", [80, 85])
def test_no_similar_pair_around_a_centre_is_lost(spark, percent):
    chosen, sets, around = random.Random(percent), {}, []
    hashed = [random.Random(k).randrange(-(2**63), 2**63) for k in range(203)]  # n-grams are known by their hashes
    for hub in range(0, 3000, 100):  # texts made from one base by few kinds of changes, so that many changes recur
        base = set(range(chosen.randrange(10, 60)))
        for node in range(hub, hub + 25):
            lost = set(chosen.sample(sorted(base), chosen.randrange(len(base) // 3)))
            own = set(range(200, 203)) if node == hub else set()  # which all others lack
            sets[node] = own | (base - lost) | {chosen.randrange(100, 130) for _ in range(chosen.randrange(8))}
            around += [(hub, node, node, hub)] * (node > hub)
    near, pairs = pairs_around(
        spark.createDataFrame(around, "hub long, node long, component long, hub_component long"),
        spark.createDataFrame([(k, [hashed[g] for g in v]) for k, v in sets.items()], "node long, grams array<long>"),
        percent,
    )
    near, pairs = ({tuple(sorted(row)) for row in found.collect()} for found in (near, pairs))
    similar = {(a, b) for a in sets for b in range(a + 1, a // 100 * 100 + 25) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
    assert near == {(a, b) for a, b in similar if a % 100 == 0}
    assert {(a, b) for a, b in similar if a % 100 and not {(a // 100 * 100, a), (a // 100 * 100, b)} <= near} <= pairs


def test_a_group_of_almost_similar_texts_makes_few_pairs(spark):
    chosen, texts = random.Random(1), 800
    base = [chosen.randrange(2**63) for _ in range(150)]
    sets = [(0, base)]
    for node in range(1, texts + 1):  # each differs from text 0 by just more than similar texts do
        sets.append((node, chosen.sample(base, 136) + [chosen.randrange(2**63) for _ in range(14)]))
    around = spark.createDataFrame([(0, node, node, 0) for node in range(1, texts + 1)], "hub long, node long, component long, hub_component long")
    near, pairs = pairs_around(around, spark.createDataFrame(sets, "node long, grams array<long>"), 85)
    assert near.isEmpty()
    assert pairs.count() <= texts


def test_shared_passages_equal_brute_force(rows):
    shared = prose(1, 30)
    texts = [*ODD, *[(10 + k, f"{prose(k + 5, 40)} {shared} {prose(k + 50, 20)}") for k in range(5)]]
    split = {key: re.findall(r"[^\x20\x09-\x0D]+", text or "") for key, text in texts}
    first: dict = {}
    for key in sorted(split):
        for k in range(len(split[key]) - 12):
            first.setdefault(tuple(split[key][k : k + 13]), key)
    for row in remove_shared_passages(rows(texts)).collect():
        w = split[row["doc_id"]]
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < row["doc_id"] for j in range(13)}
        assert row["kept"] == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (row["n_words"], row["n_removed"]) == (len(w), len(gone))


def test_licences_are_matched_and_inherited(spark):
    files = [("p/LICENSE", "Released under the MIT License."), ("p/a/b/x", "code"), ("p/a/y", "x\nLicensed under the Apache License, Version 2.0."), ("q/z", None)]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string"), spark.createDataFrame(TEMPLATES, "license string, text string"))
    assert {r["path"]: (r["license"], r["origin"]) for r in found.collect()} == {
        "p/LICENSE": ("MIT", "notice"), "p/a/b/x": ("MIT", "inherited"), "p/a/y": ("Apache-2.0", "notice"), "q/z": (None, "none"),
    }


def test_headers_identifiers_and_whole_licence_texts_are_matched(spark):
    text = {name: max((t for n, t in TEMPLATES if n == name), key=len) for name, _ in TEMPLATES}
    gnu = next(t for n, t in TEMPLATES if n == "GPL-3.0" and t.startswith("This program"))
    files = {
        "a/LICENSE": (text["MIT"], "MIT"),
        "b/LICENSE": ("Copyright (c) 2020, Someone\nAll rights reserved.\n\n" + text["BSD-3-Clause"], "BSD-3-Clause"),
        "c/COPYING": (text["GPL-3.0"], "GPL-3.0"),
        "d/x.c": ("// SPDX-License-Identifier: Apache-2.0\nint x;", "Apache-2.0"),
        "e/x.py": ("# SPDX-License-Identifier: MIT\nx = 1", "MIT"),
        "f/x.py": ("# A tool.\n#\n# " + gnu.replace("\n", "\n# ") + "\n\nx = 1", "GPL-3.0"),
        "g/x": ("Copyright 2020 Someone\nAll rights reserved", "proprietary"),
    }
    found = scan_licenses(spark.createDataFrame([(k, t) for k, (t, _) in files.items()], "path string, text string"), spark.createDataFrame(TEMPLATES, "license string, text string"))
    assert {r["path"]: r["license"] for r in found.collect()} == {k: name for k, (_, name) in files.items()}


def test_formats_are_found_as_plain_patterns_find_them(spark):
    """Random strings of the characters that formats are made of, against Python's regular expressions."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    fits = {
        "email": lambda match: True,
        "ip": lambda match: all(int(part) <= 255 for part in match.split(".")),
        "phone": lambda match: 9 <= sum(c.isdigit() for c in match) <= 15,
    }
    draw = random.Random(5)
    texts = ["".join(draw.choices("1234a.@+ -é\x01", [4, 4, 4, 4, 3, 9, 2, 2, 2, 1, 1, 1], k=draw.randint(1, 60))) for _ in range(4000)]
    found = find_formats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", "seeds").collect()
    for row in found:
        got = {(s.kind, s.start, s.end) for s in row.seeds if s.kind != "card"}
        wanted = {(kind, m.start(), m.end()) for kind, p in patterns.items() for m in re.finditer(p, texts[row.doc_id]) if fits[kind](m[0])}
        assert got == wanted, texts[row.doc_id]
