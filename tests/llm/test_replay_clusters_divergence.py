"""Merge replay, bit-plane clustering and source divergence against plain versions of themselves."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from math import floor

import pytest
import tiktoken
from pyspark.sql import functions as F

from transitflow.llm import queries
from transitflow.llm.bitplane_clusters import cluster_vectors
from transitflow.llm.bpe import PIECES
from transitflow.llm.merge_replay import decode_by_ranks, encode_by_ranks, read_ranks
from transitflow.llm.source_divergence import source_divergence


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    with open(ranks_file, "rb") as file:
        return tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=read_ranks(file.read()), special_tokens={})


def test_replay_encodes_as_the_library_does(rows, ranks_file, library):
    letters = random.Random(4)
    odd = [None, "", " ", "  \n x   y \n\n", "It's  a <|endoftext|> naïve 日本語 🙂\n\n 123", "a" * 100_000, "therein" * 20_000, "-" * 100_000]
    made = ["".join(letters.choices("abcdethino ", k=letters.randrange(200))) for _ in range(400)]
    texts = [*enumerate([*odd, *made]), (0, "same key"), (None, "no key")]
    encoded = encode_by_ranks(rows(texts).withColumn("ids", F.lit("another column")), ranks_file)
    found = Counter((r["doc_id"], r["n_tokens"], tuple(r["ids"])) for r in encoded.collect())
    whole = {(k, t): tuple(library.encode_ordinary(t or "")) for k, t in texts}
    assert found == Counter((k, len(whole[k, t]), whole[k, t]) for k, t in texts)
    decoded = Counter((r["doc_id"], bytes(r["decoded"]).decode()) for r in decode_by_ranks(encoded, ranks_file).collect())
    assert decoded == Counter((k, t or "") for k, t in texts)
    assert encode_by_ranks(rows([]), ranks_file).count() == 0


def plain_clusters(vectors: list[tuple[int, list[float]]], clusters: int, rounds: int) -> tuple[dict, list]:
    values = {k: [floor(256 * x) for x in v] for k, v in vectors}
    start = sorted(values, key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())[:clusters]
    centers = [values[k] for k in start]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((apart(v, c), n) for n, c in enumerate(centers))
    for _ in range(rounds):
        members = defaultdict(list)
        for v in values.values():
            members[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(x) for x in zip(*members[n], strict=True)] if members[n] else c for n, c in enumerate(centers)]
    return {k: nearest(v)[::-1] for k, v in values.items()}, centers


def test_clusters_equal_plain_arithmetic(spark):
    chosen = random.Random(2)
    vectors = [(k, [chosen.gauss(k % 7, 2) for _ in range(64)]) for k in range(300)] + [(900 + k, [1.0] * 64) for k in range(5)]
    odd = [(1000, None), (1001, [1.0] * 63), (1002, [1.0] * 63 + [None]), (1003, [1.0] * 63 + [float("nan")]), (1004, [float("inf")] + [1.0] * 63), (1005, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("taken"))
    found, centers = cluster_vectors(table.repartition(5), clusters=12)
    expected, expected_centers = plain_clusters(vectors, 12, 5)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert centers == expected_centers
    few, centers = cluster_vectors(table.where("vec_id in (1, 2)"))
    assert sorted(r["distance"] for r in few.collect()) == [0, 0] and len(centers) == 2
    none, centers = cluster_vectors(table.where("vec_id > 999"))
    assert none.count() == 0 and centers == []


def test_clusters_keep_rows_with_null_and_repeated_keys(spark):
    table = spark.createDataFrame([(None, [0.5] * 64), (1, [0.25] * 64), (1, [0.25] * 64)], "vec_id long, embedding array<float>")
    found, centers = cluster_vectors(table)
    assert found.count() == 3 and len(centers) == 2


def plain_divergence(docs: list[tuple]) -> set[tuple]:
    texts = [tuple(x or "" for x in row) for row in docs]
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in texts:
        counts[lang, source].update(terms(text))
        seen[lang].update(set(terms(text)))
    out = set()
    for lang in {t[0] for t in texts}:
        kept = {t for t, n in seen[lang].items() if n >= 3}
        sources = sorted({s for g, s, _ in texts if g == lang})
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share_all(count: Counter, kept=kept) -> dict[str, int]:
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        q_all, p = share_all(whole), {s: share_all(counts[lang, s]) for s in sources}
        gap = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            marks = [(-gap(p[s][t], q_all[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q_all[t]]
            out |= {(lang, s, "pair", item, -value, k) for k, (value, item) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", item, -value, k) for k, (value, item) in enumerate(sorted(marks)[:200], 1)}
    return out


def test_divergence_equals_plain_arithmetic(spark):
    chosen = random.Random(3)
    text = lambda k: " ".join(f"{'WéÿĀ日x'[chosen.randrange(6)]}{chr(97 + min(25, int(chosen.expovariate(0.2))))}{k % 3 * 'q'}-1" for _ in range(30))
    docs = [(("aa", "bb")[k % 2], f"s{k % 37}", text(k)) for k in range(400)]
    docs += [(None, None, None), ("aa", None, ""), ("cc", "alone", "word word"), ("dd", "one", "!"), ("dd", "two", None), ("aa", "empty", "12")]
    table = spark.createDataFrame([(*row, 1) for row in docs], "lang string, source string, text string, term int")
    found = source_divergence(table.repartition(3))
    assert found.columns == ["within", "group", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_divergence(docs)
    assert source_divergence(table.limit(0)).count() == 0


def test_queries_digest_what_the_operators_return(spark, data_dir, library):
    root = str(data_dir / "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in queries.documents(spark, root).collect()}
    for row in queries.documents_encoded_by_ranks(spark, root).collect():
        ids = library.encode_ordinary(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()

    vectors = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    expected, centers = plain_clusters(vectors, 40, 5)
    found = {r["vec_id"]: r for r in queries.clustered_vectors(spark, root).collect()}
    inertia = Counter()
    for cluster, distance in expected.values():
        inertia[cluster] += distance
    for key, (cluster, distance) in expected.items():
        digest = hashlib.sha256(",".join(map(str, centers[cluster])).encode()).hexdigest()
        assert tuple(found[key])[1:] == (cluster, distance, inertia[cluster], sum(inertia.values()), digest)

    docs = [(r["lang"], r["source"], r["text"]) for r in queries.documents(spark, root).collect()]
    assert {tuple(r) for r in queries.diverging_sources(spark, root).collect()} == plain_divergence(docs)
