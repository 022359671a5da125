"""Source mixing, ranked search and phrase mining against plain versions of their rules, on
small invented rows that include null, empty, repeated and very long texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from simlake.llm import collocations, lexical_search, mixing

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int, words: int = 40) -> str:
    """Invented sentences over a small vocabulary, so words and phrases come back."""
    r = random.Random(seed)
    return "".join(f"{r.choice('KkLmñ')}{int(r.random() ** 2 * words)}{r.choice('    .,-')} " for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t. "), (4, "one Two"), (5, prose(5, 60)), (5, prose(5, 60)), (6, "x y\x0bz \U0001f600 k1 k1 k1"), (8, prose(8, 20_000))]


def plain_targets(sizes: dict, weights: dict, share: float, epochs: float) -> dict:
    """Shares by weight; what full sources can't take goes to the others, again and again."""
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        each = {s: (total - sum(full.values())) * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: epochs * sizes[s] for s in each if each[s] > epochs * sizes[s]}
        if not over:
            return full | each
        full |= over


def test_mix_takes_each_sources_exact_budget(spark):
    r = random.Random(3)
    rows = [(i, r.choice(["hot"] * 6 + ["a", "b", "", None]), r.randint(0, 90), "clash") for i in range(900)]
    rows += [(900, "tiny", 3, "x"), (901, "none", None, "x"), (902, "a", 4, "x"), (902, "a", 4, "x")]
    df = spark.createDataFrame(rows, "doc_id long, source string, words int, taken string")
    weights = {"hot": 1.0, "a": 5.0, "b": 2.0, "": 1.0, None: 3.0, "tiny": 9.0, "none": 1.0}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    mix = mixing.mix_sources(df, F.col("doc_id"), F.col("words"), F.col("source"), table, share=1.5, max_epochs=2)
    out = mix.collect()
    sizes = Counter()
    for _, s, n, _ in rows:
        sizes[s] += n or 0
    want = plain_targets(sizes, weights, 1.5, 2)
    taken, places = Counter(), defaultdict(list)
    for x in out:
        taken[x.source] += x.taken
        places[x.source].append((x.start, x.words or 0))
        assert x.source_size == sizes[x.source] and math.isclose(x.target, want[x.source], abs_tol=1e-6) and x.taken <= 2 * (x.words or 0)
    assert len(out) == len(rows) and all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    for held in places.values():  # the rows of a source lie end to end
        ends = [a + n for a, n in sorted(held)]
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]]
    assert Counter(out) == Counter(mixing.mix_sources(df.repartition(7), F.col("doc_id"), F.col("words"), F.col("source"), table, share=1.5, max_epochs=2).collect())
    read = mixing.readings(mix, F.col("words")).groupBy("source").agg(F.sum("length").alias("n")).collect()
    assert {x.source: x.n for x in read} == {s: n for s, n in taken.items() if n}
    assert mixing.mix_sources(df.limit(0), F.col("doc_id"), F.col("words"), F.col("source"), table).count() == 0


def plain_search(docs: list, queries: dict, k: int) -> list:
    find = re.compile(lexical_search.WORD).findall
    counts = [(i, Counter(find((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, n_words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for q, text in queries.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // n_words
            terms = set(find((text or "").translate(LOWER))) & set(c)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms), i))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s]
    return out


def test_search_equals_scoring_every_document(spark, texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_WORDS", 3000)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 60)
    docs = ODD + [(100 + i, prose(100 + i % 50, 5 + 3 * i)) for i in range(120)]
    queries = {1: "K1 k2, k1 M3 ñ0", 2: None, 3: "unseen", 4: prose(4, 30), 5: "TWO", 6: "..."}
    index = lexical_search.build_index(texts(docs), F.col("doc_id"), F.col("text"))
    asked = spark.createDataFrame([(q, t, 1) for q, t in queries.items()] + [(5, "two", 2)], "item int, words string, rank int")
    found = lexical_search.search(index, asked, F.col("item"), F.col("words"), k=7)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, queries, 7))
    assert lexical_search.search(index, asked.limit(0), F.col("item"), F.col("words")).count() == 0
    empty = lexical_search.build_index(texts([]), F.col("doc_id"), F.col("text"))
    assert lexical_search.search(empty, asked, F.col("item"), F.col("words")).count() == 0


def plain_collocations(rows: list, min_count: int, top: int) -> list:
    f, n, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            f[lang or "und"].update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    for lang, counts in f.items():
        kept = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inner = {q for p, a in kept.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= kept[q]}
        ranked = []
        for p in kept.keys() - inner:
            score, k = min((10**6 * kept[p] ** 2 // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -kept[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, r, n[lang], -s) for i, (s, a, p, left, r) in enumerate(sorted(ranked)[:top])]
    return out


def test_collocations_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 20_000)
    rows = [(("en", "de", None)[i % 3], t) for i, t in ODD] + [("en" if i % 4 else None, prose(i, 200, 12)) for i in range(60)]
    docs = spark.createDataFrame([(lang, t, "x") for lang, t in rows], "lang string, text string, phrase string")
    found = collocations.collocations(docs, F.col("lang"), F.col("text"), min_count=10, top=150).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, 10, 150))
    assert collocations.collocations(docs.limit(0), F.col("lang"), F.col("text")).count() == 0


def test_phrases_are_told_apart_in_any_vocabulary():
    ids = np.array([5, 6, 7, 5, 6, 7, 5, 6, 8])
    want = Counter(zip(ids.tolist(), ids[1:].tolist(), ids[2:].tolist(), strict=False))
    for n_ids in (9, 2**40):
        phrases, f = collocations._count([ids[:-2], ids[1:-1], ids[2:]], n_ids)
        assert dict(zip(zip(*(w.tolist() for w in phrases), strict=True), f.tolist(), strict=True)) == want
