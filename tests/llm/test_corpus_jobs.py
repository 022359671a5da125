"""Each corpus operator against a plain version of its rule, on small invented rows that
include null, empty, repeated and very long texts."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from simlake.io import materialize
from simlake.llm import byte_bpe, jobs, licenses, near_duplicates, packing, quality_rules, quality_votes, repeated_text, sharding, url_filter, vector_search


def prose(seed: int, n: int) -> str:
    """Invented words; any two seeds give unrelated texts."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ka", "lo", "mi", "ru", "se", "tó"]) for _ in range(r.randint(1, 4))) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, prose(5, 60)), (5, prose(5, 60)), (None, prose(6, 60)), (8, prose(8, 20_000))]


def test_shards_are_equal_gapless_and_hold_every_row(spark, texts):
    rows = ODD + [(100 + i, f"t{i}") for i in range(95)]
    out = sharding.shard_rows(texts(rows), 4).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter(rows)
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [25, 26, 26, 26]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_rows(texts([]), 4).count() == 0


def test_communication_matrix_has_exact_sums_and_the_right_mean():
    total = np.zeros((3, 2))
    for seed in range(300):
        m = sharding.communication_matrix([10, 0, 30], [25, 15], seed)
        assert m.sum(axis=1).tolist() == [10, 0, 30] and m.sum(axis=0).tolist() == [25, 15]
        total += m
    assert abs(total[0, 0] / 300 - 6.25) < 0.4
    big = sharding._hypergeometric_large(np.random.default_rng(1), 3 * 10**9, 10**9, 10**6)
    assert abs(big - 750_000) < 5000


def test_nearest_vectors_equal_brute_force(spark):
    r = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(r.normal(size=(300, 7)))]
    vectors += [(300, vectors[0][1]), (301, None), (302, [0.0] * 7), (303, [float("nan")] * 7), (304, [1.0, None] + [1.0] * 5), (305, [1.0, 2.0])]
    df = spark.createDataFrame(vectors, "id long, vector array<double>")
    got = defaultdict(list)
    for x in vector_search.nearest(df.where("id % 100 = 0"), df, k=5, tile_rows=64).orderBy("query_id", "rank").collect():
        got[x.query_id].append((x.distance, x.id))
    matrix = np.array([v for _, v in vectors[:301]])
    for q in (0, 100, 200, 300):
        exact = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        want = sorted((d, i) for i, d in enumerate(exact.tolist()) if i != q)[:5]
        assert [i for _, i in got[q]] == [i for _, i in want]
        assert np.allclose([d for d, _ in got[q]], [d for d, _ in want])


def test_tokens_equal_tiktoken_and_decode_back(spark, texts):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    encoder = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = ODD + [(20, "a\u00a0b  \n\n c 12345 ''s <|endoftext|> \U0001f600 漢字 \x00"), (21, "x" * 5000)]
    ids = texts(rows).select("text", byte_bpe.encode_text(F.col("text"), tokens).alias("ids"))
    for r in ids.withColumn("back", byte_bpe.decode_ids(F.col("ids"), tokens)).collect():
        assert r.ids == encoder.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_quality_counts_and_bands(spark, texts):
    repeated = prose(1, 9) + " " + prose(2, 30) + " " + prose(1, 9)
    rows = ODD + [(30, repeated), (31, "a b\na b\n\n\n#$ x")] + [(40 + i, prose(40 + i, 200)) for i in range(40)] + [(99, "}{" * 30 + " ~ [] " * 200)]
    out = {(r.doc_id, r.text): r for r in quality_rules.judge(quality_rules.measure(materialize(texts(rows)))).collect()}
    assert out[30, repeated].n_repeat_words == 18
    few = out[31, "a b\na b\n\n\n#$ x"]
    assert (few.n_words, few.word_chars, few.n_symbols, few.n_dup_lines, few.base_failed, few.kept) == (6, 7, 2, 1, True, False)
    assert (out[1, None].n_words, out[1, None].kept) == (0, False)
    assert all(r.kept for (i, _), r in out.items() if i and 40 <= i < 80)
    assert not out[99, rows[-1][1]].kept
    assert quality_rules.judge(quality_rules.measure(materialize(texts([])))).count() == 0


def test_log_perplexity_equals_a_plain_model_of_the_other_documents(spark, texts):
    sound = "привет мир это простой текст о том как дом стоит у реки и лес шумит за домом"
    r = random.Random(6)
    rows = [*ODD, (30, "key a1b2c3 \U0001f600 漢字")]
    rows += [(40 + i, " ".join(r.choices(sound.split(), k=40))) for i in range(30)]
    rows += [(90, " ".join(w[::-1] for w in rows[-1][1].split()))]
    order = quality_rules.ORDER

    def units(text: str) -> list[tuple]:
        plain = [0] * (order - 1) + np.frombuffer(quality_rules.CODES.sub("0", text).encode("utf-16-le"), np.uint16).tolist()
        return [tuple(plain[i : i + order]) for i in range(len(plain) - order + 1)]

    counts = Counter(g for _, t in rows if t for g in set(units(t)))
    levels = [{g: n - 1 for g, n in counts.items()}]
    for _ in range(order - 1):
        shorter = Counter({g[1:]: 0 for g in levels[0]})
        shorter.update(g[1:] for g, n in levels[0].items() if n)
        levels.insert(0, shorter)
    p = {(): 2.0**-16}
    for level in levels:
        of = [max(1, sum(n == i for n in level.values())) for i in range(1, 5)]
        y = of[0] / (of[0] + 2 * of[1])
        cut = [0] + [min(max(i - (i + 1) * y * of[i] / of[i - 1], 0.05), 0.95 * i) for i in (1, 2, 3)]
        total, left = Counter(), Counter()
        for g, n in level.items():
            total[g[:-1]] += n
            left[g[:-1]] += cut[min(n, 3)]
        for g, n in level.items():
            c = g[:-1]
            p[g] = (n - cut[min(n, 3)] + left[c] * p[g[1:]]) / total[c] if total[c] else p[g[1:]]
    got = quality_rules.measure(materialize(texts(rows).repartition(3))).collect()
    assert Counter((x.doc_id, x.text) for x in got) == Counter(rows)
    for x in got:
        assert abs(x.log_perplexity - (-np.mean([np.log(p[g]) for g in units(x.text)]) if x.text else 0)) < 1e-9
    score = {x.doc_id: x.log_perplexity for x in got}
    assert score[90] > 2 * max(score[40 + i] for i in range(30))  # the same letters in the wrong order


def test_url_rules_and_exact_cascade(spark):
    hosts = [f"h{i}.example" for i in range(3000)]
    universe = spark.createDataFrame([(h,) for h in hosts + ["", None]], "key string")
    listed = universe.where(F.crc32(F.col("key").cast("binary")) % 7 == 0)
    cascade = url_filter.BloomCascade(universe, listed)
    wrong = universe.dropna().where(cascade.contains(F.col("key")) != (F.crc32(F.col("key").cast("binary")) % 7 == 0))
    assert wrong.count() == 0 and len(cascade.levels) > 1
    urls = ["http://A.Example.NET/en/x?q", "https://example.net/de#t", "x://net", "http://bad.org/fr", "http://bad.org/fr/1", None, "no scheme", "http://notnet/"]
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    bad = spark.createDataFrame([("bad.org",)], "key string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, jobs.URL_RULES, bad).collect()}
    assert got == {
        urls[0]: ("a.example.net", "/en/x", "example.net/en/", "allow"), urls[1]: ("example.net", "/de", "net/", "block"),
        urls[2]: ("net", "", None, "allow"), urls[3]: ("bad.org", "/fr", None, "block"), urls[4]: ("bad.org", "/fr/1", "org/fr/", "allow"),
        None: ("", "", None, "allow"), urls[6]: ("", "", None, "allow"), urls[7]: ("notnet", "/", None, "allow")}


def test_near_duplicates_equal_brute_force(spark, texts):
    r = random.Random(5)
    base, rows = prose(1, 200).split(), list(ODD)
    for i in range(60):  # copies of one text with one to twelve changed words
        words = list(base)
        for _ in range(r.randint(1, 12)):
            words[r.randrange(200)] = f"w{i}"
        rows.append((100 + i, " ".join(words)))
    rows += [(200 + i, prose(200 + i, 50) + " " + " ".join(base[:60])) for i in range(20)] + [(4000, "ONE two")]
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        if i is not None:
            sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[b] > group[a]:
                    group[b], changed = group[a], True
        if not changed:
            break
    got = near_duplicates.near_duplicates(texts(rows)).collect()
    assert len(got) == len(rows)
    assert all((x.n_shingles, x.component_id, x.kept) == (len(sets[x.doc_id]), group[x.doc_id], group[x.doc_id] == x.doc_id) for x in got if x.doc_id is not None)


def test_near_duplicates_in_a_crowd_at_the_threshold(spark, texts):
    r, base, n = random.Random(8), [f"b{k}" for k in range(400)], 1500
    rows, intact = [], np.ones((n, 396), np.float32)
    for i in range(n):  # copies of one text with eight changed words: few pairs reach the similarity
        words = list(base)
        for k in r.sample(range(400), 8):
            words[k] = f"w{i}"
            intact[i, max(0, k - 4) : k + 1] = 0
        rows.append((i, " ".join(words)))
    both = intact @ intact.T
    group = np.arange(n)
    for a, b in np.argwhere(np.triu(100 * both >= 75 * (2 * 396 - both), 1)):
        group[np.isin(group, group[[a, b]])] = group[[a, b]].min()
    assert {x.doc_id: x.component_id for x in near_duplicates.near_duplicates(texts(rows)).collect()} == dict(enumerate(group.tolist()))


def test_license_phrases_and_approximate_notices(spark, texts):
    rows = [(1, "x CC-BY y cc by, All Rights Reserved"), (2, "Relaesed under the MIT-License!"), (3, None), (4, "mit")]
    got = {r.doc_id: r.f for r in texts(rows).select("doc_id", licenses.scan_licenses(F.col("text")).alias("f")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (9, 3, 1, 6, ["cc-by", "reserved"])
    assert (got[2].n_base, got[2].first_word, got[2].labels, got[2].spans[0].edits, got[2].spans[0].start) == (0, None, ["mit"], 2, 0)
    assert (got[3].n_words, got[3].labels, got[3].score) == (0, [], 0.0) and got[4].labels == []


def test_repeated_text_equals_brute_force(spark, texts):
    passage, edge = prose(70, 80), prose(71, 60)[:200]
    rows = ODD + [(10 + i, prose(10 + i, 40) + passage + prose(30 + i, 40)) for i in range(6)]
    rows += [(50, "a" * 900), (51, prose(51, 50) + edge), (52, edge + prose(52, 50)), (53, edge[:199] + prose(53, 50)), (54, passage[50:330])]
    seen = Counter(b[i : i + 200] for _, t in rows for b in [(t or "").encode()] for i in range(len(b) - 199))
    want = Counter()
    for i, t in rows:
        b, hit = (t or "").encode(), np.zeros(len((t or "").encode()), bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                hit[k : k + 200] = True
        want[i, bytes(np.frombuffer(b, np.uint8)[~hit]), int(hit.sum()), int((np.diff(np.r_[0, hit.astype(int)]) == 1).sum())] += 1
    got = Counter((r.doc_id, bytes(r.rest), r.n_removed, r.n_spans) for r in repeated_text.remove_repeats(texts(rows)).collect())
    assert got == want


def test_merge_of_runs_keeps_order_and_shared_prefixes():
    r = random.Random(2)
    runs = [sorted("".join(r.choice("ab") for _ in range(r.randint(0, 9))).encode() for _ in range(n)) for n in (0, 1, 30, 17, 30)]
    coded = [(s, [0] + [len(os.path.commonprefix(p)) for p in zip(s, s[1:], strict=False)]) for s in runs]
    merged = list(repeated_text.merge_runs(coded))
    strings = [runs[i][k] for i, k, _ in merged]
    assert strings == sorted(sum(runs, []))
    assert [n for *_, n in merged][1:] == [len(os.path.commonprefix(p)) for p in zip(strings, strings[1:], strict=False)]


def test_packing_covers_all_text_without_conflicts(spark):
    r = random.Random(9)
    rows = [(i, r.randint(0, 300), r.choice(["hot", "a", "b", None]), r.randint(0, 40)) for i in range(400)] + [(900, None, "a", None)]
    df = spark.createDataFrame(rows, "doc_id long, length int, source string, copies int")
    out = packing.pack(df, F.col("length"), F.col("source"), F.col("copies"), capacity=100).collect()
    bins, covered = defaultdict(list), Counter()
    for x in out:
        covered[x.doc_id] += x["size"]
        if x.sequence is not None:
            bins[x.sequence].append(x)
    assert covered == Counter({i: n or 0 for i, n, *_ in rows}) and {i for i, *_ in rows} == {x.doc_id for x in out}
    for held in bins.values():
        assert sum(x["size"] for x in held) == max(x.offset + x["size"] for x in held) <= 100
        for column in ("source", "copies"):
            values = [x[column] for x in held if x[column] is not None]
            assert len(values) == len(set(values))


def test_quality_votes_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = jobs.score_document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(x.predicted == x.quality for x in found) >= 0.95 * len(found) > 0


def test_quality_votes_tell_words_apart_in_texts_of_one_shape(spark, texts):
    words = {1: ["kalo", "miru", "seka", "loru", "rumi"], 0: ["zovu", "bexi", "wado", "pyge", "fuhi"]}
    r = random.Random(4)
    rows = [(i, " ".join(r.choice(words[i % 2]) for _ in range(30))) for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int")
    score = quality_votes.quality_score(F.col("text"), quality_votes.fit(labels, texts(rows)))
    assert all((x.score > 0.9) == (x.doc_id % 2 == 1) for x in texts(rows).where("doc_id >= 60").select("doc_id", score.alias("score")).collect())


def test_quality_model_is_computed_in_a_task(spark, texts, monkeypatch):
    def refuse(*args):
        raise AssertionError("decomposed outside the tasks")

    monkeypatch.setattr(quality_votes.np.linalg, "eigh", refuse)
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, label int")
    model = quality_votes.fit(labels, texts([(i, f"word {i}") for i in range(8)]))
    assert model.vectors.shape == (8, quality_votes.DIRECTIONS) and sorted(model.labels) == [0] * 4 + [1] * 4


def test_quality_is_neutral_without_labelled_documents(spark, texts):
    labels = spark.createDataFrame([(77, 1)], "doc_id long, label int")
    for docs, known in ((texts(ODD), labels), (texts(ODD), labels.limit(0)), (texts([]), labels)):
        model = quality_votes.fit(known, docs)
        scores = texts(ODD).select(quality_votes.quality_score(F.col("text"), model).alias("score")).collect()
        assert all(abs(r.score - quality_votes.NEUTRAL_SCORE) < 1e-6 for r in scores) and len(scores) == len(ODD)
