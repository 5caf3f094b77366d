"""The training-data operators against brute force, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import (contamination, language, language_model, nearest, packing, quality, repeats, sharding, simhash,
                           trie, warc)
from cohortlab.llm.components import connected_components

DOCS = "doc_id long, text string, size string, row int"  # two columns more, named as the operators' own are
WORDS = "river stone amber cloud meadow lantern copper willow harbor violet thunder maple silver pepper candle winter".split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Copies, repeats, nulls, white space, one long text and a repeated row."""
    out = [(i, prose(i, 40 + i), "x", 1) for i in range(40)]
    out += [(100 + i, out[3][1], "x", 1) for i in range(25)]
    out += [(200, None, None, None), (201, "", "x", 1), (202, " \n\t", "x", 1), (203, "ab " * 200, "x", 1), (204, "!?", "x", 1),
            (205, prose(99, 9000), "x", 1), (206, out[5][1][40:] + " new end", "x", 1), (207, "é" * 130, "x", 1)]
    # one line again and again, as long as a window has places for a short piece, a byte less and a byte more
    out += [(300 + n, (prose(n, 40)[:n - 1] + "\n") * 5, "x", 1) for n in (68, 69, 70)]
    return [*out, out[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_places_every_token_once(docs, rows, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(file)
    got = packing.pack_documents(docs, file, 256, keep_ids=True).toPandas()
    want = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 1) for i, t, *_ in rows if i)
    texts = {}
    for p in got.sort_values(["doc_id", "start"]).itertuples():
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.length == len(p.ids)
        texts.setdefault(p.doc_id, []).extend(p.ids)
    assert all((i, *texts[i]) in want for i in texts if i)
    for _, g in got.sort_values("offset").groupby("sequence_id"):
        assert list(g["offset"]) == [0, *np.cumsum(g["length"])[:-1]] and g["length"].sum() <= 256
    assert set(got["sequence_id"]) == set(range(got["sequence_id"].max() + 1))
    assert packing.pack_documents(empty, file).count() == 0


def test_packing_plan_fills_sequences():
    histogram = {n: 50 for n in range(1, 257)}
    patterns = packing.plan_sequences(histogram, 256)
    held = Counter()
    for count, lengths in patterns:
        assert sum(lengths) <= 256
        for length in lengths:
            held[length] += count
    assert held == histogram
    assert sum(n * c for n, c in histogram.items()) > 0.98 * 256 * sum(c for c, _ in patterns)


@pytest.mark.parametrize("text", ["a  b \n c", "  x", "x ", "", "<|endoftext|> a", "don't 12 \x1c é b", "　 a", "a \u0085b"])
def test_cached_encoder_equals_the_tokenizer(text):
    encoder = packing.CachedEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def components(nodes, linked):
    """Brute force: the smallest node reachable from each."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7), (3, 4)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    want = components({n for e in edges for n in e}, edges)
    assert got == want


@pytest.mark.parametrize("pair_limit", [1, 16])
def test_close_fingerprints_are_linked(spark, pair_limit):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = list(dict.fromkeys(b ^ sum({1 << rng.randrange(64) for _ in range(k)}) for b in base for k in (0, 1, 1, 2, 2, 3, 4)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_fingerprints(spark.createDataFrame(list(enumerate(signed)), "node long, fp long"), pair_limit=pair_limit)
    close = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert components(range(len(prints)), links.collect()) == components(range(len(prints)), close)


def test_simhash_groups(docs, rows, empty):
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    assert simhash.simhash_groups(docs).count() == len(rows)
    assert {got[i].component_id for i in (3, *range(100, 125))} == {got[3].component_id}
    assert got[200].fingerprint == got[201].fingerprint == "0" * 16 and got[202].component_id == 200
    assert simhash.simhash_groups(empty).count() == 0


def test_repeats_equal_brute_force(docs, rows, empty):
    seen, want = set(), {}
    for i, text, *_ in sorted(set(rows)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want[i] = bytes(c for c, g in zip(data, gone) if not g)
    got = repeats.remove_repeats(docs)
    assert got.count() == len(rows) and {r.doc_id: bytes(r.kept) for r in got.collect()} == want
    assert repeats.remove_repeats(empty).count() == 0


def test_crowded_runs_give_the_same_windows(docs):
    spans = lambda crowd: {r.id: set(repeats._covered(r.spans, 100, 1 << 40)) for r in repeats.find_repeats(
        docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")), crowd=crowd).collect()}
    assert {k: v for k, v in spans(0).items() if v} == {k: v for k, v in spans(20_000).items() if v}


def test_suffix_ranks_sort_suffixes():
    rng = np.random.default_rng(0)
    for depth in (5, 100):
        for _ in range(60):
            text = rng.integers(1, 3, rng.integers(1, 60))
            order, as_list = np.argsort(repeats.suffix_ranks(text, depth)), text.tolist()
            assert all(as_list[a:a + depth] <= as_list[b:b + depth] for a, b in zip(order, order[1:]))


def test_edited_benchmark_items_are_found(spark, docs, empty):
    items = [(i, prose(500 + i, 30)) for i in range(20)] + [(90, None), (91, "short")]
    rng = random.Random(3)
    edited = lambda t: "".join(c if rng.random() > 0.04 else rng.choice("aeiou") for c in t)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = spark.createDataFrame([(1000 + i, f"{prose(i, 50)} {edited(t).upper()} {prose(i + 1, 9)}", "x", 1) for i, t in items[:20]], DOCS)
    got = contamination.find_contamination(docs.union(leaks), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1000 + i, i) for i in range(20)}
    assert {(r.doc_id, r.item_id) for r in contamination.find_contamination(leaks, benchmark, block_bytes=500).collect()} == {
        (r.doc_id, r.item_id) for r in got}
    assert contamination.find_contamination(empty, benchmark).count() == 0


@pytest.mark.parametrize("kinds", ["s", "sid"])
def test_items_with_a_fifth_edited_are_found(spark, kinds):
    """Substitutions alone, and with insertions and deletions, at random places."""
    rng, items = random.Random(5), [(i, prose(700 + i, 14 + i % 40)) for i in range(200)]

    def edited(text):
        out = list(text)
        for at in rng.sample(range(len(out)), len(out) // 5):
            kind = rng.choice(kinds)
            out[at] = {"s": rng.choice("xyzq"), "i": out[at] + rng.choice("xyzq"), "d": ""}[kind]
        return "".join(out)
    leaks = spark.createDataFrame([(i, f"{prose(i, 50)} {edited(t)} {prose(i + 1, 30)}") for i, t in items], "doc_id long, text string")
    got = contamination.find_contamination(leaks, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sum(r.doc_id == r.item_id for r in got) >= 0.9 * len(items)
    assert all(r.distance <= 0.2 * len(items[r.item_id][1]) for r in got)


def test_closest_part():
    assert contamination.closest_part("amber cloud", "the ambr cloud is") == (1, 4, 14)


def test_shards_are_equal_and_gapless(docs, rows, empty):
    got = sharding.shard_documents(docs, 4).toPandas()
    assert len(got) == len(rows)
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert got["size"].sum() == sum(len((t or "").encode()) + 1 for _, t, *_ in rows)
    assert sharding.shard_documents(empty).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<html>" + prose(1, 40) + "</html>"
    record = f"{warc.MAGIC}1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a", page), (2, None, page), (3, "b\r\nx: y", "short"), (4, "c", "short"), (5, "d", None),
             (6, "e", f"before {record}{record} after"), (7, "f", warc.MAGIC * 3), (8, "g", "é\r\n\r\n" * 50)]
    for files in (1, 3):
        path = str(tmp_path / str(files))
        warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(files), path)
        got = {r.record: r for r in warc.read_archives(spark, path).collect()}
        assert len(got) == len(pages)
        for i, _, html in pages:
            data = (html or "").encode()
            r = got[f"<urn:page:{i}>"]
            assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
            assert (r.type, r.refers) == (("revisit", "<urn:page:1>") if i == 2 else ("response", ""))
    none = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), none)
    assert warc.read_archives(spark, none).count() == 0


@pytest.mark.parametrize("version", ["WARC/1.0", "WARC/1.1"])
def test_archives_of_other_writers(spark, tmp_path, version):
    """Other HTTP headers, lower-case names, records without an HTTP message, and one that is cut off within its header."""
    def record(number, kind, content, block):
        return (f"{version}\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:{number}>\r\nContent-Type: {content}\r\n"
                f"content-length:{len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"
    http = b"HTTP/1.0 404 Not Found\r\nServer: WARC/1.9\r\nX: \xc3\xa9\r\n\r\n"
    body = "<p>é\r\n\r\n".encode() + version.encode() + b"\r\n</p>"
    data = (record(1, "warcinfo", "application/warc-fields", b"software: x\r\n") + record(2, "response", "application/http;msgtype=response", http + body)
            + record(3, "resource", "text/html", b"") + record(4, "response", "application/http", b"HTTP/1.1 200 OK\r\n\r\n" + b"ab" * 500)
            + record(5, "response", "application/http", b"HTTP/1.1 204"))
    (tmp_path / "a.warc").write_bytes(data)
    got = {r.record: (r.type, r.payload_bytes, r.payload_digest) for r in warc.read_archives(spark, str(tmp_path)).collect()}
    want = {1: ("warcinfo", b"software: x\r\n"), 2: ("response", body), 3: ("resource", b""), 4: ("response", b"ab" * 500), 5: ("response", b"")}
    assert got == {f"<urn:{i}>": (kind, len(b), hashlib.sha256(b).hexdigest()) for i, (kind, b) in want.items()}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=6).round(1).tolist()) for i in range(400)]
    odd = [(500, None), (550, []), (600, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (650, [float("nan")] * 6), (700, vectors[0][1])]
    got = nearest.top_k(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), "id % 50 = 0", 5, shard_rows=100)
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in [*vectors, odd[-1]]}
    want = {(q, rank, i, s) for q in whole if q % 50 == 0 for rank, (s, i) in enumerate(sorted(
        ((sum(map(int.__mul__, whole[q], v)), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)}
    assert set(map(tuple, got.collect())) == want


def test_top_k_of_huge_components(spark):
    """Scores are exact where doubles would round, and end where a long does."""
    search = lambda vectors: [(r.vec_id, r.score) for r in nearest.top_k(spark.createDataFrame(
        list(vectors.items()), "vec_id long, embedding array<double>"), "id = 0", 9).orderBy("rank").collect()]
    big = 500_000 * 256
    assert search({0: [5e5, 1 / 256], 1: [5e5, 1 / 256], 2: [5e5, 3 / 256], 3: [5e5, 2 / 256]}) == [
        (2, big * big + 3), (3, big * big + 2), (1, big * big + 1)]
    assert search({0: [1e8, 3.0], 1: [1e8, 2.0], 3: [-1e305, 1.0], 4: [1.5e308, 1.0], 6: [0.0, 1.0]}) == [
        (1, (1 << 63) - 1), (4, (1 << 63) - 1), (6, 768 * 256), (3, -(1 << 63))]


def test_short_texts_of_an_unknown_language_are_rejected(spark):
    """Languages learned from made-up prose; a short text is held against training texts of its length."""
    english = "the river and a small house near old trees where people walk every morning with their children".split()
    german = "der Fluss und ein kleines Haus bei alten Bäumen wo die Leute jeden Morgen mit ihren Kindern gehen".split()
    text = lambda seed, words, n: " ".join(random.Random(seed).choices(words, k=n))
    train = [(i, text(i, w, 60), lang) for i, (w, lang) in enumerate([(english, "en"), (german, "de")] * 60)]
    model = language.fit_centroids(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    known = [(text(900 + n, w, n), lang) for n in (3, 5, 9, 20, 40) for w, lang in ((english, "en"), (german, "de"))]
    unknown = ["ένα μικρό σπίτι", "маленький дом у старых деревьев", "talo joen varrella " * 4, "古い木のそばの小さな家に人々が住んでいる"]
    rows = spark.createDataFrame([(t, lang) for t, lang in known] + [(t, None) for t in unknown], "text string, lang string")
    for r in language.identify_languages(rows, model).collect():
        assert r.rejected == (r.lang is None) and r.lang in (None, r.lang_pred), r


def test_language_held_out(spark, sf001, empty):
    got = language.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    share = got.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).head()[0]
    assert share > 0.95
    model = language.fit_centroids(empty.withColumn("lang", F.lit("en")))
    assert language.identify_languages(empty, model).count() == 0


def test_quality_held_out(spark, sf001, docs):
    got = quality.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    held = got.where("held_out").join(labels, "doc_id").toPandas()
    good, bad = held[held["quality"] == 1]["score"].to_numpy(), held[held["quality"] == 0]["score"].to_numpy()
    assert (good[:, None] > bad[None]).mean() > 0.95 and (good >= 0.7).mean() > 0.95
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}


def test_language_model_beats_its_base_on_held_out_texts(spark, sf001):
    total = language_model.document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).head()
    assert total[0] > total[1]


def test_language_model_counts(docs, rows, empty):
    got = language_model.score_texts(docs, "doc_id % 5 <> 0").toPandas()
    assert len(got) == len(rows)
    counts = Counter(w for i, t, *_ in rows if i % 5 for w in language_model.words(t))
    total, kinds = sum(counts.values()), len(counts)
    texts = {i: language_model.words(t) for i, t, *_ in rows}
    for r in got.itertuples():
        found = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(w in counts for w in found), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + kinds + 1)) for w in found))
    assert language_model.score_texts(empty, "true").count() == 0


@pytest.mark.parametrize("frequent", [3, 200_000])
def test_language_model_uses_every_pair(spark, frequent):
    """More words than fit 15 bits, each followed by one other; a few words and one pair are very common."""
    texts = [" ".join(f"w{i} v{i} the {WORDS[i % 16]} of the" for i in range(k, k + 500)) for k in range(0, 20_000, 500)] * 2
    data = [(i, t) for i, t in enumerate([*texts, "w7 v7 v8 unseen the of", ""])]
    got = language_model.score_texts(spark.createDataFrame(data, "doc_id long, text string").repartition(3), "doc_id < 80", frequent)
    split = [language_model.words(t) for _, t in data]
    single = Counter(w for s in split[:80] for w in s)
    pairs = Counter(p for s in split[:80] for p in zip([b"", *s], s))
    seen, kinds, total = Counter(), Counter(b for b, _ in pairs), sum(single.values())
    for (b, _), n in pairs.items():
        seen[b] += n
    own = lambda w: (single[w] - 0.5 if w in single else 0.5 * len(single)) / total
    chance = lambda b, w: (max(pairs[b, w] - 0.75, 0) + 0.75 * kinds[b] * own(w)) / seen[b] if b in seen else own(w)
    want = {i: sum(log10(chance(b, w)) for b, w in zip([b"", *s], s)) for i, s in enumerate(split)}
    assert {r.doc_id: r.score for r in got.collect()} == pytest.approx(want, rel=1e-3)


def test_elias_fano_keeps_values_and_pairs_sum_to_one():
    rng = np.random.default_rng(1)
    for n, most in ((1, 0), (5, 3), (1000, 10**6), (3000, 50)):
        values = np.sort(rng.integers(0, most + 1, n))
        assert (trie.EliasFano.encode(values).get(np.arange(n)) == values).all()
    pairs = np.array([1, 2, 1 << 15, 5 << 15 | 2])
    opened = trie.Trie(trie.fit_pairs(pairs, np.array([3, 4, 2, 1]), np.array([10, 9, 8, 7, 6, 5.0]), np.full(6, 1 / 6), 15))
    context, word = np.repeat(np.arange(6), 6), np.tile(np.arange(6), 6)
    known, logs = opened.pair_logs(context, word)
    assert known.sum() == 4
    sums = np.bincount(context, np.exp(logs) * np.where(known, 1, 1 / 6))
    assert ((sums > 0.9) & (sums <= 1.0001)).all()
