"""Training-data operators on small made-up rows: brute force, exact round trips and held-out accuracy."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessel.llm import language, mixing, near_copies, packing, quality_forest, quality_vote, repeats, shards, url_filter, vector_search
from tessel.llm.common import numbered, saved

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = {"en": "the house river stands with nothing under bright things where which".split(),
         "de": "das haus fluss steht mit nichts unter hellen dingen welche zwischen".split()}


def prose(rng, n, lang="en"):
    return " ".join(f"{rng.choice(WORDS[lang])}{rng.choice(WORDS[lang])}" for _ in range(n)) + "."


def docs(spark, texts, **more):
    """Documents with clashing extra columns."""
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    kinds = {int: "int", str: "string"}
    schema = ", ".join(["doc_id long, text string", *[f"{k} {kinds[type(next(x for x in v if x is not None))]}" for k, v in more.items()]])
    return spark.createDataFrame(rows, schema).withColumns({"score": F.lit("x"), "class": F.lit(1), "copy": F.lit(2), "shard": F.lit(3)})


ODD = [None, "", " \n ", "word", "é" * 300, "same text here", "same text here", "x" * 50_000, "<|endoftext|> a   b\n\n c"]


@pytest.fixture(scope="module")
def odd(spark):
    return docs(spark, ODD)


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://a.example.com/en/x", "https://WWW.example.com/en/?q", "http://example.com", "http://b.net/fr/1#t", "http://com/", None,
            "no url", "http://xcom/", "http://b.net/de/", "http://b.net/fr/1#t"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit("old"))
    allow, block = (spark.createDataFrame([(k,) for k in keys], "key string") for keys in (url_filter.ALLOWED, url_filter.BLOCKED))
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, allow, block).collect()}
    net = ("net/fr/", "block")
    assert [found[i] for i in range(10)] == [("example.com/en/", "block"), ("www.example.com/en/", "allow"), (None, "allow"), net,
                                             ("com/", "allow"), *[(None, "allow")] * 4, net]
    assert url_filter.judge_urls(pages.limit(0), allow, block).count() == 0


def test_cascade_is_exact_for_many_keys(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.BloomCascade(universe.where("key % 7 = 0"), universe, 20_000, "t")
    wrong = cascade.attach(universe).where(cascade.holds(F.col("key")) != (F.col("key") % 7 == 0))
    assert wrong.count() == 0 and len(cascade.levels) > 1


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-90, 90, (300, 8))
    vectors[50:90] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8), (902, [1]), (3, vectors[3].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = vector_search.top_k(df, df.where("vec_id % 3 = 0"), bits=3)
    want = []
    for q in range(0, 300, 3):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        want += [(q, n + 1, int(i), int(score[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert vector_search.top_k(df.limit(0), df).count() == 0


def check_packed(pieces, texts):
    """Every token lies in one piece, and sequences have no gap."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.array(tokenizer.encode(texts[p.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= packing.WINDOW and sorted(ends) == list(range(len(ends)))


def test_packing_places_every_token_once(spark, odd):
    pieces = packing.pack(odd, TOKENIZER).collect()
    check_packed(pieces, ODD)
    assert {p.doc_id for p in pieces} == set(range(len(ODD)))
    assert packing.pack(odd.limit(0), TOKENIZER).count() == 0


def test_window_plan_uses_up_the_histogram_with_little_padding():
    histogram = np.bincount(np.random.default_rng(2).integers(1, 2049, 200_000), minlength=2049)
    used, windows = np.zeros_like(histogram), 0
    for repeats_, lengths in packing.plan_windows(histogram):
        assert sum(lengths) <= 2048
        np.add.at(used, lengths, repeats_)
        windows += repeats_
    assert (used == histogram).all() and (histogram * np.arange(2049)).sum() > 0.99 * windows * 2048


def test_rule_counts(spark, odd):
    text = "one two three four five six seven eight nine\n" * 2 + "a #b $c\n\n\n" + "tail"
    found = quality_forest.judge_documents(docs(spark, [text, *ODD]), docs(spark, []).selectExpr("doc_id", "1 as quality")).collect()
    row = next(r for r in found if r.doc_id == 0)
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (22, 81, 2, 1, 18)
    assert row.base_failed and not row.kept and len(found) == 10


def test_every_labelled_document_takes_part(spark):
    """The good documents among many labelled ones are found wherever the hash of their ids puts them."""
    ids = spark.range(21000).withColumnRenamed("id", "doc_id")
    last = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(900).collect()]
    labels = ids.withColumn("quality", F.col("doc_id").isin(last).cast("int"))
    words = F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.conv((F.col("doc_id") * 31 + i * i).cast("string"), 10, 36))
    found = quality_forest.judge_documents(ids.withColumn("text", F.array_join(words, " ")), labels)
    assert found.where("oddness is not null").count() == 21000


def test_isolation_forest_sets_odd_rows_apart():
    rng = np.random.default_rng(3)
    good, bad = rng.normal(0, 0.02, (2000, 3)), np.array([[0.9, 0, 0], [0, 0.8, 0.1]] * 20)
    rows = np.vstack([good, bad])
    oddness = quality_forest.IsolationForest(good, rows.min(axis=0), rows.max(axis=0)).oddness(rows)
    threshold = quality_forest.calibrate(oddness, np.arange(len(rows)) < 2000)
    assert (oddness[2000:] > threshold).all() and (oddness[:2000] > threshold).mean() < 0.01


def test_quality_and_language_on_held_out_rows(spark, root):
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, root).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = quality_vote.quality_scores(spark, root).where("held_out").join(labels, "doc_id")
    assert scored.where("predicted = quality").count() > 0.95 * scored.count()


def test_language_and_quality_of_odd_texts(spark, odd):
    rng = np.random.default_rng(4)
    learnt = docs(spark, [prose(rng, 30, x) for x in ("en", "de") * 20], lang=["en", "de"] * 20)
    found = {r.doc_id: r.lang_pred for r in language.identify(odd, language.train_network(learnt)).collect()}
    assert [found[i] for i in (0, 1, 2)] == ["und"] * 3 and found[3] in ("en", "de") and found[5] == found[6]
    assert language.train_network(odd.withColumn("lang", F.lit(None).cast("string"))) is None
    scores = quality_vote.score_quality(odd, odd.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)


def test_long_letter_runs_are_learnt(spark):
    rng = np.random.default_rng(11)
    # Made-up text without spaces, in runs of 8 to 20 characters.
    run = lambda: "".join(map(chr, rng.integers(0x4E00, 0x4F00, rng.integers(8, 20))))
    texts = ["。".join(run() for _ in range(20)) if i % 2 else prose(rng, 30) for i in range(40)]
    learnt = docs(spark, texts, lang=["en", "zh"] * 20)
    found = language.identify(learnt, language.train_network(learnt))
    assert found.where("lang = lang_pred").count() == 40
    cut = language.parts("aé" * 9)
    assert "".join(cut) == "aé" * 9 and max(len(p.encode()) for p in cut) <= 16


def test_network_gradients_match_differences():
    network = language.ByteGru(["a", "b"])
    network.w = [w.astype(np.float64) for w in network.w]
    codes, sizes = language.encode(["abc", "b", "cabca"])
    labels = np.array([0, 1, 1])

    def loss():
        share, (mask, *_) = network.positions(codes, sizes)
        return -(np.log(share[np.arange(3), :, labels]) * mask).sum() / mask.sum()

    slopes = network.gradients(codes, sizes, labels)
    for i, at in ((0, (97, 3)), (1, (2, 20)), (2, (98, 40)), (3, (1, 1)), (4, (5, 1)), (5, (0,))):
        kept = network.w[i][at]
        network.w[i][at] = kept + 1e-3
        up = loss()
        network.w[i][at] = kept - 1e-3
        assert np.isclose((up - loss()) / 2e-3, slopes[i][at], rtol=0.02, atol=1e-4)
        network.w[i][at] = kept


def test_near_copies_and_exact_similarity(spark):
    rng = np.random.default_rng(5)
    base = [prose(rng, 200) for _ in range(12)]
    close = [t.replace(t.split()[50], "changed", 1) for t in base]
    found = {r.doc_id: (r["class"], r.links) for r in near_copies.near_copies(docs(spark, [*base, *close, base[0], *ODD])).collect()}
    assert all(found[i][0] == found[i + 12][0] == i for i in range(12)) and found[24][0] == 0 and found[0][1] == 1
    assert found[25 + 5][0] == found[25 + 6][0] == 30 and found[25 + 3][0] == 28
    left, right = "a b c d e f a b c d e f", "a b c d e f g"
    count = lambda t: Counter(zip(*[t.split()[i:] for i in range(5)]))
    both = sum((count(left) & count(right)).values()) / sum((count(left) | count(right)).values())
    assert np.isclose(near_copies.similarity([left], [right])[0], both)
    assert near_copies.near_copies(docs(spark, ODD).limit(0)).count() == 0


def test_related_texts_meet_whichever_leads_their_band_group(spark):
    rng = np.random.default_rng(10)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    family, texts = [word() for _ in range(300)], []
    for _ in range(30):
        pair = family[:264] + [word() for _ in range(36)]
        texts += [" ".join(pair[:-n] + [word() for _ in range(n)]) for n in (12, 13)]
    bands, slots = 6, 2
    keys = near_copies.band_keys(near_copies.signatures(*near_copies.bags(texts), len(texts), bands * slots), bands, slots)
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (keys[i] == keys[j]).any()]
    alike = near_copies.similarity([texts[i] for i, _ in pairs], [texts[j] for _, j in pairs]) >= 0.8
    want = list(range(len(texts)))
    for (i, j), same in zip(pairs, alike):
        if same:
            low, high = sorted((want[i], want[j]))
            want = [low if c == high else c for c in want]
    assert 20 < sum(alike) < len(pairs) / 4
    found = {r.doc_id: r["class"] for r in near_copies.near_copies(docs(spark, texts), bands=bands, band_slots=slots, exhaustive=True).collect()}
    assert [found[i] for i in range(len(texts))] == want


def test_close_pairs_are_found_in_a_large_family(spark):
    """Pairs at a similarity of 0.8 and more among hundreds of related texts below it."""
    rng = np.random.default_rng(13)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    family, texts = [word() for _ in range(300)], []
    for _ in range(150):
        pair = family[:258] + [word() for _ in range(42)]
        texts += [" ".join(pair[:-n] + [word() for _ in range(n)]) for n in (13, 14)]
    couples = near_copies.similarity(texts[::2], texts[1::2])
    others = near_copies.similarity(texts[:-2:2], texts[2::2])
    assert couples.min() >= 0.8 > others.max() > 0.7
    found = {r.doc_id: r["class"] for r in near_copies.near_copies(docs(spark, texts)).collect()}
    assert sum(found[i] == found[i + 1] == i for i in range(0, 300, 2)) >= 0.95 * 150


def test_no_link_between_related_texts_is_missed(spark):
    """Chains of close texts, each a little off the one before, among many related ones that are not close."""
    rng = np.random.default_rng(17)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    family, texts = [word() for _ in range(300)], []
    for _ in range(60):
        pair = family[:264] + [word() for _ in range(36)]
        texts += [" ".join(pair[:-n] + [word() for _ in range(n)]) for n in (12, 13)]
    rng.shuffle(texts)
    bands, slots = 3, 1
    keys = near_copies.band_keys(near_copies.signatures(*near_copies.bags(texts), len(texts), bands * slots), bands, slots)
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (keys[i] == keys[j]).any()]
    alike = near_copies.similarity([texts[i] for i, _ in pairs], [texts[j] for _, j in pairs]) >= 0.8
    close = [pair for pair, same in zip(pairs, alike) if same]
    found = {r.doc_id: r["class"] for r in near_copies.near_copies(docs(spark, texts), bands=bands, band_slots=slots).collect()}
    assert len(close) > 40 and all(found[i] == found[j] for i, j in close)


def brute_force(texts, span):
    texts = [(t or "").encode() for t in texts]
    strings = Counter(t[i:i + span] for t in texts for i in range(len(t) - span + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - span + 1):
            if strings[t[i:i + span]] > 1:
                gone[i:i + span] = True
        out.append(bytes(np.frombuffer(t, np.uint8)[~gone]))
    return out


def test_repeats_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    shared, other = prose(rng, 30), prose(rng, 12)
    texts = [prose(rng, 20) + shared + prose(rng, 5), shared[7:-3], prose(rng, 9) + other + "é" + shared[:150], other + prose(rng, 3),
             "ab" * 200, "ab" * 90 + "c", prose(rng, 40), *ODD[:7]]
    found = {r.doc_id: bytes(r.kept) for r in repeats.cut_repeats(docs(spark, texts), span=100, keep_first=False).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts, 100)
    first = {r.doc_id: bytes(r.kept).decode() for r in repeats.cut_repeats(docs(spark, texts), span=100, characters=True).collect()}
    assert shared in first[0] and len(first[1]) < 100 and other in first[2] and other not in first[3]


@pytest.mark.parametrize("words", [False, True])
def test_repeats_hash_little_text_at_once(monkeypatch, words):
    rng = np.random.default_rng(10)
    texts = [prose(rng, 300) for _ in range(400)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(400), "copy": range(400), "text": texts})
    sizes, hashes = [], repeats.StringHashes
    monkeypatch.setattr(repeats, "StringHashes", lambda data: sizes.append(len(data)) or hashes(data))
    found = pa.Table.from_batches(repeats._runs(306, words)(iter([batch])))
    assert set(found["doc_id"].to_pylist()) == set(range(400))
    assert sum(map(len, texts)) > 2 * repeats.HASHED_BYTES and max(sizes) < 1.5 * repeats.HASHED_BYTES


def test_passages_of_over_50_words_are_kept_once(spark, small_root):
    rng = np.random.default_rng(9)
    words = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))
    long, short, other, han = words(51), words(30), words(30), "".join(map(chr, rng.integers(0x4E00, 0x9000, 60)))
    texts = [f"{words(9)} {long} {words(5)}", f"{words(7)}\n{long.replace(' ', '  ', 3)}\n{words(8)}", f"{words(5)} {short} {words(4)}", f"{other} {words(6)}",
             f"{words(3)} {short} {other} {words(2)}", f"{words(4)} {han}", f"é{han} {words(4)}", f"{words(2)} {long[5:]} {words(2)}"]
    rows = docs(spark, texts).drop("copy").withColumn("n_chars", F.length("text").cast("long"))
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, rows, small_root).collect()}
    # Two neighbouring passages of 30 words, each repeated elsewhere, are no repeated passage of 60.
    assert [found[i] == t for i, t in enumerate(texts)] == [True, False, True, True, True, True, False, True]
    assert found[1].split() == texts[1].split()[:7] + texts[1].split()[-8:] and found[6] == "é" + texts[6][61:]


def test_shards_are_near_equal_and_keep_equal_texts_together(spark):
    rng = np.random.default_rng(7)
    texts = [prose(rng, int(n)) for n in rng.integers(1, 60, 1500)]
    texts += texts[:300]
    dims = {"size": F.length("text")}
    rows = shards.shard(docs(spark, texts), dims, 6).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() < 1.1 * sizes.min()
    assert rows.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    assert shards.shard(docs(spark, ODD), dims, 4).count() == len(ODD) and shards.shard(docs(spark, ODD).limit(0), dims, 4).count() == 0


def test_mixing_meets_its_targets(spark):
    rng = np.random.default_rng(8)
    langs = ["en"] * 150 + ["de"] * 50
    texts = [prose(rng, 60, x) for x in langs]
    found = mixing.mix_domains(docs(spark, texts, lang=langs), weights={"en": 1, "de": 1}).toPandas()
    totals = (found.tokens * found.rate).groupby(found.domain).sum()
    assert abs(totals["en"] / totals["de"] - 1) < 0.1 and (found.rate >= 0).all()
    rows = docs(spark, texts + ODD, lang=langs + [None] * len(ODD))
    assert mixing.mix_domains(rows).count() == len(texts) + len(ODD)
    assert (mixing.mix_domains(rows, least_rate=1.0).toPandas().copies >= 1).all()
    assert mixing.mix_domains(rows.withColumn("lang", F.lit(None).cast("string"))).where("rate != 1").count() == 0


def test_mixing_knows_domains_too_rare_for_the_sample(spark):
    rng = np.random.default_rng(12)
    last = {r.id for r in spark.range(300).orderBy(F.xxhash64("id").desc()).limit(6).collect()}
    langs = ["de" if i in last else "en" for i in range(300)]
    rows = docs(spark, [prose(rng, 60, x) for x in langs], lang=langs)
    found = mixing.mix_domains(rows, weights={"en": 3, "de": 1}, labelled_docs=60).toPandas()
    assert set(found.doc_id[found.domain == "de"]) == last
    totals = (found.tokens * found.rate).groupby(found.domain).sum()
    assert abs(totals["en"] / totals["de"] / 3 - 1) < 0.1


def test_numbers_have_no_gap(spark):
    rows = saved(spark.range(5000).selectExpr("id", "id % 3 = 0 as side"), "test-numbers")
    found = numbered(rows, "side", ["id"], "n").groupBy("side").agg(F.count_distinct("n").alias("n"), F.max("n").alias("last")).collect()
    assert all(r.n == r.last + 1 for r in found)


def test_documents_without_an_id_stay(spark, small_root):
    good = spark.read.parquet(f"{small_root}/documents.parquet").join(spark.read.parquet(f"{small_root}/labels.parquet").where("quality = 1"), "doc_id", "left_semi")
    rows = saved(good.dropDuplicates(["text"]).orderBy("doc_id").limit(20).withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id"))), "test-pipeline")
    kept = saved(corpus_pipeline.keep_good(spark, rows, small_root), "test-pipeline")
    once = corpus_pipeline.keep_one_copy(spark, kept.union(kept), small_root)
    assert kept.where("doc_id >= 1L << 62").count() > 0 and kept.where("doc_id is null").count() == 0
    assert once.count() == kept.select("doc_id").distinct().count()


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd_root):
    rows = documents = spark.read.parquet(f"{odd_root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = saved(stage(spark, rows, odd_root), "test-pipeline")
        assert rows.columns == documents.columns and rows.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, rows, odd_root).agg(F.sum("length")).first()[0] > 0


def test_pipeline_keeps_clashing_columns_and_unlabelled_documents(spark, tmp_path):
    rng = np.random.default_rng(14)
    passage = prose(rng, 60)
    texts = [f"{prose(rng, 40)} {passage} {prose(rng, 9)}" for _ in range(3)]
    rows = docs(spark, texts, lang=["en"] * 3, source=["web"] * 3).withColumns(
        {"n_chars": F.length("text").cast("long"), "spans": F.lit("s"), "kept": F.lit("k"), "_quality": F.lit(9)})
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    none.write.parquet(f"{tmp_path}/labels.parquet")
    kept = rows
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, kept, str(tmp_path)), "test-pipeline")
        assert kept.columns == rows.columns
        assert kept.where("score = 'x' and copy = 2 and spans = 's' and kept = 'k' and _quality = 9").select("doc_id").distinct().count() == 3
    assert kept.where(F.contains("text", F.lit(passage))).select("doc_id").distinct().count() == 1
    rows.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_all_texts_of_a_group_are_compared_across_blocks(spark, monkeypatch):
    """Links are found in one pass over blocks of texts, also where a text lists a shingle more than once."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 30)
    rng = np.random.default_rng(17)
    family = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(50):
        own = family[:130] + [f"own{i}x{j}" for j in range(20)]
        texts += [" ".join([*own, *["again"] * 9]), " ".join([*own[:-2], "x", "y", *["again"] * int(rng.integers(7, 10))])]
    members = spark.createDataFrame([(1, i, i) for i in range(100)], "band long, node long, class long")
    found = {tuple(r) for r in near_copies.links_within(members, docs(spark, texts).select("doc_id", "text"), 0.85, 4).collect()}
    pairs = [(i, j) for j in range(100) for i in range(j)]
    alike = near_copies.similarity([texts[i] for i, _ in pairs], [texts[j] for _, j in pairs]) >= 0.85
    assert found == {p for p, same in zip(pairs, alike) if same} == {(i, i + 1) for i in range(0, 100, 2)}
