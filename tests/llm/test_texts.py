"""Rules, classifiers, mixing, URL filter and token codec on odd rows and against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyframe.llm.common import labelled_sample
from tallyframe.llm import exact_dedup, language_id, mixing, quality_classifier, quality_rules, sentence_pieces, toxicity, url_filter


def test_text_statistics(spark, odd_docs, sf_mid):
    for docs in (odd_docs, spark.read.parquet(f"{sf_mid}/documents.parquet").limit(300)):
        want = Counter()
        for r in docs.select("doc_id", "text").collect():
            text = r.text or ""
            words = re.findall(r"[^\x20\x09-\x0d]+", text)
            windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
            times, covered = Counter(windows), set()
            for k, window in enumerate(windows):
                if times[window] > 1:
                    covered.update(range(k, k + 8))
            lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", x)]
            want[r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                 len(lines) - len(set(lines)), len(covered)] += 1
        got = quality_rules.judge_quality(docs).select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
        assert Counter(map(tuple, got)) == want


def expected_targets(sizes: dict) -> dict:
    """The targets by repeated sharing: what a full source can't take goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_sources, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * level > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_sources}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    return target


def test_mix_of_small_sources(spark, sf_small):
    """Sources of ten documents meet their targets, too; rates follow a document's size."""
    rows = mixing.mix_sources(spark.read.parquet(f"{sf_small}/documents.parquet")).collect()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.copies * r["size"]
        assert 0 <= r.copies <= 2
    want = expected_targets(sizes)
    assert {r.source: round(r.target, 3) for r in rows} == {s: round(t, 3) for s, t in want.items()}
    for source in sizes:
        own = {(r["size"], r.rate) for r in rows if r.source == source and r["size"]}
        partial = 0 < want[source] < 2 * sizes[source]
        assert abs(taken[source] - want[source]) <= 0.02 * want[source]
        assert len({rate for _, rate in own}) > 1 or not partial


def test_columns_of_any_name_stay(spark, odd_docs):
    names = ["_size", "_sha", "size", "sha", "copies", "doc", "doc_size", "id", "score", "_id"]
    docs = odd_docs.withColumns({name: F.lit(i) for i, name in enumerate(names)})
    for stage in (mixing.mixed_documents, exact_dedup.drop_exact_copies):
        found = stage(docs)
        assert found.columns == docs.columns
        assert {tuple(r[n] for n in names) for r in found.collect()} == {tuple(range(len(names)))}
    scored = toxicity.map_texts(docs, lambda texts: [[0.5] * len(texts)], "Score double")
    assert {r.Score for r in scored.collect()} == {0.5}


def test_texts_without_letters_have_no_language():
    scorer = language_id.language_scorer(*language_id.fit_languages(["the cat", "die katze"] * 4, ["en", "de"] * 4))
    assert [lang == "und" for lang in scorer(["", "12 ²½①", "_-_", "a1", "ß"])[0]] == [True, True, True, False, False]


def test_toxic_passages_in_long_texts(spark):
    """A toxic passage among clean ones is found, however long the whole. All words are made up."""
    words = [f"word{i}" for i in range(400)]
    rng = np.random.default_rng(0)
    clean = lambda n: " ".join(rng.choice(words, n))
    toxic = lambda n: " ".join(rng.choice([*words, *["badword", "worseword"] * 30], n))
    docs = [(i, toxic(200) if i % 5 == 0 else clean(200), int(i % 5 == 0)) for i in range(200)]
    labelled = spark.createDataFrame(docs, "doc_id long, text string, label int")
    asked = [(1000 + n, " ".join([clean(60 * n), toxic(130), clean(60 * n)])) for n in (2, 10, 40)]
    asked += [(2000 + n, clean(120 * n)) for n in (1, 10, 40)]
    table = labelled.select("doc_id", "text").union(spark.createDataFrame(asked, "doc_id long, text string"))
    scored = toxicity.score_toxicity(table, labelled.select("doc_id", "label")).where("doc_id >= 1000").collect()
    assert {r.doc_id: r.score >= toxicity.CUT for r in scored} == {i: i < 2000 for i, _ in asked}


def test_toxicity_is_learned_from_every_label(spark, monkeypatch):
    """Numbers of texts, words and thresholds cover all labelled rows, in any number of parts. All words are made up."""
    monkeypatch.setattr(toxicity, "PART_ROWS", 1000)
    rows = spark.range(12_000).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("label"))
    text = F.concat(F.when(F.col("label") == 1, F.lit("badword ")).otherwise(F.lit("fineword ")), F.lit("common word "), F.col("doc_id") % 50)
    docs = rows.select("doc_id", text.alias("text"))
    seen, judged, weigh, choose = [], [], toxicity.word_weights, toxicity.choose_thresholds
    monkeypatch.setattr(toxicity, "word_weights", lambda texts: seen.append(weigh(texts)) or weigh(texts))
    monkeypatch.setattr(toxicity, "choose_thresholds", lambda net, texts: judged.append(texts.count()) or choose(net, texts))
    scored = toxicity.score_toxicity(docs, rows).join(rows, "doc_id")
    assert max(seen[0]["texts"].to_pylist()) + judged[0] == 12_000
    assert scored.where((F.col("score") >= toxicity.CUT) != (F.col("label") == 1)).isEmpty()


def test_only_labelled_texts_are_shuffled(spark):
    """Texts without a label are dropped before the join; repeated and missing ids join as they are."""
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text")).union(
        spark.createDataFrame([(7, "again"), (14, ""), (None, "no id")], "doc_id long, text string"))
    known = spark.range(0, 3000, 7).select(F.col("id").alias("doc_id"), F.lit(1).alias("label"))
    found = toxicity.labelled_texts(docs, known.union(known.where("doc_id = 14")))
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(0, 3000, 7), 7, 14])
    plan = found._jdf.queryExecution().executedPlan().toString()
    text_side = plan[plan.index("SortMergeJoin"):].split("Exchange hashpartitioning")[1]
    assert "BroadcastHashJoin" in text_side and "LeftSemi" in text_side


def test_samples_hold_stretches_of_long_texts(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.array_join(F.transform(
        F.sequence(F.lit(100), F.lit(999)), lambda n: n.cast("string")), " ").alias("text"))
    whole = docs.first().text
    sample = labelled_sample(docs, docs.select("doc_id", F.lit(1).alias("label")), rows=40, max_chars=60).collect()
    assert len(sample) == 40 and all(len(r.text) == 60 and r.text in whole for r in sample)
    assert len({r.text for r in sample}) > 30


def test_mix_meets_its_targets(spark, odd_docs, no_docs, sf_mid):
    mixed = mixing.mix_sources(spark.read.parquet(f"{sf_mid}/documents.parquet")).groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"),
        F.sum("size").alias("size"), F.max("copies").alias("most")).collect()
    assert abs(sum(r.target for r in mixed) / sum(r["size"] for r in mixed) - 1.5) < 1e-6
    assert all(abs(r.taken - r.target) <= 0.02 * r.target and r.most <= 2 for r in mixed)
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(no_docs).isEmpty()


def test_codec_equals_the_library(spark, odd_docs, no_docs, model_file, sf_mid):
    library, codec = SentencePieceProcessor(model_file=model_file), sentence_pieces.PieceCodec(model_file)
    texts = [r.text for r in spark.read.parquet(f"{sf_mid}/documents.parquet").limit(200).collect()]
    for text in texts + ["", " ", "▁", "a  b\n\n\tc", "é😀\x00", "<s></s><0x0A>", "aaaaaaaaaaaaaaaa", "m². x_y"]:
        ids = library.encode(text, add_eos=True)
        assert codec.encode(text) == ids and codec.decode(ids) == library.decode(ids)
        assert codec.round_trip(text) == (" ".join(map(str, ids)), library.decode(ids))
    tokens = sentence_pieces.encode_texts(odd_docs.select("doc_id", "text", "n"), model_file)
    assert tokens.columns == ["doc_id", "n", "ids"] and tokens.count() == odd_docs.count()
    assert sentence_pieces.encode_texts(no_docs, model_file).isEmpty()


def test_classifiers_on_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    langs = language_id.document_languages(spark, sf_mid).where("held_out").join(docs, "doc_id").where("lang is not null")
    assert langs.where("lang = lang_pred").count() > 0.97 * langs.count()
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    quality = quality_classifier.document_quality(spark, sf_mid).where("held_out").join(labels, "doc_id")
    assert quality.where("predicted = quality").count() > 0.95 * quality.count()
    toxic = toxicity.document_toxicity(spark, sf_mid).where("held_out").join(labels, "doc_id")
    means = {r.toxic: r.mean for r in toxic.groupBy("toxic").agg(F.mean("score").alias("mean")).collect()}
    assert means[1] > means[0] + 0.3


def test_classifiers_without_usable_labels(odd_docs, no_docs):
    labelled = odd_docs.select("doc_id", F.lit(1).alias("label"))
    small = odd_docs.select("doc_id", "text")
    assert quality_classifier.score_quality(small, labelled).where("score = 1").count() == odd_docs.count()
    assert toxicity.score_toxicity(small, labelled).where("score = 0").count() == odd_docs.count()
    assert language_id.identify_languages(small, labelled.limit(0)).where("lang_pred = 'und'").count() == odd_docs.count()
    assert quality_classifier.accepted_documents(odd_docs, labelled).columns == odd_docs.columns
    found = {r.doc_id: r for r in language_id.identify_languages(
        small, odd_docs.select("doc_id", F.col("lang").alias("label"))).collect()}
    assert found[3].lang_pred == found[4].lang_pred == "und" and found[3].score == 0


def test_url_rules_and_templates(spark):
    urls = {  # made up for the test
        "https://WWW.example.org/en/17?x#y": ("www.example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/2": ("notexample.org", "/es/2", "org/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.org": ("a.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    urls |= {f"http://casino.net/{k}": ("casino.net", f"/{k}", None, "block") for k in range(9)}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    unwanted = F.when(F.col("host").contains("casino"), 1)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, unwanted).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0), unwanted).isEmpty()


def verdicts_of(spark, urls, folder):
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return {urls[r.page_id]: r.verdict for r in url_filter.page_verdicts(spark, str(folder)).collect()}


def test_single_unwanted_words_do_not_block_a_host(spark, tmp_path):
    urls = [f"http://a.net/en/{k}" for k in range(40)] + ["http://a.net/en/alphabets", "http://a.net/en/adult-education"]
    urls.append("http://alphabets.net/en/1")
    assert set(verdicts_of(spark, urls, tmp_path).values()) == {"allow"}


def test_all_kinds_of_unwanted_hosts_are_blocked(spark, tmp_path):
    hosts = ["cheap-pills", "poker24", "xxx-tube", "keygens", "paydayloans", "ads-track"]  # made up for the test
    got = verdicts_of(spark, [f"http://{h}.net/en/{k}" for h in hosts + ["pillar", "essex"] for k in range(3)], tmp_path)
    assert {u for u, verdict in got.items() if verdict == "allow"} == {
        f"http://{h}.net/en/{k}" for h in ("pillar", "essex") for k in range(3)}


def test_small_and_deep_unwanted_sections_are_blocked(spark):
    clean = [f"http://a.net/{k % 7}/{k % 5}/{k % 3}/news/{k}" for k in range(300)]
    unwanted = [f"http://a.net/{k % 7}/{k % 5}/{k % 3}/casino/{k}" for k in range(9)]
    pages = spark.createDataFrame(list(enumerate(clean + unwanted)), "page_id long, url string")
    got = url_filter.judge_urls(pages, F.col("path").contains("casino")).where("verdict = 'block'").collect()
    assert {r.page_id for r in got} == set(range(300, 309))
