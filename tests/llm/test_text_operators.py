"""Text operators on small made-up rows: nulls, empty texts, repeated rows, no rows, clashing columns."""

import os

import numpy as np
import pytest

from tillroll.llm import bpe, language_id, license_scan, lm_scoring, quality_classifier, quality_rules, simhash, token_files, url_rules
from tillroll.llm.links import components, local_roots

PROSE = "The quick brown fox jumps over the lazy dog near the river bank while seven small birds sing in the old tree"
TEXTS = [PROSE, PROSE, PROSE + " again", None, "", "  \n ", "Été à Paris, çà et là.\nOui 12,5 !", "x" * 5000, "Released under the MIT License."]


@pytest.fixture()
def docs(spark):
    rows = [(i if i != 7 else None, t, "en" if i % 2 else None, "s", i, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, words string")


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.read_tokenizer()


def test_bpe_matches_the_tokenizers_library(tokenizer):
    from tokenizers import Tokenizer

    model, own = Tokenizer.from_str(tokenizer), bpe.Bpe(tokenizer)
    odd = ["a  b", " a\n\n b ", "don't  <|endoftext|> x", "  é　漢😀", "a \n\tb", "!!??  ..", "İK²½"]
    for text in [*filter(None, TEXTS), *odd]:
        ids = model.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == model.decode(ids, skip_special_tokens=False)


def test_round_trip(docs, tokenizer):
    got = bpe.round_trip(docs, tokenizer).collect()
    assert sorted(r["decoded"] for r in got) == sorted(t or "" for t in TEXTS)
    assert bpe.round_trip(docs.limit(0), tokenizer).count() == 0


def test_near_duplicates_and_survivors(docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert got[1]["component_id"] == 0 and got[5]["component_id"] == 3 and got[3]["fingerprint"] == "0" * 16
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {0, 3, None} <= ids and not ids & {1, 4, 5}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_gray_tree_finds_every_connection():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 40, dtype=np.uint64)[rng.integers(0, 40, 900)]
    for _ in range(4):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    prints = np.unique(prints)
    want = local_roots(len(prints), *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4))
    assert (local_roots(len(prints), *simhash.GrayTree(prints).links(4)) == want).all()


def test_large_groups_are_dealt_out_without_loss(spark):
    prints = spark.createDataFrame([(1 << i,) for i in range(60)] + [(-1,)], "print long")
    roots = {r["node"]: r["root"] for r in components(simhash.near_links(prints, 4, most=7)).collect()}
    assert len(roots) == 60 and len(set(roots.values())) == 1


def test_token_files_round_trip(spark, docs, scratch, tokenizer):
    token_files.write_token_files(docs, f"{scratch}/t", tokenizer)
    rows = token_files.read_token_files(spark, f"{scratch}/t").orderBy("place").collect()
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in rows), key=lambda i: -1 if i is None else i)
    own = bpe.Bpe(tokenizer)
    assert sorted(own.decode(bytes(r["ids"])[:-4]) for r in rows) == sorted(t or "" for t in TEXTS)


def test_code_lengths_fill_the_code_and_keep_the_limit():
    counts = np.array([2**k for k in range(30)])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths.max() == 8 and sum(2.0 ** -int(n) for n in lengths) == 1 and (np.diff(lengths) <= 0).all()


def test_licenses(docs):
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    assert (got[8]["n_base"], got[8]["first_word"], got[8]["base_labels"], got[8]["score"]) == (1, 1, "mit", 1.0)
    assert (got[3]["n_words"], got[3]["first_word"], got[3]["labels"]) == (0, None, "")


def test_licence_phrase_cut_off_by_the_start_of_a_text(spark):
    # "mit" and "license" are the rarest words of "under the mit license" here.
    texts = ["The MIT License", "MIT License", "Under the bridge", "Go under the tree", "It is under the MIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(docs).collect()}
    assert got == {0: "", 1: "", 2: "", 3: "", 4: "mit"}


def test_gpl_headers_of_source_files(spark):
    header = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    texts = [
        header,
        header.replace("version 3", "version 2"),
        header.replace("either version 3", "version 2"),
        "modify it under the terms of version 2 of the GNU General Public License",
        header.replace("General", "Lesser General"),
        "The GNU General Public License as published by the Free Software Foundation has several versions",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(docs).collect()}
    assert got == {0: "gpl-3", 1: "gpl-2", 2: "gpl-2", 3: "gpl-2", 4: "lgpl", 5: ""}


def test_urls(spark):
    urls = ["http://a.example.com/en/1", "http://www.example.com/en/1?x", "http://notexample.com/en/", "HTTP://X.NET/es/", "http://x.net/de/", "x.net/es/", None, "http://com"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    want = [("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("com/", "allow"), ("net/es/", "block")]
    assert [got[i] for i in range(8)] == want + [(None, "allow")] * 4
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'block'").count() == 0


def test_quality_counts(spark):
    text = "a b c d e f\na b c d e f\n#x"
    docs = spark.createDataFrame([(1, text, "en", None), (2, None, None, None)], "doc_id long, text string, lang string, source string")
    one, two = quality_rules.text_statistics(docs).orderBy("row.doc_id").collect()
    assert tuple(one)[1:] == (13, 14, 1, 3, 1, 12) and tuple(two)[1:] == (0,) * 6
    assert quality_rules.keep_good(docs).count() == 0


def test_outliers_of_small_sources_and_languages(spark):
    odd = " ".join(f"{w}##" for w in PROSE.split())
    rows = [(i, PROSE, "en", f"s{i}") for i in range(40)] + [(40, odd, "en", "s40"), (41, odd, "fr", None), (42, PROSE, None, "s42")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality_rules.keep_good(docs).collect()} == {*range(40), 42}


def test_cluster_of_outliers_near_the_medians(spark):
    # Made-up counts: word lengths vary widely, and 150 texts full of symbols have the median length,
    # so that they lie nearer to the medians than a good part of the others.
    from statistics import NormalDist

    lengths = [5 + 1.5 * NormalDist().inv_cdf((i + 0.5) / 850) for i in range(850)]
    rows = [(400, round(400 * x), 0, 1, 0, 0, "en", "s") for x in lengths] + [(400, 2000, 400, 1, 0, 0, "en", "s")] * 150
    numbers = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in quality_rules.COUNTS) + ", lang string, source string")
    for parts in (1, 5):
        judged = quality_rules.judge_counts(numbers.repartition(parts)).groupBy("n_symbols", "kept").count().collect()
        assert sorted(map(tuple, judged)) == [(0, True, 850), (400, False, 150)]


def test_quality_of_an_empty_table(docs):
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_languages_held_out():
    rng = np.random.default_rng(0)
    words = {"a": ["the", "with", "and", "thing"], "b": ["que", "los", "niño", "para"]}
    make = lambda lang: " ".join(rng.choice(words[lang], 30)).encode()
    labels = ["a", "b"] * 100
    net = language_id.ByteConvNet.train(language_id.windows([make(x) for x in labels])[0], labels)
    assert net.predict([make("a"), make("b")], net.tables())[0] == ["a", "b"]


def test_scores_of_texts(docs):
    from pyspark.sql import functions as F

    rows = lm_scoring.score_texts(docs.withColumn("trained", F.lit(True))).collect()
    assert len(rows) == len(TEXTS) and all(r["n_known"] == r["n_tokens"] and r["score"] < 0 for r in rows)
    model = lm_scoring.ByteModel.fit(*lm_scoring.context_counts([b"abcabc", b"abd"]), total=11)
    assert np.allclose((10 ** model.log10.reshape(-1, 256).astype(float)).sum(axis=1), 1, atol=1e-4)


def test_rare_contexts_count_in_full(spark, monkeypatch):
    texts = [PROSE] * 40 + ["Room 169 is free", "Été 1691 à Paris", "room 19 and 61", None, "x169"]
    docs = spark.createDataFrame([(i, t, i < 42) for i, t in enumerate(texts)], "doc_id long, text string, trained boolean")
    raw = [(t or "").encode() for t in texts]
    model = lm_scoring.ByteModel.fit(*lm_scoring.context_counts(raw[:42]), total=0)
    for parts in (1 << 15, 200, 8):
        monkeypatch.setattr(lm_scoring, "MODEL_PARTS", parts)
        got = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs).collect()}
        assert [got[i] for i in range(len(texts))] == pytest.approx(model.score(raw).tolist(), rel=1e-5)


def test_classifier_on_labelled_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = quality_classifier.classify_documents(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right = scored.where("kept = (quality = 1)").count()
    assert right >= 0.97 * scored.count()


def test_classifier_without_labels_keeps_everything(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.keep_good(docs, labels).count() == len(TEXTS)
