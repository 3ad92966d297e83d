"""Whole queries over supplied documents against plain Python that follows each result's definition."""

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import license_scan, simhash, token_files
from tillroll.llm.links import local_roots

ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{ROOT}/{request.param}"


def texts(spark, folder):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates(spark, folder):
    docs = texts(spark, folder)
    prints = {}
    for doc_id, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        bits = [2 * int((hashes >> np.uint64(k) & np.uint64(1)).sum()) > len(hashes) for k in range(64)]
        prints[doc_id] = sum(1 << k for k in range(64) if bits[k])
    ids = np.array(sorted(prints))
    own = np.array([prints[i] for i in ids.tolist()], np.uint64)
    root = ids[local_roots(len(ids), *np.nonzero(np.bitwise_count(own[:, None] ^ own) <= 4))]
    want = {int(i): (f"{int(p):016x}", int(r)) for i, p, r in zip(ids, own, root)}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.link_documents(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("rows", [10, 5_000, 10**6, 10**8, 10**11])
def test_near_fingerprints_meet_in_a_group(rows):
    masks = [m & (1 << 64) - 1 for m in simhash.block_masks(4, rows)]
    rng = np.random.default_rng(rows % 97)
    for flips in [*combinations(range(0, 64, 11), 4), *(rng.choice(64, 4, replace=False) for _ in range(500))]:
        changed = sum(1 << int(k) for k in flips)
        assert any(not changed & m for m in masks)
    # Random fingerprints leave groups that are worth an index of their own.
    assert rows / 2 ** masks[0].bit_count() > 100 or rows < 1000


def test_licence_phrases(spark, folder):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    got = {r["doc_id"]: r for r in license_scan.scan_document_licenses(spark, folder).collect()}
    for doc_id, text in texts(spark, folder).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        found = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        places = [i for i, _ in found]
        want = (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))
        row = got[doc_id]
        assert tuple(row[c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) == want
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(",")) | {""}


def test_licence_tags_and_opening_paragraphs(spark):
    # Made up for the test from public licence texts.
    cases = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: Apache-2.0": "apache-2",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file": "apache-2",
        "The SPDX list names every licence": "",
        None: "",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(docs).collect()} == dict(enumerate(cases.values()))
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_token_files(spark, folder):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    want, start = {}, 0
    for doc_id, text in sorted(texts(spark, folder).items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_files.document_token_files(spark, folder).collect()} == want


def test_texts_with_odd_spaces_are_encoded_whole():
    # Made up for the test: runs of white space, special tokens, and the mark that stands before a text.
    odd = [None, "", " ", "  ", " a", "a ", "a  b", "\x00", "a \x00b", "\x00 a", "x\ny", "x \ny", "x\n y", "it's 'ok' ,", "z\t ", "東 京 é"]
    odd += ["<|endoftext|>", " <|endoftext|> a", "a<|endoftext|>b c", "wide　 a b"]
    source = token_files.read_tokenizer()
    ids, sizes = token_files.TextEncoder(source)(token_files.pa.array(odd))
    plain = Tokenizer.from_str(source)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [plain.encode(t or "", add_special_tokens=False).ids for t in odd]


def test_pipeline_keeps_one_of_each_clean_document(spark):
    folder = f"{ROOT}/sf0.001"
    docs = texts(spark, folder)
    rows = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, folder).collect()}
    kept = [" ".join((docs[i] or "").split()) for i in rows]
    assert len(docs) / 3 < len(rows) < len(docs) and len(set(kept)) == len(kept)
    questions = [" ".join((r["text"] or "").split()) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert not any(question and question in text for question in questions for text in kept)
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert all(n == len(tokenizer.encode(docs[i] or "", add_special_tokens=False).ids) for i, n in rows.items())
