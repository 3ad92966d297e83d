"""Token alignment against a plain merge of both token sequences, text by text."""

import collections
import hashlib
import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import token_alignment
from tillroll.llm.bpe import byte_characters, read_tokenizer

#: Made up for the test: odd spacing, signs, special tokens as text, characters of several bytes.
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "two  spaces", "a\nb\n\nc", "tab\t end", "<|endoftext|> <s> </s> <unk>",
    "Grüße, naïve café — 東京 🙂🙂", "isn't it? 'quoted' ... !!!", "▁ marks ▁a word", "nbsp here   wide", "\x00 zero \x00",
    "12345 67,890.12 €", "aaaa" * 400, "ab cd " * 300 + "end", "\r\n windows \r\n", "repeated text", "repeated text", "ﬁ ligature É é",
]


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    of = {c: k for k, c in enumerate(byte_characters())}
    rows, holds = [], collections.Counter()
    for text in texts:
        whole = " " + (text or "")
        ia = a.encode(whole, add_special_tokens=False).ids if text else []
        ib = b.encode(text) if text else []
        sa = [bytes(of[c] for c in a.id_to_token(i)) for i in ia]
        sb = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ib for p in [b.id_to_piece(i)]]
        if b"".join(sa) != whole.encode() or b"".join(sb) != whole.encode():
            rows.append(None)
            continue
        ends_a, ends_b = np.cumsum(list(map(len, sa))).tolist(), np.cumsum(list(map(len, sb))).tolist()
        links, x = [], 0
        for i, end in enumerate(ends_a):
            start = ends_a[i - 1] if i else 0
            while x < len(ib) and ends_b[x] <= start:
                x += 1
            y = x
            while y < len(ib) and (ends_b[y - 1] if y else 0) < end:
                links.append((ia[i], ib[y]))
                y += 1
        groups, fa, fb = [], 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            ta, tb = ends_a.index(cut) + 1, ends_b.index(cut) + 1
            groups.append(",".join(map(str, ia[fa:ta])) + "|" + ",".join(map(str, ib[fb:tb])))
            fa, fb = ta, tb
        holds.update(set(links))
        rows.append((len(ia), len(ib), groups, links))
    most = collections.Counter()
    for (i, _), n in holds.items():
        most[i] = max(most[i], n)
    out = {}
    for doc_id, row in enumerate(rows):
        if row is None:
            out[doc_id] = (0, 0, 0, 0, 0, 0, "")
            continue
        na, nb, groups, links = row
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        out[doc_id] = (na, nb, len(groups), len(links), sum(holds[p] == most[p[0]] for p in links), sum(holds[p] for p in links), digest)
    return out


def aligned(spark, texts, **options):
    # A column of the result's name shows that such columns do no harm.
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    rows = token_alignment.stored(
        token_alignment.align_documents(docs.repartition(3), read_tokenizer(), token_alignment.read_piece_model()), "aligned"
    )
    return {r[0]: tuple(r[1:]) for r in token_alignment.score_links(rows, **options).collect()}


def test_every_figure_equals_a_plain_merge(spark):
    rng = random.Random(5)
    words = ["sales", "week", "Straße", "l'été", "42", "..", "\n", "東", "x" * 30, "the", "of"]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randrange(400))) for _ in range(30)]
    want = plain_alignment(texts)
    assert sum(w[0] > 0 for w in want.values()) > 45
    assert aligned(spark, texts) == want


def test_rare_pairs_are_looked_up_by_a_join(spark):
    assert aligned(spark, TEXTS, common_pairs=20) == plain_alignment(TEXTS)
    assert aligned(spark, TEXTS, common_pairs=0) == plain_alignment(TEXTS)


def test_empty_table_gives_no_rows(spark):
    assert aligned(spark, []) == {}


def test_stretches_change_nothing():
    rng = np.random.default_rng(1)
    cuts = [np.sort(rng.choice(np.arange(1, 5000), n, replace=False)) for n in (900, 1300)]
    sizes = [np.diff(np.concatenate([[0], c, [5000]])) for c in cuts]
    whole = token_alignment.merge_in_lockstep(*sizes, np.array([5000]), stretch=5000)
    for stretch in (1, 7, 64, 4999):
        for one, other in zip(whole, token_alignment.merge_in_lockstep(*sizes, np.array([5000]), stretch=stretch)):
            assert np.array_equal(one, other)
