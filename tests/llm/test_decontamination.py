"""Benchmark questions in documents: word for word, with other values, short ones, and none where only phrases are shared."""

import os

import pytest

from tillroll.llm import decontamination

#: Made up for the test.
QUESTIONS = {
    1: "A train leaves the old station at 40 km and Peter waits 12 minutes before he sells every ticket",
    2: "What is the capital of France?",
    3: "Find the median of 3, 14, 15, 92, 65, 35, 89, 79, 32, 38, 46, 26, 43, 38, 32",
    4: "Who wrote Hamlet?",
    5: "A farmer has 3 red barns and 5 green sheds, and fills each of them with hay before winter comes",
    6: "When Peter meets his sister at noon, Peter gives her half of the stamps that Peter bought in town",
    7: "too short",
    8: None,
    9: "",
}
DOCUMENTS = {
    "Some lines first. " + QUESTIONS[1] + " and more": {1},
    QUESTIONS[1].replace("40", "75").replace("12", "9").replace("Peter", "Maria") + " today": {1},
    "Quiz\nWhat is the capital of France?": {2},
    "notes\n" + QUESTIONS[3]: {3},
    "Who wrote Hamlet?": {4},
    "Question: who wrote Hamlet\nAnswer: he did": {4},
    "Nobody knows who wrote Hamlet in those days, they say": set(),
    QUESTIONS[5].replace("3 red", "5 red"): {5},
    QUESTIONS[6].replace("Peter", "Mary Ann"): {6},
    "What is the capital needed for a farmer who has barns and fills each of them with hay?": set(),
    "The train leaves the old station, and he sells stamps that were bought in town": set(),
    "too short": set(),
    "": set(),
    None: set(),
}


def tables(spark, texts=(*DOCUMENTS, next(iter(DOCUMENTS)))):
    # Columns of the result's names show that such columns do no harm.
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, share double")
    return docs, spark.createDataFrame([(i, t, "x") for i, t in QUESTIONS.items()], "item_id long, text string, hash string")


def test_questions_are_found_in_every_guise(spark):
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(*tables(spark)).collect()}
    want = [*DOCUMENTS.values(), {1}]
    assert found == {(i, item) for i, items in enumerate(want) for item in items}


def test_clean_rows_are_kept_whole(spark):
    docs, questions = tables(spark)
    kept = decontamination.drop_leaks(docs, questions)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, items in enumerate(DOCUMENTS.values()) if not items}
    assert decontamination.drop_leaks(docs, questions.limit(0)).count() == docs.count()
    assert decontamination.find_leaks(docs.limit(0), questions).count() == 0


def test_supplied_questions_in_supplied_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plain = lambda text: " ".join((text or "").split())
    questions = [(r["item_id"], plain(r["text"])) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    docs = {r["doc_id"]: plain(r["text"]) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    whole = {(d, q) for d, text in docs.items() for q, question in questions if question and question in text}
    found = {(r["doc_id"], r["item_id"]): r["share"] for r in decontamination.document_leaks(spark, root).collect()}
    assert whole and all(found.get(pair) == pytest.approx(1) for pair in whole)
    # What else is found shares long stretches of words with its question.
    for doc, item in found.keys() - whole:
        words = dict(questions)[item].split()
        assert any(" ".join(words[i : i + 6]) in docs[doc] for i in range(len(words) - 5))
