"""The insults in this module are invented words inserted into synthetic text."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import jobs
from shelfcast.llm.toxicity import ToxicityTrainingConfig, fit_toxicity, minimise_risk
from tests.llm.corpus import CORPUS_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text


def make_text(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(20 + doc_id % 150, doc_id).split()
    for _ in range(3 if doc_id % 8 == 0 else 0):
        insult = rng.choice(["zyxq", "qqwv", "Vvkz", "jjxp"]) + rng.choice(
            ["", "ish", "er!", "head"]
        )
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(800)]
    return fit_toxicity(
        documents(spark, rows[:320:8]),
        documents(spark, [*rows, (None, None)]),
        prior=1 / 8,
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    scored = model.score(
        documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000, 1400)])
    ).collect()
    assert sum(row.predicted != (row.doc_id % 8 == 0) for row in scored) <= 4
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.words == "mine"
        for row in scored
    )


def test_flags_toxicity_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    filler = "and so on " * 100_000
    texts = [f"{filler} zyxq qqwvish vvkzhead", filler, *EDGE_CASE_TEXTS]
    scored_df = model.score(documents(spark, list(enumerate(texts)))).select(
        "doc_id", "predicted"
    )
    assert sorted(scored_df.collect()) == [
        (doc_id, int(doc_id == 0)) for doc_id in range(len(texts))
    ]
    assert model.score(documents(spark, [])).collect() == []


def test_model_is_invariant_to_row_order_and_duplicates(spark, model):
    rows = [(doc_id, make_text(doc_id)) for doc_id in reversed(range(800))]
    positives = [row for row in rows if row[0] < 320 and row[0] % 8 == 0] * 2
    unlabelled_df = documents(spark, [*rows, (1, ""), *rows[:1] * 400]).repartition(5)
    assert (
        fit_toxicity(documents(spark, positives), unlabelled_df, prior=1 / 8) == model
    )


def test_negative_class_risk_estimate_stays_approximately_non_negative():
    # Each positive has a unique term, so an unconstrained fit would drive the risk estimate down to -prior.
    terms = pa.array(
        [[term_id] for term_id in range(50)] + [[]] * 200, pa.list_(pa.int32())
    )
    examples = pa.table(
        {"terms": terms, "positive": np.arange(250) < 50, "length": np.zeros(250)}
    )
    weights, (_, bias) = np.split(
        minimise_risk(examples, 50, 0.2, ToxicityTrainingConfig()), [50]
    )
    unlabelled_score = 1 / (1 + np.exp(-bias))
    positive_score = np.mean(1 / (1 + np.exp(-bias - weights)))
    assert unlabelled_score - 0.2 * positive_score > -0.05


def test_predicts_non_toxic_when_trained_without_positives(spark):
    docs = documents(spark, [(8, make_text(8))])
    assert (
        fit_toxicity(documents(spark, []), docs, prior=0.9)
        .score(docs)
        .first()
        .predicted
        == 0
    )


def test_job_does_not_leak_held_out_labels(spark, tmp_path):
    def run_job(data_dir, flip_labels):
        held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(400)]
        toxic = [
            int((doc_id % 8 == 0) != (flip_labels and is_held_out))
            for doc_id, is_held_out in enumerate(held_out)
        ]
        rows = [{"doc_id": doc_id, "text": make_text(doc_id)} for doc_id in range(400)]
        data_dir.mkdir()
        pq.write_table(
            pa.Table.from_pylist(rows, CORPUS_SCHEMA), data_dir / "documents.parquet"
        )
        pq.write_table(
            pa.table({"doc_id": range(401), "toxic": [*toxic, None]}),
            data_dir / "labels.parquet",
        )
        scored = sorted(jobs.toxicity_scores(spark, str(data_dir)).collect())
        assert [row.held_out for row in scored] == held_out
        return scored

    baseline = run_job(tmp_path / "true", flip_labels=False)
    assert run_job(tmp_path / "flipped", flip_labels=True) == baseline
    assert (
        sum(row.predicted != (row.doc_id % 8 == 0) for row in baseline if row.held_out)
        <= 1
    )
