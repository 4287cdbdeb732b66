from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, vocabulary):
    clean = [
        (doc_id, generate_text(200, doc_id), "en", "a" if doc_id < 10 else "b")
        for doc_id in range(70)
    ]
    edge_cases = [
        (100 + i, text, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, clean[0][1].upper()])
    ]
    duplicates = [
        (200, clean[20][1].lower(), "en", "b"),
        clean[1],
        (201, replace_random_words(clean[2][1], 1, 0), "en", "b"),
    ]
    docs, counts = documents(spark, clean + edge_cases + duplicates), {}
    input_dtypes = docs.dtypes
    text_by_id = {row[0]: row[1] for row in clean + duplicates}
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        run_stage(spark, docs, "unused").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts[name] = Counter(row.doc_id for row in docs.collect())

    assert counts["quality_rules"] == Counter([*range(70), 200, 1, 201])
    assert counts["exact_dedup"] == Counter({*range(70), 200, 201} - {20})
    assert counts["near_dedup"] == Counter({*range(70), 200} - {20})
    assert [counts["source_mix"][doc_id] for doc_id in range(10)] == [3] * 10
    assert abs(counts["source_mix"].total() - 70) <= 1
    assert counts["bpe_encoding"] == counts["source_mix"]
    assert all(
        vocabulary.decode(row.tokens).decode() == text_by_id[row.doc_id]
        for row in docs.collect()
    )


def test_entirely_low_quality_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, list(enumerate(EDGE_CASE_TEXTS))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (
        encoded_df.columns == ["doc_id", "n_tokens", "tokens"]
        and encoded_df.collect() == []
    )
