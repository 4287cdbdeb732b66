import math
import random
from collections import Counter

import pytest

from shelfcast.llm import jobs
from shelfcast.llm.languages import BUILT_IN_PROFILES, fit_profiles
from shelfcast.llm.quality import COUNT_COLUMNS, assess_quality, filter_by_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
    split_words,
)

CLEAN_TEXT = generate_text(400, "clean")
# Synthetic low-quality texts, mapped to their expected rejection reasons.
LOW_QUALITY_TEXTS = {
    CLEAN_TEXT.upper(): "characters",
    CLEAN_TEXT.replace(" ", "### "): "characters",
    " ".join(str(number**2) for number in range(300)): "characters",
    " ".join(
        word for word in generate_text(1500, "keywords").split() if len(word) > 4
    ): "words",
    "buy cheap pills now " * 50: "repetitive",
    generate_text(49, "short"): "short",
}


def counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def distance(p_dist, q_dist):
    terms = (
        prob * math.log2(2 * prob / (p + q))
        for p, q in zip(p_dist, q_dist)
        for prob in (p, q)
        if prob
    )
    return math.sqrt(sum(terms) / 2)


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é|", " ", " ", "\n", "\r\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(80)
    ]
    boundary_texts = [
        f"{'x ' * repeats}{generate_text(30, 'limit')}" for repeats in (30, 31)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS,
        *random_texts,
        *boundary_texts,
        "a\n\n \n \na\na ",
        generate_text(100_000, "long") + " x y" * 50_000,
    ]
    result_df = assess_quality(documents(spark, list(enumerate(texts)))).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert sorted(result_df.collect()) == [
        (doc_id, *counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_histogram_distances_match_jensen_shannon_reference(spark):
    row = assess_quality(documents(spark, [(1, CLEAN_TEXT)])).first()
    profile = BUILT_IN_PROFILES["en"]
    char_counts = [
        sum(map(predicate, CLEAN_TEXT))
        for predicate in (str.islower, str.isspace, str.isupper)
    ] + [0, CLEAN_TEXT.count("."), 0]
    freqs = [CLEAN_TEXT.split().count(word) / 400 for word in profile.words]
    ref_freqs = list(profile.words.values())
    assert row.character_distance == pytest.approx(
        distance([n / len(CLEAN_TEXT) for n in char_counts], profile.characters)
    )
    assert row.word_distance == pytest.approx(
        distance([*freqs, 1 - sum(freqs)], [*ref_freqs, 1 - sum(ref_freqs)])
    )


def test_reports_rejection_reasons_and_skips_profile_checks_for_unknown_language(spark):
    rows = [
        (0, text, lang) for text in LOW_QUALITY_TEXTS for lang in ("en", None, "xx")
    ]
    reasons = {
        (row.text, row.lang): row.reason
        for row in assess_quality(documents(spark, rows)).collect()
    }
    for text, reason in LOW_QUALITY_TEXTS.items():
        assert reasons[text, "en"] == reasons[text, None] == reason
        assert reasons[text, "xx"] == (
            reason if reason in ("short", "repetitive") else None
        )


def test_keeps_clean_rows_unchanged_across_lengths_and_language_tags(spark):
    texts = [
        generate_text(n, (lang, n), lang)
        for lang in BUILT_IN_PROFILES
        for n in (50, 60, 100, 120, 300, 5000)
    ]
    clean = [(7, text, tag) for text in texts for tag in ("de", None)] + [
        (None, CLEAN_TEXT)
    ] * 2
    result_df = filter_by_quality(
        documents(
            spark,
            clean + [(8, text) for text in [*LOW_QUALITY_TEXTS, *EDGE_CASE_TEXTS]],
        )
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(documents(spark, clean))


def test_fit_profiles_ignores_low_quality_text_and_counts_duplicates_once(spark):
    rows = (
        [(n, generate_text(300, n, "es"), "gl") for n in range(100)]
        + [(0, CLEAN_TEXT.upper(), "gl")] * 300
        + [(1, None, "gl")]
    )
    docs = documents(spark, [*rows, (2, CLEAN_TEXT, "rare"), (3, CLEAN_TEXT, None)])
    ((lang, profile),) = fit_profiles(docs, n_common=3).items()
    assert (lang, list(profile.words)) == (
        "gl",
        ["de", "la", "que"],
    ) and profile.characters[2] < 0.03
    assert filter_by_quality(docs).filter("lang = 'gl'").count() == 100


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []


def test_job_matches_quality_labels_without_python_udfs_or_shuffle(
    spark, sample_dir, plan_has
):
    result_df = jobs.quality_divergence(spark, sample_dir)
    assert not plan_has(result_df, "Python|Arrow|Exchange")
    labelled_df = result_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.97
