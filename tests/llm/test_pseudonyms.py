"""All numbers, dates, addresses and keys in this module are synthetic test data or published examples."""

import ipaddress
import re
from datetime import datetime

import pytest

from shelfcast.llm import jobs
from shelfcast.llm.frames import extend
from shelfcast.llm.pseudonyms import feistel_permute, pseudonymise, reidentify
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, to_sorted_tuples

KEY = "a key for the tests"
PII_VALUES = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "(017) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "123-45-6789": "ssn",
    "667-01-0001": "ssn",
    "192.0.2.17": "ip",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "Jo.Doe42@example.com": "email",
    "jo.doe42@EXAMPLE.com": "email",
}
NON_PII_VALUES = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "666-45-6789",
    "256.1.1.1",
    "1.2.3.4.5",
    "v1.2.3.4",
]
NON_PII_VALUES += [
    "1983-02-29",
    "31.04.2001",
    "123-555-0143",
    "version 2.0.",
    "0.4111111111111111",
    "a@b",
    "7" * 100_000,
]
TEXTS = [f"😀 See {value}, or not." for value in PII_VALUES]
TEXTS += [
    " and ".join([*PII_VALUES, *NON_PII_VALUES[:-1]] * 40),
    generate_text(100_000, "long") + " 192.0.2.17",
]


@pytest.fixture(scope="module")
def rewritten(spark):
    return sorted(pseudonymise(documents(spark, list(enumerate(TEXTS))), KEY).collect())


@pytest.fixture(scope="module")
def pseudonyms(rewritten):
    return {
        value: row.text.removeprefix("😀 See ").removesuffix(", or not.")
        for value, row in zip(PII_VALUES, rewritten)
    }


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(value):
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def test_feistel_network_permutes_full_domain_and_is_invertible(spark):
    df = spark.range(210).selectExpr(
        "array(id % 5, id div 5 % 6, id div 30) AS plain", "array(5, 6, 7) AS radices"
    )
    df = extend(
        df,
        fresh=feistel_permute("plain", "radices", "'k'"),
        other=feistel_permute("plain", "radices", "'l'"),
    )
    rows = extend(
        df, back=feistel_permute("fresh", "radices", "'k'", backwards=True)
    ).collect()
    assert sorted(row.fresh for row in rows) == sorted(row.plain for row in rows)
    assert all(row.back == row.plain for row in rows)
    assert sum(row.fresh in (row.plain, row.other) for row in rows) < 10


def test_pseudonyms_differ_from_originals_and_preserve_format_and_validity(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value
        assert (
            ipaddress.ip_address(pseudonym)
            if PII_VALUES[value] == "ip"
            else shape(pseudonym) == shape(value)
        )
        if PII_VALUES[value] == "card":
            assert passes_luhn(pseudonym)
        if PII_VALUES[value] == "iban":
            assert (
                int(
                    "".join(
                        str(int(c, 36))
                        for c in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111-1111-1111-1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202.555.0143"]
    )
    assert (
        pseudonyms["Jo.Doe42@example.com"].lower()
        == pseudonyms["jo.doe42@EXAMPLE.com"].lower()
    )
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "29.02.1984": "%d.%m.%Y",
        "02/29/1984": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )


def test_spans_locate_consistent_pseudonyms_across_documents(rewritten, pseudonyms):
    dense_doc, long_doc = rewritten[-2:]
    assert dense_doc.text == " and ".join(
        [*pseudonyms.values(), *NON_PII_VALUES[:-1]] * 40
    )
    matches = [
        (dense_doc.text[start:stop], pii_type)
        for pii_type, start, stop in dense_doc.spans
    ]
    assert matches == list(
        zip(pseudonyms.values(), PII_VALUES.values())
    ) * 40 and dense_doc.n_replaced == len(matches)
    assert long_doc.text == TEXTS[-1].replace("192.0.2.17", pseudonyms["192.0.2.17"])


def test_reidentify_restores_original_texts(spark, rewritten):
    restored_df = reidentify(documents(spark, [row[:2] for row in rewritten]), KEY)
    assert [row.text for row in sorted(restored_df.collect())] == TEXTS


def test_non_pii_text_is_unchanged(spark):
    docs = documents(
        spark,
        [
            (None, text)
            for text in [*EDGE_CASE_TEXTS, *NON_PII_VALUES, "a." * 100_000 + "@"] * 2
        ],
    )
    assert to_sorted_tuples(pseudonymise(docs, KEY)) == to_sorted_tuples(
        [(*row, 0, []) for row in docs.collect()]
    )
    assert pseudonymise(documents(spark, []), KEY).collect() == []


def test_job_replaces_pii_without_python_udfs_or_shuffle(spark, sample_dir, plan_has):
    result_df = jobs.pii_pseudonyms(spark, sample_dir)
    assert not plan_has(result_df, "Python|Arrow|Exchange")
    input_text = " ".join(
        row.text
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    )
    pii_matches = re.findall(r"\S+@|\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", input_text)
    pii_matches += filter(passes_luhn, re.findall(r"\d{16}", input_text))
    output_text = " ".join(row.text for row in result_df.collect())
    assert pii_matches and not [value for value in pii_matches if value in output_text]
