"""Test that pseudonyms are valid, consistent and reversible. All PII values are synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest

from landfall.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_from_texts,
    create_edge_case_documents,
    collect_edge_case_results,
    get_executed_plan,
    generate_text,
)

PSEUDONYM_KEY = "made-up key"
PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
        "4222222222222",
    ],
    "phone": ["+1 (013) 555-0100", "013.555.0100", "+44 20 7946 0958", "+4930901820"],
    "ssn": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "ip": ["192.0.2.17", "0.0.0.0", "255.255.255.255"],
    "iso_date": ["2016-02-29", "1900-01-01", "2099-12-31"],
    "us_date": ["02/29/2016"],
    "dotted_date": ["29.02.2016"],
    "email": ["Ann.Lee-7@mail3.example.com"],
}
INVALID_PII_TEXT = """4111111111111112 666-12-3456 000-12-3456 256.1.1.1 01.2.3.4 1.2.3.4.5 2015-02-29
    13/01/2016 x4111111111111111 version 4.0 in 1999 @home 12345"""


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def get_pseudonyms(spark, values, key=PSEUDONYM_KEY):
    rows = collect_by_doc_id(
        pseudonymise(
            create_documents_from_texts(spark, [f"See ({value})." for value in values]),
            key,
        )
    )
    return {value: rows[n].pseudonyms[0] for n, value in enumerate(values)}


def test_pseudonyms_are_valid_and_preserve_format(spark):
    values = [value for group in PII_VALUES.values() for value in group]
    pseudonyms = get_pseudonyms(spark, values)
    assert [pseudonyms[value].kind for value in values] == [
        k for k in PII_VALUES for _ in PII_VALUES[k]
    ]
    replacements = {value: pseudonym.value for value, pseudonym in pseudonyms.items()}
    assert all(
        shape(replacements[value]) == shape(value) and replacements[value] != value
        for value in values
    )
    assert all(passes_luhn(replacements[value]) for value in PII_VALUES["card"])
    assert all(ip_address(replacements[value]) for value in PII_VALUES["ip"])

    assert (
        replacements["4111-1111-1111-1111"].replace("-", "")
        == replacements["4111111111111111"]
    )
    assert replacements["+1 (013) 555-0100"] == "+1 ({}) {}-{}".format(
        *replacements["013.555.0100"].split(".")
    )
    date_formats = {
        "2016-02-29": "%Y-%m-%d",
        "02/29/2016": "%m/%d/%Y",
        "29.02.2016": "%d.%m.%Y",
    }
    assert (
        len(
            {
                datetime.strptime(replacements[date_str], fmt)
                for date_str, fmt in date_formats.items()
            }
        )
        == 1
    )
    other_key_pseudonyms = get_pseudonyms(spark, values, "another made-up key")
    assert all(other_key_pseudonyms[value] != pseudonyms[value] for value in values)


def test_pseudonymisation_permutes_the_full_domain(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    texts = [" ".join(addresses[offset::4]) for offset in range(4)]
    rows = pseudonymise(
        create_documents_from_texts(spark, texts), PSEUDONYM_KEY
    ).collect()
    assert sorted(address for row in rows for address in row.text.split()) == addresses


def test_depseudonymise_restores_original_text(spark):
    dates_text = " ".join(
        str(date(1900, 1, 1) + timedelta(n)) for n in range(0, 73_049, 97)
    )
    ssns_text = ", ".join(f"{area:03d}-01-0001" for area in range(1, 900))
    mixed_text = "\n".join(
        f"é {value} {INVALID_PII_TEXT}"
        for group in PII_VALUES.values()
        for value in group
    )
    texts = [
        dates_text,
        ssns_text,
        mixed_text,
        generate_text(50_000, 1) + " 2016-02-29T08:00",
    ]
    pseudonymised_df = pseudonymise(
        create_documents_from_texts(spark, texts), PSEUDONYM_KEY
    )
    assert [
        row.n_pseudonyms
        for _, row in sorted(collect_by_doc_id(pseudonymised_df).items())
    ] == [754, 898, 20, 1]
    assert [
        row.text
        for _, row in sorted(
            collect_by_doc_id(depseudonymise(pseudonymised_df, PSEUDONYM_KEY)).items()
        )
    ] == texts


def test_invalid_values_are_unchanged_and_plan_has_no_shuffle_or_python_udf(spark):
    pseudonymised_df = pseudonymise(
        create_documents_from_texts(spark, [INVALID_PII_TEXT, "7" * 100_000]),
        PSEUDONYM_KEY,
    )
    assert sorted(row.text for row in pseudonymised_df.collect()) == [
        INVALID_PII_TEXT,
        "7" * 100_000,
    ]
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(pseudonymised_df))
    with pytest.raises(ValueError, match="key must not be empty"):
        pseudonymise(pseudonymised_df, "")


def test_edge_case_rows(spark):
    rows = collect_edge_case_results(
        pseudonymise(create_edge_case_documents(spark), PSEUDONYM_KEY)
    )
    for _, text, _, case in EDGE_CASE_ROWS:
        assert (rows[case].text, rows[case].pseudonyms, rows[case].n_pseudonyms) == (
            text,
            [],
            0,
        )


def test_empty_input(spark):
    assert (
        pseudonymise(create_documents_from_texts(spark, []), PSEUDONYM_KEY).collect()
        == []
    )
