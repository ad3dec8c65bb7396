"""Replacing personal numbers and dates by format-preserving pseudonyms, in SQL functions only.

A valid value is written as a few digits, each with a radix of its own, such that every choice of
digits is a valid value of the same format. A Feistel network permutes the digits: each round adds
to every second digit a keyed hash of the others. That is a bijection, so equal values get equal
pseudonyms in all documents, different values never share one, and the key turns them back. There
is no table of values and no shuffle.

A format with few values, such as a date, hides little from someone who knows how often each one
occurs. The key is part of the query plan, so treat plans and event logs as secret.
"""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.llm.documents import sql_let, unpack_row, pack_row

FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class PiiFormat:
    """A kind of value: a ``pattern`` without capturing groups, and SQL about a ``value`` of it.

    ``digits`` and ``radices`` give two arrays for a value that is ``valid``, and ``text`` writes a
    value like it from the ``new`` digits. Formats of one ``domain`` share a permutation.
    """

    domain: str
    pattern: str
    valid: str
    digits: str
    radices: str
    text: str


def _extract_numbers_sql(text: str, pattern: str = "[0-9]") -> str:
    return f"cast(regexp_extract_all({text}, '{pattern}', 0) AS array<int>)"


def _replace_digits_sql(text: str, digits: str) -> str:
    """The text with its decimal digits replaced, one by one."""
    gaps = f"split({text}, '[0-9]')"
    return (
        f"array_join(zip_with({gaps}, {digits}, (gap, n) -> concat_ws('', gap, n)), '')"
    )


def _luhn_sum_sql(digits: str) -> str:
    weighed = f"transform(reverse({digits}), (n, i) -> if(i % 2 = 0, n, 2 * n % 10 + int(n >= 5)))"
    return f"aggregate({weighed}, 0, (total, n) -> total + n)"


def _card_format() -> PiiFormat:
    """The first digit, which names the card's industry, stays; the check digit is made anew."""
    digits = _extract_numbers_sql("value")
    body = "array_prepend(new, int(left(value, 1)))"
    check = f"pmod(-{_luhn_sum_sql(f'array_append({body}, 0)')}, 10)"
    groups = "[0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}"
    return PiiFormat(
        domain="card",
        pattern=f"[2-6](?:[0-9]{{12,18}}|{groups})",
        valid=f"{_luhn_sum_sql(digits)} % 10 = 0",
        digits=f"slice({digits}, 2, size({digits}) - 2)",
        radices=f"array_repeat(10, size({digits}) - 2)",
        text=_replace_digits_sql("value", f"array_append({body}, {check})"),
    )


def _phone_format() -> PiiFormat:
    """The country code stays, or the first digit if nothing parts the code from the number."""
    country = r"regexp_extract(value, r'^(?:\+[0-9]{1,3}(?![0-9])|\+[0-9])?', 0)"
    national = f"substr(value, length({country}) + 1)"
    ten_digits = r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
    north_american = (
        rf"(?:\+1[ .-]?)?{ten_digits}|\+1[ .-]?[0-9]{{3}} ?[0-9]{{3}} ?[0-9]{{4}}"
    )
    elsewhere = r"\+[2-9][0-9]{0,2}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){6,12}"
    return PiiFormat(
        domain="phone",
        pattern=f"{north_american}|{elsewhere}",
        valid=f"size({_extract_numbers_sql('value')}) BETWEEN 8 AND 15",
        digits=_extract_numbers_sql(national),
        radices=f"array_repeat(10, size({_extract_numbers_sql(national)}))",
        text=f"{country} || {_replace_digits_sql(national, 'new')}",
    )


def _ssn_format() -> PiiFormat:
    """Areas run from 001 to 899 without 666, groups from 01 and serial numbers from 0001."""
    area, group, serial = (f"int(split_part(value, '-', {part}))" for part in (1, 2, 3))
    return PiiFormat(
        domain="ssn",
        pattern="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        valid=f"{area} BETWEEN 1 AND 899 AND {area} <> 666 AND {group} > 0 AND {serial} > 0",
        digits=f"array({area} - 1 - int({area} > 666), {group} - 1, {serial} - 1)",
        radices="array(898, 99, 9999)",
        text="printf('%03d-%02d-%04d', new[0] + 1 + int(new[0] >= 665), new[1] + 1, new[2] + 1)",
    )


def _ip_address_format() -> PiiFormat:
    """Each of the four numbers keeps its width: 0 to 9, 10 to 99, or 100 to 255."""
    octets = _extract_numbers_sql("value", "[0-9]+")
    least = "if(n < 10, 0, if(n < 100, 10, 100))"
    return PiiFormat(
        domain="ip",
        pattern=r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        valid=f"array_max({octets}) <= 255 AND array_join({octets}, '.') = value",
        digits=f"transform({octets}, n -> n - {least})",
        radices=f"transform({octets}, n -> if(n < 10, 10, if(n < 100, 90, 156)))",
        text=f"array_join(zip_with({octets}, new, (n, digit) -> digit + {least}), '.')",
    )


def _date_format(layout: str) -> PiiFormat:
    """A day of the years 1900 to 2099, of which there are 17 times 4,297."""
    pattern = layout.replace(".", r"\.").replace("yyyy", "(?:19|20)[0-9]{2}")
    year, month, day = (
        f"substr(value, {layout.index(part) + 1}, {len(part)})"
        for part in ("yyyy", "MM", "dd")
    )
    days = f"datediff(try_cast(concat_ws('-', {year}, {month}, {day}) AS date), DATE'1900-01-01')"
    return PiiFormat(
        domain="date",
        pattern=pattern.replace("MM", "[0-9]{2}").replace("dd", "[0-9]{2}"),
        valid=f"{days} IS NOT NULL",
        digits=f"array({days} % 17, int({days} DIV 17))",
        radices="array(17, 4297)",
        text=f"date_format(date_add(DATE'1900-01-01', new[0] + 17 * new[1]), '{layout}')",
    )


def _email_format() -> PiiFormat:
    """Before the @, digits stay digits and letters keep their case; all else stays."""
    codes = "transform(regexp_extract_all(split_part(value, '@', 1), '.', 0), c -> ascii(c))"
    cases = [
        f"WHEN n BETWEEN {ord(first)} AND {ord(last)}"
        for first, last in ("09", "AZ", "az")
    ]
    least = f"CASE {cases[0]} THEN 48 {cases[1]} THEN 65 {cases[2]} THEN 97 ELSE n END"
    radix = f"CASE {cases[0]} THEN 10 {cases[1]} THEN 26 {cases[2]} THEN 26 ELSE 1 END"
    written = (
        f"array_join(zip_with({codes}, new, (n, digit) -> char(digit + {least})), '')"
    )
    return PiiFormat(
        domain="email",
        pattern=r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,16}",
        valid="true",
        digits=f"transform({codes}, n -> n - {least})",
        radices=f"transform({codes}, n -> {radix})",
        text=f"{written} || substr(value, instr(value, '@'))",
    )


FORMATS = {
    "email": _email_format(),
    "card": _card_format(),
    "phone": _phone_format(),
    "ssn": _ssn_format(),
    "ip": _ip_address_format(),
    "iso_date": _date_format("yyyy-MM-dd"),
    "us_date": _date_format("MM/dd/yyyy"),
    "dotted_date": _date_format("dd.MM.yyyy"),
}


def pseudonymise(
    docs: DataFrame, key: str, formats: Mapping[str, PiiFormat] = FORMATS
) -> DataFrame:
    """Replace the valid values in each ``text``, which keeps its length. Each row gains:

    - ``pseudonyms``: the ``kind`` and new ``value`` of each replacement, in order;
    - ``n_pseudonyms``: their number.

    A value that fails its format's check, such as a card number with a wrong check digit or the
    30th of February, stays. So do null and empty texts. Texts of any length are searched whole, no
    row is dropped, and a pseudonym depends on nothing but the value and the key.
    """
    return _replace_pii(docs, key, formats, forwards=True)


def depseudonymise(
    docs: DataFrame, key: str, formats: Mapping[str, PiiFormat] = FORMATS
) -> DataFrame:
    """Undo ``pseudonymise`` with the same key and formats."""
    return _replace_pii(docs, key, formats, forwards=False).drop(
        "pseudonyms", "n_pseudonyms"
    )


def _replace_pii(
    docs: DataFrame, key: str, formats: Mapping[str, PiiFormat], forwards: bool
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    choices = "|".join(each.pattern for each in formats.values())
    pattern = rf"(?<![A-Za-z0-9])(?<![0-9]\.)(?:{choices})(?!\.?[0-9])"
    # Every format has a digit or an @, and most texts have neither.
    values = f"""if(row.text RLIKE '[0-9@]',
        regexp_extract_all(row.text, r'{pattern}', 0), array())"""
    cases = " ".join(
        f"""WHEN value RLIKE r'^(?:{each.pattern})$' AND {each.valid}
        THEN named_struct('kind', '{kind}', 'value', {_feistel_permute_sql(each, key, forwards)})"""
        for kind, each in formats.items()
    )
    untouched = "named_struct('kind', string(NULL), 'value', value)"
    found = expr(f"transform({values}, value -> CASE {cases} ELSE {untouched} END)")

    gaps = f"split(row.text, r'{pattern}')"
    joined = f"array_join(zip_with({gaps}, found.value, (gap, new) -> concat_ws('', gap, new)), '')"
    replaced = "filter(found, each -> each.kind IS NOT NULL)"
    results = {
        "text": f"if(size(found) = 0, row.text, {joined})",
        "pseudonyms": replaced,
        "n_pseudonyms": f"size({replaced})",
    }
    return unpack_row(docs.select(pack_row()).withColumn("found", found), results)


def _feistel_permute_sql(form: PiiFormat, key: str, forwards: bool) -> str:
    """SQL for the value whose digits the Feistel network makes of those of ``value``."""
    secret = hashlib.sha256(f"{form.domain}:{key}".encode()).hexdigest()
    rounds, sign = (
        (f"0, {FEISTEL_ROUNDS - 1}", "+")
        if forwards
        else (f"{FEISTEL_ROUNDS - 1}, 0", "-")
    )
    resting = "array_join(filter(state, (digit, i) -> i % 2 <> turn % 2), ',')"
    digest = f"sha2(concat_ws(':', '{secret}', turn, array_join(radices, ','), {resting}), 256)"
    shift = "bigint(conv(left(sha2(digest || string(i), 256), 12), 16, 10))"
    moved = f"""transform(state, (digit, i) ->
        if(i % 2 = turn % 2, int(pmod(digit {sign} {shift}, radices[i])), digit))"""
    one_round = sql_let("digest", digest, moved)
    network = (
        f"aggregate(sequence({rounds}), {form.digits}, (state, turn) -> {one_round})"
    )
    return sql_let("new", sql_let("radices", form.radices, network), form.text)
