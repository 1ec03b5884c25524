"""Edge-case tests for column expressions. All names, tax IDs and malformed text are synthetic."""

import hashlib
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, transform_values, when

from starloom.functions import dates, json_objects, numbers, text
from starloom.functions.pseudonyms import METHODS, pseudonym
from starloom.plans.calendar import calendar
from tests.support import make_df, collect_sorted_rows


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    results = collect_sorted_rows(
        df.select("position", column_fn(col("value")).alias("result"))
    )
    return dict(zip(values, (result for _, result in results), strict=True))


def check(spark, column_fn, cases, data_type="string"):
    assert evaluate(spark, column_fn, list(cases), data_type) == cases


def test_clean_matches_python_strip(spark):
    values = [
        f"{chr(code_point)}a b{chr(code_point)}" for code_point in range(1, 0x3100)
    ]
    check(spark, text.clean, {None: "", **{value: value.strip() for value in values}})


def test_tax_numbers(spark):
    cases = {
        "012.345.678-00": "01234567800",
        " 12.345.678/0001-00\n": "12345678000100",
        "111.111.111-11": None,
        "123456789012": None,
        "١٢٣٤٥٦٧٨٩٠١": None,
        "ISENTO": None,
        None: None,
    }
    check(spark, text.tax_number, cases)


def test_parse_amount_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = {
        "5.32": Decimal("5.32"),
        "-0.00005": Decimal("-0.0001"),
        "0.00004999999999999999999999": Decimal(0),
        "+.5e1": Decimal(5),
        "999999.99994": Decimal("999999.9999"),
        "1e-999999999": Decimal(0),
        **dict.fromkeys(
            ["999999.99995", "1e999999999", "1,5", " 1", "1\n", "NaN", "1d", "", None]
        ),
    }
    check(spark, numbers.parse_amount, cases)


def test_parse_id_accepts_one_to_eighteen_digits(spark):
    invalid_cases = dict.fromkeys(["9" * 19, "-0", "7.0", "7\n", " 7", "", None])
    check(spark, numbers.parse_id, {"007": 7, "9" * 18: 10**18 - 1, **invalid_cases})


def test_parse_epoch_seconds_handles_all_supported_formats(spark):
    noon = int(datetime(2024, 3, 10, 12, tzinfo=UTC).timestamp())
    cases = {
        str(noon): noon,
        "2024-03-10 09:00:00": noon,
        "10/03/2024T09:00:00.999": noon,
        "2024-03-10T12:00:00.5Z": noon,
        "2024-03-10T17:30:00+05:30": noon,
        "2024-03-10T11:30:00-00:30": noon,
        "2024-03-10 02:30:00": noon - 13 * 1800,
        "10/03/2024": noon - 9 * 3600,
        "2018-01-01": int(datetime(2018, 1, 1, 2, tzinfo=UTC).timestamp()),
        **dict.fromkeys(
            ["2023-02-29", "2024-03-10 24:00:00", "2024-03-10 09:00:60", "2024-3-10"]
        ),
        **dict.fromkeys(
            ["2024-03-10Z", "2024-03-10 09:00", "0000-01-01", "123", "ontem", ""]
        ),
    }
    check(spark, dates.parse_epoch_seconds, cases)


def test_timestamp_ntz_is_truncated_to_seconds_without_timezone_conversion(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 59, 999999),
        datetime(1960, 1, 1, 0, 0, 0, 1),
    ]
    cases = {ts: ts.replace(microsecond=0) for ts in timestamps}
    check(spark, dates.whole_seconds, cases, "timestamp_ntz")


def test_calendar_matches_python_datetime(spark):
    days = calendar(spark, date(2025, 12, 8)).orderBy("data").collect()
    assert [row.data for row in days] == [
        date(2020, 1, 1) + timedelta(n) for n in range(2899)
    ]
    for row in days:
        assert row.tempo_id == int(f"{row.data:%Y%m%d}")
        assert row.semana_ano == int(f"{row.data:%U}")
        assert row.dia_semana == int(f"{row.data:%w}") + 1
        assert row.eh_final_semana == (row.data.weekday() >= 5)
        assert (row.semestre, row.trimestre) == ((row.mes + 5) // 6, (row.mes + 2) // 3)
    assert (days[60].mes_nome, days[60].mes_abrev, days[60].dia_semana_nome) == (
        ("Março", "Mar", "Domingo")
    )


def test_calendar_enforces_end_date_and_supports_monday_based_weekdays(spark):
    calendar_df = calendar(spark, date(2032, 2, 29), literal_weekdays=True)
    assert calendar_df.agg(F.max("data")).first()[0] == date(2034, 2, 28)
    with pytest.raises(ValueError, match="to end on 2032-01-01"):
        calendar(spark, date(2030, 1, 1), days=3650)
    monday = calendar_df.where("tempo_id = 20200106").first()
    assert (monday.dia_semana, monday.dia_semana_nome, monday.eh_final_semana) == (
        1,
        "Domingo",
        1,
    )


def test_pseudonyms(spark):
    cases = {
        "Li": ["L*", "L.", "VENDEDOR_6346"],
        " João\t": ["J**o", "J.", "VENDEDOR_6708"],
        "Ana Sá": ["A*** S***", "A. S.", "VENDEDOR_2122"],
        "Rui\u00a0 Lima": ["R*** L***", "R. L.", "VENDEDOR Lima"],
        "Ana de Sá": ["A*** d*** S***", "A. d. S.", "VENDEDOR_3328"],
        "José dos Santos Neto": [
            "J*** d*** Santos N***",
            "J. d. S. N.",
            "VENDEDOR dos",
        ],
        "𝒜na 𝒜𝒜𝒜": ["𝒜*** 𝒜***", "𝒜. 𝒜.", "VENDEDOR 𝒜𝒜𝒜"],
        "  ": ["  "] * 3,
        None: [None] * 3,
    }
    methods = ("mask", "initials", "vendedor")
    check(
        spark,
        lambda name: array(*(pseudonym(name, method) for method in methods)),
        cases,
    )


def test_hashed_pseudonyms_use_full_digest(spark, caplog):
    names = [f"Vendedora Número {n}" for n in range(200)]
    cases = {
        name: [
            hashlib.sha256(name.encode()).hexdigest()[:16],
            f"Vendedor_{int(hashlib.md5(name.encode()).hexdigest(), 16) % 10000:04d}",
        ]
        for name in names
    }
    assert "rot13" not in METHODS
    check(
        spark,
        lambda name: array(pseudonym(name, "rot13"), pseudonym(name, "generic")),
        cases,
    )
    assert "unknown pseudonym method" in caplog.text


class RawJsonNumber(str):
    """A JSON number preserved as its original source text."""


def reference_json_members(document: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            document,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    json_types = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return {
        name: [
            json_types.get(type(value), "null"),
            value if isinstance(value, str) else None,
        ]
        for name, value in parsed.items()
    }


def test_json_object_parsing_matches_strict_python_parser(spark):
    documents = [
        '{"a": -1.50e+3, "b":"x:\\"1\\\\", "c" : [1, "y", {"d": 2, "d": 3}], "e": null, "f": true}',
        ' {"a": 1, "a": ":2", "A": {}, "\\u0061b": "\\u00e7", "": -0}\n',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}],"b":[{}',
        "{'a':1}",
        "{}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "{1:2}",
        '{"a":"\t"}',
        "[{}]",
        "null",
        "42",
        '""',
        "",
    ]
    rng = random.Random(1)
    for _ in range(3000):
        mutated_chars = list(rng.choice(documents[:2]))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(mutated_chars))
            replacement = rng.choices('"\\:,{}[]01.e- ', k=rng.randint(0, 1))
            mutated_chars[index : index + rng.randint(0, 2)] = replacement
        documents.append("".join(mutated_chars))

    def describe_member(_, member):
        value_type = json_objects.json_value_type(member)
        scalar_text = when(
            value_type.isin("number", "string"), json_objects.json_scalar_text(member)
        )
        return array(value_type, scalar_text)

    results = evaluate(
        spark,
        lambda raw: transform_values(
            json_objects.parse_all_fields(raw), describe_member
        ),
        documents,
    )
    for document, members in results.items():
        assert (None if members is None else dict(members)) == reference_json_members(
            document
        ), document
