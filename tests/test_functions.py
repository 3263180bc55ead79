"""Tests that compare scalar functions with plain Python on edge cases where engines tend to differ."""

import hashlib
import hmac
import math
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feira.functions import hashing, numbers, text, times
from feira.storage.frames import create_local_df
from tests.support import collect_dicts


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply_function(function, values, data_type="string"):
        df = create_local_df(spark, enumerate(values), f"place int, value {data_type}")
        results = collect_dicts(
            df.orderBy("place").select(function("value").alias("result"))
        )
        return {
            value: row["result"] for value, row in zip(values, results, strict=True)
        }

    return apply_function


def test_trimming_removes_exactly_unicode_whitespace(evaluate):
    characters = [chr(code_point) for code_point in (*range(0x3100), 0xFEFF)]
    # Python treats the four information separators as whitespace; Unicode does not.
    whitespace = {
        char for char in characters if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
    }
    expected = {
        f"{char}a \n b{char}": "a \n b" if char in whitespace else f"{char}a \n b{char}"
        for char in characters
    }
    assert evaluate(text.trimmed, [*expected, " \t", None]) == expected | {
        " \t": "",
        None: None,
    }


def test_accent_folding_strips_combining_marks_and_keeps_non_decomposable_letters(
    evaluate,
):
    names = [
        " SÃO Paulo",
        "Sa\N{COMBINING TILDE}o",
        "1º de Maio",
        "Łódź",
        "ﬁm",
        "İzmir",
        "한글",
        "d'Água 😀",
        "",
    ]

    def normalize_name(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name.strip())
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()

    assert evaluate(text.folded, [*names, None]) == {
        name: normalize_name(name) for name in names
    } | {None: None}


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.after_first_comma,
            {
                "a, b, c ": "b, c",
                "a,": "",
                "a": None,
                "a,b\rc\nd": "b\rc",
                "a\nb,c": "c",
            },
        ),
        (
            text.padded_zip,
            {
                "7": "00007",
                "01037": "01037",
                " 12": " 12",
                "12\n": "12\n",
                "١٢": "١٢",
                "": "",
            },
        ),
        (text.unless_placeholder, {"NaN": None, "nan": "nan", " NaN": " NaN", "": ""}),
        (text.on_one_line, {"a\r\nb\n\n": "a\r b  ", "a\\nb": "a\\nb"}),
        (text.plain_words, {" Olho-d'Água,  12 ": "olho d agua 12", "--": ""}),
    ],
)
def test_text_functions(evaluate, function, expected):
    assert evaluate(function, [*expected, None]) == expected | {None: None}


def test_integer_conversion_rounds_half_away_from_zero_and_returns_null_on_overflow(
    evaluate,
):
    expected = {
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        -(2.0**63): -(2**63),
        2.0**63: None,
    }
    expected |= dict.fromkeys([math.nan, math.inf, -math.inf, None])
    assert evaluate(numbers.whole_number, expected, "double") == expected


def test_great_circle_distance_along_equator(evaluate):
    zero = F.lit(0.0)
    distances = evaluate(
        lambda lng: numbers.great_circle_km(zero, zero, zero, lng),
        [0.0, 90.0],
        "double",
    )
    assert distances == {
        0.0: 0,
        90.0: pytest.approx(math.pi / 2 * numbers.EARTH_RADIUS_KM),
    }


def test_timestamp_parsing_accepts_only_two_exact_formats(evaluate):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
    }
    invalid = [
        "2023-02-29",
        "2024-06-01 24:00:00",
        "2024-06-01 23:59:60",
        "2024-06-01T10:00:00",
        "2024-06-01\n",
    ]
    invalid += ["2024-6-1", "0000-01-01", "2024", "٢٠٢٤-٠٦-٠١", "now", "", None]
    assert evaluate(times.parsed_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Apia"])
def test_timestamp_conversion_is_independent_of_session_time_zone(
    evaluate, settings, zone
):
    settings({"spark.sql.session.timeZone": zone})
    dst_gap = datetime(2018, 11, 4, 0, 30)
    dst_overlap = datetime(2018, 2, 17, 23, 30, 0, 1)
    expected = {
        ts: ts
        for ts in (
            dst_gap,
            dst_overlap,
            datetime(2011, 12, 30, 12),
            datetime(1500, 1, 1),
            None,
        )
    }
    assert evaluate(times.as_instant, expected, "timestamp_ntz") == expected
    assert (
        evaluate(
            lambda ts: times.as_utc_time(times.as_instant(ts)),
            expected,
            "timestamp_ntz",
        )
        == expected
    )


def test_date_chunks_cover_range_without_overlap():
    start = date(2024, 1, 1)
    assert times.split_date_range(start, date(2024, 4, 1), 91) == [
        (start, date(2024, 3, 31)),
        (date(2024, 4, 1),) * 2,
    ]
    assert times.split_date_range(start, start, 91) == [(start, start)]
    assert times.split_date_range(start, date(2023, 12, 31), 91) == []


def test_surrogate_key_distinguishes_null_from_empty_string(evaluate):
    hash_inputs = {"é": "é-7", "": "-7", None: f"{hashing.NULL_KEY_PART}-7"}
    expected = {
        part: hashlib.md5(hash_input.encode()).hexdigest()
        for part, hash_input in hash_inputs.items()
    }
    assert (
        evaluate(lambda part: hashing.surrogate_key(part, F.lit(7)), hash_inputs)
        == expected
    )


@pytest.mark.parametrize("length", [1, 64, 65])
def test_keyed_pseudonyms_are_standard_hmacs(evaluate, length):
    # Dummy secret, used only in this test.
    secret = bytes(range(length))
    values = ["ana", "é😀", "x" * 1000]
    pads = [F.lit(pad) for pad in hashing.hmac_pads(secret)]
    expected = {
        value: hmac.new(secret, value.encode(), "sha256").hexdigest()
        for value in values
    }
    assert evaluate(
        lambda value: hashing.hmac_pseudonymize(value, *pads), [*values, None]
    ) == expected | {None: None}
