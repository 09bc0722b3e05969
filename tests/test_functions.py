"""Unit tests for the column expressions. All names, numbers and addresses are synthetic."""

import csv
import io
import random
import re
import unicodedata
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmatlas.functions import (
    activities,
    addresses,
    contacts,
    delimited,
    dump_names,
    geo,
    json_values,
    registry,
    text,
)


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against a dict of inputs (a value or an argument tuple) to expected outputs."""

    def assert_outputs(expression, examples: dict) -> None:
        inputs = [key if isinstance(key, tuple) else (key,) for key in examples]
        df = spark.createDataFrame(
            pa.table({f"c{n}": column for n, column in enumerate(zip(*inputs))})
        )
        results = (
            df.select(expression(*map(F.col, df.columns)).alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )
        assert dict(zip(examples, results)) == examples

    return assert_outputs


def test_expression_is_cached_by_column_name_and_reusable_across_dataframes(spark):
    assert text.folded("name") is text.folded("name") and text.folded(
        "name"
    ) is not text.folded("other")
    left_df, right_df = (
        spark.range(1).select("id", F.lit(name).alias("name"))
        for name in ("são ½", "itú™")
    )
    joined_df = left_df.withColumn("a", text.folded("name")).join(
        right_df.withColumn("b", text.folded("name")), "id"
    )
    assert tuple(joined_df.select("a", "b").first()) == ("SAO 12", "ITUTM")


def test_ascii_folding_matches_nfkd_reference_for_every_character(check):
    def fold_with_unicodedata(value):
        ascii_text = (
            unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode()
        )
        return re.sub("[\t-\r ]+", " ", ascii_text).strip(" ").upper()

    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "x".join(characters[start : start + 400])
        for start in range(0, len(characters), 400)
    ]
    texts += [f"{char}a{char} b{char}" for char in characters[:0x400]]
    check(
        text.folded,
        {value: fold_with_unicodedata(value) for value in texts}
        | {None: "", "º½ß": "O12"},
    )


def test_python_folding_matches_column_folding(check):
    check(
        text.folded,
        {
            name: text.fold_text(name)
            for name in ["  São \xa0 Carlos\t", "são", "Olho d'Água"]
        },
    )


def test_trimming_strips_unicode_whitespace_only(check):
    check(
        text.trimmed, {"\t\xa0a b　\n": "a b", None: "", "  ": "", "​a": "​a", "à": "à"}
    )


def test_digits_keeps_only_ascii_digits(check):
    check(text.digits, {"***123456**": "123456", "٣4": "4", None: ""})


def test_html_is_escaped_once(check):
    check(
        text.html_escaped,
        {'<a href="x">\'&amp;': "&lt;a href=&quot;x&quot;&gt;&#39;&amp;amp;", None: ""},
    )


def test_cnpj_parts_are_zero_padded_but_never_truncated(check):
    examples = {
        ("1", "2", "3"): "00000001000203",
        ("123456789", "1", "1"): "123456789000101",
        (None, "", " "): "0000000000000 ",
    }
    check(registry.full_cnpj, examples)


def test_cnpj_formatting(check):
    examples = {
        "12345678000195": "12.345.678/0001-95",
        "1-9": "00.000.000/0000-19",
        "123456780001959": "12.345.678/0001-95",
    }
    check(registry.formatted_cnpj, examples)


def test_cnpj_check_digit_validation(check):
    check(
        registry.check_digits_hold,
        {"11222333000181": True, "11222333000182": False, "11222333000171": False},
    )


def test_invalid_dates_parse_to_null(check):
    invalid_examples = dict.fromkeys(
        ["20230229", "18991231", "00000000", "2024011", "20240101\n", " 20240101", None]
    )
    check(
        registry.as_date,
        {"20240229": date(2024, 2, 29), "19000101": date(1900, 1, 1)}
        | invalid_examples,
    )


def test_amounts_parse_without_precision_loss(check):
    invalid_examples = dict.fromkeys(
        ["1.500,00", "15", "1,5", "-1,00", "1" * 16 + ",00", None]
    )
    valid_examples = {
        "0001500,05": Decimal("1500.05"),
        "9" * 15 + ",99": Decimal("9" * 15 + ".99"),
    }
    check(registry.as_amount, valid_examples | invalid_examples)


def test_size_codes_match_exactly_and_partner_kind_codes_are_trimmed(check):
    check(
        registry.size_class,
        {
            "01": "Microempresa",
            "5": "Demais",
            " 01": "Desconhecido",
            None: "Desconhecido",
        },
    )
    check(registry.partner_kind, {" 2\t": "Pessoa Física", "02": "Desconhecido"})


def test_parses_user_supplied_activity_codes():
    assert activities.parse_codes("6201-5/01, 63.11-9-00,6201501,, 62015 62015020") == [
        "6201501",
        "6311900",
    ]
    assert activities.parse_codes(["6202300,6201501", "x"]) == ["6201501", "6202300"]
    with pytest.raises(ValueError, match="seven-digit"):
        activities.parse_codes("62 01501")


def test_activity_match_tags(check):
    examples = {
        ("6201501", "1111111,6201501"): "ambos",
        ("6201501", None): "principal",
        (None, "62015010"): "secundario",
        (" 6201501", "06201501,6201-5/01"): None,
    }
    check(
        lambda primary, secondary: activities.match_tag("6201501", primary, secondary),
        examples,
    )


def test_postal_address_omits_blank_fields(spark):
    fields = (
        "tipo_logradouro logradouro numero complemento bairro municipio uf cep".split()
    )
    rows = [
        ("RUA", " A", "10", "", "CENTRO", "São Carlos", "SP", "13.560-000"),
        (None, None, "10", None, " ", "São Carlos", "SP", "135"),
        (None,) * 8,
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{field} string" for field in fields))
    assert [row[0] for row in df.select(addresses.postal_address()).collect()] == [
        "RUA A, 10 - CENTRO - São Carlos/SP - CEP 13560-000",
        "10 - São Carlos/SP - CEP 135",
        "",
    ]


def test_normalizes_streets_for_geocoding(check):
    examples = {
        "Avenida Brasil, 10 - Centro - CEP 13560-000": "AV ENIDA BRASIL, 10, CENTRO",
        "RuaSete 5 ,km9 - 16/SP - cep13560000 cep 99999-999": "RUA SETE 5, KM 9 CEP 99999-999",
        "ruaav1 avrua1 perua1 RuaÁgua": "RUA AV 1 AV RUA1 PERUA1 RUAÁGUA",
        "CEP 13560-000": "",
    }
    check(addresses.geocoder_street, examples)
    whole_word_examples = {
        "Avenida A": "AVENIDA A",
        "AvenidaB": "AVENIDA B",
        "Viaduto C": "VIADUTO C",
        "Rod5": "ROD 5",
    }
    check(
        lambda address: addresses.geocoder_street(address, keep_whole_words=True),
        whole_word_examples,
    )


def test_international_phone_formatting(check):
    examples = {
        ("16", "3333-4444"): "+551633334444",
        ("16", "16345678"): "+5516345678",
        ("", "5533334444"): "+5533334444",
        ("55", "55334444"): "+55334444",
        (None, "0333"): "+550333",
        ("16", "-"): "",
    }
    check(contacts.international_phone, examples)


def test_splits_and_deduplicates_multi_value_cells(check):
    check(
        contacts.cell_values,
        {
            ("a; b,c/d;;a", "\xa0A ; e f"): ["a", "b", "c", "d", "A", "e f"],
            (None, " ; "): [],
        },
    )


def test_coordinates_accept_only_plain_decimals(check):
    invalid_examples = dict.fromkeys(
        ["1e2", "1234", ".5", "5.", "NaN", "1,5", "", None]
    )
    check(geo.coordinate, {" -22.5\xa0": -22.5, "+7": 7.0} | invalid_examples)


def test_extracts_month_from_file_name(check):
    examples = {
        "K202509.ESTABELE3.csv": "202509",
        "F.K03200$Z.D202507.CNAECSV.csv": "202507",
        ".D202401.K202402.": "202402",
    }
    check(dump_names.file_month, examples | {"K2025091.csv": "", "k202509.csv": ""})
    assert {name: dump_names.month_in_name(name) for name in examples} == examples


def test_csv_writer_output_round_trips(check):
    rng, examples = random.Random(1), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('ab;"\\ ã\x85\0', k=rng.randrange(4)))
            for _ in range(rng.randint(2, 5))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(
            buffer,
            delimiter=";",
            quoting=quoting,
            lineterminator=rng.choice(["\n", "\r\n"]),
        ).writerow(fields)
        examples[buffer.getvalue()[:-1].encode("latin-1")] = fields
    examples[b'"' + b'x""' * 50_000 + b'"' + b";" * 20_000] = ['x"' * 50_000] + [
        ""
    ] * 20_000
    check(lambda raw: delimited.split_fields(delimited.decode_line(raw)), examples)
    check(
        lambda raw: delimited.line_width(delimited.decode_line(raw)),
        {raw: len(f) for raw, f in examples.items()},
    )


def test_line_width_is_null_for_malformed_quoting(check):
    check(
        delimited.line_width,
        dict.fromkeys(["", '"', 'a"b', '"a"b', ' "a"', '"a";"b', '"a"""";b'])
        | {";": 2},
    )


def test_is_json_accepts_only_complete_documents(check):
    examples = dict.fromkeys([" {} ", "null", "[1]"], True)
    examples |= dict.fromkeys(["{} x", "{}]", "1,2", "", "{", "NaN", None], False)
    check(json_values.is_json, examples)
