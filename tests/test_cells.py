"""Cell rules and text renderings on rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from sheetlake.functions import cells as C
from sheetlake.functions.render import plain_int_text, python_float_text, python_list_text
from sheetlake.plans.payments import without_blank_tax_ids


def _one(spark, values, expr_fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn("v")).collect()]


def test_reader_missing_and_blank(spark):
    values = [None, "", "NA", "na", "nan", "#N/A", " ", " - ", "NaT", "x", "None", "n/a", "<NA>"]
    missing = _one(spark, values, C.is_reader_missing)
    blank = _one(spark, values, C.is_blank)
    assert missing == [True, True, True, False, True, True, False, False, False, False, True, True, True]
    assert blank == [True, True, True, False, True, True, True, True, True, False, True, True, True]


def test_int_of(spark):
    values = ["123", "123.0", " 7 ", "12.5", "123.00", "abc", None, "-4", "007"]
    assert _one(spark, values, C.int_of) == [123, 123, 7, None, None, None, None, -4, 7]


def test_amount(spark):
    values = ["1234.5", "1.234,50", "R$ 1.234,50", "778,70", "0.005", "-0.005", "abc", "", "10.161.701,99", None]
    expected = [Decimal("1234.50"), Decimal("1234.50"), Decimal("1234.50"), Decimal("778.70"), Decimal("0.01"),
                Decimal("-0.01"), None, None, Decimal("10161701.99"), None]
    assert _one(spark, values, C.amount) == expected


def test_day_and_month(spark):
    values = ["2024-03-01 00:00:00", "2024-03-05", "05/03/2024", "45352", "2024-02-30", "2024-03-01 10:00:00",
              "19999", "x", None]
    days = _one(spark, values, C.day)
    assert days == [dt.date(2024, 3, 1), dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 1), None, None,
                    None, None, None]
    assert _one(spark, ["05/03/2024"], C.month) == [dt.date(2024, 3, 1)]


def test_taxid(spark):
    values = ["12.345.678/0001-90", "2617984000180", " 45324568000104 ", "123456789012345", "abc", None]
    assert _one(spark, values, C.taxid) == ["12345678000190", "02617984000180", "45324568000104", None, None, None]


def test_missing_value_tokens_with_digits_are_no_tax_ids(spark):
    rows = spark.createDataFrame([("1.#IND",), (" ",), (None,), ("12-3",)], "id_ref_fornecedor string")
    got = [r[0] for r in without_blank_tax_ids(rows).select(C.taxid("id_ref_fornecedor")).collect()]
    assert got == [None, None, None, "00000000000123"]


@settings(max_examples=60, deadline=None)
@given(st.floats(min_value=-1e20, max_value=1e20, allow_nan=False, allow_infinity=False))
def test_float_text_is_python_repr(spark, x):
    text = repr(x)
    if "e" in text or "inf" in text:
        text = format(x, "f")
    got = _one(spark, [text], python_float_text)[0]
    assert got == repr(float(text))


def test_plain_int_and_list_text(spark):
    assert _one(spark, ["00123", "-007", "-0", "0"], plain_int_text) == ["123", "-7", "0", "0"]
    df = spark.createDataFrame([(["dContratos ", "PO", "it's"],), (None,), ([],)], "a array<string>")
    got = [r[0] for r in df.select(python_list_text("a")).collect()]
    assert got == [repr(["dContratos ", "PO", "it's"]), None, "[]"]
