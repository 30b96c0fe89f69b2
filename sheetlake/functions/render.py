"""Column expressions that render values as text.

Two text forms matter when landing sheets:

* the loader's form, that of a Python data frame turned to text: floats in
  shortest round-trip form with ``.0`` for whole values (``100.0``), exponent
  form outside [1e-4, 1e16), booleans ``True``/``False``, missing values
  ``nan``/``NaT``;
* Spark's own cast to string (``1.23456789E7``, ``true``), used when a typed
  table is cast column by column.

All of it is built from Catalyst expressions, so rendering never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def plain_int_text(col: Column | str) -> Column:
    """A whole-number text (optional minus, digits) without leading zeros: ``00123`` -> ``123``."""
    c = _c(col)
    stripped = F.regexp_replace(c, r"^(-?)0+(?=[0-9])", "$1")
    return F.when(stripped == "-0", F.lit("0")).otherwise(stripped)


def _python_style(sci: Column) -> Column:
    """Python's layout of a number given in scientific form (``d.ddde+NN`` or ``d.dddE NN``)."""
    text = F.lower(sci)
    mant = F.substring_index(text, "e", 1)
    exp = F.substring_index(text, "e", -1).try_cast("int")
    sign = F.when(mant.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(mant, r"[-.]", ""), r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n_digits = F.length(digits)
    positive_plain = F.when(
        n_digits <= exp + 1,
        F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n_digits), F.lit(".0")),
    ).otherwise(F.concat(F.substring(digits, 1, exp + 1), F.lit("."),
                         F.substring(digits, exp + 2, 1000)))
    negative_plain = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    frac = F.substring(digits, 2, 1000)
    exponent_form = F.concat(
        F.substring(digits, 1, 1),
        F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    return F.concat(
        sign,
        F.when((exp >= 0) & (exp < 16), positive_plain)
        .when((exp < 0) & (exp >= -4), negative_plain)
        .otherwise(exponent_form),
    )


def shortest_float_text(value: Column) -> Column:
    """Python's ``repr`` of a double: the fewest significant digits (15, 16 or 17) that read
    back as the same double, laid out as Python does."""
    candidates = [F.format_string(f"%.{p}e", value) for p in (14, 15, 16)]
    chosen = (F.when(candidates[0].try_cast("double") == value, candidates[0])
              .when(candidates[1].try_cast("double") == value, candidates[1])
              .otherwise(candidates[2]))
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(value), F.lit("nan"))
            .when(value == float("inf"), F.lit("inf"))
            .when(value == float("-inf"), F.lit("-inf"))
            .when(value == 0, F.when(F.signum(F.lit(1.0) / value) < 0, F.lit("-0.0")).otherwise(F.lit("0.0")))
            .otherwise(_python_style(chosen)))


def python_float_text(col: Column | str) -> Column:
    """Python's ``repr(float(text))`` for a decimal text (optional minus, digits, point, digits).

    Texts with at most 15 significant digits inside [1e-4, 1e16) round-trip
    exactly, so their repr is the text itself, normalised; the rest go through
    the double.
    """
    c = _c(col)
    sign = F.when(c.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    int_part = F.regexp_replace(F.regexp_extract(c, r"^-?([0-9]*)", 1), r"^0+", "")
    frac_part = F.regexp_replace(F.regexp_extract(c, r"\.([0-9]*)$", 1), r"0+$", "")
    significant = F.regexp_replace(F.regexp_replace(F.concat(int_part, frac_part), r"^0+", ""), r"0+$", "")
    as_double = c.try_cast("double")
    magnitude = F.abs(as_double)
    exact = (F.length(significant) <= 15) & (
        (magnitude == 0) | ((magnitude >= 1e-4) & (magnitude < 1e16)))
    fast = F.concat(
        sign,
        F.when(int_part == "", F.lit("0")).otherwise(int_part),
        F.lit("."),
        F.when(frac_part == "", F.lit("0")).otherwise(frac_part),
    )
    return F.when(exact, fast).otherwise(shortest_float_text(as_double))


def java_float_text(col: Column | str) -> Column:
    """Spark's text of the double: ``12345678.9`` renders ``1.23456789E7``."""
    return _c(col).try_cast("double").cast("string")


def python_str_repr(col: Column | str) -> Column:
    """Python's ``repr`` of a string: single quotes unless the text holds one and no double quote."""
    c = _c(col)
    escaped = F.regexp_replace(c, r"\\", r"\\\\")
    use_double = c.contains("'") & ~c.contains('"')
    single = F.concat(F.lit("'"), F.regexp_replace(escaped, "'", r"\\'"), F.lit("'"))
    double = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.when(use_double, double).otherwise(single)


def python_list_text(col: Column | str) -> Column:
    """Python's text of a list of strings: ``['dContratos ', 'PO']``."""
    c = _c(col)
    items = F.transform(c, lambda x: F.when(x.isNull(), F.lit("None")).otherwise(python_str_repr(x)))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
