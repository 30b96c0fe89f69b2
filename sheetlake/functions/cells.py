"""Column expressions that read spreadsheet cells stored as text.

Every sheet cell arrives as the text a text-mode spreadsheet read gives, or null
for an empty cell. These helpers decide whether a cell is missing or blank and
parse ids, amounts, dates, tax ids and names out of it. They are plain Catalyst
expressions (they stay inside whole-stage code generation), except ``namekey``,
which needs Unicode normalisation and runs as an Arrow-batched pandas UDF; apply
it after aggregating to distinct values where possible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetlake.functions.textkeys import namekey_udf

# Texts that a spreadsheet reader treats as a missing value even in text mode
# (besides the empty string), compared exactly and case-sensitively.
READER_MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# After trimming, these cell texts carry no value either, although a reader keeps them.
JUNK_TEXTS = ("-", "NaT")

# Spreadsheet serial days count from this date (1900 date system, leap-day bug included).
SERIAL_EPOCH = "1899-12-30"
SERIAL_MIN, SERIAL_MAX = 20000, 80000

# White space trimmed from cells: the ASCII white-space characters.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: Column | str) -> Column:
    """The text without leading and trailing white space."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def is_reader_missing(col: Column | str) -> Column:
    """True for null, the empty string, or one of the reader's missing-value tokens."""
    c = _c(col)
    return c.isNull() | c.isin("", *READER_MISSING_TOKENS)


def is_blank(col: Column | str) -> Column:
    """Reader-missing, or white space only, ``-`` or ``NaT`` after trimming."""
    return is_reader_missing(col) | trimmed(col).isin("", *JUNK_TEXTS)


def any_not_null(cols: list[str]) -> Column:
    """True when some of the columns holds a value: the row is a data row."""
    return F.coalesce(*[F.col(f"`{c}`") for c in cols]).isNotNull() if len(cols) > 1 \
        else F.col(f"`{cols[0]}`").isNotNull()


def int_of(col: Column | str) -> Column:
    """``123`` or ``123.0`` (trimmed) as a bigint, otherwise null."""
    t = trimmed(col)
    return F.when(t.rlike(r"^-?[0-9]+(\.0)?$"),
                  F.regexp_replace(t, r"\.0$", "").try_cast("bigint"))


def amount(col: Column | str, scale: int = 2) -> Column:
    """A money or ratio text as decimal(18, scale), rounded half-up.

    ``R$`` prefixes are dropped; when a comma is present it is the decimal mark
    and dots group thousands (``1.234,50``), otherwise a dot is the decimal mark.
    Anything else that does not parse gives null.
    """
    t = trimmed(F.regexp_replace(trimmed(col), r"^R\$", ""))
    normal = F.when(t.contains(","), F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")).otherwise(t)
    return F.when(normal.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"),
                  normal.try_cast(f"decimal(18,{scale})"))


def day(col: Column | str) -> Column:
    """A date from ``YYYY-MM-DD[ 00:00:00]``, ``DD/MM/YYYY`` or a serial day number."""
    t = trimmed(col)
    serial = F.regexp_replace(t, r"\.0$", "").try_cast("int")
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"),
               F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
        .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
        .when(t.rlike(r"^[0-9]+(\.0)?$") & serial.between(SERIAL_MIN, SERIAL_MAX),
              F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial))
    )


def month(col: Column | str) -> Column:
    """First day of the month of ``day(col)``."""
    return F.trunc(day(col), "month")


def taxid(col: Column | str) -> Column:
    """The digits of a company tax id, left-padded with zeros to 14; null if none or too many."""
    digits = F.regexp_replace(_c(col), "[^0-9]", "")
    return F.when((F.length(digits) > 0) & (F.length(digits) <= 14), F.lpad(digits, 14, "0"))


def flag(col: Column | str) -> Column:
    """``True``/``False`` (trimmed, any case) as a boolean, otherwise null."""
    t = F.lower(trimmed(col))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def trimmed_or_null(col: Column | str) -> Column:
    """The trimmed text, or null when the cell is blank."""
    return F.when(~is_blank(col), trimmed(col))


def namekey(col: Column | str) -> Column:
    """Normalised name used to compare supplier and party names (NFC, trimmed, single spaces, upper)."""
    return namekey_udf(_c(col))


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)
