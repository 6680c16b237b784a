"""Column expressions for billing text.

Bill items arrive as text: usage amounts, cycle dates and UUIDs are strings
that may be malformed. These helpers turn them into typed values with built-in
Spark expressions only, so they stay inside whole-stage code generation and
never raise on bad input (they return null instead, even with ANSI mode on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations in calendar order, separated by single spaces. The
# month number of a cycle text is 1 + floor(p / 4), where p is the 1-based
# position of the text's upper-cased first three characters in this string
# (0 when absent, so unknown prefixes fall into month 1).
MONTH_ABBREVIATIONS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC"

# A plain decimal: optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# The same without a sign, for allowances such as "10 GB".
UNSIGNED_DECIMAL = r"[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# 8-4-4-4-12 hexadecimal digits, any letter case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# The expected cycle text: 'Mon d, yyyy', month as written, day without a
# leading zero.
CYCLE_DATE_PATTERN = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [1-9][0-9]?, [0-9]{4}\z"

# 'yyyy-mm-dd HH:MM:SS' as written by the bill exports.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

AMOUNT_TYPE = "decimal(38,9)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text: str | Column) -> Column:
    """True when the text, outer white space ignored, is a plain decimal."""
    return _col(text).rlike(r"^\s*" + PLAIN_DECIMAL + r"\s*\z")


def parse_amount(text: str | Column) -> Column:
    """Usage text as an exact DECIMAL(38,9), null when it is not a plain decimal.

    NaN, Infinity, grouped thousands ('1,024.5'), units ('12.5GB') and empty
    text all give null, so they drop out of sums instead of failing the job.
    """
    digits = F.regexp_extract(_col(text), r"^\s*(" + PLAIN_DECIMAL + r")\s*\z", 1)
    return digits.try_cast(AMOUNT_TYPE)


def allowance_amount(text: str | Column) -> Column:
    """The N of an allowance text '<N> GB' as a DECIMAL(38,9); null for anything else."""
    digits = F.regexp_extract(_col(text), r"^\s*(" + UNSIGNED_DECIMAL + r") GB\s*\z", 1)
    return digits.try_cast(AMOUNT_TYPE)


def allowance_gigabytes(text: str | Column) -> Column:
    """The N of an allowance text '<N> GB' as a double; null for anything else."""
    return allowance_amount(text).cast("double")


def month_label(cycle: str | Column) -> Column:
    """Upper-cased first three characters of a cycle text."""
    return F.upper(F.substring(_col(cycle), 1, 3))


def month_index(cycle: str | Column) -> Column:
    """Month number 1-12 of a cycle text from its three-letter prefix.

    Unknown prefixes give 1, a prefix such as ' Ju' matches across the space
    of the abbreviation list, and a null text stays null.
    """
    position = F.instr(F.lit(MONTH_ABBREVIATIONS), month_label(cycle))
    return (F.floor(position / 4) + 1).cast("bigint")


def cycle_date(cycle: str | Column) -> Column:
    """The date of a cycle text in the exact form 'Mon d, yyyy', else null."""
    c = _col(cycle)
    return F.when(c.rlike(CYCLE_DATE_PATTERN), F.try_to_date(c, "MMM d, yyyy"))


def strict_timestamp(text: str | Column) -> Column:
    """TIMESTAMP_NTZ of 'yyyy-mm-dd HH:MM:SS' naming a real date and time, else null.

    The result does not depend on the session time zone.
    """
    c = _col(text)
    fields = F.split(c, "[- :]")
    parts = [F.get(fields, i).cast("int") for i in range(6)]
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(*parts))


def is_uuid(text: str | Column) -> Column:
    """True for 8-4-4-4-12 hexadecimal text in any case; null for null."""
    return _col(text).rlike(UUID_PATTERN)


def normalise_spaces(text: str | Column) -> Column:
    """Lower-case, turn every run of white space (Unicode spaces included) into one space, trim."""
    return F.trim(F.regexp_replace(F.lower(_col(text)), r"[\s\p{Z}]+", " "))


def render_series(values: str | Column) -> Column:
    """An array of doubles as '[12.0, 3.25, null]'.

    Numbers print as the shortest decimal that reads back as the same double,
    with at least one fraction digit and E notation below 0.001 or from 10^7.
    """
    return _col(values).cast("string")
