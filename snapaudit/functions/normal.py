"""Normal forms of text, numbers and chemical registry numbers, so that only differences of substance remain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it.
SPACE = r"\p{IsWhite_Space}+"


def trimmed(text: Column) -> Column:
    """Runs of white space as one blank, and none at either end."""
    return F.trim(F.regexp_replace(text, SPACE, " "))


def stripped(text: Column) -> Column:
    """``text`` without white space at either end."""
    return F.regexp_replace(text, rf"\A{SPACE}|{SPACE}\z", "")


def normal_text(text: Column) -> Column:
    """Lower-case text with plain white space; null is blank."""
    return trimmed(F.lower(F.coalesce(text, F.lit(""))))


def normal_number(text: Column) -> Column:
    """Plain decimals without needless zeros, so that equal values have equal text; other text stays.

    Works on the digits, so no precision is lost however many there are.
    """
    short = F.regexp_replace(text, r"^(-?)0+(?=[0-9])", "$1")
    short = F.when(F.contains(short, F.lit(".")), F.regexp_replace(short, r"\.?0+\z", "")).otherwise(short)
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), F.when(short == "-0", "0").otherwise(short)).otherwise(text)


def registry_number(text: Column) -> Column:
    """The chemical registry number that ``text`` reads, white space at its ends aside; null if its form or check digit is wrong."""
    number = stripped(text)
    digits = F.reverse(F.replace(number, F.lit("-"), F.lit("")))
    # The check digit is the sum of the other digits, each times its place from the right, modulo 10.
    places = F.sequence(F.lit(2), F.length(digits))
    total = F.aggregate(places, F.lit(0), lambda s, i: s + (i - 1) * F.substring(digits, i, F.lit(1)).cast("int"))
    fits = number.rlike(r"\A[0-9]{2,7}-[0-9]{2}-[0-9]\z")
    return F.when(fits, F.when(total % 10 == F.substring(digits, 1, 1).cast("int"), number))


def read_number(text: Column) -> Column:
    """The plain decimal that ``text`` reads; null if it reads none."""
    number = stripped(text)
    return F.when(number.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), number).try_cast("double")


def read_day(text: Column) -> Column:
    """The day of a time written like 3/9/2024 12:00:00 AM; null if ``text`` reads no such time."""
    form = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) (?:0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M\z"
    return F.regexp_replace(F.when(stripped(text).rlike(form), stripped(text)), form, "$3-$1-$2").try_cast("date")


def read_flag(text: Column) -> Column:
    """Whether ``text`` reads true or false, in any case; null if neither."""
    flag = F.lower(stripped(text))
    return F.when(flag.isin("true", "false"), flag == "true")
