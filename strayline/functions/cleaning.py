"""Column functions that clean the free-text fields of animal notices.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour families: the code each family adds, and the keywords that signal it.
# Codes are concatenated in this order whatever the order in the text.
COLOR_FAMILIES: list[tuple[str, list[str]]] = [
    ("흰", ["흰", "백", "크림", "화이트", "아이보리", "하양", "하얀", "백구", "희", "white"]),
    ("금", ["노랑", "노란", "누런", "누렁", "황", "금", "골드", "베이지"]),
    ("갈", ["갈", "브라운", "밤", "초코", "고동", "커피", "탄", "쵸코"]),
    ("회", ["회", "실버", "그레이"]),
    ("검", ["검", "흑", "블랙"]),
]

IN_CARE = "보호중"
CLOSED_PREFIX = "종료"
DOG_TOKEN = "개"
BIRTH_YEAR_SUFFIX = "(년생)"
MONTH_UNIT, WEEK_UNIT, DAY_UNIT = "개월", "주", "일"


def _unicode_digits() -> tuple[str, str]:
    """All Unicode decimal digits and their ASCII values, for ``translate``."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_digits()

# Java regex with UNICODE_CHARACTER_CLASS: \d and \s follow Unicode, as in Python.
DECIMAL = r"(?U)\d+(?:\.\d+)?"


def ascii_digits(c: Column) -> Column:
    """Replace every Unicode decimal digit (full-width and so on) by its ASCII digit."""
    return F.translate(c, _DIGITS_FROM, _DIGITS_TO)


def breed_name(c: Column) -> Column:
    """Text after the first space of ``[개] 믹스견``; NULL when there is no space."""
    return F.get(F.split(c, " ", 2), 1)


def strip_unit(c: Column) -> Column:
    """Text before the first ``(`` (whole text if none); NULL stays NULL."""
    return F.substring_index(c, "(", 1)


def _contains_any(c: Column, words: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [c.contains(w) for w in words])


def color_code(c: Column, families: list[tuple[str, list[str]]] = COLOR_FAMILIES) -> Column:
    """Concatenated codes of the colour families a free-text colour mentions.

    Each family adds its code once, in the fixed family order.  No match and NULL
    both give the empty string.
    """
    parts = [F.when(_contains_any(c, words), F.lit(code)).otherwise(F.lit("")) for code, words in families]
    return F.concat(*parts)


def first_decimal(c: Column) -> Column:
    """First run of decimal digits, with one dot and more digits when present, as double."""
    return (ascii_digits(F.regexp_substr(c, F.lit(DECIMAL)))).try_cast("double")


def weight_kg(c: Column) -> Column:
    """Weight in kilograms: the first unsigned decimal number of the weight text."""
    return first_decimal(c)


def has_weight_number(c: Column, unit: str = "(Kg)") -> Column:
    """True when digits (optionally dot and digits) stand right before the unit; NULL is False."""
    pattern = r"(?U)\d+(?:\.\d+)?" + _quote(unit)
    return F.coalesce(F.regexp_like(c, F.lit(pattern)), F.lit(False))


def _quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def has_birth_year(c: Column, suffix: str = BIRTH_YEAR_SUFFIX) -> Column:
    """Four decimal digits directly followed by ``(년생)``, anywhere in the text."""
    return F.coalesce(F.regexp_like(c, F.lit(r"(?U)\d{4}" + _quote(suffix))), F.lit(False))


def birth_year(c: Column, suffix: str = BIRTH_YEAR_SUFFIX) -> Column:
    """Strip the characters of ``(년생)`` from both ends and read an integer (NULL if not one)."""
    stripped = F.btrim(c, F.lit(suffix))
    return (ascii_digits(stripped)).try_cast("int")


def age_years(year: Column, as_of_year: int = 2022) -> Column:
    """Age in whole years relative to the reference year; no lower limit."""
    return F.lit(as_of_year) - year


def unit_mention(text: Column, unit: str) -> Column:
    """Value of the first ``digits[.digits...]<unit>`` mention; only the leading ``d[.d]`` counts."""
    mention = F.regexp_substr(text, F.lit(r"(?U)\d+(?:\.\d+)*" + _quote(unit)))
    return first_decimal(mention)


def text_weeks(text: Column) -> Column:
    """Age in weeks written in the remarks: months beat weeks, weeks beat days."""
    return F.coalesce(
        unit_mention(text, MONTH_UNIT) * F.lit(4.5),
        unit_mention(text, WEEK_UNIT),
        unit_mention(text, DAY_UNIT) / F.lit(7.0),
    )


def age_weeks(weeks: Column, years: Column) -> Column:
    """Text age when present, else 27 weeks for a zero-year-old, else years x 52."""
    from_years = F.when(years == 0, F.lit(27.0)).otherwise(years.cast("double") * F.lit(52.0))
    return F.coalesce(weeks, from_years)


def one_hot(c: Column, value: str) -> Column:
    """1 when the column equals the value exactly, else 0 (NULL included)."""
    return F.when(c.eqNullSafe(F.lit(value)), F.lit(1)).otherwise(F.lit(0))


def yes_no(cond: Column) -> Column:
    """'Y' / 'N' for a condition, NULL when the condition is NULL."""
    return F.when(cond, F.lit("Y")).when(~cond, F.lit("N"))


def compact_date(as_of) -> str:
    """A ``datetime.date`` as ``yyyyMMdd`` text."""
    return as_of.strftime("%Y%m%d")
