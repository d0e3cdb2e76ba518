"""Column expressions shared by the operators.

Every function here maps Columns to a Column built from Spark's own
expressions, so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money and rates are carried as 38-digit decimals with 9 places.
MONEY = T.DecimalType(38, 9)
CENTS = T.DecimalType(38, 2)

# Characters after which a new word starts when title-casing a category
# (besides whitespace): []()}{/|\<>!?@"^#$&~_,.:;*%+-
TITLE_CASE_DELIMITERS = "[]()}{/|\\<>!?@\"^#$&~_,.:;*%+-"

# Private-use marker inserted before a helper space while title-casing.
_WORD_MARK = "\ue000 "


def _regex_class(chars: str) -> str:
    escaped = "".join("\\" + c if c in "[]\\^-" else c for c in chars)
    return "[" + escaped + "]"


def title_case(col: Column | str, delimiters: str = TITLE_CASE_DELIMITERS) -> Column:
    """Upper-case the first letter of every word and lower-case the rest.

    A word starts at the beginning of the text and after whitespace or any
    character of ``delimiters``, so ``sticker-capsule`` gives
    ``Sticker-Capsule``.  Spaces are kept as they are.  Spark's ``initcap``
    only starts words after a space, so a marked space is inserted after each
    delimiter, ``initcap`` runs, and the marks are removed again.
    """
    pattern = "((?U)\\s|" + _regex_class(delimiters) + ")"
    marked = F.regexp_replace(F.col(col) if isinstance(col, str) else col, pattern, "$1" + _WORD_MARK)
    return F.replace(F.initcap(marked), F.lit(_WORD_MARK), F.lit(""))


def to_money(col: Column | str) -> Column:
    """A double as a 9-place decimal from its shortest decimal text (164.81 -> 164.810000000)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


# Stands for a null among the parts of a composite key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of a text key.

    Several columns are joined by hyphens, with a marker for nulls, so a null and an
    empty text give different keys.  The key of a single null is null.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    if len(parts) == 1:
        return F.md5(parts[0])
    return F.md5(F.concat_ws("-", *(F.coalesce(part.cast("string"), F.lit(NULL_KEY_PART)) for part in parts)))


def round_cents(col: Column) -> Column:
    """Round half away from zero to 2 places, typed decimal(38,2)."""
    return F.round(col, 2).cast(CENTS)


# Spark drops decimal places once a product needs more than 38 digits.  Wide
# operands are therefore split into a whole and a fractional part of the same
# sign; the whole part's product is exact, and only the other one is rounded.
_WHOLE_T = T.DecimalType(28, 0)
_LONG_T = T.DecimalType(19, 0)
_FRACTION_T = T.DecimalType(10, 9)
_RATE_T = T.DecimalType(18, 9)
_SUM_T = T.DecimalType(37, 9)


def _split(col: Column) -> tuple[Column, Column]:
    money = col.cast(MONEY)
    whole = F.when(money < 0, F.ceil(money)).otherwise(F.floor(money))
    return whole.cast(_WHOLE_T), (money.cast(_SUM_T) - whole.cast(_SUM_T)).cast(_FRACTION_T)


def mul_round9(price: Column, rate: Column) -> Column:
    """price * rate rounded half away from zero to 9 places (exact).

    Holds for prices below 10^19 and rates below 10^9.
    """
    whole, fraction = _split(price)
    rate = rate.cast(_RATE_T)
    return ((whole.cast(_LONG_T) * rate).cast(_SUM_T) + F.round(fraction * rate, 9).cast(_SUM_T)).cast(MONEY)


def times_quantity(amount: Column, quantity: Column) -> Column:
    """amount * quantity rounded half away from zero to 2 places (exact), for any bigint quantity."""
    whole, fraction = _split(amount)
    quantity = quantity.cast(_LONG_T)
    part = T.DecimalType(37, 2)
    return ((whole * quantity).cast(part) + F.round(fraction * quantity, 2).cast(part)).cast(CENTS)


def lot_cost(price: Column, quantity: Column) -> Column:
    """price * quantity with all 9 places, for sums that are rounded once."""
    whole, fraction = _split(price)
    quantity = quantity.cast(_LONG_T)
    return ((whole * quantity).cast(_SUM_T) + (fraction * quantity).cast(_SUM_T)).cast(MONEY)


def minus(a: Column, b: Column) -> Column:
    """a - b with all 9 places kept."""
    return (a.cast(_SUM_T) - b.cast(_SUM_T)).cast(MONEY)


def _billionths(amount: Column) -> Column:
    """The absolute amount as a whole number of billionths."""
    whole, fraction = _split(F.abs(amount.cast(MONEY)))
    scale = F.lit(1_000_000_000).cast(T.DecimalType(10, 0))
    return ((whole * scale) + (fraction * scale).cast(T.DecimalType(10, 0))).cast(T.DecimalType(29, 0))


def times_rate(amount: Column, rate: Column) -> Column:
    """amount * rate with all 18 places (exact), for amounts below 10^19 and rates below 10^9."""
    whole, fraction = _split(amount)
    exact = T.DecimalType(38, 18)
    rate = rate.cast(_RATE_T)
    return ((whole.cast(_LONG_T) * rate).cast(exact) + (fraction * rate).cast(exact)).cast(exact)


def _ratio_billionths(num: Column, den: Column) -> Column:
    """round9(num / den) * 10^9 as an exact whole number; null when den is 0 or either is null.

    num and den are 9-place decimals.  With n = num * 10^9 and d = den * 10^9
    as integers, round9(n / d) * 10^9 = floor((2|n| * 10^9 + |d|) / (2|d|))
    with the sign of n * d.  The floor is taken exactly with a remainder, so
    no intermediate rounding of Spark's decimal division can leak in.
    """
    n, d = _billionths(num), _billionths(den)
    wide = T.DecimalType(38, 0)
    a = ((n * F.lit(2_000_000_000).cast(T.DecimalType(10, 0))).cast(wide) + d).cast(wide)
    b = (d * F.lit(2).cast(T.DecimalType(1, 0))).cast(T.DecimalType(30, 0))
    k = ((a - a % b) / F.nullif(b, F.lit(0).cast(T.DecimalType(30, 0)))).cast(T.DecimalType(31, 0))
    signed = F.when(F.signum(num) * F.signum(den) < 0, -k).otherwise(k)
    return F.when(den != 0, signed)


def ratio_round9(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to 9 places (exact); null when den is 0."""
    billionth = F.lit("0.000000001").cast(T.DecimalType(9, 9))
    return (_ratio_billionths(num, den).cast(T.DecimalType(28, 0)) * billionth).cast(MONEY)


def ratio_round9_times100(num: Column, den: Column) -> Column:
    """100 * round9(num / den), rounded to 2 places; null when den is 0 or either is null."""
    return round_cents(_ratio_billionths(num, den) * F.lit("0.0000001").cast(T.DecimalType(7, 7)))


_OBJECT_START = r"\A[ \t\r\n]*\{"
# Follows the text of an object in a list; anything between them is an error.
_LIST_END = "\ue000end"


def json_list(text: Column) -> Column:
    """Text as the first element of a parsed list, for ``listed_object``; null when it does not parse."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_LIST_END}"]')))


def listed_object(listed: Column, text: Column) -> Column:
    """The JSON object that ``text`` is, from its ``json_list``; null when it is anything else."""
    ended = F.try_variant_get(listed, "$[1]", "string") == _LIST_END
    return F.when(text.rlike(_OBJECT_START) & ended, F.variant_get(listed, "$[0]", "variant"))


def json_object(text: Column) -> Column:
    """Text that is one JSON object, and nothing else, as a variant; null otherwise."""
    return listed_object(json_list(text), text)


# US money text as quoted by the market: an optional sign, digits, an
# optional fraction; every '$' and ',' is removed first.
MONEY_TEXT_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_money_text(col: Column) -> Column:
    """'$1,234.56' -> 1234.56; null for text that is not plain US money."""
    stripped = F.translate(col, "$,", "")
    return F.when(stripped.rlike(MONEY_TEXT_PATTERN), stripped.cast(T.DoubleType()))


# Standard base64: A-Z a-z 0-9 + /, '=' padding to a multiple of 4.
BASE64_PATTERN = r"\A([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# ISO-8601 date and timestamp-with-offset texts.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TS_OFFSET_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"
)


def parse_iso_date(col: Column) -> Column:
    """yyyy-MM-dd text to a date; null for any other form or an invalid day."""
    return F.when(col.rlike(ISO_DATE_PATTERN), col.try_cast(T.DateType()))


def parse_iso_timestamp(col: Column) -> Column:
    """ISO timestamp text with a UTC offset to a timestamp; null otherwise."""
    return F.when(col.rlike(ISO_TS_OFFSET_PATTERN), col.try_cast(T.TimestampType()))


def iso_utc_text(col: Column) -> Column:
    """Timestamp as ISO text with microseconds and a +00:00 offset (session zone UTC)."""
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


# Percent-encoding keeps these bytes as they are; every other byte becomes
# %XX with upper-case hex.
URL_SAFE_CHARS = "A-Za-z0-9_.\\-~/"


def url_quote(col: Column) -> Column:
    """Percent-encode text by its UTF-8 bytes, keeping A-Z a-z 0-9 _ . - ~ /.

    ``url_encode`` follows HTML form rules (space as '+', '*' kept, '~' and
    '/' escaped); the differences are patched with plain replacements.
    """
    enc = F.url_encode(col)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("%2F"), F.lit("/"))


def computed_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The same rows, with ``columns`` last and worked out once per row.

    Spark moves a filter below the columns it tests by repeating their
    expressions in it, at every mention.  For costly ones, such as parsed
    JSON, that can take hundreds of times as long.  Filters on the output of
    a generator stay above it, so the columns pass through one.
    """
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, F.inline(F.array(F.struct(*columns))))
