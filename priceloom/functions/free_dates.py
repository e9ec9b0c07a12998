"""Normalise free-form dates into a format that :func:`parse_date` supports.

The calendar date is kept as written: times and time zones are dropped, not converted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from priceloom.functions.dates import parse_date
from priceloom.functions.text import fold_case_and_accents

# Case- and accent-folded months in English, German, French, Spanish, Italian, Portuguese, Russian.
MONTH_WORDS = {
    "jan": "jan(?:uary?|v|vier|eiro)?|ene(?:ro)?|gen(?:naio)?|янв(?:ар[ья])?",
    "feb": "feb(?:ruary?|rero|braio)?|fev(?:r|rier|ereiro)?|фев(?:р|рал[ья])?",
    "mar": "mar(?:ch|z|s|zo|co)?|мар(?:та?)?",
    "apr": "apr(?:ile?)?|avr(?:il)?|abr(?:il)?|апр(?:ел[ья])?",
    "may": "mayo?|maio?|mag(?:gio)?|ма[йя]",
    "jun": "jun(?:e|io?|ho)?|juin|giu(?:gno)?|июн[ья]?",
    "jul": "jul(?:y|io?|ho)?|juil(?:let|l)?|lug(?:lio)?|июл[ья]?",
    "aug": "aug(?:ust)?|aout|ago(?:sto)?|авг(?:уста?)?",
    "sep": "sep(?:t|tember|ti?embre)?|set(?:tembre|embro)?|сен(?:т|тябр[ья])?",
    "oct": "o[ck]t(?:ober|[ou]bre)?|ott(?:obre)?|outubro|окт(?:ябр[ья])?",
    "nov": "nov(?:ember|i?embre|embro)?|ноя(?:б|бр[ья])?",
    "dec": "de[cz](?:ember|embre|embro)?|dic(?:i?embre)?|дек(?:абр[ья])?",
}

# Quarters and half-years, keyed by their first month.
PERIOD_WORDS = {"jan": "q1|h1", "apr": "q2", "jul": "q3|h2", "oct": "q4"}

# Terms that do not identify a month. These dates only have year precision.
VAGUE_WORDS = "early|mid|late|end|winter|spring|summer|fall|autumn|holidays?"

ORDINAL_WORDS = (
    "first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth thirteenth "
    "fourteenth fifteenth sixteenth seventeenth eighteenth nineteenth twentieth"
).split()

# Case- and accent-folded weekdays in English, German, French and Spanish.
WEEKDAY_WORDS = (
    r"(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
    r"|(?:mon|diens|donners|frei|sams|sonn)tag|mittwoch|sonnabend"
    r"|(?:lun|mar|mercre|jeu|vendre|same)di|dimanche"
    r"|lunes|martes|miercoles|jueves|viernes|sabado|domingo"
)

_TIMEZONE_REGION = (
    r"\b(?:africa|america|antarctica|arctic|asia|atlantic|australia|brazil|canada|chile|etc"
    r"|europe|indian|mexico|pacific|us)/[\w/+-]+"
)
_UTC_OFFSET = r"[+-]\d\d?(?::?\d\d)?\b"
_TIMEZONE_ABBREVIATION = rf"(?!(?:{'|'.join(MONTH_WORDS.values())})\b)[a-z]{{1,5}}\b"
_AM_PM = r" ?[ap]\.?m\b"
_CLOCK = rf"(?:t|\b)\d\d?(?::\d\d(?::\d\d(?:[.,]\d+)?)?(?:{_AM_PM})?|{_AM_PM})"
_TIME = rf"(?:(?<=\d{{8}})t\d{{4,6}}(?:\.\d+)?|{_CLOCK})(?: ?{_TIMEZONE_ABBREVIATION})?(?: ?{_UTC_OFFSET})?"
_STOP_WORDS = "released?|coming|planned|on|in|at|of|the|del?|den|le"

# (pattern, replacement) pairs, applied in order.
_TIME_REMOVAL_RULES = (
    (rf"{_TIMEZONE_REGION}|\b(?:utc|gmt) ?{_UTC_OFFSET}", " "),
    (_TIME, " "),
    (r"(?<=\d)z\z|(?<=\d)(?: ?\+| -)(?:0\d|1[0-4])(?:\d\d)?\z", " "),
)
_ORDINAL_RULES = (
    (r"(?<=\d)(?:st|nd|rd|th|er)\b", ""),
    *(
        (rf"\b{word}\b", str(number))
        for number, word in enumerate(ORDINAL_WORDS, start=1)
    ),
    (r"\bthirtieth\b", "30"),
    (r"\blast(?= quarter)", "4"),
    (r"\btwenty[- ](?=\d\b)", "2"),
    (r"\bthirty[- ](?=\d\b)", "3"),
)
_TOKENIZATION_RULES = (
    (rf"\b(?:{WEEKDAY_WORDS}|{VAGUE_WORDS}|{_STOP_WORDS})\b|(?<=[\d ])г\.?\z", " "),
    (r"\b(\d\d?)\. ?(\d\d?)\. ?(\d{4}|\d\d)\b", "$2/$1/$3"),
    (r"\b(\d{4})(\d\d)(\d\d)\b", "$1-$2-$3"),
    (r"\b(\d) ?([qh])(?:uarter|alf)?(?![a-z])", "$2$1 "),
    (r"(?<=\d)(?=[a-z])|(?<=[a-z]{3})(?=\d)", " "),
    (r"['’]([0-6]\d)\b", " 20$1"),
    (r"['’]([7-9]\d)\b", " 19$1"),
    (r"[-+/.,:()\[\]年月日년월일 ]+", " "),
    (r"\A | \z", ""),
    (rf"\A(\S+ \S+ \d+) {_TIMEZONE_ABBREVIATION}\z", "$1"),
)
_REORDER_RULES = (
    (r"\A(?!\d{4})(\S+ \S+|[qh]\d) ([0-6]\d)\z", "$1 20$2"),
    (r"\A(?!\d{4})(\S+ \S+|[qh]\d) ([7-9]\d)\z", "$1 19$2"),
    *(
        (rf"(?<![^ ])(?:{pattern})(?![^ ])", month)
        for month, pattern in (*MONTH_WORDS.items(), *PERIOD_WORDS.items())
    ),
    (r"\A([a-z]{3}) (\d\d?) (\d{4})\z", "$2 $1 $3"),
    (r"\A(\d{4}) ([a-z]{3}) (\d\d?)\z", "$3 $2 $1"),
    (r"\A(\d{4}) ([a-z]{3})\z", "$2 $1"),
    (r"\A(\d\d?) (\d{4})\z", "$2 $1"),
    (r"\A(\d{4} \d\d?)\z", "$1 1"),
    (r"\A(\d+) (\d+) (\d+)\z", "$1/$2/$3"),
)


def parse_free_form_dates(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``release_day``, ``date_precision`` and ``recovered`` from a normalised text column.

    ``recovered`` flags dates that only parsed after rewriting. The precision is ``day``,
    ``month``, ``period`` (such as a quarter) or ``year``; partial dates resolve to their first
    day. Two-digit years map to 1970 through 2069. The regex rewrites only run on values that
    contain a digit and fail to parse in the standard formats.
    """
    needs_rewrite = isnull("release_day") & col(text_col).rlike(r"\d")
    num_parts = size(split(coalesce("_words", text_col), "[-/ ]"))
    precision = (
        when(col("_words").rlike(r"\b[qh]\d\b"), "period")
        .when(num_parts == 1, "year")
        .when(num_parts == 2, "month")
        .otherwise("day")
    )
    cleanup_rules = _TIME_REMOVAL_RULES + _ORDINAL_RULES + _TOKENIZATION_RULES
    return (
        df.withColumn("release_day", parse_date(col(text_col)))
        .withColumn(
            "_words",
            _apply_regex_rules(
                when(needs_rewrite, fold_case_and_accents(col(text_col))), cleanup_rules
            ),
        )
        .withColumn("_respelled", _apply_regex_rules(col("_words"), _REORDER_RULES))
        .withColumn(
            "release_day", coalesce("release_day", parse_date(col("_respelled")))
        )
        .withColumn("date_precision", when(isnotnull("release_day"), precision))
        .withColumn("recovered", expr("release_day IS NOT NULL AND _words IS NOT NULL"))
        .drop("_words", "_respelled")
    )


def _apply_regex_rules(text: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    def apply_rules(value: Column) -> Column:
        for pattern, replacement in rules:
            value = regexp_replace(value, pattern, replacement)
        return value

    # Wrap the long chain in a higher-order function to keep it out of codegen. The generated
    # code would otherwise be too large for the JVM to compile.
    return transform(array(text), apply_rules)[0]
