"""Detection patterns, validation and format-preserving pseudonymization for each PII type."""

from __future__ import annotations

import datetime
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    coalesce,
    concat,
    concat_ws,
    date_add,
    datediff,
    day,
    element_at,
    floor,
    format_string,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    transform,
    upper,
    when,
    year,
    zip_with,
)

from tabmill.functions.columns import collection_literal
from tabmill.llm.corpus import let
from tabmill.llm.feistel import FeistelCipher

SYMBOLS = string.digits + string.ascii_lowercase
MONTHS = (
    "January February March April May June July August September October November December"
).split()
# Dates are permuted within the regular four-year leap cycles that run from this date into 2096.
FIRST_DAY = datetime.date(1900, 3, 1)
CYCLES = 49
CYCLE_DAYS = 4 * 365 + 1


@dataclass(frozen=True)
class PiiFormat:
    """A regex for candidate values and a pseudonym function that yields null if validation fails."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_digits(text: Column) -> Column:
    return _extract_all(text, r"\d").cast("array<int>")


def _permute_symbols(
    text: Column, permute: FeistelCipher, letter_radix: Column | int = 26
) -> Column:
    """Permute only digits and ASCII letters, preserving each character's class and case."""

    def get_offset(symbol: Column) -> Column:
        return when(symbol <= "9", 0).otherwise(10)

    def decode_symbol(rank: Column, original: Column) -> Column:
        symbol = substr(
            lit(SYMBOLS), (rank + get_offset(original) + 1).cast("int"), lit(1)
        )
        return when(original < "a", upper(symbol)).otherwise(symbol)

    def replace_symbols(symbols: Column) -> Column:
        ranks = transform(
            symbols, lambda s: position(lower(s), lit(SYMBOLS)) - 1 - get_offset(s)
        )
        radices = transform(
            symbols, lambda s: when(s <= "9", 10).otherwise(letter_radix)
        )
        return zip_with(permute(ranks, radices), symbols, decode_symbol)

    pattern = "[0-9A-Za-z]"
    new_symbols = let(_extract_all(text, pattern), replace_symbols)
    separators = split(text, pattern)
    return array_join(
        zip_with(separators, new_symbols, lambda sep, s: concat_ws("", sep, s)), ""
    )


def _permute_middle(
    value: Column, permute: FeistelCipher, before: str = "", after: str = ""
) -> Column:
    """Permute the text between a prefix and a suffix that identify the format, not the person."""
    parts = [
        regexp_extract(value, f"(?s)^({before})(.*?)({after})$", i) for i in (1, 2, 3)
    ]
    is_hex = parts[1].rlike(r"^\p{XDigit}{16,}$")
    middle = _permute_symbols(parts[1], permute, when(is_hex, 6).otherwise(26))
    return concat(parts[0], middle, parts[2])


def _luhn_remainder(number: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(reverse(_extract_digits(number)), compute_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _pseudonymize_card(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize a card number, keeping the leading network digit and recomputing the check digit."""

    def append_check_digit(payload: Column) -> Column:
        check_digit = pmod(-_luhn_remainder(concat(payload, lit("0"))), 10)
        return concat(payload, check_digit.cast("string"))

    payload = _permute_middle(left(value, length(value) - 1), permute, before=r"\d")
    return when(_luhn_remainder(value) == 0, let(payload, append_check_digit))


def _mod_97(text: Column) -> Column:
    def update_remainder(remainder: Column, symbol: Column) -> Column:
        number = position(symbol, lit(SYMBOLS)) - 1
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    return aggregate(_extract_all(lower(text), "[0-9a-z]"), lit(0), update_remainder)


def _pseudonymize_iban(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, keeping the country code and recomputing the check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(new_account: Column) -> Column:
        check_digits = 98 - _mod_97(concat(new_account, country, lit("00")))
        return format_string("%s%02d%s", country, check_digits, new_account)

    is_valid = _mod_97(concat(account, left(value, lit(4)))) == 1
    return when(is_valid, let(_permute_symbols(account, permute), build_iban))


def _pseudonymize_phone(value: Column, permute: FeistelCipher) -> Column:
    """Permute the digits after the country code, so a number maps consistently with or without one."""
    is_valid = size(_extract_digits(value)).between(9, 15)
    return when(is_valid, _permute_middle(value, permute, before=r"\+[17]|\+\d\d|"))


def _pseudonymize_ssn(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(new_ranks: Column) -> Column:
        new_area = new_ranks[0] + 1 + (new_ranks[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, new_ranks[1] + 1, new_ranks[2] + 1
        )

    return when(is_valid, let(permute(ranks, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ipv4(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address. Each octet keeps its digit count and stays below 256."""
    octets = split(value, r"\.").cast("array<int>")
    lower_bounds = transform(
        octets, lambda n: when(n < 10, 0).when(n < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156)
    )
    ranks = permute(zip_with(octets, lower_bounds, lambda n, low: n - low), radices)
    new_octets = zip_with(
        ranks, lower_bounds, lambda rank, low: (rank + low).cast("string")
    )
    padded = zip_with(
        new_octets, split(value, r"\."), lambda n, old: lpad(n, length(old), "0")
    )
    return when(array_max(octets) < 256, array_join(padded, "."))


def _group_days_by_format() -> list[list[int]]:
    """Group a cycle's day offsets by month and day digit counts and by day/month ambiguity."""
    groups: dict[tuple[bool, ...], list[int]] = {}
    for day_offset in range(CYCLE_DAYS):
        date = FIRST_DAY + datetime.timedelta(day_offset)
        groups.setdefault((date.month > 9, date.day > 9, date.day > 12), []).append(
            day_offset
        )
    return list(groups.values())


def _pseudonymize_date(
    fields: str, layout: str, value: Column, permute: FeistelCipher
) -> Column:
    """Pseudonymize a date, given its year/month/day order ``fields`` and format string ``layout``.

    The parsed date is permuted, so it maps consistently across formats. It stays within its format
    group, so numeric fields keep their width and a day-first date still parses as day-first.
    """
    parts = {
        name: _extract_all(value, r"\w+")[index] for index, name in enumerate(fields)
    }
    month = coalesce(
        parts["m"].try_cast("long"), array_position(lit(MONTHS), parts["m"])
    )
    parsed_date = concat_ws("-", parts["y"], month, parts["d"]).try_cast("date")

    def format_date(date: Column) -> Column:
        numbers = {"y": year(date), "m": F.month(date), "d": day(date)}
        new_parts = {
            f: lpad(numbers[f].cast("string"), length(parts[f]), "0") for f in fields
        }
        month_name = element_at(lit(MONTHS), numbers["m"])
        new_parts["m"] = when(parts["m"].isin(MONTHS), month_name).otherwise(
            new_parts["m"]
        )
        return format_string(layout, *new_parts.values())

    def permute_date(elapsed_days: Column) -> Column:
        cycle = floor(elapsed_days / CYCLE_DAYS)
        day_offset = elapsed_days % CYCLE_DAYS

        def permute_within_group(group: Column) -> Column:
            ranks = array(cycle, array_position(group, day_offset) - 1)
            new_ranks = permute(ranks, array(lit(CYCLES), size(group)))
            return let(
                new_ranks, lambda r: (r[0] * CYCLE_DAYS + group[r[1]]).cast("int")
            )

        groups = collection_literal(_group_days_by_format(), "array<array<int>>")
        matching_group = F.filter(
            groups, lambda group: array_contains(group, day_offset)
        )[0]
        new_date = date_add(lit(FIRST_DAY), let(matching_group, permute_within_group))
        return when(cycle.between(0, CYCLES - 1), let(new_date, format_date))

    return let(datediff(parsed_date, lit(FIRST_DAY)), permute_date)


_MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"
# Documented API key prefixes, and variable names commonly used for secrets in code.
_API_KEY_PREFIX_PATTERN = r"AKIA|ASIA|gh[pousr]_|xox[abprs]-|sk_live_"
_SECRET_ASSIGNMENT_PATTERN = (
    r"(?i:token|secret|password|api_?key)[^\w=:]{0,6}[=:]\W{0,6}"
)

# Where formats overlap, the first one that validates is used.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        partial(_permute_middle, after=r"\.\p{L}+"),
    ),
    PiiFormat(
        "secret",
        rf"(?:{_API_KEY_PREFIX_PATTERN}|{_SECRET_ASSIGNMENT_PATTERN}(?=[\w+/-]{{0,256}}\d))[\w+/-]{{16,}}+",
        partial(
            _permute_middle,
            before=f"{_API_KEY_PREFIX_PATTERN}|{_SECRET_ASSIGNMENT_PATTERN}",
        ),
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}",
        _pseudonymize_phone,
    ),
    PiiFormat("phone", r"\+[1-9]\d{0,2}(?:[ .-]?\d{2,4}){2,4}", _pseudonymize_phone),
    PiiFormat(
        "date", r"\d{4}-\d\d-\d\d", partial(_pseudonymize_date, "ymd", "%s-%s-%s")
    ),
    PiiFormat(
        "date", r"\d\d?/\d\d?/\d{4}", partial(_pseudonymize_date, "mdy", "%s/%s/%s")
    ),
    PiiFormat(
        "date",
        r"(?:1[3-9]|[23]\d)/\d\d?/\d{4}",
        partial(_pseudonymize_date, "dmy", "%s/%s/%s"),
    ),
    PiiFormat(
        "date", r"\d\d?\.\d\d?\.\d{4}", partial(_pseudonymize_date, "dmy", "%s.%s.%s")
    ),
    PiiFormat(
        "date",
        rf"{_MONTH_PATTERN} \d\d?, \d{{4}}",
        partial(_pseudonymize_date, "mdy", "%s %s, %s"),
    ),
    PiiFormat(
        "date",
        rf"\d\d? {_MONTH_PATTERN} \d{{4}}",
        partial(_pseudonymize_date, "dmy", "%s %s %s"),
    ),
)
