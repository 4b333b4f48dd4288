"""Replace PII and secrets with keyed, format-preserving pseudonyms.

A value is replaced only if it passes validation for its type, and its pseudonym is also valid. The mapping depends only
on the key and the value, so it is consistent across documents and runs without a lookup table or shuffle.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlake.llm.feistel import Cipher
from ledgerlake.llm.frames import with_computed_columns

MIN_KEY_BYTES = 16

_RESULT_SCHEMA = "text string, n_replaced int, spans array<struct<kind: string, start: int, end: int>>"
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTH_NAMES = "January February March April May June July August September October November December".split()
_SHORT_MONTH_NAMES = [name[:3] for name in _MONTH_NAMES]
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_matching_chars(
    value: str, pattern: str, replacements: Iterable[str]
) -> str:
    """Replace each character of `value` that matches `pattern` with the next item of `replacements`."""
    remaining = iter(replacements)
    return re.sub(pattern, lambda _: next(remaining), value)


def _permute_preserving_format(value: str, cipher: Cipher, tweak: str) -> str:
    """Map digits to digits and ASCII letters to letters. Case and other characters are kept and don't affect this."""
    symbols = re.findall("[0-9A-Za-z]", value)
    alphabets = [
        digits if ch.isdigit() else ascii_lowercase if ch.islower() else ascii_uppercase
        for ch in symbols
    ]
    return _replace_matching_chars(
        value, "[0-9A-Za-z]", cipher.symbols(symbols, alphabets, tweak)
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _permute_card(value: str, cipher: Cipher) -> str | None:
    number = _extract_digits(value)
    if number[-1] != _luhn_check_digit(number[:-1]):
        return None
    payload = number[0] + _permute_preserving_format(
        number[1:-1], cipher, f"card {number[0]}"
    )
    return _replace_matching_chars(value, r"\d", payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(
            str(int(symbol, 36)) for symbol in f"{account}{country}00".replace(" ", "")
        )
    )
    return f"{98 - number % 97:02d}"


def _permute_iban(value: str, cipher: Cipher) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_preserving_format(account, cipher, f"iban {country}")
    return country + _iban_check_digits(country, account) + account


def _permute_ssn(value: str, cipher: Cipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(
        part not in allowed for part, allowed in zip(parts, _SSN_PARTS, strict=True)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*cipher.symbols(parts, _SSN_PARTS, "ssn"))


def _permute_ip_address(value: str, cipher: Cipher) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTETS_BY_WIDTH[len(part)] for part in parts]
    if any(
        octet not in allowed for octet, allowed in zip(octets, alphabets, strict=True)
    ):
        return None
    return ".".join(map(str, cipher.symbols(octets, alphabets, "ip address")))


def _date_format_class(dt: date) -> tuple[bool, ...]:
    """Return the properties a pseudonym must preserve to be parsed like the original date in every format.

    These are the month and day digit counts, whether the day is also a valid month, and whether the month is May,
    which has no distinct abbreviation.
    """
    return dt.month < 10, dt.day < 10, dt.day <= 12, dt.month == 5


def _permute_calendar_day(
    year: int, month: int, day: int, cipher: Cipher
) -> date | None:
    try:
        permuted = original = date(year, month, day)
    except ValueError:
        return None
    while True:
        permuted = date.fromordinal(
            *cipher.symbols([permuted.toordinal()], [_DATE_ORDINALS], "date")
        )
        if _date_format_class(permuted) == _date_format_class(original):
            return permuted


def _permute_numeric_date(value: str, cipher: Cipher) -> str | None:
    separator = re.search(r"\D", value)[0]
    parts = value.split(separator)
    if len(parts[0]) == 4:
        order = "year", "month", "day"
    elif separator == "/" and int(parts[0]) <= 12:
        order = "month", "day", "year"
    else:
        order = "day", "month", "year"
    fields = dict(zip(order, parts, strict=True))
    permuted = _permute_calendar_day(
        **{name: int(part) for name, part in fields.items()}, cipher=cipher
    )
    return permuted and separator.join(
        str(getattr(permuted, name)).zfill(len(part)) for name, part in fields.items()
    )


def _permute_date(value: str, cipher: Cipher) -> str | None:
    if not (month := re.search("[A-Za-z]+", value)):
        return _permute_numeric_date(value, cipher)
    names = _MONTH_NAMES if month[0] in _MONTH_NAMES else _SHORT_MONTH_NAMES
    day, year = re.findall(r"\d+", value)
    if not (
        permuted := _permute_calendar_day(
            int(year), names.index(month[0]) + 1, int(day), cipher
        )
    ):
        return None
    return _replace_matching_chars(
        value.replace(month[0], names[permuted.month - 1]),
        r"\d",
        f"{permuted.day:0{len(day)}}{permuted.year}",
    )


def _permute_phone(value: str, cipher: Cipher) -> str | None:
    number = _extract_digits(value)
    if number.startswith("1") or not value.startswith("+"):
        # Valid area codes and exchanges never start with 0 or 1, so map such mistyped numbers to similarly invalid ones.
        area, exchange = ("01" if number[i] in "01" else digits[2:] for i in (-10, -7))
        national = cipher.symbols(
            number[-10:], [area, digits, digits, exchange, *[digits] * 6], "phone 1"
        )
        return _replace_matching_chars(value, r"\d", [*number[:-10], *national])
    if not 8 <= len(number) <= 15:
        return None
    return _replace_matching_chars(
        value,
        r"\d",
        number[:2]
        + _permute_preserving_format(number[2:], cipher, f"phone {number[:2]}"),
    )


def _permute_email(value: str, cipher: Cipher) -> str:
    address, top_level_domain = value.rsplit(".", 1)
    return f"{_permute_preserving_format(address, cipher, 'email')}.{top_level_domain}"


def _permute_access_key(value: str, cipher: Cipher) -> str:
    return value[:4] + _permute_preserving_format(value[4:], cipher, "access key")


def _permute_secret(value: str, cipher: Cipher) -> str:
    return _permute_preserving_format(value, cipher, "secret")


_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = f"(?:{'|'.join(_MONTH_NAMES + _SHORT_MONTH_NAMES)})"
_SECRET_NAME_PATTERN = r"(?i:password|passwd|secret|token|api[_-]?key)"

# Maps each PII type to its regex and a function that returns the pseudonym, or None if the match is invalid.
_PII_RULES: dict[str, tuple[str, Callable[[str, Cipher], str | None]]] = {
    "email": (
        r"[0-9A-Za-z][\w.%+-]{0,63}@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "secret": (r"[0-9A-Za-z][\w+/!#$%*-]{7,511}", _permute_secret),
    "access_key": (
        r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}",
        _permute_access_key,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){3,7}(?: \d{1,3})?)",
        _permute_iban,
    ),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _permute_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "ip_address": (r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ip_address),
    "date": (
        rf"{_YEAR_PATTERN}(?:-\d\d?-|/\d\d?/)\d\d?|\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d?-){_YEAR_PATTERN}"
        rf"|\d\d?[ -]{_MONTH_PATTERN}[ -]{_YEAR_PATTERN}|{_MONTH_PATTERN}\.? \d\d?,? {_YEAR_PATTERN}",
        _permute_date,
    ),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3} ?\d{4}"
        r"|\+[2-9]\d{0,2}(?:[ -]?\(\d{1,4}\)|[ -]\d)?(?:[ -]?\d{2,4}){2,5}",
        _permute_phone,
    ),
}
# Required prefix per PII type. Colons also occur in prose, so a secret after a colon must contain a digit.
_CONTEXT_PATTERNS = {
    "secret": rf"""{_SECRET_NAME_PATTERN}["']? {{0,8}}(?:=|:(?= {{0,8}}\S{{0,64}}\d)) {{0,8}}["']?"""
}
_PII_ALTERNATION = "|".join(
    f"{_CONTEXT_PATTERNS.get(kind, '')}(?P<{kind}>{pattern})"
    for kind, (pattern, _) in _PII_RULES.items()
)
# A match must not start inside a word or be part of a longer or dotted number.
_PII_REGEX = re.compile(
    rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{_PII_ALTERNATION})(?!\.?\d)", re.ASCII
)
# Cheap prefilter: every PII match contains this pattern, and most texts don't.
_PII_PREFILTER_PATTERN = "[0-9@=_]|A[KS]IA"


def _replace_pii(text: str, cipher: Cipher) -> tuple[str, list[dict]]:
    spans, length_delta = [], 0

    def replace_match(match: re.Match) -> str:
        nonlocal length_delta
        kind = match.lastgroup
        pseudonym = _PII_RULES[kind][1](match[kind], cipher)
        if pseudonym is None:
            return match[0]
        start = match.start(kind) + length_delta
        spans.append({"kind": kind, "start": start, "end": start + len(pseudonym)})
        length_delta += len(pseudonym) - len(match[kind])
        return text[match.start() : match.start(kind)] + pseudonym

    return _PII_REGEX.sub(replace_match, text), spans


def _permute_texts(documents: DataFrame, cipher: Cipher) -> DataFrame:
    if len(cipher.key) < MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes.")

    def permute_batch(texts: pa.Array) -> tuple:
        flagged = zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN).to_pylist(),
            strict=True,
        )
        results = [
            _replace_pii(text, cipher) if may_contain_pii else (text, [])
            for text, may_contain_pii in flagged
        ]
        output_texts, spans = zip(*results, strict=True)
        return output_texts, [len(text_spans) for text_spans in spans], spans

    return with_computed_columns(documents, permute_batch, _RESULT_SCHEMA)


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise the `text` column and add `n_replaced` and `spans` (`kind`, `start`, `end`).

    Supported types are card numbers (Luhn), IBANs (mod 97), US social security numbers, IPv4 addresses, phone numbers,
    dates from 1900 to 2099 (numeric or with an English month), email addresses, access keys, and values assigned to
    names such as `password`. A pseudonym never equals the original value. Punctuation is preserved, as is length except
    for full month names. Spans are zero-based character offsets into the output text. Different formats of the same
    number or date get the same pseudonym. Slash-separated dates are month-first unless the first number exceeds 12.

    Null and empty texts are unchanged and have no spans. Duplicate rows are preserved, only `text` is read,
    existing output columns are overwritten, and empty input produces empty output.
    """
    return _permute_texts(documents, Cipher(key))


def restore(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymise` using the same key."""
    return _permute_texts(documents, Cipher(key, step=-1))
