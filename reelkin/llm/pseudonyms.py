"""Replace personal data (PII) with keyed, format-preserving pseudonyms.

Candidates are matched by regex and validated by the rules of their PII type. Each value is then
permuted among the valid values of that type and written back in the same format. The permutation
depends only on the key, so pseudonyms are consistent across documents and runs without a lookup
table.
"""

import re
import string
from collections.abc import Iterable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.feistel import FeistelCipher
from reelkin.llm.frames import with_computed_columns
from reelkin.llm.words import split_batches

# Inclusive range within which dates are recognized and permuted.
MIN_DATE = date(1900, 1, 1)
MAX_DATE = date(2099, 12, 31)

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
# Supported date formats. Ambiguous slash-separated dates are parsed as month-first.
_DATE_PATTERNS = [
    r"(?P<year>\d{4})[-/](?P<month>\d\d)[-/](?P<day>\d\d)",
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
    r"(?P<day>\d\d?)[-./](?P<month>\d\d?)[-./](?P<year>\d{4})",
    rf"(?P<day>\d\d?) (?P<month>{'|'.join(_MONTHS)}) (?P<year>\d{{4}})",
    rf"(?P<month>{'|'.join(_MONTHS)}) (?P<day>\d\d?), (?P<year>\d{{4}})",
]
# Patterns for each PII type, in priority order.
_PII_PATTERNS = [
    ("email", r"[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"),
    ("iban", r"[A-Z]{2}\d\d[A-Z\d]{11,30}"),
    ("iban", r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){2,7} [A-Z\d]{1,3}"),
    *[
        ("iban", r"[A-Z]{2}\d\d" + r" [A-Z\d]{4}" * num_groups)
        for num_groups in range(7, 2, -1)
    ],
    ("card", r"[2-6]\d{12,18}"),
    ("card", r"[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}"),
    ("ssn", r"\d{3}-\d\d-\d{4}"),
    ("phone", r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"),
    ("phone", r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12}(?![.-]\d)"),
    ("ip", r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d)"),
    *[("date", pattern) for pattern in _DATE_PATTERNS],
]
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area numbers for US social security numbers.
_SSN_AREAS = [area for area in range(1, 900) if area != 666]

# A match must not be adjacent to letters or digits, but a time may directly follow a date.
_BEFORE = r"(?<![A-Za-z0-9])"
_AFTER = r"(?:(?![A-Za-z0-9])|(?=T\d\d:))"
_PII_REGEXES = [
    (pii_type, re.compile(f"(?:{pattern}){_AFTER}", re.ASCII))
    for pii_type, pattern in _PII_PATTERNS
]
_ANY_PII_PATTERN = "|".join(
    re.sub(r"\?P<\w+>", "?:", pattern) for _, pattern in _PII_PATTERNS
)
_CANDIDATE_REGEX = re.compile(f"{_BEFORE}(?:{_ANY_PII_PATTERN}){_AFTER}", re.ASCII)
# Prefilter: every PII value has a digit or "@" within this many characters of its start.
_CLUE, _CLUE_REACH = re.compile("[0-9@]"), 64
_MAX_VALUE_LENGTH = 640

_REPLACED_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_SCHEMA = "text string, replaced array<struct<kind: string, start: int, end: int>>"


def pseudonymise(documents: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Pseudonymise PII throughout each row's ``text``, or reverse it if ``restore`` is set.

    Covers payment cards (Luhn), IBANs (mod 97), US social security numbers, phone numbers, IPv4
    addresses, calendar dates and email addresses. Values that fail validation are unchanged. Adds
    or overwrites the ``replaced`` column, which holds the PII type and code point span of each
    pseudonym in the output text.

    Restoring is exact except for dates: day or month zero-padding may differ, and a day-first
    slash-separated date may be parsed as month-first.

    Null text stays null and has no replacements. Rows are processed independently without a
    shuffle, so duplicate rows and all other columns pass through.
    """
    cipher = FeistelCipher(key, backwards=restore)

    def pseudonymise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            texts = chunk["text"].cast(pa.string())
            candidate_mask = pc.match_substring_regex(texts, _CLUE.pattern).fill_null(
                False
            )
            new_texts = []
            spans = [[] for _ in range(len(chunk))]
            for row_idx in np.flatnonzero(candidate_mask):
                text, spans[row_idx] = replace_pii(texts[row_idx].as_py(), cipher)
                new_texts.append(text)
            texts = pc.replace_with_mask(
                texts, candidate_mask, pa.array(new_texts, pa.string())
            )
            yield pa.record_batch(
                {"text": texts, "replaced": pa.array(spans, _REPLACED_SPANS_TYPE)}
            )

    return with_computed_columns(
        documents, pseudonymise_batches, _SCHEMA, text=F.col("text")
    )


def replace_pii(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid PII replaced, and the type and span of each replacement."""
    parts, spans, input_pos, output_pos = [], [], 0, 0
    for start in _find_candidate_offsets(text):
        for pii_type, regex in _PII_REGEXES if start >= input_pos else ():
            match = regex.match(text, start)
            pseudonym = match and _REPLACERS[pii_type](match, cipher)
            if pseudonym:
                parts += [text[input_pos:start], pseudonym]
                output_pos += start - input_pos + len(pseudonym)
                spans.append((pii_type, output_pos - len(pseudonym), output_pos))
                input_pos = match.end()
                break
    return "".join([*parts, text[input_pos:]]), spans


def _find_candidate_offsets(text: str) -> Iterator[int]:
    """Yield ascending start offsets of PII pattern matches, searching only near prefilter hits."""
    position = 0
    while prefilter_match := _CLUE.search(text, position):
        position = max(position, prefilter_match.start() - _CLUE_REACH)
        window_end = prefilter_match.end() + _MAX_VALUE_LENGTH
        match = _CANDIDATE_REGEX.search(text, position, window_end + _MAX_VALUE_LENGTH)
        if match and match.start() < window_end:
            yield match.start()
            position = match.start() + 1
        else:
            position = window_end


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _substitute_digits(template: str, digits: Iterable[int | str]) -> str:
    """Replace the digits in ``template`` with ``digits``, in order."""
    digit_iter = iter(digits)
    return "".join(
        str(next(digit_iter)) if char.isdigit() else char for char in template
    )


def _luhn_check_digit(payload: list[int]) -> int:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in payload[::-2])
    return -(doubled_sum + sum(payload[-2::-2])) % 10


def _replace_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card number, preserving the first digit, which identifies the network."""
    network, *body, check_digit = _extract_digits(match[0])
    if _luhn_check_digit([network, *body]) != check_digit:
        return None
    payload = [
        network,
        *cipher.permute_digits(body, [10] * len(body), f"card{network}"),
    ]
    return _substitute_digits(match[0], [*payload, _luhn_check_digit(payload)])


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
    return f"{98 - int(number + '00') % 97:02}"


def _replace_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    country = match[0][:2]
    check_digits = match[0][2:4]
    account = match[0][4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(account, cipher, f"iban{country}")
    return country + _iban_check_digits(country, account) + account


def _replace_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    area, group, serial = map(int, match[0].split("-"))
    if area not in _SSN_AREAS or not group or not serial:
        return None
    fields = [_SSN_AREAS.index(area), group - 1, serial - 1]
    area, group, serial = cipher.permute_digits(
        fields, [len(_SSN_AREAS), 99, 9999], "ssn"
    )
    return f"{_SSN_AREAS[area]:03}-{group + 1:02}-{serial + 1:04}"


def _replace_phone(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a phone number.

    Valid North American (NANP) area codes and exchanges start with 2-9. Numbers from other regions
    keep their first three digits.
    """
    digits = _extract_digits(match[0])
    if match[0].startswith("+") and digits[0] != 1:
        permuted = cipher.permute_digits(
            digits[3:], [10] * len(digits[3:]), f"phone{digits[:3]}"
        )
        return _substitute_digits(match[0], digits[:3] + permuted)
    digit_ranges = [range(10)] * 10
    for index in (0, 3):
        digit_ranges[index] = range(2, 10) if digits[index - 10] >= 2 else range(2)
    # A number that is invalid under the NANP is still accepted with a plus sign or parentheses.
    if range(2) in digit_ranges and not set(match[0]) & set("+("):
        return None
    permuted = _permute_among(digits[-10:], digit_ranges, cipher, "phone")
    return _substitute_digits(match[0], digits[:-10] + permuted)


def _replace_ip(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv4 address, preserving each octet's digit count and leading zeros."""
    raw_octets = match[0].split(".")
    octets = [int(octet) for octet in raw_octets]
    if max(octets) > 255:
        return None
    octets = _permute_among(
        octets, [_OCTET_RANGES[len(str(octet))] for octet in octets], cipher, "ip"
    )
    return ".".join(
        str(octet).zfill(len(raw)) for octet, raw in zip(octets, raw_octets)
    )


def _replace_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    has_month_name = match["month"] in _MONTHS
    month = _MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        date_value = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    if not MIN_DATE <= date_value <= MAX_DATE:
        return None
    day_offset = cipher.permute(
        (date_value - MIN_DATE).days, (MAX_DATE - MIN_DATE).days + 1, "date"
    )
    date_value = date.fromordinal(MIN_DATE.toordinal() + day_offset)
    is_padded = match["day"][0] == "0" or len(match["day"]) == len(match["month"]) == 2
    width = 2 if is_padded else 1
    fields = {
        "year": str(date_value.year),
        "month": (
            _MONTHS[date_value.month - 1]
            if has_month_name
            else str(date_value.month).zfill(width)
        ),
        "day": str(date_value.day).zfill(width),
    }
    text = match[0]
    for name in sorted(fields, key=match.start, reverse=True):
        start, end = (offset - match.start() for offset in match.span(name))
        text = text[:start] + fields[name] + text[end:]
    return text


def _replace_email(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymise an email address, preserving the TLD and mapping each host consistently."""
    local_part, _, domain = match[0].partition("@")
    host, _, tld = domain.rpartition(".")
    local_part = _permute_characters(local_part, cipher, "mailbox")
    return f"{local_part}@{_permute_characters(host, cipher, 'host')}.{tld}"


def _permute_among(
    values: list, alphabets: list, cipher: FeistelCipher, domain: str
) -> list:
    """Permute values jointly, keeping each within its own alphabet."""
    indices = [alphabet.index(value) for value, alphabet in zip(values, alphabets)]
    indices = cipher.permute_digits(
        indices, [len(alphabet) for alphabet in alphabets], domain
    )
    return [alphabet[index] for index, alphabet in zip(indices, alphabets)]


def _permute_characters(text: str, cipher: FeistelCipher, domain: str) -> str:
    """Permute letters and digits, preserving character class, case and all other characters."""
    alnum_chars = [char for char in text.lower() if char.isalnum()]
    alphabets = [
        string.digits if char.isdigit() else string.ascii_lowercase
        for char in alnum_chars
    ]
    permuted = iter(_permute_among(alnum_chars, alphabets, cipher, domain))
    new_chars = [next(permuted) if char.isalnum() else char for char in text]
    return "".join(
        new.upper() if old.isupper() else new for new, old in zip(new_chars, text)
    )


_REPLACERS = {
    "email": _replace_email,
    "iban": _replace_iban,
    "card": _replace_card,
    "ssn": _replace_ssn,
    "phone": _replace_phone,
    "ip": _replace_ip,
    "date": _replace_date,
}
