"""Parsers that expand an anchor match in a text into a PII span, and validators for the matched text.

Each parser takes the text, the anchor's start and end offsets, and `floor`, the earliest offset a span may start at.
It returns the span's (start, end). An empty span means no match, and its end is the offset up to which the same parser
can skip further anchors.
"""

from __future__ import annotations

import string
from collections.abc import Container
from math import inf

Span = tuple[int, int]

DIGITS = frozenset(string.digits)
_UPPER_OR_DIGITS = DIGITS.union(string.ascii_uppercase)
_DOMAIN_LABEL_CHARS = DIGITS.union(string.ascii_letters, "-")
_LOCAL_PART_CHARS = _DOMAIN_LABEL_CHARS.union("._%+")
_PHONE_CHARS = DIGITS.union(" ().-")
_USER_INFO_CHARS = _DOMAIN_LABEL_CHARS.union("._~%!$&'()*+,;=:")
_SECRET_CHARS = frozenset(
    string.ascii_letters + string.digits + string.punctuation
).difference("\"',;<>")
_KEYWORD_SEPARATORS = frozenset(" \t\"':=#.")
_MAX_STREET_NAME_WORDS = 4
_MAX_STREET_LENGTH = 80
_IBAN_LENGTHS = range(15, 35)


def email(text: str, start: int, end: int, floor: int) -> Span:
    """Parse an email address around an "@": a local part and a domain with at least two labels."""
    span_start = start
    while span_start > floor and text[span_start - 1] in _LOCAL_PART_CHARS:
        span_start -= 1
    span_end, label_count = _scan_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    return (
        (span_start, span_end)
        if span_start < start and label_count >= 2
        else (floor, floor)
    )


def ip_address(text: str, start: int, end: int, floor: int) -> Span:
    """Parse four dot-separated numbers, starting at a digit."""
    span_end, octet_count = _scan_groups(text, start, DIGITS, ".", most=4)
    return (start, span_end) if octet_count == 4 else (span_end, span_end)


def digit_groups(text: str, start: int, end: int, floor: int) -> Span:
    """Parse digit groups separated by single spaces or hyphens, starting at a digit."""
    return start, _scan_groups(text, start, DIGITS, " -")[0]


def phone(text: str, start: int, end: int, floor: int) -> Span:
    """Parse an international phone number, starting at a "+" followed by a digit."""
    return start, _find_phone_end(text, end)


def dialled(text: str, start: int, end: int, floor: int) -> Span:
    """Parse a phone number without a country code after a keyword or URI scheme."""
    span_start = _skip_chars(text, end, _KEYWORD_SEPARATORS)
    return span_start, _find_phone_end(text, span_start)


def cued_number(text: str, start: int, end: int, floor: int) -> Span:
    """Parse digit groups separated by single spaces or hyphens after a keyword."""
    return digit_groups(text, _skip_chars(text, end, _KEYWORD_SEPARATORS), end, floor)


def iban(text: str, start: int, end: int, floor: int) -> Span:
    """Parse the longest sequence of uppercase alphanumeric groups after a keyword that forms a valid IBAN."""
    span_start = _skip_chars(text, end, _KEYWORD_SEPARATORS)
    span_end = _scan_groups(
        text, span_start, _UPPER_OR_DIGITS, " ", most=_IBAN_LENGTHS.stop // 4 + 1
    )[0]
    while span_end > span_start and not is_iban(text[span_start:span_end]):
        span_end = max(text.rfind(" ", span_start, span_end), span_start)
    return span_start, span_end


def assigned_value(text: str, start: int, end: int, floor: int) -> Span:
    """Parse the value assigned with "=" or ":" after the name of a secret."""
    span_start = _skip_chars(text, end, _KEYWORD_SEPARATORS)
    return span_start, (
        _skip_chars(text, span_start, _SECRET_CHARS)
        if {"=", ":"}.intersection(text[end:span_start])
        else span_start
    )


def prefixed_key(text: str, start: int, end: int, floor: int) -> Span:
    """Parse a full access key, starting at its fixed prefix."""
    return start, _skip_chars(text, end, _DOMAIN_LABEL_CHARS)


def user_info(text: str, start: int, end: int, floor: int) -> Span:
    """Parse the username and password between a URL's scheme and host."""
    span_end = _skip_chars(text, end, _USER_INFO_CHARS)
    return end, span_end if text.startswith("@", span_end) else end


def street_address(text: str, start: int, end: int, floor: int) -> Span:
    """Parse a house number and capitalised street name, scanning backwards from a suffix such as "Street"."""
    if text[end : end + 1].isalnum():
        return floor, floor
    position = start
    line = text[max(floor, start - _MAX_STREET_LENGTH) : start].rpartition("\n")[2]
    for name_word_count, word in enumerate(
        line.split(" ")[::-1][: _MAX_STREET_NAME_WORDS + 1]
    ):
        position -= len(word) + 1
        if (
            name_word_count
            and len(word) <= 6
            and word.rstrip(string.ascii_uppercase).isdecimal()
        ):
            return position + 1, end
        if not (word.isalnum() and (word[0].isupper() or word[0] in DIGITS)):
            break
    return floor, floor


def is_ip_address(found: str) -> bool:
    """Check that every octet is at most 255."""
    return all(
        len(octet := padded.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for padded in found.split(".")
    )


def is_card_number(found: str) -> bool:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def is_phone_number(found: str) -> bool:
    """Check that the digit count is valid for an international phone number."""
    return 9 <= len(_extract_digits(found)) <= 15


def is_local_number(found: str) -> bool:
    """Check that the digit count is valid for a national phone or account number."""
    return 7 <= len(_extract_digits(found)) <= 17


def is_social_security_number(found: str) -> bool:
    """Check that the match has nine digits with a valid SSN area, group and serial number."""
    digits = _extract_digits(found)
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    return (
        len(digits) == 9
        and "000" < area < "900"
        and area != "666"
        and group != "00"
        and serial != "0000"
    )


def is_iban(found: str) -> bool:
    """Check that the match has a valid IBAN length, a leading country code and a correct mod-97 checksum."""
    compact = found.replace(" ", "")
    if len(compact) not in _IBAN_LENGTHS or not compact[:2].isalpha():
        return False
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def is_secret(found: str) -> bool:
    """Check that the value has at least 8 characters and is not a plain word, ignoring trailing punctuation."""
    return len(found) >= 8 and not found.rstrip(string.punctuation).isalpha()


def is_access_key(found: str) -> bool:
    """Check that the match is long enough to be a real access key."""
    return len(found) >= 20


def _extract_digits(found: str) -> str:
    return "".join(filter(DIGITS.__contains__, found))


def _skip_chars(text: str, position: int, allowed: Container[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _find_phone_end(text: str, start: int) -> int:
    return start + len(
        text[start : _skip_chars(text, start, _PHONE_CHARS)].rstrip(" ().-")
    )


def _scan_groups(
    text: str, start: int, allowed: Container[str], separators: str, most: float = inf
) -> tuple[int, int]:
    """Scan groups of allowed characters delimited by single separators, and return the end offset and group count."""
    end, count, position = start, 0, start
    while (
        count < most and (group_end := _skip_chars(text, position, allowed)) > position
    ):
        end = group_end
        count = count + 1
        position = group_end + 1
        if end == len(text) or text[end] not in separators:
            break
    return end, count
