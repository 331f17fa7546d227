"""Detection patterns, validation and format-preserving pseudonymization for each PII format.

Each rewrite function returns a valid value in the same format, or None if the matched value fails
validation.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits

from loanatlas.llm.feistel import FeistelCipher

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_MONTH = rf"(?=[A-Z])(?:{'|'.join([*_MONTHS, *_SHORT_MONTHS])})\.?"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
# Prefixes of well-known access key formats.
_KEY_PREFIX = "AKIA|gh[oprsu]_|sk-|xox[abprs]-|Bearer "
# Valid values for the area, group and serial parts of a social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Ranges of one-, two- and three-digit IPv4 octets.
_OCTETS = (range(10), range(10, 100), range(100, 256))
# Countries whose IBANs end with a full group of four, keyed by group count after the check digits.
# Length is the only way to find the end of these IBANs when a word like BIC or an amount follows.
_FULL_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
_HEX, _HEX_LETTERS = "[0-9A-Fa-f]", "abcdef"
_SCRIPT_BLOCK = 128


@dataclass(frozen=True)
class PiiFormat:
    """A regex with a single capturing group for the PII value, and its rewrite function."""

    kind: str
    pattern: str
    rewrite: Callable[[str, FeistelCipher], str | None]


def _permute_within_alphabets(
    value: str, alphabets: Iterable[str], cipher: FeistelCipher, tweak: str
) -> str:
    """Permute `value` as a whole, keeping each character in its alphabet or `_script_alphabet`."""
    alphabet_by_char = {char: alphabet for alphabet in alphabets for char in alphabet}
    alphabet_by_char |= {
        char: _script_alphabet(char) for char in {*value} - alphabet_by_char.keys()
    }
    domains = [alphabet_by_char[char] for char in value]
    return "".join(cipher.choices(value, domains, tweak))


def _script_alphabet(char: str) -> str:
    """Return the replacement alphabet for a non-ASCII letter or digit, otherwise `char` itself."""
    if char.isascii() or not char.isalnum():
        return char
    # Pin the Unicode version for categories so that newer letters never change existing mappings.
    get_category = unicodedata.ucd_3_2_0.category
    block_start = ord(char) // _SCRIPT_BLOCK * _SCRIPT_BLOCK
    category = get_category(char)
    block = map(chr, range(block_start, block_start + _SCRIPT_BLOCK))
    return "".join(
        other for other in block if other.isalnum() and get_category(other) == category
    )


def _extract_alphanumeric(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(value: str, replacement: str) -> str:
    replacement_chars = iter(replacement)
    return "".join(
        next(replacement_chars) if char.isalnum() else char for char in value
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _permute_card(value: str, cipher: FeistelCipher) -> str | None:
    number = _extract_alphanumeric(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_within_alphabets(
        number[1:-1], [digits], cipher, f"card {number[0]}"
    )
    return _restore_separators(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    numeric_iban = "".join(str(int(char, 36)) for char in f"{account}{country}00")
    return f"{98 - int(numeric_iban) % 97:02}"


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    number = _extract_alphanumeric(value)
    country = number[:2]
    check_digits = number[2:4]
    account = number[4:]
    if len(number) < 15 or _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_within_alphabets(
        account, [digits, ascii_uppercase], cipher, f"iban {country}"
    )
    return _restore_separators(
        value, country + _iban_check_digits(country, account) + account
    )


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in re.split("[ -]", value)]
    if any(part not in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    area, group, serial = cipher.choices(parts, _SSN_PARTS, "ssn")
    return _restore_separators(value, f"{area:03}{group:02}{serial:04}")


def _permute_ipv4_address(value: str, cipher: FeistelCipher) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    domains = [_OCTETS[len(octet) - 1] for octet in value.split(".")]
    if any(octet not in allowed for octet, allowed in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.choices(octets, domains, "ip")))


def _permute_ipv6_address(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IPv6 address, preserving zeros so compressed and full forms map consistently."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    # Without a digit, this is more likely a scoped name in source code.
    if not re.search(r"\d", value):
        return None
    return _permute_preserving_case(value, [digits[1:], _HEX_LETTERS], cipher, "ipv6")


def _permute_mac_address(value: str, cipher: FeistelCipher) -> str:
    return _permute_preserving_case(value, [digits, _HEX_LETTERS], cipher, "mac")


def _permute_phone(
    value: str, cipher: FeistelCipher, trunk_digits: int = 0
) -> str | None:
    """Permute at most the last ten digits, so results match with or without a country code."""
    number = _extract_alphanumeric(value)
    if not 8 <= len(number) <= 15:
        return None
    country_match = re.match(r"\+(\d{1,3}\b|\d)", value)
    prefix_length = max(
        len(number) - 10, len(country_match[1]) if country_match else trunk_digits
    )
    subscriber = _permute_within_alphabets(
        number[prefix_length:], [digits], cipher, "phone"
    )
    return _restore_separators(value, number[:prefix_length] + subscriber)


def _permute_date(value: str, cipher: FeistelCipher) -> str | None:
    """Map a date to the same pseudonym in every format. 03/04/2020 is parsed as 3 April."""
    parts = re.findall(r"\w+", value)
    month_first = len(parts[0]) <= 2 and parts[1].isdigit() and int(parts[1]) > 12
    order = (
        "mdy"
        if month_first or parts[0].isalpha()
        else "ymd" if _is_year(parts[0]) else "dmy"
    )
    year, month, day = (parts[order.index(field)] for field in "ymd")
    has_month_name = month.isalpha()
    day_digits = day.rstrip(ascii_lowercase)
    month_number = _SHORT_MONTHS.index(month[:3]) + 1 if has_month_name else int(month)
    try:
        dt = date(int(year), month_number, int(day_digits))
    except ValueError:
        return None
    if not _FIRST_DAY <= dt <= _LAST_DAY:
        return None
    dt = _permute_day(dt, cipher)
    width = 1 + day.startswith("0") if has_month_name else min(len(month), len(day))
    month_names = _MONTHS if month in _MONTHS else _SHORT_MONTHS
    formatted = {
        "y": str(dt.year),
        "m": month_names[dt.month - 1] if has_month_name else f"{dt.month:0{width}}",
        "d": f"{dt.day:0{width}}"
        + _ORDINAL_SUFFIXES.get(dt.day, "th") * (day_digits != day),
    }
    fields = iter(order)
    return re.sub(r"\w+", lambda _: formatted[next(fields)], value)


def _is_year(part: str) -> bool:
    return len(part) == 4 and part.isdigit()


def _permute_day(day: date, cipher: FeistelCipher) -> date:
    """Permute a date, cycle-walking to preserve `day.day > 12` so 12/31/2020 stays unambiguous."""
    num_days = (_LAST_DAY - _FIRST_DAY).days + 1
    candidate = day
    while True:
        candidate = _FIRST_DAY + timedelta(
            cipher.number((candidate - _FIRST_DAY).days, num_days, "date")
        )
        if (candidate.day > 12) == (day.day > 12):
            return candidate


def _permute_preserving_case(
    value: str, alphabets: Iterable[str], cipher: FeistelCipher, tweak: str
) -> str:
    lowered = value.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    permuted = _permute_within_alphabets(lowered, alphabets, cipher, tweak)
    return "".join(
        b.upper() if a in ascii_uppercase else b for a, b in zip(value, permuted)
    )


def _permute_email(value: str, cipher: FeistelCipher) -> str:
    address, _, tld = value.rpartition(".")
    return f"{_permute_preserving_case(address, [digits, ascii_lowercase], cipher, 'email')}.{tld}"


def _permute_secret(value: str, cipher: FeistelCipher) -> str:
    """Permute a secret, using separate alphabets for hex letters so hex keys remain valid hex."""
    letters = (ascii_lowercase, ascii_uppercase)
    alphabets = [digits, *(part for case in letters for part in (case[:6], case[6:]))]
    return _permute_within_alphabets(value, alphabets, cipher, "secret")


def _with_number_boundaries(pattern: str) -> str:
    """Wrap `pattern` so that it does not match inside a longer word or a decimal number."""
    return rf"(?a:(?<!\w)(?<!\d\.)({pattern})(?!\w|\.\d))"


def _iban_pattern() -> str:
    group = r"(?: ?[A-Z\d]{4})"
    fixed_length = (
        rf"(?:{codes})\d\d{group}{{{count}}}"
        for count, codes in _FULL_IBAN_GROUPS.items()
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(fixed_length)}|{group}{{3,8}}(?: ?[A-Z\d]{{1,3}})?)"


def _email_pattern() -> str:
    """Build the email regex. The local part is anchored at its start, so needs no length limit."""
    char, sep = r"[\w%+-]", "[.'’]"
    start = rf"(?<!{char})(?<!{char}{sep})(?<!{char}{sep}{sep})"
    local = rf"{char}++(?:{sep}{{1,2}}{char}++)*+\.?"
    return rf"{start}({local}@(?:[\w-]{{1,63}}\.){{1,8}}(?:[A-Za-z]{{2,24}}|[^\W\d_]{{2,24}}))"


def _assigned_secret_pattern() -> str:
    """Build the regex for an assigned secret, matching up to the closing quote or end of token.

    An unquoted value must contain a digit or be very long; otherwise it is more likely source code.
    """
    name = r"(?i:(?:api|access|secret|private)[_ -]?key|token|secret|passw(?:or)?d|passphrase)"
    assignment = r"""["']? {0,3}[:=] {0,3}(?:["']|(?=\S{0,64}[0-9]|[^\s"']{65}))"""
    quoted = [
        rf"(?<={q})(?![^{q}\\]{{0,5}}{q})(?:[^{q}\\\n]++|\\.)++(?={q})" for q in "\"'"
    ]
    token = r"""(?:[^\s"']|(?<=\w)["'](?=\w)){6,}+"""
    return f"{name}{assignment}({'|'.join([*quoted, token])})"


# If several formats match at the same position, the first valid one takes precedence.
PII_FORMATS = (
    PiiFormat("email", _email_pattern(), _permute_email),
    PiiFormat("secret", _assigned_secret_pattern(), _permute_secret),
    PiiFormat(
        "secret",
        rf"(?a:\b(?:{_KEY_PREFIX})(?=[\w.-]{{16}})([\w.~+/=-]++))",
        _permute_secret,
    ),
    PiiFormat("secret", r"://[^\s/:@]*+:([^\s/]+)@", _permute_secret),
    PiiFormat(
        "secret", r"PRIVATE KEY-----([\sA-Za-z0-9+/=\\]++)-----END", _permute_secret
    ),
    PiiFormat("iban", _with_number_boundaries(_iban_pattern()), _permute_iban),
    PiiFormat(
        "card",
        _with_number_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _permute_card,
    ),
    PiiFormat(
        "ssn",
        _with_number_boundaries(r"\d{3}-\d\d-\d{4}|\d{3} \d\d \d{4}"),
        _permute_ssn,
    ),
    PiiFormat(
        "ip_address",
        _with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _permute_ipv4_address,
    ),
    PiiFormat(
        "ip_address",
        _with_number_boundaries(rf"{_HEX}{{1,4}}(?:::?{_HEX}{{1,4}}){{2,7}}"),
        _permute_ipv6_address,
    ),
    PiiFormat(
        "mac_address",
        _with_number_boundaries(rf"{_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}}"),
        _permute_mac_address,
    ),
    PiiFormat(
        "date", r"(?a:(?<!\w)(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)(?!\d))", _permute_date
    ),
    PiiFormat(
        "date",
        _with_number_boundaries(
            r"\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}|\d\d?-\d\d?-\d{4}"
        ),
        _permute_date,
    ),
    PiiFormat(
        "date",
        _with_number_boundaries(rf"(?:{_DAY} {_MONTH}|{_MONTH} {_DAY}),? \d{{4}}"),
        _permute_date,
    ),
    PiiFormat(
        "phone",
        _with_number_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        ),
        _permute_phone,
    ),
    PiiFormat(
        "phone",
        _with_number_boundaries(r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"),
        _permute_phone,
    ),
    PiiFormat(
        "phone",
        _with_number_boundaries(
            r"0(?<!\d{4}[ -]0)\d{1,4}[ -]\d{3,4}[ -]\d{4}(?![ -]\d{4})|0[1-9]?\d{10}"
        ),
        partial(_permute_phone, trunk_digits=1),
    ),
)

# Every format above requires one of these, so text that does not match can skip the full scan.
PREFILTER_PATTERN = (
    rf"[0-9@]|{_KEY_PREFIX}|(?i:key|token|secret|pass[wp])|[:-]{_HEX}{{2}}[:-]"
)
