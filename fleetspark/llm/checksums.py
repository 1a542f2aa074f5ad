"""Checksum and format validators that reject false positives from identifier pattern matching."""

import ipaddress
import re
from itertools import cycle

# Spanish DNI check letters, indexed by the number mod 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(text: str) -> str:
    """Strip all characters except ASCII digits."""
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(text: str) -> bool:
    """Validate the Luhn (mod 10) checksum of the digits in ``text``."""
    digits = map(int, reversed(extract_digits(text)))
    return (
        sum(sum(divmod(d * weight, 10)) for d, weight in zip(digits, cycle((1, 2))))
        % 10
        == 0
    )


def is_card(text: str) -> bool:
    """Check that a payment card number has 12 to 19 digits and a valid Luhn checksum."""
    return 12 <= len(extract_digits(text)) <= 19 and passes_luhn(text)


def is_phone(text: str) -> bool:
    """Check that a phone number has 9 to 15 digits, including its country or area code."""
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    """Check that no octet exceeds 255. Leading zeros are allowed."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Validate an IPv6 address, requiring at least three groups to exclude code like ``std::``."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(re.findall(r"[^:]+", text)) >= 3


def is_iban(text: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    iban = text.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(digits) % 97 == 1


def is_french_nir(text: str) -> bool:
    """Validate the two mod-97 check digits of a French social security number (NIR)."""
    number, check_digits = divmod(int(extract_digits(text)), 100)
    return check_digits == 97 - number % 97


def is_spanish_dni(text: str) -> bool:
    """Validate a DNI or NIE mod-23 check letter. A leading X, Y or Z counts as 0, 1 or 2."""
    number = extract_digits(text[:-1].translate(str.maketrans("XYZ", "012")))
    return text[-1] == DNI_LETTERS[int(number) % 23]


def is_us_ssn(text: str) -> bool:
    """Validate a US SSN, rejecting all-zero parts and the unissued areas 666 and 900 to 999."""
    digits = extract_digits(text)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_routing_number(text: str) -> bool:
    """Validate the mod-10 checksum of a US bank routing number (repeating weights 3, 7, 1)."""
    return (
        sum(int(digit) * weight for digit, weight in zip(text, cycle((3, 7, 1)))) % 10
        == 0
    )


def is_nhs_number(text: str) -> bool:
    """Validate the mod-11 checksum of a UK NHS number (weights 10 down to 1)."""
    return (
        sum(int(digit) * (10 - i) for i, digit in enumerate(extract_digits(text))) % 11
        == 0
    )
