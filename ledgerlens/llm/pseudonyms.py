"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates and addresses are found by format, checked (card checksum, calendar, number
ranges) and replaced by another valid value of the same format. The replacement is a keyed
permutation of all values of the format: a Feistel network over two halves of the value's
number. Equal values therefore get equal pseudonyms in every document, different values never
share one, and only the key leads back.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8


def permute(value: int, size: int, key: bytes, kind: str,
            valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of 0 .. size-1, restricted to the ``valid`` numbers among them.

    The network works on a slightly larger square; results outside are sent through again,
    which keeps the mapping one to one. The value itself comes out only if no other can.
    """
    right_size = isqrt(size - 1) + 1 if size > 1 else 1
    left_size = -(-size // right_size)
    tag = kind.encode()
    current = value
    while True:
        left, right = divmod(current, right_size)
        for step in range(ROUNDS):
            source = right if step % 2 == 0 else left
            digest = blake2b(b"%d:%d" % (step, source), key=key, person=tag[:16]).digest()
            add = int.from_bytes(digest[:24], "big")
            if step % 2 == 0:
                left = (left + add) % left_size
            else:
                right = (right + add) % right_size
        current = left * right_size + right
        if current < size and valid(current):
            return current


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d)
                for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(template: str, characters: str) -> str:
    """Put new letters and digits into the places of the old ones."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in template)


def _card(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[1:-1]  # the first digit names the network
    new = str(permute(int(body), 10 ** len(body), key, f"card{len(body)}")).zfill(len(body))
    new = digits[0] + new
    return _refill(found, new + luhn_digit(new))


def _phone(found: str, key: bytes) -> str:
    """A number in North American format.

    Area and exchange codes in use begin with 2 to 9; the new codes do so where the old ones did.
    """
    def in_use(n: int) -> tuple[bool, bool]:
        return n // 10 ** 9 > 1, n // 10 ** 6 % 10 > 1

    digits = re.sub(r"\D", "", found)
    old = int(digits[-10:])
    number = permute(old, 10 ** 10, key, "phone", lambda n: in_use(n) == in_use(old))
    return _refill(found, digits[:-10] + str(number).zfill(10))


def _address(found: str, key: bytes) -> str | None:
    """An IPv4 address."""
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255 or parts[0] == 0:
        return None
    number = permute(int.from_bytes(bytes(parts), "big"), 2 ** 32, key, "ipv4",
                     lambda n: n >> 24 > 0)
    return ".".join(map(str, number.to_bytes(4, "big")))


def _mail(found: str, key: bytes) -> str | None:
    """The part before the @ keeps its pattern of letters and digits; the host stays."""
    name, _, host = found.rpartition("@")
    return _pattern(name.lower(), key, "mail") + "@" + host


def _pattern(found: str, key: bytes, kind: str) -> str:
    """Letters become letters and digits digits, all permuted as one number."""
    alphabets = ["0123456789" if c.isdigit() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if c.isupper()
                 else "abcdefghijklmnopqrstuvwxyz" for c in found if c.isascii() and c.isalnum()]
    plain = [c for c in found if c.isascii() and c.isalnum()]
    value, size = 0, 1
    for c, letters in zip(plain, alphabets):
        value, size = value * len(letters) + letters.index(c), size * len(letters)
    shape = "".join(letters[0] for letters in alphabets)
    number = permute(value, size, key, kind + blake2b(shape.encode(), digest_size=4).hexdigest())
    new = []
    for letters in reversed(alphabets):
        number, at = divmod(number, len(letters))
        new.append(letters[at])
    fresh = reversed(new)
    return "".join(next(fresh) if c.isascii() and c.isalnum() else c for c in found)


def _secret(found: str, key: bytes) -> str:
    """Access keys, tokens and passwords keep their pattern of letters and digits."""
    return _pattern(found, key, "secret")


FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def _date(found: str, key: bytes) -> str | None:
    """Year-month-day, or day and month (in that order) before the year."""
    numbers = [int(n) for n in re.split(r"\D", found)]
    ahead = numbers[0] > 31
    year, month, day = numbers if ahead else reversed(numbers)
    try:
        number = datetime.date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number <= LAST_DAY - FIRST_DAY:
        return None
    size = LAST_DAY - FIRST_DAY + 1
    new = datetime.date.fromordinal(FIRST_DAY + permute(number, size, key, "date"))
    return _refill(found, new.strftime("%Y%m%d" if ahead else "%d%m%Y"))


def _social(found: str, key: bytes) -> str | None:
    """A US social security number; no part is all zeros, areas 666 and 900 up don't exist."""
    def valid(n: int) -> bool:
        return n // 10 ** 6 not in (0, 666) and n // 10 ** 6 < 900 and n // 10 ** 4 % 100 > 0 \
            and n % 10 ** 4 > 0

    number = int(found.replace("-", ""))
    if not valid(number):
        return None
    return _refill(found, str(permute(number, 10 ** 9, key, "ssn", valid)).zfill(9))


# Each kind's format; the first that matches at a place decides. Cards are searched for last.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "secret": (r"\bAKIA[0-9A-Z]{16}\b|(?<=password=)[^\s\"']+|(?<=token = \")[^\s\"]+", _secret),
    "mail": (r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
    "phone": (r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)", _phone),
    "date": (r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?!\d)", _date),
    "social": (r"(?<!\d)\d{3}-\d\d-\d{4}(?!\d)", _social),
    "ipv4": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
}
_FORMATS = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
_GROUPS = re.compile(r"(?<!\d)\d{3,}(?:[ -]\d{3,})*(?!\d)")
_SPACED = re.compile(r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)")
# Few texts need the full search.
_HINT = re.compile(r"\d\d|@|AKIA|password=|token = ")


Found = Iterator[tuple[int, int, str]]  # start, end and pseudonym


def _by_format(text: str, key: bytes) -> Found:
    for match in _FORMATS.finditer(text):
        new = KINDS[match.lastgroup][1](match.group(), key)
        if new is not None:
            yield *match.span(), new


def _grouped_cards(text: str, key: bytes) -> Found:
    """Cards in one piece or in groups of three digits and more, also beside other numbers.

    Where several readings have a right checksum, one of 16 digits is taken, or else the longest.
    """
    for run in _GROUPS.finditer(text):
        groups = [m.span() for m in re.finditer(r"\d+", run.group())]
        readings = []
        for first, (start, _) in enumerate(groups):
            digits = 0
            for last in range(first, len(groups)):
                digits += groups[last][1] - groups[last][0]
                if digits > 19:
                    break
                new = _card(run.group()[start:groups[last][1]], key) if digits > 12 else None
                if new is not None:
                    readings.append((digits != 16, -digits, first, last, new))
        taken: dict[int, tuple[int, str]] = {}
        used: set[int] = set()
        for _, _, first, last, new in sorted(readings):
            if used.isdisjoint(range(first, last + 1)):
                used.update(range(first, last + 1))
                taken[first] = last, new
        for first, (last, new) in sorted(taken.items()):
            yield run.start() + groups[first][0], run.start() + groups[last][1], new


def _spaced_cards(text: str, key: bytes) -> Found:
    """Cards with spaces or hyphens at any place."""
    for match in _SPACED.finditer(text):
        new = _card(match.group(), key)
        if new is not None:
            yield *match.span(), new


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not _HINT.search(text):
        return text, 0
    pieces = [text]  # at odd places, pseudonyms
    for search in (_by_format, _grouped_cards, _spaced_cards):
        new_pieces = []
        for i, piece in enumerate(pieces):
            at = 0
            for start, end, new in search(piece, key) if i % 2 == 0 else ():
                new_pieces += [piece[at:start], new]
                at = end
            new_pieces.append(piece[at:])
        pieces = new_pieces
    return "".join(pieces), len(pieces) // 2


def pseudonyms(text: Column, key: bytes) -> Column:
    """A struct (text, replaced) for each text; null stays null with 0 replaced."""
    @F.pandas_udf("text string, replaced int")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            done = [(None, 0) if t is None else pseudonymise(t, key) for t in texts]
            yield pd.DataFrame(done, columns=["text", "replaced"])

    return run(text)
