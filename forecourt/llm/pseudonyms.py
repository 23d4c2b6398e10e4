"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format among themselves: ten
digits become ten other digits, a date another date. Equal values get equal
pseudonyms in every document, so records stay linked; different values stay
different; and without the key the originals cannot be told. Only validated
values are touched: card and bank account numbers with right check digits (the
pseudonym gets right ones too), IPv4 addresses with octets up to 255, dates
that exist, international phone numbers of 8 to 15 digits.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
KINDS = ("email", "secret", "ip", "date", "iban", "phone", "card")
# Calling codes of one and two digits; all others have three.
CALLING_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
PATTERN = re.compile(
    r"(?P<email>[A-Za-z0-9À-ɏ._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    r"|(?P<secret>\b(?=[0-9A-Fa-f]*[0-9])(?=[0-9A-Fa-f]*[A-Fa-f])[0-9A-Fa-f]{32,}\b)"
    r"|(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))"
    r"|(?P<date>(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])"
    r"|(?<![\d.])\d{1,2}\.\d{1,2}\.\d{4}(?!\.?\d))"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<phone>(?<![\d(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<![\w+])\+[1-9]\d{0,14}(?:[ ./-]?\(?\d{1,12}\)?){0,6}(?!\d))"
    r"|(?P<card>(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d))")


def permute(number: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0..size-1, for sizes up to 2**128: an unbalanced Feistel network, walked until in range."""
    low = 1 << (max(size - 1, 1).bit_length() + 1) // 2
    high = -(-size // low)
    while True:
        left, right = divmod(number, low)
        for i in range(ROUNDS):
            digest = hashlib.blake2b(f"{kind}|{size}|{i}|{right if i % 2 == 0 else left}".encode(), key=key,
                                     digest_size=16).digest()
            if i % 2 == 0:
                left = (left + int.from_bytes(digest, "big")) % high
            else:
                right = (right + int.from_bytes(digest, "big")) % low
        number = left * low + right
        if number < size:
            return number


def permute_digits(digits: list[int], radixes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed permutation of digit sequences of any length, each place with its own radix (up to 256).

    A Feistel network over two halves of the places: each half in turn is
    shifted, place by place, by a digest of the other that is as wide as the half.
    """
    values, sizes = np.array(digits, np.int64), np.array(radixes, np.int64)
    halves = slice(None, len(values) // 2), slice(len(values) // 2, None)
    shape = sizes.astype(np.uint16).tobytes()
    for i in range(ROUNDS):
        moved, kept = halves[i % 2], halves[1 - i % 2]
        seed = hashlib.blake2b(f"{kind}|{i}|{len(values)}|".encode() + shape + values[kept].astype(np.uint8).tobytes(), key=key)
        shift = np.frombuffer(hashlib.shake_256(seed.digest()).digest(4 * len(values[moved])), "<u4")
        values[moved] = (values[moved] + shift) % sizes[moved]
    return values.tolist()


def check_digit(digits: str) -> str:
    """The Luhn digit that completes ``digits``."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _fill(shape: str, replaced: str, fits: Callable[[str], bool] = str.isdigit) -> str:
    """``shape`` with the characters that fit replaced one by one."""
    new = iter(replaced)
    return "".join(next(new) if fits(c) else c for c in shape)


def _characters(text: str, key: bytes, kind: str) -> str:
    """Permute a text among those with digits, small and capital letters in the same places; other characters stay."""
    classes = [next(((ord(a), n) for a, n in (("0", 10), ("a", 26), ("A", 26)) if ord(a) <= ord(c) < ord(a) + n), None)
               for c in text]
    new = iter(permute_digits([ord(c) - of[0] for c, of in zip(text, classes) if of], [of[1] for of in classes if of], key, kind))
    return "".join(chr(of[0] + next(new)) if of else c for c, of in zip(text, classes))


def account_check(country: str, account: str) -> str:
    """The two check digits of an international bank account number (letters count as 10 to 35, modulo 97)."""
    number = int("".join(str(int(c, 36)) for c in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _iban(value: str, key: bytes) -> str | None:
    plain = value.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if account_check(country, account) != check:
        return None
    new = _characters(account, key, f"iban {country}")
    return _fill(value, country + account_check(country, new) + new, str.isalnum)


def _phone(value: str, digits: str, key: bytes) -> str | None:
    """Permutes the number after the calling code, so that a number links with and without its code."""
    if not 8 <= len(digits) <= 15:
        return None
    code = CALLING_CODE.match(digits)[0] if value.startswith("+") else ""
    own = digits[len(code):]
    return _fill(value, code + "".join(map(str, permute_digits([int(d) for d in own], [10] * len(own), key, "phone"))))


def _date(value: str, key: bytes) -> str | None:
    shapes = ("%Y-%m-%d",) if "-" in value else ("%d.%m.%Y",) if "." in value else ("%d/%m/%Y", "%m/%d/%Y")
    for shape in shapes:
        try:
            day = dt.datetime.strptime(value, shape).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            moved = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
            new = dt.date.fromordinal(FIRST_DAY + moved)
            width = 2 if len(value) == 10 else 1  # 3.4.2024 has no leading zeros
            parts = {"%Y": f"{new.year:04d}", "%m": f"{new.month:0{width}d}", "%d": f"{new.day:0{width}d}"}
            return re.sub("%[Ymd]", lambda m: parts[m[0]], shape)
    return None


def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a value, or None if the value is not valid for its kind."""
    digits = "".join(c for c in value if c.isdigit())
    if kind == "email":
        name, _, host = value.rpartition("@")
        return f"{_characters(name, key, kind)}@{host}"
    if kind == "secret":
        new = "".join(f"{d:x}" for d in permute_digits([int(c, 16) for c in value], [16] * len(value), key, kind))
        return new.upper() if value.upper() == value else new
    if kind == "ip":
        octets = [int(x) for x in value.split(".")]
        if max(octets) > 255:
            return None
        number = permute(int.from_bytes(octets, "big"), 1 << 32, key, kind)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "date":
        return _date(value, key)
    if kind == "phone":
        return _phone(value, digits, key)
    if kind == "iban":
        return _iban(value, key)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    body = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, kind):0{len(digits) - 1}d}"
    return _fill(value, body + check_digit(body))


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, replaced) for every document: its text with pseudonyms, and how many of each kind.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``key``
    is up to 64 secret bytes; the same key gives the same pseudonyms. A null
    text stays null with nothing replaced, and texts without personal data stay
    as they are. An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=100_000)(lambda kind, value: pseudonym(kind, value, key))
        for batch in batches:
            texts, counts = [], []
            for text in batch.column("text").to_pylist():
                found: Counter = Counter()

                def swap(match: re.Match) -> str:
                    new = known(match.lastgroup, match[0])
                    if new is None:
                        return match[0]
                    found[match.lastgroup] += 1
                    return new

                texts.append(None if text is None else PATTERN.sub(swap, text))
                counts.append([(kind, found[kind]) for kind in KINDS if found[kind]])
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string()),
                                   pa.array(counts, pa.map_(pa.string(), pa.int32()))], ["doc_id", "text", "replaced"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, text string, replaced map<string,int>"))
