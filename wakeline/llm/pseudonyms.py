"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is validated, read as a number within its format, and permuted by a
keyed Feistel network over exactly the numbers of that format. So equal values
get equal pseudonyms in all documents, different ones stay different, and
whoever holds the key can turn them back.
"""

from __future__ import annotations

import datetime
import math
import re
import unicodedata
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wakeline.llm.columns import append_columns

EDITS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType()),
    T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())]))

_NUMBER = re.compile(r"""(?<![\w.+-])(?:
      (?P<date>\d{4}-\d\d-\d\d | \d\d[./]\d\d[./]\d{4})
    | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})
    | (?P<ssn>\d{3}-\d\d-\d{4})
    | (?P<phone>(?:\+\d{1,3}[ -]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4} | \+\d{1,3}(?:[ -]?\d{2,4}){3,4})
    | (?P<card>\d(?:[ -]?\d){12,18})
    )(?![\w-]|\.\d)""".replace("\n", " "), re.X)
#: Up to 20 digits, one more than a card number has, also behind a number and a hyphen.
_DIGITS = re.compile(r"(?<![\w.+])(?<!(?<!\d)-)\d(?:[ -]?\d){12,19}")
_GROUP_END = re.compile(r"\d(?!\w|\.\d|-(?!\d))")
#: Card numbers as they are usually written, and by their issuers' first digits and lengths.
_WRITTEN = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5}")
_ISSUED = re.compile(r"4(?:\d{12}|\d{15}|\d{18})|(?:5[1-5]|2[2-7]|35)\d{14}|3[47]\d{13}|3[0689]\d{12}|6\d{15,18}")
_FIRST = re.compile(r"[\d+(]")
#: Decimal digits of other scripts than ASCII.
_OTHER_DIGIT = re.compile(r"[^\D0-9]")
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,24}")
_SECRET = re.compile(r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]*\d)[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])")
_DAY_0, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099


class Permutation:
    """A keyed permutation of ``0 .. size - 1``, another one for each size and ``kind``."""

    ROUNDS = 8

    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()

    def _round(self, i: int, kind: str, size: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{i} {kind} {size} {half}".encode(), key=self.key, digest_size=64).digest())

    def forward(self, x: int, size: int, kind: str) -> int:
        a = math.isqrt(size - 1) + 1
        b = -(-size // a)
        while True:  # a * b may exceed size a little: go on until the value is within it
            left, right = divmod(x, b)
            for i in range(0, self.ROUNDS, 2):
                left = (left + self._round(i, kind, size, right)) % a
                right = (right + self._round(i + 1, kind, size, left)) % b
            x = left * b + right
            if x < size:
                return x

    def backward(self, x: int, size: int, kind: str) -> int:
        a = math.isqrt(size - 1) + 1
        b = -(-size // a)
        while True:
            left, right = divmod(x, b)
            for i in range(self.ROUNDS - 2, -1, -2):
                right = (right - self._round(i + 1, kind, size, left)) % b
                left = (left - self._round(i, kind, size, right)) % a
            x = left * b + right
            if x < size:
                return x


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a payment card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _is_card(digits: str) -> bool:
    return luhn_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1


def _refill(shape: str, symbols: str) -> str:
    """``shape`` with its letters and digits replaced in turn, each letter in its case."""
    left = iter(symbols)
    return "".join((s.upper() if c.isupper() else s) if c.isalnum() and (s := next(left)) else c for c in shape)


def _permute_symbols(value: str, kind: str, move, hexadecimal: bool = False) -> str:
    """Permute letters among letters and digits among digits, or both among the hexadecimal ones."""
    symbols = [c for c in value.lower() if c.isalnum()]
    sets = ["0123456789abcdef" if hexadecimal else "0123456789" if c.isdigit() else "abcdefghijklmnopqrstuvwxyz" for c in symbols]
    x = 0
    for c, among in zip(symbols, sets):
        x = x * len(among) + among.index(c)
    x = move(x, math.prod(map(len, sets)), kind + "".join("9" if len(s) == 10 else "a" for s in sets))
    out = []
    for among in reversed(sets):
        x, at = divmod(x, len(among))
        out.append(among[at])
    return _refill(value, "".join(reversed(out)))


def pseudonym(value: str, kind: str, key: Permutation, back: bool = False) -> str | None:
    """The pseudonym of a value in its own format, or None if the value isn't valid. ``back`` reverses it."""
    move = key.backward if back else key.forward
    digits = "".join(c for c in value if c.isdigit())
    if kind == "card":
        if not _is_card(digits):
            return None
        body = _permute_symbols(digits[:-1], kind, move)
        return _refill(value, body + luhn_digit(body))
    if kind == "date":
        a, b, c = map(int, re.split(r"\D", value))
        year_first, month_first = a > 99, b > 12 and a < 13
        try:
            day = datetime.date(*((a, b, c) if year_first else (c, a, b) if month_first else (c, b, a)))
        except ValueError:
            return None
        if not 0 <= day.toordinal() - _DAY_0 < _DAYS:
            return None
        while True:
            day = datetime.date.fromordinal(_DAY_0 + move(day.toordinal() - _DAY_0, _DAYS, kind))
            if not month_first or day.day > 12:  # else the order of day and month would no longer show
                break
        return _refill(value, day.strftime("%Y%m%d" if year_first else "%m%d%Y" if month_first else "%d%m%Y"))
    if kind == "ip":
        octets = [int(p) for p in value.split(".")]
        if max(octets) > 255:
            return None
        return ".".join(map(str, move(int.from_bytes(bytes(octets)), 1 << 32, kind).to_bytes(4)))
    if kind == "phone":
        code = digits[:-10] if len(digits) > 10 else ""
        return _refill(value, code + _permute_symbols(digits[len(code):], kind, move))
    if kind == "address":
        name, _, host = value.rpartition("@")
        labels = host.split(".")
        keep = ".".join(labels[-2:])
        return _permute_symbols(value[:len(value) - len(keep)], kind, move) + keep
    return _permute_symbols(value, kind, move, hexadecimal=kind == "secret")


def _card_end(text: str, start: int) -> int | None:
    """Where a card number from ``start`` on ends that has other numbers beside it.

    One run in ten has a valid check digit by chance, so it must also look like a card number.
    """
    run = _DIGITS.match(text, start)
    ends = []
    for m in _GROUP_END.finditer(text, start) if run else ():
        if m.end() > run.end():
            break
        ends.append(m.end())
    for end in reversed(ends):
        digits = re.sub("[ -]", "", text[start:end])
        if 13 <= len(digits) <= 19 and (_ISSUED.fullmatch(digits) or _WRITTEN.fullmatch(text, start, end)) and _is_card(digits):
            return end
    return None


def find_values(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans that look like personal values, by kind; they may still prove invalid."""
    if "@" in text:
        yield from ((m.start(), m.end(), "address") for m in _ADDRESS.finditer(text))
    yield from ((m.start(), m.end(), "secret") for m in _SECRET.finditer(text))
    at = invalid = 0
    while first := _FIRST.search(text, at):
        start = first.start()
        m = _NUMBER.match(text, start)
        kind, stop = (m.lastgroup, m.end()) if m else ("card", None)
        if kind == "card" and (not m or start < invalid or not _is_card(re.sub("[ -]", "", m.group()))):
            invalid = max(invalid, stop or 0)
            stop = _card_end(text, start)
        if stop:
            yield start, stop, kind
            at = stop
        else:
            at = first.end()
            while at < len(text) and text[at].isdigit():
                at += 1


def _in_script_of(new: str, old: str) -> str:
    """``new`` with its digits in the script of the first digit of ``old`` that isn't ASCII, if there is one."""
    digit = _OTHER_DIGIT.search(old)
    if not digit:
        return new
    zero = ord(digit[0]) - unicodedata.decimal(digit[0])
    return re.sub("[0-9]", lambda m: chr(zero + int(m[0])), new)


def replacements(text: str, key: Permutation) -> list[dict]:
    """The edits, by place and without overlap, that put pseudonyms for all valid values.

    Digits of all scripts count by their value, so a number has the same
    pseudonym in each, and it is written in the script of the text.
    """
    plain = text if text.isascii() else _OTHER_DIGIT.sub(lambda m: str(unicodedata.decimal(m[0])), text)
    edits, end = [], 0
    for start, stop, kind in sorted(find_values(plain)):
        if start >= end and (new := pseudonym(plain[start:stop], kind, key)) is not None:
            edits.append({"start": start, "stop": stop, "kind": kind, "value": _in_script_of(new, text[start:stop])})
            end = stop
    return edits


def apply_edits(text: str, edits: list[dict]) -> str:
    parts, end = [], 0
    for e in edits:
        parts += text[end:e["start"]], e["value"]
        end = e["stop"]
    return "".join([*parts, text[end:]])


def find_edits(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Add ``edits``, the replacements that ``pseudonymise`` would make, and leave the text as it is."""

    def start():
        permutation = Permutation(key.encode())

        def find(texts: pa.Array):
            found = pc.match_substring_regex(texts.fill_null(""), r"[\p{Nd}@]").to_pylist()
            return [[replacements(texts[i].as_py(), permutation) if may else [] for i, may in enumerate(found)]]

        return find

    return append_columns(docs, text, [T.StructField("edits", EDITS)], start)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal values in ``text`` and add ``edits``, what was replaced where.

    Covered are payment card numbers with a valid check digit, phone and social
    security numbers, IP addresses with valid parts, calendar dates, e-mail
    addresses (the domain's last two labels stay) and hexadecimal secrets. Other
    numbers stay as they are. A null text stays null, with no edits.
    """
    kind = docs.schema[text].dataType

    def start():
        permutation = Permutation(key.encode())

        def replace(texts: pa.Array):
            found = pc.match_substring_regex(texts.fill_null(""), r"[\p{Nd}@]").to_pylist()
            new, edits = texts.to_pylist(), [[]] * len(texts)
            for i, may in enumerate(found):
                if may and (e := replacements(new[i], permutation)):
                    edits[i], new[i] = e, apply_edits(new[i], e)
            return new, edits

        return replace

    order = [c for c in docs.columns if c != "edits"]
    return append_columns(docs, text, [T.StructField(text, kind), T.StructField("edits", EDITS)], start).select(*order, "edits")
