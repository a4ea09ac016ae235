"""Pseudonyms for personal data that keep the format of what they replace.

Validated numbers, dates, addresses and keys in a text are replaced by others of the same format,
chosen by a keyed Feistel permutation.  Equal values get equal pseudonyms in every document, so
records stay linked, different values stay different, and the holder of the key can reverse it.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re
import secrets
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from memberlake.llm.textblocks import small_batches

#: Session setting with the secret key.
KEY_CONF = "spark.memberlake.pseudonymKey"

DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
HEX = "0123456789abcdef"

#: Days that dates are permuted within: 1900-01-01 to 2099-12-31.
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

_PHONE = r"""(?<![\w.-])(?P<phone>\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}|\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4})(?![\w-])"""
_FINDERS = re.compile(
    r"""(?<![A-Za-z0-9._%+-])(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
    |(?P<secret>\b(?:token|secret|password|passwd|api[_-]?key|key)\b["']?\s*[:=]\s*["']?(?P<value>[A-Za-z0-9_\-+/]{16,}))
    |(?P<iban>\b[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
    |(?<![\w.])(?P<ip>(?:[0-9]{1,3}\.){3}[0-9]{1,3})(?![\w]|\.[0-9])
    |(?<![\w-])(?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})(?![\w-])
    |(?<![\w-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])
    |(?<![\w.-])(?P<card>[0-9](?:[ -]?[0-9]){12,18})(?![\w-])
    |"""
    + _PHONE,
    re.VERBOSE | re.IGNORECASE | re.ASCII,
)
_PHONES = re.compile(_PHONE, re.ASCII)

#: How card numbers are grouped: not at all, or four digits and then groups of three to seven.
_CARD_GROUPS = re.compile(r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{3,7}){2,4}", re.ASCII)

#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (
        row.split(":")
        for row in """15:NO 16:BE 18:DK,FI,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA
        23:AE,GI,IL,IQ,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HU,LB,PL,SV
        29:BR,EG,PS,QA,UA 30:JO,KW,MU 31:MT,SC 32:LC""".split()
    )
    for country in countries.split(",")
}


class Permutation:
    """Keyed permutations of the numbers below any size, one for each kind of value."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode("utf-8"), digest_size=32).digest()

    def _round(self, kind: str, step: int, half: int, size: int) -> int:
        text = f"{kind}:{step}:{size}:{half}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=40).digest(), "little")

    def apply(self, value: int, size: int, kind: str, reverse: bool = False) -> int:
        """Permutes ``value`` within 0 .. size - 1.

        An eight-round Feistel network works on two halves of a slightly larger square; results
        outside the range are permuted again until one falls inside.
        """
        if size < 2:
            return value
        side = 2
        while side * side < size:
            side *= 2
        while side > 2 and (side - side // 4) ** 2 >= size:
            side -= side // 4
        while True:
            left, right = divmod(value, side)
            for step in reversed(range(8)) if reverse else range(8):
                if reverse:
                    left, right = (right - self._round(kind, step, left, size)) % side, left
                else:
                    left, right = right, (left + self._round(kind, step, right, size)) % side
            value = left * side + right
            if value < size:
                return value

    def characters(self, text: str, kind: str, reverse: bool = False) -> str:
        """Permutes digits among digits and letters among letters; all else and case stay."""
        sets = [DIGITS if c in DIGITS else LETTERS if c.lower() in LETTERS else "" for c in text]
        size, value = 1, 0
        for c, chars in zip(text, sets):
            if chars:
                size, value = size * len(chars), value * len(chars) + chars.index(c.lower())
        value = self.apply(value, size, f"{kind}:{''.join('9' if s is DIGITS else 'a' if s else c for c, s in zip(text, sets))}", reverse)
        out = []
        for c, chars in zip(reversed(text), reversed(sets)):
            if chars:
                value, at = divmod(value, len(chars))
                c = chars[at].upper() if c.isupper() else chars[at]
            out.append(c)
        return "".join(reversed(out))


def luhn(digits: str) -> int:
    """The check digit that completes a card number."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return -total % 10


def _refill(text: str, digits: str) -> str:
    """Puts new digits in the places of the old ones."""
    new = iter(digits)
    return "".join(next(new) if c in DIGITS else c for c in text)


def _email(text: str, permute: Permutation, reverse: bool) -> str:
    name, _, host = text.rpartition("@")
    return f"{permute.characters(name, 'email', reverse)}@{host}"


def _card(text: str, permute: Permutation, reverse: bool) -> str | None:
    digits = re.sub("[ -]", "", text)
    if luhn(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    size = 10 ** (len(digits) - 1)
    body = str(permute.apply(int(digits[:-1]), size, "card", reverse)).zfill(len(digits) - 1)
    return _refill(text, f"{body}{luhn(body)}")


def _iban(text: str, permute: Permutation, reverse: bool) -> str | None:
    plain = text.replace(" ", "").upper()
    number = lambda x: int("".join(str(int(c, 36)) for c in x))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = permute.characters(plain[4:], "iban", reverse)
    new = iter(f"{plain[:2]}{98 - number(body + plain[:2] + '00') % 97:02d}{body}")
    return "".join(c if c == " " else next(new) for c in text)


def _ip(text: str, permute: Permutation, reverse: bool) -> str | None:
    if any(int(x) > 255 or (len(x) > 1 and x[0] == "0") for x in text.split(".")):
        return None
    return str(ipaddress.IPv4Address(permute.apply(int(ipaddress.IPv4Address(text)), 1 << 32, "ip", reverse)))


def _date(text: str, permute: Permutation, reverse: bool) -> str | None:
    """Reads year-month-day, month/day/year (or day/month where only that is a date) and day.month.year."""
    parts = re.split(r"([-/.])", text)
    a, mark, b, _, c = parts
    orders = {"-": ["ymd"], "/": ["mdy", "dmy"], ".": ["dmy"]}[mark]
    for order in orders:
        fields = dict(zip(order, map(int, (a, b, c))))
        try:
            day = datetime.date(fields["y"], fields["m"], fields["d"]).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < DAYS:
            return None
        # Months and days over 12 tell the two slash orders apart, so each order stays within itself.
        while True:
            day = permute.apply(day, DAYS, f"date{order}", reverse)
            new = datetime.date.fromordinal(day + FIRST_DAY)
            if order != "dmy" or mark == "." or new.day > 12:
                break
        values = {"y": f"{new.year:04d}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}
        return mark.join(values[x] for x in order)
    return None


def _ssn(text: str, permute: Permutation, reverse: bool) -> str | None:
    if text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000":
        return None
    while True:
        text = _digits(text, permute, reverse, "ssn")
        if text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000":
            return text


def _digits(text: str, permute: Permutation, reverse: bool, kind: str) -> str:
    digits = re.sub("[^0-9]", "", text)
    return _refill(text, str(permute.apply(int(digits), 10 ** len(digits), kind, reverse)).zfill(len(digits)))


def _phone(text: str, permute: Permutation, reverse: bool) -> str | None:
    digits = re.sub("[^0-9]", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    country = re.match(r"\+[0-9]{1,3}(?![0-9])", text)  # a country code that stands apart stays
    start = country.end() if country else 0
    return text[:start] + _digits(text[start:], permute, reverse, "phone")


def _secret(value: str, permute: Permutation, reverse: bool) -> str:
    if set(value.lower()) <= set(HEX):
        new = permute.apply(int(value, 16), 16 ** len(value), f"hex{len(value)}", reverse)
        return f"{new:0{len(value)}{'X' if value.isupper() else 'x'}}"
    return permute.characters(value, "secret", reverse)


_KINDS: dict[str, Callable] = {"email": _email, "iban": _iban, "ip": _ip, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone}


class Found(NamedTuple):
    """A value in a text, its pseudonym, and where the first span began that was rejected before it."""

    start: int
    end: int
    kind: str
    new: str
    rejected: int | None


def _ends(text: str, start: int, end: int, kind: str, inside: bool) -> list[int]:
    """Where a value from ``start`` on may end, the likeliest first.

    Numbers and words behind a value can look like its last groups, so it may end at each gap.
    ``inside`` tells that the value begins within a span that was no value.
    """
    if kind not in ("iban", "card", "phone"):
        return [end]
    ends = [end, *(i for i in range(end - 1, start, -1) if text[i] in " .-" and text[i - 1].isalnum())]
    # A group that goes on behind a point or slash is part of a date, an address or the like.
    goes_on = lambda x: text[x : x + 1] in ("/", ".") and text[x + 1 : x + 2].isdigit()
    if kind == "iban":
        length = IBAN_LENGTHS.get(text[start : start + 2].upper())
        wrong = lambda x: len(text[start:x].replace(" ", "")) != length
        ends = sorted((x for x in ends if not (wrong(x) and goes_on(x))), key=wrong)
    if kind == "card":
        ends = sorted((x for x in ends if (x == end and not inside and not goes_on(x)) or _CARD_GROUPS.fullmatch(text, start, x)), key=goes_on)
    return ends


def _next(text: str, at: int, permute: Permutation, reverse: bool) -> Found | None:
    """The first value from ``at`` on.  Behind the start of a rejected span the search goes on inside it."""
    rejected, behind = None, at
    while found := _FINDERS.search(text, at):
        start, end = found.span()
        if found["value"] is not None:
            return Found(end - len(found["value"]), end, "secret", _secret(found["value"], permute, reverse), rejected)
        spans = [(found.lastgroup, end)]
        if found.lastgroup == "card" and (phone := _PHONES.match(text, start)):
            spans.append(("phone", phone.end()))
        for kind, end in spans:
            for stop in _ends(text, start, end, kind, start < behind):
                new = _KINDS[kind](text[start:stop], permute, reverse)
                if new is not None:
                    return Found(start, stop, kind, new, rejected)
                rejected = start if rejected is None else rejected
            behind = max(behind, end)
        at = start + 1
    return None


def replace(text: str, permute: Permutation, reverse: bool = False) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    out, at, n = [], 0, 0
    while found := _next(text, at, permute, reverse):
        start, end, kind, new, rejected = found
        while rejected is not None and kind != "secret":
            # Spans rejected before must stay so with the pseudonym in them, or it could not be reversed.
            first = max(rejected - 1, 0)
            again = _next(text[first:start] + new + text[end : end + 64], rejected - first, permute, reverse)
            if again is None or again[:3] == (start - first, start - first + len(new), kind):
                break
            new = _KINDS[kind](new, permute, reverse)
        out += [text[at:start], new]
        at, n = end, n + 1
    return "".join([*out, text[at:]]), n


def pseudonymise(texts: DataFrame, text: str = "text", key: str | None = None, reverse: bool = False) -> DataFrame:
    """Replaces personal data in ``text`` and adds ``n_replaced``; all other columns stay.

    Handles e-mail names, card numbers with a right check digit, IBANs, IPv4 addresses, dates
    (1900 to 2099), US social security numbers, phone numbers and keys or tokens that are named
    as such.  Numbers that fail validation stay as they are.  NULL texts stay NULL.  ``reverse``
    with the same key restores dates, numbers and names.

    Without ``key`` that of the session counts (``spark.memberlake.pseudonymKey``).  If there is none,
    the call makes up its own, which nobody can reverse or link to other runs.
    """
    key = key or texts.sparkSession.conf.get(KEY_CONF, None) or secrets.token_hex(32)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(key)
        for batch in small_batches(batches, text):
            at, new, counts = batch.schema.names.index(text), [], []
            for value in batch.column(at):
                value = value.as_py()
                value, n = (None, 0) if value is None else replace(value, permute, reverse)
                new.append(value)
                counts.append(n)
            columns = [*batch.columns, pa.array(counts, pa.int64())]
            columns[at] = pa.array(new, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "n_replaced"])

    texts = texts.drop("n_replaced")
    fields = [StructField(text, StringType()) if f.name == text else f for f in texts.schema.fields]
    return texts.mapInArrow(change, StructType([*fields, StructField("n_replaced", LongType())]))


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return pseudonymise(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
