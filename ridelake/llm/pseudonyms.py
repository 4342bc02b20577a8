"""Replace personal numbers, dates and mail names by keyed pseudonyms of the same format.

Every value is checked first (card checksums, real dates, possible phone numbers
and addresses), then mapped to a number within its format's range, permuted there
by a keyed Feistel network, and written back in the same format. The mapping is
one to one: equal values get equal pseudonyms in all documents, different values
different ones, and whoever holds the key can undo it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import read_table

KINDS = ("card", "phone", "address", "ssn", "date", "mail")
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
ROUNDS = 8

_EDGE, _END = r"(?<![\w.+-])", r"(?![\w-]|\.\d)"
# Each pattern is searched in what the ones before it left: numbers in a format of their
# own, cards in their usual groups, then any digits that a card's checksum confirms.
PATTERNS = tuple(re.compile(f"{_EDGE}(?:{p}){_END}", re.ASCII) for p in (
    r"(?P<date>\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})"
    r"|(?P<address>\d{1,3}(?:\.\d{1,3}){3})"
    r"|(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|(?:1-)?(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4})",
    r"(?P<card>\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}([ -])\d{6}\3\d{4,5})",
    r"(?P<card>\d(?:[ -]?\d){12,18})"))
STAMP = re.compile(_EDGE + r"\d{4}-\d\d-\d\d(?=T\d\d)", re.ASCII)
MAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]+(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})", re.ASCII)


def permute_number(value: int, size: int, key: bytes, undo: bool = False) -> int:
    """A keyed bijection of range(size); results outside the range are permuted again."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8
    order = range(ROUNDS - 1, -1, -1) if undo else range(ROUNDS)

    def noise(turn: int, part: int) -> int:
        seed = turn.to_bytes(1, "big") + part.to_bytes(width, "big")
        found = hashlib.blake2b(seed, key=key, digest_size=min(64, width + 8)).digest()
        # One digest has 64 bytes at most; long values need more, or their upper digits would stay.
        for block in range(1, -(-(width + 8) // 64)):
            found += hashlib.blake2b(block.to_bytes(4, "big") + seed, key=key).digest()
        return int.from_bytes(found, "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in order:
            if undo:
                left, right = right ^ noise(turn, left), left
            else:
                left, right = right, left ^ noise(turn, right)
        value = (left << half) | right
        if value < size:
            return value


def _luhn(digits: str) -> int:
    """The digit that completes the given ones to a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return -total % 10


def _refill(text: str, digits: str) -> str:
    """The text with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in text)


def _card(text: str, key: bytes, undo: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _luhn(digits[:-1]) != int(digits[-1]) or not int(digits):
        return None
    n = len(digits) - 1
    body = f"{permute_number(int(digits[:-1]), 10 ** n, key, undo):0{n}d}"
    return _refill(text, body + str(_luhn(body)))


def _phone(text: str, key: bytes, undo: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    country = re.match(r"\+(1|7|\d\d)|1-", text)
    kept = len(country[1] or "1") if country else 0
    n = len(digits) - kept
    if not 7 <= n <= 12:
        return None
    return _refill(text, digits[:kept] + f"{permute_number(int(digits[kept:]), 10 ** n, key, undo):0{n}d}")


def _address(text: str, key: bytes, undo: bool) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or (len(p) > 1 and p[0] == "0") for p in parts):
        return None
    moved = permute_number(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, key, undo)
    return ".".join(map(str, moved.to_bytes(4, "big")))


def _ssn(text: str, key: bytes, undo: bool) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if not 1 <= area <= 899 or area == 666 or not group or not serial:
        return None
    area -= 1 + (area > 666)
    moved = permute_number((area * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, undo)
    rest, serial = divmod(moved, 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _date(text: str, key: bytes, undo: bool) -> str | None:
    """ISO dates, or day and month before the year; where both orders are possible the day comes first."""
    numbers = [int(x) for x in re.split(r"\D", text)]
    mark = re.search(r"\D", text)[0]
    days = (LAST_DAY - FIRST_DAY).days + 1
    # Dates with a month in second place and those with a day there are separate ranges.
    for form, (y, m, d) in (("iso", (0, 1, 2)),) if mark == "-" else (("day", (2, 1, 0)), ("month", (2, 0, 1))):
        try:
            found = date(numbers[y], numbers[m], numbers[d])
        except ValueError:
            continue
        if not FIRST_DAY <= found <= LAST_DAY:
            return None
        while True:
            found = FIRST_DAY + timedelta(permute_number((found - FIRST_DAY).days, days, key, undo))
            if form != "month" or found.day > 12:
                break
        return {"iso": f"{found:%Y-%m-%d}", "day": f"{found:%d}{mark}{found:%m}{mark}{found:%Y}",
                "month": f"{found:%m}{mark}{found:%d}{mark}{found:%Y}"}[form]
    return None


_SETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _mail(text: str, key: bytes, undo: bool) -> str | None:
    """The name before the @: letters stay letters of their case, digits digits."""
    number, size, sets = 0, 1, []
    for c in text:
        if held := next((s for s in _SETS if c in s), None):
            number, size = number * len(held) + held.index(c), size * len(held)
            sets.append(held)
    if not sets:
        return None
    number, out = permute_number(number, size, key, undo), []
    for held in reversed(sets):
        number, at = divmod(number, len(held))
        out.append(held[at])
    left = iter(reversed(out))
    return "".join(next(left) if c.isascii() and c.isalnum() else c for c in text)


_WRITERS: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "card": _card, "phone": _phone, "address": _address, "ssn": _ssn, "date": _date, "mail": _mail}


def _numbers(text: str, key: bytes, undo: bool, start: int = 0, end: int | None = None,
             level: int = 0) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, pseudonym) of the valid numbers between start and end, in order."""
    if level == len(PATTERNS):
        return
    end = len(text) if end is None else end
    at = start
    while m := PATTERNS[level].search(text, at, end):
        kind = m.lastgroup
        new = _WRITERS[kind](m[0], key + kind.encode(), undo)
        if new is None:         # another value may begin inside
            at = m.end() if level == len(PATTERNS) - 1 else m.start() + 1
            continue
        yield from _numbers(text, key, undo, start, m.start(), level + 1)
        yield m.start(), m.end(), kind, new
        start = at = m.end()
    yield from _numbers(text, key, undo, start, end, level + 1)


def _readable_card(card: str, new: str, before: str, after: str, key: bytes, undo: bool) -> str:
    """The card's pseudonym, permuted on until it is found between its neighbours like the card was."""
    before, after = re.search(r"[\d -]*\Z", before[-40:])[0], re.match(r"[\d -]*", after[:40])[0]

    def alone(x: str) -> bool:
        found = [(s, e, k) for s, e, k, _ in _numbers(before + x + after, key, undo)]
        return found == [(len(before), len(before + x), "card")]

    if (not card.isdigit() or (before + after).strip()) and alone(card):
        while not alone(new):
            new = _card(new, key + b"card", undo)
    return new


def pseudonymise(text: str, key: bytes, undo: bool = False) -> tuple[str, dict[str, int]]:
    """The text with its personal values replaced (or restored), and how many of each kind."""
    counts = dict.fromkeys(KINDS, 0)

    def replace(kind: str, found: str) -> str:
        new = _WRITERS[kind](found, key + kind.encode(), undo)
        counts[kind] += new is not None
        return found if new is None else new

    if "@" in text:
        text = MAIL.sub(lambda m: replace("mail", m[0]), text)
    if re.search("[0-9]", text):
        text = STAMP.sub(lambda m: replace("date", m[0]), text)
        found, out, at = list(_numbers(text, key, undo)), [], 0
        for n, (start, end, kind, new) in enumerate(found):
            if kind == "card":
                until = found[n + 1][0] if n + 1 < len(found) else len(text)
                new = _readable_card(text[start:end], new, text[at:start], text[end:until], key, undo)
            counts[kind] += 1
            out += text[at:start], new
            at = end
        text = "".join(out) + text[at:]
    return text, counts


def pseudonymise_documents(docs: DataFrame, key: bytes, undo: bool = False) -> DataFrame:
    """doc_id, text and n_<kind> for every row of ``docs`` (doc_id, text, any others).

    The key has at most 58 bytes. A NULL text stays NULL with counts of 0; rows
    without doc_id are treated like all others, and repeated rows alike.
    """
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text in batch.column(1):
                new, found = pseudonymise(text.as_py() or "", key, undo)
                texts.append(new if text.is_valid else None)
                counts.append([found[k] for k in KINDS])
            columns = [pa.array(c, pa.int32()) for c in zip(*counts)] if counts else [pa.array([], pa.int32())] * len(KINDS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), *columns],
                                             ["doc_id", "text", *[f"n_{k}" for k in KINDS]])

    schema = "doc_id long, text string, " + ", ".join(f"n_{k} int" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(replace, schema)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents with pseudonyms. Real data needs a key of its own, kept secret."""
    return pseudonymise_documents(read_table(spark, folder, "documents"), b"example key, not a secret")
