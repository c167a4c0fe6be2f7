"""Format-preserving pseudonyms for personal data and secrets in texts.

A value found in a text is checked first (Luhn and mod-97 check digits,
calendar dates, octets, number plans) and then replaced by another valid value
of the same format and length. A keyed Feistel network permutes the values of
each kind, so equal values get equal pseudonyms in every document, different
ones stay different, and whoever holds the key can restore the text. No table
of values is kept, and no shuffle is needed.
"""

from __future__ import annotations

import datetime
import functools
import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quotesight.llm.frames import annotate, column

ROUNDS = 10
#: Characters permuted at once; longer values are permuted block by block.
BLOCK = 64

#: Texts without any of these hold nothing to replace.
_HINT = r"(?i)[0-9@]|passw|pwd|secret|token|api.?key"

_FOUND = re.compile(
    r"""(?x)
    (?P<email>(?<![\w.+%-])[\w.+%-]++@(?:[\w-]+\.)+[^\W\d_]{2,}+(?!\w))
    |(?P<access_key>(?<!\w)(?:AKIA|ASIA)[0-9A-Z]{16}(?!\w))
    |(?P<secret>(?<!\w)(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}["']?(?P<value>[^\s"']{6,}+))
    |(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
    |(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))
    |(?P<iso_date>(?<![\w-])\d{4}-\d\d-\d\d(?![\w-]))
    |(?P<date>(?<![\w./])\d\d(?P<dash>[./])\d\d(?P=dash)\d{4}(?![\w/]|\.\d))
    |(?P<social>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
    |(?P<phone>(?<![\w+])(?:(?P<country>\+(?:[17]|\d\d))[ .-]?(?:(?:\(\d{1,4}\)|\d{1,4})(?:(?![ ](?:\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w))[ .-]?\d{2,4}){2,4}|\d{1,4}[ ]\d{2,3}(?:\.\d{2,3}){3})|\(\d{3}\)[ ]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w]|-\d))
    |(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w]|-\d))
    """
)

_GROUP = re.compile(r"[+(]?\w+")
#: Card numbers as they are usually written; other groupings count only if no such number is among them.
_CARD = re.compile(r"(?<![\w-])(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)")

_LATIN = {c: alphabet for alphabet in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") for c in alphabet}
_HEX = dict.fromkeys("0123456789", "0123456789") | dict.fromkeys("abcdef", "abcdef")
#: Characters beyond ASCII are exchanged within ranges of so many, which keeps them in their script.
_RANGE = 128
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73049  # to 2099-12-31
_DAY_RADICES = [271, 270]


@functools.lru_cache(maxsize=4096)
def _alphabet(character: str) -> str | None:
    """The letters or digits that may stand for a character: of its script and case; None for any other character."""
    if character in _LATIN or character.isascii():
        return _LATIN.get(character)
    kind = unicodedata.category(character)
    if kind not in ("Ll", "Lu", "Lo", "Nd"):
        return None
    first = ord(character) // _RANGE * _RANGE
    near = (chr(c) for c in range(max(128, first), first + _RANGE))
    # Composed letters that another spelling would break up stay together.
    whole = unicodedata.is_normalized("NFC", character)
    return "".join(c for c in near if unicodedata.category(c) == kind and unicodedata.is_normalized("NFC", c) == whole)


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(c) * 2 if i % 2 == 0 else int(c) for i, c in enumerate(reversed(payload))]
    return str(-sum(v - 9 if v > 9 else v for v in doubled) % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of a bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _is_card(digits: str) -> bool:
    return digits[0] != "0" and luhn_digit(digits[:-1]) == digits[-1]


def _is_right(match: re.Match) -> bool:
    """Whether the check digits of a card or account, or the length of a phone number, are right."""
    plain = re.sub(r"\W", "", match[0])
    if match["iban"]:
        return iban_digits(plain[:2], plain[4:]) == plain[2:4]
    if match["phone"]:
        return 7 <= len(plain) - bool(match["country"]) <= 15
    return _is_card(plain)


def _checked(match: re.Match) -> re.Match | None:
    """The match, or the part from its start that is right when other numbers follow; None if neither is."""
    text, start, end = match.string, match.start(), match.end()
    if match["card"]:
        at = start
        while (card := _CARD.search(text, at)) and card.start() < end:
            if _is_card(re.sub(r"\D", "", card[0])):
                return _FOUND.fullmatch(text, start, card.end()) if card.start() == start else None
            at = _GROUP.match(text, card.start()).end()
        return match if _is_right(match) else None
    ends = [end, *(start + gap.start() for gap in reversed(list(re.finditer("[ .-]", match[0]))))]
    forms = (_FOUND.fullmatch(text, start, e) if e < end else match for e in ends)
    return next((f for f in forms if f and (f["iban"] or f["phone"]) and _is_right(f)), None)


def find_values(text: str) -> Iterator[re.Match]:
    """Everything in a text that may be replaced, from left to right.

    Numbers that stand side by side can look like one. Where such a match
    fails its check, a part of it is taken, or the search goes on behind its
    first group.
    """
    at = 0
    while match := _FOUND.search(text, at):
        value = _checked(match) if match["iban"] or match["phone"] or match["card"] else match
        if value:
            yield value
        at = value.end() if value else _GROUP.match(text, match.start()).end()


class Pseudonyms:
    """Keyed permutation of values within their format; ``restore`` inverts it."""

    def __init__(self, key: bytes, restore: bool = False):
        self.key, self.restore = hashlib.blake2b(key, digest_size=32).digest(), restore

    def _permute(self, values: list[int], radices: list[int], kind: str) -> list[int]:
        """One pass of the Feistel network over a mixed-radix number."""
        middle = (len(values) + 1) // 2
        sizes = [int(np.prod([1, *map(int, part)], dtype=object)) for part in (radices[:middle], radices[middle:])]
        halves = [0, 0]
        for i, (value, radix) in enumerate(zip(values, radices, strict=True)):
            halves[i >= middle] = halves[i >= middle] * radix + value
        for step in range(ROUNDS)[:: -1 if self.restore else 1]:
            side = step % 2
            seen = f"{kind}|{step}|{len(values)}|{halves[1 - side]}".encode()
            moved = int.from_bytes(hashlib.blake2b(seen, key=self.key).digest(), "big")
            halves[side] = (halves[side] + (-moved if self.restore else moved)) % sizes[side]
        out = []
        for half, part in ((halves[1], radices[middle:]), (halves[0], radices[:middle])):
            for radix in reversed(part):
                out.append(half % radix)
                half //= radix
        return out[::-1]

    def walk(self, values: list[int], radices: list[int], kind: str, valid: Callable[[list[int]], bool]) -> list[int]:
        """Permute until the result is valid: a permutation of the valid values alone."""
        while True:
            values = self._permute(values, radices, kind)
            if valid(values):
                return values

    def characters(self, text: str, kind: str, valid: Callable[[str], bool] = lambda _: True, alphabet: Callable[[str], str | None] = _alphabet) -> str:
        """Replace digits by digits and letters by letters of the same script and case; keep the rest."""
        at = [i for i, c in enumerate(text) if alphabet(c)]
        chars = list(text)
        for block in range(0, len(at), BLOCK):
            places = at[block : block + BLOCK]
            sets = [alphabet(text[i]) for i in places]
            spell = lambda values, sets=sets: "".join(s[v] for s, v in zip(sets, values, strict=True))
            values = [s.index(text[i]) for s, i in zip(sets, places, strict=True)]
            new = self.walk(values, [len(s) for s in sets], f"{kind}{block}", lambda v, spell=spell: valid(spell(v)))
            for i, c in zip(places, spell(new), strict=True):
                chars[i] = c
        return "".join(chars)

    def replace(self, match: re.Match) -> str:
        """The pseudonym of a match, or the match itself if it isn't valid."""
        kind, found = match.lastgroup, match[0]
        kind = next(k for k in ("email", "access_key", "secret", "iban", "address", "iso_date", "date", "social", "phone", "card") if match[k])
        return getattr(self, f"_{kind}")(found, match)

    def _email(self, found: str, _: re.Match) -> str:
        name, dot, top = found.rpartition(".")
        return self.characters(name, "email") + dot + top

    def _access_key(self, found: str, _: re.Match) -> str:
        return found[:4] + self.characters(found[4:], "key")

    def _secret(self, found: str, match: re.Match) -> str:
        value = match["value"]
        hexadecimal = len(value) >= 16 and all(c in _HEX for c in value)
        return found[: len(found) - len(value)] + self.characters(value, "secret", alphabet=_HEX.get if hexadecimal else _alphabet)

    def _iban(self, found: str, _: re.Match) -> str:
        plain = found.replace(" ", "")
        account = self.characters(plain[4:], "iban" + plain[:2])
        rest = iter(plain[:2] + iban_digits(plain[:2], account) + account)
        return "".join(" " if c == " " else next(rest) for c in found)

    def _address(self, found: str, _: re.Match) -> str:
        octets = found.split(".")
        if any(int(o) > 255 or o != str(int(o)) for o in octets):
            return found
        lows = [(0, 10) if len(o) == 1 else (10, 90) if len(o) == 2 else (100, 156) for o in octets]
        new = self.walk([int(o) - low for o, (low, _) in zip(octets, lows, strict=True)], [n for _, n in lows], "address", lambda _: True)
        return ".".join(str(v + low) for v, (low, _) in zip(new, lows, strict=True))

    def _day(self, day: datetime.date, valid: Callable[[datetime.date], bool] = lambda _: True) -> datetime.date:
        number = day.toordinal() - _FIRST_DAY
        date = lambda v: datetime.date.fromordinal(_FIRST_DAY + v[0] * _DAY_RADICES[1] + v[1])
        inside = lambda v: v[0] * _DAY_RADICES[1] + v[1] < _DAYS and valid(date(v))
        return date(self.walk(list(divmod(number, _DAY_RADICES[1])), _DAY_RADICES, "date", inside))

    def _iso_date(self, found: str, _: re.Match) -> str:
        return _dated(found, (0, 5, 8), lambda day: self._day(day).isoformat())

    def _date(self, found: str, match: re.Match) -> str:
        write = lambda order: lambda day: day.strftime(order.replace("-", match["dash"]))
        new = _dated(found, (6, 3, 0), lambda day: write("%d-%m-%Y")(self._day(day)))
        # Month first only where day first is no date; the pseudonym keeps to that.
        return new if new != found else _dated(found, (6, 0, 3), lambda day: write("%m-%d-%Y")(self._day(day, lambda d: d.day > 12)) if day.day > 12 else found)

    def _social(self, found: str, _: re.Match) -> str:
        valid = lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[3:5] != "00" and s[5:] != "0000"
        return self.characters(found, "social", valid) if valid(found.replace("-", "")) else found

    def _phone(self, found: str, match: re.Match) -> str:
        country = match["country"] or ""
        number = re.sub(r"\D", "", found[len(country) :])
        if country in ("", "+1") and len(number) == 10:
            valid = lambda s: s[0] > "1" and s[3] > "1"
        else:
            valid = lambda s: (s[0] == "0") == (number[0] == "0")
        return country + self.characters(found[len(country) :], "phone" + country, valid if valid(number) else lambda s: not valid(s))

    def _card(self, found: str, _: re.Match) -> str:
        digits = re.sub(r"\D", "", found)
        # A longer number keeps whether its first 16 digits are a card's too, so it's found again as a whole.
        inner = lambda s: len(s) >= 16 and _is_card(s[:16])
        payload = self.characters(digits[:-1], "card", lambda s: s[0] != "0" and inner(s) == inner(digits[:-1]))
        rest = iter(payload + luhn_digit(payload))
        return "".join(next(rest) if c.isdigit() else c for c in found)


def _dated(found: str, places: tuple[int, int, int], replace: Callable[[datetime.date], str]) -> str:
    year, month, day = places
    try:
        date = datetime.date(int(found[year : year + 4]), int(found[month : month + 2]), int(found[day : day + 2]))
    except ValueError:
        return found
    return replace(date) if 0 <= date.toordinal() - _FIRST_DAY < _DAYS else found


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", restore: bool = False) -> DataFrame:
    """Replace personal data in ``text``; add ``n_private``, the number of values replaced.

    Replaced are e-mail addresses, access keys, assigned passwords and tokens,
    card and bank account numbers with right check digits, IPv4 addresses,
    calendar dates, social security numbers and phone numbers. Numbers that
    fail their check stay. All other columns stay; one named ``n_private`` is
    replaced. A null or empty text stays as it is, with 0. ``restore`` turns
    pseudonyms made with the same key back.
    """
    fields = [docs.schema[text], T.StructField("n_private", T.LongType())]

    def start():
        pseudonyms = Pseudonyms(key, restore)

        def compute(batch: pa.RecordBatch) -> list:
            strings = column(batch, text)
            counts = np.zeros(len(strings), dtype=np.int64)
            hinted = np.flatnonzero(pc.match_substring_regex(strings.fill_null(""), _HINT).to_numpy(zero_copy_only=False))
            new = []
            for i, old in zip(hinted.tolist(), strings.take(pa.array(hinted)).to_pylist(), strict=True):
                parts, at = [], 0
                for match in find_values(old):
                    value = pseudonyms.replace(match)
                    counts[i] += value != match[0]
                    parts += old[at : match.start()], value
                    at = match.end()
                new.append("".join(parts) + old[at:])
            mask = np.zeros(len(strings), dtype=bool)
            mask[hinted] = True
            return [pc.replace_with_mask(strings, pa.array(mask), pa.array(new, strings.type)), pa.array(counts)]

        return compute

    columns = [c for c in docs.columns if c != "n_private"]
    return annotate(docs, start, fields).select(*columns, "n_private")
