"""Replaces personal numbers, dates and addresses by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format among themselves. So a value always
gets the same pseudonym, in every document, and two values never share one: records stay
linked, and without the key nobody can tell whose they are. Values are validated first, and
pseudonyms are valid too: a card number keeps a correct check digit, a date stays a date.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame

from costscope.llm.frames import map_texts

ROUNDS = 10
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
DATE_FORMATS = {"date_ymd": "%Y-%m-%d", "date_dmy": "%d.%m.%Y", "date_slash": "%d/%m/%Y", "date_us": "%m/%d/%Y"}

#: Every value to look for has a digit or an at sign.
SIGNS = re.compile(r"[0-9@]")
VALUES = re.compile(
    r"""(?P<email>(?<![\w.+-])[\w.+-]+@(?=[A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z]))
    |(?P<secret_key>(?<!\w)(?:AKIA|ASIA)[0-9A-Z]{16}(?!\w))
    |(?P<secret>(?<=[=:\s"'])(?<!\w)(?=[0-9a-f]*[0-9])(?=[0-9a-f]*[a-f])[0-9a-f]{16,}(?!\w))
    |(?P<iban>(?<!\w)[A-Z]{2}[0-9]{2}(?:[ ]?[0-9A-Z]){11,30}(?!\w))
    |(?P<date_ymd>(?<![\w-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![\w-]))
    |(?P<date_dmy>(?<![\w.])[0-9]{2}\.[0-9]{2}\.[0-9]{4}(?!\w|\.[0-9]))
    |(?P<date_slash>(?<![\w/])[0-9]{2}/[0-9]{2}/[0-9]{4}(?![\w/]))
    |(?P<ip>(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9]))
    |(?P<card>(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-]))
    |(?P<ssn>(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-]))
    |(?P<phone>(?<![\w+])\+[1-9](?:[ .-]?\(?[0-9]\)?){7,14}(?!\w)|(?<![\w+])(?<![0-9][ .,-])(?:\([0-9]{2,4}\)[ ]?[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}[ .-][0-9]{3,4}[ .-]?[0-9]{3,4})(?!\w))
    """,
    re.VERBOSE,
)
SSN = re.compile(r"(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}")
PHONE = re.compile(VALUES.pattern[VALUES.pattern.index("(?P<phone>") :], re.VERBOSE)
#: The most usual form of a card number; other digits may stand beside it.
FOUR_GROUPS = re.compile(r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])")
#: Card and account numbers as people write them. If one is invalid, its groups are no phone number.
USUAL_GROUPS = re.compile(r"[0-9]{4}(?:[ -]?[0-9]{4}){3}|[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?")
CALLING_CODE = re.compile(r"\+(?:[0-9]{1,3}(?=[ .(-])|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})")


class Permuter:
    """Keyed permutations of numbers and strings; ``kind`` makes each format's one its own."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def _noise(self, kind: str, step: int, value: int) -> int:
        message = f"{kind}/{step}/{value}".encode()
        return int.from_bytes(hashlib.blake2b(message, key=self.key, digest_size=32).digest(), "big")

    def number(self, value: int, size: int, kind: str) -> int:
        """Another number under ``size``: the value is a pair of halves that take turns shifting each other.

        The pairs may number slightly more than ``size``; a result outside it is permuted again.
        """
        if size < 2:
            return value
        low = max(2, int(size**0.5)) if size < 1 << 52 else 1 << (size.bit_length() // 2)
        high = -(-size // low)
        while True:
            a, b = divmod(value, low)
            for step in range(0, ROUNDS, 2):
                a = (a + self._noise(kind, step, b)) % high
                b = (b + self._noise(kind, step + 1, a)) % low
            value = a * low + b
            if value < size:
                return value

    def string(self, text: str, kind: str, alphabets: tuple[str, ...] = (digits, ascii_lowercase, ascii_uppercase)) -> str:
        """Another string of the same shape: each character stays in its alphabet, others stay as they are."""
        of = [next((a for a in alphabets if c in a), c) for c in text]
        value, size = 0, 1
        for c, alphabet in zip(text, of):
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        value = self.number(value, size, f"{kind}:{len(text)}:{size}")
        out = []
        for alphabet in reversed(of):
            value, place = divmod(value, len(alphabet))
            out.append(alphabet[place])
        return "".join(reversed(out))


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(payload))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of an account number."""
    rest = "".join(str(int(c, 36)) for c in account + country + "00")
    return f"{98 - int(rest) % 97:02d}"


def refill(shape: str, values: str) -> str:
    """``shape`` with its digits and letters replaced, in order, by those of ``values``."""
    given = iter(values)
    return "".join(next(given) if c.isalnum() else c for c in shape)


def pseudonym(permuter: Permuter, kind: str, value: str) -> str | None:
    """The pseudonym of a value, or None if it is no valid value of its kind."""
    bare = "".join(c for c in value if c in digits)
    if kind == "email":
        return permuter.string(value.rstrip("@").lower(), kind) + "@"
    if kind == "secret":
        return permuter.string(value, kind, ("0123456789abcdef",))
    if kind == "secret_key":
        return value[:4] + permuter.string(value[4:], kind, (digits + ascii_uppercase,))
    if kind == "card":
        is_book = len(bare) == 13 and bare[:3] in ("978", "979")
        if len(bare) < 13 or is_book or luhn_digit(bare[:-1]) != bare[-1]:
            return None
        changed = permuter.string(bare[:-1], kind)
        return refill(value, changed + luhn_digit(changed))
    if kind == "iban":
        account = value.replace(" ", "")[4:]
        if len(account) < 11 or iban_digits(value[:2], account) != value[2:4]:
            return None
        changed = permuter.string(account, kind + value[:2])
        return value[:2] + refill(value[2:], iban_digits(value[:2], changed) + changed)
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        changed = permuter.number(int.from_bytes(bytes(parts), "big"), 1 << 32, kind)
        return ".".join(map(str, changed.to_bytes(4, "big")))
    if kind in DATE_FORMATS:
        for form in (DATE_FORMATS[kind], *(["%m/%d/%Y"] if kind == "date_slash" else [])):
            try:
                day = dt.datetime.strptime(value, form).date().toordinal()
            except ValueError:
                continue
            if FIRST_DAY <= day <= LAST_DAY:
                changed = permuter.number(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date")
                return dt.date.fromordinal(FIRST_DAY + changed).strftime(form)
        return None
    if kind == "ssn":
        changed = permuter.string(bare, kind)
        while not SSN.fullmatch(changed):
            changed = permuter.string(changed, kind)
        return refill(value, changed)
    country = CALLING_CODE.match(value) if kind == "phone" else None
    kept = country[0] if country else ""
    national = value[len(kept) :]
    return kept + refill(national, permuter.string("".join(c for c in national if c in digits), kind))


def replace_values(text: str | None, change: Callable[[str, str], str | None]) -> tuple[str | None, list[str]]:
    """The text with every valid value changed, and the kinds of the changed values in order.

    Only lines with a digit or an at sign are searched. A match may hold more than the value, such
    as a card number and its expiry month. If it is invalid, its shorter forms that end at a
    separator are tried, and then the search goes on inside it.
    """
    if text is None or not SIGNS.search(text):
        return text, []
    kinds: list[str] = []

    def changed_line(line: str) -> str:
        out, done, at, no_phone_before = [], 0, 0, 0
        while match := VALUES.search(line, at):
            kind, value, at = match.lastgroup, match[0], match.start() + 1
            if kind == "phone" and match.start() < no_phone_before:
                continue
            spans = [(0, len(value))]
            if kind in ("card", "iban"):
                spans += [(0, i) for i in range(len(value) - 1, 12, -1) if value[i] in " -"]
            if kind == "card":
                spans = [m.span() for m in FOUR_GROUPS.finditer(value)] + spans
            for start, end in spans:
                if (changed := change(kind, value[start:end])) is not None:
                    out += [line[done : match.start() + start], changed]
                    done = at = match.start() + end
                    kinds.append(kind.split("_")[0])
                    break
            else:
                if USUAL_GROUPS.fullmatch(value):
                    no_phone_before = match.end()
                elif kind in ("card", "iban") and (phone := PHONE.match(line, match.start())):
                    out += [line[done : match.start()], change("phone", phone[0])]
                    done = at = phone.end()
                    kinds.append("phone")
        return "".join([*out, line[done:]])

    lines = [changed_line(line) if SIGNS.search(line) else line for line in text.split("\n")]
    return "\n".join(lines), kinds


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, kinds) for each row of ``docs``: the safe text, and the kind of each replaced value.

    Whoever has ``key`` can link new documents to old ones, so keep it as a secret. A null
    text stays null. Values that fail validation, such as card numbers with a wrong check
    digit, are left as they are.
    """

    def prepare():
        permuter = Permuter(key)
        return lambda text: replace_values(text, lambda kind, value: pseudonym(permuter, kind, value))

    return map_texts(docs, "text string, kinds array<string>", prepare)
