"""Replace personal data by surrogates of the same type and format.

Each detected value is enciphered by a keyed permutation of all values of its
format: digits stay digits, letters keep their case and script, punctuation
stays and checksums stay right.  Given names are drawn from lists of the same
gender and script, and surnames keep their vowels and consonants in place, so
that they can be spoken.  A permutation gives different values different surrogates and
equal values the same one in every document, without a shared table, and
never leaves a value as it is.  A result that is no valid value is enciphered
again until it passes; that keeps the mapping one to one.  A given name outside
the lists gets a listed one and a second one made from its own letters, so that
no two people become one.

Names are found after a title, or where a listed first name comes before a
capitalised word.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read

#: Key of the example jobs.  Set your own and keep it secret.
DEFAULT_KEY = b"change me"

HEX = ("0123456789abcdef",)
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω")

# Surnames keep vowels and consonants apart.
NAME_ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")

# First names by script and gender: what is drawn from, and what tells a name without a title.
FIRST_NAMES = {
    "latin female": ["Alice", "Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    "latin male": ["Adam", "Carlos", "David", "Felix", "Hugo", "James", "John", "Martin", "Paul", "Thomas"],
    "cyrillic female": ["Анна", "Вера", "Ирина", "Мария", "Ольга"],
    "cyrillic male": ["Антон", "Борис", "Иван", "Олег", "Пётр"],
    "greek female": ["Άννα", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία"],
    "greek male": ["Γιάννης", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος"],
    "arabic female": ["سارة", "فاطمة", "ليلى", "مريم", "هدى"],
    "arabic male": ["أحمد", "حسن", "علي", "عمر", "محمد"],
}
# Titles that come before a person's name.
TITLES = {
    "Mr": "male", "Mrs": "female", "Ms": "female", "Miss": "female", "Dr": "", "Herr": "male", "Frau": "female",
    "Prof": "", "Professor": "", "Sir": "male", "Lady": "female", "Monsieur": "male", "Madame": "female", "Señor": "male", "Señora": "female", "г-н": "male", "г-жа": "female",
}

# A name is up to four capitalised parts, with hyphens, apostrophes, initials
# and the small words of surnames.
_PART = r"(?:[^\W\d_a-zа-яё]\.(?= )|[^\W\d_a-zа-яё][^\W\d_]*(?:['’-][^\W\d_]+)*)"
_SMALL = r"(?:(?:van|von|der|den|de|del|della|di|da|dos|la|le|bin|ibn|al|el) )"

# Phone numbers: North American with or without +1, others with their country
# code, and national ones that start with 0 and are no date.
_PHONES = [
    r"(?<![\w.+-])(?:\+?1[ .-]?)?(?:\([2-9]\d\d\)[ .-]?|[2-9]\d\d[ .-])\d{3}[ .-]?\d{4}(?!\w)",
    r"\+(?=(?:\D{0,2}\d){8})\d{1,3}(?:[ ./-]{0,2}\(?\d{1,4}\)?){2,7}(?!\w)",
    r"(?<![\w.+-])(?!\d\d?[./ -]\d\d?[./ -]\d{4}(?!\d))(?=(?:\D{0,2}\d){9})\(?0\d{1,4}\)?(?:[ ./-]{1,2}\d{1,8}){1,5}(?!\w)",
    r"(?<![\w.+-])0[1-9]\d{8,9}(?!\w)",
]

_LISTED = frozenset(name for names in FIRST_NAMES.values() for name in names)

# What is looked for, by type; the first type to match at a place wins.
PATTERNS = {
    # From the start of a run and without steps back, so that long runs take no longer than their length.
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?:(?<=token = \")|(?<=token=\")|(?<=password=)|(?<=password = ))[^\s\"]{8,}",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w.]*\d)",
    "phone": "|".join(_PHONES),
    "card": r"(?<![\w.])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}\b",
    "name": rf"{_SMALL}*{_PART}(?: {_SMALL}*{_PART}){{0,3}}",
}


# A type is looked for only in texts that hold one of its marks, which is much
# quicker to tell.
MARKS = {
    "email": r"@",
    "secret": r"AKIA|token|password",
    "ip": r"\d\.\d",
    "phone": r"\+\d|\(\d{2,5}\)|\d{2}[ ./-]{1,2}\d|0\d{9}",
    "card": r"\d{4}[ -]?\d{4}",
    "name": "|".join(f"{t}[. ]" for t in TITLES),
}


def _pattern(kinds: tuple[str, ...]) -> re.Pattern:
    # A look-behind has a fixed width, so there is one for each title and dot.
    titles = "|".join(f"(?<=\\b{re.escape(t)}{dot} )" for t in TITLES for dot in ("", r"\."))
    # The look-ahead skips most places before the list is tried.
    listed = rf"(?<![\w'’-])(?=[^\W\d_a-zа-яё])(?=(?:{'|'.join(sorted(_LISTED))}) {_SMALL}*{_PART})"
    named = PATTERNS | {"name": f"(?:{titles}|{listed}){PATTERNS['name']}"}
    return re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in named.items() if kind in kinds))


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hmac.new(key, repr(parts).encode(), hashlib.sha256).digest(), "big")


def _shifted(symbols: list[int], shift: int, radix: int, sign: int) -> list[int]:
    out = []
    for s in symbols:
        shift, digit = divmod(shift, radix)
        out.append((s + sign * digit) % radix)
    return out


def _permute(key: bytes, tweak: str, symbols: list[int], radix: int) -> list[int]:
    """A keyed permutation of all sequences of this length that moves each one.

    Feistel rounds give a sequence its place in a secret order; the result is
    the sequence at the next place.
    """
    half = len(symbols) // 2
    if not half:
        return [(s + 1 + _number(key, tweak, radix) % (radix - 1)) % radix for s in symbols]
    left, right = symbols[:half], symbols[half:]
    for turn in range(8):
        left, right = right, _shifted(left, _number(key, tweak, turn, radix, right), radix, 1)
    place = left + right
    for i, s in enumerate(place):
        place[i] = (s + 1) % radix
        if place[i]:
            break
    left, right = place[:half], place[half:]
    for turn in reversed(range(8)):
        left, right = _shifted(right, _number(key, tweak, turn, radix, left), radix, -1), left
    return left + right


def _script(letter: str) -> str:
    return unicodedata.name(letter, "").split(" ")[0].lower()


@lru_cache(maxsize=None)
def _neighbours(letter: str) -> str:
    """The letters of the same script in the same 256 characters of Unicode."""
    start = ord(letter) & ~255
    return "".join(
        c for c in map(chr, range(start, start + 256))
        if c.isalpha() and c == c.lower() and len(c.upper()) == 1 and _script(c) == _script(letter) and not any(c in a for a in NAME_ALPHABETS)
    )


def _surname(key: bytes, name: str) -> str:
    """``name`` with its letters permuted, whatever their script."""
    others = {_neighbours(c) for c in name.lower() if c.isalpha() and not any(c in a for a in NAME_ALPHABETS)}
    return encipher(key, "surname", name, (*NAME_ALPHABETS, *sorted(a for a in others if len(a) > 1)))


def _given_name(key: bytes, name: str, gender: str) -> str:
    """A listed name of the same script, and of the gender of ``name`` or else of the title.

    The lists are short, so an unlisted name also keeps a permutation of its
    own letters as a second name, which is never a listed one.
    """
    for group, names in FIRST_NAMES.items():
        if name in names:
            order = sorted(names, key=lambda n: _number(key, group, n))
            return order[(order.index(name) + 1) % len(order)]
    names = [n for group, listed in FIRST_NAMES.items() if group.split(" ")[0] == _script(name[0]) and gender in ("", group.split(" ")[1]) for n in listed]
    if not names or name.endswith("."):
        return _surname(key, name)
    own = _surname(key, name)
    while own in _LISTED:
        own = _surname(key, own)
    return f"{names[_number(key, 'given name', name) % len(names)]} {own}"


def encipher(key: bytes, tweak: str, value: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """``value`` with the characters of each alphabet permuted among themselves."""
    out = list(value)
    for alphabet in alphabets:
        at = [i for i, c in enumerate(value) if c.lower() in alphabet and len(c.lower()) == 1]
        if at:
            mapped = _permute(key, tweak, [alphabet.index(value[i].lower()) for i in at], len(alphabet))
            for i, s in zip(at, mapped):
                out[i] = alphabet[s].upper() if value[i].isupper() else alphabet[s]
    return "".join(out)


def _walk(step: Callable[[str], str], value: str, valid: Callable[[str], bool]) -> str:
    """Repeat a permutation until its result is valid and not the original."""
    found = step(value)
    while found != value and not valid(found):
        found = step(found)
    return found


def _is_ip(value: str) -> bool:
    return all(int(part) < 256 and str(int(part)) == part for part in value.split("."))


def _checksum(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def name_surrogates(key: bytes, name: str, gender: str = "") -> list[str]:
    """The replacement of each word of a name; the small words of a surname stay."""
    *given, last = name.split(" ")
    return [g if g.islower() else _given_name(key, g, gender) for g in given] + [_surname(key, last)]


def surrogate(key: bytes, kind: str, value: str, gender: str = "") -> str:
    """The replacement of one detected value; ``gender`` is that of a name's title."""
    if kind == "ip":
        if not _is_ip(value):
            return encipher(key, kind, value)
        def step(v: str) -> str:
            raw = ipaddress.IPv4Address(v).packed
            return str(ipaddress.IPv4Address(bytes(_permute(key, kind, list(raw), 256))))
        return _walk(step, value, lambda v: v.split(".")[0] != "0")
    if kind == "email":
        # The reserved last label keeps a surrogate from reaching anyone.
        name, domain = value.rsplit("@", 1)
        labels, top = domain.rsplit(".", 1)
        return f"{encipher(key, 'email name', name)}@{encipher(key, 'email domain', labels)}.{top}.example"
    if kind == "phone":
        shown = re.match(r"\+\d{1,3}(?=\D)|\+\d|\(?00?|1(?=\D)|", value)[0]
        # A North American number is the same with and without its country code.
        country = "+1" if shown in ("", "1") else shown.lstrip("(")
        # Its area code and exchange start with 2 to 9.
        valid = re.compile(r"\D*[2-9]\d\d\D*[2-9]" if country == "+1" else "")
        return shown + _walk(lambda v: encipher(key, f"phone {country}", v), value[len(shown):], lambda v: bool(valid.match(v)))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        first = digits[0] + encipher(key, kind, digits[1:-1])
        last = next(str(d) for d in range(10) if _checksum(first + str(d)) == _checksum(digits))
        shown = iter(first + last)
        return re.sub(r"\d", lambda _: next(shown), value)
    if kind == "name":
        return " ".join(name_surrogates(key, value, gender))
    if re.fullmatch("[0-9a-f]+", value):
        return encipher(key, kind, value, HEX)
    return ("AKIA" if value.startswith("AKIA") else "") + encipher(key, kind, value.removeprefix("AKIA"))


def name_parts(name: str, replacements: list[str]) -> dict[str, str]:
    """The surrogate of each part of a name that may be mentioned alone."""
    return {
        old: new for old, new in zip(name.split(" "), replacements)
        if len(old) > 1 and not old.endswith(".") and not old.islower()
    }


def replace_all(key: bytes, pattern: re.Pattern, text: str) -> tuple[str, int]:
    """``text`` with every match replaced, and every other mention of a name
    that it matches; and the number of both."""
    found = list(pattern.finditer(text))
    replacements = []
    parts: dict[str, str] = {}
    for m in found:
        if m.lastgroup != "name":
            replacements.append(surrogate(key, m.lastgroup, m[0]))
            continue
        title = re.search(r"(\S+?)\.? $", text[max(0, m.start() - 12) : m.start()])
        new = name_surrogates(key, m[0], TITLES.get(title[1].lstrip("(\"'«„“"), "") if title else "")
        replacements.append(" ".join(new))
        parts = name_parts(m[0], new) | parts
    mention = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(parts, key=len, reverse=True)))})(?!\w)") if parts else None
    out, at, count = [], 0, len(found)
    for m, replacement in zip([*found, None], [*replacements, ""]):
        between = text[at : m.start() if m else len(text)]
        if mention:
            between, more = mention.subn(lambda n: parts[n[0]], between)
            count += more
        out += [between, replacement]
        at = m.end() if m else at
    return "".join(out), count


def replacer(key: bytes) -> Callable[[Column], Column]:
    """A column function giving ``text`` with surrogates and their number."""
    marks = {kind: re.compile(p) for kind, p in MARKS.items()}

    @F.pandas_udf("text string, replaced int")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        patterns: dict[tuple[str, ...], re.Pattern] = {}

        def swapped(text: str | None) -> tuple[str | None, int]:
            kinds = tuple(kind for kind, mark in marks.items() if text and mark.search(text))
            if text and "name" not in kinds and not _LISTED.isdisjoint(re.findall(r"\w+", text)):
                kinds += ("name",)
            if not kinds:
                return text, 0
            if kinds not in patterns:
                patterns[kinds] = _pattern(kinds)
            return replace_all(key, patterns[kinds], text)

        return pd.DataFrame([swapped(t) for t in texts], columns=["text", "replaced"])

    return replaced


def pseudonymize(docs: DataFrame, key: bytes = DEFAULT_KEY, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; all rows and columns stay.

    Null and empty texts stay as they are.  Time grows with the length of a
    text, also where it has no spaces.
    """
    return docs.withColumn(text_col, replacer(key)(F.col(text_col))["text"])


def with_lengths(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with ``length_col`` counting the characters of the text as it is."""
    kind = docs.schema[length_col].dataType if length_col in docs.columns else "long"
    return docs.withColumn(length_col, F.char_length(text_col).cast(kind))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text, replaced): every document with surrogates, and how many."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return docs.select("doc_id", replacer(DEFAULT_KEY)(F.col("text")).alias("r")).select("doc_id", "r.*")
