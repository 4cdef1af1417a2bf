"""Regex patterns, name lists and alphabets used by `pii` to detect and replace personal data."""

from __future__ import annotations

from typing import NamedTuple


class EntityPattern(NamedTuple):
    """Regexes for an entity mention and its non-identifying prefix (`head`) and suffix (`tail`)."""

    pattern: str
    head: str = ""
    tail: str = ""


WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = r"(?::\p{XDigit}{1,4}+)"
# First group of global and local addresses. Other prefixes would also match source code identifiers.
_IPV6_NETWORK = r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)"
_HEX_BYTE = r"\p{XDigit}{2}"
_KEY_BLOCK_START = "BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
_KEY_BLOCK_END = "-----END"
_JWT_PREFIX = "eyJ"
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[oprsu]_|[ps]k[-_](?:live_|test_)?|xox[abps]-)"
_SECRET_LABEL = r"(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)[\"']? {0,3}[=:] {0,3}[\"']?"

# Order matters: a mention gets the first entity type whose pattern matches it in full.
ENTITY_PATTERNS = {
    "email": EntityPattern(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        tail=r"\.\p{L}+",
    ),
    "secret": EntityPattern(
        rf"{_SECRET_LABEL}(?:(?<=[\"'=])|(?=[\w+/.-]{{0,255}}\d))[\w+/-][\w+/.-]{{4,}}[\w+/-]"
        rf"|{_KEY_PREFIX}(?=[\w-]{{0,255}}[A-Z\d])[\w-]{{16,}}"
        rf"|{_JWT_PREFIX}[\w-]{{8,}}+(?:\.[\w-]{{8,}}+){{2}}"
        rf"|{_KEY_BLOCK_START}[\s\w+/=]{{16,}}+{_KEY_BLOCK_END}",
        head=f"(?:{_SECRET_LABEL})?(?:{_KEY_PREFIX}|{_JWT_PREFIX}|{_KEY_BLOCK_START})?",
        tail=_KEY_BLOCK_END,
    ),
    "iban": EntityPattern(r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d[A-Z\d]{0,2})?"),
    "ip_address": EntityPattern(rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    "ipv6_address": EntityPattern(
        rf"{_IPV6_NETWORK}(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}})",
        head=_IPV6_NETWORK,
    ),
    # The hyphenated form must contain a letter to avoid matching timestamps.
    "mac_address": EntityPattern(
        rf"{_HEX_BYTE}(?::{_HEX_BYTE}){{5}}"
        rf"|(?=[\d-]{{0,16}}[A-Fa-f]){_HEX_BYTE}(?:-{_HEX_BYTE}){{5}}"
    ),
    "card": EntityPattern(
        r"(?=\d)(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
    ),
    "social_security": EntityPattern(r"\d{3}-\d\d-\d{4}"),
    "phone": EntityPattern(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
        head=r"(?:\+[17]|\+\d\d)?",
    ),
}

# No mention starts with two plain words, so the lookahead skips the entity patterns for most text.
ANY_ENTITY_PATTERN = f"(?![A-Z]?+[a-z]++ [A-Za-z])(?:{'|'.join(spec.pattern for spec in ENTITY_PATTERNS.values())})"

# Honorifics that precede a name.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

# Common given names by script and gender. A name is replaced with another from the same list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima "
        "Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret "
        "Maria Marie Mary Monika Nicole Olivia Patricia Priya Sarah Sofia Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andrew Antonio Bob Carlos Charles Daniel David Francisco George Hans Henry Jacques "
        "James Javier John Joseph José Juan Klaus Louis Lukas Manuel Matthew Michael Miguel Oliver "
        "Paul Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Gendered name suffixes, preserved when the rest of the name is replaced.
NAME_ENDINGS = "a ová ska ski а ев ева ин ина ов ова ская ский ας ης ος ου".split()


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# A lowercase character's replacement comes from the first alphabet whose pattern it matches.
ALPHABETS = {
    r"\p{N}": _char_range("0", "9"),
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsHebrew}": _char_range("א", "י"),
    r"\p{IsArabic}": _char_range("ت", "غ"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsThai}": _char_range("ก", "ฮ"),
    r"\p{IsHiragana}": _char_range("か", "も"),
    r"\p{IsKatakana}": _char_range("カ", "モ"),
    r"\p{IsHan}": _char_range("一", "仿"),
    r"\p{IsHangul}": _char_range("가", "곿"),
    r"\p{L}": "bcdfghjklmnprstvwz",
}
