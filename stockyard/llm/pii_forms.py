"""Name lists, replacement alphabets and regex patterns for each kind of PII entity.

Patterns use Java regex syntax and have no capturing groups.
"""

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Anna Barbara Camille Carmen Claudia Elena Elizabeth Emily Emma Fatima Isabel Jane Jennifer Jessica
        Julia Laura Linda Lucía Maria Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sophie Susan""",
    (
        "Latin",
        "male",
    ): """
        Ahmed Andreas Antonio Carlos Charles Daniel David François George Hans James Javier Jean John José Joseph
        Juan Klaus Manuel Mehmet Michael Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William""",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Евгений Иван Максим Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Άννα Βασιλική Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης",
}

# Honorifics that indicate a name follows.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra г-н г-жа господин госпожа".split()

# Surname suffixes that indicate gender and are therefore preserved.
SURNAME_ENDINGS = (
    "ova eva ov ev ski ska ова ева ина ская ов ев ин ский ος ου ης".split()
)


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each lowercase character class. The first matching class is used.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": _char_range("ب", "غ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsHiragana}": _char_range("か", "も"),
    r"\p{IsKatakana}": _char_range("カ", "モ"),
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHan}": _char_range("一", "仿"),
    r"\p{L}": "bcdfghklmnprstvz",
}

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
SURNAME_ENDING_PATTERN = f"(?:{'|'.join(SURNAME_ENDINGS)})?"

_UPPERCASE_LOOKAHEAD = r"(?=\p{Lu})"
_GIVEN_NAME_PATTERN = f"{_UPPERCASE_LOOKAHEAD}(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names.split())})"
_TITLE_PATTERN = rf"(?=[\p{{Lu}}г])(?:{'|'.join(TITLES)})\.? "
_SURNAME_FORM = [
    ("surname", r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}?(?:-\p{Lu}\p{Ll}{1,30}?)?"),
    (None, SURNAME_ENDING_PATTERN),
]
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_NAME_PATTERN = (
    r"(?i:api[_-]?key|access[_-]?key|secret(?:[_-]?key)?|token|passw(?:or)?d)"
)

# A form is a sequence of (entity kind, pattern) parts. The kind is None for parts that are left unchanged.
type Form = list[tuple[str | None, str]]

PII_FORMS: list[Form] = [
    [
        ("mailbox", r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+"),
        (None, "@"),
        ("domain", r"[\p{L}\p{N}][\p{L}\p{N}.-]{0,252}"),
        (None, r"\.\p{L}{2,24}"),
    ],
    [
        (None, rf"""{_SECRET_NAME_PATTERN}["']? ?[:=] ?["']?"""),
        ("secret", r"(?=[\w/+-]{0,63}\d)[\w/+-]{8,}+"),
    ],
    [(None, "(?:AKIA|ghp_|sk-|xox[bp]-)"), ("secret", r"[A-Za-z0-9]{16,}+")],
    [("ip", rf"(?=\d)(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)")],
    [("card", r"(?=\d)(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})")],
    [("ssn", r"\d{3}-\d{2}-\d{4}")],
    [
        (None, r"(?=[\d(+])(?:\+\d{1,3}[ .-]?)?"),
        ("phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"),
    ],
    [
        (None, r"\+(?:[17]|\d{3}(?=[ .-])|\d\d)[ .-]?"),
        ("phone", r"\(?\d(?:[ ().-]{0,2}\d){6,11}"),
    ],
    [
        (None, f"(?:{_TITLE_PATTERN}){{0,3}}+"),
        ("given_name", _GIVEN_NAME_PATTERN),
        (None, " "),
        *_SURNAME_FORM,
    ],
    [(None, f"(?:{_TITLE_PATTERN}){{1,3}}+"), *_SURNAME_FORM],
]

# A standalone given name or surname, treated as PII only if the same text also contains it in one of the forms above.
BARE_NAME_FORMS: list[Form] = [[("given_name", _GIVEN_NAME_PATTERN)], _SURNAME_FORM]
