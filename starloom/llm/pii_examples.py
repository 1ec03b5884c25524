"""Synthetic labelled sentences for training the PII detector when no annotated data is available.

All values are randomly generated, not taken from real people. Half of the sentences contain PII,
with or without a preceding context keyword. The rest are hard negatives that resemble PII, such as
order numbers, dates, amounts and version numbers.
"""

from collections.abc import Iterator
from random import Random

from starloom.llm.pii_candidates import iban_remainder, passes_luhn

Example = tuple[str, list[tuple[int, int, str]]]

# Template placeholders: # is a digit, % a digit from 2 to 9, ? a hexadecimal digit and * a word.
_PHONE_TEMPLATES = (
    "(%##) ###-####",
    "%##-###-####",
    "%##.###.####",
    "%## ### ####",
    "0%# ########",
    "0%##/#######",
    "0% ## ## ## ##",
    "(%#) 9####-####",
    "+1 (###) ###-####",
    "+%# ## #### ####",
    "+%###########",
)
_CARD_TEMPLATES = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "3### ###### #####",
)
_EMAIL_TEMPLATES = (
    "*.*@*.example",
    "* at * dot com",
    "* [at] * [dot] org",
    "*(at)*.net",
    "* AT * DOT de",
)
_IP_TEMPLATES = (
    "1#.1##.%#.#",
    "2001:db8:????::????",
    "fe80::???:????:????",
    "2001:db8" + ":????" * 6,
)
_PII_TEMPLATES = (
    (
        "phone",
        _PHONE_TEMPLATES,
        ("", "", "call ", "phone: ", "Tel. ", "reach me on ", "Telefon ", "fax "),
    ),
    (
        "phone",
        ("%#########", "0%########"),
        ("call ", "phone number ", "mobile: ", "celular "),
    ),
    (
        "card",
        _CARD_TEMPLATES,
        ("", "", "card ", "visa ", "credit card number: ", "tarjeta ", "carte "),
    ),
    ("email", _EMAIL_TEMPLATES, ("", "", "write to ", "email: ", "contact ")),
    ("ip", _IP_TEMPLATES, ("", "", "host ", "IP address ", "login from ")),
    (
        "national_id",
        ("###-##-####", "###.###.###-##"),
        ("", "SSN ", "CPF: ", "social security "),
    ),
    (
        "iban",
        ("DE00 #### #### #### #### ##", "ES00####################"),
        ("", "IBAN ", "Konto "),
    ),
)
_NON_PII_ID_PREFIXES = (
    "order ",
    "order number ",
    "invoice no. ",
    "tracking ",
    "serial: ",
    "SKU ",
    "ticket #",
    "#",
    "part ",
    "pedido ",
    "Rechnung ",
    "commande ",
    "barcode ",
    "checksum ",
    "model ",
)
_NON_PII_TEMPLATES = (
    (
        (*_CARD_TEMPLATES, *_PHONE_TEMPLATES[1:6], "###-##-####", "##########"),
        _NON_PII_ID_PREFIXES,
        ("",),
    ),
    (
        ("##########", "%#######", "%########", "1############"),
        ("", "", "timestamp "),
        ("",),
    ),
    (("978-#-###-#####-#", "978##########"), ("", "ISBN "), ("",)),
    (
        (
            "20##-0%-1#",
            "1#.0%.20##",
            "20##-0%-2# 1#:##:##",
            "19##-20##",
            "19## 19## 20## 20##",
        ),
        ("", "date: "),
        ("",),
    ),
    (
        ("%# ### ###", "%##.###.###", "%#########", "%## ### ### ###"),
        ("", "total ", "$"),
        ("", " dollars", " people", " bytes"),
    ),
    (("#.#.%###.%###", "1#.0.%####.#"), ("", "version ", "build "), ("",)),
    (("################", "##########"), ("0.", "3.", "f", "x"), ("", "e")),
    (
        (
            "0000000000000001",
            "1000000000000000",
            "1# 2# 3# 4# 5# 6# 7#",
            "+%.##",
            "+%#-%#",
        ),
        ("",),
        ("",),
    ),
    (
        ("look at the dot *", "* at * dot *", "AB## #### #### ####", "1#:##:##"),
        ("",),
        ("",),
    ),
)
_FILLER = (
    "the and with from about today please thanks later again here there yesterday office team note "
    "und der mit avec pour une para con los this that was our new"
).split()


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield ``(text, spans)`` examples, where each PII span is ``(start, end, kind)``."""
    rng = Random(seed)
    for _ in range(count):
        if rng.random() < 0.5:
            kind, templates, prefixes = rng.choice(_PII_TEMPLATES)
            value = _generate_pii_value(rng, kind, rng.choice(templates))
            suffix = ""
        else:
            templates, prefixes, suffixes = rng.choice(_NON_PII_TEMPLATES)
            kind = None
            value = _fill_template(rng, rng.choice(templates))
            suffix = rng.choice(suffixes)
        left_context = _fill_template(rng, "* " * rng.randrange(6)) + rng.choice(
            prefixes
        )
        right_context = suffix + _fill_template(
            rng, rng.choice(("", ".", ", * *", " * * *", "\n*", "! *"))
        )
        spans = (
            [(len(left_context), len(left_context) + len(value), kind)] if kind else []
        )
        yield left_context + value + right_context, spans


def _generate_pii_value(rng: Random, kind: str, template: str) -> str:
    value = _fill_template(rng, template)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    # Fix the Luhn check digit only half the time: a mistyped number still leaks most of a real one.
    if kind == "card" and rng.random() < 0.5:
        return next(filter(passes_luhn, (value[:-1] + digit for digit in "0123456789")))
    return value


def _fill_template(rng: Random, template: str) -> str:
    choices = {
        "#": "0123456789",
        "%": "23456789",
        "?": "0123456789abcdef",
        "*": _FILLER,
    }
    return "".join(rng.choice(choices.get(char, char)) for char in template)
