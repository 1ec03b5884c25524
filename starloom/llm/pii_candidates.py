"""Candidate span generation and feature extraction for PII detection.

Generators favour recall, and their spans may overlap. Every pattern runs in linear time, even on
very long runs of letters or digits.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "national_id", "iban")
_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 4

# Context keywords that indicate PII or non-PII numbers, in five languages.
_PII_KEYWORDS = frozenset(
    "account address amex call card carte cartão cell celular contact correo courriel cpf email "
    "fax handy host iban ip karte konto login mail mastercard mobile phone reach security sms ssn "
    "tarjeta tel telefon telefone telephone teléfono téléphone visa whatsapp write".split()
)
_NON_PII_KEYWORDS = frozenset(
    "amount barcode bestellung build chapter checksum commande date datum doi factura facture "
    "fecha invoice isbn model order part pedido population preis price prix rechnung release "
    "revision score section serial sku ticket timestamp total tracking version versión".split()
)
_UNITS = frozenset(
    "bytes dollars eur euros items kg km ms people points rows units usd views".split()
)

_DIGIT_RUN = regex.compile("[0-9]+")
_LETTER_RUN = regex.compile(r"\p{L}+")
_DATE = regex.compile(
    r"(19|20)\d\d[-./][01]\d[-./][0-3]\d\b|[0-3]\d[-./][0-3]\d[-./](19|20)\d\d\b"
)


def passes_luhn(value: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    digits = _digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if "0" <= char <= "9"]


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    return 12 <= len(_digits(value)) <= 19 and passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


class CandidateGenerator(NamedTuple):
    """A rule that generates candidates from the leftmost non-overlapping matches of a pattern.

    ``needles`` are prefilter substrings: texts containing none of them cannot match and are skipped.
    If the generator is ``conclusive``, matches that pass ``check`` are accepted without scoring.
    """

    kind: str
    needles: tuple[str, ...]
    pattern: regex.Pattern
    check: Callable[[str], bool] = bool
    conclusive: bool = False


def _make_generator(
    kind: str, substrings: str, pattern: str, *args, **kwargs
) -> CandidateGenerator:
    return CandidateGenerator(
        kind, tuple(substrings.split()), regex.compile(pattern), *args, **kwargs
    )


_ANY_DIGIT = "0 1 2 3 4 5 6 7 8 9"
_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_OBFUSCATED_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT )"
GENERATORS = (
    _make_generator(
        "email",
        "@",
        rf"{_EMAIL_LOCAL_PART}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        conclusive=True,
    ),
    _make_generator(
        "ip",
        _ANY_DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        conclusive=True,
    ),
    _make_generator(
        "card", _ANY_DIGIT, r"[0-9](?:[\x20-]?[0-9]){11,}", _is_card, conclusive=True
    ),
    _make_generator(
        "phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, conclusive=True
    ),
    _make_generator(
        "email",
        "[at] (at) [AT] (AT) dot DOT",
        rf"{_EMAIL_LOCAL_PART}(?: ?[\[(](?:at|AT)[\])] ?[\w-]++(?:(?:\.|{_OBFUSCATED_DOT})[\w-]++)+"
        rf"| (?:at|AT) [\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)+)",
        lambda value: bool(
            regex.search(r"(?i)\b(com|org|net|edu|gov|io|br|de|es|fr|uk)$", value)
        ),
    ),
    _make_generator(
        "ip",
        ":",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        lambda value: value.count("::") == 1 or value.count(":") == 7,
    ),
    _make_generator(
        "card",
        _ANY_DIGIT,
        r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
        passes_luhn,
    ),
    _make_generator(
        "phone",
        _ANY_DIGIT,
        r"(?=[0-9(+])(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-]?)"
        r"(?:[0-9]{3,5}[ .-]?[0-9]{3,4}|[0-9]{2}(?:[ .-][0-9]{2}){3})(?![0-9])",
        _is_phone,
    ),
    _make_generator(
        "national_id",
        "-",
        r"(?<![0-9])[0-9]{3}(?:-[0-9]{2}-[0-9]{4}|\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![0-9])",
    ),
    _make_generator(
        "iban",
        _ANY_DIGIT,
        r"(?<![A-Z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        lambda value: iban_remainder(value) == 1,
    ),
)
_PREFILTER_SUBSTRINGS = {
    substring for generator in GENERATORS for substring in generator.needles
}


class Candidate(NamedTuple):
    """A candidate span in code point offsets, with its generator index and validation result."""

    start: int
    end: int
    generator: int
    checked: bool

    @property
    def kind(self) -> str:
        """The PII kind that this candidate's generator detects."""
        return GENERATORS[self.generator].kind

    @property
    def certain(self) -> bool:
        """Whether the format alone identifies this candidate as PII."""
        return self.checked and GENERATORS[self.generator].conclusive


def generate_candidates(text: str) -> Iterator[Candidate]:
    """Yield the candidate spans found in ``text`` by all generators."""
    found_substrings = {
        substring for substring in _PREFILTER_SUBSTRINGS if substring in text
    }
    for index, generator in enumerate(GENERATORS):
        if not found_substrings.isdisjoint(generator.needles):
            for match in generator.pattern.finditer(text):
                yield Candidate(*match.span(), index, generator.check(match[0]))


def features(text: str, candidate: Candidate) -> list[float]:
    """Build a feature vector from a candidate's generator, validation result, format and context."""
    start, end = candidate.start, candidate.end
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    generator_one_hot = [
        candidate.generator == index for index in range(len(GENERATORS))
    ]
    span_features = [
        *_format_features(text[start:end]),
        *_context_features(before, after),
    ]
    return list(map(float, [*generator_one_hot, candidate.checked, *span_features]))


def _format_features(value: str) -> list[float]:
    digits = _digits(value)
    run_lengths = [len(run) for run in _DIGIT_RUN.findall(value)] or [0]
    return [
        len(value),
        len(digits),
        len(set(digits)),
        digits[0] if digits else -1,
        len(run_lengths),
        run_lengths[0],
        run_lengths[-1],
        min(run_lengths),
        max(run_lengths),
        *(value.count(char) for char in " -.:(+"),
        bool(_DATE.match(value)),
    ]


def _context_features(before: str, after: str) -> list[float]:
    preceding_words = _LETTER_RUN.findall(before.lower())[::-1][:_CONTEXT_WORDS]
    following_words = _LETTER_RUN.findall(after.lower())[:1]

    def keyword_distance(keywords: frozenset[str]) -> int:
        return next(
            (i for i, word in enumerate(preceding_words) if word in keywords),
            _CONTEXT_WORDS,
        )

    def continues_token(context: str) -> bool:
        return context[:1].isalnum() or (
            context[:1] in ".,-/_" and context[1:2].isdigit()
        )

    return [
        keyword_distance(_PII_KEYWORDS),
        keyword_distance(_NON_PII_KEYWORDS),
        keyword_distance(_PII_KEYWORDS) - keyword_distance(_NON_PII_KEYWORDS),
        not _UNITS.isdisjoint(following_words),
        before.endswith(tuple("#$€£")),
        continues_token(before[::-1]),
        continues_token(after),
    ]
