"""PII candidate patterns and their regex, gazetteer and context labeling functions.

The patterns use possessive quantifiers and only start where a match is possible, so they run in
linear time and cannot overflow the stack on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from starkeep.llm.label_model import vote

Labeler = Callable[[Column], Column]

# Common English, German, French and Spanish given and family names, in that order.
GIVEN_NAMES = """
    James John Robert Michael William David Richard
    Mary Patricia Jennifer Linda Elizabeth Sarah Jane
    Hans Peter Klaus Jürgen Stefan Thomas Andreas Ursula Monika Petra Sabine Anna Julia
    Jean Pierre Michel Philippe Nicolas François Marie Nathalie Isabelle Sylvie Sophie Camille
    José Juan Antonio Manuel Carlos Luis Javier María Maria Carmen Laura Isabel Lucía
""".split()
FAMILY_NAMES = """
    Smith Johnson Williams Brown Jones Miller Davis Wilson Taylor Anderson
    Müller Schmidt Schneider Fischer Weber Meyer Wagner Becker Schulz Hoffmann
    Martin Bernard Dubois Durand Leroy Moreau Lefebvre Dupont
    García Garcia Rodríguez González Fernández López Martínez Sánchez Pérez
""".split()

MAIL_PROVIDERS = """
    gmail googlemail outlook hotmail live yahoo icloud aol proton gmx web orange
""".split()
ROLE_MAILBOXES = (
    "noreply no-reply info support sales admin webmaster postmaster".split()
)
STREET_TYPES = """
    Street St Road Rd Avenue Ave Lane Drive Boulevard Court Place Square Terrace
""".split()
# Credential prefixes of widely used services.
API_KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-".split()
)
# Card number prefixes for Visa, Mastercard, American Express, Discover and JCB.
CARD_ISSUER_PREFIXES = "4 5[1-5] 2[2-7] 3[47] 6011 65 35".split()
CALLING_CODES = "1 33 34 39 41 43 44 49 52 55 61 81 86 91".split()
TOLL_FREE_AREA_CODES = "800 833 844 855 866 877 888".split()
# Well-known sample Social Security numbers from advertisements and forms.
EXAMPLE_SSNS = "078-05-1120 219-09-9999 123-45-6789".split()

_EMAIL_KEYWORDS = "e-?mail mail contact write reach courriel correo".split()
_PHONE_KEYWORDS = (
    "phone tel telephone call mobile cell fax telefon téléphone teléfono".split()
)
_TITLES = "mrs? ms dr dear herr frau madame monsieur señora?".split()
_REFERENCE_KEYWORDS = (
    "order invoice isbn serial tracking part item ref reference version".split()
)


@dataclass(frozen=True)
class PiiDetector:
    """Candidate pattern and labeling functions for one `kind` of PII.

    Matches of `pattern` with at least `min_length` characters are candidates. `regex` and
    `gazetteer` vote on the match, and `context` votes on the preceding text. `needs` is a prefilter
    regex: `pattern` only runs on texts that match it. If `is_base` is set, a positive `regex` vote
    always marks the match as PII, regardless of the learned model.
    """

    kind: str
    pattern: str
    regex: Labeler
    gazetteer: Labeler
    context: Labeler
    needs: str = "[0-9]"
    min_length: int = 1
    is_base: bool = False


def _regex_alternation(alternatives: list[str]) -> str:
    return f"(?:{'|'.join(alternatives)})"


def _regex_labeler(yes: str | None = None, no: str | None = None) -> Labeler:
    return lambda text: vote(
        text.rlike(yes) if yes else None, text.rlike(no) if no else None
    )


def _binary_labeler(predicate: Callable[[Column], Column]) -> Labeler:
    """Return a labeler that votes according to `predicate` and never abstains."""
    return lambda text: vote(lit(True), ~predicate(text))


def _required_pattern_labeler(pattern: str) -> Labeler:
    return _binary_labeler(lambda text: text.rlike(pattern))


def _keyword_labeler(
    yes: list[str], no: list[str], then: str = r"(?!\p{L})"
) -> Labeler:
    return _regex_labeler(
        *(
            rf"(?iu)(?<!\p{{L}}){_regex_alternation(keywords)}{then}"
            for keywords in (yes, no)
        )
    )


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def _is_card_number(text: Column) -> Column:
    def luhn_value(digit: Column, i: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(i % 2 == 1, doubled).otherwise(digit).cast("int")

    values = transform(split(reverse(_extract_digits(text)), ""), luhn_value)
    checksum = aggregate(values, lit(0), lambda acc, x: acc + x)
    return length(_extract_digits(text)).between(13, 19) & (checksum % 10 == 0)


def _is_ip_address(text: Column) -> Column:
    octet_pattern = "^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(text, r"\."), lambda octet: octet.rlike(octet_pattern))


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_SPELLED_AT = r"[\[(]at[\])]"
_SPELLED_DOT = r"[\[(]dot[\])]"
_EMAIL_GAZETTEER_LABELER = _regex_labeler(
    rf"(?i)[@\]) ]{_regex_alternation(MAIL_PROVIDERS)}\b",
    rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}\b",
)
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

DETECTORS = (
    PiiDetector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        regex=_regex_labeler("@"),
        gazetteer=_EMAIL_GAZETTEER_LABELER,
        context=_keyword_labeler(_EMAIL_KEYWORDS, ["ssh", "git", "scp"]),
        needs="@",
        is_base=True,
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        regex=_binary_labeler(_is_ip_address),
        gazetteer=_regex_labeler(no=r"^(?:0|10|127|192\.168|255)\."),
        context=_keyword_labeler(
            ["ip", "address", "host", "client", "server"],
            ["version", "release", "section"],
        ),
        is_base=True,
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        regex=_binary_labeler(_is_card_number),
        gazetteer=_required_pattern_labeler(
            f"^{_regex_alternation(CARD_ISSUER_PREFIXES)}"
        ),
        context=_keyword_labeler(
            ["card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"],
            _REFERENCE_KEYWORDS,
        ),
        min_length=13,
        is_base=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        regex=_binary_labeler(
            lambda text: length(_extract_digits(text)).between(9, 15)
        ),
        gazetteer=_regex_labeler(rf"^\+{_regex_alternation(CALLING_CODES)}"),
        context=_keyword_labeler(_PHONE_KEYWORDS, ["utc", "gmt", "total"]),
        min_length=8,
        is_base=True,
    ),
    PiiDetector(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++ ?{_SPELLED_AT} ?"
        rf"[\w-]++(?:(?:\.| ?{_SPELLED_DOT} ?)[\w-]++)++",
        regex=_regex_labeler(r"[.\]) ][A-Za-z]{2,6}$"),
        gazetteer=_EMAIL_GAZETTEER_LABELER,
        context=_keyword_labeler(_EMAIL_KEYWORDS, ["format", "example"]),
        needs=_SPELLED_AT,
    ),
    PiiDetector(
        "phone",
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        regex=_regex_labeler(r"^\(|^[0-9]{3}-[0-9]{3}-", r"^\(?[01]"),
        gazetteer=_regex_labeler(no=rf"^\(?{_regex_alternation(TOLL_FREE_AREA_CODES)}"),
        context=_keyword_labeler(_PHONE_KEYWORDS, _REFERENCE_KEYWORDS),
    ),
    PiiDetector(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        regex=_required_pattern_labeler("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        gazetteer=_regex_labeler(no=_regex_alternation(EXAMPLE_SSNS)),
        context=_keyword_labeler(
            ["ssn", "social security", "taxpayer"], _REFERENCE_KEYWORDS
        ),
    ),
    PiiDetector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        regex=_regex_labeler(
            r"^(?=.*[a-z][A-Z])(?=.*[0-9][A-Za-z])\w{32,}$", r"^[A-Za-z_-]*+[0-9_-]*+$"
        ),
        gazetteer=_regex_labeler(f"^{_regex_alternation(API_KEY_PREFIXES)}"),
        context=_keyword_labeler(
            ["token", "key", "apikey", "secret", "password", "bearer"],
            ["commit", "sha", "md5", "hash", "checksum", "digest", "uuid"],
        ),
    ),
    PiiDetector(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        regex=_regex_labeler(no=r"^(?:0|(?:19|20)[0-9]{2} )"),
        gazetteer=_required_pattern_labeler(rf" {_regex_alternation(STREET_TYPES)}\b"),
        context=_keyword_labeler(
            ["lives?", "living", "resides?", "address", "ship", "deliver"],
            ["copyright", "page"],
        ),
    ),
    PiiDetector(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++ {_CAPITALISED_WORD_PATTERN}(?! {_CAPITALISED_WORD_PATTERN})",
        regex=_regex_labeler(no=r"(?:tion|ment|ity|ense|ence|ware)\b"),
        gazetteer=_required_pattern_labeler(
            f"^{_regex_alternation(GIVEN_NAMES)} | {_regex_alternation(FAMILY_NAMES)}$"
        ),
        context=_keyword_labeler(
            [*_TITLES, "name is", "signed"], ["the", "in"], then=r"\W{1,3}$"
        ),
        needs=" ",
    ),
)

PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
BASE_PII_KINDS = tuple(detector.kind for detector in DETECTORS if detector.is_base)
