"""PII recognizers and their validators.

Input text is untrusted, so the patterns use possessive quantifiers and only start matching at the
beginning of a character run. They find the same spans as greedy quantifiers, but in linear time
and without recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    forall,
    length,
    lit,
    regexp_count,
    split,
    translate,
    when,
)

from gablemark.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod_11,
    passes_mod_97,
)


@dataclass(frozen=True)
class PiiRecognizer:
    """A regex ``pattern`` for candidate spans, a ``confirms`` validator and a base ``score``.

    Nearby ``context`` words raise the score. If ``certain`` is set, validated matches are reported
    regardless of score. ``marks`` is a prefilter in regex character class syntax: every match must
    contain at least one of its characters.
    """

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = False
    marks: str = "0-9"


def _is_ipv4(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(match: Column) -> Column:
    n_groups = regexp_count(match, lit("[^:]+"))
    n_double_colons = regexp_count(match, lit("(?=::)"))
    is_well_formed = ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(2, 7)
    )
    return is_well_formed & match.rlike("[0-9]")


def _is_card(match: Column) -> Column:
    return when(
        length(extract_digits(match)).between(14, 19),
        passes_luhn(extract_digits(match)),
    )


def _is_phone(match: Column) -> Column:
    return length(extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    compact = translate(match, " ", "")
    return length(compact).between(15, 34) & passes_mod_97(compact)


def _is_ssn(match: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


# Context words in English, German, French, Spanish and Chinese, as regex alternations.
_EMAIL_CONTEXT = "e-?mail|mailto|contact|kontakt|courriel|correo|邮箱"
_IP_CONTEXT = "ip|ipv[46]|host|server|serveur|servidor|client|login"
_CARD_CONTEXT = (
    "cards?|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta|卡号"
)
_PHONE_CONTEXT = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono|móvil|电话|手机"
_BANK_CONTEXT = "iban|bank|account|transfer|konto|banque|compte|banco|cuenta|账户"
_SSN_CONTEXT = "ssn|social security|taxpayer"
_RESIDENT_ID_CONTEXT = "id|identity|resident|身份证号?"

# Context words that suggest a nearby number is not PII.
NEGATIVE_CONTEXT = "order|invoice|tracking|serial|sku|isbn|version|build|release"

HIGH_CONFIDENCE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.8,
        _EMAIL_CONTEXT,
        certain=True,
        marks="@",
    ),
    PiiRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.6,
        _IP_CONTEXT,
        certain=True,
    ),
    PiiRecognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.7, _CARD_CONTEXT, certain=True
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        _PHONE_CONTEXT,
        certain=True,
    ),
)

RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    PiiRecognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}"
        r"(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){0,5}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)(?!\w)",
        _is_iban,
        0.9,
        _BANK_CONTEXT,
    ),
    PiiRecognizer(
        "resident_id",
        r"(?<!\w)[1-8][0-9]{5}(?:19|20)[0-9]{2}[01][0-9][0-3][0-9]{4}[0-9Xx](?!\w)",
        passes_mod_11,
        0.7,
        _RESIDENT_ID_CONTEXT,
    ),
    PiiRecognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.4,
        _SSN_CONTEXT,
    ),
    PiiRecognizer(
        "local_phone",
        r"(?<![\w+.)-])(?<![0-9)] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-]?)"
        r"[0-9]{3,4}[ .-]?[0-9]{4}(?!\w|[ .-][0-9])",
        _is_phone,
        0.3,
        _PHONE_CONTEXT,
    ),
    PiiRecognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        _is_ipv6,
        0.6,
        _IP_CONTEXT,
    ),
)
