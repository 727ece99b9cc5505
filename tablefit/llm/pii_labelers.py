"""PII detector definitions and the labeling functions (labelers) that vote on their matches.

A labeler votes 1 for PII, -1 for non-PII, and 0 to abstain. All patterns are possessive or
bounded, so that they run in linear time and constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    right,
    split,
    transform,
    when,
)

LABELERS = ("format", "gazetteer", "context", "boundary")
CONTEXT_CHARS = 40

# Gazetteers: common given names, email domains, street types, months, and access key prefixes.
GIVEN_NAMES = (
    "Alice|Ana|Andreas|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily"
    "|Emma|Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|John|José|Juan|Julia|Klaus|Laura|Linda"
    "|Luis|Maria|Marie|Mary|Michael|Monika|Nicolas|Patricia|Paul|Peter|Pierre|Richard|Robert|Sarah"
    "|Sophie|Stefan|Susan|Thomas|William"
)
MAIL_DOMAINS = "com|de|edu|es|eu|fr|gov|info|io|net|org|uk"
STREET_TYPES = (
    "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|Square|St|Street|Way"
)
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
KEY_PREFIXES = "AKIA|AIza|ASIA|gh[opsu]_|sk[-_]|xox[abp]-"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
# Context keywords that indicate a non-personal identifier.
IMPERSONAL_CUES = (
    "build|checksum|commit|digest|hash|invoice|isbn|md5|model|order|part|published|ref|release|serial"
    "|sha1|sha256|sku|ticket|tracking|updated|version"
)

_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_OBFUSCATED_AT_PATTERN = r"(?: at | ?[\[(]at[\])] ?)"
_OBFUSCATED_DOT_PATTERN = r"(?: dot | ?[\[(]dot[\])] ?)"


@dataclass(frozen=True)
class PiiDetector:
    """The candidate pattern and labeling rules for one `kind` of PII.

    `well_formed` returns true or false when the format is conclusive, and null otherwise. If the
    detector is `certain`, that check overrides the classifier's prediction.
    `needs` is a cheap prefilter regex that must match any text containing a candidate.
    """

    kind: str
    pattern: str
    needs: str
    well_formed: Callable[[Column], Column]
    gazetteer: str
    cues: str
    certain: bool = False

    def votes(self, found: Column, before: Column, after: Column) -> list[Column]:
        """Return one vote per labeler for the matched text `found`, given its surrounding context."""
        prefix = lower(right(before, lit(CONTEXT_CHARS)))

        def is_preceded_by(cues: str) -> Column:
            return prefix.rlike(
                rf"(?<!\p{{L}})(?:{cues})(?: (?:address|at|is|me|no|number|on|us))*\W*$"
            )

        inside_token = prefix.rlike(r"(?:[\p{L}\d_/]|\d[.-])\z") | after.rlike(
            r"^(?:[\p{L}\d_/]|[.-]\d)"
        )
        return [
            coalesce(2 * self.well_formed(found).cast("int") - 1, lit(0)),
            found.rlike(self.gazetteer).cast("int"),
            when(is_preceded_by(self.cues), 1)
            .when(is_preceded_by(IMPERSONAL_CUES), -1)
            .otherwise(0),
            -inside_token.cast("int"),
        ]


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]+", "")


def _is_valid_ipv4(found: Column) -> Column:
    """Check that all four octets are at most 255, ignoring leading zeros."""
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return found.rlike("^" + r"\.".join([f"(?>{octet}(?![0-9]))"] * 4) + "$")


def _is_valid_card_number(found: Column) -> Column:
    """Check that the number has 16 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.try_cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    digits = _extract_digits(found)
    total = aggregate(
        transform(split(reverse(digits), ""), luhn_term), lit(0), lambda acc, x: acc + x
    )
    return length(digits).between(16, 19) & (total % 10 == 0)


def _is_valid_iban(found: Column) -> Column:
    """Check that the IBAN equals 1 mod 97 after moving its first four characters to the end."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).try_cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(found, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _make_regex_validator(
    good: str = "(?!)", bad: str = "(?!)"
) -> Callable[[Column], Column]:
    return lambda found: when(found.rlike(bad), False).when(found.rlike(good), True)


_MAIL_CUES = "contact|e-?mail|mail|mailto|reach|write to"
_PHONE_CUES = (
    "call|cell|contact|fax|mobile|phone|reach|tel|telefon|teléfono|telephone|téléphone"
)

DETECTORS = (
    PiiDetector(
        "email",
        # Only match at the start of a run of local-part characters or at the end of the previous match.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        well_formed=lambda found: lit(True),
        gazetteer=rf"(?i)\.(?:{MAIL_DOMAINS})$",
        cues=_MAIL_CUES,
        certain=True,
    ),
    PiiDetector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="[0-9]",
        well_formed=_is_valid_ipv4,
        gazetteer=r"^(?:10|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\.",
        cues="client|from|host|ip|server",
        certain=True,
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?+[0-9])++",
        needs="[0-9]",
        well_formed=_is_valid_card_number,
        gazetteer=r"^(?=(?:[0-9][ -]?){15,19}$)(?:3[47]|4|5[1-5]|6011)",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        certain=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="[+]",
        well_formed=lambda found: length(_extract_digits(found)).between(8, 15),
        gazetteer=r"^\+(?:1|3[1-49]|4[1349]|5[25]|61|8[16]|91)",
        cues=_PHONE_CUES,
        certain=True,
    ),
    PiiDetector(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]++{_OBFUSCATED_AT_PATTERN}[a-z0-9-]++(?:{_OBFUSCATED_DOT_PATTERN}[a-z0-9-]++)++",
        needs=r"(?i)dot[\]) ]",
        well_formed=_make_regex_validator(good=r"[\[(]"),
        gazetteer=rf"(?i)\W(?:{MAIL_DOMAINS})$",
        cues=_MAIL_CUES,
    ),
    PiiDetector(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        needs="[0-9]",
        well_formed=_make_regex_validator(good=r"^(?:\([2-9]|[2-9]..-...-)"),
        gazetteer=r"^\(?(?:202|206|212|213|305|312|404|415|617|702|713|718)",
        cues=_PHONE_CUES,
    ),
    PiiDetector(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        needs="[0-9]",
        well_formed=_make_regex_validator(good=".", bad="^(?:000|666|9)|-00-|0000$"),
        gazetteer="(?!)",
        cues="social security|ssn|tax id",
    ),
    PiiDetector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        needs="[0-9]",
        well_formed=_is_valid_iban,
        gazetteer=f"^(?:{IBAN_COUNTRIES})",
        cues="account|compte|cuenta|iban|konto",
    ),
    PiiDetector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        needs="[0-9]",
        well_formed=_make_regex_validator(
            bad=r"^[0-9_-]++$|^[a-z]++[_-][a-z]++[_-][a-z]++[_-]"
        ),
        gazetteer=f"^(?:{KEY_PREFIXES})",
        cues="apikey|bearer|key|passwd|password|secret|token",
    ),
    PiiDetector(
        "birthday",
        rf"\b(?:[0-9]{{1,4}}[./-][0-9]{{1,2}}[./-]|(?:[0-9]{{1,2}} )?(?:{MONTHS})[a-z]*+ (?:[0-9]{{1,2}}, )?)"
        r"[0-9]{2,4}\b",
        needs="[0-9]",
        well_formed=_make_regex_validator(),
        gazetteer="(?!)",
        cues="birth|birthday|born|dob|geboren am|née? le",
    ),
    PiiDetector(
        "address",
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}} (?:{STREET_TYPES})\b",
        needs="[0-9]",
        well_formed=_make_regex_validator(),
        gazetteer=f"(?:{STREET_TYPES})$",
        cues="address|lives|resides|ship to",
    ),
    PiiDetector(
        "name",
        rf"{_CAPITALISED_WORD_PATTERN}(?<!\b(?:Dear|Dr|Mr|Mrs|Ms)) (?!(?:{GIVEN_NAMES}) \p{{Lu}}|(?:Dr|Mrs?|Ms)\b)"
        + _CAPITALISED_WORD_PATTERN,
        needs=".",
        well_formed=_make_regex_validator(bad=r"^(\S++) \1$"),
        gazetteer=f"^(?:{GIVEN_NAMES}) ",
        cues="dear|dr|frau|herr|mme|mr|mrs|ms|name|prof|regards|signed|sincerely|sr|sra",
    ),
)
