"""PII entity types with their regex patterns and validators."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. ``outline`` matches candidate spans, and ``check`` validates a span's checksum or ranges.

    ``standard`` is the regex for the standard format; a match that passes validation is reported regardless of
    context. ``lead`` is the character class that is repeated at the start of that regex.
    """

    name: str
    outline: re.Pattern
    check: Callable[[str], bool]
    standard: str | None = None
    lead: str | None = None

    def standard_spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the leftmost non-overlapping matches of the standard format, skipping those that fail validation."""
        if self.standard is None:
            return
        # If a match fails at the start of a run of `lead` characters, it fails throughout the run, so trying only
        # the start of each run keeps the search linear.
        match_pattern = re.compile(self.standard)
        search_pattern = (
            re.compile(f"(?<!{self.lead}){self.standard}")
            if self.lead
            else match_pattern
        )
        position = 0
        while match := match_pattern.match(text, position) or search_pattern.search(
            text, position
        ):
            position = match.end()
            if self.check(match[0]):
                yield match.span()


def extract_digits(span: str) -> str:
    """Return only the ASCII digits in a span."""
    return re.sub("[^0-9]", "", span)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN without spaces, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_email(span: str) -> bool:
    return (
        "@" in span or re.search(r"(\.|[\[(]dot[\])] ?)[^\W\d_]{2,}$", span) is not None
    )


def _is_ip(span: str) -> bool:
    if ":" not in span:
        octets = [octet.lstrip("0") or "0" for octet in span.split(".")]
        return len(octets) == 4 and all(
            len(octet) <= 3 and int(octet) <= 255 for octet in octets
        )
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return True


def _is_card(span: str) -> bool:
    digits = extract_digits(span)
    return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(span: str) -> bool:
    return 9 <= len(extract_digits(span)) <= 15


def _is_iban(span: str) -> bool:
    iban = span.replace(" ", "")
    return 15 <= len(iban) <= 34 and iban_remainder(iban) == 1


def _is_ssn(span: str) -> bool:
    return (
        re.fullmatch(r"(?!000|666|9)...[ -](?!00)..[ -](?!0000)....", span) is not None
    )


def _is_secret(span: str) -> bool:
    return len(span) >= 12 and len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", span)) >= 2


_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"

# This order breaks ties between spans with the same start offset.
ENTITY_TYPES = (
    EntityType(
        "email",
        re.compile(rf"\w[\w.%+-]*+{_AT}[\w-]++(?:{_DOT}[\w-]++)+"),
        _is_email,
        standard=r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lead="[A-Za-z0-9._%+-]",
    ),
    EntityType(
        "ip",
        re.compile(
            r"[0-9]+(?:\.[0-9]+){3}|[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"
        ),
        _is_ip,
        standard=r"[0-9]++(?:\.[0-9]++){3}",
        lead="[0-9]",
    ),
    EntityType(
        "card",
        re.compile(r"[0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{3,6}){2,4}"),
        _is_card,
        standard=r"[0-9](?:[ -]?[0-9])++",
    ),
    EntityType(
        "phone",
        re.compile(
            r"(?=.{8})(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,5}\) ?)?[0-9]+(?:[ ./-][0-9]{2,}){0,4}"
        ),
        _is_phone,
        standard=r"\+[0-9][ ().0-9-]+[0-9]",
    ),
    EntityType(
        "iban",
        re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"),
        _is_iban,
    ),
    EntityType("ssn", re.compile(r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"), _is_ssn),
    EntityType(
        "secret",
        re.compile(r"(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9][A-Za-z0-9_/+-]{6,}[A-Za-z0-9]"),
        _is_secret,
    ),
)
