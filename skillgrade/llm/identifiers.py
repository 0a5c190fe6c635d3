"""Detection of direct identifiers (PII) in text: email addresses, IPv4 addresses, card numbers and phone numbers.

Each kind is matched independently, left to right and without overlaps. A match that fails validation is dropped
and not retried with a shorter span. Every search runs in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator

from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def find_identifiers(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, normalized value) for each identifier, ordered by ``IDENTIFIER_KINDS``, then position."""
    min_start = 0
    for host in _MAIL_HOST.finditer(text):
        start = min_start + len(text[min_start : host.start()].rstrip(_MAILBOX_CHARS))
        min_start = host.start() + 1
        if start < host.start():
            min_start = host.end()
            yield "email", start, min_start, text[start:min_start].lower()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield "ip", *match.span(), ".".join(octets)
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span(), digits
    for match in _PHONE.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 8 <= len(digits) <= 15:
            yield "phone", *match.span(), f"+{digits}"


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
