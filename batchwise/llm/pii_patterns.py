"""Personal data that fixed patterns state exactly: emails, IPs, cards, phones."""

from __future__ import annotations

import re

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

# All matches but emails lie inside runs of these characters.
_NUMERIC = re.compile(r"[0-9+][0-9 ().+-]{4,}")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run matches from its first digit or not at all, so later starts are
# not tried: a long run of digits then takes linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of the others."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """Found from each '@': the local part reaches as far left as it can."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append(("email", start, domain.end()))
            done = domain.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", max(done, at + 1))
    return out


def _ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-20:]) <= 255 for p in text.split("."))


def _card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and luhn(digits)


def _phone(text: str) -> bool:
    return 8 <= sum("0" <= c <= "9" for c in text) <= 15


CHECKS = {"ip": _ip, "card": _card, "phone": _phone}


def pattern_spans(text: str) -> list[Span]:
    """Leftmost spans of each kind, in the order of ``KINDS`` and then by start.

    Spans of one kind don't overlap. A match that fails its kind's check is
    dropped and not tried again in part.
    """
    out = _emails(text) if "@" in text else []
    runs = [(m.start(), m.group()) for m in _NUMERIC.finditer(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        check = CHECKS[kind]
        for at, run in runs:
            out += [(kind, at + m.start(), at + m.end()) for m in pattern.finditer(run) if check(m.group())]
    return out
