"""Personal data in texts: anchors found in one pass, boundaries found by local parsers.

An Aho-Corasick automaton finds the characters and cues that personal data
cannot do without: at-signs, digits, a plus before a digit, schemes, and words
that announce an identifier. From each anchor a small parser expands to the
boundaries of an address or number and validates it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "account", "url")
BASE_KINDS = KINDS[:4]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What follows any cue: an assignment and a value of 8 characters or more, which has to hold a digit.
VALUE = re.compile(r"""["']?[\x20]?(?:[:=#]|no\.?|number)[\x20]?["']?([A-Za-z0-9][A-Za-z0-9_+/.-]{6,}[A-Za-z0-9])""")
# What may stand between a cue and a number whose form is known: a space is enough.
LEAD = r"""(?![A-Za-z0-9])["']?[\x20]?(?:(?:no\.?|number|is)(?![A-Za-z]))?[\x20]?[:=#]?[\x20]?["']?"""
IBAN = re.compile(LEAD + r"([A-Za-z]{2}[0-9]{2}(?:[\x20-]?[A-Za-z0-9]{4}){2,7}(?:[\x20-]?[A-Za-z0-9]{1,3})?)(?![A-Za-z0-9])", re.I | re.A)
NUMBERS = {
    "account": re.compile(LEAD + r"([0-9](?:[\x20-]?[0-9]){7,})(?![A-Za-z0-9])", re.I | re.A),
    "passport": re.compile(LEAD + r"((?=[A-Za-z]*[0-9])[A-Za-z0-9]{6,9}|[A-Za-z]{1,2}[\x20][0-9]{6,8})(?![A-Za-z0-9])", re.I | re.A),
    "ssn": re.compile(LEAD + r"([0-9]{3}([\x20-]?)[0-9]{2}\2[0-9]{4})(?![A-Za-z0-9])", re.I | re.A),
}
# A secret in quotes is all that stands between them.
QUOTED = re.compile(r"""["']?[\x20]?[:=][\x20]?(?:"([^"\n]+)"|'([^'\n]+)')""")
# User name and password, or a user's own mail address, inside a link.
USER_INFO = re.compile(r"://([^\s/?#@\"'<>]+@[^\s\"'<>]+)")
# Words that announce an account, identity number or secret.
CUES = ("account", "api_key", "apikey", "iban", "passport", "password", "secret", "ssn", "token")


def anchors() -> ahocorasick.Automaton:
    """The automaton; the value of an anchor is the kind of parser to start and the anchor's length."""
    found = ahocorasick.Automaton()
    found.add_word("@", ("@", 1))
    found.add_word("://", (":", 3))
    for digit in "0123456789":
        found.add_word(digit, ("0", 1))
        found.add_word(f"+{digit}", ("+", 2))
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(form, (cue, len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_end(text: str, start: int, end: int) -> int:
    """Where the longest valid IBAN at ``start`` ends, or 0; words after it may have been taken for groups."""
    while end - start >= 15:
        number = text[start:end].replace(" ", "").replace("-", "")
        if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            return end
        end = max(text.rfind(" ", start, end), text.rfind("-", start, end))
    return 0


def announced(text: str, cue: str, at: int) -> tuple[int, int] | None:
    """Start and end of the account, identity number or secret that ``cue``, which ends at ``at``, announces."""
    spans = []
    if (m := VALUE.match(text, at)) and any(c.isdigit() for c in m[1]):
        spans.append(m.span(1))
    if cue in ("account", "iban") and (m := IBAN.match(text, at)) and (end := iban_end(text, *m.span(1))):
        return m.start(1), end
    if cue in NUMBERS:
        if m := NUMBERS[cue].match(text, at):
            spans.append(m.span(1))
    elif cue != "iban" and (m := QUOTED.match(text, at)):
        # Only a password is one without a digit: the other words also introduce quoted prose.
        if cue == "password" or any(c.isdigit() for c in m[m.lastindex]):
            spans.append(m.span(m.lastindex))
    return max(spans, key=lambda span: span[1], default=None)


def personal_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all personal data, in code points, by kind and start.

    Matches of one kind do not overlap. A match that fails validation is passed
    over as a whole.
    """
    spans = []
    email = ip = card = phone = account = url = 0  # where the search for each kind goes on
    for last, (what, length) in automaton.iter(text):
        at = last - length + 1
        if what == "0":
            if at >= ip:
                if m := IP.match(text, at):
                    ip = m.end()
                    if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
                        spans.append((1, at, ip))
                else:
                    ip = DIGITS.match(text, at).end()
            if at >= card and (m := CARD.match(text, at)):
                card = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((2, at, card))
        elif what == "@":
            start = at
            while start > email and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                email = m.end()
                spans.append((0, start, email))
        elif what == "+":
            if at >= phone and (m := PHONE.match(text, at)):
                phone = m.end()
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans.append((3, at, phone))
        elif what == ":":
            if at >= url and (m := USER_INFO.match(text, at)):
                url = m.end()
                spans.append((5, m.start(1), url))
        elif last + 1 > account and (span := announced(text, what, last + 1)):
            account = span[1]
            spans.append((4, *span))
    return sorted(spans)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns per row: the id, the number of spans of each kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``, ``n_account``, ``n_url``), ``spans`` as
    ``kind:start:end`` joined by commas, and ``base_sha256``, the SHA-256 of the
    same for the first four kinds alone. Offsets count code points and the end
    is exclusive. Null and empty texts have no spans.
    """
    names = [id_column, *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = anchors()
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                spans = personal_spans(text, automaton) if text else []
                counts = [0] * len(KINDS)
                for kind, _, _ in spans:
                    counts[kind] += 1
                base = written([s for s in spans if s[0] < len(BASE_KINDS)])
                rows.append((key, *counts, hashlib.sha256(base.encode()).hexdigest(), written(spans)))
            yield pd.DataFrame(rows, columns=names).astype({id_column: "Int64"})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(find, f"`{id_column}` long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")
