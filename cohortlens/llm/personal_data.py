"""Personal data in texts: e-mail and IP addresses, card, phone, bank account and id numbers.

Regular expressions propose spans. Validators confirm them: the Luhn sum for card numbers, the
remainder modulo 97 for international bank account numbers (IBAN), ranges for IP addresses. Words
near a span then raise or lower its score. Addresses, cards and ``+`` phone numbers that pass their
validator are always kept; kinds with a weak form of their own (national phone numbers, social
security numbers) need a supporting word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "ssn")
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5

_BEFORE_AT = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where a run of digits does: the run is always taken whole.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Characters of an account number by country. Without them, a word after the number could count as its end.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

# Words that speak for a kind, and words that speak against any.
SUPPORT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|visa|credit|debit|payment", re.I),
    "phone": re.compile(r"phone|call|tel\b|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
    "local_phone": re.compile(r"phone|call|tel\b|mobile|fax", re.I),
    "ssn": re.compile(r"\bssn\b|social security", re.I),
}
AGAINST = re.compile(r"version|example only|isbn|order no|invoice no", re.I)
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.4, "ssn": 0.4}
ALWAYS = frozenset(("email", "ip", "card", "phone"))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number's check digits fit."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their ``@`` so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _BEFORE_AT:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers from left to right, each as long as its country's are.

    A number of another country may end after any of its groups, the longest that fits counts.
    """
    m = _IBAN.search(text)
    while m:
        start, end = m.span()
        ends = [k for k in range(end, start + 11, -1) if k == end or text[k] == " "]
        length = IBAN_LENGTHS.get(text[start : start + 2])
        compact = {k: text[start:k].replace(" ", "") for k in ends}
        fits = [k for k in ends if length in (None, len(compact[k])) and mod97(compact[k])]
        if fits:
            yield start, fits[0]
        # Without a number here, one may still begin within what looked like it.
        m = _IBAN.search(text, fits[0] if fits else start + 4)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind, each kind from left to right."""
    for start, end in _emails(text):
        yield "email", start, end
    if not _HAS_DIGITS.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for kind, form in (("local_phone", _LOCAL_PHONE), ("ssn", _SSN)):
        for m in form.finditer(text):
            yield kind, *m.span()


_HAS_DIGITS = re.compile(r"[0-9][0-9\x20().-]*[0-9]")


def personal_data(text: str | None) -> list[dict]:
    """Spans in one text, by kind and then by start, in characters; ``end`` is exclusive."""
    found, phones = [], []
    for kind, start, end in _proposed(text or ""):
        if kind == "phone":
            phones.append((start, end))
        if kind == "local_phone" and any(a < end and start < b for a, b in phones):
            continue
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = BASE_SCORE[kind] + 0.2 * bool(SUPPORT[kind].search(near)) - 0.2 * bool(AGAINST.search(near))
        if kind in ALWAYS or score >= LEAST_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": round(min(1.0, score), 2)})
    return found


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its ``spans`` of personal data.

    Null and empty texts have no spans. Rows are judged one by one, so repeated rows and null ids
    each keep their own result; other columns are not read.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            spans = pa.array((personal_data(t.as_py()) for t in batch.column(1)), kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["doc_id", "spans"])

    return docs.select(doc_id, text).mapInArrow(scan, f"doc_id {id_type}, spans {SPANS}")
