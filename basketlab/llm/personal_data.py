r"""Personal data: patterns propose spans, checksums confirm them, context adjusts their score.

Kinds and what confirms them:

* ``email`` - the pattern itself;
* ``ip`` - four numbers of at most 255;
* ``card`` - 12 to 19 digits that pass the Luhn check;
* ``phone`` - an international number of 9 to 15 digits;
* ``iban`` - a bank account number of its country's length whose remainder modulo 97 is 1;
* ``ssn`` - a 3-2-4 digit number. It has no checksum, so words such as "social
  security" must stand near it.

Matches of a kind run from left to right and never overlap; one that fails its
check is dropped and the search goes on behind it, for ``iban`` behind its first four
characters, as the pattern also takes in capital words and numbers that follow. The first four kinds are kept
whatever their score; the others need ``MIN_SCORE``.

Only texts that can hold a span (an at sign, a plus sign or enough digits) are
looked at with patterns at all, which is decided for many texts at once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.tables import any_columns
from basketlab.llm.textbatch import Slice, map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("iban", "ssn")
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

#: Score of a confirmed span without context, and words that raise it when they stand near.
_SCORES = {
    "email": (0.9, ("mail", "contact", "write to")),
    "ip": (0.6, ("ip", "address", "host", "server", "login")),
    "card": (0.7, ("card", "visa", "credit", "payment", "expires")),
    "phone": (0.7, ("phone", "call", "tel", "mobile", "fax")),
    "iban": (0.8, ("iban", "bank", "account", "transfer")),
    "ssn": (0.3, ("ssn", "social security", "tax id")),
}
_CONTEXT_BONUS = 0.3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digit runs are taken whole: a start inside a run that failed can only fail again.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of a bank account number by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_SHORTEST_IBAN = min(_IBAN_LENGTHS.values())
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _ibans(text: str):
    m = _IBAN.search(text)
    while m:
        start, end = m.span()
        length = _IBAN_LENGTHS.get(text[start : start + 2])
        # Words behind the number may have been taken for a part of it.
        while end > start:
            size = end - start - text.count(" ", start, end)
            if (size == length or length is None and size >= _SHORTEST_IBAN) and mod97(text[start:end]):
                break
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        m = _IBAN.search(text, max(end, start + 4))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        else:
            done = max(done, start)
        at = text.find("@", max(at + 1, done))


def _small(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or "0") <= 255


def _confirmed(text: str):
    """(kind, start, end) of every confirmed match."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(_small(g) for g in m.groups()):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        digits = _digits(m.group()) if m.end() - m.start() <= 37 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m.group())) <= 15:
                yield "phone", m.start(), m.end()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _SSN.finditer(text):
        yield "ssn", m.start(), m.end()


def find_spans(text: str) -> list[dict]:
    """All spans of one text in code points, ordered by start, then kind."""
    found = []
    for kind, start, end in _confirmed(text):
        score, words = _SCORES[kind]
        near = (text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]).lower()
        if any(re.search(rf"\b{w}", near) for w in words):
            score = min(1.0, score + _CONTEXT_BONUS)
        if kind in BASE_KINDS or score >= MIN_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
_SIGNS = bytes(100 if b in b"@+" else int(48 <= b <= 57) for b in range(256))
_FEWEST_DIGITS = 4


def _spans_of(piece: Slice) -> dict[str, object]:
    data = piece.data.tobytes()
    signs = np.zeros(len(data) + 1, np.int64)
    np.cumsum(np.frombuffer(data.translate(_SIGNS), np.uint8), out=signs[1:], dtype=np.int64)
    worth = np.diff(signs[piece.offsets]) >= _FEWEST_DIGITS
    spans = [
        find_spans(data[piece.offsets[i] : piece.offsets[i + 1]].decode("utf-8", "replace")) if worth[i] else []
        for i in range(piece.rows)
    ]
    return {"spans": pa.array(spans, pa.list_(_SPAN))}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``spans``: kind, start, end (exclusive, code points) and score of each.

    Other columns are passed on. NULL and empty texts have no spans; repeated
    rows stay repeated.
    """
    return map_texts(
        docs.drop("spans"), _spans_of, "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, `end`: BIGINT, score: DOUBLE>>"
    )


def joined(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of the four basic kinds counted and digested, and all spans listed."""
    found = find_personal_data(docs.select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def _redacted(text: str) -> str:
    out, done = [], 0
    for span in find_spans(text):
        if span["end"] <= done:
            continue
        if span["start"] >= done:
            out += [text[done : span["start"]], f"[{span['kind'].upper()}]"]
        done = span["end"]  # a span that overlaps the one before it is covered by the same mark
    return "".join([*out, text[done:]])


def _redact_slice(piece: Slice) -> dict[str, object]:
    data, at = piece.data.tobytes(), piece.offsets
    return {"_clean": [_redacted(data[at[i] : at[i + 1]].decode("utf-8", "replace")) for i in range(piece.rows)]}


@any_columns
def redact(docs: DataFrame) -> DataFrame:
    """The same rows and columns with every span replaced by its kind, such as ``[EMAIL]``.

    NULL texts stay NULL, and ``n_chars``, if there is such a column, follows the new text.
    """
    marked = docs.withColumn("_was_null", F.col("text").isNull())
    clean = map_texts(marked, _redact_slice, "_clean STRING")
    text = F.when(~F.col("_was_null"), F.col("_clean"))
    out = clean.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("_was_null"), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return out.select(docs.columns)
