"""Personal data by anchor expansion: one Aho-Corasick pass finds at-signs,
plus signs, digits, web schemes and words before secrets, and a parser for each kind
expands from there and validates what it finds."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablekeep.llm.common import documents

KINDS = ["email", "ip", "card", "phone", "iban", "url", "secret"]
MASKS = {kind: f"[{kind.upper()}]" for kind in KINDS}

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9.]+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Characters of an account number by country.
ACCOUNT_LENGTHS = {country: int(length) for length, countries in (row.split(":") for row in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
    "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG",
    "25:AO CV GW LY MZ PT ST", "26:DZ IR IS TR", "27:BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    "28:AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}
ACCOUNTS = {country: re.compile(f"[0-9]{{2}}(?:[ \\u00a0-]?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
            for country, length in ACCOUNT_LENGTHS.items()}  # what follows the country
URL = re.compile(r"[a-z]+://[^\s\"'<>]+")
SECRET = re.compile(r"[\"']?\s?[=:]\s?[\"']?([A-Za-z0-9_+/.-]{16,})")
# Words before a value that should not be published, in any case.
CUES = ["token", "secret", "password", "api_key", "apikey", "access_key"]
SCHEMES = ["http://", "https://", "ftp://"]


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _passes_mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _addresses(dotted: str) -> Iterator[tuple[int, int]]:
    """Where network addresses lie in a run of digits and dots: four numbers at
    a time from the left. Of four numbers with one over 255, none is looked at again."""
    parts, i, start = dotted.split("."), 0, 0
    while i + 3 < len(parts):
        four = parts[i:i + 4]
        if all(four):
            end = start + sum(map(len, four)) + 3
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in four):
                yield start, end
            i, start = i + 4, end + 1
        else:
            start += len(parts[i]) + 1
            i += 1


def _lower(text: str) -> str:
    """The text in lower case, every character at its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in {"@": "@", "+": "+", "0": "0123456789", "url": SCHEMES, "secret": CUES}.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind as listed, then start.

    Per kind spans are the leftmost that do not overlap; a candidate that fails
    its validation is passed over as a whole. Null and empty texts have none;
    the time grows with the text, whatever it holds."""
    text = text or ""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    ends = dict.fromkeys([*KINDS, "dotted"], 0)  # up to where each kind has looked

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        ends[kind] = end
        if valid:
            found[kind].append((start, end))

    for last, (anchor, length) in _anchors().iter(_lower(text)):
        at = last + 1 - length
        if anchor == "0":
            if at >= ends["dotted"]:
                run = DOTTED.match(text, at)
                ends["dotted"] = run.end()
                for span in _addresses(run[0]):
                    take("ip", at + span[0], at + span[1])
            if at >= ends["card"]:
                m = DIGITS.match(text, at)
                digits = m[0].replace(" ", "").replace("-", "") if m.end() - at >= 16 else ""
                take("card", at, m.end(), 16 <= len(digits) <= 19 and _passes_luhn(digits))
            country = text[max(at - 2, 0):at]
            if country in ACCOUNTS and at - 2 >= ends["iban"] and not text[max(at - 3, 0):at - 2].isalnum():
                if (m := ACCOUNTS[country].match(text, at)) and _passes_mod97(country + re.sub("[^A-Z0-9]", "", m[0])):
                    take("iban", at - 2, m.end())
        elif anchor == "@":
            start = at
            while start > ends["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "+" and at >= ends["phone"]:
            if m := PHONE.match(text, at):
                take("phone", at, m.end(), 8 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "url" and at >= ends["url"]:
            if m := URL.match(text, at):
                take("url", at, m.end())
        elif anchor == "secret" and at >= ends["secret"]:
            if m := SECRET.match(text, last + 1):
                take("secret", *m.span(1))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def masked(text: str | None) -> str | None:
    """The text with a mark such as [EMAIL] in place of every span; of
    overlapping spans the first, and of those the longest, gives the mark."""
    if not text:
        return text
    out, at = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], MASKS[kind]]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with personal data masked in the text."""
    place = docs.columns.index(text)

    def mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.array([masked(t.as_py()) for t in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), column)
    return docs.mapInArrow(mask, docs.schema)


def span_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of the main kinds and where all spans
    lie, never what they hold. Null and empty texts have none."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = find_spans(text.as_py())
                kinds = [s[0] for s in spans]
                listed = ["{}:{}:{}".format(*s) for s in spans]
                base = ",".join(listed[:sum(k in KINDS[:4] for k in kinds)])
                rows.append([*map(kinds.count, KINDS[:4]), hashlib.sha256(base.encode()).hexdigest(), ",".join(listed)])
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:4]], *[pa.array(c, pa.string()) for c in columns[4:]]],
                ["doc_id", *[f"n_{k}" for k in KINDS[:4]], "base_sha256", "spans"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS[:4])
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, {counts}, base_sha256 string, spans string")


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data lies in every document."""
    return span_digests(documents(spark, root))
