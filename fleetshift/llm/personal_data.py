"""Personal data found by expanding anchors.

An Aho-Corasick automaton finds, in one pass, the characters and words at which
personal data can lie: at-signs, plus signs, digits, URL schemes and cues such
as "account" or "password".  A small parser for each kind expands the anchor to
the whole item and validates it.

Kinds: ``email``, ``ip``, ``card`` (passes the Luhn check), ``phone``, ``url``,
``account`` (number after an account cue, IBANs by their check digits) and
``secret`` (value after a password, token or key cue).  Matches of one kind
don't overlap and are the leftmost ones.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetshift.llm.batches import id_and_text, map_texts, prepare, texts_of

KINDS = ("email", "ip", "card", "phone", "url", "account", "secret")
BASE_KINDS = KINDS[:4]

ACCOUNT_CUES = ("account", "acct", "iban", "konto", "cuenta", "compte")
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "api-key", "apikey")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL_REST = re.compile(r"[^\s\"'<>()]*[^\s\"'<>().,;:!?]")
ACCOUNT_REST = re.compile(r"(?:\s?(?:no|nr|number))?\.?\s?[:#=]?\s?"
                          r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){5,17})")
SECRET_REST = re.compile(r"\s?[:=]\s?[\"']?([^\s\"',;]{6,})")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban(text: str) -> bool:
    """Whether the check digits of an international account number hold."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign if sign in "@+" else "digit", 1))
    for scheme in ("http://", "https://", "ftp://"):
        found.add_word(scheme, ("scheme", len(scheme)))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.capitalize(), cue.upper()}:
                found.add_word(form, (kind, len(cue)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end (exclusive) and kind of every item, by start and then by kind."""
    spans = []
    free = dict.fromkeys(KINDS, 0)  # where the next match of each kind may start

    def keep(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            spans.append((start, end, kind))

    for last, (anchor, length) in anchors().iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at >= free["card"]:
                if m := CARD.match(text, at):
                    digits = m[0].replace(" ", "").replace("-", "")
                    keep("card", at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
            if at >= free["ip"]:
                if m := IP.match(text, at):
                    parts = [p.lstrip("0") for p in m[0].split(".")]
                    keep("ip", at, m.end(), all(len(p) < 4 and int(p or 0) < 256 for p in parts))
                else:
                    free["ip"] = DIGITS.match(text, at).end()
        elif anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                keep("email", start, m.end())
        elif anchor == "+":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                keep("phone", at, m.end(), 10 <= sum(map(str.isdigit, m[0])) <= 15)
        elif anchor == "scheme":
            if at >= free["url"] and (m := URL_REST.match(text, last + 1)):
                keep("url", at, m.end())
        elif anchor == "account":
            if at >= free["account"] and (m := ACCOUNT_REST.match(text, last + 1)):
                keep("account", m.start(1), m.end(1), m[1][0].isdigit() or iban(m[1]))
        elif at >= free["secret"] and (m := SECRET_REST.match(text, last + 1)):
            keep("secret", m.start(1), m.end(1))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str) -> str:
    """The text with every item replaced by its kind in angle brackets.

    Of overlapping items the first one names the whole stretch they cover.
    """
    out, done = [], 0
    for start, end, kind in find_spans(text):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans of each document.

    Spans are written ``kind:start:end`` in code points, joined by commas.  Null
    and empty texts have none.  Repeated rows and rows with a null key each give
    a row; an empty table gives none.
    """
    prepare(df.sparkSession)

    def work():
        def step(batch: pa.RecordBatch) -> list:
            found = [find_spans(t) for t in texts_of(batch)]
            base = [[s for s in spans if s[2] in BASE_KINDS] for spans in found]
            return [batch.column("doc_id"),
                    *([sum(s[2] == kind for s in spans) for spans in base] for kind in BASE_KINDS),
                    [hashlib.sha256(written(spans).encode()).hexdigest() for spans in base],
                    [written(spans) for spans in found]]
        return step

    return map_texts(id_and_text(df, id_col, text_col), work,
                     "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                     "base_sha256 string, spans string")


def redact_documents(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The same columns with personal data replaced in the text and its length brought up to date.

    Null texts stay null.
    """
    prepare(docs.sparkSession)
    names = docs.columns

    def run(batches):
        for batch in batches:
            texts = [None if t is None else redact(t) for t in batch.column(text_col).to_pylist()]
            columns = dict(zip(names, batch.columns))
            columns[text_col] = pa.array(texts, batch.schema.field(text_col).type)
            if length_col in columns:
                columns[length_col] = pa.array([None if t is None else len(t) for t in texts],
                                               batch.schema.field(length_col).type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(run, docs.schema)
