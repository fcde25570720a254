"""Find personal data in texts by expanding anchors.

One Aho-Corasick scan finds the characters and cue words that personal data
cannot do without. A small parser for each kind expands from the anchor to the
boundaries of the value and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.common import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
# Found besides: values that follow a cue such as "password=", and logins inside addresses.
CUE_KINDS = ("account", "login")
CUES = ("account", "api_key", "apikey", "iban", "passport", "password", "passwd", "secret", "ssn", "token")

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
VALUE = re.compile(r"""(?:[ ]?[:=#][ ]?|[ ])["']?([A-Za-z0-9][A-Za-z0-9_-]{5,})""")
LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@[A-Za-z0-9]")
SCHEMA = "array<struct<kind:string,start:int,end:int>>"


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in ("@", "+", "://", *"0123456789", *(form(c) for c in CUES for form in (str.lower, str.upper, str.capitalize))):
        found.add_word(word, "digit" if word.isdigit() else word if not word.isalpha() and len(word) < 4 else "cue:" + word)
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    turned = [int(d) for d in digits[::-1]]
    return sum(turned[::2] + [sum(divmod(2 * d, 10)) for d in turned[1::2]]) % 10 == 0


def find_spans(text: str | None, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each value, by kind and start; positions in code points, end exclusive."""
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in (*BASE_KINDS, *CUE_KINDS)}
    past = dict.fromkeys(found, 0)  # where the last match of each kind ended
    run_end = 0

    def take(kind: str, match: re.Match | None, valid=lambda value: True, group: int = 0) -> None:
        if match:
            past[kind] = match.end()
            if valid(match[group]):
                found[kind].append((kind, *match.span(group)))

    for at, cue in anchors.iter(text) if text else ():
        if cue == "digit":
            if at < run_end:
                continue
            run_end = DIGITS.match(text, at).end()
            if at >= past["ip"] and text[run_end : run_end + 1] == ".":
                take("ip", IP.match(text, at), lambda v: all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in v.split("."))))
            if at >= past["card"]:
                take("card", CARD.match(text, at), lambda v: 13 <= len(d := v.replace(" ", "").replace("-", "")) <= 19 and _luhn(d))
        elif cue == "@":
            start = at
            while start > past["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                take("email", EMAIL.match(text, start))
        elif cue == "+":
            if at >= past["phone"]:
                take("phone", PHONE.match(text, at), lambda v: 9 <= sum(map(str.isdigit, v)) <= 15)
        elif cue == "://":
            take("login", LOGIN.match(text, at - 2), group=1)
        else:
            start = at - len(cue) + 5
            if at >= past["account"] and not text[start - 1 : start].isalnum():
                take("account", VALUE.match(text, at + 1), lambda v: sum(map(str.isdigit, v)) >= 4, 1)
    return [span for spans in found.values() for span in spans]


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and spans (kind, start, end) of each row; null and empty texts have none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py(), anchors)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(find, f"doc_id {rows.dtypes[0][1]}, spans {SCHEMA}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in each stored document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    count = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = of(*BASE_KINDS)
    return found.select("doc_id", *count, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
