"""Finding personal data by anchor expansion.

One pass of an Aho-Corasick automaton finds at-signs, digits, URL schemes and the words that announce an identifier.
Only there does a parser look for the boundaries of a value, which a check then accepts or drops.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    struct,
    substr,
    transform,
    when,
)

from soundmart.llm import pii_parsers as parse
from soundmart.llm.batches import LARGE_SLICE_BYTES, map_texts
from soundmart.llm.corpus import texts_of

_SPANS = "array<struct<kind: string, start: long, end: long>>"
_SPANS_IN_ARROW = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Detector:
    """Finds values of a `kind`: at each of the `anchors`, `expand` gives a span, whose text must be `valid`."""

    kind: str
    anchors: Collection[str]
    expand: Callable[[str, int, int, int], parse.Span]
    valid: Callable[[str], bool] = bool


def _cues(*words: str) -> set[str]:
    return {
        spell(word)
        for word in words
        for spell in (str.lower, str.upper, str.title, str.capitalize)
    }


# The kinds of street in English addresses, and the documented prefixes of widely used access keys.
_STREETS = (
    " Avenue",
    " Ave",
    " Boulevard",
    " Blvd",
    " Court",
    " Drive",
    " Lane",
    " Road",
    " Rd",
    " Street",
    " St",
)
_KEY_PREFIXES = ("AKIA", "ghp_", "gho_", "glpat-", "sk_live_", "xoxb-", "xoxp-")

_ACCOUNT_CUES = _cues("account number", "account no", "acct", "routing number")
_SECRET_CUES = _cues(
    "password", "passwd", "secret", "token", "api_key", "apikey", "api key"
)

DETECTORS = (
    Detector("email", ["@"], parse.email),
    Detector("ip", string.digits, parse.ip_address, parse.is_ip_address),
    Detector("card", string.digits, parse.digit_groups, parse.is_card_number),
    Detector(
        "phone",
        [f"+{digit}" for digit in string.digits],
        parse.phone,
        parse.is_phone_number,
    ),
    Detector(
        "local_phone",
        _cues("tel:", "fax:", "phone", "telephone"),
        parse.dialled,
        parse.is_local_number,
    ),
    Detector("address", _STREETS, parse.street_address),
    Detector("account", _cues("iban"), parse.iban),
    Detector("account", _ACCOUNT_CUES, parse.cued_number, parse.is_local_number),
    Detector(
        "ssn",
        _cues("ssn", "social security number"),
        parse.cued_number,
        parse.is_social_security_number,
    ),
    Detector("credential", ["://"], parse.user_info),
    Detector("credential", _SECRET_CUES, parse.assigned_value, parse.is_secret),
    Detector("credential", _KEY_PREFIXES, parse.prefixed_key, parse.is_access_key),
)


class Scanner:
    """The detectors, with one automaton for all their anchors."""

    def __init__(self, detectors: Sequence[Detector] = DETECTORS):
        self._kinds = list(dict.fromkeys(detector.kind for detector in detectors))
        self._automaton = ahocorasick.Automaton()
        for anchor in {anchor for detector in detectors for anchor in detector.anchors}:
            waiting = [
                detector for detector in detectors if anchor in set(detector.anchors)
            ]
            self._automaton.add_word(
                anchor, (len(anchor), anchor[0].isalpha(), waiting)
            )
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """The kind, start and end of every value in the text, by kind and then by start."""
        found = {kind: [] for kind in self._kinds}
        floors = dict.fromkeys(self._kinds, 0)
        for last, (length, is_word, detectors) in self._automaton.iter(text):
            anchor = last + 1 - length
            if is_word and anchor and text[anchor - 1].isalnum():
                continue
            for detector in detectors:
                if anchor >= floors[detector.kind]:
                    start, end = detector.expand(
                        text, anchor, last + 1, floors[detector.kind]
                    )
                    floors[detector.kind] = end
                    if start < end and detector.valid(text[start:end]):
                        found[detector.kind].append((detector.kind, start, end))
        return [span for spans in found.values() for span in spans]


def find_personal_data(
    documents: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Each row's `doc_id`, the `spans` of its personal data, and its `redacted` text.

    A span has a `kind`, and a `start` and exclusive `end` in code points. Spans are in the order of the detectors'
    kinds, then by start. Those of one kind never overlap: the leftmost wins, and one that fails its check is dropped
    without trying a part of it. An empty text has no spans, and repeated rows are repeated.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(Scanner(detectors).spans, texts.to_pylist())), _SPANS_IN_ARROW
        )

    scanned = texts_of(documents).withColumn(
        "spans", map_texts("text", scan, _SPANS, LARGE_SLICE_BYTES)
    )
    return scanned.select(
        "doc_id", "spans", redact(col("text"), col("spans")).alias("redacted")
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in "[email]". Overlapping spans become the first one's."""
    ordered = array_sort(
        transform(spans, lambda span: struct(span["start"], span["end"], span["kind"]))
    )

    def replace(done: Column, span: Column) -> Column:
        between = substr(text, done["end"] + 1, span["start"] - done["end"])
        addition = when(
            span["start"] >= done["end"],
            concat(between, lit("["), span["kind"], lit("]")),
        )
        return _progress(
            concat_ws("", done["text"], addition), greatest(done["end"], span["end"])
        )

    def finish(done: Column) -> Column:
        return concat(done["text"], substr(text, done["end"] + 1))

    return aggregate(ordered, _progress(lit(""), lit(0).cast("long")), replace, finish)


def _progress(text: Column, end: Column) -> Column:
    return struct(text.alias("text"), end.alias("end"))
