"""Licence scan by digest: whole texts are brought to a canonical form and looked up."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tabkit.llm.licence_texts import LICENCE_TEXTS, SPDX_IDENTIFIERS

#: Spellings that mean the same in a licence, with the one that is kept.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licencing": "licensing",
    "sub license": "sublicense",
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "non commercial": "noncommercial",
    "per cent": "percent",
    "cc by nc": "creative commons attribution noncommercial",
    "gnu gpl": "gnu general public license",
    "non infringement": "noninfringement",
    "library general public": "lesser general public",
    "philosophy why not lgpl": "licenses why not lgpl",
    "https": "http",
}
SPELLINGS = [(other, re.compile(rf"\b{other}\b"), kept) for other, kept in EQUIVALENT_SPELLINGS.items()]

#: Wording that each user of a licence fills in or that changed with time: words that show it, pattern, what is kept.
FILLED_IN = [
    (
        "neither the name",
        re.compile(r"\bneither the names? of .{1,200}? nor the names of (?:(?:its|their|the|any|other) )*contributors\b"),
        "neither the name of the copyright holder nor the names of its contributors",
    ),
    (
        "software is provided by",
        re.compile(r"\bsoftware is provided by .{1,200}? as is and any express\b"),
        "software is provided by the copyright holders and contributors as is and any express",
    ),
    (
        "all warranties with regard",
        re.compile(r"\bas is and .{1,200}? disclaims? all warranties with regard\b"),
        "as is and the author disclaims all warranties with regard",
    ),
    (
        "is free software you can",
        re.compile(r"^.{1,100}? is free software you can redistribute\b"),
        "this program is free software you can redistribute",
    ),
    (
        "distributed in the hope",
        re.compile(r"\bthis \w+ is distributed in the hope\b"),
        "this program is distributed in the hope",
    ),
    (
        "received a copy of the gnu",
        re.compile(r"\balong with .{1,100}? if not\b"),
        "along with this program if not",
    ),
    (
        " under ",
        re.compile(
            r"^(?:(?:this|the) (?:\w+ ){1,3}is )?(?:licensed|released|distributed|(?:made )?available) under "
            r"(?:the terms of )?(?:(?:the|an?) )?"
        ),
        "licensed under ",
    ),
    ("including the next paragraph", re.compile(r" including the next paragraph\b"), ""),
    (
        "in no event shall",
        re.compile(r"\bin no event shall .{1,200}? be liable\b"),
        "in no event shall the copyright holder be liable",
    ),
    (
        "free software foundation",
        re.compile(r"(?:^| )(?:inc )?(?:5[19] (?:franklin|temple)|675 mass)\b(?: \w+){1,9}? (?:02110|02111|02139)(?: 130[17])?(?: usa)?\b"),
        "",
    ),
]

#: How licences begin; one may stand in the same line as its holder.
_GRANT = "permission is hereby granted|permission to use, copy|redistribution and use in source"
#: Words after "copyright" where a line goes on with a sentence and does not name a holder.
_SENTENCE = (
    r"notices?|holders?|owners?|ownership|licen[cs]es?|laws?|interests?|disclaimers?|statements?|permissions?|lines?|"
    r"patents?|treaty|doctrines|and|or|of|on|in|is|are|if|also|like|those|resulting|the (?:software|library|program|work)"
)
COPYRIGHT_LINE = re.compile(
    rf"^[^a-z0-9©\n]*(?:copyright\b(?!\s+(?:{_SENTENCE})\b)|\(c\)(?=\W*(?:\d{{4}}|copyright))|©)[^\n]*?(?={_GRANT}|$)", re.M
)
#: The same mark before a name; where "(b)" occurs too, it numbers a clause.
MARKED_LINE = re.compile(r"^[^a-z0-9©\n]*\(c\)[^\n]*$", re.M)
RESERVED_LINE = re.compile(r"^[^\w\n]*all rights reserved[^\w\n]*$", re.M)

_BSD_WORDS = r"new|modified|revised|simplified|original|free|zero|clause|or|\d"
_TITLE_NAMES = (
    rf"mit|expat|mit x11|x11|isc|0bsd|zlib(?: libpng)?|apache|artistic|boost software|unicode|(?:(?:{_BSD_WORDS}) )*bsd(?: (?:{_BSD_WORDS}))*|"
    r"(?:mozilla|eclipse|gnu(?: lesser| library| affero)? general) public|gnu free documentation|sil open font|"
    r"do what the fuck you want to public"
)
_TITLE_DETAILS = (
    r"version|v?\d+(?:st|nd|rd|th)?|mit|expat|x11|isc|bsd|clause|zlib|apache|mpl|gpl|lgpl|ofl|"
    r"january|february|march|april|may|june|july|august|september|october|november|december"
)
#: A line, reduced to its words, that only names the licence, its version or its address.
TITLE = re.compile(
    rf"(?:the )?(?:{_TITLE_NAMES}) licen[cs]e(?: (?:{_TITLE_DETAILS}))*|version(?: (?:{_TITLE_DETAILS}))+|(?:the )?unlicense|"
    r"creative commons legal code|cc0 1 0 universal|https? (?:www )?(?:apache|opensource|gnu) org licenses?(?: \w+){0,4}"
)
TITLE_CHARS = 200
NOT_WORD = re.compile(r"[\W_]+")
#: Lines without words part paragraphs, also within comments.
PARAGRAPH_END = re.compile(r"\n[\W_]*\n")

_SPDX_ID = r"\(*[a-z0-9][a-z0-9.+-]*\)*"
#: The tag with an expression such as "(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0".
SPDX_TAG = re.compile(
    rf"\bspdx[- ]licen[cs]e[- ]identifier[ \t]*:[ \t]*({_SPDX_ID}(?:(?:[ \t]+(?:and|or|with)[ \t]+|[ \t]*/[ \t]*){_SPDX_ID})*)"
)


def _identifiers() -> dict[str, str]:
    """The identifiers by their lower case; the old ones of the GNU licences stand for those in use."""
    found = {}
    for name in SPDX_IDENTIFIERS:
        old = f"{name}-only" in SPDX_IDENTIFIERS
        found[name.lower()] = f"{name}-only" if old else name
        found.setdefault(f"{name.lower()}+", f"{name}-or-later" if old else name)
    return found


IDENTIFIERS = _identifiers()


def _without_title(text: str) -> str:
    """``text`` from its first line on that is no title; all of it if there is no other line."""
    at = 0
    while at < len(text):
        end = text.find("\n", at)
        end = len(text) if end < 0 else end
        words = NOT_WORD.sub(" ", text[at : min(end, at + TITLE_CHARS)]).strip()
        if words and (end - at > TITLE_CHARS or not TITLE.fullmatch(words)):
            return text[at:]
        at = end + 1
    return text


def canonical(text: str) -> str:
    """Lower case, no titles, copyright lines or "All rights reserved", words only, one spelling for each word."""
    text = text.lower()
    if "copyright" in text or "(c)" in text or "©" in text:
        text = COPYRIGHT_LINE.sub(" ", text)
        if "(b)" not in text:
            text = MARKED_LINE.sub(" ", text)
    if "all rights reserved" in text:
        text = RESERVED_LINE.sub(" ", text)
    words = NOT_WORD.sub(" ", _without_title(text)).strip()
    for other, pattern, kept in SPELLINGS:
        if other in words:
            words = pattern.sub(kept, words)
    for shown, pattern, kept in FILLED_IN:
        if shown in words:
            words = pattern.sub(kept, words)
    return words


def _digest(words: str) -> str:
    return hashlib.sha256(words.encode("utf-8", "replace")).hexdigest()


def tagged_licences(text: str) -> set[str]:
    """The licences that SPDX tags in ``text`` name."""
    text = text.lower()
    if "spdx" not in text:
        return set()
    names = (x.strip("().-") for tag in SPDX_TAG.findall(text) for x in re.split(r"[\s/]+", tag))
    return {IDENTIFIERS[x] for x in names if x in IDENTIFIERS}


def canonical_text(text: Column) -> Column:
    """The column of ``canonical`` texts."""
    return F.pandas_udf(lambda texts: texts.map(canonical, na_action="ignore"), "string")(text)


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] = LICENCE_TEXTS) -> DataFrame:
    """The digests (``license_digest``, ``license_id``) of the known licence texts and notices."""
    found: dict[str, str] = {}
    for name, text in texts:
        digest = _digest(canonical(text))
        found[digest] = min(name, found.get(digest, name))
    return spark.createDataFrame(list(found.items()), "license_digest string, license_id string")


def scan_licences(
    docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its canonical digest, its licence and the notices in it.

    ``license_id`` is set where the entire text is a known licence. ``notices`` lists, in
    order of name, the licences whose entire notice is a line or a paragraph of the text, and
    those that SPDX tags name. ``known`` is a list kept by hand, some thousand rows, so
    every task gets all of it. NULL texts count as empty, and an empty text has no licence.
    Repeated rows give repeated rows.
    """
    by_digest = {row.license_digest: row.license_id for row in known.collect()}

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = (value.as_py() or b"").decode("utf-8", "replace")
                digest = _digest(canonical(text))
                pieces = {*text.split("\n"), *PARAGRAPH_END.split(text)} - {text}
                named = {by_digest.get(digest), *(by_digest.get(_digest(canonical(x))) for x in pieces)}
                rows.append((digest, by_digest.get(digest), sorted((named | tagged_licences(text)) - {None})))
            kinds = [pa.string(), pa.string(), pa.list_(pa.string())]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "license_digest", "license_id", "notices"])

    schema = StructType([
        StructField("doc_id", docs.schema[id_col].dataType),
        StructField("license_digest", StringType()),
        StructField("license_id", StringType()),
        StructField("notices", ArrayType(StringType())),
    ])
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(scanned, schema)
