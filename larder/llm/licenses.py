"""Licence scans: canonical texts looked up among the digests of known licences.

A whole document and each of its lines are brought to one canonical form, in
which case, punctuation, layout, copyright lines and equivalent spellings make
no difference, and the digest of that form is joined with the digests of the
known texts. Equal forms have equally many words, so only texts and lines of a
known licence's word count are canonicalised and digested at all.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import line_spans, span_hashes, text_slices, utf8, word_spans

#: Spellings that count as the same word.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "organisation": "organization",
    "whilst": "while",
    "analogue": "analog",
    "merchantibility": "merchantability",
    "https": "http",
}
#: Words after "copyright" where a licence speaks of it, rather than says who holds it.
_PROSE = (
    r"and|or|on|in|if|are|to|also|then|the software|notices?|licenses?|laws?|line|disclaimer|treaty|statement"
    r"|permission|ownership|interest|doctrines|patent|resulting|(?:holders?|owners?)(?!\s*:)"
)
#: A line, in lower case, that states who holds the copyright or that all rights are reserved.
#: "(c)" also numbers clauses, so it counts only with a year.
_OWNERSHIP = re.compile(
    rf"[^0-9a-z]*(?:\(c\)[^0-9a-z]*)?copyright(?![0-9a-z])(?!\W+(?:{_PROSE})\b)"
    r"|[^0-9a-z]*(?:\(c\)[^0-9a-z]*)?copr(?![0-9a-z])"
    r"|[^0-9a-z]*\(c\).*\b(?:(?:19|20)[0-9]{2}|year|yyyy)\b"
    r"|[^0-9a-z©]*©"
    r"|[^0-9a-z]*all\s+rights\s+reserved[^0-9a-z]*$"
)
#: First words of such lines; those with a copyright sign may begin with any.
_OPENINGS = b"copyright copr c all"

_ASCII_WORD = np.zeros(256, bool)
_ASCII_WORD[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True


def canonical(text: str) -> str:
    """The text's words in lower case without copyright lines, equivalent spellings made one."""
    lines = [line for line in text.split("\n") if not _OWNERSHIP.match(line.lower())]
    words = re.findall(r"[^\W_]+", "\n".join(lines).lower())
    return " ".join(SPELLINGS.get(word, word) for word in words)


def digest(text: str) -> str:
    return hashlib.sha256(canonical(text).encode("utf-8")).hexdigest()


def _unit_sizes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """ASCII words of each line and each text, without copyright lines."""
    data, offsets = utf8(array)
    starts, ends, _ = word_spans(data, offsets, _ASCII_WORD)
    line_starts, line_ends, first_line = line_spans(data, offsets)
    first = np.searchsorted(starts, np.append(line_starts, len(data)))
    sizes = np.diff(first)
    own = np.frombuffer(_OPENINGS, np.uint8)
    known = span_hashes(own, *word_spans(own, np.array([0, len(own)]), _ASCII_WORD)[:2])
    some = np.flatnonzero(sizes)
    opening = span_hashes(data, starts[first[some]], ends[first[some]])
    signs = np.flatnonzero((data[:-1] == 0xC2) & (data[1:] == 0xA9))
    signed = np.searchsorted(line_starts, signs, "right") - 1
    for line in np.union1d(some[np.isin(opening, known)], signed):
        content = data[line_starts[line] : line_ends[line]].tobytes().decode("utf-8", "replace")
        if _OWNERSHIP.match(content.lower()):
            sizes[line] = 0
    totals = np.concatenate(([0], np.cumsum(sizes)))
    return sizes, np.diff(totals[first_line])


def scan_licenses(docs: DataFrame, known: Iterable[tuple[str, str]]) -> DataFrame:
    """Licences found in documents (``doc_id``, ``text``): one row per ``doc_id``.

    ``known`` lists ``(licence, text)``. Returns ``doc_id``, ``licenses`` (sorted
    names of the known texts that the whole document or one of its lines is)
    and ``whole_text`` (the licence that the document as a whole is, else null;
    the first by name if several share a text). A document without any, or
    with a null or empty text, has an empty list. Rows that share an id are
    reported together. Other columns are not read.
    """
    spark = docs.sparkSession
    known = [(name, text) for name, text in known if canonical(text)]
    entries = sorted({(digest(text), name) for name, text in known})
    sizes = np.unique(_unit_sizes(pa.array([text for _, text in known], pa.string()))[1])

    def digests(batches):
        for part in text_slices(batches):
            lines, texts = _unit_sizes(part.column("text"))
            rows, found, whole = list(range(part.num_rows)), [None] * part.num_rows, [False] * part.num_rows
            first = line_spans(*utf8(part.column("text")))[2]
            likely = np.flatnonzero(np.isin(lines, sizes))
            split: dict[int, list[str]] = {}
            for row, line in zip(np.searchsorted(first, likely, "right") - 1, likely, strict=True):
                if row not in split:
                    split = {row: part.column("text")[row].as_py().split("\n")}
                rows.append(row)
                found.append(digest(split[row][line - first[row]]))
                whole.append(False)
            for row in np.flatnonzero(np.isin(texts, sizes)):
                rows.append(row)
                found.append(digest(part.column("text")[row].as_py() or ""))
                whole.append(True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows)), pa.array(found, pa.string()), pa.array(whole)],
                names=["doc_id", "digest", "whole"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    units = docs.select("doc_id", "text").mapInArrow(
        digests, f"doc_id {id_type}, digest string, whole boolean"
    )
    # The catalogue is a list in the driver's memory, so it is small enough to broadcast.
    catalogue = F.broadcast(spark.createDataFrame(entries, "digest string, license string"))
    return (
        units.join(catalogue, "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.collect_set("license")).alias("licenses"),
            F.min(F.when(F.col("whole"), F.col("license"))).alias("whole_text"),
        )
    )
