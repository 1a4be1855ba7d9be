"""Fill-in-middle training texts: a text's middle is moved to its end, behind marks.

A text is cut at two line ends into prefix, middle and suffix. The marks go in front
of the parts inside one bytearray, and neighbouring parts then change places in that
array: turning each part around, and then both together, exchanges them without a
second copy. Exchanging the same parts again restores the text.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.tables import free_name
from tallyhouse.llm.words import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Texts as they were; prefix, suffix, middle; suffix, prefix, middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class InfillRules:
    """``percent`` of the texts are rearranged, ``spm_percent`` of those with the suffix first."""

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50


INFILL = T.StructType(
    [
        T.StructField("n_lines", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()),
        T.StructField("text", T.BinaryType()),
    ]
)


def exchange(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Swaps ``buffer[start:cut]`` with ``buffer[cut:end]`` in place, by three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for low, high in ((start, cut), (cut, end), (start, end)):
        view[low:high] = view[low:high][::-1]


def _chars(part: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((part & 0xC0) != 0x80))


def rearrange(text: bytes, doc_id: int | None, rules: InfillRules) -> tuple:
    """(lines, form, code points of prefix and of middle, new text) of one UTF-8 text."""
    units = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(units == 10) + 1
    if len(text) and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    n = len(ends)
    digest = hashlib.sha256(f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= rules.percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    low, high = (int(ends[cut - 1]) if cut else 0 for cut in sorted((first % (n + 1), second % (n + 1))))
    buffer = bytearray(text)
    buffer[high:high] = SUFFIX
    buffer[low:low] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = low + len(PREFIX), high + len(PREFIX) + len(MIDDLE)
    form = SPM if order % 100 < rules.spm_percent else PSM
    exchange(buffer, 0 if form == SPM else middle, suffix, len(buffer))
    return n, form, _chars(units[:low]), _chars(units[low:high]), bytes(buffer)


def restore(text: bytes, form: str) -> bytes:
    """The original of a rearranged text: the parts change places again, and the marks go."""
    if form == PLAIN:
        return text
    buffer = bytearray(text)
    if form == SPM:
        exchange(buffer, 0, buffer.index(PREFIX), len(buffer))
    else:
        exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def with_infill(
    docs: DataFrame, out: str = "infill", id_col: str = "doc_id", text_col: str = "text", rules: InfillRules = InfillRules()
) -> DataFrame:
    """``docs`` with a struct column ``out``: lines, form, lengths of prefix and middle, and the new text.

    Cuts and form depend on the id and ``rules.seed`` only, so a rerun gives the same texts.
    Empty and null texts, and those that already hold a mark, stay as they are (``plain``, with
    null lengths). All rows and columns are kept, but a column called ``out`` is replaced.
    """
    docs = docs.drop(out)
    text, key = free_name(docs, "utf8_text"), free_name(docs, "cut_id")
    made = T.StructType([*docs.schema.fields, T.StructField(out, INFILL)])

    def arrange(batches):
        for batch in slices(batches, text):
            rows = zip(batch.column(text).to_pylist(), batch.column(key).to_pylist())
            found = zip(*(rearrange(value, i, rules) for value, i in rows))
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            infill = pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(found, types)], INFILL.names)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], infill], made.names)

    utf8 = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.select("*", utf8.alias(text), F.col(id_col).cast("long").alias(key)).mapInArrow(arrange, made)


def with_original(docs: DataFrame, out: str, text_col: str, form_col: str) -> DataFrame:
    """``docs`` with the originals of rearranged texts in the binary column ``out``, replacing one of that name."""
    docs = docs.drop(out)
    made = T.StructType([*docs.schema.fields, T.StructField(out, T.BinaryType())])

    def undo(batches):
        for batch in slices(batches, text_col):
            pairs = zip(batch.column(text_col).to_pylist(), batch.column(form_col).to_pylist())
            originals = pa.array([restore(value, form) for value, form in pairs], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, originals], made.names)

    return docs.mapInArrow(undo, made)


def infill_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: InfillRules = InfillRules()) -> DataFrame:
    """Per document: id, n, form, lengths, and SHA-256 of the new text and of what it restores to."""
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("original"))
    arranged = with_infill(narrow, "infill", "id", "original", rules).select("id", "infill.*")
    return with_original(arranged, "restored", "text", "form").select(
        F.col("id").alias(id_col), F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
