"""Token ids as compact binary files: canonical length-limited Huffman codes.

Texts are tokenised once and kept in an intermediate table. Counts of all ids
give one code of at most ``LONGEST`` bits per id. The documents are then laid
out in ascending id order, one file per range: rows of independently coded
blocks, each with its documents, their lengths, and the bit offset of every
``STEP``-th id. A table lookup decodes all parts between offsets side by side.
"""

from __future__ import annotations

import functools
import itertools
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.tables import stored
from tallyhouse.llm.words import slices, split_words

LONGEST = 20
STEP = 256
BLOCK_IDS = 1 << 20
KEPT_WORDS = 800_000
TEXT_BYTES = 8 << 20  # text that a task tokenises at once
CAPITAL, SMALL = "A-ZÀ-ÖØ-Þ", "a-zß-öø-ÿ"  # Latin letters
MARKS = r"[!-&(-/:-@\[-`{-~]"  # ASCII marks but the apostrophe, which can belong to the letters after it
BLOCKS = (
    "file int, block int, first_id long, doc_ids array<long>, doc_sizes array<long>,"
    " offsets array<long>, n_ids long, bits binary"
)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Optimal code lengths of at most ``LONGEST`` bits for positive ``counts`` (package-merge)."""
    order = np.argsort(counts, kind="stable")
    leaves, n = counts[order].astype(np.float64), len(counts)
    if n > 1 << LONGEST:
        raise ValueError(f"more than {1 << LONGEST} ids")
    if n < 2:
        return np.ones(n, np.int64)
    level, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(LONGEST - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        by_weight = np.argsort(both, kind="stable")
        level = both[by_weight]
        is_leaf.append(by_weight < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for flags in reversed(is_leaf):
        own = int(flags[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """Canonical codes: shorter ones first, ids ascending within a length."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        steps = np.int64(1) << (LONGEST - lengths)
        starts = np.cumsum(steps) - steps
        top = int(ids.max()) + 1 if len(ids) else 1
        self.code, self.length = np.zeros(top, np.uint64), np.zeros(top, np.int64)
        self.code[ids], self.length[ids] = starts >> (LONGEST - lengths), lengths
        self.id_at = np.repeat(ids, steps)
        self.length_at = np.repeat(lengths, steps)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the offset of every ``STEP``-th."""
        length = self.length[ids]
        at = np.cumsum(length) - length
        shifted = self.code[ids] << (64 - length - (at & 31)).astype(np.uint64)
        words = int(at[-1] >> 5) + 2 if len(ids) else 0
        high = np.bincount(at >> 5, (shifted >> np.uint64(32)).astype(np.float64), words)
        low = np.bincount((at >> 5) + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), words)
        return (high + low).astype(np.uint32).astype(">u4").tobytes(), at[::STEP]

    def decode(self, bits: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        words = np.append(np.frombuffer(bits, ">u4").astype(np.uint64), np.zeros(2, np.uint64))
        at, out = offsets.astype(np.int64), np.zeros((STEP, len(offsets)), np.uint32)
        for step in range(STEP if n else 0):
            if n - step <= (len(at) - 1) * STEP:
                at = at[:-1]
            word = at >> 5
            pair = (words[word] << np.uint64(32)) | words[word + 1]
            seen = (pair >> (64 - LONGEST - (at & 31)).astype(np.uint64)) & np.uint64((1 << LONGEST) - 1)
            out[step, : len(at)] = self.id_at[seen]
            at = at + self.length_at[seen]
        return out.T.reshape(-1)[:n]


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """A tokenizer and the pieces of words it has encoded, for all tasks of a process."""
    return Tokenizer.from_str(definition), {}


def _letter_by_byte() -> str:
    """The character that byte-level vocabularies write for each byte; unprintable ones follow from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in shown else next(spare)) for b in range(256))


BYTE_LETTERS = _letter_by_byte()


def _encode(tokenizer: Tokenizer, pieces: list[str]) -> dict[str, bytes]:
    """The ids of each piece. Runs of small Latin letters need no clean-up and go straight to the merges."""
    plain = pc.match_substring_regex(pa.array(pieces, pa.string()), f"^[{SMALL}]+$").to_pylist()
    merge, found = tokenizer.model.tokenize, {}
    for piece in itertools.compress(pieces, plain):
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        found[piece] = array("I", [t.id for t in merge(letters)]).tobytes()
    others = [piece for piece, is_plain in zip(pieces, plain) if not is_plain]
    for start in range(0, len(others), 10_000):
        part = others[start : start + 10_000]
        coded = tokenizer.encode_batch_fast(part, add_special_tokens=False)
        found.update((piece, array("I", e.ids).tobytes()) for piece, e in zip(part, coded))
    return found


def _cut_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(index of the word, piece) of words cut between letters and marks, where the tokenizer cuts anyway.

    Words of Latin letters and ASCII marks are lower-cased; words with an added token stay whole.
    """
    latin = pc.match_substring_regex(words, f"^[!-~{CAPITAL}{SMALL}]*$")
    small = pc.if_else(latin, pc.utf8_lower(words), words)
    cut = pc.replace_substring_regex(small, f"([{SMALL}])({MARKS})", r"\1 \2")
    cut = pc.replace_substring_regex(cut, f"({MARKS})([{SMALL}])", r"\1 \2")
    return split_words(pc.if_else(pc.match_substring(words, "<|"), words, cut))


def _lists(ids: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), ids)


def _ids_of_words(words: pa.Array, tokenizer: Tokenizer, known: dict[str, bytes]) -> pa.ListArray:
    """The ids of each of some distinct words; ``known`` keeps those of their pieces."""
    rows, pieces = _cut_words(words)
    coded = pieces.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    if len(known) > KEPT_WORDS:
        known.clear()
    known.update(_encode(tokenizer, [piece for piece in distinct if piece not in known]))
    packed = [known[piece] for piece in distinct]
    ids = _lists(pa.array(np.frombuffer(b"".join(packed), np.uint32)), np.array([len(x) // 4 for x in packed], np.int64))
    taken = ids.take(coded.indices)
    sizes = np.bincount(rows, pc.list_value_length(taken).to_numpy(zero_copy_only=False), len(words))
    return _lists(taken.flatten(), sizes.astype(np.int64))


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(id, n, ids) of each row of (id, text): ids as compressed little-endian 32-bit integers.

    The tokenizer must be a byte-level one that lower-cases texts and parts them at white space
    and between letters and marks. Each distinct piece of a word is encoded once and remembered,
    about ``KEPT_WORDS`` at most in a process.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer, known = _tokenizer(definition)
        pack = zstandard.ZstdCompressor(level=1).compress
        end = np.array([end_id], np.uint32).tobytes()
        for batch in slices(batches, "text", TEXT_BYTES):
            rows, words = split_words(batch.column("text"))
            coded = words.dictionary_encode()
            found = _ids_of_words(coded.dictionary, tokenizer, known).take(coded.indices)
            sizes = np.bincount(rows, pc.list_value_length(found).to_numpy(zero_copy_only=False), batch.num_rows)
            ends = np.append(0, np.cumsum(sizes.astype(np.int64)))
            ids = found.flatten().to_numpy(zero_copy_only=False)
            packed = pa.array([pack(ids[a:b].tobytes() + end) for a, b in zip(ends, ends[1:])], pa.binary())
            counts = pa.array(sizes.astype(np.int64) + 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), counts, packed], ["id", "n", "ids"])

    return docs.select("id", "text").mapInArrow(run, "id long, n long, ids binary")


def _unpack(packed: pa.Array) -> list[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(unpack(x), np.uint32) for x in packed.to_pylist()]


def id_counts(tokens: DataFrame) -> DataFrame:
    """(token, n): how often each id occurs in all documents."""

    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _unpack(batch.column("ids")):
                own = np.bincount(ids, minlength=len(total))
                own[: len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    return tokens.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenises (id, text) and writes ``path``/codebook and ``path``/blocks in ascending id order.

    ``end_id`` closes each document; null texts have just that. Rows that repeat
    an id follow each other; rows without one come first. Only the counts of
    the vocabulary's ids pass through the driver.
    """
    tokens = stored(tokenize(docs, tokenizer_file, end_id), "tokens")
    counted = id_counts(tokens).toPandas().sort_values("token")
    ids = np.append(counted["token"].to_numpy(np.int64), [] if len(counted) else [end_id]).astype(np.int64)
    lengths = code_lengths(np.append(counted["n"].to_numpy(np.int64), [] if len(counted) else [1]))
    spark = docs.sparkSession
    book = [(int(i), int(n)) for i, n in zip(ids, lengths)]
    spark.createDataFrame(book, "token long, length long").coalesce(1).write.parquet(f"{path}/codebook")

    def run(batches):
        code, file = Code(ids, lengths), TaskContext.get().partitionId()
        block, first, docs_in, texts, held = 0, 0, [], [], 0

        def flush():
            joined = np.concatenate(texts)
            bits, offsets = code.encode(joined)
            row = [file, block, first, docs_in, [len(t) for t in texts], offsets.tolist(), len(joined), bits]
            types = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.int64(), pa.binary()]
            names = [x.split()[0] for x in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                for doc, own in zip(part.column("id").to_pylist(), _unpack(part.column("ids"))):
                    docs_in.append(doc)
                    texts.append(own)
                    held += len(own)
                    if held >= BLOCK_IDS:
                        yield flush()
                        block, first, docs_in, texts, held = block + 1, first + held, [], [], 0
        if texts:
            yield flush()

    placed = tokens.repartitionByRange("id", "n").sortWithinPartitions("id", "n")
    placed.select("id", "ids").mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    ids, lengths = book["token"].to_numpy(np.int64), book["length"].to_numpy(np.int64)

    def run(batches):
        code = Code(ids, lengths)
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                found = code.decode(row["bits"], np.array(row["offsets"]), row["n_ids"]).astype("<u4")
                sizes = np.array(row["doc_sizes"], np.int64)
                ends = np.cumsum(sizes)
                texts = [found[b - n : b].tobytes() for b, n in zip(ends, sizes)]
                columns = [pa.array([row["file"]] * len(sizes), pa.int32()), pa.array(row["doc_ids"], pa.int64())]
                columns += [pa.array(row["first_id"] + ends - sizes), pa.array(sizes), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["file", "id", "place", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("size"))
    files = files.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    decoded = blocks.mapInArrow(run, "file int, id long, place long, n_tokens long, ids binary")
    joined = decoded.join(F.broadcast(files), "file")  # one row per file
    return joined.select("id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")
