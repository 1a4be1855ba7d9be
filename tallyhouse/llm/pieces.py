"""SentencePiece encoding and decoding with a shared-prefix Viterbi pass.

Texts become marked words: every space is written as the mark U+2581, one more
stands in front, and a word starts with its marks. The new distinct words of a
batch are sorted, which lists a trie of them depth first: each word keeps the
forward states of the prefix that it shares with the one before, and only its
new characters are worked on.

For vocabularies built by pair merging, the state of a prefix is the last piece
of its segmentation. A piece may follow another if merging the two together
would leave them apart; exactly one piece fits at every prefix, so the result
is the one that the vocabulary's own merging gives.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.tables import free_name
from tallyhouse.llm.words import slices

MARK = "▁"
KNOWN_WORDS = 250_000  # words that a process remembers, about
KNOWN_PAIRS = 300_000  # neighbouring pieces that it remembers
PIECES = T.ArrayType(T.IntegerType())


class Vocabulary:
    """Pieces with their merge ranks, and the segmentation of words."""

    def __init__(self, definition: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        ids = range(model.vocab_size())
        self.texts = [model.id_to_piece(i) for i in ids]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {self.texts[i]: i for i in ids if i not in special}
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach into the next word")
        self.rank = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(self.texts[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.special = special
        self.longest = max(map(len, self.ids), default=1)
        # No piece crosses a line break that no piece holds, so words end there too.
        end = "" if any("\n" in piece for piece in self.ids) else "\n"
        self.words = re.compile(f"{MARK}*[^{MARK}{end}]+|{MARK}+|\n+").findall
        self._known: dict[str, bytes] = {}
        self._edges: dict[str, tuple] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    def _merges(self, piece: str) -> tuple:
        """Ranks of the merges that build ``piece``, and its first and last symbol before each; None if none does."""
        if piece not in self._edges:
            symbols, ranks, ends = list(piece), [], [(piece[0], piece[-1])]
            while len(symbols) > 1:
                options = [(self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))]
                rank, i = min(options)
                if rank == np.inf:
                    break
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
                ranks.append(rank)
                ends.append((symbols[0], symbols[-1]))
            self._edges[piece] = ([*ranks, np.inf], ends) if len(symbols) == 1 else None
        return self._edges[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of both pieces ends with just these two."""
        known = self._apart.get((left, right))
        if known is None:
            (a_ranks, a_ends), (b_ranks, b_ends) = self._merges(left), self._merges(right)
            a = b = 0
            while True:
                across = self.rank.get(a_ends[a][1] + b_ends[b][0], np.inf)
                if across < a_ranks[a] and across <= b_ranks[b] and across < np.inf:
                    known = False
                    break
                if a_ranks[a] == b_ranks[b] == np.inf:
                    known = True
                    break
                if a_ranks[a] <= b_ranks[b]:
                    a += 1
                else:
                    b += 1
            if len(self._apart) > KNOWN_PAIRS:
                self._apart.clear()
            self._apart[left, right] = known
        return known

    def _symbol_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[x] for x in piece.encode()] if self.bytes else [self.unknown]

    def encode_sorted(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; ``words`` are sorted, so that neighbours share prefixes."""
        ids, longest, apart, merges = self.ids, self.longest, self.stay_apart, self._merges
        last: list[str] = [""]  # the last piece of each prefix of the current word
        before, out = "", []
        for word in words:
            same = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                same += 1
            del last[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    piece = word[start:end]
                    if piece in ids or start == end - 1:
                        if merges(piece) and (not start or apart(last[start], piece)):
                            last.append(piece)
                            break
            found, end = [], len(word)
            while end:
                found.append(last[end])
                end -= len(last[end])
            out.append([i for piece in reversed(found) for i in self._symbol_ids(piece)])
            before = word
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each distinct word as 32-bit numbers; most words of a batch are known from earlier ones."""
        known = self._known
        new = sorted(word for word in words if word not in known)
        found = {word: array("i", ids).tobytes() for word, ids in zip(new, self.encode_sorted(new))}
        if len(known) < KNOWN_WORDS:
            known |= found
        return [known.get(word) or found.get(word, b"") for word in words]

    def piece_bytes(self) -> list[bytes]:
        """What each id decodes to."""
        out = [b"" if i in self.special else text.replace(MARK, " ").encode() for i, text in enumerate(self.texts)]
        for value, i in self.bytes.items():
            out[i] = bytes([value])
        out[self.unknown] = " ⁇ ".encode()
        return out


@functools.lru_cache(maxsize=2)
def vocabulary_of(definition: bytes) -> Vocabulary:
    """One vocabulary for all tasks of a process, so that what it has worked out about pieces stays."""
    return Vocabulary(definition)


def _gather(flat: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``flat``, one after the other, and where each ends (from 0)."""
    sizes = np.diff(ends)[which]
    stops = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.arange(stops[-1]) + np.repeat(ends[which] - stops[:-1], sizes)], stops


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    marked = pc.binary_join_element_wise(pa.scalar(MARK), pc.replace_substring(texts, " ", MARK), "")
    marked = pc.if_else(pc.equal(texts, ""), "", marked).to_pylist()
    index: dict[str, int] = {}
    index_of = lambda word: index.setdefault(word, len(index))
    rows = [np.fromiter(map(index_of, vocabulary.words(text or "")), np.int64) for text in marked]
    encoded = vocabulary.encode_words(list(index))
    ends = np.concatenate([[0], np.cumsum([len(x) for x in encoded])]).astype(np.int64) // 4
    flat = np.frombuffer(b"".join(encoded), np.int32)
    counts = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    ids, stops = _gather(flat, ends, np.concatenate(rows) if len(index) else np.zeros(0, np.int64))
    return pa.ListArray.from_arrays(pa.array(stops[counts].astype(np.int32)), pa.array(ids), mask=pc.is_null(texts))


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", out: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of each whole text in ``out`` (null for null, none for empty texts).

    The model file is read by the caller's process only. No shuffle.
    """
    definition = Path(model_file).read_bytes()
    new = free_name(docs, out)

    def run(batches):
        vocabulary = vocabulary_of(definition)
        for batch in slices(batches, text_col):
            ids = encode_texts(batch.column(text_col), vocabulary)
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, new])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(new, PIECES)]))


def piece_decoder(definition: bytes) -> Callable[[pa.ListArray], pa.Array]:
    """What turns lists of piece ids into texts."""
    parts = vocabulary_of(definition).piece_bytes()
    flat, ends = np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def text_of(ids: pa.ListArray) -> pa.Array:
        values = pc.list_flatten(ids).to_numpy(zero_copy_only=False)
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        data, stops = _gather(flat, ends, values)
        cuts = stops[np.concatenate([[0], np.cumsum(sizes)])]
        raw, missing = data.tobytes(), pc.is_null(ids).to_pylist()
        texts = (raw[a:b].decode(errors="replace") for a, b in zip(cuts, cuts[1:]))
        return pa.array([None if no else t.removeprefix(" ") for t, no in zip(texts, missing)], pa.string())

    return text_of


def decode_pieces(docs: DataFrame, model_file: str, ids_col: str = "pieces", out: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of ids in ``out``; bytes that form no character become U+FFFD.

    Encoding and decoding gives back every text, but that U+2581 becomes a space.
    """
    text_of = piece_decoder(Path(model_file).read_bytes())
    new = free_name(docs, out)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, text_of(part.column(ids_col))], [*part.schema.names, new])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(new, T.StringType())]))


def encoded_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, pieces, n_pieces and whether decoding them gives the text back.

    Both directions run in one pass, so each task needs one Python process.
    """
    definition = Path(model_file).read_bytes()
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        vocabulary, text_of = vocabulary_of(definition), piece_decoder(definition)
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            ids = encode_texts(texts, vocabulary)
            same = pc.fill_null(pc.equal(text_of(ids), pc.replace_substring(texts, MARK, " ")), True)
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, same], ["id", "pieces", "restored"])

    made = T.StructType([narrow.schema["id"], T.StructField("pieces", PIECES), T.StructField("restored", T.BooleanType())])
    size = F.size(F.coalesce("pieces", F.array())).alias("n_pieces")
    return narrow.mapInArrow(run, made).select(F.col("id").alias(id_col), "pieces", size, "restored")
