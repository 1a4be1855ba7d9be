"""Token files: exact round trip, code lengths, and places of documents."""

from __future__ import annotations

import heapq
import os
import random

import numpy as np
import zstandard
from tokenizers import Tokenizer

from tallyhouse.llm.token_files import (
    LONGEST,
    STEP,
    Code,
    code_lengths,
    read_token_files,
    tokenize,
    write_token_files,
)

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_code_lengths_are_optimal_or_limited():
    counts = np.random.default_rng(1).integers(1, 1000, 500)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    assert (code_lengths(counts) * counts).sum() == cost
    steep = code_lengths(np.array([2**k for k in range(40)]))
    assert steep.max() <= LONGEST and np.isclose((0.5**steep).sum(), 1)


def test_any_number_of_ids_round_trips():
    rng = np.random.default_rng(2)
    ids = np.array([3, 7, 500, 49_407])
    code = Code(ids, code_lengths(np.array([900, 5, 1, 1])))
    for n in (0, 1, STEP - 1, STEP, STEP + 1, 10_000):
        text = rng.choice(ids, n, p=[0.9, 0.05, 0.03, 0.02])
        bits, offsets = code.encode(text)
        assert (code.decode(bits, offsets, n) == text).all()


def test_words_cut_into_pieces_have_the_ids_of_whole_texts(spark):
    # Invented words of letters, marks and accents that combine, in any order.
    tokenizer, draw = Tokenizer.from_file(FILE), random.Random(3)
    signs = [*"aZsdÉèßÞÿ×÷µªİıΣжЖ日ǅ１5²'’,.<>|=(-…\u0301\u0338\u030c\u00a0\u2028\x01\x1c\x85", "J\u030c", "'s", "'LL", "<|", "|>", "ing", "The"]
    texts = ["".join(draw.choice(signs + [" ", "\n"]) for _ in range(draw.randint(1, 60))) for _ in range(4000)]
    coded = tokenize(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), FILE, 1).collect()
    assert len(coded) == len(texts)
    for r in coded:
        ids = np.frombuffer(zstandard.decompress(r.ids), "<u4").tolist()
        assert (r.n, ids) == (len(ids), tokenizer.encode(texts[r.id], add_special_tokens=False).ids + [1]), texts[r.id]


def test_files_give_back_all_ids_in_order(spark, scratch):
    tokenizer = Tokenizer.from_file(FILE)
    texts = [None, "", " \n", "Hello, World's end", "É x <|endoftext|> y", "ΣΑΣ ΟΔΟΣ", "long words " * 4000, "é a ́b"]
    rows = [((i * 37) % 101, texts[i % len(texts)]) for i in range(100)] + [(5000, "same"), (5000, "same"), (None, "none")]
    write_token_files(spark.createDataFrame(rows, "id long, text string"), f"{scratch}/t", FILE, 1)
    got = read_token_files(spark, f"{scratch}/t").orderBy("start").collect()
    assert [r.id for r in got] == [None] + sorted(i for i, _ in rows if i is not None)
    wanted, start = dict(rows), 0
    for r in got:
        ids = tokenizer.encode(wanted[r.id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += r.n_tokens
    write_token_files(spark.createDataFrame([], "id long, text string"), f"{scratch}/e", FILE, 1)
    assert read_token_files(spark, f"{scratch}/e").count() == 0
