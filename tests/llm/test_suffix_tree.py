"""Suffix-tree scores: exact base scores, a true distribution, and better held-out scores."""

from __future__ import annotations

import random
from collections import Counter
from math import isclose, log, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import suffix_tree
from tallyhouse.llm.suffix_tree import TreeRules, score_documents, score_texts, train_top


def words(text):
    return [*(text or "").encode().lower().split(), None]


def test_base_scores_and_held_out_gain(spark):
    draw = random.Random(6)
    follow = {w: draw.sample("abcdefghij", 2) for w in "abcdefghij"}
    rows = [(0, None), (1, ""), (2, "É  é"), (None, "x y"), (None, "x y")]
    for i in range(10, 400):
        text = [draw.choice("abcdefghij")]
        for _ in range(draw.randint(1, 60)):
            text.append(draw.choice(follow[text[-1]]))
        rows.append((i, " ".join([*text, f"rare{i}"])))
    held = lambda i: i is not None and crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not held(i) for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_tokens int")
    got = score_documents(docs).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        tokens = words(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.doc_id), len(tokens), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens)
        assert isclose(r.base_score, sum(log10((counts[w] + 1) / (total + 1 + distinct)) for w in tokens))
    out = [r for r in got if r.held_out]
    assert len(out) > 20 and sum(r.score for r in out) > 0.8 * sum(r.base_score for r in out)
    assert score_documents(docs.limit(0)).count() == 0


def scored(spark, train, texts, rules=TreeRules()):
    """Scores of ``texts`` by a tree of ``train``."""
    top, counted, total = train_top(spark.createDataFrame([(t,) for t in train], "text string"), rules)
    rows = [(-1, t, True) for t in train] + [(i, t, False) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, text string, trains boolean")
    found = {r.id: r.score for r in score_texts(docs, top, counted, total).collect()}
    return [found[i] for i in range(len(texts))]


def plain_chances(train, all_rare, smoothing=4.0):
    """The same tree with every count in one dictionary: a function of context and next word."""
    follow, root = {}, Counter(w for t in train for w in words(t))
    scale = root.total() + 1 + len(root)
    for t in train:
        w = words(t)
        for i in range(1, len(w)):
            follow.setdefault((w[i - 1],), Counter())[w[i]] += 1
            if i > 1:
                follow.setdefault((w[i - 2], w[i - 1]), Counter())[w[i]] += 1

    def chance(context, word, tested=False):
        if not context:  # the test of a context takes the mean of all rare words
            return ((root.total() / len(root) if all_rare and tested else root[word]) + 1) / scale
        base = chance(context[1:], word, tested)
        seen = follow.get(context)
        if not seen or seen.total() < 2 or not diverges(context, seen):
            return base
        return (seen[word] + smoothing * base) / (seen.total() + smoothing)

    def diverges(context, seen):
        total = seen.total()
        gain = sum(n * log(n / total / chance(context[1:], w, True)) for w, n in seen.items())
        return gain > 0.5 * len(seen) * log(total)

    return chance


def plain_scores(train, texts, all_rare):
    chance = plain_chances(train, all_rare)
    return [sum(log10(chance(tuple(w[max(0, i - 2) : i]), w[i])) for i in range(len(w))) for w in map(words, texts)]


@pytest.mark.parametrize("hot_share", [2e-6, 0.9])
def test_scores_match_a_plain_tree(spark, hot_share):
    """Whether contexts are frequent or rare, and so where they are counted, makes no difference."""
    draw = random.Random(3)
    pairs = [f"{a} {b}" for a in "abcdef" for b in draw.sample("abcdef", 2)]
    # Each text occurs twice, so that no word, pair or triple is seen once only.
    train = [" ".join(draw.choice(pairs) for _ in range(draw.randint(0, 9))) for _ in range(60)] * 2
    texts = ["", "a", "a b c d", "zz a b zz", *train[:9], "f e d c b a f e d"]
    got = scored(spark, train, texts, TreeRules(hot_share=hot_share, word_share=hot_share))
    assert got == pytest.approx(plain_scores(train, texts, hot_share == 0.9), rel=1e-5)
    chance = plain_chances(train, hot_share == 0.9)
    following = {w for t in train for w in words(t)} | {b"unseen"}
    for context in [(), (b"a",), (b"a", b"b"), (b"zz",), (b"f", b"e")]:
        assert isclose(sum(chance(context, w) for w in following), 1, rel_tol=1e-9)


def test_more_data_removes_no_context(spark):
    """A pair of words with a sure next word still counts when the rest of the corpus grows a hundredfold."""
    draw = random.Random(4)
    filler = [" ".join(draw.choice("abcdefgh") for _ in range(50)) for _ in range(300)]
    phrase = ["red fox jumps"] * 3
    for train in (phrase + filler[:3], phrase + filler):
        jumps, sits = scored(spark, train, ["red fox jumps", "red fox a"], TreeRules(hot_share=0.01, word_share=0.01))
        assert jumps > sits + 0.5


def test_rare_next_words_of_a_frequent_word_count(spark):
    """A word that follows a frequent one a few times only is still likelier there than elsewhere."""
    train = [f"the n{i}" for i in range(60)] * 3 + [f"n{i}" for i in range(60)] * 2
    texts = ["the n1", "the n59", "n3 the", "the", "the zz"]
    got = scored(spark, train, texts, TreeRules(hot_share=0.05, word_share=0.001))
    assert got == pytest.approx(plain_scores(train, texts, False), rel=1e-5)


def test_frequent_words_after_rare_ones_are_shuffled_once(spark):
    """They are scored where they are counted, since all that follows a rare word is there."""
    train = ["x a"] * 50 + [f"n{i} a" for i in range(20)] * 2
    top, buckets, _ = train_top(spark.createDataFrame([(t,) for t in train], "text string"), TreeRules(hot_share=0.1, word_share=0.1))
    frequent, rare = top.numbers(suffix_tree.word_codes(pa.array(["a", "n1"])))
    assert frequent > 0 > rare
    last = np.full(3, rare >> 32)
    tokens = {"text": np.array([1, 3, 4]), "word": np.full(3, frequent), "last": last, "before": np.zeros(3, int)}
    packed = suffix_tree._packed(np.zeros(3, int), suffix_tree.TO_COUNT, **tokens)
    sent = [b for batch in suffix_tree._count_bucket(packed["data"], top, buckets) for b in batch["bucket"].to_pylist()]
    assert sent and max(sent) < 0  # sums of texts only
