"""Language-model scores from a probabilistic suffix tree over words.

States are contexts of one or two previous words, kept if their next words diverge
from those of their suffix by more than it costs to describe. A state's distribution
is smoothed by its suffix's, down to add-one word frequencies at the root, and each
token is scored in the longest state that its history reaches.

The tree grows with the corpus: every context counts from ``least_count`` occurrences
on, with all its next words. Tokens after a rare word go by that word, so that one task
counts what follows it, tests its contexts and scores their tokens. Tokens after a frequent
word are shuffled twice: first by their rarest ending (the word, else with one or two words before
it), so that one task counts all occurrences of that word, pair and triple, then by the pair of
words before them, which is tested there. Rare words after rare words need their frequency besides,
and are shuffled again to where it is sent.

Only what is too frequent for one task is known to all: words from ``word_share`` of all
training tokens on, and pairs and triples from ``hot_share`` on, at most
2 / ``hot_share`` + 1 / ``word_share`` of them at any corpus size. So no group of a shuffle
holds more than about ``hot_share`` of the tokens. Rare words in contexts travel as 31-bit hashes.

The tests, not the scores, take the mean frequency of rare words for each of them, and that of
the rare next words of a frequent word below frequent pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.words import mix, slices, split_words, word_codes

END = np.uint64(0)  # the code of the token that ends a text
COUNT_BYTES, SCORE_BYTES = 4 << 20, 3 << 20  # of text at a time; its tokens take many times as much
BUCKET_TOKENS = 1_000_000  # tokens that are counted or scored at once
BLOCK_BITS = 13  # texts whose sums are added up at once, as a power of two


@dataclass(frozen=True)
class TreeRules:
    """``smoothing``: weight of the suffix's distribution, in tokens.

    ``discount``: how much of each next word seen once goes to that distribution too. Contexts
    with many such words will meet more new ones.
    """

    least_count: int = 2
    hot_share: float = 5e-5
    word_share: float = 4e-7
    smoothing: float = 4.0
    discount: float = 0.75


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, code) of all tokens, each text closed by ``END``."""
    rows, words = split_words(pc.ascii_lower(texts))
    codes = np.maximum(word_codes(words), np.uint64(1))
    last = np.searchsorted(rows, np.arange(len(texts)), side="right")
    return np.insert(rows, last, np.arange(len(texts))), np.insert(codes, last, END)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in the sorted ``table``, -1 where missing."""
    if not len(table):
        return np.full(len(keys), -1, np.int64)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[place] == keys, place, -1)


def _before(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each token the value of the one before it in its text, or 0."""
    out = np.zeros_like(values)
    out[1:] = np.where(rows[1:] == rows[:-1], values[:-1], 0)
    return out


def _hash(*values: np.ndarray) -> np.ndarray:
    out = values[0].astype(np.int64).view(np.uint64)
    for value in values[1:]:
        out = mix(out, value.astype(np.int64).view(np.uint64))
    return out


class Top:
    """What all tasks know: frequent words, and pairs and triples of them, with their counts.

    Frequent words are numbered from 1, the most frequent first; rare ones have negative
    numbers made of their codes, and 0 is no word.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int, least: int, rules: TreeRules):
        order = np.argsort(-counts, kind="stable")
        self.words, self.number = words, np.empty(len(words), np.int64)
        self.number[order] = np.arange(1, len(words) + 1)
        self.counts, self.often = np.append(0, counts[order]), int((counts >= least).sum())
        self.scale, self.rules = total + 1 + distinct, rules
        rare = max(1, distinct - len(words))
        self.rare_chance = ((total - int(counts.sum())) / rare + 1) / self.scale  # of one rare word, on average
        self.root = (self.counts + 1) / self.scale
        self.kept, self.once, self.rare_next = np.zeros(self.often + 1, bool), np.zeros(self.often + 1), np.zeros(self.often + 1)
        # The last item stands for all other pairs.
        self.pairs, self.pair_counts, self.pair_kept = np.empty(0, np.int64), np.zeros(1, np.int64), np.zeros(1, bool)
        self.pair_once = np.zeros(1)
        self.triples, self.triple_counts = np.empty(0, np.int64), np.zeros(1, np.int64)

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(codes, return_inverse=True)
        places, rare = _find(self.words, distinct), (distinct | np.uint64(1 << 63)).view(np.int64)
        return (np.where(places >= 0, self.number[places], rare) if len(self.words) else rare)[inverse]

    def history(self, rows: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last word before each token and the one before that, as 32-bit numbers."""
        last = _before(np.where(words < 0, words >> 32, words).astype(np.int32), rows)
        return last, _before(last, rows)

    def followed(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Keys of contexts with their next word, -1 unless both are frequent."""
        return np.where((contexts >= 0) & (words > 0), contexts * np.int64(len(self.counts)) + words, -1)

    def frequent(self, last: np.ndarray) -> np.ndarray:
        """Words that are contexts known to all, 0 for others."""
        return np.where((last > 0) & (last <= self.often), last, 0).astype(np.int64)

    def after_rare(self, last: np.ndarray) -> np.ndarray:
        """Whether the last word is one that only its own task knows as a context."""
        return (last != 0) & (self.frequent(last) == 0)

    def find_pairs(self, last: np.ndarray, words: np.ndarray) -> np.ndarray:
        return _find(self.pairs, self.followed(self.frequent(last), words))

    def after_last(self, last: np.ndarray, seen: np.ndarray, above: np.ndarray) -> np.ndarray:
        """Chances of words seen ``seen`` times after frequent words."""
        known = self.frequent(last)
        return _smoothed(self.kept[known], seen, self.once[known], self.counts[known], above, self.rules)

    def after_pair(self, state: np.ndarray, seen: np.ndarray, above: np.ndarray) -> np.ndarray:
        return _smoothed(self.pair_kept[state], seen, self.pair_once[state], self.pair_counts[state], above, self.rules)


def _smoothed(kept, seen, once, totals, above, rules: TreeRules) -> np.ndarray:
    """Chances in kept contexts with ``totals`` tokens, ``once`` of them the only ones of their word; ``above`` in others."""
    own = seen - rules.discount * (seen == 1) + (rules.smoothing + rules.discount * once) * above
    return np.where(kept, own / (totals + rules.smoothing), above)


def _count_words(docs: DataFrame) -> DataFrame:
    """(key, n) over all tokens, summed within each batch first."""

    def run(batches):
        for batch in slices(batches, "text", COUNT_BYTES):
            keys, n = np.unique(_tokens(batch.column("text"))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _pays(gain: np.ndarray, described: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Whether contexts gain more than it costs to describe so many next words."""
    return gain > 0.5 * described * np.log(np.maximum(totals, 2))


def _test_frequent(docs: DataFrame, top: Top, contexts_of, chance_of, size: int, least: int):
    """Tests contexts that are known to all, by all their next words.

    A context is kept if it pays to describe each next word, or only the frequent ones and the rest as if
    it were one word. ``contexts_of`` gives each token's context (-1: none), ``chance_of`` the chance of a
    word in the state of a context's suffix.
    Returns which of the ``size`` contexts are kept, how many of their next words were seen once, the mean
    count of the rare ones, and the keys and counts of those seen ``least`` times.
    """

    def run(batches):
        for batch in slices(batches, "text", COUNT_BYTES):
            rows, codes = _tokens(batch.column("text"))
            words = top.numbers(codes)
            contexts = contexts_of(rows, words)
            inside = np.flatnonzero(contexts >= 0)
            if not len(inside):
                continue
            contexts, words = contexts[inside], words[inside]
            _, first, n = np.unique(_hash(contexts, words), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (contexts[first], words[first], n)), pa.nulls(len(n), pa.float64())], names)
            found, at = np.unique(contexts, return_inverse=True)
            costs = np.bincount(at, np.log(chance_of(contexts, words)), len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found), *[pa.nulls(len(found), pa.int64())] * 2, pa.array(costs)], names)

    names = ["context", "word", "n", "above"]
    counted = docs.select("text").mapInArrow(run, "context long, word long, n long, above double").groupBy("context", "word")
    counted = counted.agg(F.sum("n").alias("n"), F.sum("above").alias("above"))
    own = F.when((F.col("n") >= least) & (F.col("word") > 0), F.col("word"))
    sums = [F.count("word"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.col("n") * F.log("n")), F.lit(0.0)), F.coalesce(F.sum("above"), F.lit(0.0))]
    sums.append(F.count_if(F.col("n") == 1))
    rows = counted.groupBy("context", own.alias("own")).agg(*(x.alias(f"x{i}") for i, x in enumerate(sums))).toArrow()
    context, word = rows["context"].to_numpy(), pc.fill_null(rows["own"], 0).to_numpy()
    parts = [rows[f"x{i}"].to_numpy() for i in range(5)]
    distinct, totals, own_cost, above, once = (np.bincount(context, x, size) for x in parts)
    gain = own_cost - totals * np.log(np.maximum(totals, 1)) - above
    rare = word == 0
    own, n = context[~rare], parts[1][~rare]
    chance = chance_of(own, word[~rare])
    left = 1 - np.minimum(np.bincount(own, chance, size), 1 - 1e-12)
    other = totals - np.bincount(own, n, size)
    joint = np.bincount(own, n * np.log(n / totals[own] / chance), size)
    joint = joint + other * np.log(np.maximum(other, 1) / np.maximum(totals, 1) / left)
    kept = _pays(gain, distinct, totals) | _pays(joint, np.bincount(own, minlength=size), totals)
    rare_next = np.bincount(context[rare], parts[1][rare], size) / np.maximum(np.bincount(context[rare], parts[0][rare], size), 1)
    keys = top.followed(context, word)
    order = np.argsort(keys)[int(rare.sum()) :]
    return kept, once, rare_next, keys[order], np.append(parts[1][order], 0)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Lets Spark delete the shuffle files of each query as soon as it ends."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def train_top(docs: DataFrame, rules: TreeRules = TreeRules()) -> tuple[Top, int, int]:
    """What all tasks know of the texts (column ``text``), the number of buckets for the rest, and that of all tokens."""
    with _shuffles_removed(docs.sparkSession):
        return _train_top(docs, rules)


def _train_top(docs: DataFrame, rules: TreeRules) -> tuple[Top, int, int]:
    counted = _count_words(docs).persist()
    sums = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    total, distinct = int(sums[0]), int(sums[1])
    least = max(2, math.ceil(rules.hot_share * total))
    frequent = counted.filter(F.col("n") >= max(2, math.ceil(rules.word_share * total))).toArrow()
    counted.unpersist()
    words = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    top = Top(words[order], frequent["n"].to_numpy()[order], total, distinct, least, rules)

    def chances(words):
        return np.where(words > 0, top.root[np.maximum(words, 0)], top.rare_chance)

    def after_words(rows, words):
        known = top.frequent(top.history(rows, words)[0])
        return np.where(known > 0, known, -1)

    found = _test_frequent(docs, top, after_words, lambda _, words: chances(words), top.often + 1, least)
    top.kept, top.once, top.rare_next, top.pairs, top.pair_counts = found
    top.pair_kept, top.pair_once = np.zeros(len(top.pair_counts), bool), np.zeros(len(top.pair_counts))

    def after_pairs(rows, words):
        last, before = top.history(rows, words)
        return top.find_pairs(before, last)

    def chance_after_last(pairs, words):
        last = top.pairs[pairs] % len(top.counts)
        below = top.find_pairs(last, words)
        seen = np.where(below >= 0, top.pair_counts[below], top.rare_next[top.frequent(last)])
        return top.after_last(last, seen, chances(words))

    if len(top.pairs):
        found = _test_frequent(docs, top, after_pairs, chance_after_last, len(top.pairs), least)
        top.pair_kept, top.pair_once = np.append(found[0], False), np.append(found[1], 0)
        top.triples, top.triple_counts = found[3:]
    return top, 1 + total // BUCKET_TOKENS, total


#: Data of tokens on their way to be counted, to be scored in their context, and to get the frequency of their
#: word, and sums of texts. Each begins with the number of the text; that of a token is doubled, plus one if
#: the tree learns from the text. Negative numbers ask for the frequency of a word, or tell it.
TO_COUNT = {"text": np.int64, "word": np.int64, "last": np.int32, "before": np.int32}
TO_SCORE = {"text": np.int64, "last": np.int32, "before": np.int32, "seen": np.int32, "chance": np.float32, "tested": np.float32}
TO_WEIGH = {"text": np.int64, "word": np.int64, "own": np.float32, "share": np.float32}
SUMS = {
    "text": np.int64, "base": np.float64, "score": np.float32, "unknown": np.int32, "n_tokens": np.int32,
    "id": np.int64, "has_id": np.uint8,
}
PACKED = "bucket long, data binary"  # buckets of sums are negative, those of words follow those of contexts


def _rounded(values: np.ndarray) -> np.ndarray:
    """To 16 binary digits (within 0.001 %), so that the last byte of each number compresses away."""
    return ((values.astype(np.float32).view(np.uint32) + np.uint32(0x80)) & np.uint32(0xFFFFFF00)).view(np.float32)


def _packed(buckets: np.ndarray, kinds: dict, **columns: np.ndarray) -> pa.RecordBatch:
    """One compressed row for each bucket; columns that are not given are 0.

    The first bytes of all numbers come first, then the second ones, and so on. Tokens with rare words in
    the same places are side by side, which takes less, since hashes do not compress.
    """
    rare = sum((columns[name] < 0).astype(np.int64) << i for i, name in enumerate(("before", "last", "word")) if name in columns)
    order = np.argsort(buckets * 8 + rare, kind="stable")
    buckets = buckets[order]
    starts = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] - 1))
    values = [columns[name].astype(kind)[order] if name in columns else None for name, kind in kinds.items()]
    compress, data = zstandard.ZstdCompressor(level=1).compress, []
    for start, end in zip(starts, [*starts[1:], len(order)]):
        planes = [np.diff(values[0][start:end], prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()]
        for value, kind in zip(values[1:], [*kinds.values()][1:]):
            size = np.dtype(kind).itemsize
            planes.append(bytes(size * (end - start)) if value is None else value[start:end].view(np.uint8).reshape(-1, size).T.tobytes())
        data.append(compress(b"".join(planes)))
    return pa.RecordBatch.from_arrays([pa.array(buckets[starts].astype(np.int64)), pa.array(data, pa.binary())], ["bucket", "data"])


def _unpacked(data: pa.ChunkedArray, kinds: dict) -> Iterator[dict[str, np.ndarray]]:
    width = sum(np.dtype(kind).itemsize for kind in kinds.values())
    unpack = zstandard.ZstdDecompressor().decompress
    for row in data:
        planes = np.frombuffer(unpack(row.as_py()), np.uint8).reshape(width, -1)
        out, at = {}, 0
        for name, kind in kinds.items():
            size = np.dtype(kind).itemsize
            out[name] = np.ascontiguousarray(planes[at : at + size].T).view(kind).ravel()
            at += size
        out["text"] = np.cumsum(out["text"])
        yield out


def _all(data: pa.ChunkedArray, kinds: dict) -> list[np.ndarray]:
    parts = [list(part.values()) for part in _unpacked(data, kinds)]
    return [np.concatenate(column) for column in zip(*parts)]


def _sums(texts: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Adds up tokens' values for each text."""
    found, at = np.unique(texts, return_inverse=True)
    return _packed(-1 - (found >> BLOCK_BITS), SUMS, text=found, **{name: np.bincount(at, x, len(found)) for name, x in columns.items()})


def _added(data: pa.ChunkedArray) -> dict[str, np.ndarray]:
    """The sums of each text of a block, from all parts that hold any."""
    size = 1 << BLOCK_BITS
    sums = {name: np.zeros(size, np.float64 if name in ("base", "score") else np.int64) for name in SUMS}
    for part in _unpacked(data, SUMS):
        text = part.pop("text")
        at = text & (size - 1)  # each text once
        sums["text"][at] = text
        for name, values in part.items():
            sums[name][at] += values
    found = sums["n_tokens"] > 0
    return {name: values[found] for name, values in sums.items()}


def _times(keys: np.ndarray, trains: np.ndarray) -> np.ndarray:
    """How often each token's key occurs in the texts that the tree learns from."""
    at = np.unique(keys, return_inverse=True)[1]
    return np.bincount(at, trains)[at]


def _bucket(keys: np.ndarray, buckets: int, bits: int) -> np.ndarray:
    return ((keys >> np.uint64(bits)) % np.uint64(buckets)).astype(np.int64)


def _count_bucket(data: pa.ChunkedArray, top: Top, buckets: int) -> Iterator[pa.RecordBatch]:
    """Counts the words, pairs and triples that end in a bucket's tokens, and sends on those that it cannot score.

    These are tokens after pairs of words that are not known to all, and rare words after rare words.
    """
    text, word, last, before = _all(data, TO_COUNT)
    trains, rare, alone = text & 1, word < 0, top.after_rare(last)
    root = top.root[np.maximum(word, 0)]
    counted = rare & ~alone  # all occurrences of these words are here
    times = _times(word[counted], trains[counted])
    root[counted] = (times + 1) / top.scale
    asked = text < 0
    told, first = np.unique(word[asked], return_index=True)
    told = {"text": np.full(len(told), -1), "word": told, "own": times[asked[counted]][first]}
    text, word, last, before, trains, rare, alone, root = (x[~asked] for x in (text, word, last, before, trains, rare, alone, root))

    keys = _hash(word, last)
    pairs, state = top.find_pairs(last, word), top.find_pairs(before, last)
    seen = np.where(pairs >= 0, top.pair_counts[pairs], _times(keys, trains))
    seen_longer = _times(_hash(keys, before), trains)
    average = np.where(rare, top.rare_chance, root)
    chance, tested = (top.after_last(last, seen, x) for x in (root, average))
    open_ = ~alone & (before != 0) & (state < 0)
    final = top.after_pair(state, seen_longer, chance)
    own, share = _after_rare(*(x[alone] for x in (last, before, seen, seen_longer, trains, average)), top.rules)
    final[alone] = own + share * root[alone]

    waits = alone & rare
    unknown = rare & ~alone & (root * top.scale < 1.5)
    score = np.where(open_ | waits, 0, np.log10(np.where(waits, 1, final)))
    yield _sums(text >> 1, base=np.where(rare & ~alone, np.log10(root), 0), score=score, unknown=unknown)
    sent = {"text": text, "last": last, "before": before, "seen": seen_longer, "chance": _rounded(chance), "tested": _rounded(tested / chance)}
    yield _packed(_bucket(_hash(last, before)[open_], buckets, 32), TO_SCORE, **{k: v[open_] for k, v in sent.items()})
    sent = {"text": text[waits] >> 1, "word": word[waits], "own": _rounded(own[rare[alone]]), "share": _rounded(share[rare[alone]])}
    for rows in (sent, told):  # few tokens, so fewer buckets
        yield _packed(buckets + _bucket(_hash(rows["word"]), 1 + buckets // 8, 32), TO_WEIGH, **rows)


def _in_context(contexts, seen, trains, chance, tested, rules: TreeRules) -> tuple[np.ndarray, np.ndarray]:
    """One level deeper: tokens' chances, and those for tests, within their contexts, each of which is tested."""
    at = np.unique(contexts, return_inverse=True)[1]
    totals = np.bincount(at, trains)
    own, learnt = totals[at], np.flatnonzero(trains)
    # Each token's part of what its context gains, less its part of the cost of describing the next word.
    gain = np.log(seen[learnt] / own[learnt] / tested[learnt]) - 0.5 * np.log(np.maximum(own[learnt], 2)) / seen[learnt]
    kept = ((np.bincount(at[learnt], gain, len(totals)) > 0) & (totals >= rules.least_count))[at]
    once = np.bincount(at, trains * (seen == 1))[at]
    return _smoothed(kept, seen, once, own, chance, rules), _smoothed(kept, seen, once, own, tested, rules)


def _after_rare(last, before, seen, seen_longer, trains, tested, rules: TreeRules) -> np.ndarray:
    """Two parts of tokens' chances in the contexts of a rare word: ``own``, and ``share`` of the word's frequency."""
    chance = np.repeat([[0.0], [1.0]], len(last), axis=1)  # if the word's frequency were 0, and 1
    for at, contexts, n in ((last != 0, last, seen), (before != 0, _hash(last, before), seen_longer)):
        if at.any():
            chance[:, at], tested[at] = _in_context(contexts[at], n[at], trains[at], chance[:, at], tested[at], rules)
    return np.stack([chance[0], chance[1] - chance[0]])


def _score_bucket(data: pa.ChunkedArray, top: Top) -> pa.RecordBatch:
    """Tests the pairs of words that are a bucket's contexts and scores its tokens."""
    text, last, before, seen, chance, tested = _all(data, TO_SCORE)
    chance = chance.astype(float)
    chance, _ = _in_context(_hash(last, before), seen, text & 1, chance, tested * chance, top.rules)
    return _sums(text >> 1, score=np.log10(chance))


def _weigh_bucket(data: pa.ChunkedArray, top: Top) -> pa.RecordBatch:
    """Scores rare words after rare words, of which all others were counted before."""
    text, word, own, share = _all(data, TO_WEIGH)
    told = text < 0
    order = np.argsort(word[told])
    elsewhere = own[told][order][_find(word[told][order], word[~told])]
    text, word, own, share = (x[~told] for x in (text, word, own, share))
    root = (elsewhere.astype(float) + 1) / top.scale
    return _sums(text, base=np.log10(root), score=np.log10(own + share * root), unknown=root * top.scale < 1.5)


def score_texts(docs: DataFrame, top: Top, buckets: int, total: int) -> DataFrame:
    """Scores each row of (id, text, trains): id, n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` uses word frequencies alone, ``score`` the states of the tree; both are log10
    probabilities of the whole text with its end. ``trains`` tells the texts that the tree learns from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(top)

    def send(batches):
        top = shared.value
        for batch in slices(batches, "text", SCORE_BYTES):
            numbers = batch.column("row").to_numpy()
            trains = batch.column("trains").to_numpy(zero_copy_only=False)
            rows, codes = _tokens(batch.column("text"))
            word = top.numbers(codes)
            last, before = top.history(rows, word)
            pairs = top.find_pairs(last, word)
            state = top.find_pairs(before, last)
            triples = _find(top.triples, top.followed(state, word))
            root = top.root[np.maximum(word, 0)]
            done = (word > 0) & ((last == 0) | (pairs >= 0)) & ((before == 0) | (triples >= 0))
            chance = top.after_pair(state, top.triple_counts[triples], top.after_last(last, top.pair_counts[pairs], root))
            ids = batch.column("id")
            yield _packed(
                -1 - (numbers >> BLOCK_BITS), SUMS, text=numbers, id=pc.fill_null(ids, 0).to_numpy(),
                has_id=pc.is_valid(ids).to_numpy(zero_copy_only=False), n_tokens=np.bincount(rows, minlength=len(numbers)),
                base=np.bincount(rows, np.where(word > 0, np.log10(root), 0), len(numbers)),
                score=np.bincount(rows, np.where(done, np.log10(np.where(done, chance, 1)), 0), len(numbers)),
            )

            word, last, before, text, pairs = (x[~done] for x in (word, last, before, (numbers * 2 + trains)[rows], pairs))
            pair, alone = _hash(word, last), top.after_rare(last)
            ending = np.where(word < 0, _hash(word, word), np.where(pairs < 0, pair, _hash(pair, before)))
            sent = {"text": text, "word": word, "last": last, "before": before}
            yield _packed(_bucket(np.where(alone, _hash(last, last), ending), buckets, 20), TO_COUNT, **sent)
            asked = alone & (word < 0)
            yield _packed(_bucket(ending[asked], buckets, 20), TO_COUNT, text=(text[asked] & 1) - 2, word=word[asked])

    def count(rows: pa.Table) -> pa.Table:
        if rows["bucket"][0].as_py() < 0:
            return rows
        return pa.Table.from_batches(_count_bucket(rows["data"], shared.value, buckets))

    def score(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        if bucket < 0:  # added up, so that they are not all shuffled again
            sums = _added(rows["data"])
            return pa.Table.from_batches([_packed(np.full(len(sums["text"]), bucket), SUMS, **sums)])
        work = _score_bucket if bucket < buckets else _weigh_bucket
        return pa.Table.from_batches([work(rows["data"], shared.value)])

    def add_up(rows: pa.Table) -> pa.Table:
        x = _added(rows["data"])
        ids = pa.array(x["id"], mask=x["has_id"] == 0)
        known, totals = x["n_tokens"] - x["unknown"], np.full(len(ids), total)
        columns = [ids, *map(pa.array, (x["n_tokens"], known, totals, x["base"], x["score"]))]
        return pa.table(columns, ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "id", "text", "trains")
    counted = numbered.mapInArrow(send, PACKED).groupBy("bucket").applyInArrow(count, PACKED)
    scored = counted.groupBy("bucket").applyInArrow(score, PACKED)
    return scored.groupBy("bucket").applyInArrow(
        add_up, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def score_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7, held_fold: int = 2, rules: TreeRules = TreeRules()
) -> DataFrame:
    """Scores every document by a tree of those outside the held-out fold.

    The fold is crc32(id as text) mod ``folds``; rows without an id are in none
    and train. Null and empty texts are just an end. Repeated rows each count.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    held = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % folds == held_fold, F.lit(False))
    texts = texts.withColumn("trains", ~held)
    scored = score_texts(texts, *train_top(texts.filter("trains"), rules))
    return scored.select(F.col("id").alias(id_col), held.alias("held_out"), *scored.columns[1:])
