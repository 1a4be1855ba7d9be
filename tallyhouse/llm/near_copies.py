"""Near-copy detection: MinHash signatures met in an inverted index of their coordinates.

1. A document is the set of its distinct word shingles. Equal sets form a
   class, represented by one document; only representatives go on.
2. Each signature coordinate with its value is a posting key. Two signatures
   that agree in ``least_matches`` of ``coordinates`` places share a key within
   the rarest ``coordinates - least_matches + 1`` keys of each (prefix), and keys
   that only one signature has need no posting at all (skip).
3. Within a posting list, documents are first compared with one pivot each,
   which joins large families without making all their pairs. The first pivot
   is the document whose keys are the most common, as those of the original of
   many copies are. What is still in different components is then compared
   pair by pair, if the sizes of the sets allow a link.
4. Collisions of a pair are counted over ``BITS`` more coordinates, kept as one bit
   each beside the postings, so that the join itself drops pairs below the
   match threshold, and it yields a pair at the first of its shared keys only.
   The rest are confirmed on their full shingle sets, and links are closed to
   components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.tables import free_name, stored
from tallyhouse.llm.words import slices, split_words, window_codes, word_codes


BITS = 1024
BLOCK = 1024  # postings that each entry of a long list meets in one task
TASK_PAIRS = 8_000_000  # pairs of postings compared in one task, about


@dataclass(frozen=True)
class NearCopyRules:
    """``percent``: least intersection in percent of the union.

    With the defaults a pair at 85 percent is missed with a chance of about
    one in a hundred thousand, closer pairs far more rarely.
    """

    shingle: int = 5
    percent: int = 85
    coordinates: int = 32
    least_matches: int = 18
    pivot_rounds: int = 2

    @property
    def least_bits(self) -> int:
        """Agreeing bits from which a pair is confirmed: 4.5 standard deviations below those expected of a link."""
        chance = (1 + self.percent / 100) / 2
        return int(BITS * chance - 4.5 * (BITS * chance * (1 - chance)) ** 0.5)


def _shingle_sets(texts: pa.Array, size: int):
    """For each text with a word: (row, sorted distinct shingle codes)."""
    rows, words = split_words(pc.ascii_lower(texts))
    codes = word_codes(words)
    ends = np.searchsorted(rows, np.arange(len(texts) + 1))
    for row in np.flatnonzero(np.diff(ends)):
        own = codes[ends[row] : ends[row + 1]]
        yield row, np.unique(window_codes(own, min(size, len(own))))


def _functions(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    drawn = np.random.default_rng(seed).integers(0, 2**64, (2, n), np.uint64)
    return drawn[0] | np.uint64(1), drawn[1]


def _smallest(codes: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over ``codes``."""
    factors, shifts = functions
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(codes), 512):
        hashed = factors[:, None] * codes[None, start : start + 512] + shifts[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def signatures(docs: DataFrame, rules: NearCopyRules) -> DataFrame:
    """(id, text_key, n_shingles, fingerprint, signature) of each row of (id, text).

    ``fingerprint`` identifies the set of shingles; it and ``signature`` are
    null without words.
    """
    functions = _functions(rules.coordinates, 20240229)

    def sign(batches):
        for batch in slices(batches, "text"):
            n = batch.num_rows
            sizes, prints, signs = np.zeros(n, np.int64), [None] * n, [None] * n
            for row, codes in _shingle_sets(batch.column("text"), rules.shingle):
                sizes[row], prints[row] = len(codes), xxhash.xxh3_128_digest(codes.tobytes())
                signs[row] = (_smallest(codes, functions) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            columns = [batch.column("id"), batch.column("text_key"), pa.array(sizes)]
            columns += [pa.array(prints, pa.binary()), pa.array(signs, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", "n_shingles", "fingerprint", "signature"])

    keyed = docs.select("id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(
        sign, "id long, text_key long, n_shingles long, fingerprint binary, signature array<int>"
    )


def shingle_sets(docs: DataFrame, rules: NearCopyRules) -> DataFrame:
    """(id, shingles, bits: array<long>) of each row of (id, text) with a word."""
    functions = _functions(BITS, 20240301)

    def collect(batches):
        for batch in slices(batches, "text"):
            found = list(_shingle_sets(batch.column("text"), rules.shingle))
            ids = batch.column("id").take(pa.array([row for row, _ in found], pa.int64()))
            sets = pa.array([codes.view(np.int64) for _, codes in found], pa.list_(pa.int64()))
            odd = [(_smallest(codes, functions) >> np.uint64(20)) & np.uint64(1) for _, codes in found]
            bits = pa.array([np.packbits(x.astype(bool)).view(np.int64) for x in odd], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, sets, bits], ["id", "shingles", "bits"])

    return docs.select("id", "text").mapInArrow(collect, "id long, shingles array<long>, bits array<long>")


def _alike(left: str, right: str, rules: NearCopyRules):
    """Whether two columns of bits agree in as many places as those of a link."""
    apart = [F.bit_count(F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i)))) for i in range(BITS // 64)]
    return reduce(lambda a, b: a + b, apart) <= BITS - rules.least_bits


def postings(classes: DataFrame, rules: NearCopyRules) -> DataFrame:
    """(key, id, n_shingles, common): the prefix of each signature, without keys that no other has.

    ``common`` is how many signatures have the keys of the whole signature, in sum.
    """
    place = F.posexplode("signature").alias("place", "value")
    key = F.shiftleft(F.col("place").cast("long"), 32).bitwiseOR(F.col("value").cast("long").bitwiseAND(0xFFFFFFFF))
    keys = classes.select("id", "n_shingles", place).select("id", "n_shingles", key.alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "shared-keys")
    prefix = rules.coordinates - rules.least_matches + 1
    unshared = rules.coordinates - F.size("found")
    return (
        keys.join(shared, "key")
        .groupBy("id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("found"), F.sum("n").alias("common"))
        .filter(unshared < prefix)
        .select("id", "n_shingles", "common", F.explode(F.slice("found", F.lit(1), prefix - unshared)).alias("entry"))
        .select(F.col("entry.key").alias("key"), "id", "n_shingles", "common")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, rules: NearCopyRules) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    near = stored(pairs.distinct(), "pairs")
    for end in ("a", "b"):
        near = near.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return near.filter(100 * common >= rules.percent * union).select("a", "b")


def _open_pairs(members: DataFrame, rules: NearCopyRules) -> DataFrame:
    """The pairs (a, b) of different components that share a key and look alike, once each.

    ``members`` holds the postings of open keys, each with ``n``, the length of its list.
    A long list meets itself in blocks, so that many tasks share its pairs.
    """
    whole = [F.first(c).alias(c) for c in ("component", "n_shingles", "bits")]
    entries = F.collect_list(F.struct("key", F.ceil(F.col("n") / BLOCK).alias("blocks"))).alias("entries")
    grouped = members.groupBy("id").agg(entries, *whole).withColumn("keys", F.col("entries.key"))
    left = stored(grouped.select("*", F.inline("entries")).drop("entries"), "open-postings")
    work = left.groupBy("key").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0]
    tasks = 1 + (work or 0) // TASK_PAIRS
    x = left.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    y = left.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    x, y = (side.repartition(tasks, "key", "block").alias(name) for side, name in ((x, "x"), (y, "y")))
    same = (F.col("x.key") == F.col("y.key")) & (F.col("x.block") == F.col("y.block"))
    low, high = (f("x.n_shingles", "y.n_shingles") for f in (F.least, F.greatest))
    apart = (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
    apart &= 100 * low >= rules.percent * high
    once = F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
    met = x.join(y, same & apart & _alike("x.bits", "y.bits", rules) & once)
    return met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _links(docs: DataFrame, classes: DataFrame, rules: NearCopyRules) -> DataFrame:
    """(id, component) of the representatives that have a link."""
    posted = stored(postings(classes, rules), "postings")
    wanted = posted.select("id").distinct().join(classes.select("id", "first_id", "text_key"), "id")
    keyed = docs.select(F.col("id").alias("first_id"), F.xxhash64("text").alias("text_key"), "text")
    texts = keyed.join(wanted, ["first_id", "text_key"])
    sets = stored(shingle_sets(texts, rules).dropDuplicates(["id"]), "shingles")
    posted = stored(posted.join(sets.select("id", "bits"), "id"), "postings")

    links, parts = None, docs.select(F.col("id"), F.col("id").alias("component")).limit(0)
    for turn in range(rules.pivot_rounds + 1):
        known = posted.join(parts, "id", "left")
        members = stored(known.withColumn("component", F.coalesce("component", "id")), "posted-components")
        first = F.struct(-F.col("common"), "id") if not turn else F.struct(F.xxhash64("id", F.lit(turn)), "id")
        pivot = F.min_by(F.struct("id", "component", "bits"), first)
        ends = F.min("component").alias("low"), F.max("component").alias("high")
        open_keys = members.groupBy("key").agg(pivot.alias("pivot"), F.count(F.lit(1)).alias("n"), *ends)
        open_keys = stored(open_keys.filter("low <> high").select("key", "pivot", "n"), "open-keys")
        if open_keys.isEmpty():
            break
        if turn < rules.pivot_rounds:
            met = members.join(open_keys, "key").filter(F.col("component") != F.col("pivot.component"))
            met = met.filter(_alike("bits", "pivot.bits", rules))
            pairs = met.select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b"))
        else:
            pairs = _open_pairs(members.join(open_keys.select("key", "n"), "key"), rules)
        found = stored(_confirmed(pairs, sets, rules), "links")
        links = found if links is None else links.unionByName(found)
        parts = stored(connected_components(links), "components")
    return parts


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: NearCopyRules = NearCopyRules()
) -> DataFrame:
    """One row per row of ``docs``: its id, text_key, n_shingles, component_id and kept.

    Words are compared with A-Z lowered. A text with fewer words than a shingle
    is one shingle; null, empty and blank texts have none and link with
    nothing. ``component_id`` is the smallest id that links reach, and ``kept``
    marks the documents that carry it. Rows without an id have no component
    and are kept. ``text_key`` (a hash of the text) tells apart rows that repeat
    an id with another text. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(texts, rules), "signatures")
    with_id = signed.filter("id is not null and fingerprint is not null")
    first = F.min_by(F.struct(F.col("id").alias("first_id"), "text_key", "n_shingles", "signature"), "id").alias("first")
    sets = with_id.groupBy("fingerprint").agg(first)
    classes = stored(sets.select(F.monotonically_increasing_id().alias("id"), "fingerprint", "first.*"), "classes")
    parts = _links(texts, classes.drop("fingerprint"), rules)
    reached = classes.select("id", "fingerprint", "first_id").join(parts, "id", "left")
    reached = stored(reached.withColumn("component", F.coalesce("component", "id")), "reached")
    smallest = reached.groupBy("component").agg(F.min("first_id").alias("smallest"))
    named = stored(reached.join(smallest, "component").select("fingerprint", "smallest"), "named-classes")
    component = F.when(F.col("id").isNotNull(), F.coalesce("smallest", "id"))
    return signed.drop("signature").join(named, "fingerprint", "left").select(
        F.col("id").alias(id_col), "text_key", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: NearCopyRules = NearCopyRules()
) -> DataFrame:
    """One document of each component, with the columns of ``docs``; repeated rows go too."""
    key, number = free_name(docs, "text_key"), free_name(docs, "kept_id")
    kept = near_copies(docs, id_col, text_col, rules).filter("kept")
    kept = stored(kept.select(F.col(id_col).alias(number), F.col("text_key").alias(f"{key}__")).distinct(), "kept")
    keyed = docs.withColumn(key, F.xxhash64(text_col))
    same = keyed[id_col].eqNullSafe(kept[number]) & (keyed[key] == kept[f"{key}__"])
    return keyed.join(kept, same).dropDuplicates([id_col, key]).select(*docs.columns)
