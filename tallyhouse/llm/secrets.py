"""Secret scan: fixed patterns, and character Markov models for random strings.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Beyond them, every other long run of key characters is scored by two
first-order Markov models over its characters, one of random strings and one
of ordinary identifiers, and reported if the log-likelihood ratio is high.
All of it is DataFrame expressions without a shuffle of texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import free_name

#: (kind, pattern, group that must be long enough, its least length), in the order of reports.
PATTERNS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
KEY_CHARACTERS = "A-Za-z0-9+/_=-"
SPANS = "array<struct<start:int,rank:int,stop:int,kind:string>>"
CODES = 128
SYMBOLS = 66  # characters that keys are made of
SMOOTHING = 10.0  # in pairs
BLOCK = 256
LEAST_DISTINCT = 8  # different characters; rulers and repeated marks have fewer
LONGEST_NAME = 200  # of those that the models learn from
NAME = (
    "^[_/=+-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})([_/=+-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))+[_/=+-]*$"
    "|^[A-Z]?[a-z]{2,}([A-Z][a-z]{2,})+$"
)
COMMON_WORDS = """
    access account action active address admin agent alert amount answer array article asset author backup balance
    batch binary block board branch browser buffer build button cache calendar category center change channel chart
    check child client clock cluster code collection color column command comment common company config connection
    contact content context control copy count country create currency current customer data database date debug
    default delete delivery detail device digest direct display document domain download driver east edit element
    email empty enable encode engine entry error event example export factory feature field file filter first flag
    folder format frame function gallery general global graph group handler header health height helper history
    home image import index info input install integer item journal json keyboard label language last layout length
    level library license link list local location login logo machine main manager market master match media member
    memory menu message method metric mobile model module monitor month mouse name network news next node notice
    number object office online option order output owner package page panel parent parser partner path payment
    phone picture player plugin point policy position post power preview price print private process product
    profile project property public quality query question queue quick random range read record region release
    remote report request reset resource response result return review role route rule sample schedule schema
    science screen script search section select sequence server service session setting shadow share signal simple
    size source space stack start state static status storage store stream string style subject submit summary
    support switch symbol system table target task team template test text theme thread time title topic total
    track transfer type unit update upload user utility value vector version video view virtual volume warning
    water website weight widget width window world write year zone
"""


@dataclass(frozen=True)
class SecretRules:
    """``least_ratio``: log-likelihood ratio (natural) from which a string counts as random."""

    least_length: int = 20
    least_ratio: float = 14.0
    mask: str = "[secret]"


def _running_total(sizes: Column) -> Column:
    """Sums of all elements up to each one, in blocks so that long arrays stay cheap."""

    def totals(numbers: Column, start: Column) -> Column:
        first = F.struct(start.cast("long").alias("sum"), F.array().cast("array<long>").alias("all"))
        return F.aggregate(
            numbers,
            first,
            lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.array_append(a["all"], a["sum"] + x).alias("all")),
            lambda a: a["all"],
        )

    starts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda at: F.slice(sizes, at, F.lit(BLOCK)))
    sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda a, x: a + x))
    before = F.concat(F.array(F.lit(0).cast("long")), totals(sums, F.lit(0)))
    return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), totals))


def _spans(text: Column, pattern: str, kind: str, rank: int, keep) -> Column:
    """Spans of the matches that ``keep(matches)``, an array of booleans, accepts."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    sizes = F.zip_with(gaps, matches, lambda g, m: F.length(g) + F.coalesce(F.length(m), F.lit(0)))
    made = F.zip_with(
        F.zip_with(_running_total(sizes), matches, lambda end, m: F.struct(end.alias("end"), F.length(m).alias("n"))),
        keep,
        lambda s, ok: F.when(
            ok,
            F.struct(
                (s["end"] - s["n"]).cast("int").alias("start"),
                F.lit(rank).alias("rank"),
                s["end"].cast("int").alias("stop"),
                F.lit(kind).alias("kind"),
            ),
        ),
    )
    return F.filter(made, lambda s: s.isNotNull())


def _at_least(values: Column, least: int) -> Column:
    return F.transform(values, lambda value: F.length(value) >= least)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns (start, rank, stop, kind), by start and then kind."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        long_enough = _at_least(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), least)
        spans = _spans(text, pattern, kind, rank, long_enough)
        found.append(F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS)))
    return F.sort_array(F.concat(*found))


def _candidates(text: Column, rules: SecretRules) -> tuple[str, Column]:
    pattern = f"[{KEY_CHARACTERS}]{{{rules.least_length},}}"
    return pattern, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _common_names() -> list[str]:
    """Pairs of common words in the ways that names are written, some with numbers."""
    words, made = COMMON_WORDS.split(), []
    for k, word in enumerate(words):
        for step in (1, 7, 31):
            parts = [word, words[(k + step) % len(words)], words[(k + 2 * step) % len(words)]]
            titled = "".join(x.title() for x in parts)
            made += ["_".join(parts), "-".join(parts), "/" + "/".join(parts), "_".join(parts).upper(), titled, word + titled]
        made += [f"{word}-{2000 + k % 30}-{k % 12 + 1:02}-{k % 28 + 1:02}", f"{word}_{k * 7919}", f"{word}{k % 10}={k * k * 104729}"]
    return made


def ordinary_strings(docs: DataFrame, text_col: str = "text", rules: SecretRules = SecretRules()) -> DataFrame:
    """(value, secret = false): names of common words, and the long names of the texts, each once.

    A string of a text is a name only if its separators or capitals cut it into
    whole words and short numbers, which random strings hardly ever allow.
    """
    common = docs.sparkSession.range(1).select(F.explode(F.split(F.lit(" ".join(_common_names())), " ")).alias("value"))
    strings = docs.select(F.explode(_candidates(F.coalesce(F.col(text_col), F.lit("")), rules)[1]).alias("value"))
    names = strings.filter((F.length("value") <= LONGEST_NAME) & F.col("value").rlike(NAME))
    return common.unionByName(names).distinct().withColumn("secret", F.lit(False))


def _codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.ascii(c))


def _steps(value: Column) -> Column:
    """Codes of neighbouring characters, as places in a table of all pairs."""
    codes = _codes(value)
    return F.zip_with(
        F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: a * CODES + b
    )


def train_ratio(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratios, random against ordinary, of every pair of character codes.

    ``labelled`` has (value: ASCII text, secret: boolean). Only counts of
    character pairs reach the driver, at most two for each pair of codes. Rare pairs
    lean on how common their second character is; a side without samples is uniform.
    """
    steps = labelled.filter("length(value) > 1 and secret is not null").groupBy("value", "secret").count()
    pairs = steps.select("secret", "count", F.explode(_steps(F.col("value"))).alias("step"))
    counts = {(r.secret, r.step): r.n for r in pairs.groupBy("secret", "step").agg(F.sum("count").alias("n")).collect()}
    left: dict[tuple[bool, int], int] = defaultdict(int)
    reached: dict[tuple[bool, int], int] = defaultdict(int)
    for (secret, step), n in counts.items():
        left[secret, step // CODES] += n
        reached[secret, step % CODES] += n
    total = {side: sum(n for (secret, _), n in left.items() if secret == side) for side in (True, False)}

    def log_chance(secret: bool, step: int) -> float:
        anywhere = (reached[secret, step % CODES] + 0.5) / (total[secret] + 0.5 * SYMBOLS)
        return math.log((counts.get((secret, step), 0) + SMOOTHING * anywhere) / (left[secret, step // CODES] + SMOOTHING))

    return [log_chance(True, step) - log_chance(False, step) for step in range(CODES * CODES)]


def secret_spans(text: Column, ratio: list[float], rules: SecretRules = SecretRules()) -> Column:
    """All spans of a text: those of the patterns, and random strings that touch none of them."""
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratio)), ",").cast("array<double>")

    def is_random(value: Column) -> Column:
        total = F.aggregate(_steps(value), F.lit(0.0), lambda a, step: a + F.get(table, step))
        varied = F.size(F.array_distinct(F.split(value, ""))) >= LEAST_DISTINCT
        return varied & (total >= rules.least_ratio)

    pattern, candidates = _candidates(text, rules)
    verdicts = F.transform(candidates, is_random)
    added = F.when(
        F.exists(verdicts, lambda ok: ok), _spans(text, pattern, RANDOM, len(PATTERNS), verdicts)
    ).otherwise(F.array().cast(SPANS))
    known = pattern_spans(text)
    apart = F.filter(
        added, lambda a: ~F.exists(known, lambda k: (k["start"] < a["stop"]) & (a["start"] < k["stop"]))
    )
    return F.sort_array(F.concat(known, apart))


def scan_secrets(
    docs: DataFrame, out: str, text_col: str = "text", rules: SecretRules = SecretRules(), labelled: DataFrame | None = None
) -> DataFrame:
    """``docs`` with an array column ``out`` of secrets: start, stop (code points) and kind.

    The models are trained from ``labelled`` (value, secret). Without it, all key
    characters are equally likely in random strings, and ``ordinary_strings`` are
    the identifiers. Null texts count as empty; repeated rows are scanned alike.
    """
    ratio = train_ratio(ordinary_strings(docs, text_col, rules) if labelled is None else labelled)
    return docs.withColumn(out, secret_spans(F.coalesce(F.col(text_col), F.lit("")), ratio, rules))


def mask_secrets(docs: DataFrame, text_col: str = "text", rules: SecretRules = SecretRules()) -> DataFrame:
    """``docs`` with every secret replaced by ``rules.mask``; other texts stay as they are."""
    out = free_name(docs, "secrets")
    found = scan_secrets(docs, out, text_col, rules)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        part = F.substring(F.col(text_col), done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"], F.array_append(done["parts"], part)).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), parts.alias("parts"))

    def close(done: Column) -> Column:
        rest = F.substring(F.col(text_col), done["at"] + 1, F.length(F.col(text_col)))
        return F.array_join(F.array_append(done["parts"], rest), rules.mask)

    masked = F.when(F.size(out) > 0, F.aggregate(out, start, step, close)).otherwise(F.col(text_col))
    return found.withColumn(text_col, masked).select(*docs.columns)


def span_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of pattern spans by kind, their SHA-256, and all spans as text."""
    found = scan_secrets(docs.select(F.col(id_col), F.col(text_col).alias("text")), "found", "text")
    base = F.filter("found", lambda s: s["kind"] != RANDOM)
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ","
    )
    counts = [
        F.size(_of_kind(F.col("found"), kind)).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS
    ]
    return found.select(id_col, *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
