"""Secret spans against Python's own regular expressions. All secrets are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import string

from tallyhouse.llm.secrets import mask_secrets, scan_secrets, span_digest, train_ratio

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def spans(text):
    text = text or ""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [s for *_, s in sorted(found)]


def texts():
    draw = random.Random(1)
    parts = ["Password: hunter22x", "token=ab", "token=token:abcdefgh", "api_key = 'Zz9+/=aa'", "é𝄞 ", "AKIA" + "Q7" * 9, "AKIAAKIA12"]
    parts += ["0123456789abcdef" * 2, "deadbeef", 'SECRET"="a.b-c_d', "plain words here", "\n", "passwd:=x=y=z1"]
    made = [None, "", "x" * 40_000 + " secret: abcdef1", " ".join(["token=abcdef12"] * 700)]
    return made + ["".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(60)]


def test_pattern_spans_match_python(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    got = {r.doc_id: r for r in span_digest(spark.createDataFrame(rows, "doc_id long, text string, found string")).collect()}
    for i, text, _ in rows:
        expected = spans(text)
        assert [s for s in got[i].spans.split(",") if s and not s.startswith("random")] == expected
        assert got[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert (got[i].n_assign, got[i].n_hex) == tuple(sum(s.startswith(k) for s in expected) for k in ("assign", "hex"))


def test_models_tell_random_strings_from_identifiers(spark):
    draw = random.Random(2)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=32)) for _ in range(400)]
    word = lambda: draw.choice(["user", "account", "settings", "handler", "request", "message", "stream", "buffer"])
    names = ["_".join(word() for _ in range(5)) for _ in range(400)]
    labelled = [(v, True) for v in keys[:300]] + [(v, False) for v in names[:300]] + [(None, True), ("", None)]
    docs = spark.createDataFrame([(i, f"see {v} there") for i, v in enumerate(keys[300:] + names[300:])], "doc_id int, text string")
    found = scan_secrets(docs, "s", labelled=spark.createDataFrame(labelled, "value string, secret boolean"))
    hits = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.s] for r in found.collect()}
    assert sum(hits[i] == [("random", 4, 36)] for i in range(100)) >= 98
    assert not any(hits[i] for i in range(100, 200))


def test_bare_keys_are_found_without_labels(spark):
    draw = random.Random(3)  # all keys are made up for the test
    base62, base64 = string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/"
    make = lambda letters, n: "".join(draw.choices(letters, k=n))
    keys = [make(base62, 40) for _ in range(100)] + [make(base64, 43) + "=" for _ in range(100)]
    keys += ["ghp_" + make(base62, 36) for _ in range(100)] + [make("0123456789ABCDEF", 40) for _ in range(100)]
    names = ["customer_delivery_addresses", "/assets/gallery/thumbnails/2024/05", "AbstractConnectionFactoryBean"]
    names += ["MAX_UPLOAD_RETRY_SECONDS", "-" * 40, "=-" * 20, "12345678901234567890", "Donaudampfschifffahrtsgesellschaft"]
    docs = spark.createDataFrame([(i, f"see {v} there") for i, v in enumerate(keys + names)], "doc_id int, text string")
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    for kind in range(0, 400, 100):
        assert sum(masked[i] == "see [secret] there" for i in range(kind, kind + 100)) >= 98
    assert [masked[400 + i] for i in range(len(names))] == [f"see {v} there" for v in names]


def test_masking_changes_only_secrets(spark):
    rows = [(1, "a token=abcdef12 b"), (2, "clean"), (None, None), (4, ""), (4, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, secrets int")
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in masked.na.fill("-").collect()) == sorted(
        [("1", "a [secret] b"), ("2", "clean"), ("None", "-"), ("4", ""), ("4", "")]
    )
    assert mask_secrets(docs.limit(0)).count() == 0
    assert set(train_ratio(spark.createDataFrame([], "value string, secret boolean"))) == {0.0}
