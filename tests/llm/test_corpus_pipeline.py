"""The whole corpus pipeline on odd rows; the texts and the key are made up."""

from __future__ import annotations

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.llm.mixing import mix_sources

WORDS = "river stone amber walks under quiet lamps while seven boats carry salt toward morning bells and paper kites rise over"


def text(i: int) -> str:
    return " ".join(f"{w}{i * 7 % 11}" if k % 3 else f"{w}{i}" for k, w in enumerate((WORDS + " " + WORDS[::-1]).split())) + "."


def rows():
    whole = [(i, text(i), "en", f"s{i % 3}" if i % 4 else None, 1, "mine") for i in range(12)]
    odd = [(20, None, None, None, None, None), (21, "", "en", "s0", 0, ""), (22, "short", "en", "s1", 5, None)]
    copies = [(30, text(3), "en", "s2", 1, "copy"), whole[5]]
    secret = [(40, text(40) + "\npassword=Zq8vT1xPw7Lm", "en", "s1", 1, "secret")]
    return whole + odd + copies + secret


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix_slot string"


def test_all_stages_over_odd_rows(spark, scratch):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*SCHEMA.replace(",", "").split()[::2], "mix_slot_", "pieces"]
    kept = {r.doc_id: r for r in found.collect()}
    assert len(kept) == found.count() == 13
    assert kept.keys() - {3, 30} == {*range(12), 40} - {3} and all(r.pieces for r in kept.values())
    assert kept[4].mix_slot == "mine" and kept[4].text == text(4) and "Zq8vT1xPw7Lm" not in kept[40].text


def test_an_empty_table_stays_empty(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()


def test_jobs_return_a_row_for_each_document(spark, scratch):
    spark.createDataFrame(rows()[:16], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    for job in (jobs.encoded_pieces, jobs.mixed_sources, jobs.line_quality, jobs.deduplicated_lines, jobs.infill_texts):
        assert job(spark, scratch).count() == 16, job.__name__


def test_last_stage_returns_the_mixed_order(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "'some text' as text", "if(id % 4 = 0, 'a', 'b') as source")
    mixed = {r.doc_id: r.mix_slot for r in mix_sources(docs).collect()}
    stage = dict(corpus_pipeline.STAGES)["pieces"]
    got = stage(spark, docs.repartition(7, "doc_id"), "").collect()
    assert {r.doc_id: r.mix_slot for r in got} == mixed
    assert [r.mix_slot for r in got] == sorted(mixed.values())
