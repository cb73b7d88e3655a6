"""The pipeline from documents to training tokens, on small made-up tables."""

import os
import random

import pytest

import corpus_pipeline
from eventlens.llm import bpe
from eventlens.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def write_tables(spark, docs, labels):
    folder = scratch_path(spark, "pipeline-input")
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


@pytest.fixture(scope="module")
def stages(spark):
    """Ids and texts after each stage, by its name. A made-up insult stands in for toxic words."""
    rng = random.Random(3)

    def text(lines=6):
        return "\n".join(" ".join(f"w{rng.randrange(3000)}" for _ in range(15)) for _ in range(lines))
    docs = [(i, text() + ("\nblorgface you blorgface" if i % 3 == 0 else ""), rng.choice(["a", "b", None])) for i in range(600)]
    clean = [t for i, t, _ in docs if i % 3]
    docs += [(1000 + i, clean[i], "a") for i in range(20)]  # whole copies
    docs += [(2000 + i, " ".join(clean[20 + i].split()[:-2] + ["changed"]), "b") for i in range(20)]  # other line breaks, near copies
    docs += [(3000, None, "a"), (3001, "", "a"), (None, "a text without an id", None)]
    folder = write_tables(spark, docs, [(i, int(i % 3 == 0)) for i in range(600)])
    made, found = spark.read.parquet(os.path.join(folder, "documents.parquet")), {}
    columns = made.columns
    for name, stage in corpus_pipeline.STAGES:
        path = scratch_path(spark, name)
        stage(spark, made, folder).write.parquet(path)
        made = spark.read.parquet(path)
        assert made.columns == columns + ["token_ids"] * (name == "encode")
        found[name] = made.collect()
    return {i: t for i, t, _ in docs}, found


def test_each_decision_takes_effect(stages):
    texts, found = stages
    kept = {name: {r.doc_id for r in rows} for name, rows in found.items()}
    toxic = {i for i in range(600) if i % 3 == 0}
    assert len(kept["toxicity"] & toxic) < 10 and len(set(texts) - toxic - kept["toxicity"]) < 10
    assert {3000, 3001, None} <= kept["near_duplicates"]
    # Of whole copies the first stays, and no text is emptied.
    assert not any(i is not None and 1000 <= i < 1020 for i in kept["line_dedup"])
    assert all(r.text.split() for r in found["line_dedup"] if r.doc_id not in (3000, 3001))
    assert all(r.n_chars == len(r.text) for r in found["line_dedup"] if r.text is not None)
    # Of near copies the first stays as well.
    near = {i for i in kept["line_dedup"] if i is not None and 2000 <= i < 2020}
    assert len(near) >= 15 and not near & kept["near_duplicates"]
    assert kept["line_dedup"] - kept["near_duplicates"] == near


def test_mixed_texts_are_encoded(stages):
    _, found = stages
    codec = bpe.Codec(bpe.read_ranks())
    assert len(found["encode"]) == len(found["mix_sources"]) > 0
    assert {r.doc_id for r in found["mix_sources"]} <= {r.doc_id for r in found["near_duplicates"]}
    for row in found["encode"]:
        assert codec.decode(row.token_ids) == (row.text or "").encode()


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, write_tables(spark, [], [])).count() == 0
