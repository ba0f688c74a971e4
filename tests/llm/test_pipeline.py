"""The pipeline's stages on made-up documents."""

import random

import corpus_pipeline as C

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    rng = random.Random(6)
    prose = [" ".join(rng.choices([f"word{i}" for i in range(200)], k=80)) for _ in range(300)]
    texts = prose + [prose[0], prose[1] + " word7", "".join(rng.choices("#$%&*!QXZ", k=500)), None, "", "  "]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    left = {}
    for name, stage in C.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), SCHEMA)
        left[name] = [r.doc_id for r in docs.collect()]
    assert 302 not in left["quality"] and len(left["quality"]) >= 300
    assert 300 not in left["exact copies"] and 301 in left["exact copies"]
    assert 301 not in left["near copies"] and 1 in left["near copies"]
    assert set(left["source mix"]) <= set(left["near copies"])
    words = sum(len(r.text.split()) for r in docs.collect())
    assert abs(words - 1.5 * 80 * len([i for i in left["near copies"] if i < 300])) < 10
    packed = C.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(left["source mix"])


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert C.run(spark, str(tmp_path)).collect() == []
