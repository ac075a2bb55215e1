"""The corpus pipeline as a whole, on made-up documents."""

import pytest

import corpus_pipeline


@pytest.fixture
def root(spark, tmp_path):
    """Made-up texts: toxic, copied, nearly copied, quoting a benchmark, clean and empty ones."""
    clean = [" ".join(f"{chr(97 + n % 26)}word{n}x{k}" for k in range(40)) for n in range(40)]
    toxic = [f"{t} you horridbleep moronbleep {n}" for n, t in enumerate(clean[:20])]
    item = " ".join(f"question{k}" for k in range(30))
    texts = [*clean, *toxic, clean[3].replace(" ", "  "), f"{clean[4]} changed", f"{clean[5]} {item}", "", None]
    labels = [(i, 0, int(40 <= i < 60)) for i in range(60)]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_its_own_and_a_failed_run_goes_on(spark, root, monkeypatch):
    folder = f"{root}/run"

    def fail(*_):
        raise RuntimeError("lost")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("decontamination", fail), *stages[4:]])
    with pytest.raises(RuntimeError, match="lost"):
        corpus_pipeline.run(spark, root, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, fail if k < 3 else stage) for k, (name, stage) in enumerate(stages)])
    mix = corpus_pipeline.run(spark, root, folder)
    ids = {name: {r["doc_id"] for r in spark.read.parquet(f"{folder}/{name}").collect()} for name, _ in stages}
    assert not ids["toxicity"] & set(range(40, 60)) and set(range(40)) <= ids["toxicity"]
    assert ids["toxicity"] - ids["exact_dedup"] == {60, 64}
    assert ids["exact_dedup"] - ids["near_dedup"] == {61}
    assert ids["near_dedup"] - ids["decontamination"] == {62}
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "repetition"] and mix.count() > 0


def test_empty_documents_pass_through(spark, root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
