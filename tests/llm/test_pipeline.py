from collections import Counter

import corpus_pipeline
from tests.llm.tables import prose


def test_stages_take_effect(spark, scratch_dir):
    good = [prose(i, 60) for i in range(240)]
    bad = [" ".join(w.upper() + "!!" for w in prose(i, 60).split()) for i in range(1000, 1120)]
    item = prose(7000, 30)
    texts = [*good, *bad, good[0], good[1] + " ", prose(1, 20) + " " + item + " " + prose(2, 20), None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    write("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, int(i < 240), 0) for i in range(360) if i % 3], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, item)], "item_id long, text string")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept.append(stage(spark, kept[-1], scratch_dir).cache())
        assert kept[-1].columns == docs.columns
    ids = [{r.doc_id for r in k.collect()} for k in kept]
    assert len(ids[1] & set(range(240))) >= 236 and not ids[1] & set(range(240, 360))
    assert not ids[2] & {360, 361} and 362 in ids[2] and 362 not in ids[3] and ids[2] - ids[3] == {362}
    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.columns == [*docs.columns, "shard"]
    counts = Counter(r.doc_id for r in result.collect())
    assert set(counts) <= ids[3] and max(counts.values()) <= 3
