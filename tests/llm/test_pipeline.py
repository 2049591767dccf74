"""The stages of the document pipeline over a few made-up documents, written as landed tables."""

import random

import corpus_pipeline

WORDS = "river stone market garden window letter bridge winter summer paper music table silver cloud forest".split()


def prose(rng, lines=12):
    return "\n".join(" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(lines))


def junk(rng, lines=12):
    return "\n".join(" ".join(rng.choices(["$$$", "CLICK", "###", "buy!!", "|||", "%%"], k=5)) for _ in range(lines))


def test_every_stage_takes_effect(spark, documents, work_dir):
    rng = random.Random(12)
    texts = {i: prose(rng) for i in range(120)} | {i: junk(rng) for i in range(120, 180)}
    labels = [(i, int(i < 120), 0) for i in texts]
    texts |= {i + 1000: texts[i] for i in range(10)}                      # exact copies
    texts[2000] = prose(rng) + " password=hunter2hunter2 " + prose(rng)   # a made-up credential
    docs = documents([(i, t, "ab"[i % 2]) for i, t in texts.items()])
    docs.write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{work_dir}/labels.parquet")

    kept, stages = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        folder = f"{work_dir}/{len(stages)}"
        stage(spark, kept, work_dir).write.parquet(folder)
        kept = stages[name] = spark.read.parquet(folder)
        if name != "tokens":
            assert kept.columns == docs.columns
    ids = {name: {r["doc_id"] for r in df.select("doc_id").collect()} for name, df in stages.items()}
    assert ids["quality classifier"] == {i for i in texts if not 120 <= i < 180}
    groups = {frozenset((i, i + 1000)) for i in range(10)}
    assert all(len(g & ids["near duplicates"]) == 1 for g in groups)
    assert ids["near duplicates"] | set().union(*groups) == ids["quality classifier"]
    cleaned = {r["doc_id"]: r["text"] for r in stages["secret scan"].collect()}
    assert cleaned == {i: texts[i].replace("password=hunter2hunter2", "[secret]") for i in ids["near duplicates"]}
    assert ids["source mix"] <= ids["secret scan"]
    assert stages["tokens"].count() == stages["source mix"].count() > len(ids["source mix"])
    whole = corpus_pipeline.run(spark, work_dir)
    assert sorted(r["doc_id"] for r in whole.collect()) == sorted(r["doc_id"] for r in stages["tokens"].collect())
