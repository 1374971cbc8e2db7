"""Stages of the corpus pipeline on small tables."""

import random

import corpus_pipeline


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "Yes"), (2, "new york"), (3, f"{passage} eleven")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "yes we were in New York"), (2, f"so {passage} it is"), (3, None)], "doc_id long, text string")
    left = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_language_stage_drops_what_no_profile_covers(spark):
    rng = random.Random(5)
    text = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(80))
    english, french = ["th", "er", "on", "an", "re"], ["eau", "que", "ai", "ou", "é"]
    made = [(k, text(french if k % 2 else english), ["en", "fr"][k % 2] if k < 30 else None) for k in range(40)]
    made += [(50, "все люди рождаются свободными и равными", None), (51, text("bcdfghjkmpqvwxz"), None), (52, "12 !", None), (53, None, "en")]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    left = lambda rows: sorted(r.doc_id for r in corpus_pipeline.known_language(spark, rows, "").collect())
    assert left(docs) == list(range(40))
    assert left(docs.selectExpr("doc_id", "text", "cast(null as string) lang")) == [*range(40), 50, 51]  # no profile to compare with
