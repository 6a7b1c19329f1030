"""The stages of the corpus pipeline on a table that the test builds.  The texts are made up."""

import random

from corpus_pipeline import STAGES, run


def test_stages_keep_clean_documents(spark, tmp_path):
    draw = random.Random(2)
    syllables = {"en": ["the", "ing", "and", "er"], "de": ["sch", "ung", "ein", "ä"]}

    def prose(lang, n):
        return " ".join("".join(draw.choices(syllables[lang], k=draw.randint(2, 5))) for _ in range(n))

    clean = [(i, prose(lang, 80), lang, "s", None) for i, lang in enumerate(["en", "de"] * 40)]
    passage = prose("en", 40)
    near = clean[0][1].split()
    near[10] = "changed"
    rows = clean + [(100, clean[3][1], "de", None, 1), (101, passage + " and more", "en", None, None), (102, None, None, None, None),
                    (103, "123 456", "en", None, None), (104, " ".join(near), "en", None, None), clean[5]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    result = run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in result) == list(range(80))
    assert all(r["round_trip"] and r["n_tokens"] == len(r["ids"]) > 0 for r in result)
