"""All stages of the corpus pipeline on small made-up documents with odd rows."""

import random

import corpus_pipeline
from reelkit.llm import pieces

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLASHES = ["_row", "_size", "_copy", "_passes", "row", "doc", "size", "slot"]


def test_stages_keep_columns_and_one_row_of_each_text(spark, tmp_path):
    rng = random.Random(9)
    words = ["the", "river", "runs", "past", "old", "stone", "houses", "where", "people", "trade", "salt",
             "fish", "cloth", "every", "morning", "until", "noon", "bells", "ring", "again"]
    prose = [" ".join(rng.choices(words, k=120)).capitalize() + "." for _ in range(30)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(prose)]
    rows += [(100 + i, t.replace(" ", "  "), "en", None, len(t)) for i, t in enumerate(prose[:10])]
    rows += [(200, prose[11] + " End", None, "s1", None), rows[3], rows[3], (4, prose[5], "en", "s2", 1),
             (None, prose[0], "en", "s1", 1), (201, None, "en", "s0", 0), (202, "", "en", "s0", 0),
             (203, "x" * 100_000, "en", "s0", 1)]
    extra = [f"{name} string" for name in CLASHES]
    documents = spark.createDataFrame([(*r, *CLASHES) for r in rows], ", ".join([COLUMNS, *extra]))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(30)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")

    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == documents.columns, name
        assert all(r[name] == name for r in kept.select(CLASHES).distinct().collect()
                   for name in CLASHES)
        if name == "near-duplicates":
            texts = [" ".join((r.text or "").split()) for r in kept.collect()]
            assert len(texts) == len(set(texts)) and set(prose) <= set(texts) | {prose[11]}
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoded = {r.decoded for r in encoded}  # the mix leaves out a part of the heavier sources
    assert decoded <= {r[1] or "" for r in rows} and len(decoded & set(prose)) > 15


def test_long_words_are_not_remembered():
    encoder = pieces.WordEncoder(pieces.load_pieces(pieces.model_path()))
    assert encoder.encode("ab" * 5000) == encoder.encode("ab" * 5000)
    assert sum(map(len, encoder)) < 100
