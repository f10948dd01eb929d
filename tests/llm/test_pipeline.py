"""The corpus pipeline from end to end. All texts are made up here."""

import random

import corpus_pipeline
from scoutline.llm import line_dedup


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(8)
    kinds = {"aa": "lomirakutesano", "bb": "schtzwigerdunbal"}

    def text(lang, words=90):
        letters = kinds[lang]
        return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(words))

    clean = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    item = text("aa", 20)
    shared = "this line stands in two of the documents and goes from one"
    rows = clean + [
        (60, clean[3][1], "bb"),  # a copy
        (61, f"{text('aa')} {item} {text('aa')}", "aa"),  # holds a benchmark item
        (62, None, "aa"),
        (63, "жщюя " * 400, None),  # unlike every language
        (64, f"{shared}\n{text('aa')}", "aa"),
        (65, f"{shared}\n{text('aa')}", "aa"),
    ]
    spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, lang string, cut int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {piece.doc_id for piece in pieces}
    assert found - {3, 60} == {*range(60), 64, 65} - {3} and len(found & {3, 60}) == 1


def test_line_stage_with_clashing_columns(spark):
    line = "a line long enough to count as a repeated one"
    docs = spark.createDataFrame(
        [(1, f"{line}\nown", 1, 2, 3, 4), (2, line, 1, 2, 3, 4), (3, None, 1, 2, 3, 4), (4, "", 1, 2, 3, 4)],
        "doc_id long, text string, cut int, n_removed int, first_ids int, pos int",
    )
    found = line_dedup.drop_repeated_lines(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in found.collect()) == [(1, f"{line}\nown"), (3, None), (4, "")]
