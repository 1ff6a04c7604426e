"""The whole pipeline on documents whose extra columns have names that its stages use too."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from shopmarts.llm import main_text, packing
from shopmarts.session import fresh_dir

NAMES = ["score", "held_out", "lang_pred", "rejected", "cross_entropy", "_own", "_empty", "words", "from_word", "taken_id",
         "digest", "carried", "component", "a.b"]


def test_extra_columns_pass_all_stages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    docs = docs.select("*", *(F.concat(F.lit(f"{name} of "), F.col("doc_id").cast("string")).alias(name) for name in NAMES))
    folder = fresh_dir(spark, "pipeline-test")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, "").write.parquet(f"{folder}/{number}")
        result = spark.read.parquet(f"{folder}/{number}")
        assert result.columns == docs.columns
        docs = result
    rows = docs.collect()
    assert rows and all(row[name] == f"{name} of {row.doc_id}" for row in rows for name in NAMES)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").select("doc_id").distinct().count() == len({r.doc_id for r in rows})


def test_sequences_hardly_grow_with_partitions(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    one, many = (packing.pack_documents(docs.repartition(n)) for n in (1, 211))
    counts = [packed.select("sequence_id").distinct().count() for packed in (one, many)]
    assert counts[1] <= 1.01 * counts[0] + 1
    lengths = many.groupBy("sequence_id").agg(F.sum(F.octet_length("ids") / 4).alias("n"), F.count_distinct("offset").alias("places"),
                                              F.count("*").alias("pieces"))
    assert lengths.where("n > 4096 or places != pieces").count() == 0


def test_comments_and_notices_inside_an_article_go(spark):
    long = "This sentence is made up to be as long as those that people write when they care. " * 5
    page = (f"<body><article><h1>Rivers</h1><p>{long}</p><div class='cookie-notice'><p>Cookies: {long}</p></div>"
            f"<p>Second. {long}</p><div class='newsletter'><p>Write to us. {long}</p></div>"
            f"<section id='comments'><div class='comment'><p>I think: {long}</p></div></section>"
            f"<div class='footnotes'><p>1. Wet.</p></div><h2 id='related-work'>Related work</h2><p>Lakes.</p></article></body>")
    rows = spark.createDataFrame([(1, "u", page, "clash"), (None, None, None, "clash"), (2, "v", "<div>One line</div><div>Another</div>", "clash"),
                                  (2, "v", "<div>One line</div><div>Another</div>", "clash")],
                                 "page_id long, url string, html string, text string")
    found = sorted(map(tuple, main_text.extract_main_text(rows).collect()), key=str)
    want = "\n".join(["Rivers", long.strip(), f"Second. {long.strip()}", "1. Wet.", "Related work", "Lakes."])
    assert found == sorted([(1, "u", want, len(want)), (None, None, "", 0), *[(2, "v", "One line\nAnother", 16)] * 2], key=str)
    assert main_text.extract_main_text(rows.limit(0)).count() == 0


def test_the_cut_keeps_prose_that_stands_within_an_article():
    """The middle part's name speaks against it a little more than its text speaks for it."""
    long = "Water runs down to the sea, and on its way it wears the stone away. " * 5
    page = f"<body><article><p>{long}</p><div class='related'><p>{long}</p></div><p>{long}</p></article></body>"
    assert main_text.main_text(page).count("\n") == 2
    alone = f"<body><article><div class='related'><p>{long}</p></div></article></body>"
    assert main_text.main_text(alone) == ""
