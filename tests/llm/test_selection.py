from pyspark.sql import functions as F

from salesmart.llm import perplexity
from salesmart.llm.selection import chosen_texts


def test_chosen_texts_are_those_of_the_ids(spark):
    docs = spark.range(20000).select(F.expr("if(id % 100 = 7, null, id div 2)").alias("doc_id"), F.col("id").cast("string").alias("text"))
    ids = spark.range(0, 12000, 3).select(F.col("id").cast("int"))
    wanted = [r.text for r in docs.where("doc_id % 3 = 0").collect()]
    assert sorted(r.text for r in chosen_texts(docs, ids).collect()) == sorted(wanted)
    assert chosen_texts(docs, ids.limit(0)).count() == 0


def test_quality_keeps_columns_that_look_like_its_own(spark):
    names = ["doc_id", "text", "lang", "shard", "own", "overall", "n", "trusted", "carried_3", "a.b"]
    # made-up documents
    rows = [(i, f"plain words about gardens number {i} " * 9, "en", *range(i, i + 7)) for i in range(40)] + [(None, None, None, *range(7))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"`{c}` int" for c in names[3:]))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    judged = perplexity.judged(docs, labels)
    assert judged.columns == [*names, "n_scored", "log_loss", "perplexity", "kept"]
    assert sorted(map(str, (tuple(r)[:10] for r in judged.collect()))) == sorted(map(str, rows))
