"""Tag embedding: vocabulary, vector shape, reuse of a saved model."""

import math

from pyspark.sql import functions as F

from loancast.operators import tags as tg
from loancast.plans import tagging
from loancast.sources.tables import read_table


def test_vocabulary_is_tokens_seen_five_times(spark, sf001):
    latest = tg.latest_tag_lists(read_table(spark, sf001, "user_taglist", positions=True))
    counts = latest.select(F.explode("tags").alias("tag")).groupBy("tag").count().where("count >= 5")
    expected = {r.tag for r in counts.collect()}
    vectors = tagging.tag_embeddings(spark, sf001).collect()
    assert {r.tag for r in vectors} == expected
    assert all(len(r.vector) == 100 and all(math.isfinite(v) for v in r.vector) for r in vectors)


def test_saved_embedding_is_reused(spark, sf0001, scratch):
    first = tagging.saved_embedding(spark, sf0001, path=f"{scratch}/emb")
    again = tagging.saved_embedding(spark, sf0001, path=f"{scratch}/emb")
    a = {r.tag: r.vector for r in tg.tag_vectors(first).collect()}
    b = {r.tag: r.vector for r in tg.tag_vectors(again).collect()}
    assert a == b


def test_partial_save_is_refitted(spark, sf0001, scratch):
    path = f"{scratch}/partial"
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{path}/model/data")
    model = tagging.saved_embedding(spark, sf0001, path=path)
    assert tg.tag_vectors(model).count() > 0


def test_tag_features_mean_vector(spark, sf0001):
    out = tagging.tag_features(spark, sf0001)
    rows = out.collect()
    assert len(rows) == read_table(spark, sf0001, "user_taglist").select("user_id").distinct().count()
    assert all((r.tag_vector is None) == (r.taglist_len is None) for r in rows)
    assert all(len(r.tag_vector) == 100 for r in rows if r.tag_vector is not None)
