"""Borrower tag lists and their embedding.

Each borrower's latest tag snapshot is one sentence: its ``|``-separated tags in
order, repeated and empty tags kept. A skip-gram Word2Vec (MLlib, hierarchical
softmax, 100 dimensions, window 5) learns a vector for every tag seen at least
five times across those sentences. A borrower's tag vector is the mean over its
latest list, a tag without a vector counting as zeros.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loancast.operators.latest import latest_rows
from loancast.sources.tables import POSITION


def split_tags(taglist: F.Column) -> F.Column:
    """Tags of a list in order; ``a||`` gives ``['a', '', '']``; null stays null."""
    return F.split(taglist, r"\|", -1)


def latest_tag_lists(user_taglist: DataFrame, with_count: bool = False) -> DataFrame:
    """``user_id, insertdate, tags, taglist_len`` from each borrower's latest snapshot.

    Latest is the greatest ``insertdate`` (null counts as latest), ties going to
    the row stored later. ``with_count`` adds ``user_insertdate_count`` as in
    ``user_tag_count``, from the same pass.
    """
    count = [F.count("insertdate").cast("bigint").alias("user_insertdate_count")] if with_count else None
    latest = latest_rows(user_taglist.select("user_id", "taglist", "insertdate", POSITION), "user_id", "insertdate", extra_aggs=count)
    tags = split_tags(F.col("taglist"))
    return latest.select(
        "user_id",
        "insertdate",
        tags.alias("tags"),
        F.when(F.col("taglist").isNotNull(), F.size(tags)).cast("int").alias("taglist_len"),
        *(["user_insertdate_count"] if with_count else []),
    )


def user_tag_count(user_taglist: DataFrame) -> DataFrame:
    """Tag snapshots per borrower with a snapshot date (``user_insertdate_count``)."""
    return (
        user_taglist.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("insertdate").cast("bigint").alias("user_insertdate_count"))
    )


def tag_max_length(latest: DataFrame) -> DataFrame:
    """The longest latest tag list."""
    return latest.agg(F.max("taglist_len").cast("int").alias("max_taglist_len"))


# Tags that one task of the embedding trains on. Fewer would cost more merging:
# each task sends one vector per vocabulary word after every iteration.
TAGS_PER_PARTITION = 2_000_000


@dataclass
class EmbeddingSettings:
    """Skip-gram settings; ``partitions`` trains in parallel (MLlib defaults to one).

    Without a partition count it follows from the number of tags, so a fit
    doesn't change with the machine.
    """

    dimensions: int = 100
    window: int = 5
    min_count: int = 5
    seed: int = 0
    iterations: int = 1
    step_size: float = 0.025
    partitions: int | None = None

    def estimator(self, longest: int = 1000, tags: int = 0) -> Word2Vec:
        """Word2Vec for lists of up to ``longest`` tags, ``tags`` in all."""
        return Word2Vec(
            vectorSize=self.dimensions,
            windowSize=self.window,
            minCount=self.min_count,
            seed=self.seed,
            maxIter=self.iterations,
            stepSize=self.step_size,
            numPartitions=self.partitions or max(1, -(-tags // TAGS_PER_PARTITION)),
            maxSentenceLength=max(1, longest),
            inputCol="tags",
            outputCol="tag_vector_ml",
        )

    def to_dict(self) -> dict:
        return asdict(self)


def sentences(latest: DataFrame) -> DataFrame:
    """One sentence per borrower with a tag list."""
    return latest.where(F.col("tags").isNotNull()).select("user_id", "tags")


def fit_embedding(latest: DataFrame, settings: EmbeddingSettings | None = None) -> Word2VecModel | None:
    """The embedding fitted on the latest lists; None when no tag occurs ``min_count`` times."""
    settings = settings or EmbeddingSettings()
    counts = sentences(latest).select(F.explode("tags").alias("tag")).groupBy("tag").count()
    if counts.where(F.col("count") >= settings.min_count).isEmpty():
        return None
    longest, tags = sentences(latest).agg(F.max(F.size("tags")), F.sum(F.size("tags"))).first()
    return settings.estimator(longest, tags).fit(sentences(latest))


def tag_vectors(model: Word2VecModel | None) -> DataFrame:
    """``tag, vector`` for every tag in the model's vocabulary; no rows without a model."""
    if model is None:
        return SparkSession.active().createDataFrame([], "tag string, vector array<double>")
    return model.getVectors().select(F.col("word").alias("tag"), vector_to_array("vector").alias("vector"))


def with_tag_vectors(model: Word2VecModel | None, latest: DataFrame) -> DataFrame:
    """``latest`` with ``tag_vector``: the mean vector of each borrower's latest list (null when the list is null).

    Tags outside the vocabulary count as zero, so without a model every vector is zero.
    """
    if model is None:
        vector = F.array_repeat(F.lit(0.0), EmbeddingSettings().dimensions)
        return latest.withColumn("tag_vector", F.when(F.col("tags").isNotNull(), vector))
    filled = latest.withColumn("listed", F.coalesce("tags", F.array().cast("array<string>")))
    scored = model.setInputCol("listed").setOutputCol("tag_vector_ml").transform(filled)
    return scored.select(*latest.columns, F.when(F.col("tags").isNotNull(), vector_to_array("tag_vector_ml")).alias("tag_vector"))


def tag_features(model: Word2VecModel | None, latest: DataFrame) -> DataFrame:
    """``user_id, user_insertdate_count, taglist_len, tag_vector`` per borrower, from ``latest_tag_lists`` with counts."""
    return with_tag_vectors(model, latest).select("user_id", "user_insertdate_count", "taglist_len", "tag_vector")


# DuckDB statement of the vocabulary: tags seen at least five times over the
# latest lists, given a view latest_tags(user_id, taglist).
TAG_VOCABULARY_SQL = """
SELECT tag, count(*) AS n
FROM (SELECT unnest(string_split(taglist, '|')) AS tag FROM latest_tags WHERE taglist IS NOT NULL)
GROUP BY tag HAVING count(*) >= 5
"""

USER_TAG_COUNT_SQL = """
SELECT user_id, CAST(count(insertdate) AS BIGINT) AS user_insertdate_count
FROM user_taglist WHERE user_id IS NOT NULL GROUP BY user_id
"""
