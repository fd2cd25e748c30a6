"""Tag jobs: latest lists, counts, the embedding (fitted once and reused) and features."""

from __future__ import annotations

from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession

from loancast.operators import tags as tg
from loancast.sources import stage, workspace
from loancast.sources.tables import read_table, table_path


def _taglist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_taglist", positions=True)


def embedding_path(spark: SparkSession, data_dir: str, settings: tg.EmbeddingSettings) -> str:
    key = stage.fingerprint(spark, [table_path(data_dir, "user_taglist")], settings.to_dict())
    return f"{stage.cache_root(spark)}/tag_embedding-{key}"


def saved_embedding(
    spark: SparkSession,
    data_dir: str,
    settings: tg.EmbeddingSettings | None = None,
    path: str | None = None,
    latest: DataFrame | None = None,
) -> Word2VecModel | None:
    """The saved embedding when a complete one exists; otherwise fit, save and return it.

    None, and nothing saved, when no tag is frequent enough to have a vector.

    Each save goes into its own attempt folder and is complete once its
    ``_COMPLETE`` marker follows the model files, so an interrupted save is
    ignored and refitted.
    """
    settings = settings or tg.EmbeddingSettings()
    path = path or embedding_path(spark, data_dir, settings)
    found = workspace.complete_attempt(spark, path, "_COMPLETE")
    if found is not None:
        return Word2VecModel.load(f"{found}/model")
    if latest is None:
        latest = tg.latest_tag_lists(_taglist(spark, data_dir))
    model = tg.fit_embedding(latest, settings)
    if model is None:
        return None
    att = workspace.new_attempt(path)
    model.write().save(f"{att}/model")
    workspace.write_text(spark, f"{att}/_COMPLETE", "")
    return model


def latest_tag_lists(spark, data_dir):
    """Each borrower's latest tag list, split into tokens, with its length."""
    return tg.latest_tag_lists(_taglist(spark, data_dir))


def user_tag_count(spark, data_dir):
    """Tag snapshots per borrower."""
    return tg.user_tag_count(_taglist(spark, data_dir))


def tag_max_length(spark, data_dir):
    """Length of the longest latest tag list."""
    return tg.tag_max_length(tg.latest_tag_lists(_taglist(spark, data_dir)))


def tag_embeddings(spark, data_dir):
    """A freshly fitted vector for every frequent tag."""
    model = tg.fit_embedding(tg.latest_tag_lists(_taglist(spark, data_dir)))
    return tg.tag_vectors(model)


def tag_embedding_reuse(spark, data_dir):
    """Vectors of the saved tag embedding, fitting and saving it first if needed."""
    return tg.tag_vectors(saved_embedding(spark, data_dir))


def tag_features(spark, data_dir, output_dir: str | None = None):
    """Per borrower tag features; also saves the embedding and writes its vector table."""
    ut = _taglist(spark, data_dir)
    # One row per borrower, used by the fit and by the features: computed once.
    workspace.checkpoint_root(spark)
    latest = tg.latest_tag_lists(ut, with_count=True).checkpoint(eager=True)
    model = saved_embedding(spark, data_dir, latest=latest)
    out = output_dir or workspace.run_dir(spark, "tag_features")
    tg.tag_vectors(model).write.mode("overwrite").parquet(f"{out}/tag_embeddings")
    return tg.tag_features(model, latest)
