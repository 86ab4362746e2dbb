"""Language identification as an MLlib pipeline, trained on labelled samples.

Features are character 1- to 3-grams of the lower-cased text (with a space at
either end, so word starts and ends count), hashed into a fixed-width count
vector; a multinomial naive Bayes model picks the language. Every stage is a
JVM transformer, so prediction runs inside the executors' JVM with no Python
in the hot path, and the fitted pipeline is saved and reloaded as a whole.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANGUAGES = ("en", "fr", "de", "es", "it", "nl")
NUM_FEATURES = 1 << 18


def normalised_label(col="lang"):
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def usable_samples(samples: DataFrame, languages=LANGUAGES) -> DataFrame:
    """Samples with a known label (trimmed, lower-cased) and non-blank text."""
    return (samples.withColumn("lang", normalised_label("lang"))
            .where(F.col("lang").isin(list(languages)) & (F.trim(F.col("text")) != "")
                   & F.col("text").isNotNull()))


def _feature_stages(text_col: str):
    chars = SQLTransformer(statement=(
        "SELECT *, split(concat(' ', lower(regexp_replace(coalesce(" + text_col + ", ''), '\\\\s+', ' ')), ' '), '')"
        " AS lid_chars FROM __THIS__"))
    bi = NGram(n=2, inputCol="lid_chars", outputCol="lid_bi")
    tri = NGram(n=3, inputCol="lid_chars", outputCol="lid_tri")
    grams = SQLTransformer(statement=(
        "SELECT *, concat(lid_chars, lid_bi, lid_tri, transform(filter(split(lower(coalesce(" + text_col
        + ", '')), '[^\\\\p{L}]+'), w -> w != ''), w -> concat('w:', w))) AS lid_grams FROM __THIS__"))
    tf = HashingTF(inputCol="lid_grams", outputCol="lid_features", numFeatures=NUM_FEATURES)
    return [chars, bi, tri, grams, tf]


def fit_identifier(train: DataFrame, text_col: str = "text", label_col: str = "lang",
                   smoothing: float = 0.5, model_type: str = "complement",
                   balance: bool = True) -> PipelineModel:
    """Fit the identifier; the returned model adds ``predicted`` (a language code).

    Features are character 1-3-grams plus whole words (prefixed ``w:``).
    """
    features = Pipeline(stages=_feature_stages(text_col)).fit(train)
    feats = features.transform(train)
    if balance:
        # Weight classes inversely to their size so a rare language is not
        # outvoted by the prior of a frequent one.
        sizes = feats.groupBy(label_col).agg(F.count(F.lit(1)).alias("lid_n"))
        feats = (feats.join(F.broadcast(sizes), label_col)
                 .withColumn("lid_w", F.lit(1.0) / F.col("lid_n")))
    indexer = StringIndexer(inputCol=label_col, outputCol="lid_label", stringOrderType="alphabetAsc").fit(feats)
    nb = NaiveBayes(featuresCol="lid_features", labelCol="lid_label", predictionCol="lid_pred",
                    probabilityCol="lid_prob", rawPredictionCol="lid_raw", modelType=model_type,
                    smoothing=smoothing, **({"weightCol": "lid_w"} if balance else {}))
    nb = nb.fit(indexer.transform(feats))
    to_code = IndexToString(inputCol="lid_pred", outputCol="predicted", labels=indexer.labels)
    drop = SQLTransformer(statement=(
        "SELECT * EXCEPT (lid_chars, lid_bi, lid_tri, lid_grams, lid_features, lid_raw, lid_prob, lid_pred) "
        "FROM __THIS__"))
    return PipelineModel(stages=features.stages + [nb, to_code, drop])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted`` to ``df`` (its text column named as when the model was fitted)."""
    return model.transform(df)
