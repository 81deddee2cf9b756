"""Persona classification from bio text with Spark ML.

A multinomial naive Bayes model over hashed, TF-IDF weighted word and bigram
features is trained on stored bios whose current persona is one of the five
labels. Training, scoring and evaluation are distributed Spark ML stages;
the model is a fixed-size table of per-label feature weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.operators import profiles as P

NUM_FEATURES = 1 << 18


def labelled_bios(roster: DataFrame, history: DataFrame) -> DataFrame:
    """Members whose current persona is one of the five labels, with their bio."""
    current = P.current_profiles(roster, history)
    return current.where(F.col("persona_type").isin(*P.PERSONA_LABELS)).select(
        "member_id", F.col("bio_or_comment").alias("text"), F.col("persona_type").alias("persona"))


def persona_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="persona", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}+#]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5),
    ])


def train_persona_model(training: DataFrame):
    return persona_pipeline().fit(training)


def predict_personas(model, texts: DataFrame) -> DataFrame:
    """``texts`` has a ``text`` column; adds ``predicted`` with the persona label."""
    labels = model.stages[0].labels
    scored = model.transform(texts.withColumn("persona", F.lit(labels[0])))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return back.transform(scored)


def held_out_split(labelled: DataFrame, modulus: int = 5):
    """Train on member_id % modulus != 0, hold out the rest (deterministic)."""
    hold = (F.col("member_id") % modulus) == 0
    return labelled.where(~hold), labelled.where(hold)


def evaluate(model, held_out: DataFrame) -> DataFrame:
    """One row: held-out rows, accuracy and the share of the most common label."""
    predicted = predict_personas(model, held_out.withColumnRenamed("persona", "truth"))
    n = predicted.agg(F.count(F.lit(1)).alias("n"),
                      F.avg((F.col("predicted") == F.col("truth")).cast("double")).alias("accuracy"))
    top = held_out.groupBy("persona").count().select(F.max("count")).scalar()
    return n.select("n", "accuracy", (top / F.col("n")).alias("majority_share"))


def persona_text_classifier(roster: DataFrame, history: DataFrame, accepted: DataFrame):
    """Train on stored bios, predict a persona per accepted line; also return the held-out report."""
    train, held = held_out_split(labelled_bios(roster, history))
    model = train_persona_model(train)
    report = evaluate(model, held)
    predictions = predict_personas(model, accepted.select("row_id", F.col("bio_or_comment").alias("text")))
    return predictions.select("row_id", F.col("predicted").alias("persona")), report
