"""Review sentiment: a word-lexicon scorer and a trained text classifier.

Both return ``sentiment`` (1 positive, 0 negative) and ``sentiment_label``.
The lexicon scorer is pure Spark SQL and can be checked exactly. The
classifier is an MLlib pipeline (tokens, hashed term counts, IDF weights,
logistic regression) trained on labels derived from stars; scoring is a
``transform``, so it runs in the executors' JVMs with no Python worker.
"""

from __future__ import annotations

import uuid
import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.functions.parse import sentiment_label
from reviewkit.functions.text import WHITESPACE_CLASS, clean_text, split_ws

# Executors receive the scoring UDF by value, so they need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What labels reviews: takes rows with text, returns them with ``sentiment`` and ``sentiment_label``.
Scorer = Callable[[DataFrame], DataFrame]

# A small general-purpose English lexicon used when no word lists are given.
POSITIVE_WORDS = (
    "amazing", "awesome", "beautiful", "best", "clean", "excellent", "fantastic",
    "fast", "favorite", "friendly", "glad", "good", "great", "happy", "helpful",
    "kind", "knowledgeable", "love", "loved", "nice", "perfect", "pleasant",
    "professional", "quick", "recommend", "welcoming", "wonderful",
)
NEGATIVE_WORDS = (
    "annoyed", "avoid", "awful", "bad", "careless", "dirty", "disappointed",
    "disappointing", "disrespectful", "frustrating", "horrible", "messy", "nasty",
    "never", "overpriced", "poor", "rude", "rudest", "slow", "terrible", "unhelpful",
    "unprofessional", "waste", "worst", "wrong",
)


def lexicon_score(df: DataFrame, positive: Sequence[str] = POSITIVE_WORDS,
                  negative: Sequence[str] = NEGATIVE_WORDS, text: str = "text",
                  clean: bool = False) -> DataFrame:
    """Count lexicon hits among the white-space tokens of the text.

    ``score = pos_hits - neg_hits``; sentiment is 1 when the score is
    positive, so ties and empty text are negative. With ``clean`` the text is
    cleaned first; conformed review text already is.
    """
    body = clean_text(text) if clean else F.col(text)
    tokens = split_ws(body)
    pos = F.array(*[F.lit(w) for w in sorted(set(positive))])
    neg = F.array(*[F.lit(w) for w in sorted(set(negative))])
    pos_hits = F.size(F.filter(tokens, lambda t: F.array_contains(pos, t))).cast("int")
    neg_hits = F.size(F.filter(tokens, lambda t: F.array_contains(neg, t))).cast("int")
    return (df.withColumn("pos_hits", pos_hits).withColumn("neg_hits", neg_hits)
            .withColumn("score", F.col("pos_hits") - F.col("neg_hits"))
            .withColumn("sentiment", (F.col("score") > 0).cast("int"))
            .withColumn("sentiment_label", sentiment_label("sentiment")))


def label_by_words(reviews: DataFrame) -> DataFrame:
    """A scorer that counts words of the built-in lexicon."""
    return lexicon_score(reviews).drop("pos_hits", "neg_hits", "score")


def star_labels(df: DataFrame, text: str = "text") -> DataFrame:
    """Rows with non-empty text and a clear rating: 1 when stars >= 4,
    0 when stars <= 2; others are left out."""
    return (df.filter(F.col(text).isNotNull() & (F.length(text) > 0))
            .filter((F.col("stars") >= 4) | (F.col("stars") <= 2))
            .withColumn("label", (F.col("stars") >= 4).cast("double")))


def sentiment_pipeline(text: str = "text", num_features: int = 1 << 16,
                       reg_param: float = 0.05, max_iter: int = 15) -> Pipeline:
    tokens = RegexTokenizer(inputCol=text, outputCol="_tokens",
                            pattern=f"[{WHITESPACE_CLASS}]+", toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="_features", labelCol="label", predictionCol="_prediction",
                            probabilityCol="_probability", rawPredictionCol="_raw",
                            regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[tokens, tf, idf, lr])


def train_sentiment_model(reviews: DataFrame, text: str = "text") -> PipelineModel:
    """Fit the classifier on star-derived labels of ``reviews``.

    The labelled rows are materialised once in the checkpoint folder, so the
    IDF pass and every optimiser iteration read them instead of recomputing
    the plan that produced them.
    """
    labelled = star_labels(reviews, text).select(text, "label").checkpoint()
    return sentiment_pipeline(text).fit(labelled)


def load_or_train(reviews: DataFrame, model_path: str, text: str = "text") -> PipelineModel:
    """The model saved below ``model_path``, trained and saved there first if
    absent, so resumed and later runs label with the same model.

    A mark written after the save names the finished model; what a stopped
    save left behind has none and is passed over.
    """
    spark = reviews.sparkSession
    jvm = spark._jvm.org.apache.hadoop.fs
    fs = jvm.Path(model_path).getFileSystem(spark._jsc.hadoopConfiguration())
    ready = sorted(s.getPath().getName() for s in fs.globStatus(jvm.Path(f"{model_path}/ready-*")) or [])
    if ready:
        return PipelineModel.load(f"{model_path}/{ready[0].removeprefix('ready-')}")
    model, name = train_sentiment_model(reviews, text), uuid.uuid4().hex
    model.write().save(f"{model_path}/{name}")
    fs.create(jvm.Path(f"{model_path}/ready-{name}")).close()
    return model


def score_sentiment(df: DataFrame, model: PipelineModel, text: str = "text") -> DataFrame:
    """Add ``sentiment`` and ``sentiment_label`` from the classifier. Null
    text is scored as empty text."""
    base = df.columns
    prepared = df.withColumn("_text_in", F.coalesce(F.col(text), F.lit("")))
    tokenizer = model.stages[0].copy({model.stages[0].inputCol: "_text_in"})
    scored = PipelineModel([tokenizer] + model.stages[1:]).transform(prepared)
    return (scored.withColumn("sentiment", F.col("_prediction").cast("int"))
            .withColumn("sentiment_label", sentiment_label("sentiment"))
            .select(*base, "sentiment", "sentiment_label"))


def positive_probability(df: DataFrame, model: PipelineModel, text: str = "text") -> DataFrame:
    """Add ``prediction`` and ``p_positive`` for evaluation."""
    base = df.columns
    out = model.transform(df)
    return (out.withColumn("prediction", F.col("_prediction"))
            .withColumn("p_positive", vector_to_array("_probability").getItem(1))
            .select(*base, "prediction", "p_positive"))


def external_scorer(load_model, chunk_chars: int = 2000, batch_rows: int = 256):
    """A Spark column function that labels text with an outside model.

    ``load_model()`` runs once per Python worker and returns a function from
    a list of strings to a list of class ids (1 positive) or probabilities.
    A text longer than ``chunk_chars`` characters is scored in chunks, and is
    positive if their mean, weighted by length, is over a half. The model
    gets at most ``batch_rows`` chunks at a time.
    """
    @F.pandas_udf("int")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predict = load_model()
        for texts in batches:
            chunks = [(row, text[at:at + chunk_chars]) for row, text in enumerate(texts.fillna(""))
                      for at in range(0, max(1, len(text)), chunk_chars)]
            total, size = [0.0] * len(texts), [0] * len(texts)
            for i in range(0, len(chunks), batch_rows):
                part = chunks[i:i + batch_rows]
                for (row, text), label in zip(part, predict([text for _, text in part])):
                    weight = max(1, len(text))
                    total[row] += weight * float(label)
                    size[row] += weight
            yield pd.Series([int(2 * t > n) for t, n in zip(total, size)], dtype="int32")

    return score


def score_with(df: DataFrame, scorer, text: str = "text") -> DataFrame:
    """Add ``sentiment`` and ``sentiment_label`` from a column scorer such as
    :func:`external_scorer`."""
    return (df.withColumn("sentiment", scorer(F.col(text)))
            .withColumn("sentiment_label", sentiment_label("sentiment")))
