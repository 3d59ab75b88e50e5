"""Topic classification with multinomial naive Bayes, implemented as aggregations and joins.

The model is a table of term counts per topic. Subtracting a labelled text's own counts gives exact
leave-one-out predictions at no extra cost. These measure accuracy without leakage and help to
detect mislabelled texts.

Input rows have a key, ``terms`` and, if labelled, a ``topic``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    max_by,
    size,
    struct,
    when,
    zeroifnull,
)

from corpusflow.operators.joins import skew_join
from corpusflow.sources.tables import Table

_SMOOTHING = 0.5
# Sentinel for totals over all terms. It is added to every text so each one joins to every topic.
_ANY_TERM = ""


class TopicModel:
    """Occurrence counts (``uses``) per ``term`` and ``topic``, stored at a path.

    Rows with a null topic store the term's document frequency in ``texts``. Rows with an empty term
    store the topic's total ``texts`` and ``uses``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.counts = Table(
            spark, path, "term string, topic string, texts long, uses long"
        )

    def train(self, texts: DataFrame) -> None:
        """Aggregate counts from the labelled texts and store them in a single write."""

        def explode_term_counts(
            terms: Column, topic: Column, texts: int, uses: int
        ) -> DataFrame:
            counts = (lit(texts).alias("texts"), lit(uses).alias("uses"))
            return labelled.select(
                explode(terms).alias("term"), topic.alias("topic"), *counts
            )

        labelled = texts.filter(isnotnull("topic"))
        self.counts.overwrite(
            explode_term_counts(col("terms"), col("topic"), texts=0, uses=1)
            .union(
                explode_term_counts(array_distinct("terms"), lit(None), texts=1, uses=0)
            )
            .union(labelled.select(lit(_ANY_TERM), "topic", lit(1), size("terms")))
            .groupBy("term", "topic")
            .agg(F.sum("texts").alias("texts"), F.sum("uses").alias("uses"))
        )

    def predict(self, texts: DataFrame, key: str) -> DataFrame:
        """Return the ``predicted_topic`` and ``confidence`` for texts outside the training set."""
        unlabelled = texts.withColumn("topic", lit(None).cast("string"))
        return self.predict_held_out(unlabelled, key).drop("topic")

    def guess_sql(
        self, counts_table: str, terms_sql: str, min_confidence: float
    ) -> str:
        """Build a SQL query for the topic that ``predict`` would assign to an array of terms.

        The query returns null below ``min_confidence``. ``counts_table`` names a table containing
        the model's rows.
        """
        log_normalizer = f"ln(topic_uses / {_SMOOTHING}D + {self._vocabulary_size()})"
        return f"""
            WITH sums AS (
              SELECT topic, count_if(topic IS NULL) AS known_uses,
                     sum(if(term = '{_ANY_TERM}', 0, log1p(uses / {_SMOOTHING}D))) AS gain,
                     max(if(term = '{_ANY_TERM}', texts, NULL)) AS topic_texts,
                     max(if(term = '{_ANY_TERM}', uses, NULL)) AS topic_uses
              FROM (
                SELECT explode(array_append(terms, '{_ANY_TERM}')) term FROM (SELECT {terms_sql} terms)
              ) JOIN {counts_table} USING (term) GROUP BY topic
            ),
            scores AS (
              SELECT topic, ln(topic_texts) + gain
                     - zeroifnull(sum(known_uses) OVER () * {log_normalizer}) AS score
              FROM sums
            )
            SELECT if(1 / sum(exp(score - best)) >= {min_confidence}, max_by(topic, score), NULL)
            FROM (SELECT *, max(score) OVER () AS best FROM scores)"""

    def predict_held_out(self, texts: DataFrame, key: str) -> DataFrame:
        """Return leave-one-out predictions for the training texts.

        The prediction and confidence are null only if excluding the text leaves no training data.
        """
        model = self.counts.read().withColumnRenamed("topic", "candidate")
        term_counts = (
            texts.select(key, "topic", explode("terms").alias("term"))
            .groupBy(key, "topic", "term")
            .count()
            .union(texts.select(key, "topic", lit(_ANY_TERM), size("terms")))
        )
        count = col("count")
        is_total = col("term") == _ANY_TERM
        held_out = coalesce(
            (col("topic") == coalesce("candidate", "topic")).cast("int"), lit(0)
        )
        train_doc_count = col("texts") - held_out
        train_term_count = col("uses") - held_out * count
        # A term that occurs only in the held-out text is out of vocabulary.
        in_vocabulary = when(isnull("candidate"), train_doc_count > 0)
        topic_stats = (
            skew_join(term_counts, model, ["term"])
            .groupBy(key, "candidate")
            .agg(
                F.sum(when(in_vocabulary, count)).alias("known_uses"),
                count_if(~in_vocabulary).alias("unknown_terms"),
                F.sum(
                    when(~is_total, count * log1p(train_term_count / _SMOOTHING))
                ).alias("gain"),
                F.max(when(is_total, train_doc_count)).alias("topic_texts"),
                F.max(when(is_total, train_term_count)).alias("topic_uses"),
            )
        )

        text_window = Window.partitionBy(key)
        vocabulary_size = self._vocabulary_size() - F.sum("unknown_terms").over(
            text_window
        )
        log_normalizer = log(col("topic_uses") / _SMOOTHING + vocabulary_size)
        total_log_normalizer = zeroifnull(
            F.sum("known_uses").over(text_window) * log_normalizer
        )
        sort_key = struct(F.round("score", 9), "candidate")
        predictions = (
            topic_stats.withColumn(
                "score", log("topic_texts") + zeroifnull("gain") - total_log_normalizer
            )
            .filter(isnotnull("score"))
            .withColumn("odds", exp(col("score") - F.max("score").over(text_window)))
            .groupBy(key)
            .agg(
                max_by("candidate", sort_key).alias("predicted_topic"),
                (1 / F.sum("odds")).alias("confidence"),
            )
        )
        return texts.select(key, "topic").join(predictions, key, "left")

    def _vocabulary_size(self) -> int:
        return self.counts.read().filter(isnull("topic")).count()
