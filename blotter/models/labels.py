"""Train a classifier on categorized offense labels to propose categories for a new agency's labels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    array_union,
    col,
    concat,
    count_distinct,
    exp,
    explode_outer,
    get,
    lit,
    log,
    sqrt,
    transform,
    upper,
    zeroifnull,
)

from blotter.functions.conditions import sum_if
from blotter.functions.text import words
from blotter.operators.frames import local_frame
from blotter.operators.joins import join_group_attributes
from blotter.operators.ranking import weighted_mode
from blotter.storage.files import Folder
from blotter.storage.scratch import checkpoint
from blotter.storage.table import Table

# Additive smoothing for every (token, category) weight, so an unseen pair does not give a category zero probability.
SMOOTHING = 0.01


class LabelClassifier:
    """Multinomial naive Bayes over a label's word unigrams and bigrams.

    The model is stored in `folder` as a table with one row per token, so the vocabulary has no size limit and
    later jobs can load the fitted model.
    """

    def __init__(self, folder: Folder) -> None:
        self._tokens = Table(folder, "token string, log_likelihoods array<double>")

    def fit(self, incidents: DataFrame) -> None:
        """Fit and save a model that predicts `offense_category` from `offense_raw`.

        Each label is weighted by the square root of its incident count, so common labels outweigh miscategorized
        ones while rare labels still contribute.
        """
        category = col("offense_category")
        labels = (
            incidents.filter("offense_raw <> ''")
            .groupBy("offense_raw", category)
            .count()
        )
        weight = F.sum(sqrt("count")).alias("weight")
        weights = checkpoint(
            _explode_tokens(labels).groupBy("token", category).agg(weight)
        )
        totals = dict(sorted(weights.groupBy(category).sum("weight").collect()))
        if not totals:
            return
        vocab_size = weights.agg(count_distinct("token")).first()[0]
        log_likelihoods = (
            log(
                (sum_if(category == code, "weight") + SMOOTHING)
                / (total + SMOOTHING * vocab_size)
            )
            for code, total in totals.items()
        )
        self._tokens.replace(
            weights.dropna(subset="token")
            .groupBy("token")
            .agg(array(*log_likelihoods).alias("log_likelihoods")),
            notes={
                "categories": list(totals),
                "log_priors": [math.log(total) for total in totals.values()],
            },
        )

    def predict(self, labels: DataFrame) -> DataFrame:
        """Return each distinct `offense_raw` with its `predicted_category` and posterior probability (`confidence`).

        Out-of-vocabulary tokens are ignored. Returns an empty DataFrame if the model is not fitted.
        """
        metadata = self._tokens.notes()
        if not metadata:
            return local_frame(
                labels.sparkSession,
                "offense_raw string, predicted_category string, confidence double",
            )
        log_likelihoods = col("log_likelihoods")
        scores = (
            log_prior + zeroifnull(F.sum(log_likelihoods[i]))
            for i, log_prior in enumerate(metadata["log_priors"])
        )
        max_score = array_max("scores")
        normalizer = aggregate(
            "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
        tokens = _explode_tokens(labels.select("offense_raw").distinct())
        return (
            join_group_attributes(
                tokens, self._tokens.read(), ["token"], spread_by=["offense_raw"]
            )
            .groupBy("offense_raw")
            .agg(array(*scores).alias("scores"))
            .select(
                "offense_raw",
                lit(metadata["categories"])[
                    array_position("scores", max_score) - 1
                ].alias("predicted_category"),
                (1 / normalizer).alias("confidence"),
            )
        )


def propose_categories(
    facts: DataFrame, agency: str, classifier: LabelClassifier
) -> DataFrame:
    """Fit the classifier on all other jurisdictions, and return the agency's predicted and stored categories."""
    is_target_agency = col("jurisdiction") == agency
    classifier.fit(facts.filter(~is_target_agency))
    labels = checkpoint(
        facts.filter(is_target_agency & (col("offense_raw") != ""))
        .groupBy("offense_raw", "offense_category")
        .count()
        .groupBy("offense_raw")
        .agg(
            F.sum("count").alias("incident_count"),
            weighted_mode(col("offense_category"), col("count")).alias(
                "stored_category"
            ),
        )
    )
    return labels.join(classifier.predict(labels), "offense_raw")


def _explode_tokens(labels: DataFrame) -> DataFrame:
    """Explode each label into one row per distinct `token`. A label with no words yields one row with a null token."""
    bigrams = transform(
        "words", lambda word, i: concat(word, lit(" "), get("words", i + 1))
    )
    return (
        labels.withColumn("words", words(upper("offense_raw")))
        .withColumn(
            "token", explode_outer(array_compact(array_union("words", bigrams)))
        )
        .drop("words")
    )
