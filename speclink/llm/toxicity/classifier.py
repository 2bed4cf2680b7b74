"""Train a linear classifier on the label model's soft labels and use it to score texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from speclink.llm.batches import (
    apply_text_udf,
    make_struct_array,
    sanitize_text,
    expand_struct,
)
from speclink.llm.toxicity.label_model import LabelModel, fit_label_model, sigmoid
from speclink.llm.toxicity.terms import (
    MAX_TERM_FREQUENCY,
    count_terms,
    select_discriminative_terms,
    extract_terms,
)
from speclink.llm.toxicity.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    LabelingFunction,
    apply_labeling_functions,
    learn_labeling_functions,
)
from speclink.operators.checkpoints import materialize

# Elastic-net penalty strength, in units of documents.
_REGULARIZATION = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression intercept and term weights, with the labeling functions and label model used in training."""

    intercept: float
    weights: dict[str, float]
    voters: Sequence[LabelingFunction]
    label_model: LabelModel


def _stratified_sample(
    texts: DataFrame, probabilities: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` ids, up to about half of that limit per class.

    Returns their distinct texts with ``chance`` and ``weight``. Sampling is hash-based, so it is deterministic across
    task retries. The weights restore the original class sizes.
    """
    is_likely_toxic = col("chance") >= 0.5
    class_counts = dict(probabilities.groupBy(is_likely_toxic).count().collect())
    toxic_weight, clean_weight = (
        max(1.0, 2 * class_counts.get(is_toxic, 0) / max_rows)
        for is_toxic in (True, False)
    )
    sampled_ids = (
        probabilities.withColumn(
            "weight", when(is_likely_toxic, toxic_weight).otherwise(clean_weight)
        )
        .withColumn("lot", pmod(xxhash64("id"), lit(2**52)) / 2**52 * col("weight"))
        .filter("lot < 1")
        .orderBy("lot", "id", "chance")
        .limit(max_rows)
    )
    grouped_by_text = texts.join(broadcast(sampled_ids), "id").groupBy("text")
    return materialize(
        grouped_by_text.agg(
            avg("chance").alias("chance"), F.max("weight").alias("weight")
        )
    )


def _fit_weights(
    sample: DataFrame, vocabulary: list[str]
) -> tuple[float, dict[str, float]]:
    """Fit logistic regression on soft labels: each text is an example of both classes, weighted by class probability.

    One low-weight empty example keeps the fit well defined for any input.
    """
    dummy_example = sample.sparkSession.range(1, numPartitions=1).selectExpr(
        "'' AS text", "0.1D AS chance", "1D AS weight"
    )
    examples = materialize(
        sample.unionByName(dummy_example)
        .select(extract_terms("text", vocabulary).alias("terms"), "chance", "weight")
        .groupBy("terms")
        .agg(
            expr("sum(weight * chance) AS toxic"),
            expr("sum(weight * (1 - chance)) AS clean"),
        )
        .selectExpr("terms", "stack(2, 1D, toxic, 0D, clean) AS (label, weight)")
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION / examples.agg(F.sum("weight")).first()[0],
        elasticNetParam=0.5,
        standardization=False,
        maxIter=60,
    )
    model = estimator.fit(
        CountVectorizerModel.from_vocabulary(
            vocabulary or [""], "terms", "features"
        ).transform(examples)
    )
    return model.intercept, {
        term: weight
        for term, weight in zip(vocabulary, model.coefficients.toArray())
        if weight
    }


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    labeling_functions: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    sample_rows: int = 20_000,
    max_terms: int = 2000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Apply the labeling functions (LFs) to all documents, fit the label model, and train on its soft labels.

    ``labels`` is optional and has the id column and ``toxic`` (0 or 1). It is used to learn additional LFs and anchor
    the label model. Null labels and ids are ignored, and an id with conflicting labels counts as toxic. The learned
    LFs and the classifier are each fitted on the deduplicated texts of at most ``sample_rows`` ids, and select from
    that sample's ``max_terms`` most discriminative terms. The classifier may also use any term from the LFs.
    """
    texts = documents.select(id_column, sanitize_text(text_column)).toDF("id", "text")
    if labels is None:
        gold_labels = texts.select("id", lit(0.0).alias("label")).limit(0)
    else:
        valid_labels = (
            labels.select(id_column, col("toxic").cast("double") > 0)
            .toDF("id", "toxic")
            .dropna()
        )
        gold_labels = materialize(
            valid_labels.groupBy("id").agg(F.max("toxic").cast("double").alias("label"))
        )
        labeling_functions = [
            *labeling_functions,
            *learn_labeling_functions(
                _stratified_sample(
                    texts, gold_labels.toDF("id", "chance"), sample_rows
                ),
                max_terms,
            ),
        ]

    votes_df = materialize(
        texts.select(
            "id", apply_labeling_functions("text", labeling_functions).alias("ballot")
        ).join(gold_labels, "id", "left")
    )
    label_model = fit_label_model(votes_df, len(labeling_functions))

    posteriors = votes_df.select(
        "id", coalesce("label", label_model.chance("ballot")).alias("chance")
    )
    sample = _stratified_sample(texts, posteriors, sample_rows)
    vocabulary = sorted(
        set(select_discriminative_terms(sample, max_terms)).union(
            *(lf.terms for lf in labeling_functions)
        )
    )
    return ToxicityModel(
        *_fit_weights(sample, vocabulary), labeling_functions, label_model
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the row's full text, so no shuffle is needed. A null or empty text scores the same as
    any text with none of the model's terms.
    """
    intercept = model.intercept
    vocabulary = list(model.weights)
    weights = np.array(list(model.weights.values()))

    def score_batch(texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts, vocabulary)
        weighted_sums = np.bincount(
            term_counts.owners,
            weights[term_counts.codes]
            * np.minimum(term_counts.counts, MAX_TERM_FREQUENCY),
            len(texts),
        )
        scores = sigmoid(intercept + weighted_sums)
        return make_struct_array(
            score=scores, predicted=(scores >= 0.5).astype(np.int32)
        )

    return expand_struct(
        documents,
        apply_text_udf(score_batch, "score double, predicted int", text_column),
    )
