"""Predict standard categories from product names for records that no keyword rule matches.

Keyword rules supply the training labels. The model is naive Bayes over hashed word features: it trains in one
aggregation, and its size depends on the number of categories and hash buckets, not on the data volume.
"""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import first_match
from stockyard.functions.text import Keywords, clean_name, keyword_category, strip
from stockyard.presets.catalogue import CATEGORY_KEYWORDS

# Chinese has no spaces between words, so each ideograph is treated as a word.
_WORD_PATTERN = r"\p{IsIdeographic}|[\p{L}\p{M}&&\P{IsIdeographic}]++"


@dataclass(frozen=True)
class CategoryModel:
    """A fitted classifier and its category names, indexed by class label."""

    classifier: NaiveBayesModel
    categories: list[str]


def label_records(
    records: DataFrame, keywords: Keywords = CATEGORY_KEYWORDS, test_every: int = 5
) -> DataFrame:
    """Keep records with a non-blank name and add `clean_name`, the keyword-based `rule_category`, and `split`.

    The split is 'unlabelled' if there is no rule category, 'test' for every `test_every`-th row of a file,
    and 'train' otherwise.
    """
    split_rules = [
        (F.col("rule_category").isNull(), "unlabelled"),
        (F.col("row_no") % test_every == 0, "test"),
    ]
    return (
        records.filter(strip("name") != "")
        .withColumns(
            {
                "clean_name": clean_name("name"),
                "rule_category": keyword_category("category", keywords),
            }
        )
        .withColumn("split", first_match(split_rules, "train"))
    )


def build_training_examples(labelled: DataFrame) -> DataFrame:
    """Return the distinct name/category pairs in the training split, with their `records` count as the weight."""
    training = labelled.filter(F.col("split") == "train")
    return training.groupBy("clean_name", "rule_category").agg(
        F.count("*").alias("records")
    )


def fit_category_model(
    examples: DataFrame, num_features: int = 2**15
) -> CategoryModel | None:
    """Fit a model on the output of `build_training_examples`, or return None if there are no examples."""
    categories = sorted(examples.agg(F.collect_set("rule_category")).first()[0])
    if not categories:
        return None
    indexed = examples.withColumn(
        "label", F.array_position(F.lit(categories), F.col("rule_category")) - 1
    )
    estimator = NaiveBayes(
        weightCol="records", smoothing=0.5, rawPredictionCol="", probabilityCol=""
    )
    return CategoryModel(
        estimator.fit(_with_features(indexed, num_features)), categories
    )


def predict_categories(model: CategoryModel | None, records: DataFrame) -> DataFrame:
    """Add `predicted_category` to records that have a `clean_name`. It is null only if `model` is None."""
    if model is None:
        return records.withColumn("predicted_category", F.lit(None).cast("string"))
    predictions = model.classifier.transform(
        _with_features(records, model.classifier.numFeatures)
    )
    category = F.get(F.lit(model.categories), F.col("prediction").cast("int"))
    return predictions.select(*records.columns, category.alias("predicted_category"))


def _with_features(records: DataFrame, num_features: int) -> DataFrame:
    tokenized = records.withColumn(
        "words", F.regexp_extract_all(F.lower("clean_name"), F.lit(_WORD_PATTERN), 0)
    )
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    ).transform(tokenized)
