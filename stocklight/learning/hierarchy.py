"""Suggest a product's level-2 hierarchy code from its description using a decision list.

Each word maps to its most frequent code, and a product gets the code of its highest-confidence word. The model is a
table with one row per word, so it scales with the catalogue and a data steward can inspect it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from stocklight.functions.codes import LEVEL2_CODE_LENGTH, all_non_blank, level2_code
from stocklight.models.products import chosen_hierarchy, filter_descriptions_by_language
from stocklight.operators.joins import lookup
from stocklight.sources.entities import PRODUCT

# Sentinel added to every training description. Its rule predicts the most frequent code, the fallback for unseen words.
FALLBACK_WORD = ""
# Pseudo-count of negative examples per word, which lowers the confidence of rare words.
CONFIDENCE_SMOOTHING = 2


def get_described_products(
    products: DataFrame, descriptions: DataFrame, sales_delivery: DataFrame
) -> DataFrame:
    """Return products that have an English ``description``, with their ``created`` date and ``current_code``."""
    creation_dates = (
        PRODUCT.normalize(products)
        .groupBy(col("product").alias("material"))
        .agg(F.min("creation_date"))
    )
    english_descriptions = filter_descriptions_by_language(descriptions).filter(
        all_non_blank("product_description")
    )
    code = when(
        length("product_hierarchy") >= LEVEL2_CODE_LENGTH,
        level2_code("product_hierarchy"),
    )
    return (
        creation_dates.join(
            english_descriptions.groupBy("material").agg(F.min("product_description")),
            "material",
        )
        .join(
            chosen_hierarchy(sales_delivery).select("material", code),
            "material",
            "left",
        )
        .toDF("product", "created", "description", "current_code")
    )


def learn_word_rules(train_df: DataFrame) -> DataFrame:
    """Learn each ``word``'s ``suggested_code`` and the ``confidence`` that a product with that word has the code."""
    word_code_counts = (
        train_df.select("current_code", _words(FALLBACK_WORD))
        .groupBy("word", "current_code")
        .count()
    )
    return word_code_counts.groupBy("word").agg(
        min_by("current_code", struct(-col("count"), "current_code")).alias(
            "suggested_code"
        ),
        (F.max("count") / (F.sum("count") + CONFIDENCE_SMOOTHING)).alias("confidence"),
    )


def suggest_codes(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-confidence suggestion for each product, which is null only if there are no rules.

    The fallback rule matches every product, so it is applied as a scalar subquery instead of a join.
    """
    vote = struct("confidence", "suggested_code").alias("vote")
    fallback = rules.filter(col("word") == FALLBACK_WORD).select(vote).scalar()
    product_cols = ["product", "current_code"]
    word_votes = lookup(
        candidates.select(*product_cols, _words()), rules, ["word"], "inner"
    ).select(*product_cols, vote)
    top_votes = (
        word_votes.union(candidates.select(*product_cols, fallback))
        .groupBy(*product_cols)
        .agg(F.max("vote").alias("vote"))
    )
    return top_votes.select(*product_cols, "vote.suggested_code", "vote.confidence")


def evaluate_suggestions(suggestions: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and of the majority-class baseline on products that already have a code."""
    majority_code = (
        rules.filter(col("word") == FALLBACK_WORD).select("suggested_code").scalar()
    )
    labeled_df = suggestions.filter(isnotnull("current_code")).withColumn(
        "commonest_code", majority_code
    )
    return labeled_df.agg(
        count("*").alias("coded_products"),
        avg((col("suggested_code") == col("current_code")).cast("int")).alias(
            "model_accuracy"
        ),
        avg((col("commonest_code") == col("current_code")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def _words(*extra_words: str) -> Column:
    words = regexp_extract_all(lower("description"), lit(r"\p{L}{2,}"), 0)
    return explode(array_union(words, lit(list(extra_words)))).alias("word")
