"""Corpus table access and default settings shared by the built-in jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.columns import nested_literal
from tabflow.llm.ordinal import OrdinalModel
from tabflow.llm.quality import fit_quality_model
from tabflow.llm.url_filter import ALLOW, BLOCK, Rule
from tabflow.operators.ordering import with_row_position

# A document scores one point for being well written and one for being non-toxic.
CLEAN_GRADE = 2

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# The training mix is 1.5 times the corpus size and includes each document at most twice.
MIX_BUDGET, MIX_EPOCHS = 1.5, 2
# Weights at the start, middle and end of training. They average 5, 2 and 1, and even out over time.
CURRICULUM = ((6.0, 5.0, 4.0), (1.5, 2.0, 2.5), (0.5, 1.0, 1.5))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train the quality classifier on the labelled documents."""
    ratings = table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality + 1 - toxic AS grade"
    )
    return fit_quality_model(table(spark, data_dir, "documents"), ratings)


def assign_source_schedules(docs: DataFrame) -> DataFrame:
    """Assign curriculum schedules to sources round-robin, in code point order with nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    numbered = with_row_position(sources, [F.asc_nulls_last("source")], "number")
    schedules = nested_literal(CURRICULUM, "array<array<double>>")
    return numbered.select(
        "source", schedules[F.col("number") % len(CURRICULUM)].alias("weights")
    )
