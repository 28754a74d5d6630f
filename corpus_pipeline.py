"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but the
last preserve the input columns, including extra columns with any name. Empty input produces empty
output, and no stage truncates long texts.

Usage: `python corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER`.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, length, row_number, struct, xxhash64

from steelyard.llm import recipe
from steelyard.llm.language import fit_language_models
from steelyard.llm.near_duplicates import find_near_duplicate_groups
from steelyard.llm.queries import read_table
from steelyard.llm.secret_scan import SecretScanner
from steelyard.session import build_session
from steelyard.workspace import materialize, materialize_with_cleanup, work_scope

# Fraction of the cleaned corpus's tokens to use for training.
TOKEN_BUDGET_FRACTION = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's languages or contain no letters.

    Predictions are out-of-fold, so a document's own `lang` label cannot leak into its score.
    A null `lang` is filled with the detected language. Duplicate rows are kept or dropped together.
    """
    predictions = fit_language_models(docs).identify(docs, out_of_fold=True)
    labeled_doc = col("doc").withField("lang", coalesce("doc.lang", "best.lang"))
    return (
        predictions.filter(~col("best.rejected"))
        .select(labeled_doc.alias("doc"))
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest `doc_id`.

    Rows with a null id are dropped. A document with no words forms its own group.
    """
    canonical_docs = find_near_duplicate_groups(docs).filter("kept")
    candidates = docs.select("doc_id", struct("*").alias("doc")).join(
        canonical_docs, "doc_id", "semi"
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("doc.text"))
    )
    return (
        candidates.withColumn("copy", row_num).filter(col("copy") == 1).select("doc.*")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute `n_chars`, preserving all rows and nulls."""
    redacted = docs.withColumn("text", SecretScanner().redacted("text"))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample `TOKEN_BUDGET_FRACTION` of the tokens by the recipe's weights, without replacement.

    A null language or source forms its own stratum. Duplicate rows are kept or dropped together.
    """
    mixture = recipe.mixture(max_epochs=1)
    plan = mixture.plan(docs, recipe.tokens(), share=TOKEN_BUDGET_FRACTION)
    return mixture.select(docs, plan).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the pieces with their token `ids`.

    Null text is treated as empty, and duplicate rows are packed once.
    """
    return recipe.build_piece_index(recipe.pieces(docs), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized in the shared folder. Only the final output is retained.
    """
    return materialize_with_cleanup(
        spark, partial(_run_stages, spark, sf_dir), "training-pieces"
    )


def _run_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces")
    options = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    with work_scope(spark):
        _run_stages(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
