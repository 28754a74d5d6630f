"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query takes `(spark, data_dir)` and reads full tables: `documents` (`doc_id`, `text`,
`lang`, `source`), `labels` (`doc_id`, `quality`, `toxic`) and `embeddings` (`vec_id`, `embedding`).
Queries that fit a model exclude one fold of the documents from training and mark it as `held_out`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from steelyard.llm import recipe
from steelyard.llm.language import fit_language_models
from steelyard.llm.near_duplicates import find_near_duplicate_groups
from steelyard.llm.neighbours import find_nearest_neighbours
from steelyard.llm.quality_classifier import fit_quality_classifier
from steelyard.llm.quality_rules import evaluate_quality
from steelyard.llm.secret_scan import BASE_RULES, SecretScanner
from steelyard.llm.token_attribution import attribute_tokens, prose_sections
from steelyard.llm.tokenizing import resolve_vocabulary_file
from steelyard.llm.toxicity import fit_toxicity_model
from steelyard.workspace import materialize

PREDICTION_THRESHOLD = 0.7
QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _scores_to_predictions(
        docs.select("doc_id", model.score("text").alias("score")), held_out
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), k=5
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's first sentence and in each of its paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    ranks_file = resolve_vocabulary_file("byte_bpe_50k.tiktoken")
    return attribute_tokens(docs, prose_sections(col("text")), ranks_file)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate groups and flag the one to keep in each group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document, with counts and a digest of the base rules' spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", SecretScanner().spans("text").alias("found")).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_quality_classifier(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _scores_to_predictions(model.scores(docs), held_out)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, marking it `rejected` if no language fits well enough."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    models = fit_language_models(docs.filter(~held_out))
    predictions = models.identify(docs.select("doc_id", "text"), out_of_fold=True)
    return predictions.select("doc.doc_id", "best").select(
        "doc_id",
        held_out.alias("held_out"),
        col("best.lang").alias("lang_pred"),
        "best.score",
        "best.rejected",
        "best.cross_entropy",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return recipe.build_piece_index(
        recipe.pieces(read_table(spark, data_dir, "documents"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture with a token budget equal to the corpus size, capped at two epochs.

    Returns one row per selected document and epoch.
    """
    docs = read_table(spark, data_dir, "documents")
    domain = recipe.domain().alias("domain")
    n_tokens = recipe.tokens().alias("n_tokens")
    token_counts = materialize(
        docs.select("doc_id", domain, "lang", "source", n_tokens), "token-counts"
    )
    mixture = recipe.mixture(max_epochs=2)
    return mixture.select(
        token_counts, mixture.plan(token_counts, col("n_tokens"))
    ).select("doc.*", "epoch")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _scores_to_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= PREDICTION_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
