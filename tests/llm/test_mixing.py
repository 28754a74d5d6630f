"""Test mixture budgets against hand-computed values and prefixes against a window function."""

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64, zeroifnull

from steelyard.llm import queries
from steelyard.llm.mixing import WILDCARD, Mixture
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import doc, documents

LEVELS = ["lang", "source"]


def corpus(spark, token_counts: dict):
    """Build a corpus with the given token count per leaf, ten tokens (characters) per document."""
    leaves = [
        leaf for leaf, n_tokens in token_counts.items() for _ in range(n_tokens // 10)
    ]
    return documents(spark, [doc(n, "x" * 10, *leaf) for n, leaf in enumerate(leaves)])


def collect_budgets(plan) -> dict:
    return {tuple(row.path): row.budget for row in plan.collect()}


def test_shortfall_is_redistributed_to_siblings_before_parent(spark):
    token_counts = {
        ("de", "a"): 50,
        ("de", "b"): 1000,
        ("en", "a"): 1000,
        ("en", "b"): 1000,
    }
    token_counts |= {(None, "a"): 20, (None, None): 30, ("en", "spam"): 500}
    weights = {("en",): 2, (WILDCARD, "b"): 3, ("de", "b"): 1, (WILDCARD, "spam"): 0}
    docs = corpus(spark, token_counts)
    mixture = Mixture(LEVELS, weights, max_epochs=2)
    plan = mixture.plan(docs, col("n_chars"), budget=1300)
    # The null language can fill only 100 of its 325 tokens. German gets a third of the remaining
    # 1,200, and the shortfall of its first source is reallocated entirely to its second.
    expected = {(None, "a"): 40, (None, None): 60, ("de", "a"): 100, ("de", "b"): 300}
    expected |= {("en", "a"): 200, ("en", "b"): 600}
    assert collect_budgets(plan) == expected

    mixed = mixture.select(docs, plan)
    selected = collect_sorted_rows(
        mixed.select("doc.lang", "doc.source", "doc.doc_id", "epoch")
    )
    assert {
        leaf: 10 * n for leaf, n in Counter(row[:2] for row in selected).items()
    } == expected
    assert len(set(selected)) == len(selected) and {row[3] for row in selected} == {
        0,
        1,
    }


def test_last_epoch_is_shortest_prefix_of_seeded_order(spark):
    rows = [doc(n, "x" * (n % 37)) for n in range(2000)]
    edge_cases = [*rows[:300], doc(None, "xx"), doc(-1, None), doc(-2, "x" * 9999)]
    docs = documents(spark, rows + edge_cases)
    total_tokens = docs.agg(F.sum("n_chars")).first()[0]
    mixture = Mixture(LEVELS, max_epochs=3, seed=7)
    mixed = mixture.select(
        docs, mixture.plan(docs, col("n_chars"), budget=total_tokens + 20_000)
    )

    sort_key = xxhash64(lit(7), lit(1), "doc_id")
    offset = F.sum("n_chars").over(
        Window.orderBy(sort_key).rangeBetween(Window.unboundedPreceding, -1)
    )
    prefix = docs.withColumn("before", zeroifnull(offset)).filter("before < 20000")
    assert collect_sorted_rows(
        mixed.filter("epoch = 0").select("doc.*")
    ) == collect_sorted_rows(docs)
    assert collect_sorted_rows(
        mixed.filter("epoch > 0").select("doc.*")
    ) == collect_sorted_rows(prefix.drop("before"))


def test_budget_is_capped_at_max_epochs_and_empty_input_returns_no_rows(spark):
    mixture = Mixture(LEVELS, max_epochs=1.5)
    tokens = col("n_chars")
    docs = corpus(spark, {("en", "a"): 100}).union(
        documents(spark, [doc(99, None, "fr")])
    )
    assert collect_budgets(mixture.plan(docs, tokens, share=9)) == {("en", "a"): 150}
    empty_df = documents(spark, [])
    assert (
        collect_sorted_rows(mixture.select(empty_df, mixture.plan(empty_df, tokens)))
        == []
    )


def test_source_mix_matches_recipe_weights(spark, data_dir):
    mixed = queries.source_mix(spark, str(data_dir / "sf0.1"))
    tokens = dict(collect_sorted_rows(mixed.groupBy("domain").sum("n_tokens")))
    shares = {
        domain: round(n / sum(tokens.values()), 2) for domain, n in tokens.items()
    }
    assert shares == {"web": 0.5, "books": 0.3, "news": 0.2}
