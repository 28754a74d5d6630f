"""Test the forest's near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

from steelyard.llm import crowds, queries
from steelyard.llm.near_duplicates import find_near_duplicate_groups
from steelyard.plans import load_reference_sql
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    doc,
    documents,
    make_numbered_documents,
    prose,
    collect_sql_rows,
    words,
)


def reference_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and (overlap := len(shingles[a] & shingles[b])):
            if 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), labels[n], labels[n] == n) for n in range(len(texts))]


def test_groups_match_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    query = queries.near_duplicates
    assert collect_sorted_rows(query(spark, folder)) == collect_sql_rows(
        folder, load_reference_sql(query)
    )


def test_large_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", 10_000)
    monkeypatch.setattr(crowds, "SHINGLES_PER_PRODUCT", 100)
    rng = random.Random(0)

    def apply_random_edits(base: list[str]) -> str:
        edited = list(base)
        for _ in range(rng.randrange(1, 7)):
            index = rng.randrange(len(edited))
            edited[index : index + 1] = rng.choice([[], [f"typo{rng.random()}"]])
        return " ".join(edited)

    def add_typos(base: list[str]) -> str:
        typos = {
            index: f"typo{rng.random()}" for index in rng.sample(range(5, 145, 5), 4)
        }
        return " ".join(typos.get(index, word) for index, word in enumerate(base))

    numbers = [str(n) for n in range(2000)]
    texts = [apply_random_edits(words(1, 120)) for _ in range(600)]
    texts += [" ".join(words(2, 60) + words(n, n % 25)) for n in range(100, 300)]
    # Each variant is a near-duplicate of the original, but rarely of another variant.
    texts += [" ".join(words(8, 150))] + [add_typos(words(8, 150)) for _ in range(300)]
    texts += [" ".join(numbers[n : n + 100]) for n in range(0, 400, 10)]
    texts += [" ".join(numbers[1000 : 1000 + n]) for n in (79, 104)]
    texts += [" ".join(numbers[1500 : 1500 + n]) for n in (78, 104)]
    texts += [prose(3)] * 50 + [prose(4, 100_000), prose(4, 100_000) + " more"]
    texts += [prose(5, 5000) + prose(n, 5000) for n in (6, 7)]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_numbered_documents(spark, texts))
    ) == reference_duplicate_groups(texts)


def test_drops_null_ids_and_deduplicates_repeated_ids(spark):
    rows = [doc(None, "a"), doc(-5, "a", None, None), doc(-5, "a"), doc(2**62, "A")]
    groups = find_near_duplicate_groups(
        documents(spark, [*rows, doc(3, "b"), doc(3, "c")])
    )
    assert collect_sorted_rows(groups) == [
        (-5, 1, -5, True),
        (3, 1, 3, True),
        (2**62, 1, -5, False),
    ]


def test_empty_input(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []
