import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
import xxhash

from rowferry.llm.mixing import Level, Recipe, allocate_budgets, mix_sources
from rowferry.llm.queries import build_training_mix
from tests.helpers import to_multiset, frame, physical_plan, rows
from tests.llm.corpora import make_edge_case_docs, read_stored_docs, words

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def collect_budgets(supplies, recipe):
    leaves_df = frame(
        "path array<string>, supply bigint",
        *((list(path), supply) for path, supply in supplies.items()),
    )
    return {
        tuple(row.path): row.budget
        for row in allocate_budgets(leaves_df, recipe).collect()
    }


def reference_budgets(capacities, levels, total, prefix=()):
    """Allocate budgets by weight using exact fractions, repeatedly redistributing any excess over a child's capacity."""
    if len(prefix) == len(levels):
        return {prefix: total}
    level = levels[len(prefix)]
    child_capacities = Counter()
    for path, capacity in capacities.items():
        if path[: len(prefix)] == prefix:
            child_capacities[path[len(prefix)]] += capacity
    weights = {
        name: Fraction(level.weights.get(name, level.default))
        for name in child_capacities
    }
    allocated = dict.fromkeys(child_capacities, Fraction(0))
    while (remaining := total - sum(allocated.values())) and (
        unsaturated := [
            name
            for name in child_capacities
            if allocated[name] < child_capacities[name]
        ]
    ):
        total_weight = sum(weights[name] for name in unsaturated)
        allocated |= {
            name: min(
                child_capacities[name],
                allocated[name] + remaining * weights[name] / total_weight,
            )
            for name in unsaturated
        }
    child_budgets = (
        reference_budgets(capacities, levels, allocated[name], (*prefix, name))
        for name in child_capacities
    )
    return {
        path: budget for budgets in child_budgets for path, budget in budgets.items()
    }


def place(seed, epoch, doc_id):
    hash_value = 42
    for part in (seed, epoch, doc_id):
        hash_value = xxhash.xxh64_intdigest(
            part.to_bytes(8, "little", signed=True), hash_value
        )
    return hash_value >> 1


def test_shortfall_is_reallocated_to_siblings_before_other_branches():
    levels = [Level("domain"), Level("source")]
    supplies = {("a", "scarce"): 10, ("a", "sibling"): 200, ("b", "cousin"): 1000}
    assert [
        collect_budgets(supplies, Recipe(levels, total_tokens=400))[path]
        for path in supplies
    ] == [10, 190, 200]
    assert [
        collect_budgets(supplies, Recipe(levels, total_tokens=600))[path]
        for path in supplies
    ] == [10, 200, 390]


def test_max_epochs_caps_total_and_zero_weight_excludes_source():
    recipe = Recipe(
        [Level("source", {"barred": 0})], total_tokens=10**14, max_epochs=2.5
    )
    assert collect_budgets({("open",): 11, ("barred",): 50, (None,): 4}, recipe) == {
        ("open",): 27,
        ("barred",): 0,
        (None,): 10,
    }


@pytest.mark.parametrize("share", [0.3, 1.7])
def test_random_tree_budgets_match_reference(share):
    rng = random.Random(7)
    supplies = {
        tuple(rng.choices("pqrs", k=3)): 10 ** rng.randrange(1, 12) + i
        for i in range(40)
    }
    levels = [
        Level(name, {key: rng.randint(1, 9) / 10 for key in "pqr"}) for name in "xyz"
    ]
    total = round(share * sum(supplies.values()))
    actual = collect_budgets(supplies, Recipe(levels, total_tokens=total, max_epochs=2))
    expected = reference_budgets(
        {path: 2 * supply for path, supply in supplies.items()}, levels, total
    )
    assert sum(actual.values()) == total
    assert all(abs(actual[path] - expected[path]) <= len(levels) for path in supplies)


def test_each_leaf_fills_token_budget_by_epoch_in_seeded_order():
    rng = random.Random(8)
    docs = [
        (
            i,
            "w " * rng.randrange(30),
            rng.choice(["en", "en", None]),
            "hot" if i % 3 else rng.choice("ab"),
        )
        for i in range(1500)
    ]
    recipe = Recipe(
        [Level("lang", {"en": 1.5}), Level("source")],
        corpus_share=1.2,
        max_epochs=2.5,
        seed=5,
    )
    token_counts = defaultdict(dict)
    for doc_id, text, *path in docs:
        if text:
            token_counts[tuple(path)][doc_id] = len(words(text))

    expected = []
    for path, remaining in collect_budgets(
        {path: sum(counts.values()) for path, counts in token_counts.items()}, recipe
    ).items():
        for epoch, _, doc_id in sorted(
            (i, place(5, i, key), key) for i in range(3) for key in token_counts[path]
        ):
            if remaining > 0:
                expected.append(
                    (
                        doc_id,
                        epoch,
                        token_counts[path][doc_id],
                        min(remaining, token_counts[path][doc_id]),
                    )
                )
            remaining -= token_counts[path][doc_id]
    mixed_df = mix_sources(frame(DOCS_SCHEMA, *docs).repartition(5), recipe)
    assert to_multiset(
        rows(mixed_df, "doc_id", "epoch", "n_tokens", "n_taken")
    ) == to_multiset(expected)
    assert {epoch for _, epoch, *_ in expected} == {0, 1, 2}


def test_edge_case_rows_are_sampled_once_per_epoch_unless_blank():
    docs = [(doc_id, text, None, None) for doc_id, text in make_edge_case_docs()]
    mixed_df = mix_sources(
        frame(DOCS_SCHEMA, *docs),
        Recipe([Level("lang"), Level("source")], corpus_share=9, max_epochs=2),
    )
    expected = [
        (doc_id, epoch, len(words(text)))
        for doc_id, text, *_ in docs
        for epoch in (0, 1)
        if words(text)
    ]
    assert to_multiset(rows(mixed_df, "doc_id", "epoch", "n_taken")) == to_multiset(
        expected
    )


def test_duplicate_ids_split_remaining_budget_with_precomputed_token_counts():
    docs_df = frame(
        "doc_id bigint, text string, n_tokens int",
        (1, "", 50),
        (1, "", 50),
        (2, "", None),
        (3, "", -4),
    )
    mixed_df = mix_sources(
        docs_df, Recipe([Level("text")], total_tokens=30), tokens_col="n_tokens"
    )
    assert rows(mixed_df, "doc_id", "n_tokens", "n_taken") == [(1, 50, 15)] * 2


def test_rejects_non_finite_weights():
    with pytest.raises(ValueError, match="finite"):
        Level("source", {"a": float("nan")})


def test_report_matches_domain_weights_without_python_udfs(spark, tables):
    report_df = build_training_mix(spark, tables)
    total = 0.8 * sum(len(words(text)) for _, text in read_stored_docs(tables))
    tokens_by_domain = dict(report_df.groupBy("domain").sum("n_taken").collect())
    assert tokens_by_domain == pytest.approx(
        {"web": 0.5 * total, "books": 0.3 * total, "news": 0.2 * total}, abs=1.5
    )
    assert not any(
        keyword in physical_plan(report_df) for keyword in ("Python", "Arrow", "Pandas")
    )
