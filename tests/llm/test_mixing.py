import math
from collections import Counter
from fractions import Fraction
from itertools import cycle
from random import Random

from ritornello.llm import queries
from ritornello.llm.mixing import (
    MixRules,
    measure_documents,
    mix_sources,
    plan_mix,
    assign_cyclic_weights,
)
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    tokenize_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def compute_exact_targets(sizes: Counter) -> dict:
    """Compute target sizes as exact fractions, capping one source at a time and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets = {}
    while weights:
        size_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source in weights
            if size_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        targets[over_cap[0]] = 3 * sizes[over_cap[0]]
        del weights[over_cap[0]]
    return targets


def test_mix_meets_exact_targets_with_skewed_source_and_edge_cases(
    spark, tmp_path, as_if_large
):
    rng = Random(0)
    names = rng.choices(
        ["hot", "Z", "a", "é", "￿", "😀", "", None], [60, 1, 8, 2, 10, 4, 5, 10], k=600
    )
    rows = [(n, "w " * rng.randrange(40), name) for n, name in enumerate(names)]
    rows += [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (2000, None, "wordless")
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize_words(text))
    targets = compute_exact_targets(sizes)
    assert sum(targets[source] == 3 * size for source, size in sizes.items()) >= 3

    mix = queries.source_mix(spark, str(tmp_path)).collect()
    expected = [
        (n, len(tokenize_words(text)), sizes[source], float(targets[source]))
        for n, text, source in rows
    ]
    assert_same_rows([row[:4] for row in mix], expected)
    for row in mix:
        assert row.taken == row.size * row.copies and 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )


def test_capping_one_source_can_push_another_over_its_cap(spark):
    docs = table(
        spark,
        [
            (1, "w " * 10, "a"),
            (2, "w " * 20, "b"),
            (3, "w " * 100, "c"),
            (4, "w " * 20, "unlisted"),
        ],
    )
    weights = table(
        spark,
        [("a", 8.0), ("b", 0.5), ("b", 0.5), ("c", 1.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )

    def get_targets(rules: MixRules) -> dict:
        return dict(
            collect_rows(
                plan_mix(measure_documents(docs), weights, rules), "source", "target"
            )
        )

    assert get_targets(MixRules()) == {"a": 30, "b": 60, "c": 60, "unlisted": 0}
    assert get_targets(MixRules(budget=9, max_epochs=2)) == {
        "a": 20,
        "b": 40,
        "c": 200,
        "unlisted": 0,
    }


def test_sources_with_invalid_weights_get_no_budget(spark):
    weights = {
        "usable": 1.0,
        "nan": math.nan,
        "infinite": math.inf,
        "negative": -1.0,
        "null": None,
    }
    docs = table(
        spark,
        [
            (n, "w " * (60 if name == "usable" else 10), name)
            for n, name in enumerate(weights)
        ],
    )
    plan = plan_mix(
        measure_documents(docs), table(spark, weights.items(), WEIGHTS_SCHEMA)
    )
    assert dict(collect_rows(plan, "source", "target")) == dict.fromkeys(weights, 0) | {
        "usable": 100
    }


def test_mix_preserves_schema_and_is_deterministic_per_seed(spark):
    rows = (
        [(n, f"text {n}", "ab"[n % 2]) for n in range(100)]
        + [(None, "no id", None)] * 2
        + [(0, "text 0", "a")]
    )
    docs = with_conflicting_columns(table(spark, rows))
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    mixed_df = mix_sources(docs, weights)
    copies = Counter(collect_rows(mixed_df, "doc_id"))
    assert (
        mixed_df.dtypes == docs.dtypes
        and "Exchange hashpartitioning" not in get_executed_plan(mixed_df)
    )
    assert (
        copies[(None,)] == 6
        and {copies[(n,)] for n in range(2, 100, 2)} == {1, 2}
        and copies[(0,)] in (2, 4)
    )
    assert (
        Counter(collect_rows(mix_sources(docs.repartition(5), weights), "doc_id"))
        == copies
    )
    assert (
        Counter(collect_rows(mix_sources(docs, weights, MixRules(seed=1)), "doc_id"))
        != copies
    )
