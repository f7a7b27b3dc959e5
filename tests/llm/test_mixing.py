import random
from collections import Counter

import pytest

from holdlake.llm.mixing import MixPlan, cyclic_weights, named_weights, water_fill
from tests.llm.support import DOCUMENTS_SCHEMA, create_df, with_conflicting_columns
from tests.support import get_physical_plan, rows, settings

SOURCES_SCHEMA = "source string, source_size long, weight double"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["B"] * 30 + ["a"] * 900 + ["z"] * 100 + ["é"] * 150 + [None] * 120
    records = [
        (n, "w\u00a0w\t" * rng.randint(1, 40), None, name)
        for n, name in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, None, "a"),
        (-2, " \n", None, "blank"),
        (None, "x y", None, "z"),
        records[0],
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, records + edge_cases)


@pytest.mark.parametrize(
    "share, expected",
    [
        # Redistributing the excess from "a" pushes "b" over its own cap.
        (1.0, {"a": 30, "b": 450, "c": 520, "unweighted": 0, "empty": 0}),
        (0.0, dict.fromkeys(["a", "b", "c", "unweighted", "empty"], 0)),
        (9.0, {"a": 30, "b": 450, "c": 2400, "unweighted": 0, "empty": 0}),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, share, expected):
    records = [
        ("a", 10, 5),
        ("b", 150, 2),
        ("c", 800, 1),
        ("unweighted", 40, None),
        ("empty", 0, 9),
    ]
    targets_df = water_fill(
        create_df(spark, SOURCES_SCHEMA, records), share, max_epochs=3
    )
    assert dict(rows(targets_df, "source", "target")) == pytest.approx(expected)


def test_sampled_size_per_source_is_within_half_a_document_of_target(docs):
    plan = MixPlan(docs, cyclic_weights([5, 2, 1]))
    weights = {"B": 5, "a": 2, "blank": 1, "z": 5, "é": 2, None: 1}
    assert dict(rows(plan.sources, "source", "weight")) == weights
    planned_sizes = Counter()
    planned_rows = plan.documents().collect()
    for row in planned_rows:
        planned_sizes[row.source] += row.taken
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert abs(row.copies - row.target / (row.source_size or 1)) < 1
    targets = dict(rows(plan.sources, "source", "target"))
    assert len(planned_rows) == docs.count()
    assert {row.size for row in planned_rows if row.doc_id in (-1, -2)} == {0}
    assert max(row.size for row in planned_rows) == 40
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in planned_rows))
    assert planned_sizes == pytest.approx(targets, abs=20)


def test_mix_depends_on_seed_and_is_independent_of_partitioning(spark, docs):
    def build_plan(df, seed):
        return MixPlan(df, named_weights({"a": 1, None: 1}), share=0.4, seed=seed)

    input_df = with_conflicting_columns(docs)
    plan = build_plan(input_df, 1)
    copies = Counter(row.doc_id for row in plan.rows().collect())
    assert plan.rows().columns == input_df.columns
    assert copies == +Counter(dict(rows(plan.documents(), "doc_id", "copies")))
    assert not any(
        operator in get_physical_plan(plan.rows())
        for operator in ("hashpartitioning", "Python", "Arrow")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(build_plan(docs.repartition(7), 1).documents()) == rows(
            plan.documents()
        )
    assert rows(build_plan(docs, 2).documents()) != rows(plan.documents())


def test_fractional_epoch_meets_target_with_exact_duplicate_rows(spark):
    records = [(1, "a b c", None, "web")] * 600 + [(None, "a b", None, None)] * 500
    records += [(n, "a", None, "web") for n in range(2, 202)]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, records).repartition(5)
    )
    plan = MixPlan(docs, named_weights({"web": 1, None: 1}))
    planned_sizes, actual_sizes = Counter(), Counter()
    for row in plan.documents().collect():
        planned_sizes[row.source] += row.taken
    for row in plan.rows().collect():
        assert list(row.asDict()) == docs.columns
        actual_sizes[row.source] += len(row.text.split())
    assert (
        actual_sizes
        == planned_sizes
        == pytest.approx({"web": 1500, None: 1500}, abs=1.5)
    )
