"""Test the physical plan properties that the operators rely on at scale."""

import re

import pytest

from tests.plans import get_plan_operators, get_query_plan, find_column_shuffles
from tickerloom.llm import queries


@pytest.fixture
def plans_of(spark, data_root, written_plans):
    """Return a function that lists the plans of a query's writes, followed by its result plan."""

    def collect_plans(query):
        result_df = query(spark, str(data_root / "sf0.001"))
        return [*written_plans, get_query_plan(result_df)]

    return collect_plans


@pytest.mark.parametrize(
    "query", [queries.personal_data_spans, queries.benchmark_overlap]
)
def test_plans_have_no_python_udfs_or_cross_joins(plans_of, query):
    operators = " ".join(get_plan_operators("\n".join(plans_of(query))))
    assert "Scan" in operators
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", operators)


def test_language_identification_does_not_shuffle_text(plans_of):
    assert not any(
        find_column_shuffles("text", plan)
        for plan in plans_of(queries.predicted_languages)
    )


def test_line_dedup_shuffles_only_candidate_texts(plans_of):
    *intermediate_plans, final_plan = plans_of(queries.repeated_lines)
    assert not any(find_column_shuffles("text", plan) for plan in intermediate_plans)
    (shuffle,) = find_column_shuffles("column_1", final_plan)
    assert re.search(
        r"(?i)condition ?: .*word_0#\d+L & ", final_plan
    ).start() < final_plan.index(shuffle)


def test_archiving_shuffles_only_revisit_candidates(plans_of):
    plans = plans_of(queries.archived_pages)
    assert not any(
        find_column_shuffles(column, plan)
        for column in ("html", "payload")
        for plan in plans
    )
    (write_plan,) = (plan for plan in plans if find_column_shuffles("column_2", plan))
    (shuffle,) = find_column_shuffles("column_2", write_plan)
    assert re.search(
        r"(?i)condition ?: .*word_0#\d+L & ", write_plan
    ).start() < write_plan.index(shuffle)
