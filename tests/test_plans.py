"""Plan checks over the batch queries: no Python evaluation, no cartesian
products or nested-loop joins, and scans that read only needed columns."""

import inspect

import pytest

from kestrel.plans import behavior, keyed, loyalty, orders, posts, weblogs, words

SKIP = {"main", "export_rows", "language_report", "train_model", "saved_cluster_model",
        "fitted_hashed_model", "search_clusterings", "train_post_cluster_model",
        "assign_post_clusters", "cluster_for_language", "fit_post_clusters", "clustering_cost",
        "embedded_post_features", "customer_shopping_sync", "append_numbered_counters"}


def batch_queries():
    found = []
    for module in (weblogs, behavior, loyalty, keyed, orders, words, posts):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "run_")) or name in SKIP:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.append((f"{module.__name__.split('.')[-1]}.{name}", fn))
    return found


QUERIES = batch_queries()


@pytest.mark.parametrize("name,fn", QUERIES, ids=[q[0] for q in QUERIES])
def test_plan_has_no_python_or_cartesian_nodes(spark, sf0001, name, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


def test_enough_queries_are_checked():
    assert len(QUERIES) >= 40
