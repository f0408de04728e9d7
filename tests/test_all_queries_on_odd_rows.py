"""Every query runs to completion on the table copy with NULLs, repeats and repeated keys."""

import inspect

import pytest

from sparkmine.plans import articles, jobs, news, power, ratings, wire
from sparkmine.streaming import news_stream, power_stream, ratings_stream


def query_functions():
    found = []
    for mod in (articles, news, power, ratings, wire, jobs, news_stream, power_stream, ratings_stream):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found.append(fn)
    return found


FUNCTIONS = query_functions()


def test_found_every_family():
    assert len(FUNCTIONS) >= 80


@pytest.mark.parametrize("fn", FUNCTIONS, ids=[f.__name__ for f in FUNCTIONS])
def test_runs_on_odd_rows(spark, odd_dir, fn):
    fn(spark, odd_dir).write.format("noop").mode("overwrite").save()
