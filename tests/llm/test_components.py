"""Connected components against a plain search of the same graph."""

import random

import pytest

from tipoff.llm import components


def _search(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        open_ids = [] if start in found else [start]
        while open_ids:
            at = open_ids.pop()
            if at not in found:
                found[at] = start
                open_ids += near[at]
    return found


@pytest.mark.parametrize("rows_per_task", [components.ROWS_PER_TASK, 50])
def test_components_equal_a_plain_search(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(components, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    star = [(2000, 2000 + i) for i in range(1, 300)] + [(2500, i) for i in range(2501, 2600)]
    loose = [(rng.randrange(400), rng.randrange(400)) for _ in range(170)]
    odd = [(7000, 7000), (7001, None), (None, 7002), (3, 5), (5, 3), (3, 5)]
    links = [*chain, *star, *loose, *odd]
    rng.shuffle(links)
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.id for r in rows})
    assert {r.id: r.component for r in rows} == _search(links)


def test_no_links_give_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
