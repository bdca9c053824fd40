from __future__ import annotations

import random

from kestrel.llm.components import connected_components
from tests.llm.tables import smallest_reachable


def test_chains_stars_and_nulls(spark):
    draw = random.Random(6)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5000, i) for i in range(200, 900)]
    loose = [(draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(250)]
    links = chain + star + loose + [(7, 7), (8, 9), (9, 8), (8, 9)]
    draw.shuffle(links)
    df = spark.createDataFrame([*links, (None, 3), (4, None)], "a long, b long").repartition(7)
    nodes = sorted({n for pair in links for n in pair})
    assert dict(map(tuple, connected_components(df).collect())) == smallest_reachable(nodes, set(links))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
