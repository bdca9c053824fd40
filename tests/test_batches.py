from __future__ import annotations

import pytest
from kestrel.sources.batches import BatchTable


def test_a_batch_is_stored_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    # Made-up rows for the test.
    rows = lambda *r: spark.createDataFrame(r, "k long, v string")
    table = BatchTable(spark, str(tmp_path), ["k"], ["k", "v"])
    assert table.create(rows((1, "a"), (2, "b"))).n_rows == 2
    assert table.append(rows((3, "c"), (3, "c")), 1).broken == {"primary_key": 2}
    assert table.append(rows((3, "c"), (4, None)), 1).broken == {"not_null": 1}
    assert table.append(rows((3, "c"), (2, "x")), 1).broken == {"already_stored": 1}
    assert table.append(rows((3, "c")), 2).n_rows == 1
    assert table.append(rows((3, "c")), 2).n_rows == 1  # sent again after a restart
    with monkeypatch.context() as m:  # the writer stops between the rows and the commit
        m.setattr(spark, "createDataFrame", lambda *_: pytest.fail("stopped"))
        late = spark.range(5, 9).selectExpr("id AS k", "'z' AS v")
        with pytest.raises(pytest.fail.Exception):
            table.append(late, 3)
    assert sorted(map(tuple, table.read().collect())) == [(1, "a", 0), (2, "b", 0), (3, "c", 2)]
    assert table.append(late, 3).n_rows == 4 and table.read().count() == 7
