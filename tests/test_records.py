"""Wide rows of repeated records: the same result as grouping everything, without moving single rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from screenml.operators.records import first_received, first_received_rows, split_by_key
from screenml.sources import tables
from tests.test_plans import plan_text


def test_only_repeated_records_are_grouped(spark, sf001):
    raw = tables.screenings(spark, sf001)
    # Made-up copies, some of them without an id.
    later = raw.limit(40).withColumns({"recibido": F.expr("recibido + interval 1 day"), "edad": F.lit("later"),
                                       "id_registro": F.expr("if(pmod(hash(id_registro), 2) = 0, id_registro, null)")})
    rows = raw.unionByName(later.dropDuplicates(["id_registro"]))
    found, expected = first_received_rows(rows), first_received(rows)
    assert found.columns == rows.columns
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_single_rows_stay_where_they_are(spark, sf001):
    raw = tables.screenings(spark, sf001)
    hashes = raw.limit(3).select(F.xxhash64("id_registro")).distinct()
    for few, join in ((10, "BroadcastHashJoin"), (0, "Join")):
        hit, rest = split_by_key(raw, hashes, most=few)
        assert hit.count() + rest.count() == raw.count() and hit.count() >= 3
        assert join in plan_text(rest)
