"""Record-fix merge laws: idempotence and rejects that equal the orphan report."""

from __future__ import annotations

import os

from screenml.operators.fixes import apply_fixes
from screenml.plans.fix_jobs import orphan_fixes
from screenml.sources import tables


def test_merge_is_idempotent(spark, sf001, scratch_dir):
    fixes = tables.record_fixes(spark, sf001)
    once, rejects = apply_fixes(tables.screenings(spark, sf001), fixes)
    path = os.path.join(scratch_dir, "corrected")
    once.write.parquet(path)
    stored = tables.read_screenings(spark, path)
    twice, _ = apply_fixes(stored, fixes)
    assert stored.exceptAll(twice).count() == 0 and twice.exceptAll(stored).count() == 0
    assert once.count() == tables.screenings(spark, sf001).count()
    orphans = orphan_fixes(spark, sf001)
    assert rejects.select("fix_id", "reason").exceptAll(orphans.select("fix_id", "reason")).count() == 0
    assert orphans.select("fix_id", "reason").exceptAll(rejects.select("fix_id", "reason")).count() == 0
