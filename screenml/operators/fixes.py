"""Field corrections to raw screening records: validation, winners and merge.

A correction names a record, a field position and a new text. Repeated
identical corrections count once; a correction is valid when its position is
0 or 2-44 (position 1 is the record id) and its record exists. Per record
field, the latest correction wins, ties to the larger fix id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenml.operators.records import first_received
from screenml.schema import N_RAW_FIELDS, RAW_FIELDS, RECORD_ID, RECORD_ID_POSITION


def distinct_fixes(fixes: DataFrame) -> DataFrame:
    """Drop repeated deliveries; rows with one fix id are identical copies."""
    return fixes.dropDuplicates(["fix_id"])


def position_ok() -> Column:
    p = F.col("posicion")
    return p.between(0, N_RAW_FIELDS - 1) & (p != RECORD_ID_POSITION)


def classify_fixes(fixes: DataFrame, raw: DataFrame) -> DataFrame:
    """Each distinct fix with ``reason``: null when valid, else bad_position or unknown_record.

    Only record ids that some fix names take part in the join, so where the
    fixes are few enough to broadcast, no other id of the raw table is shuffled.
    """
    ids = raw.select(F.col(RECORD_ID).alias("_id"))
    named = fixes.select(F.col(RECORD_ID).alias("_named"))
    known = ids.join(named, F.col("_id") == F.col("_named"), "left_semi").distinct().withColumn("_known", F.lit(True))
    joined = fixes.join(known, fixes[RECORD_ID] == known["_id"], "left")
    reason = (F.when(~position_ok() | F.col("posicion").isNull(), F.lit("bad_position"))
              .when(F.col("_known").isNull(), F.lit("unknown_record")))
    return joined.select(*fixes.columns, reason.alias("reason"))


def winning_fixes(valid: DataFrame) -> DataFrame:
    """Per (record, position): the valid fix with the latest time, ties to larger fix id."""
    return valid.groupBy(RECORD_ID, "posicion").agg(
        F.max_by(F.struct("fix_id", "valor", "corregido"), F.struct("corregido", "fix_id")).alias("w")
    ).select(RECORD_ID, "posicion", "w.fix_id", "w.valor", "w.corregido")


def fix_maps(winners: DataFrame) -> DataFrame:
    """One row per record: a map from position to its winning text (null allowed).

    A record has at most 44 correctable fields, so each map is small.
    """
    return winners.groupBy(RECORD_ID).agg(
        F.map_from_entries(F.collect_list(F.struct("posicion", "valor"))).alias("_fixes")
    )


def apply_fix_maps(raw: DataFrame, maps: DataFrame) -> DataFrame:
    """Replace each fixed field by its winning text in every row of that record."""
    joined = raw.join(maps, RECORD_ID, "left")
    m = F.col("_fixes")
    out = []
    for pos, name in enumerate(RAW_FIELDS):
        if pos == RECORD_ID_POSITION:
            out.append(F.col(name))
            continue
        hit = m.isNotNull() & F.map_contains_key(m, F.lit(pos))
        out.append(F.when(hit, F.element_at(m, F.lit(pos))).otherwise(F.col(name)).alias(name))
    extra = [c for c in raw.columns if c not in RAW_FIELDS]
    return joined.select(*out, *[F.col(c) for c in extra])


def apply_fixes(raw: DataFrame, fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(corrected raw table, rejected fixes with reasons).

    Fixes of unknown records meet no row, so the merge needs no check of them.
    """
    fixes = distinct_fixes(fixes)
    rejects = classify_fixes(fixes, raw).where(F.col("reason").isNotNull())
    return apply_fix_maps(raw, fix_maps(winning_fixes(fixes.where(position_ok())))), rejects


def fix_conflicts(fixes: DataFrame) -> DataFrame:
    """Record fields corrected more than once, how the fixes disagree and which wins."""
    fixes = distinct_fixes(fixes)
    per_field = fixes.groupBy(RECORD_ID, "posicion").agg(
        F.count(F.lit(1)).alias("fixes"),
        (F.count_distinct("valor") + F.max(F.col("valor").isNull().cast("int"))).alias("distinct_values"),
        F.max("corregido").alias("latest"),
        F.max_by(F.struct("fix_id", "valor"), F.struct("corregido", "fix_id")).alias("w"),
    ).where(F.col("fixes") >= 2)
    per_instant = fixes.groupBy(RECORD_ID, "posicion", F.col("corregido").alias("latest")).agg(
        F.count(F.lit(1)).alias("tied_at_latest")
    )
    return per_field.join(per_instant, [RECORD_ID, "posicion", "latest"]).select(
        RECORD_ID, F.col("posicion").cast("int"), F.col("fixes").cast("long"),
        F.col("distinct_values").cast("long"), "latest", F.col("tied_at_latest").cast("long"),
        F.col("w.fix_id").alias("winning_fix_id"), F.col("w.valor").alias("winning_valor"),
    )


def field_history(raw: DataFrame, fixes: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Every state that some raw fields of each record have had.

    One row per record and moment at which a fix took effect: the record id,
    ``valid_from`` and the fields' texts. A record begins with its first received
    copy; a fix made before that takes effect then. Fixes of unknown records are
    left out. Received rows and fixes meet in one shuffle on the record id.
    """
    names = {p: RAW_FIELDS[p] for p in positions}
    received = first_received(raw.select(RECORD_ID, *names.values(), "recibido"))
    # Each text is wrapped, so that a fix to null differs from no fix.
    events = received.select(
        RECORD_ID, F.col("recibido").alias("begin"), F.col("recibido").alias("at"), F.lit(None).cast("long").alias("fix_id"),
        *[F.struct(F.col(n).alias("text")).alias(n) for n in names.values()],
    ).unionByName(distinct_fixes(fixes).where(F.col("posicion").isin(*names)).select(
        RECORD_ID, F.lit(None).cast("timestamp").alias("begin"), F.col("corregido").alias("at"), "fix_id",
        *[F.when(F.col("posicion") == p, F.struct(F.col("valor").alias("text"))).alias(n) for p, n in names.items()]))
    order = Window.partitionBy(RECORD_ID).orderBy(F.col("begin").isNull(), "at", "fix_id")
    states = events.select(
        RECORD_ID, "at", "fix_id", F.first("begin").over(order).alias("begin"),
        *[F.last(n, ignorenulls=True).over(order)["text"].alias(n) for n in names.values()],
    ).where(F.col("begin").isNotNull()).withColumn("valid_from", F.greatest("at", "begin"))
    following = Window.partitionBy(RECORD_ID).orderBy("valid_from", F.col("fix_id").isNotNull(), "at", "fix_id")
    return (states.withColumn("_next", F.lead("valid_from").over(following))
            .where(F.col("_next").isNull() | (F.col("_next") > F.col("valid_from")))
            .select(RECORD_ID, "valid_from", *names.values()))
