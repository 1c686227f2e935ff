"""A learned alternative to the per-type mode: back-off conditional modes.

The model predicts a record's subtype from its own fields.  For each outcome
type it considers a chain of feature sets, from none (the type's mode) to
finer ones (animal type, then sex, then age).  A chain of depth d predicts
the mode of the finest level up to d whose group was seen in training, and
backs off to coarser levels otherwise.

The depth is chosen per type on a validation split of the training rows
(a seeded hash of the record): the depth with the best validation accuracy
wins, ties going to the shallower chain, so a type never does worse on
validation than its plain mode.  The model is then refitted on all training
rows.

All levels are fitted by one grouping-sets aggregation, and predictions
are joins on the group keys, so training and scoring are ordinary Spark
aggregations and joins over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.operators.modes import join_group_table
from scrubline.session import materialize

TYPE, SUBTYPE = "outcome_type", "outcome_subtype"

# Feature levels, coarse to fine.  Each adds columns to the previous level.
LEVELS: tuple[tuple[str, ...], ...] = (
    (),
    ("animal_type",),
    ("animal_type", "sex_upon_outcome"),
    ("animal_type", "sex_upon_outcome", "age_unit"),
    ("animal_type", "sex_upon_outcome", "age_upon_outcome"),
)


def age_unit(age: str | Column) -> Column:
    """The unit word of an age text ('2 years' -> 'year'), a coarse age feature."""
    c = F.col(age) if isinstance(age, str) else age
    return F.regexp_replace(F.lower(F.split_part(c, F.lit(" "), F.lit(2))), "s$", "")


def _feature_columns() -> list[str]:
    cols: list[str] = []
    for level in LEVELS:
        cols += [c for c in level if c not in cols]
    return cols


def _level_ids(cols: list[str]) -> list[int]:
    """``grouping_id()`` of each level's grouping set over ``cols`` (bit set = not grouped)."""
    ids = []
    for level in LEVELS:
        grouped = {TYPE, SUBTYPE, *level}
        ids.append(sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in grouped))
    return ids


def fit_levels(train: DataFrame) -> DataFrame:
    """Training modes of every level in one table: (``_gid``, type, features..., ``_mode``).

    One grouping-sets aggregation counts (type, level features, subtype) for
    all levels at once, tagged by ``grouping_id()``; a second aggregation
    picks each group's mode.  The table is written once and every level
    reads its own slice.
    """
    feats = _feature_columns()
    cols = [TYPE, *feats, SUBTYPE]
    sets = [[TYPE, *level, SUBTYPE] for level in LEVELS]
    pairs = train.groupingSets(sets, *cols).agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_gid"))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(SUBTYPE).alias("v")))
    modes = pairs.groupBy("_gid", TYPE, *feats).agg(best.alias("_best"))
    return materialize(modes.select("_gid", TYPE, *feats, F.col("_best.v").alias("_mode")))


def _attach_levels(rows: DataFrame, levels: DataFrame, depth: int, prefix: str) -> DataFrame:
    """Attach each level's training mode (``prefix0`` .. ``prefix<depth>``) to ``rows``."""
    ids = _level_ids([TYPE, *_feature_columns(), SUBTYPE])
    for level in range(depth + 1):
        keys = [TYPE, *LEVELS[level]]
        table = levels.filter(F.col("_gid") == ids[level]).select(*keys, F.col("_mode").alias(f"{prefix}{level}"))
        rows = join_group_table(rows, table, keys)
    return rows


def _chain(prefix: str, depth: int) -> Column:
    """Prediction of the back-off chain of ``depth``: the finest level that has a mode."""
    return F.coalesce(*[F.col(f"{prefix}{level}") for level in range(depth, -1, -1)])


def fit_predict(
    train: DataFrame,
    targets: DataFrame,
    *,
    seed: int = 17,
    validation_share: int = 5,
    levels: Sequence[int] | None = None,
) -> DataFrame:
    """Predict ``outcome_subtype`` for ``targets`` from labelled ``train`` rows.

    Both frames carry ``outcome_type`` and the feature columns; ``train``
    also carries the label and a ``_key`` column identifying the record.
    Targets get ``predicted_subtype``: null only when their type has no
    training subtype at all.
    """
    depths = list(levels) if levels is not None else list(range(len(LEVELS)))
    holdout = F.pmod(F.xxhash64(F.lit(seed), F.col("_key")), F.lit(validation_share)) == 0
    fit_part, val_part = train.filter(~holdout), train.filter(holdout)

    top = max(depths)
    scored = _attach_levels(val_part, fit_levels(fit_part), top, "_v")
    hits = [F.sum((_chain("_v", d) == F.col(SUBTYPE)).cast("int")).alias(f"_a{d}") for d in depths]
    acc = scored.groupBy(TYPE).agg(*hits)
    # The shallowest depth with the best validation accuracy, per type.
    best = F.lit(depths[0])
    best_acc = F.coalesce(F.col(f"_a{depths[0]}"), F.lit(0))
    for d in depths[1:]:
        better = F.coalesce(F.col(f"_a{d}"), F.lit(0)) > best_acc
        best = F.when(better, F.lit(d)).otherwise(best)
        best_acc = F.greatest(best_acc, F.coalesce(F.col(f"_a{d}"), F.lit(0)))
    choice = materialize(acc.select(TYPE, best.alias("_depth")))

    rows = join_group_table(targets, choice, [TYPE]).withColumn("_depth", F.coalesce("_depth", F.lit(depths[0])))
    rows = _attach_levels(rows, fit_levels(train), top, "_t")
    pick = F.lit(None).cast("string")
    for d in depths:
        pick = F.when(F.col("_depth") == d, _chain("_t", d)).otherwise(pick)
    return rows.withColumn("predicted_subtype", pick).drop("_depth", *[f"_t{i}" for i in range(top + 1)])
