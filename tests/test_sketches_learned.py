"""Approximate and learned jobs, checked against exact answers computed in DuckDB."""

from scrubline.jobs import learned, sketches
from scrubline.jobs.sql import NULLED_OUTCOMES
from tests.helpers import duck


def exact_pairs(con):
    return con.execute(f"""
        WITH n AS ({NULLED_OUTCOMES})
        SELECT outcome_type, outcome_subtype, count(*) AS k FROM n
        WHERE outcome_type IS NOT NULL AND outcome_subtype IS NOT NULL GROUP BY 1, 2
    """).fetchdf()


def test_distinct_estimates_within_five_percent(spark, sf_dir):
    got = sketches.approx_distinct_animals(spark, sf_dir).toPandas()
    exact = duck(sf_dir).execute(sketches.APPROX_DISTINCT_ANIMALS_EXACT_SQL).fetchdf()
    m = got.merge(exact, on=["outcome_type", "outcome_year"], how="outer")
    assert len(m) == len(got) == len(exact)
    assert ((m.animals_estimate - m.animals).abs() <= 0.05 * m.animals).all()


def test_group_mode_estimate_bounds(spark, sf_dir):
    got = sketches.approx_group_mode(spark, sf_dir).toPandas().set_index("outcome_type")
    pairs = exact_pairs(duck(sf_dir))
    rows = pairs.groupby("outcome_type").k.sum()
    best = pairs.groupby("outcome_type").k.max()
    assert set(got.index) == set(rows.index)
    for t, r in got.iterrows():
        true = pairs[(pairs.outcome_type == t) & (pairs.outcome_subtype == r.mode_estimate)].k.iloc[0]
        assert r.subtype_rows == rows[t]
        assert true >= best[t] - 0.01 * rows[t]
        assert abs(r.count_estimate - true) <= 0.01 * rows[t]


def test_heavy_hitters_bounds(spark, sf_dir):
    got = sketches.approx_subtype_heavy_hitters(spark, sf_dir).toPandas()
    pairs = exact_pairs(duck(sf_dir))
    pairs["share"] = pairs.k / pairs.groupby("outcome_type").k.transform("sum")
    m = pairs.merge(got, on=["outcome_type", "outcome_subtype"], how="left")
    assert m[m.share >= 0.05].share_estimate.notna().all()
    assert m[m.share < 0.04].share_estimate.isna().all()
    rep = m[m.share_estimate.notna()]
    assert ((rep.share_estimate - rep.share).abs() <= 0.01).all()
    assert len(rep) == len(got)


def test_learned_imputation_beats_type_mode(spark, sf_dir):
    out = learned.learned_subtype_imputation(spark, sf_dir).toPandas()
    con = duck(sf_dir)
    n = con.execute(f"SELECT * FROM ({NULLED_OUTCOMES})").fetchdf()
    eligible = n[n.outcome_type.notna() & (n.outcome_type != "Unknown")]
    labelled = eligible.outcome_subtype.notna()
    in_eval = eligible.file_id % 5 == 0
    assert len(out) == int((~labelled | in_eval).sum())
    assert int(out.is_eval.sum()) == int((labelled & in_eval).sum())
    train = eligible[labelled & ~in_eval]
    cnt = train.groupby(["outcome_type", "outcome_subtype"]).size().reset_index(name="k")
    cnt = cnt.sort_values(["outcome_type", "k", "outcome_subtype"], ascending=[True, False, True])
    mode = cnt.drop_duplicates("outcome_type").set_index("outcome_type").outcome_subtype
    seen = set(zip(train.outcome_type, train.outcome_subtype))
    for t, p in zip(out.outcome_type, out.predicted_subtype):
        assert (t, p) in seen or (p == "Unknown" and t not in mode.index)
    ev = out[out.is_eval].merge(
        eligible[labelled & in_eval].drop_duplicates(["file_id", "line_no"])[
            ["file_id", "line_no", "outcome_subtype"]
        ],
        on=["file_id", "line_no"],
    )
    model_acc = (ev.predicted_subtype == ev.outcome_subtype).mean()
    base_acc = (ev.outcome_type.map(mode).fillna("Unknown") == ev.outcome_subtype).mean()
    assert model_acc >= base_acc


def test_sketches_with_many_distinct_subtypes(spark):
    from pyspark.sql import functions as F

    from scrubline.operators.sketches import top_items

    # Made-up rows: three heavy subtypes (30%, 20%, 6%) and 20,000 rare ones.
    n = 100_000
    ids = spark.range(n)
    subtype = (
        F.when(F.col("id") % 100 < 30, F.lit("heavy-a"))
        .when(F.col("id") % 100 < 50, F.lit("heavy-b"))
        .when(F.col("id") % 100 < 56, F.lit("heavy-c"))
        .otherwise(F.concat(F.lit("rare-"), (F.col("id") % 20_000).cast("string")))
    )
    df = ids.select(F.lit("T").alias("outcome_type"), subtype.alias("outcome_subtype"))
    top = top_items(df, ["outcome_type"], "outcome_subtype", k=32).collect()[0]
    counts = {it["item"]: it["count"] for it in top["_top"]}
    assert top["_rows"] == n
    assert counts["heavy-a"] >= 30_000 - 0.01 * n and counts["heavy-a"] <= 30_000 + 0.01 * n
    heavy = {k for k, v in counts.items() if v / n >= sketches.HEAVY_SHARE}
    assert heavy == {"heavy-a", "heavy-b", "heavy-c"}
    assert max(counts, key=counts.get) == "heavy-a"
