"""Property checks on generated rows (all made up by Hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scrubline.functions import NULL_TOKENS, clean_name, null_if_token, strip_non_alnum
from scrubline.operators.modes import impute_group_mode
from scrubline.operators.sampling import exact_sample, sample_size

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.one_of(st.none(), st.sampled_from(NULL_TOKENS), st.text(max_size=12))
small = st.sampled_from(["a", "b", "Z", "a ", None, "NA"])


@SETTINGS
@given(st.lists(st.tuples(small, small), max_size=40))
def test_impute_keeps_rows_and_values(spark, rows):
    df = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(rows)], "id bigint, t string, s string")
    out = {r.id: r for r in impute_group_mode(df, "t", "s").collect()}
    assert len(out) == len(rows)
    for i, (t, s) in enumerate(rows):
        assert out[i].t == t
        if s is not None:
            assert out[i].s == s
    # Every filled value is a value the group already had; a null group keeps its nulls.
    seen = {(t, s) for t, s in rows if s is not None}
    assert all(r.s is None or (r.t, r.s) in seen for r in out.values())
    assert all(out[i].s is None for i, (t, s) in enumerate(rows) if t is None and s is None)


@SETTINGS
@given(st.lists(texts, max_size=30))
def test_name_cleaning_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_name("v").alias("v"))
    twice = once.select(clean_name("v").alias("v"))
    a, b = [r.v for r in once.collect()], [r.v for r in twice.collect()]
    assert a == b or all(x == y or x == "" for x, y in zip(a, b))
    assert all(v is not None and v.isascii() and (v == "" or v.isalnum()) for v in a)
    stripped = [r.v for r in df.select(strip_non_alnum("v").alias("v")).collect()]
    assert all(s is None or len(s) <= len(v) for s, v in zip(stripped, values))


@SETTINGS
@given(st.lists(texts, max_size=30))
def test_null_tokens_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = [r.v for r in df.select(null_if_token("v").alias("v")).collect()]
    twice = [r.v for r in df.select(null_if_token(null_if_token("v")).alias("v")).collect()]
    assert once == twice
    assert all((o is None) == (v is None or v in NULL_TOKENS) for o, v in zip(once, values))


@SETTINGS
@given(st.integers(min_value=0, max_value=3000), st.sampled_from([0.0, 0.01, 0.08, 0.5, 1.0]), st.integers(0, 99))
def test_exact_sample_size_any_n(spark, n, fraction, seed):
    df = spark.range(n).withColumnRenamed("id", "row_id")
    got = exact_sample(df, fraction, seed).collect()
    assert len(got) == sample_size(n, fraction)
    assert len({r.row_id for r in got}) == len(got)
