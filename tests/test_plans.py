"""Plan shape: the flagship stays on the JVM, broadcasts only the small sides and prunes its scans."""

from pillarlens.plans import backfill, common, features

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_runs_without_python(spark, small_dir):
    model = common.trained_model(spark, small_dir)
    df = backfill.backfill_frame(spark, small_dir, model=model)
    df.collect()
    plan = _plan(df)
    assert not any(n in plan for n in PYTHON_NODES)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan or "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(features.tokenize(spark, small_dir))
    assert "ReadSchema: struct<article_id:bigint,corp:string,time:string,summary:string>" in plan or (
        "news:" not in plan.split("ReadSchema")[1].split("\n")[0]
    )
    filtered = _plan(features.filter_period(spark, small_dir, "201907"))
    assert "PushedFilters: [IsNotNull(time), EqualTo(time,201907)]" in filtered


def test_backfill_plan_does_not_grow_with_months(spark, small_dir):
    model = common.trained_model(spark, small_dir)

    def shape(first, last):
        plan = backfill.backfill_frame(spark, small_dir, model=model, first=first, last=last)._jdf.queryExecution().sparkPlan().toString()
        return {n: plan.count(n) for n in ("Exchange", "Scan parquet", "HashAggregate", "SortAggregate")}

    assert shape("201501", "201501") == shape("201501", "202110")


def test_scoring_shuffles_no_tokens_when_tables_look_large(spark, small_dir):
    """Without Spark's own broadcasts, as with inputs of unknown size, tokens still meet weights and keywords in place."""
    model = common.trained_model(spark, small_dir)
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = [spark.conf.get(n, None) for n in names]
    for n in names:
        spark.conf.set(n, "-1")
    try:
        plan = _plan(backfill.backfill_frame(spark, small_dir, model=model))
    finally:
        for n, value in zip(names, before, strict=True):
            spark.conf.unset(n) if value is None else spark.conf.set(n, value)
    merged = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert all("time#" in line and "term#" not in line and "bucket#" not in line for line in merged)
    assert plan.count("BroadcastHashJoin") >= 3
