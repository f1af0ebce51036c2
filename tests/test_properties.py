"""Laws, partition independence, plan shape and round trips."""

import glob
import os

import numpy as np
import pytest
import pyarrow.parquet as pq_files
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from support import sf_dir

from tracksift import context
from tracksift.operators import bitmap, bitslice, rowset
from tracksift.operators import kinematics as K
from tracksift.plans import trajectory
from tracksift.sources import reports, tables
from tracksift.sources.tracking import read_moments, read_play_events, with_sequence


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-5000, 5000)), min_size=1, max_size=150),
       c=st.integers(-6000, 6000))
def test_range_partitions_present_rows(spark, values, c):
    cells = [None if v is None else f"{v / 100:.2f}" for v in values]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cells)], "row_id long, v string")
    idx = bitslice.bitslice_build(df, "row_id", "v", scale=100)
    sets = {r: set() for r in ("lt", "gt", "eq")}
    for rel, row in rowset.members(bitslice.bitslice_range(idx, f"{c / 100:.2f}", 100), keep=["relation"]).collect():
        sets[rel].add(row)
    expect = {"lt": {i for i, v in enumerate(values) if v is not None and v < c},
              "gt": {i for i, v in enumerate(values) if v is not None and v > c},
              "eq": {i for i, v in enumerate(values) if v is not None and v == c}}
    assert sets == expect
    n, total = bitslice.bitslice_sum(idx).first()
    assert (n, int(total)) == (sum(v is not None for v in values), sum(v for v in values if v is not None))


def test_value_counts_add_up(spark):
    ledger = spark.read.parquet(f"{sf_dir('0.01')}/ledger_rows.parquet")
    for col in ("status", "channel"):
        counts = bitmap.value_counts(bitmap.bitmap_build(ledger, "row_id", col))
        assert counts.agg(F.sum("n")).first()[0] == ledger.count()


def test_partition_independence(spark):
    d = sf_dir("0.01")
    base = {tuple(r) for r in trajectory.distance_per_quarter_job(spark, d).collect()}
    moments = read_moments(spark, f"{d}/moments.parquet").repartition(13)
    minutes = spark.read.parquet(f"{d}/minutes_played.parquet")
    again = {tuple(r) for r in K.distance_per_quarter(moments, minutes).collect()}
    assert base == again


def test_sequence_follows_file_rows_under_small_splits(spark):
    d = sf_dir("0.01")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        raw = spark.read.parquet(f"{d}/moments.parquet")
        assert raw.rdd.getNumPartitions() > 1
        got = [tuple(r) for r in with_sequence(raw).orderBy("seq").select("player_id", "frame_ts", "event_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    t = pq_files.read_table(f"{d}/moments.parquet", columns=["player_id", "event_id"])
    assert [g[0] for g in got] == t.column("player_id").to_pylist()
    assert [g[2] for g in got] == t.column("event_id").to_pylist()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_shot_plan_scans_moments_once_and_has_no_row_udf(spark):
    from tracksift.operators import shots as S
    d = sf_dir("0.01")
    moments = read_moments(spark, f"{d}/moments.parquet")
    events = read_play_events(spark, f"{d}/play_events.parquet")
    # The frame pairs are built from one scan of the tracking table ...
    assert _plan(S.frame_pairs(S.event_moments(moments, S.shot_attempts(events)))).count("moments.parquet") == 1
    # ... and so are those of the shot chart, next to the written table of rim arrivals.
    # No play is held in a window.
    plan = _plan(trajectory.sorted_grid_job(spark, d))
    assert plan.count("moments.parquet") == 1
    assert "BroadcastHashJoin" in plan and "Window" not in plan
    for job in (trajectory.distance_per_quarter_job, trajectory.frames_by_acceleration_job,
                trajectory.sorted_grid_job):
        assert "BatchEvalPython" not in _plan(job(spark, d))


def test_kinematics_share_one_exchange(spark):
    d = sf_dir("0.01")
    plan = _plan(trajectory.acceleration_job(spark, d))
    assert plan.count("Exchange") == 1
    # Metres and peaks per player-game come from one scan and one exchange.
    plan = _plan(trajectory.player_game_kinematics_job(spark, d))
    assert plan.count("Exchange") == 1 and plan.count("moments.parquet") == 1
    assert "SortAggregate" not in plan
    assert "SortAggregate" not in _plan(trajectory.game_distance_job(spark, d))


def test_csv_scan_matches_names_and_rejects_missing(spark, scratch):
    d = sf_dir("0.001")
    src = spark.read.parquet(f"{d}/play_events.parquet")
    renamed = src.select(*[F.col(c).alias(f" {c.upper()} ") for c in reversed(src.columns)])
    renamed.write.option("header", True).csv(f"{scratch}/plays")
    got = read_play_events(spark, f"{scratch}/plays", fmt="csv")
    assert got.columns == ["game_id", "event_id", "msg_type", "player_id"]
    assert got.count() == src.count()
    assert got.agg(F.sum("event_id")).first()[0] == src.agg(F.sum("event_num")).first()[0]
    src.drop("player1_id").write.option("header", True).csv(f"{scratch}/broken")
    try:
        read_play_events(spark, f"{scratch}/broken", fmt="csv")
        raise AssertionError("a missing column must be rejected")
    except ValueError as e:
        assert "player1_id" in str(e)


def test_report_is_one_file_and_overwrites(spark, scratch):
    df = spark.createDataFrame([(1.5, 2.0, 3, 4), (0.1 + 0.2, -1.0, 0, 1)], "a double, b double, c long, d long")
    path = f"{scratch}/report"
    reports.write_report(df, path, header=True)
    try:
        reports.write_report(df, path, header=True)
        raise AssertionError("an existing report folder must not be replaced silently")
    except Exception as e:
        assert "already exists" in str(e) or "PATH_ALREADY_EXISTS" in str(e)
    reports.write_report(df, path, header=True, replace=True)
    files = [f for f in glob.glob(f"{path}/part-*")]
    assert len(files) == 1
    first = open(files[0]).read().splitlines()
    assert first[0] == "a b c d"
    back = [tuple(r) for r in reports.read_report(spark, path, df.schema, header=True).collect()]
    assert back == [tuple(r) for r in df.collect()]


def test_update_after_an_interrupted_write(spark, scratch):
    path = f"{scratch}/interrupted"
    tables.write_new_version(spark.range(3), path)
    os.makedirs(f"{path}/v=000002")  # a write that died before its commit
    assert tables.read_latest(spark, path).count() == 3
    tables.write_new_version(spark.range(5), path)
    assert tables.versions(spark, path) == [1, 3]
    assert tables.read_latest(spark, path).count() == 5


def test_versioned_tables_never_remove_old_versions(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    tables.write_new_version(df, f"{scratch}/t")
    tables.write_new_version(df.union(df), f"{scratch}/t")
    assert tables.versions(spark, f"{scratch}/t") == [1, 2]
    assert tables.read_latest(spark, f"{scratch}/t").count() == 2


def test_sequence_over_several_parquet_files(spark, scratch):
    d = sf_dir("0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{d}/moments.parquet").select("player_id", "event_id").collect()]
    third = len(rows) // 3
    for i, part in enumerate((rows[:third], rows[third:2 * third], rows[2 * third:])):
        spark.createDataFrame(part, "player_id long, event_id long").coalesce(1).write.parquet(f"{scratch}/p{i}")
    raw = spark.read.parquet(f"{scratch}/p0", f"{scratch}/p1", f"{scratch}/p2")
    got = [tuple(r) for r in with_sequence(raw).orderBy("seq").select("player_id", "event_id").collect()]
    assert got == rows


def test_sequence_for_csv_splits(spark, scratch):
    d = sf_dir("0.01")
    src = spark.read.parquet(f"{d}/moments.parquet").select("player_id", "event_id")
    rows = [tuple(r) for r in src.collect()]
    half = len(rows) // 2
    # two delivered files, written one after the other with names in delivery order
    for i, part in enumerate((rows[:half], rows[half:])):
        spark.createDataFrame(part, "player_id long, event_id long").coalesce(1) \
            .write.option("header", True).csv(f"{scratch}/d{i}")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        raw = spark.read.option("header", True).csv([f"{scratch}/d0", f"{scratch}/d1"])
        assert raw.rdd.getNumPartitions() > 2
        got = [(int(r[0]), int(r[1])) for r in with_sequence(raw).orderBy("seq").select("player_id", "event_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == rows


def test_player_charts_add_up_to_the_shot_chart(spark):
    d = sf_dir("0.01")
    moments = read_moments(spark, f"{d}/moments.parquet")
    events = read_play_events(spark, f"{d}/play_events.parquet")
    from tracksift.operators import shots as S
    whole = {(r[0], r[1]): (r[2], r[3]) for r in S.shot_distribution(moments, events).collect()}
    per_player = (S.shot_distribution_by_player(moments, events)
                  .groupBy("bin_x", "bin_y").agg(F.sum("shots_missed"), F.sum("shots_made")).collect())
    assert {(r[0], r[1]): (r[2], r[3]) for r in per_player} == whole


def test_range_select_is_the_union_of_value_selects(spark):
    # Cells made up for the test: two ranges' worth of values plus NULL and a value outside.
    rows = [(i, v) for i, v in enumerate(["b", "a", None, "c", "b", "z", "bb", "c", None, "a"] * 20)]
    df = spark.createDataFrame(rows, "row_id long, v string")
    idx = bitmap.bitmap_build(df, "row_id", "v")
    got = {r[0] for r in bitmap.bitmap_range_select(idx, "b", "c").collect()}
    assert got == {i for i, v in rows if v is not None and "b" <= v <= "c"}
    assert {r[0] for r in bitmap.bitmap_range_select(idx, None, "a").collect()} == {i for i, v in rows if v == "a"}
    assert bitmap.bitmap_range_select(idx, "d", "y").count() == 0


def test_player_game_kinematics_agrees_with_the_separate_reports(spark):
    d = sf_dir("0.01")
    moments = read_moments(spark, f"{d}/moments.parquet")
    per_game = K.player_game_kinematics(moments).cache()
    metres = {(r[0], r[1]): r[2] for r in K.game_distance(K.dedupe_frames(K.frame_steps(moments))).collect()}
    assert {(r[0], r[1]): r[2] for r in per_game.select("player_id", "game_id", "metres").collect()} == pytest.approx(metres, rel=1e-12)
    # Rounding is monotone, so the best rounded game peak is the rounded overall peak.
    best = {r[0]: (r[1], r[2]) for r in per_game.groupBy("player_id")
            .agg(F.max("max_speed"), F.max("max_acc")).collect()}
    peaks = {r[0]: (r[1], r[2]) for r in K.peak_kinematics(K.smoothed_kinematics(moments)).collect()}
    assert {p: v for p, v in best.items() if v != (None, None)} == peaks
    per_game.unpersist()


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_shot_chart_is_the_same_when_attempts_are_shuffled(spark, where):
    from support import odd_dir

    from tracksift.operators import shots as S
    d = odd_dir() if where == "odd" else sf_dir("0.01")
    moments = read_moments(spark, f"{d}/moments.parquet")
    events = read_play_events(spark, f"{d}/play_events.parquet")
    attempts = S.shot_attempts(events)
    broadcast = [tuple(r) for r in S.shot_distribution(moments, events).collect()]
    columns = S.event_moments(moments, attempts).columns
    anchor = (F.col("player_id") == F.lit(S.BALL_ID)) & S.rim_condition()
    cols = ["game_id", "event_id", "player_id", "frame_ts", "anchor_ts"]
    until = sorted(tuple(r) for r in S.rows_until(S.event_moments(moments, attempts), anchor).select(cols).collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frames = S.event_moments(moments, attempts)
        assert "BroadcastHashJoin" not in _plan(frames)
        assert frames.columns == columns
        assert [tuple(r) for r in S.shot_distribution(moments, events).collect()] == broadcast
        assert sorted(tuple(r) for r in S.rows_until(frames, anchor).select(cols).collect()) == until
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.fixture()
def halves(spark):
    """The smallest tracking table as two deliveries that share every track."""
    from tracksift.streaming import live as L
    rows = L.tagged_rows(spark.read.parquet(f"{sf_dir('0.001')}/moments.parquet"), None)
    half = F.pmod(F.xxhash64("m.event_id", "m.frame_ts"), F.lit(2))
    return rows.filter(half == 0), rows.filter(half == 1)


def _live_distance(spark, state):
    """The kept distance report, and the one over the whole table."""
    from tracksift.sources.tracking import read_minutes_played
    from tracksift.streaming import live as L
    d = sf_dir("0.001")
    minutes = read_minutes_played(spark, f"{d}/minutes_played.parquet")
    expected = K.distance_per_quarter(read_moments(spark, f"{d}/moments.parquet"), minutes)
    return [{tuple(r) for r in df.collect()} for df in (L.distance_report(spark, state, minutes), expected)]


def test_a_retried_stream_batch_leaves_the_report_unchanged(spark, scratch, halves):
    from tracksift.streaming import live as L
    for batch in (halves[0], halves[1], halves[1], halves[0]):
        L.apply_batch(batch, scratch, False, L.game_metres, L.PLAYER_GAME)
    got, expected = _live_distance(spark, scratch)
    assert got == expected and len(got) > 0


def test_a_half_written_game_is_completed(spark, scratch, halves):
    from tracksift.sources import ingest
    from tracksift.streaming import live as L
    L.apply_batch(halves[0], scratch, False, L.game_metres, L.PLAYER_GAME)
    # The second batch dies when it has written some of its frames and results.
    some = halves[1].select("m.*").filter("src_row % 3 = 0")
    ingest.write_by_game(some, f"{scratch}/{L.MOMENTS}")
    wrong = some.select("game_id", "player_id").distinct().selectExpr("*", "true AS found", "1e9D AS metres")
    lost = tables.write_new_version(wrong, f"{scratch}/{L.RESULTS}")
    os.remove(f"{lost}/_SUCCESS")
    L.apply_batch(halves[1], scratch, False, L.game_metres, L.PLAYER_GAME)
    got, expected = _live_distance(spark, scratch)
    assert got == expected and len(got) > 0


def test_a_new_checkpoint_over_old_state_adds_only_new_files(spark, scratch):
    from tracksift.streaming import live as L
    moments = spark.read.parquet(f"{sf_dir('0.001')}/moments.parquet")
    half = F.pmod(F.xxhash64("event_id", "frame_ts"), F.lit(2))
    for n in (0, 1):
        moments.filter(half == n).write.mode("append").parquet(f"{scratch}/in")
        stream = L.moments_stream(spark, f"{scratch}/in", moments.schema)
        L.start_distance(stream, f"{scratch}/state", f"{scratch}/checkpoint{n}").awaitTermination()
    got, expected = _live_distance(spark, f"{scratch}/state")
    assert got == expected and len(got) > 0


def test_a_stream_batch_reads_only_the_folders_of_its_games(spark, scratch):
    from tracksift.sources import ingest
    from tracksift.streaming import live as L
    rows = L.tagged_rows(spark.read.parquet(f"{sf_dir('0.001')}/moments.parquet"), None).select("m.*")
    for game in (1, 2, 3):
        ingest.write_by_game(rows.withColumn("game_id", F.lit(game).cast("long")), f"{scratch}/{L.MOMENTS}")
    units = spark.createDataFrame([(2, r.player_id) for r in rows.select("player_id").distinct().collect()],
                                  "game_id long, player_id long")
    frames = L.stored_frames(spark, scratch, units, L.PLAYER_GAME)
    assert "PartitionFilters: [isnotnull(game_id" in _plan(frames) or "PartitionFilters: [(pmod(game_id" in _plan(frames)
    assert frames.count() == rows.count()
    assert {r[0] for r in frames.select("game_id").distinct().collect()} == {2}


def test_a_report_job_replaces_its_last_report(spark, scratch):
    for job in (trajectory.distance_per_quarter_job, trajectory.fastest_players_job, trajectory.shot_distribution_job):
        path = f"{scratch}/{job.__name__}"
        first = job(spark, sf_dir("0.001"), path).collect()
        second = job(spark, sf_dir("0.01"), path)
        assert second.collect() != first
        assert len(glob.glob(f"{tables.version_path(path, 2)}/part-*")) == 1
        assert {os.path.dirname(f) for f in second.inputFiles()} == {f"file://{tables.version_path(path, 2)}"}


def test_gaps_and_charted_shots_make_up_all_attempts(spark):
    d = sf_dir("0.1")
    events = read_play_events(spark, f"{d}/play_events.parquet").filter("msg_type in (1, 2)")
    left_out = trajectory.report_gaps_job(spark, d).filter("report = 'shots'").count()
    charted = trajectory.shot_distribution_job(spark, d).agg(F.sum(F.col("shots_made") + F.col("shots_missed"))).first()[0]
    assert events.select("game_id", "event_id").distinct().count() == left_out + charted


def test_player_report_does_not_depend_on_how_files_are_cut(spark, scratch):
    from tracksift.plans.player_report import player_report_from_files
    d = sf_dir("0.001")
    moments = spark.read.parquet(f"{d}/moments.parquet").orderBy("game_id", "frame_ts", "event_id", "player_id").drop("frame_ts")
    moments.coalesce(1).write.option("header", True).csv(f"{scratch}/one")
    upper = moments.select(*[F.col(c).alias(c.upper()) for c in reversed(moments.columns)])
    upper.coalesce(1).write.option("header", True).option("maxRecordsPerFile", 700).csv(f"{scratch}/many")
    events = spark.read.parquet(f"{d}/play_events.parquet")
    events.selectExpr("EVENT_NUM AS EVENTNUM", "msg_type AS EVENTMSGTYPE", "game_id", "player1_id").write.csv(
        f"{scratch}/events", header=True)
    spark.read.parquet(f"{d}/minutes_played.parquet").write.csv(f"{scratch}/minutes", header=True)
    rest = [f"{scratch}/events", f"{scratch}/minutes", f"{scratch}/report"]
    one = player_report_from_files(spark, f"{scratch}/one", *rest).collect()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert player_report_from_files(spark, f"{scratch}/one", *rest).collect() == one
        assert player_report_from_files(spark, f"{scratch}/many", *rest).collect() == one
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    peaks = {(r.player_id, r.highest_speed, r.highest_acc) for r in trajectory.fastest_players_job(spark, d).collect()}
    assert {tuple(r)[:1] + tuple(r)[2:4] for r in one} == peaks


def test_saved_words_answer_ranges_without_a_shuffle(spark, scratch):
    df = spark.createDataFrame([(i, str((i * 37) % 900 - 300)) for i in range(500)] + [(500, None)], "row_id long, v string")
    bitslice.save_index(bitslice.bitslice_words(df, "row_id", "v"), scratch + "/words")
    words, slices = bitslice.load_index(spark, scratch + "/words"), bitslice.bitslice_build(df, "row_id", "v")
    found = bitslice.bitslice_range(words, 100)
    assert "Exchange" not in _plan(found) and "Exchange" not in _plan(bitslice.bitslice_interval(words, 3, 90))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, bitslice.bitslice_range(slices, 100).collect()))
    rows = bitslice.bitslice_between(words, -20, 400)
    sums = [bitslice.bitslice_sum(bitslice.bitslice_filter(index, rows)).first() for index in (words, slices)]
    assert sums[0] == sums[1] and sums[0].n == sum(-20 <= (i * 37) % 900 - 300 <= 400 for i in range(500))


def test_group_summary_of_odd_groups(spark):
    from tracksift.operators.group_summary import group_summary
    rows = [("a", v) for v in (5, -7, 5, 5, 2**40)] + [("b", None), (None, 3), (None, 4), ("c", 0), ("", None), ("", -1)]
    df = spark.createDataFrame([(7 * i, g, None if v is None else str(v)) for i, (g, v) in enumerate(rows)],
                               "row_id long, g string, v string")
    got = group_summary(bitmap.bitmap_build(df, "row_id", "g"), bitslice.bitslice_words(df, "row_id", "v"))
    assert {tuple(r) for r in got.collect()} == {
        ("a", 5, 4 + 1, 2**40 + 8, -7, 5, 2**40), ("b", 1, 0, 0, None, None, None), (None, 2, 2, 7, 3, 3, 4),
        ("c", 1, 1, 0, 0, 0, 0), ("", 2, 1, -1, -1, -1, -1)}
    empty = df.limit(0)
    assert group_summary(bitmap.bitmap_build(empty, "row_id", "g"), bitslice.bitslice_words(empty, "row_id", "v")).count() == 0


def test_more_frames_make_more_tasks_not_larger_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(context.tasks_for, "__defaults__", (1 << 19,))
    frames = spark.range(600_000).selectExpr(
        "id % 300 game_id", "id % 7 player_id", "id % 5 event_id", "timestamp_micros(id) frame_ts", "rand(1) x_loc", "rand(2) y_loc", "0 team_id")
    frames.write.parquet(f"{scratch}/one")
    frames.unionByName(frames.withColumn("game_id", F.col("game_id") + 300)).write.parquet(f"{scratch}/two")
    most = [K.frame_steps(spark.read.parquet(f"{scratch}/{n}")).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
            for n in ("one", "two")]
    assert most[1] < 1.5 * most[0]


def test_a_stream_batch_is_not_kept_in_memory(spark, scratch, halves):
    from tracksift.streaming import live as L
    kept = []

    def per_unit(frames, plays):
        kept.append(halves[0].storageLevel.useMemory or halves[0].storageLevel.useDisk)
        return L.game_metres(frames, plays)

    L.apply_batch(halves[0], scratch, False, per_unit, L.PLAYER_GAME)
    assert kept == [False]


def test_streamed_frames_are_shuffled_once(spark, scratch, halves):
    from tracksift.streaming import live as L
    L.apply_batch(halves[0], scratch, False, L.game_figures, L.PLAYER_GAME)
    units = halves[0].select("m.game_id", "m.player_id").distinct()
    units = F.broadcast(spark.createDataFrame(units.collect(), units.schema))
    plan = _plan(L.game_figures(L.stored_frames(spark, scratch, units, L.PLAYER_GAME), None))
    assert plan.count("Exchange hashpartitioning") == 1
