"""Small hand-worked cases whose answers follow from the stated semantics."""

import datetime as dt
import math
import os
import struct

import numpy as np
import pytest

from tracksift.functions.fixed import fixed_point
from tracksift.operators import bitmap, bitslice, rowset, scoring
from tracksift.operators import kinematics as K
from tracksift.operators import shots as S
from tracksift.sources.bundle import read_model_bundle

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)
MOMENT_DDL = ("team_id bigint, player_id bigint, x_loc double, y_loc double, radius double, game_clock double, "
              "shot_clock double, quarter int, game_id bigint, event_id bigint, frame_ts timestamp")


def ts(i):
    return T0 + dt.timedelta(milliseconds=40 * i)


def frame(player, x, y, game, event, i, radius=0.0, clock=None):
    clock = 700.0 - i / 25.0 if clock is None else clock
    return (1 if player != -1 else -1, player, float(x), float(y), float(radius), clock, 20.0, 1, game, event, ts(i))


def test_distance_per_quarter_overlapping_plays(spark):
    rows = [frame(7, 0, 0, 1, 1, 0), frame(7, 3, 4, 1, 1, 1), frame(7, 6, 8, 1, 1, 2),
            # event 2 starts with copies of event 1's last two frames (same clocks and frame_ts)
            frame(7, 3, 4, 1, 2, 1), frame(7, 6, 8, 1, 2, 2), frame(7, 9, 12, 1, 2, 3),
            frame(7, 0, 0, 2, 1, 0), frame(7, 3, 4, 2, 1, 1)]
    moments = spark.createDataFrame(rows, MOMENT_DDL)
    minutes = spark.createDataFrame([(1, 7, 72.0), (2, 7, 72.0), (2, 7, 72.0)], "game_id long, player_id long, sec double")
    out = K.distance_per_quarter(moments, minutes).collect()
    assert [tuple(r) for r in out] == [(7, 30)]


def test_zero_seconds_gives_null_not_error(spark):
    moments = spark.createDataFrame([frame(7, 0, 0, 1, 1, 0), frame(7, 3, 4, 1, 1, 1)], MOMENT_DDL)
    minutes = spark.createDataFrame([(1, 7, 0.0)], "game_id long, player_id long, sec double")
    assert [tuple(r) for r in K.distance_per_quarter(moments, minutes).collect()] == [(7, None)]


def test_fastest_players_drops_outlier_and_smooths(spark):
    xs = [0, 0.2, 0.8, 10.8, 11.8]
    moments = spark.createDataFrame([frame(9, x, 0, 1, 1, i) for i, x in enumerate(xs)], MOMENT_DDL)
    (row,) = K.fastest_players(moments).collect()
    assert row["player_id"] == 9
    assert row["highest_speed"] == pytest.approx(7.62)
    assert row["highest_acc"] == pytest.approx(38.1)


def test_repeated_row_steps_zero_and_is_kept(spark):
    rows = [frame(9, 0, 0, 1, 1, 0), frame(9, 0.2, 0, 1, 1, 1), frame(9, 0.2, 0, 1, 1, 1)]
    steps = K.step_distance(spark.createDataFrame(rows, MOMENT_DDL)).orderBy("pos").select("step").collect()
    assert [r[0] for r in steps][1:] == [pytest.approx(0.2), 0.0]


def _shot_rows(same_clock):
    ball = [(70.4, 20.2, 5), (71.8, 20.2, 7), (80, 23, 14), (88, 25, 10.5), (75, 20, 4)]
    shooter = [(70, 20), (71, 20), (71, 20), (71, 20), (75, 20.5)]
    rows = []
    for i, ((bx, by, h), (sx, sy)) in enumerate(zip(ball, shooter)):
        clock = 500.0 if same_clock else None
        rows.append(frame(-1, bx, by, 1, 3, i, radius=h, clock=clock))
        rows.append(frame(42, sx, sy, 1, 3, i, clock=clock))
    return rows


@pytest.mark.parametrize("same_clock", [False, True])
def test_shot_located_at_ball_release(spark, same_clock):
    moments = spark.createDataFrame(_shot_rows(same_clock), MOMENT_DDL)
    events = spark.createDataFrame([(1, 3, 1, 42), (1, 3, 1, 42), (1, 4, 4, 42)],
                                   "game_id long, event_id long, msg_type int, player_id long")
    out = [tuple(r) for r in S.shot_distribution(moments, events).collect()]
    assert out == [(22.0, 30.0, 0, 1)]


def test_shot_without_rim_arrival_is_dropped(spark):
    rows = [r for r in _shot_rows(False) if not (r[1] == -1 and r[4] >= 10)]
    moments = spark.createDataFrame(rows, MOMENT_DDL)
    events = spark.createDataFrame([(1, 3, 2, 42)], "game_id long, event_id long, msg_type int, player_id long")
    assert S.shot_distribution(moments, events).count() == 0


def _ledger(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_id long, v string")


def test_bitmap_words_dictionary_and_counts(spark):
    df = _ledger(spark, ["b", "a", "b", "c", "a", "b"])
    idx = bitmap.bitmap_build(df, "row_id", "v")
    assert {(r[0], r[1], r[2]) for r in idx.collect()} == {("b", 0, 37), ("a", 0, 18), ("c", 0, 8)}
    d = {r[0]: r[1] for r in bitmap.bitmap_dictionary(df, "row_id", "v").collect()}
    assert d == {"b": 0, "a": 1, "c": 2}
    counts = {r[0]: r[1] for r in bitmap.bitmap_value_count(idx, ["a", "z"]).collect()}
    assert counts == {"a": 2, "z": 0}
    sel = sorted(r[1] for r in bitmap.bitmap_select(idx, ["b"]).collect())
    assert sel == [0, 2, 5]


def test_bit_63_and_member_listing(spark):
    df = spark.createDataFrame([(63,), (64,), (127,)], "row_id long")
    rs = rowset.from_rows(df)
    words = {r[0]: r[1] for r in rs.collect()}
    assert words[0] < 0 and words[1] == 1 | (1 << 63) - (1 << 64)
    assert sorted(r[0] for r in rowset.members(rs).collect()) == [63, 64, 127]


def test_bitslice_slices_sum_and_ranges(spark):
    df = _ledger(spark, ["5", "2", "7", "0", "5"])
    idx = bitslice.bitslice_build(df, "row_id", "v", scale=1)
    slices = {r["slice"]: r["bits"] for r in idx.collect()}
    assert slices == {-1: 31, 0: 21, 1: 6, 2: 21}
    assert tuple(bitslice.bitslice_sum(idx).first()) == (5, 19)
    mask = rowset.from_rows(spark.createDataFrame([(0,), (1,)], "row_id long"))
    assert tuple(bitslice.bitslice_sum(bitslice.bitslice_filter(idx, mask)).first()) == (2, 7)
    rel = {r[0]: r[2] for r in bitslice.bitslice_range(idx, "5").collect()}
    assert rel == {"lt": 0b1010, "gt": 0b100, "eq": 0b10001}
    assert {r[0]: r[2] for r in bitslice.bitslice_range(idx, "8").collect()} == {"lt": 31}
    assert {r[0]: r[2] for r in bitslice.bitslice_range(idx, "-1").collect()} == {"gt": 31}


def test_bitslice_negative_values_and_exact_sum(spark):
    vals = ["-12.50", "0.29", " 7.25 ", "n/a", None, "12.345"]
    df = _ledger(spark, vals)
    got = [r[0] for r in df.select(fixed_point("v", 100)).collect()]
    assert got == [-1250, 29, 725, None, None, 1234]
    idx = bitslice.bitslice_build(df, "row_id", "v", scale=100)
    assert tuple(bitslice.bitslice_sum(idx).first()) == (4, -1250 + 29 + 725 + 1234)
    between = bitslice.bitslice_between(idx, "0", "12.34", 100)
    assert sorted(r[0] for r in rowset.members(between).collect()) == [1, 2, 5]
    half_open = bitslice.bitslice_interval(idx, "0.29", "12.34", 100, lo_inclusive=False, hi_inclusive=False)
    assert sorted(r[0] for r in rowset.members(half_open).collect()) == [2]
    assert bitslice.index_meta(idx) == (-1250, 12)
    saved = spark.createDataFrame(idx.collect(), idx.schema)
    assert bitslice.index_meta(saved) == (-1250, 12)


def test_scoring_and_bundle(spark, scratch):
    model = scoring.LinearModel(1, (0.5, -1.0, 0.0, 2.0, 1.0), 0.5)
    df = spark.createDataFrame([(0, [1.0, 2.0, 3.0, 4.0, 5.0], 11.0), (1, [0.0] * 5, 1.0), (2, [1.0], 3.0)],
                               "row_id long, features array<float>, y float")
    out = df.select("row_id", scoring.linear_score("features", model).alias("p"),
                    scoring.logistic_score("features", model).alias("q")).orderBy("row_id").collect()
    assert out[0]["p"] == 12.0 and out[1]["p"] == 0.5 and out[2]["p"] is None
    assert out[1]["q"] == pytest.approx(0.622459, abs=1e-6)
    rep = scoring.score_report(scoring.score_all(df, [model], keep=["y"])).first()
    assert (rep["n"], rep["sum_y"], rep["sum_pred"], rep["sse"]) == (2, 12.0, 12.5, 1.25)
    path = os.path.join(scratch, "b.bin")
    x = np.array([[1, 2, 3, 4, 5], [0, 0, 0, 0, 0]], dtype="<f4")
    with open(path, "wb") as f:
        f.write(struct.pack("<ii", 2, 5) + x.tobytes() + np.array([11, 1], "<f4").tobytes()
                + np.array(model.coef, "<f4").tobytes() + np.array([0.5], "<f4").tobytes())
    assert os.path.getsize(path) == 80
    rows = read_model_bundle(spark, path, rows_per_split=1).orderBy("position").collect()
    assert [r["y"] for r in rows] == [11.0, 1.0] and rows[0]["intercept"] == 0.5
    with open(os.path.join(scratch, "bad.bin"), "wb") as f:
        f.write(struct.pack("<ii", 2, 5) + x.tobytes())
    with pytest.raises(Exception, match="does not match"):
        read_model_bundle(spark, os.path.join(scratch, "bad.bin")).collect()


def test_large_scores_do_not_overflow(spark):
    model = scoring.LinearModel(1, (1000.0,), 0.0)
    df = spark.createDataFrame([([-1.0],), ([1.0],), ([float("nan")],)], "features array<float>")
    got = [r[0] for r in df.select(scoring.logistic_score("features", model)).collect()]
    assert got[0] == 0.0 and got[1] == 1.0 and math.isnan(got[2])


def test_fold_and_bin_are_inclusive(spark):
    from tracksift.functions import court
    df = spark.createDataFrame([(47.0, 10.0), (46.5, -0.5)], "x double, y double")
    fx, fy = court.fold_half_court("x", "y")
    rows = df.select(fx, fy, court.grid_bin("x"), court.grid_bin("y")).collect()
    assert tuple(rows[0])[:2] == (47.0, 40.0)
    assert tuple(rows[1]) == (46.5, -0.5, 47.0, -1.0)


def test_many_models_are_scored_in_one_pass(spark):
    models = [scoring.LinearModel(i, (float(i), 1.0, -1.0), float(-i)) for i in range(7)]
    df = spark.createDataFrame([(0, [1.0, 2.0, 3.0]), (1, [1.0, 2.0]), (2, None)], "row_id long, features array<float>")
    got = {(r[0], r[1]): r[2] for r in scoring.score_all(df, models).collect()}
    assert len(got) == 21
    assert all(got[(0, i)] == float(i) + 2.0 - 3.0 - float(i) for i in range(7))
    assert all(got[(1, i)] is None and got[(2, i)] is None for i in range(7))


def test_fixed_point_keeps_every_digit(spark):
    from pyspark.errors import PySparkException

    from tracksift.functions.fixed import fixed_point

    cells = {"0.1299999999": 12, "12.999999999": 1299, "-0.1299999999": -12, "n/a": None, " 7.5 ": 750,
             "90000000000000000.99": 9000000000000000099}
    rows = spark.createDataFrame([(k,) for k in cells], "cell string").select("cell", fixed_point("cell", 100).alias("v"))
    assert {r.cell: r.v for r in rows.collect()} == cells
    with pytest.raises(PySparkException):
        spark.createDataFrame([("100000000000000000.00",)], "cell string").select(fixed_point("cell", 100)).collect()


@pytest.mark.parametrize("width", [0, 8, 130, 784, 3000])
def test_linear_score_of_any_width(spark, width):
    from tracksift.operators.scoring import LinearModel, linear_score

    coef, features = [0.1 * (i % 7) - 0.2 for i in range(width)], [float(i % 5) for i in range(width)]
    total = 0.0
    for c, x in zip(coef, features):
        total += x * c
    row = spark.createDataFrame([(features,)], "f array<float>").select(linear_score("f", LinearModel(1, tuple(coef), 0.5)))
    assert row.first()[0] == total + 0.5


def test_wide_bundle_comes_in_small_batches(scratch):
    from tracksift.sources.bundle import BATCH_BYTES, BundleReader
    n, d = 5000, 784
    x = np.arange(n * d, dtype="<f4").reshape(n, d)
    path = os.path.join(scratch, "wide.bin")
    with open(path, "wb") as f:
        f.write(struct.pack("<ii", n, d) + x.tobytes() + np.arange(n, dtype="<f4").tobytes() + np.ones(d + 1, "<f4").tobytes())
    reader = BundleReader([path], 4000)
    batches = [b for part in reader.partitions() for b in reader.read(part)]
    assert len(batches) > 3 and max(b.nbytes for b in batches) < 1.1 * BATCH_BYTES
    assert np.array_equal(np.concatenate([b.column(1).flatten().to_numpy() for b in batches]).reshape(n, d), x)
    assert np.concatenate([b.column(2).to_numpy() for b in batches]).tolist() == list(range(n))
