import numpy as np
from pyspark.sql import functions as F

from tessera.plans import bikes as B
from tessera.plans import scoring as S
from tests.compare import assert_same


def test_bike_queries_match_sql(spark, sf_dir, duck, tmp_path):
    assert_same(B.bike_reading_upsert(spark, sf_dir, path=str(tmp_path / "cur")), duck, B.BIKE_READING_UPSERT_SQL)
    assert_same(B.bike_hour_grid(spark, sf_dir), duck, B.BIKE_HOUR_GRID_SQL)
    assert_same(B.bike_day_sequences(spark, sf_dir), duck, B.BIKE_DAY_SEQUENCES_SQL)


def test_upsert_idempotent_and_order_free(spark, sf_dir, tmp_path):
    path = str(tmp_path / "cur2")
    raw = spark.read.parquet(f"{sf_dir}/bike_hours.parquet")
    late_first = raw.orderBy(F.col("recorded_at").desc())
    B.upsert_readings(spark, path, late_first.limit(4000))
    B.upsert_readings(spark, path, raw)
    B.upsert_readings(spark, path, raw.limit(100))
    got = sorted(B.read_merged(spark, path, B.CURRENT_COLUMNS, B.CURRENT_SCHEMA, "month").collect())
    want = sorted(B.current_readings(raw, B.CURRENT_COLUMNS).collect())
    assert got == want


def test_sequence_batches_laws(spark, sf_dir):
    df = B.bike_sequence_batches(spark, sf_dir)
    rows = df.collect()
    n = len(rows)
    counts = {s: sum(1 for r in rows if r["split"] == s) for s in ("train", "validation", "test")}
    base = [n * 7 // 10, n * 2 // 10, n // 10]
    left = n - sum(base)
    assert [counts["train"], counts["validation"], counts["test"]] == [b + (1 if i < left else 0) for i, b in enumerate(base)]
    sizes = {}
    for r in rows:
        if r["batch_id"] is not None:
            sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    assert set(sizes.values()) <= {32}
    assert sum(sizes.values()) == counts["train"] // 32 * 32


def test_recurrent_scan_matches_numpy(spark, sf_dir):
    from tessera.sources.weights import load_latest_model
    layers = load_latest_model(spark, sf_dir, "sequence_rnn")
    wx, bx, wh, bh = layers[0]["weight"], layers[0]["bias"], layers[1]["weight"], layers[1]["bias"]
    seq = B.bike_day_sequences(spark, sf_dir).limit(3).collect()
    got = {(r["station_id"], r["dteday"], r["hr"]): r["h"] for r in B.recurrent_state_scan(spark, sf_dir).collect()}
    for s in seq:
        h = np.zeros(4)
        dead = False
        for t, row in enumerate(s["x"]):
            x = [row[i] for i in B.RNN_INPUTS]
            key = (s["station_id"], s["dteday"], t)
            if dead or any(v is None for v in x):
                dead = True
                assert got[key] is None
                continue
            h = np.tanh(wx @ np.array(x) + bx + wh @ h + bh)
            assert np.allclose(got[key], h)


def test_tabular_scoring(spark, sf_dir, tmp_path):
    from tessera.plans.passengers import passenger_features
    from tessera.sources.weights import load_latest_model
    out = str(tmp_path / "pred")
    pred = S.passenger_survival_predictions(spark, sf_dir, csv_path=out)
    rows = {r["passenger_id"]: r["survived"] for r in pred.collect()}
    feats = passenger_features(spark, sf_dir).where("survived IS NULL").collect()
    assert set(rows) == {r["passenger_id"] for r in feats}
    layers = load_latest_model(spark, sf_dir, "passenger_mlp")
    for r in feats[:20]:
        x = [r[c] for c in ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked", "fare_mean",
                            "honorific", "family_num", "alone"]]
        if any(v is None for v in x):
            assert rows[r["passenger_id"]] is None
            continue
        h = np.array(x, dtype=float)
        for layer in layers:
            h = layer["weight"] @ h + layer["bias"]
            if layer["activation"] == "relu":
                h = np.maximum(h, 0)
        assert rows[r["passenger_id"]] == int(np.argmax(h))
    csv = spark.read.option("header", True).csv(out)
    assert csv.columns == ["passenger_id", "survived"] and csv.count() == len(rows)
    ids = [int(r["passenger_id"]) for r in csv.collect()]
    assert ids == sorted(ids)
    hv = S.housing_value_scoring(spark, sf_dir)
    assert hv.where("squared_error < 0").count() == 0
    wq = S.wine_quality_scoring(spark, sf_dir)
    assert wq.where("predicted IS NOT NULL AND (predicted < 0 OR predicted > 9)").count() == 0


def test_sequence_batches_match_sql(spark, sf_dir, duck):
    assert_same(B.bike_sequence_batches(spark, sf_dir), duck, B.BIKE_SEQUENCE_BATCHES_SQL)


def test_scoring_matches_sql(spark, sf_dir, duck):
    from tessera.plans import images as I
    assert_same(S.passenger_survival_predictions(spark, sf_dir), duck, S.PASSENGER_SURVIVAL_PREDICTIONS_SQL)
    assert_same(S.housing_value_scoring(spark, sf_dir), duck, S.HOUSING_VALUE_SCORING_SQL)
    assert_same(S.wine_quality_scoring(spark, sf_dir), duck, S.WINE_QUALITY_SCORING_SQL)
    assert_same(I.image_classifier_test(spark, sf_dir), duck, I.IMAGE_CLASSIFIER_TEST_SQL)
    assert_same(I.class_probabilities(spark, sf_dir), duck, I.CLASS_PROBABILITIES_SQL)
    assert_same(I.classification_loss(spark, sf_dir), duck, I.CLASSIFICATION_LOSS_SQL)


def test_recurrent_scan_matches_recursive_sql(spark, sf_dir, duck):
    assert_same(B.recurrent_state_scan(spark, sf_dir), duck, B.RECURRENT_STATE_SCAN_SQL, digits=9)
