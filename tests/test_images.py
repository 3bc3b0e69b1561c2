import numpy as np
from pyspark.sql import functions as F

from tessera.functions import kernels as K
from tessera.plans import images as I
from tests.compare import assert_same


def test_catalogue_queries_match_sql(spark, sf_dir, duck):
    assert_same(I.image_ingest_validation(spark, sf_dir), duck, I.IMAGE_INGEST_VALIDATION_SQL)
    assert_same(I.class_name_decoding(spark, sf_dir), duck, I.CLASS_NAME_DECODING_SQL)
    assert_same(I.first_image_per_class(spark, sf_dir), duck, I.FIRST_IMAGE_PER_CLASS_SQL)
    assert_same(I.dataset_profile(spark, sf_dir), duck, I.DATASET_PROFILE_SQL)


def test_tensors_and_stats_match_sql(spark, sf_dir, duck):
    assert_same(I.image_tensors(spark, sf_dir), duck, I.IMAGE_TENSORS_SQL)
    assert_same(I.image_channel_stats(spark, sf_dir), duck, I.IMAGE_CHANNEL_STATS_SQL)


def test_ingest_writes_good_and_quarantine(spark, sf_dir, tmp_path):
    out = str(tmp_path / "ingest")
    checked = I.image_ingest_validation(spark, sf_dir, out_dir=out)
    n_good = checked.where("status = 'good'").count()
    assert spark.read.parquet(f"{out}/good").count() == n_good
    assert spark.read.parquet(f"{out}/quarantine").count() == checked.count() - n_good


def test_named_split_reads_one_partition(spark, sf_dir, tmp_path):
    path = str(tmp_path / "store")
    df = I.named_split_read(spark, sf_dir, path=path)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    raw = spark.read.parquet(f"{sf_dir}/images.parquet")
    want = I.good_images(raw).where("collection = 'digits' AND split = 'test'")
    assert sorted(r["image_id"] for r in df.collect()) == sorted(r["image_id"] for r in want.collect())


def _digit_arrays(spark, sf_dir):
    rows = I.good_images(spark.read.parquet(f"{sf_dir}/images.parquet")).where("collection = 'digits'").collect()
    return {r["image_id"]: (np.frombuffer(r["data"], np.uint8).reshape(28, 28) / 255.0, r) for r in rows}


def _naive_conv(x, w, b):
    o, c, kh, kw = w.shape
    out = np.zeros((o, x.shape[1] - kh + 1, x.shape[2] - kw + 1))
    for oo in range(o):
        for i in range(out.shape[1]):
            for j in range(out.shape[2]):
                out[oo, i, j] = b[oo] + np.sum(w[oo] * x[:, i:i + kh, j:j + kw])
    return out


def test_conv_maps_match_naive_loop(spark, sf_dir):
    from tessera.sources.weights import load_latest_model
    layers = load_latest_model(spark, sf_dir, "digits_cnn")
    w, b = layers[0]["weight"], layers[0]["bias"]
    arrays = _digit_arrays(spark, sf_dir)
    got = {r["image_id"]: r for r in I.conv_feature_maps(spark, sf_dir).collect()}
    pooled = {r["image_id"]: r for r in I.pooled_feature_maps(spark, sf_dir).collect()}
    lrn = {r["image_id"]: r for r in I.local_response_norm(spark, sf_dir).collect()}
    assert set(got) == set(arrays)
    for image_id in list(arrays)[:3]:
        x = ((arrays[image_id][0] - 0.1307) / 0.3081)[None]
        want = _naive_conv(x, w, b)
        assert got[image_id]["shape"] == [6, 24, 24]
        assert np.allclose(got[image_id]["values"], want.ravel())
        a = np.maximum(want, 0)
        pool = a.reshape(6, 12, 2, 12, 2).max(axis=(2, 4))
        assert np.allclose(pooled[image_id]["pooled"], pool.ravel())
        assert np.allclose(pooled[image_id]["channel_means"], a.mean(axis=(1, 2)))
        norm = np.zeros_like(a)
        for c in range(6):
            s = sum(a[cc] ** 2 for cc in (c - 1, c, c + 1) if 0 <= cc < 6)
            norm[c] = a[c] / (2 + 1e-4 / 3 * s) ** 0.75
        assert np.allclose(lrn[image_id]["values"], norm.ravel())


def test_batch_and_layer_norm(spark, sf_dir):
    bn = np.array([r["values"] for r in I.batch_norm_features(spark, sf_dir).collect()]).reshape(-1, 6, 576)
    assert np.allclose(bn.mean(axis=(0, 2)), 0, atol=1e-9)
    assert np.allclose(bn.var(axis=(0, 2)), 1, atol=1e-3)
    ln = np.array([r["values"] for r in I.layer_norm_features(spark, sf_dir).collect()])
    assert np.allclose(ln.mean(axis=1), 0, atol=1e-9)


def test_row_matmul_symmetric(spark, sf_dir):
    arrays = _digit_arrays(spark, sf_dir)
    for r in I.row_matmul(spark, sf_dir).limit(5).collect():
        m = arrays[r["image_id"]][0]
        assert np.allclose(np.array(r["values"]).reshape(28, 28), m @ m.T)


def test_scoring_consistent(spark, sf_dir):
    probs = I.class_probabilities(spark, sf_dir).collect()
    for r in probs:
        p = np.array(r["probs"])
        assert np.all(p >= 0) and abs(p.sum() - 1) < 1e-9
    acc = I.image_classifier_test(spark, sf_dir).collect()[0]
    assert acc["rows"] >= acc["correct"]
    loss = I.classification_loss(spark, sf_dir).collect()[0]
    assert loss["rows"] == acc["rows"] and loss["loss"] > 0


def test_digits_cnn_scores_match_numpy(spark, sf_dir):
    from tessera.sources.weights import load_latest_model
    layers = load_latest_model(spark, sf_dir, "digits_cnn")
    arrays = _digit_arrays(spark, sf_dir)
    got = I.digits_cnn_scoring(spark, sf_dir).limit(3).collect()
    for r in got:
        x = ((arrays[r["image_id"]][0] - 0.1307) / 0.3081)[None]
        h = np.maximum(_naive_conv(x, layers[0]["weight"], layers[0]["bias"]), 0)
        h = h.reshape(6, 12, 2, 12, 2).max(axis=(2, 4))
        h = np.maximum(_naive_conv(h, layers[2]["weight"], layers[2]["bias"]), 0)
        h = h.reshape(16, 4, 2, 4, 2).max(axis=(2, 4)).ravel()
        h = np.maximum(layers[5]["weight"] @ h + layers[5]["bias"], 0)
        z = layers[6]["weight"] @ h + layers[6]["bias"]
        assert np.allclose(r["scores"], z) and r["predicted"] == int(np.argmax(z))


def test_image_set_batches_laws(spark, sf_dir):
    df = I.image_set_batches(spark, sf_dir)
    rows = df.collect()
    for coll in ("digits", "colour"):
        tr = [r for r in rows if r["collection"] == coll and r["split"] in ("train", "validation")]
        val = [r for r in tr if r["split"] == "validation"]
        assert len(val) == len(tr) // 12
        assert all(r["batch_id"] == 0 for r in tr if r["split"] == "train")
    assert all(r["batch_id"] is None for r in rows if r["split"] != "train")


def test_dropout_share(spark, sf_dir):
    out = I.dropout_masks(spark, sf_dir)
    vals = np.concatenate([np.array(r["values"]) for r in out.collect()])
    assert abs((vals == 0).mean() - 0.5) < 0.01


def test_resize_identity_and_golden(spark, sf_dir):
    img = np.random.default_rng(0).random((3, 8, 8))
    assert np.allclose(K.resize_bilinear(img, 8, 8), img)
    up = K.resize_bilinear(np.array([[[0.0, 1.0]]]), 1, 4)
    assert np.allclose(up[0, 0], [0.0, 0.25, 0.75, 1.0])


def test_image_set_batches_match_sql(spark, sf_dir, duck):
    assert_same(I.image_set_batches(spark, sf_dir), duck, I.IMAGE_SET_BATCHES_SQL)


def test_confusion_matrix_totals(spark, sf_dir):
    cm = I.digits_confusion_matrix(spark, sf_dir).collect()
    acc = I.image_classifier_test(spark, sf_dir).first()
    assert len(cm) == 100
    assert sum(r["images"] for r in cm) == acc["rows"]
    assert sum(r["images"] for r in cm if r["label"] == r["predicted"]) == acc["correct"]


def test_custom_sample_transform_matches_numpy(spark, sf_dir):
    got = {r["image_id"]: r for r in I.custom_sample_transform(spark, sf_dir).collect()}
    raw = I.good_images(spark.read.parquet(f"{sf_dir}/images.parquet")).collect()
    assert set(got) == {r["image_id"] for r in raw}
    for r in raw[:10]:
        px = np.frombuffer(r["data"], np.uint8).reshape(r["height"], r["width"], r["n_channels"]).astype(float)
        lum = px[:, :, 0] if r["n_channels"] == 1 else px[:, :, :3] @ np.array([0.299, 0.587, 0.114])
        assert abs(got[r["image_id"]]["brightness"] - lum.mean() / 255) < 1e-12
        assert sum(got[r["image_id"]]["histogram"]) == r["height"] * r["width"]


def test_feature_maps_match_sql(spark, sf_dir, duck):
    assert_same(I.conv_feature_maps(spark, sf_dir), duck, I.CONV_FEATURE_MAPS_SQL)
    assert_same(I.pooled_feature_maps(spark, sf_dir), duck, I.POOLED_FEATURE_MAPS_SQL)
    assert_same(I.layer_norm_features(spark, sf_dir), duck, I.LAYER_NORM_FEATURES_SQL)
    assert_same(I.batch_norm_features(spark, sf_dir), duck, I.BATCH_NORM_FEATURES_SQL)
    assert_same(I.local_response_norm(spark, sf_dir), duck, I.LOCAL_RESPONSE_NORM_SQL)
    assert_same(I.row_matmul(spark, sf_dir), duck, I.ROW_MATMUL_SQL)


def test_digits_cnn_scoring_matches_sql(spark, sf_dir, duck):
    assert_same(I.digits_cnn_scoring(spark, sf_dir), duck, I.DIGITS_CNN_SCORING_SQL)


def test_image_resize_matches_sql(spark, sf_dir, duck):
    assert_same(I.image_resize(spark, sf_dir), duck, I.IMAGE_RESIZE_SQL, digits=5)


def test_confusion_matrix_matches_sql(spark, sf_dir, duck):
    assert_same(I.digits_confusion_matrix(spark, sf_dir), duck, I.DIGITS_CONFUSION_MATRIX_SQL)
