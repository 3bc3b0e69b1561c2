import numpy as np
import pytest
from tessera.plans import audio as A
from tests.compare import assert_same


def test_spectrogram_matches_direct_dft(spark, sf_dir):
    rows = A.audio_spectrograms(spark, sf_dir)
    clips = {(r["clip_id"], r["channel"]): r for r in
             spark.read.parquet(f"{sf_dir}/audio_clips.parquet").dropDuplicates(["clip_id", "channel"]).collect()}
    counts = {k: c for k, c in ((tuple(r[:2]), r[2]) for r in
              rows.groupBy("clip_id", "channel").count().collect())}
    for key, clip in clips.items():
        n = len(clip["samples"])
        assert counts.get(key, 0) == ((n - 256) // 224 + 1 if n >= 256 else 0)
    r = rows.where("frame = 1").first()
    x = np.array(clips[(r["clip_id"], r["channel"])]["samples"], dtype=np.float64)[224:480]
    x = x - x.mean()
    n = np.arange(256)
    w = np.where(n < 32, 0.5 * (1 - np.cos(np.pi * n / 32)),
                 np.where(n > 224, 0.5 * (1 - np.cos(np.pi * (256 - n) / 32)), 1.0))
    k = np.arange(129)
    X = (x * w) @ np.exp(-2j * np.pi * np.outer(n, k) / 256)
    psd = np.abs(X) ** 2 / (clips[(r["clip_id"], r["channel"])]["rate"] * np.sum(w ** 2))
    psd[1:128] *= 2
    assert np.allclose(r["psd"], psd)
    assert 220500 // 1 and (220500 - 256) // 224 + 1 == 984


def test_matrix_product_matches_numpy(spark):
    from tessera.operators.matrices import matrix_product, to_long
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(4, 3)), rng.normal(size=(3, 5))
    left = spark.createDataFrame([(i, k, float(a[i, k])) for i in range(4) for k in range(3)], "i int, k int, value double")
    right = spark.createDataFrame([(k, j, float(b[k, j])) for k in range(3) for j in range(5)], "k int, j int, value double")
    got = np.zeros((4, 5))
    for r in matrix_product(left, right).collect():
        got[r["i"], r["j"]] = r["value"]
    assert np.allclose(got, a @ b)
    wide = spark.createDataFrame([(i, *map(float, a[i])) for i in range(4)], "id int, x0 double, x1 double, x2 double")
    longf = {(r["i"], r["k"]): r["value"] for r in to_long(wide, "id", ["x0", "x1", "x2"]).collect()}
    assert all(abs(longf[(i, k)] - a[i, k]) < 1e-12 for i in range(4) for k in range(3))


def test_spectrogram_matches_sql(spark, sf_dir, duck):
    assert_same(A.audio_spectrograms(spark, sf_dir), duck, A.AUDIO_SPECTROGRAMS_SQL, digits=9)
