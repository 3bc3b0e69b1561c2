"""Catalogue tables stored as Parquet, read with declared schemas.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Reading with a declared schema avoids inference and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "passengers": (
        "passenger_id bigint, pclass int, name string, sex string, age double, sibsp int, "
        "parch int, ticket string, fare double, cabin string, embarked string, survived int"),
    "wine_samples": (
        "sample_id bigint, fixed_acidity float, volatile_acidity float, citric_acid float, "
        "residual_sugar float, chlorides float, free_sulfur_dioxide float, "
        "total_sulfur_dioxide float, density float, ph float, sulphates float, alcohol float, "
        "quality int"),
    "housing_blocks": (
        "block_id bigint, med_inc double, house_age double, ave_rooms double, ave_bedrms double, "
        "population double, ave_occup double, latitude double, longitude double, "
        "med_house_value double"),
    "bike_hours": (
        "reading_id bigint, station_id bigint, dteday string, hr int, season int, yr int, "
        "mnth int, holiday int, weekday int, workingday int, weathersit int, temp double, "
        "atemp double, hum double, windspeed double, casual int, registered int, cnt int, "
        "recorded_at timestamp"),
    "images": (
        "image_id bigint, collection string, split string, path string, label bigint, "
        "height int, width int, n_channels int, data binary"),
    "audio_clips": "clip_id bigint, path string, channel int, rate int, samples array<float>",
    "scan_slices": "volume_id bigint, z int, n_rows int, n_cols int, hu array<smallint>",
    "video_frames": "clip_id bigint, t int, height int, width int, data binary",
    "training_runs": (
        "run_id string, project string, model string, optimizer string, learning_rate double, "
        "batch_size int, weight_decay double, dropout double, norm string, epochs int, "
        "validation_intervals int, patience int, early_stop_delta double, started_at timestamp"),
    "epoch_log": (
        "run_id string, epoch int, train_loss double, train_accuracy double, "
        "validation_loss double, validation_accuracy double, epochs_per_second double, "
        "elapsed_seconds double, logged_at timestamp"),
    "batch_log": (
        "run_id string, epoch int, phase string, batch_id int, n_rows int, loss double, "
        "n_correct int, logged_at timestamp"),
    "model_weights": (
        "model_key string, run_id string, saved_at timestamp, layer int, kind string, "
        "param string, activation string, shape array<int>, data array<float>"),
}

WINE_MEASUREMENTS = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]

HOUSING_INPUTS = [
    "med_inc", "house_age", "ave_rooms", "ave_bedrms", "population", "ave_occup",
    "latitude", "longitude",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one catalogue table; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
