"""tessera: machine-learning data preparation, training and scoring as Spark jobs.

Tables, time series, images, audio and scan volumes become model-ready
DataFrames (imputation, encoding, standardisation, exact splits, batches,
tensor columns); dense and convolutional models are scored and fitted
data-parallel; run logs are cleaned, rolled up and followed as streams.

Sub-packages:
    sources    readers and writers (Parquet tables, CSV, PNG and WAV folders, weights)
    functions  Column-level helpers (seeded randomness, activations, tensor arrays)
    operators  DataFrame -> DataFrame operators (ranking, scaling, imputation, media, models)
    plans      the named jobs, each a function of (spark, data_dir)
    streaming  Structured Streaming jobs with idempotent, restartable sinks
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers on any
    executor can run its kernels without the package being installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
