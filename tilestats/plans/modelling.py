"""Jobs that fit the models in :mod:`tilestats.models` to the input tables."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tilestats.filesystem import Folder
from tilestats.models import anomalies, forecast, prediction, profiles, speed_index
from tilestats.models.accuracy import Accuracy
from tilestats.plans.inputs import Inputs
from tilestats.sources.tables import Tables, store_table
from tilestats.workspace import output_path

log = logging.getLogger(__name__)

ACCURACY_FILE = "_accuracy.json"


def _write_accuracy_report(
    spark: SparkSession, target: str, what: str, accuracy: Accuracy
) -> None:
    log.info("%s: %s", what, accuracy)
    Folder(spark, target).write_json(ACCURACY_FILE, asdict(accuracy))


def mix_adjusted_speed_index(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Estimate a quarterly global speed index, adjusted for changes in the mix of tested tiles."""
    return speed_index.mix_adjusted_speed_index(Inputs(spark, data_dir).tiles())


def predict_untested_speeds(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    tile_years: str | None = None,
) -> DataFrame:
    """Predict download speed for every populated tile, and write the predictions and holdout error metrics."""
    inputs = Inputs(spark, data_dir, tile_years)
    target = output_path(spark, target, "predictions")
    predictions_df = store_table(
        prediction.predict_untested_speeds(inputs.measurements(), inputs.population()),
        target,
    )
    _write_accuracy_report(
        spark, target, "Holdout error", prediction.holdout_accuracy(predictions_df)
    )
    return predictions_df


def forecast_tile_speeds(
    spark: SparkSession,
    data_dir: Tables,
    target: str | None = None,
    year: int = forecast.FORECAST_YEAR,
    tile_years: str | None = None,
) -> DataFrame:
    """Forecast each tile's download speed from prior years, and write the forecasts and error metrics."""
    inputs = Inputs(spark, data_dir, tile_years)
    target = output_path(spark, target, "forecasts")
    forecasts_df = store_table(
        forecast.forecast_tile_speeds(inputs.yearly_speeds(), year), target
    )
    _write_accuracy_report(
        spark, target, f"Error in {year}", forecast.forecast_accuracy(forecasts_df)
    )
    return forecasts_df


def tile_profile_clusters(
    spark: SparkSession, data_dir: Tables, tile_years: str | None = None
) -> DataFrame:
    """Cluster tiles into six connection profiles by download speed, upload speed and latency."""
    return profiles.tile_profile_clusters(
        Inputs(spark, data_dir, tile_years).yearly_speeds()
    )


def anomalous_tile_quarters(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Flag quarters in which a tile's speed is an outlier relative to both its history and its neighbours."""
    return anomalies.anomalous_tile_quarters(Inputs(spark, data_dir).tile_quarters())
