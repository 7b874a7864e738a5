"""Back-tests of the ten-step forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators.ordering import DEFAULT_BLOCK_ROWS, block_of, sequence_number
from sensorium.operators.series import forecast_errors
from sensorium.plans import plugs, sensors
from sensorium.schemas import SENSOR_MEASURES
from sensorium.session import stored

_ERRORS_SQL = """
SELECT {name} AS series, f.step, count(*) AS n, avg(abs(f.forecast - y.value)) AS mae,
       sqrt(avg((f.forecast - y.value) ** 2)) AS rmse, avg(abs(x.value - y.value)) AS naive_mae
FROM ({forecasts}) f JOIN s x ON {same} AND f.msg_id = x.msg_id AND f.is_interpolated = x.is_interpolated
     JOIN s y ON x.series = y.series AND y.x = x.x + f.step AND NOT y.is_interpolated GROUP BY 1, 2
"""
_SERIES_SQL = """
WITH v AS (SELECT {series} AS series, msg_id, {value} AS value FROM ({valid})),
p AS (SELECT series, msg_id, msg_id // 5 AS bucket, false AS is_interpolated, value FROM v
      UNION ALL SELECT series, min(msg_id), msg_id // 5, true, avg(value) FROM v GROUP BY series, msg_id // 5),
s AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY bucket, is_interpolated, msg_id) AS x FROM p)
"""

FORECAST_ACCURACY_SQL = "SELECT *, CASE WHEN naive_mae <> 0 THEN 1 - mae / naive_mae END AS skill FROM (" + " UNION ALL ".join(
    f"SELECT * FROM ({with_series} {errors})" for with_series, errors in [
        (_SERIES_SQL.format(series="property", value="value", valid=plugs.VALIDATE_PLUGS_SQL),
         _ERRORS_SQL.format(name="CASE WHEN x.series = 0 THEN 'work' ELSE 'load' END",
                            forecasts=plugs.FORECAST_PLUGS_SQL, same="f.property = x.series")),
        (_SERIES_SQL.format(series="unnest([" + ", ".join(f"'{m}'" for m in SENSOR_MEASURES) + "])",
                            value="unnest([" + ", ".join(SENSOR_MEASURES) + "])", valid=sensors.VALIDATE_SENSORS_SQL),
         _ERRORS_SQL.format(name="x.series", forecasts=sensors.FORECAST_SENSORS_SQL, same="f.metric = x.series"))]) + ")"


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far forecasts of sensor measures and plug values miss, per step, against repeating the last value.

    Only readings count as actual values; bucket means are made of known ones.
    """
    def errors(series: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
        numbered = sequence_number(stored(series), keys, ["bucket", "is_interpolated", "msg_id"],
                                   block_of("bucket", DEFAULT_BLOCK_ROWS // 6), "_x")
        return forecast_errors(numbered.withColumn("_actual", ~F.col("is_interpolated")), keys, measures, "_actual")

    readings = sensors.valid_sensor_messages(spark, tables_dir, with_bucket=True)
    values = plugs.valid_plug_messages(spark, tables_dir, with_bucket=True)
    by_measure = errors(sensors.sensor_forecast_series(readings), [], SENSOR_MEASURES).withColumnRenamed("metric", "series")
    by_property = errors(plugs.plug_forecast_series(values), ["property"], ["value"]).withColumn(
        "series", F.when(F.col("property") == 0, "work").otherwise("load"))
    columns = ["series", "step", "n", "mae", "rmse", "naive_mae"]
    return by_measure.select(*columns).unionByName(by_property.select(*columns)).withColumn(
        "skill", 1 - F.try_divide("mae", "naive_mae"))
