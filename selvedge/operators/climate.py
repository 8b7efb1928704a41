"""Climate band classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

# Exclusive upper temperature bound of each band, in degrees Celsius.
BAND_UPPER_BOUNDS = {"Cold": 10, "Mild": 18, "Warm": 26}
TOP_BAND = "Hot"


def climate_profile(readings: DataFrame) -> DataFrame:
    """Assign a climate band to each reading. Null temperatures match no upper bound and default to the top band."""
    bands = (
        when(col("avg_temp_c") < upper_bound, band)
        for band, upper_bound in BAND_UPPER_BOUNDS.items()
    )
    band = coalesce(*bands, lit(TOP_BAND))
    return readings.select(
        "region", "season", "avg_temp_c", "avg_rainfall_mm", band.alias("climate_band")
    )
