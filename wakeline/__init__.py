"""Vessel-track cleaning and analysis on Spark.

The package turns raw position reports (AIS or any table of timestamped
positions) into cleaned tracks: it normalises time and coordinates, removes
repeated and incomplete reports, derives step kinematics, removes speed
outliers to a fixpoint, cuts tracks into legs at time gaps, filters sparse
vessels, repairs rejected positions and reports on the result.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; nothing is collected to the driver.
"""

from wakeline.settings import CleaningSettings

__all__ = ["CleaningSettings"]
