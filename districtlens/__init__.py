"""District-level situation tracking on Apache Spark.

The library cleans and aligns incident, assistance, update, displacement,
funding and supply-route tables, overlays them by district and period, and
stacks the results into one wide dashboard table. Every job is a function
from DataFrames (or a folder of tables) to a DataFrame, expressed with the
DataFrame API so that Catalyst plans it and the same code runs on a laptop
or a cluster.
"""

from districtlens.config import SituationConfig

__all__ = ["SituationConfig"]
