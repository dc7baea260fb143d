"""Model training on the business source. Boosting defaults to the two-candidate quick hyperparameter grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models import scorers
from holdfast.models.boosting import FULL_GRID, QUICK_GRID, BoostingParams
from holdfast.queries.tables import BUSINESS, Tables
from holdfast.scratch import releases_scratch, create_scratch_folder
from holdfast.session import create_small_dataframe

Grid = Sequence[BoostingParams]
