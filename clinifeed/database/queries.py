"""Named jobs that maintain tables in a supplied database or an embedded one."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from clinifeed.sources import inputs
from clinifeed.sources.inputs import AS_OF
from clinifeed.sources.workspace import materialize, new_folder
