"""Queries that run the line readers on the source files in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.model import CUSTOMERS
from ordermill.scratch import make_scratch_path
from ordermill.sources.dataset import Dataset
