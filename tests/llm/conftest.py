from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from ordermill.llm.corpus import configure_for_texts


@pytest.fixture(scope="session")
def spark(spark) -> SparkSession:
    return configure_for_texts(spark)
