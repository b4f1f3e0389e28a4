import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["search_log", "shop_sales", "market_orders", "film_events", "shoppers",
          "survey_responses", "products", "sellers", "staff_pay", "shops",
          "delivery_trial", "delivery_assignments", "country_drinks"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="marketlens-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("marketlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="marketlens-case-")
