"""Shared pytest fixtures."""

import pytest

from keelstream.folders import Folder
from keelstream.operators.skew import MIN_SLICE_ROWS_SETTING
from keelstream.session import session_builder

# In short runs, the JVM's optimising JIT compiler costs more time than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("keelstream-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        # Lower the threshold so that small inputs exercise the same skew handling as large ones.
        .config(MIN_SLICE_ROWS_SETTING, "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)
