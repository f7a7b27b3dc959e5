import pytest

from holdlake import schema
from holdlake.lake import Lake
from holdlake.session import build_session
from holdlake.sources.frames import create_local_df
from tests.hostile import generate_fuzz_tables, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Use a time zone with daylight saving time to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/Denver",
        # On inputs this small, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
    }
    session = build_session(4, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hostile"), generate_fuzz_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path):
    new_lake = Lake(spark, str(tmp_path / "lake"))
    new_lake.store.create()
    return new_lake


@pytest.fixture(scope="session")
def holds_of(spark):
    return lambda rows: create_local_df(spark, rows, schema.HOLDS)


@pytest.fixture(scope="session")
def live_holds_of(spark):
    return lambda rows: create_local_df(spark, rows, schema.LIVE_HOLDS)


@pytest.fixture(scope="session")
def checkouts_of(spark):
    return lambda rows: create_local_df(spark, rows, schema.CHECKOUTS)


@pytest.fixture(scope="session")
def catalog_of(spark):
    return lambda rows: create_local_df(spark, rows, schema.CATALOG_COPIES)
