import os

import pytest

from pagetempo.session import build_session
from pagetempo.sources import tables
from pagetempo.sources.tables import VersionedTable
from tests.builders import write_site
from tests.odd_site import write_edge_case_site

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in an unusual time zone, since results must not depend on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_shop(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> str:
    return write_edge_case_site(tmp_path_factory.mktemp("odd_site"))


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("empty_site"))


@pytest.fixture(params=["shop", "odd_site"])
def any_site(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def fail_commit(monkeypatch):
    """Fail the next commit to the named table after its files are written, simulating an application crash."""
    original_commit = VersionedTable.commit
    tables_to_fail = set()

    def commit_or_fail(table, *args, **kwargs):
        name = table.root.rsplit("/", 1)[-1]
        if name in tables_to_fail:
            tables_to_fail.remove(name)
            raise InterruptedError("stopped before the commit")
        original_commit(table, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "commit", commit_or_fail)
    return tables_to_fail.add


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record the table directories opened for reading."""
    original_read = tables.read_folders
    opened_paths = []

    def record_read(spark, schema, paths, **options):
        opened_paths.extend(paths)
        return original_read(spark, schema, paths, **options)

    monkeypatch.setattr(tables, "read_folders", record_read)
    return opened_paths
