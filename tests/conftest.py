"""Shared fixtures for the Spark session and source data directories."""

import pytest

from tests.awkward import write_edge_case_source
from tests.support import sample_dir, write_source
from topcut.session import build_session

SOURCES = ("sample", "awkward", "empty")


def pytest_addoption(parser):
    parser.addoption(
        "--source",
        action="append",
        help=f"tables to check every query on: a folder, {', '.join(SOURCES)}, or all of those "
        "three with 'all' (default: awkward)",
    )


def _get_selected_sources(config):
    selected = config.getoption("source", None) or ["awkward"]
    return [
        source for name in selected for source in (SOURCES if name == "all" else [name])
    ]


def pytest_generate_tests(metafunc):
    if "source_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "source_dir", _get_selected_sources(metafunc.config), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The test inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def source_folders(tmp_path_factory):
    return {
        "sample": sample_dir("sf0.001"),
        "awkward": write_edge_case_source(tmp_path_factory.mktemp("awkward")),
        "empty": write_source(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def source_dir(request, source_folders):
    """Return the directory for each ``--source`` value, defaulting to the edge-case dataset."""
    return source_folders.get(request.param, request.param)


@pytest.fixture
def larger_dir(request):
    """Return a dataset large enough for accuracy tests: the last ``--source`` path, or a sample."""
    custom_dirs = [
        name for name in _get_selected_sources(request.config) if name not in SOURCES
    ]
    return custom_dirs[-1] if custom_dirs else sample_dir("sf0.01")
