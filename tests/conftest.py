import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldstrata.plans.catalog import all_queries
from fieldstrata.plans.statements import load_statements
from fieldstrata.session import start_session
from tests.awkward import generate_edge_case_tables
from tests.plain import load_usable_versions
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the sample tables: about 7,000 respondents and 10,000 change records."""
    return os.path.join(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"),
        "sf0.01",
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small synthetic tables in which almost every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def query_runs(spark, request):
    """Run the queries needed by the selected tests. Each uses only about one core, so they run concurrently."""
    cases = [
        test.callspec.params
        for test in request.session.items
        if "found" in test.fixturenames
    ]
    cases = [
        case
        for case in cases
        if case["data_dir"] != "sample" or os.environ.get("TEST_DATA_DIR")
    ]
    unique_cases = dict.fromkeys(
        (case["query"], request.getfixturevalue(f"{case['data_dir']}_dir"))
        for case in cases
    )
    queries = all_queries()

    def run_query(query: str, input_dir: str):
        return queries[query](spark, input_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_query, *case) for case in unique_cases}


@pytest.fixture
def found(query_runs, query, data_dir):
    """Result rows of the query that the test selects with ``parametrize_queries``."""
    return query_runs[query, data_dir].result().to_pylist()


@pytest.fixture
def versions(data_dir):
    return load_usable_versions(data_dir, load_statements()["scan_model_versions"])


@pytest.fixture
def current_models(versions):
    """The latest models, keyed by form ID and role."""
    latest = [version for version in versions if version["is_latest"]]
    return {
        (version["form_id"], role): model
        for version in latest
        for role, model in version["models"].items()
    }


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
