import pytest

from tests.llm.corpus import LARGE_SCALE_CONFIG
from tests.support import configured


@pytest.fixture
def large_strategies(spark):
    with configured(spark, LARGE_SCALE_CONFIG):
        yield
