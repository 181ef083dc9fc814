"""Model fixtures shared across test modules."""

import pytest

from opsmart.llm.pii import fit_default_span_model


@pytest.fixture(scope="session")
def span_model(spark):
    return fit_default_span_model(spark)
