"""Fixtures for the encoder and the shared SparkSession, configured for text processing."""

import pytest

from windvane.llm import recipe
from windvane.llm.corpus import configure_for_text


@pytest.fixture(scope="session")
def spark(spark):
    return configure_for_text(spark)


@pytest.fixture(scope="session")
def encoder():
    return recipe.load_encoder()
