"""Shared fixtures for the corpus operator tests."""

import random

import pytest

from tests.llm.samples import make_documents_df


@pytest.fixture
def dice():
    return random.Random(5)


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])
