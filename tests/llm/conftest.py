from __future__ import annotations

import pytest
from pyspark import SparkContext

from starmart.llm import parcels
from tests.llm.corpora import make_documents_df, make_edge_case_corpus


@pytest.fixture(scope="session")
def corpus():
    return make_edge_case_corpus()


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return make_documents_df(spark, corpus)


@pytest.fixture
def many_shards(monkeypatch):
    """Route records to their shards through a multi-stage shuffle, as for a very large corpus."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 20)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
