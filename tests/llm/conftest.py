import pytest


@pytest.fixture
def documents(spark):
    def build(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(3)
    return build
