import pytest

from lakeferry.llm.tokenizer import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    return vocabulary.load()


@pytest.fixture
def as_if_large(spark_settings):
    """Simulate a large input by using small Arrow batches and disabling broadcast joins and partition coalescing."""
    spark_settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
