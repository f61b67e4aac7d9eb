import pytest

from starmatch.llm.byte_bpe import ByteBPE
from starmatch.llm.corpus import BYTE_BPE_FILE, resolve_tokenizer_path
from tests.support import configured


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasts to force the plans used when lookup tables are too large to broadcast."""
    with configured(
        spark,
        {
            "spark.starmatch.broadcastRows": -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return ByteBPE.load(resolve_tokenizer_path(BYTE_BPE_FILE))
