import pytest
from pyspark.errors import AnalysisException

from chatsieve.session import build_session, clone_session


def test_session_can_be_cloned_when_static_config_is_set_after_startup(spark):
    settings = {
        "spark.executor.memory": "3g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    reused_session = build_session(settings=settings)
    cloned_session = clone_session(
        reused_session, {"spark.sql.shuffle.partitions": "3"}
    )
    assert cloned_session.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    with pytest.raises(AnalysisException):
        clone_session(reused_session, {"spark.executor.memory": "4g"})
