import pytest

from vitrine.session import get_session, run_concurrently


def test_applies_defaults_without_overriding_existing_config(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    session = get_session()
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [lambda: 1 / 0, *[lambda: results.append(spark.range(3).count())] * 6],
        )
    assert results == [3] * 6
