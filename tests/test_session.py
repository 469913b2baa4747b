"""Test that library defaults never override user config and are unset once the jobs using them finish."""

from contextlib import ExitStack

from pagetempo.session import build_session, default_settings

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_user_config_takes_precedence_over_defaults(spark, settings):
    settings({CONFIG_KEY: "7", "spark.sql.files.openCostInBytes": "9m"})
    with default_settings(spark, {CONFIG_KEY: "1"}):
        assert spark.conf.get(CONFIG_KEY) == "7"
    assert spark.conf.get(CONFIG_KEY) == "7"
    assert build_session().conf.get("spark.sql.files.openCostInBytes") == "9m"


def test_default_is_unset_after_last_overlapping_job_ends(spark):
    first_job, second_job = ExitStack(), ExitStack()
    for job in (first_job, second_job):
        job.enter_context(default_settings(spark, {CONFIG_KEY: "1"}))
    first_job.close()
    assert spark.conf.get(CONFIG_KEY) == "1"
    second_job.close()
    assert spark.conf.get(CONFIG_KEY, None) is None
