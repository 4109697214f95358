"""Tests for shuffle cleanup, which limits tuning to one step's shuffle files at a time."""

from reviewloom.session import SHUFFLE_CLEANUP_SETTING, discarding_shuffles


def test_overlapping_contexts_restore_shuffle_cleanup_setting(spark):
    session = spark.newSession()
    first_context = discarding_shuffles(session)
    second_context = discarding_shuffles(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
