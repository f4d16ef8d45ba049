"""The command line runs as of now."""

from data_folders import data_dir
from gridsentry import cli
from gridsentry.sources import sinks
from gridsentry.sources.tables import read_sent_alerts


def test_silent_network_is_escalated(spark, scratch):
    folder = data_dir("sf0.001")
    assert cli.main(["gap-job", "--data", folder, "--log", f"{scratch}/log", "--status", f"{scratch}/status"]) == 0
    assert sinks.read_sent_log(spark, f"{scratch}/log").count() > read_sent_alerts(spark, folder).count()
