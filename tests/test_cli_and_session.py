import inspect

from scoutline.__main__ import main
from scoutline.session import CLUSTER_SETTINGS, checkpoint_root, new_output_dir


def test_cli_prints_a_job(spark, data_root, capsys):
    main(["normalize_nicknames", f"{data_root}/sf0.001", "--show", "3"])
    assert "apelido_raw" in capsys.readouterr().out


def test_checkpoint_root_follows_the_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/"))


def test_cluster_settings_keep_adaptive_limits():
    assert CLUSTER_SETTINGS["spark.sql.adaptive.autoBroadcastJoinThreshold"] == "64m"
    assert int(CLUSTER_SETTINGS["spark.sql.shuffle.partitions"]) >= 1000
