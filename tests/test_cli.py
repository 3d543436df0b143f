"""The command-line jobs run end to end on a small tables folder."""

from __future__ import annotations

from shared_tables import tables_dir
from hourglass.__main__ import main
from hourglass.schemas import BATCH_VIEW_COLUMNS
from hourglass.sources import tables


def test_batch_layer_and_speed_layer_commands(spark, scratch):
    folder = tables_dir("sf0.001")
    main(["batch-layer", "--tables", folder, "--view", f"{scratch}/view", "--as-of-s", "1772949600"])
    assert tables.read_batch_view(spark, f"{scratch}/view").select(*BATCH_VIEW_COLUMNS).count() > 0
    log = f"{folder}/weblog_envelopes.parquet"
    main(["speed-layer", "--root", f"{scratch}/speed", "--log", log, "--bounded"])
    main(["speed-layer", "--root", f"{scratch}/speed", "--log", log, "--bounded", "--restart"])
    archived = tables.read_archive(spark, f"{scratch}/speed/archive")
    assert archived.count() == archived.select("topic", "kafkaPartition", "fromOffset").distinct().count() > 0
