"""Player periods against a plain walk through each player's snapshots. The players are made up here."""

import datetime
import itertools
import random

from scoutline.operators.market_views import PERIOD_COLUMNS, player_observations, player_periods
from scoutline.session import new_output_dir
from scoutline.streaming.batches import BatchTables
from scoutline.streaming.periods import PERIOD_TABLES, market_periods
from tests.oracle import assert_same_rows


def plain_periods(rows):
    last = {}
    for row in sorted(rows, key=lambda row: row[3]):
        if row[0] is not None:
            last[row[0], row[1]] = row
    for player, own in itertools.groupby(sorted(last.values(), key=lambda row: (row[0], row[2], row[1])), key=lambda row: row[0]):
        periods = [list(group) for _, group in itertools.groupby(own, key=lambda row: row[4:])]
        for period, after in itertools.zip_longest(periods, periods[1:]):
            yield (player, period[0][1], *period[0][4:], period[0][2], after[0][2] if after else None, len(period))


def test_late_snapshots_change_periods_as_if_in_time(spark):
    rng, rows = random.Random(3), []
    for snapshot in range(40):
        fetched = datetime.datetime(2024, 5, 1) + datetime.timedelta(hours=rng.randint(0, 30))
        for position in range(5):
            rows.append((rng.choice([1, 2, 3, None]), snapshot, fetched, position, rng.choice(["Zé", None]), rng.choice([10, 10, 20]), 1, 7))
    columns = "atleta_id bigint, snapshot_id bigint, fetched_at timestamp, position int, apelido string, clube_id int, posicao_id int, status_id int"
    tables = BatchTables(spark, new_output_dir(spark, "periods"), PERIOD_TABLES)
    for batch, (start, end) in enumerate(((0, 65), (65, 70), (70, 200))):
        observed = player_observations(spark.createDataFrame(rows[start:end], columns))
        tables.extend(batch, lambda store, observed=observed: store("observations", observed))
        assert_same_rows(market_periods(tables).collect(), plain_periods(rows[:end]))
    assert player_periods(observed.limit(0)).count() == 0 and len(PERIOD_COLUMNS) == 4
