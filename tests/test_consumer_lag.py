from datetime import datetime, timedelta

from sphygmo.operators.routing import consumer_lag
from sphygmo.plans import messages

START = datetime(2026, 3, 2)


def at(seconds):
    return START + timedelta(seconds=seconds)


def test_hand_worked_positions(spark):
    """Partition 0 holds offsets 5 to 8, with 6 landed twice; partition 1 holds 0 and 1."""
    landed = [("t", 0, o, at(10 * o)) for o in (5, 6, 6, 7, 8)] + [("t", 1, 0, at(1)), ("t", 1, 1, at(100.5))]
    commits = [
        ("a", "t", 0, 8, at(1)), ("a", "t", 0, 6, at(2)),  # rewound
        ("a", "t", 1, 2, at(3)), ("b", "gone", 4, 9, at(1)),
    ]
    found = consumer_lag(
        spark.createDataFrame(landed, "topic string, partition int, offset long, timestamp timestamp"),
        spark.createDataFrame(commits, "id_groupe string, topic string, partition int, offset long, commis_le timestamp"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("a", "t", 0, 6, 3, at(60), 40.5),
        ("a", "t", 1, 2, 0, None, 0.0),
        ("b", "t", 0, 5, 4, at(50), 50.5),
        ("b", "t", 1, 0, 2, at(1), 99.5),
    }


def test_whole_table(spark, sf01):
    rows = messages.consumer_lag(spark, sf01).collect()
    assert len(rows) == len({r[:3] for r in rows}) > 0 and all(r.retard_messages >= 0 for r in rows)
