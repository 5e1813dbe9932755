"""Registration on arrival: order, repeats and restarts change nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

from lakeward.jobs.state import StateStore
from lakeward.streaming.arrivals import register_on_arrival
from tests.builders import S, T0, LandedBuilder, topic, topic_body


def minute(n: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=n)


def test_the_first_eligible_item_wins_whatever_arrives_first(spark):
    b = LandedBuilder(spark).table("cat", "ns_a", "held", None, "VIEW")
    pages = [
        (3, [topic("a", "s3://lake/late"), topic("b")]),
        (1, [topic("a", "s3://lake/first"), topic("held"), topic("waits", phase="PENDING")]),
        (2, [topic("a", "s3://lake/second"), topic("waits", "s3://lake/w")]),
        (1, [topic("a", "s3://lake/first"), topic("held"), topic("waits", phase="PENDING")]),
    ]
    for at, items in pages:
        b.topic_page("lkc-a", 7, topic_body(items, next_link="https://topics.invalid/more"), at=minute(at))
    b.topic_page("lkc-a", 0, topic_body([topic("failed")]), status=500, at=minute(0))
    b.topic_page("lkc-a", 0, topic_body([topic("torn")]) + "x", at=minute(0))  # spoilt on purpose for the test
    b.topic_page("lkc-other", 0, topic_body([topic("unmanaged")]), at=minute(0))
    landed = b.build()
    inbox, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    expected = {"a": ("s3://lake/first", minute(1)), "b": ("s3://lake/t", minute(3)), "waits": ("s3://lake/w", minute(2))}
    landed.topic_pages.where(f"fetched_at >= timestamp'{minute(3)}'").coalesce(1).write.mode("append").parquet(inbox)
    early = {r.name: r.location for r in register_on_arrival(landed, inbox, state).collect()}
    assert early == {"a": "s3://lake/late", "b": "s3://lake/t"}
    landed.topic_pages.where(f"fetched_at < timestamp'{minute(3)}'").coalesce(1).write.mode("append").parquet(inbox)
    for _ in range(2):  # the second time nothing has arrived
        found = register_on_arrival(landed, inbox, state)
        assert {r.name: (r.location, r.seen_at) for r in found.collect()} == expected
        assert {r.snapshot_id for r in found.collect()} == {S}
    store = StateStore(spark, state)
    tables = store.read(store.latest()[1], "catalog_tables").collect()
    assert {r.table_name: r.comment for r in tables} == {"held": None, **{name: where for name, (where, _) in expected.items()}}
