"""Readers: channel exports, channel validation, the delivery log and the registry.
Ids, names and bodies are made up for the test."""

import json
import os

from pyspark.sql import functions as F

from tests import builders as b
from tests.conftest import data_root, rows
from tidemark import schemas
from tidemark.sources.channels import read_channel_exports, validate_channels
from tidemark.sources.deliveries import read_deliveries, with_signature


def test_channel_exports_keep_ids_as_text(spark, scratch):
    listing = [{"id": "000000000000000123", "name": "Alpha ", "type": 0, "parent_id": None, "topic": ""},
               {"id": "200", "name": "beta", "type": 4, "parent_id": "1", "topic": None}]
    with open(os.path.join(scratch, "guild.json"), "w") as fh:
        json.dump(listing, fh, indent=2)
    out = read_channel_exports(spark, scratch)
    assert rows(out, "channel_id", "name", "type", "ord") == [("000000000000000123", "Alpha ", 0, 0),
                                                             ("200", "beta", 4, 1)]


def test_channel_validation_quarantines(spark):
    ch = b.channels(spark, [{"channel_id": "123", "name": "a", "type": 0, "ord": 0},
                            {"channel_id": " 123", "name": "b", "type": 0, "ord": 1},
                            {"channel_id": "1" * 21, "name": "c", "type": 0, "ord": 2},
                            {"channel_id": "77", "name": "d", "type": None, "ord": 3},
                            {"channel_id": "١٢٣", "name": "e", "type": 0, "ord": 4}])
    read = validate_channels(ch)
    assert rows(read.quarantine, "name") == [("b",), ("c",), ("d",), ("e",)]
    assert read.channels.count() == 5


def test_delivery_log_keeps_exact_bytes(spark, scratch):
    raw = '{"event_type":"tombstone","kanban_id":"t\\u00e9","board_slug":"é"}\n'.encode()
    dl = b.frame(spark, schemas.DELIVERIES, [b.delivery(2, None, raw=raw), b.delivery(1, {"x": 1}, signature=None)])
    dl.write.parquet(os.path.join(scratch, "log"))
    back = with_signature(read_deliveries(spark, os.path.join(scratch, "log"))).orderBy("seq").collect()
    assert bytes(back[1].raw_body) == raw and back[1].signature == b.sign(raw)
    assert back[0].signature is None
    stream = read_deliveries(spark, os.path.join(scratch, "log"), streaming=True)
    assert stream.isStreaming and stream.schema == schemas.DELIVERIES


def test_key_file_signatures_equal_the_plan_expression_and_keep_the_key_out_of_plans(spark, scratch):
    import contextlib
    import io
    import os

    from tidemark.functions.signing import _pads
    from tidemark.operators import events, outbox
    from tidemark.settings import DEFAULT, Settings
    from tidemark.sources.tables import read_table

    key_file = os.path.join(scratch, "hook.key")
    with open(key_file, "w") as handle:
        handle.write(DEFAULT.webhook_secret + "\n")
    hidden = Settings(webhook_secret="", webhook_secret_file=key_file)
    log = read_table(spark, data_root("odd"), "deliveries")
    plain = events.verify_deliveries(log).select("seq", "auth_error")
    by_file = events.verify_deliveries(log, hidden).select("seq", "auth_error")
    assert rows(by_file) == rows(plain)
    assert by_file.where("auth_error IS NULL").count() > 0
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        by_file.explain(mode="extended")
    inner, _ = _pads(DEFAULT.webhook_secret)
    assert inner.hex() not in plan.getvalue().lower() and DEFAULT.webhook_secret not in plan.getvalue()

    envelopes = spark.createDataFrame([(1, "t1", "alpha"), (2, "t2", "beta")],
                                      "ord long, kanban_id string, board_slug string")
    signed_plain = outbox.sign_outbox(envelopes, outbox.tombstone_envelope("kanban_id"))
    signed_file = outbox.sign_outbox(envelopes, outbox.tombstone_envelope("kanban_id"), hidden)
    assert rows(signed_file, "ord", "signature") == rows(signed_plain, "ord", "signature")
