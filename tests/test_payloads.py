"""Payload decoding edge cases, payload kinds and the audit text decoding."""

from __future__ import annotations

import json


from tallyframe.functions.payloads import with_payload_kind, with_product_decoding
from tallyframe.operators.sessions import audit_text

# (payload, reason, id): the decoding each product payload must get.
PRODUCT_CASES = [
    (b'{"id":"123"}', None, "123"),
    (b'{"id":123}', None, "123"),
    (b'{"id":"124","x":1}', None, "124"),
    (b'{"id":"0123"}', None, "0123"),
    (b'{"id":" 123"}', None, " 123"),
    (b'{"id":123.0}', None, "123.0"),
    (b'{"id":10000007.0}', None, "10000007.0"),
    (b'{"id":-0}', None, "-0"),
    (b'{"id":1e2}', None, "1e2"),
    (b'{"id":null}', None, None),
    (b"{}", None, None),
    (b'{"ID":"123"}', None, None),
    (b'  {"id":"7"}\n\t', None, "7"),
    ('{"id":"１２３"}'.encode(), None, "１２３"),
    (b'{"id":"\\u0031\\u0032\\u0033"}', None, "123"),
    (b'{"id":"{\\"a\\":1}"}', None, '{"a":1}'),
    (b'{"tags":[{"a":1}],"id":"5"}', None, "5"),
    (b'{"id":', "not_object", None),
    (b"{'id':'123'}", "not_object", None),
    (b'[{"id":"123"}]', "not_object", None),
    (b"null", "not_object", None),
    (b'{"id":"123"} trailing', "not_object", None),
    (b'{"id":"123"}]', "not_object", None),
    (b'{"id":"123"}]}', "not_object", None),
    (b'{"a":1},{"b":2}', "not_object", None),
    (b'{"id":NaN}', "not_object", None),
    (b'{"id":{"a":1}}', "bad_id", None),
    (b'{"id":["123"]}', "bad_id", None),
    (b"", "no_payload", None),
    (None, "no_payload", None),
    (b'{"id":"999\xff"}', "not_utf8", None),
    (b'{"id":"1","note":"caf\xe9"}', "not_utf8", None),
]


def test_product_payloads(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(PRODUCT_CASES)], "n int, value binary")
    got = {r.n: (r.reason, r.id) for r in with_product_decoding(df).collect()}
    for n, (value, reason, pid) in enumerate(PRODUCT_CASES):
        assert got[n] == (reason, pid), value


KIND_CASES = [
    (b'{"name":"toast"}', "json_object"),
    (b' {"a":[1,2]} ', "json_object"),
    (b"[1,2]", "json_other"),
    (b'"text"', "json_other"),
    (b"12", "json_other"),
    (b"true", "json_other"),
    (b"null", "json_other"),
    (b"hello", "text"),
    (b'{"name":"x"', "text"),
    (b"[1,2]]", "text"),
    (b'{"a":1} x', "text"),
    (b"", "empty"),
    (b"a\xff", "invalid_utf8"),
]


def test_payload_kinds(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(KIND_CASES)], "n int, payload binary")
    got = {r.n: r.kind for r in with_payload_kind(df).collect()}
    assert got == {i: k for i, (_, k) in enumerate(KIND_CASES)}


def test_audit_text_replaces_ill_formed_bytes(spark):
    frames = [b"a\xff", b'{"name":"toast"}', b"not json", b"", b"\xe2\x82", b"ok\xc3\x28end", b"\xf0\x9f\x98\x80"]
    df = spark.createDataFrame([("s", None, f) for f in frames],
                               "session_id string, received_at timestamp, payload binary")
    got = [r.text for r in audit_text(df).collect()]
    assert got == [f.decode("utf-8", "replace") for f in frames]
    assert got[0] == "a�"


def test_decoding_matches_python_on_odd_topic(spark, odd_dir):
    """Every odd payload, checked against Python's strict JSON reader."""
    from tallyframe.sources.tables import read_table

    rows = with_product_decoding(read_table(spark, odd_dir, "product_messages").select("value")).collect()

    def reject_constant(name):
        raise ValueError(name)

    for r in rows:
        v = r.value
        if v is None or len(v) == 0:
            assert r.reason == "no_payload"
            continue
        try:
            text = bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            assert r.reason == "not_utf8"
            continue
        try:
            obj = json.loads(text, parse_constant=reject_constant)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert r.reason == "not_object", text
            continue
        pid = obj.get("id")
        if isinstance(pid, (dict, list)):
            assert r.reason == "bad_id", text
        else:
            assert r.reason is None, text
            if isinstance(pid, str) or pid is None:
                assert r.id == pid, text
            else:
                assert r.id is not None and float(r.id) == float(pid), text
