"""A sequential model of the record service, request by request, for checking the Spark replay."""

from __future__ import annotations

import hashlib
import json
import re


def generated_id(namespace: str, seq: int) -> str:
    return hashlib.sha256(f"{namespace}:{seq}".encode()).hexdigest()[:24]


def _one_object(body):
    if body is None:
        return None
    try:
        value = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def parse(method, path, body):
    """(op, id, name, error) of one request, as the service would see it."""
    op = None
    if method == "POST" and path == "/applications":
        op = "create"
    elif method == "GET" and path == "/applications":
        op = "list"
    elif method == "GET" and path == "/applications/stream":
        op = "stream"
    elif method == "GET" and re.fullmatch(r"/applications/[^/]+", path):
        op = "get"
    elif method == "PUT" and re.fullmatch(r"/applications/[^/]+", path):
        op = "update"
    elif method == "DELETE" and re.fullmatch(r"/applications/application/[^/]+", path):
        op = "delete"
    rid = name = error = None
    if op in ("get", "update", "delete"):
        rid = path.rsplit("/", 1)[1]
    if op in ("create", "update"):
        obj = _one_object(body)
        if obj is None:
            error = "bad_body"
        elif not isinstance(obj.get("name"), str):
            error = "no_name"
        else:
            name = obj["name"]
        if op == "create" and obj is not None and isinstance(obj.get("id"), str):
            rid = obj["id"]
    return op, rid, name, error


def replay(records: dict, requests, namespace="applications"):
    """Apply requests (seq, method, path, body) in seq order; return (outcomes, table)."""
    table = dict(records)
    outcomes = {}
    for seq, method, path, body in sorted(requests):
        op, rid, name, error = parse(method, path, body)
        if error:
            outcomes[seq] = (op, rid if op == "update" else None, 400, None)
        elif op == "create":
            rid = rid if rid is not None else generated_id(namespace, seq)
            table[rid] = name
            outcomes[seq] = (op, rid, 200, name)
        elif op in ("list", "stream"):
            outcomes[seq] = (op, None, 200, None)
        elif op == "get":
            outcomes[seq] = (op, rid, 200, table[rid]) if rid in table else (op, rid, 404, None)
        elif op == "update":
            if rid in table:
                table[rid] = name
                outcomes[seq] = (op, rid, 200, name)
            else:
                outcomes[seq] = (op, rid, 404, None)
        elif op == "delete":
            if rid in table:
                del table[rid]
                outcomes[seq] = (op, rid, 200, None)
            else:
                outcomes[seq] = (op, rid, 404, None)
        else:
            outcomes[seq] = (op, None, 404, None)
    return outcomes, table
