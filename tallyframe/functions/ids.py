"""Deterministic record ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NAMESPACE = "applications"  # namespace of ids generated for the record table


def generated_record_id(seq: Column, namespace: str = DEFAULT_NAMESPACE) -> Column:
    """First 24 lower-case hex digits of SHA-256 of ``"<namespace>:<seq>"`` (seq in decimal).

    Replaying the same request gives the same id; each independent request
    log should use its own namespace so that ids do not collide.
    """
    name = F.concat(F.lit(namespace + ":"), seq.cast("long").cast("string"))
    return F.substring(F.sha2(F.encode(name, "UTF-8"), 256), 1, 24)
