"""Deterministic hashes used to assign, sample and identify records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable_int(*parts: Column | str) -> Column:
    """Unsigned 64-bit integer of the first 8 bytes of SHA-256 of the parts joined by '||'.

    Returned as decimal(20,0) so the full unsigned range fits; never cast to bigint.
    """
    joined = F.concat_ws("||", *[_col(p) for p in parts])
    return F.conv(F.substring(F.sha2(joined, 256), 1, 16), 16, 10).cast("decimal(20,0)")


def stable_bucket(modulus: int, *parts: Column | str) -> Column:
    """``stable_int(parts) mod modulus`` as an int."""
    return (stable_int(*parts) % F.lit(modulus)).cast("int")


def sha256_hex(text: Column | str) -> Column:
    return F.sha2(_col(text), 256)


def record_instance_id(uid: Column | str, form_id: str, wave: Column | str) -> Column:
    """Deterministic submission id: 'uuid:' + 32 hex characters of SHA-256 of uid||form||wave."""
    joined = F.concat(_col(uid), F.lit(f"||{form_id}||"), _col(wave))
    return F.concat(F.lit("uuid:"), F.substring(F.sha2(joined, 256), 1, 32))
