"""HMAC-SHA256 signatures of webhook bodies, per RFC 2104, as Spark expressions.

The key is padded to the SHA-256 block size on the driver; the two keyed
hashes run on the executors as nested ``sha2`` calls over the exact body bytes.
The padded key is a literal in the plan, so plans and event logs of a job
that signs or verifies should be treated as secret.  Where they are shared,
``signature_from_key_file`` computes the same signature in a pandas UDF that
reads the key from a file on each executor; only the file's path is in the
plan.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, functions as F

_BLOCK = 64
SIGNATURE_PREFIX = "sha256="


def _pads(secret: str) -> tuple[bytes, bytes]:
    key = secret.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256_hex(body: Column, secret: str) -> Column:
    """Lowercase hex HMAC-SHA256 of a binary column under ``secret``."""
    inner, outer = _pads(secret)
    inner_hash = F.unhex(F.sha2(F.concat(F.unhex(F.lit(inner.hex())), body), 256))
    return F.sha2(F.concat(F.unhex(F.lit(outer.hex())), inner_hash), 256)


def signature_of(body: Column, secret: str) -> Column:
    """The header value a signer sends: 'sha256=' plus the lowercase hex digest."""
    return F.concat(F.lit(SIGNATURE_PREFIX), hmac_sha256_hex(body, secret))


def read_key_file(path: str) -> bytes:
    """The secret stored in ``path``: its bytes without one trailing line break."""
    with open(path, "rb") as handle:
        key = handle.read()
    for ending in (b"\r\n", b"\n"):
        if key.endswith(ending):
            return key[: -len(ending)]
    return key


def signature_from_key_file(body: Column, key_file: str) -> Column:
    """The same header value as ``signature_of``, keyed by the secret in
    ``key_file``, which must be readable at that path on every executor.

    Arrow batches of bodies are signed with the standard library's HMAC in
    the Python workers; the key is read once per batch and never leaves the
    executor.
    """
    @F.pandas_udf("string")
    def sign(bodies: pd.Series) -> pd.Series:
        key = read_key_file(key_file)
        return bodies.map(lambda b: None if b is None
                          else SIGNATURE_PREFIX + hmac.new(key, bytes(b), hashlib.sha256).hexdigest())

    return sign(body)
