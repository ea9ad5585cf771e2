"""Tokens that stand for personal keys.

A token is the HMAC-SHA256 of a key under a secret: equal keys have equal tokens, and without
the secret nobody can find a key by trying all of them, as they could with a plain hash of
a phone or tax number.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def token(key: Column, kind: str, secret: str) -> Column:
    """The token of a key; NULL for NULL. Keys of different kinds never share tokens.

    The secret is padded here, so that only values derived from it reach the query plan. These
    are enough to compute tokens, so plans and event logs need the same protection.
    """
    if not secret:
        raise ValueError("tokens need a secret that is not empty")
    padded = secret.encode()
    padded = (hashlib.sha256(padded).digest() if len(padded) > _BLOCK else padded).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in padded)) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{kind}:"), key.cast("string")), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
