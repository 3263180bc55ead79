"""Surrogate keys, pseudonymization and deterministic sampling."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.columns import ColumnLike, as_column

# Sentinel for a null part of a surrogate key. Keys that are already stored depend on this value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Mask shown to analysts in place of a name.
NAME_MASK = "*****"

_SHA256_BLOCK_BYTES = 64


def surrogate_key(*parts: ColumnLike) -> Column:
    """Return the MD5 hash of the parts joined by hyphens. The result is never null."""
    string_parts = (
        F.coalesce(as_column(part).cast("string"), F.lit(NULL_KEY_PART))
        for part in parts
    )
    return F.md5(F.concat_ws("-", *string_parts))


def pseudonymize(text: ColumnLike) -> Column:
    """Return the SHA-256 hex digest. It is unsalted, so guessable values are open to dictionary attacks."""
    return F.sha2(text, 256)


def hmac_pads(secret: bytes) -> tuple[bytes, bytes]:
    """Return the inner and outer padded keys for HMAC-SHA-256 (RFC 2104)."""
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _SHA256_BLOCK_BYTES else secret
    )
    padded_key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    return bytes(byte ^ 0x36 for byte in padded_key), bytes(
        byte ^ 0x5C for byte in padded_key
    )


def hmac_pseudonymize(text: ColumnLike, inner_pad: Column, outer_pad: Column) -> Column:
    """Return the HMAC-SHA-256 hex digest, using the padded keys from :func:`hmac_pads`."""
    inner_digest = F.unhex(
        F.sha2(F.concat(inner_pad, as_column(text).cast("binary")), 256)
    )
    return F.sha2(F.concat(outer_pad, inner_digest), 256)


def in_hash_sample(key: ColumnLike, sampled_buckets: int) -> Column:
    """Return whether the key falls in the first ``sampled_buckets`` of 16 hash buckets.

    The sample depends only on the key, so it is consistent across tables, runs and engines.
    """
    return F.substring(F.md5(key), 1, 1).isin(
        list("0123456789abcdef"[:sampled_buckets])
    )
