"""Hash keys and fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(part) -> Column:
    col = F.col(part) if isinstance(part, str) else part
    return col.cast("string")


def sha256_key(*parts) -> Column:
    """Lower-case hex SHA-256 of the parts joined by '|'.

    ``concat`` (not ``concat_ws``) is used on purpose: a NULL part gives a NULL key,
    which the required-field checks catch, instead of silently colliding with
    another key that lacks that part.
    """
    pieces = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(_text(part))
    return F.sha2(F.concat(*pieces), 256)


def md5_fingerprint(*parts) -> Column:
    """Lower-case hex MD5 of the parts joined by '|', NULL parts written as ''."""
    return F.md5(F.concat_ws("|", *[F.coalesce(_text(p), F.lit("")) for p in parts]))


def json_sha256(col: Column) -> Column:
    """SHA-256 of a value's compact JSON text (maps keep NULL values)."""
    return F.sha2(F.to_json(col), 256)
