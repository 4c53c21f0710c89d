"""Row-key column functions for the wide-column cell layout.

A row key is ``<bucket>^<bj_id>^<yyyyMMdd-HHmmss.SSS>``: the salt bucket
spreads broadcasts over key ranges, the broadcaster id groups a channel and
the formatted event time orders its rows. The bucket is the JDK string hash of
``<bj_id>^<family>`` (sign bit cleared) modulo the bucket count, so keys stay
identical to those produced by JVM loaders of the same layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TIME_FORMAT = "yyyyMMdd-HHmmss.SSS"
KEY_SEPARATOR = "^"
_UTC_NAMES = {"UTC", "Z", "ETC/UTC", "GMT", "+00:00"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_string_hash(text: Column | str) -> Column:
    """The JDK ``String.hashCode`` of ``text`` as an unsigned 32-bit bigint.

    The hash folds ``h = (31 * h + unit) mod 2^32`` over UTF-16 code units.
    Characters are taken as code points; one outside the Basic Multilingual
    Plane contributes its two surrogate units. It stays in bigint so ANSI
    mode never sees an int overflow.
    """
    return F.aggregate(utf16_units(text), F.lit(0).cast("bigint"),
                       lambda h, u: (h * 31 + u) % F.lit(4294967296))


def utf16_units(text: Column | str) -> Column:
    """The UTF-16 code units of ``text`` as ``array<int>``.

    Characters are taken as code points; one outside the Basic Multilingual
    Plane becomes its high and low surrogate.
    """
    digits = F.hex(F.encode(_col(text), "UTF-16BE"))
    return F.transform(F.regexp_extract_all(digits, F.lit("[0-9A-F]{4}"), F.lit(0)),
                       lambda unit: F.conv(unit, 16, 10).cast("int"))


def salt_bucket(bj_id: Column | str, family: Column | str, buckets: int) -> Column:
    """Salt bucket of a broadcast: masked JDK hash of ``bj_id^family`` mod ``buckets``.

    Clearing the sign bit of the signed 32-bit hash equals taking the unsigned
    hash modulo 2^31. With one bucket every key starts with ``0`` and no hash
    is computed at all.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    if buckets == 1:
        return F.lit(0)
    h = java_string_hash(F.concat(_col(bj_id), F.lit(KEY_SEPARATOR), _col(family)))
    return ((h % F.lit(2147483648)) % F.lit(buckets)).cast("int")


def local_wall_time(ms: Column | str, tz: str = "UTC") -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ wall-clock time in zone ``tz``.

    Built by adding milliseconds to the NTZ epoch, so the result does not
    depend on the session time zone, and a repeated daylight-saving hour
    still renders the true local time.
    """
    utc = F.timestamp_add("MILLISECOND", _col(ms), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    if tz.upper() in _UTC_NAMES:
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def key_time(ms: Column | str, tz: str = "UTC") -> Column:
    """Epoch ms formatted ``yyyyMMdd-HHmmss.SSS`` as wall time in ``tz``."""
    return F.date_format(local_wall_time(ms, tz), KEY_TIME_FORMAT)


def row_key(bucket: Column | str, bj_id: Column | str, time_text: Column | str) -> Column:
    """``bucket^bj_id^time`` with an unpadded bucket, so keys sort as text."""
    return F.concat_ws(KEY_SEPARATOR, _col(bucket).cast("string"), _col(bj_id), _col(time_text))


def key_parts(key: Column | str) -> tuple[Column, Column, Column]:
    """Split a row key into (bucket int, bj_id, key time text)."""
    k = _col(key)
    bucket = F.substring_index(k, KEY_SEPARATOR, 1).cast("int")
    bj_id = F.regexp_extract(k, r"^[^^]*\^(.*)\^[^^]*$", 1)
    time_text = F.substring_index(k, KEY_SEPARATOR, -1)
    return bucket, bj_id, time_text


def key_text_ms(time_text: Column | str) -> Column:
    """Epoch ms of a UTC key time such as ``20260302-101500.250``; NULL for years beyond 9999."""
    return F.unix_millis(F.try_to_timestamp(F.concat(_col(time_text), F.lit(" UTC")), F.lit(KEY_TIME_FORMAT + " z")))


def key_epoch_ms(key: Column | str) -> Column:
    """Epoch ms recovered from the UTC key time of a row key."""
    return key_text_ms(key_parts(key)[2])
