"""Compact signed tokens (HS256) as Spark column expressions.

A token is ``header.payload.signature``: three segments of unpadded
base64url text.  The signature is HMAC-SHA256 (RFC 2104) under a shared key
of the first two segments joined by '.'.  HMAC is written as two nested
``sha2`` calls over the key padded with the RFC's inner and outer pads, so
signing and checking stay in the JVM and in whole-stage code generation.

Checks follow the usual claim rules: the header must be a JSON object with
``alg`` HS256; the payload must be a JSON object whose ``sub`` is a string;
an ``aud`` claim is refused (no audience is expected); ``nbf`` must not be
after the request second; ``exp``, when present, must be a number not
before the request second.  Times come from a column, never from the clock,
so a rerun gives the same answer.

The padded key appears as a literal in the query plan, so plans and event
logs must be treated as secret when a production key is used.
"""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_SIZE = 64
# Header of every issued token.
TOKEN_HEADER_JSON = '{"alg":"HS256","typ":"JWT"}'
BASE64URL_SEGMENT = r"^[A-Za-z0-9_-]*\z"
NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _padded_key(key: str | bytes) -> bytes:
    raw = key.encode("utf-8") if isinstance(key, str) else key
    if len(raw) > BLOCK_SIZE:
        raw = hashlib.sha256(raw).digest()
    return raw.ljust(BLOCK_SIZE, b"\x00")


def hmac_sha256(message: Column, key: str | bytes) -> Column:
    """HMAC-SHA256 of a binary or string column under ``key``, as binary."""
    padded = _padded_key(key)
    inner_pad = F.unhex(F.lit(bytes(b ^ 0x36 for b in padded).hex()))
    outer_pad = F.unhex(F.lit(bytes(b ^ 0x5C for b in padded).hex()))
    inner = F.unhex(F.sha2(F.concat(inner_pad, message.cast("binary")), 256))
    return F.unhex(F.sha2(F.concat(outer_pad, inner), 256))


def base64url_encode(data: Column) -> Column:
    """Unpadded base64url text of a binary column."""
    return F.translate(F.regexp_replace(F.base64(data), r"[\r\n=]", ""), "+/", "-_")


def is_base64url_segment(seg: Column) -> Column:
    """True for text that is valid unpadded base64url (alphabet and length)."""
    return seg.rlike(BASE64URL_SEGMENT) & (F.length(seg) % 4 != 1)


def base64url_decode(seg: Column) -> Column:
    """Bytes of an unpadded base64url segment, or null when it is not one."""
    padded = F.concat(
        F.translate(seg, "-_", "+/"), F.repeat(F.lit("="), (F.lit(4) - F.length(seg) % 4) % 4)
    )
    return F.when(is_base64url_segment(seg), F.try_to_binary(padded, F.lit("base64")))


def parse_json_bytes(data: Column) -> Column:
    """Variant of binary UTF-8 JSON, or null when the bytes are not UTF-8 JSON."""
    return F.try_parse_json(F.call_function("try_validate_utf8", data.cast("string")))


def only_objects(v: Column) -> Column:
    """The variant when it holds a JSON object, else null."""
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def json_object_of(data: Column) -> Column:
    """Variant of binary UTF-8 JSON holding an object, else null."""
    return only_objects(parse_json_bytes(data))


def claim(v: Column, name: str) -> Column:
    """The raw claim ``name`` of a variant object; SQL null only when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def claim_type(v: Column, name: str) -> Column:
    """Type name of a claim ('STRING', 'BIGINT', 'VOID' for JSON null, ...), null when absent."""
    return F.schema_of_variant(claim(v, name))


def is_numeric_type(t: Column) -> Column:
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def epoch_second(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a UTC wall-clock timestamp (rounded down, times after 1970).

    A ``timestamp_ntz`` difference taken as an interval of seconds, so the
    session time zone plays no part.
    """
    since = ts.cast("timestamp_ntz") - F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return since.cast("interval second").cast("bigint")


def header_segment() -> str:
    return base64.urlsafe_b64encode(TOKEN_HEADER_JSON.encode()).decode().rstrip("=")


def ascii_json(text: Column) -> Column:
    """JSON text with every non-ASCII character written as ``\\uXXXX`` escapes.

    Escapes are UTF-16 code units (surrogate pairs beyond the basic plane),
    as common JSON encoders write them by default.  Text that is already
    ASCII is returned as it is, without the per-character work.
    """
    units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    escaped = F.array_join(
        F.transform(
            units,
            lambda u: F.when(
                F.conv(u, 16, 10).cast("int") < 128, F.chr(F.conv(u, 16, 10).cast("int"))
            ).otherwise(F.concat(F.lit("\\u"), F.lower(u))),
        ),
        "",
    )
    return F.when(text.rlike("[^\\x00-\\x7F]"), escaped).otherwise(text)


def sign_token(sub: Column, exp: Column, key: str | bytes) -> Column:
    """An HS256 token with payload {"sub":...,"exp":...}: keys in that order, no spaces, ASCII only."""
    payload_json = ascii_json(F.to_json(F.struct(sub.alias("sub"), exp.alias("exp"))))
    payload = base64url_encode(payload_json.cast("binary"))
    signing_input = F.concat(F.lit(header_segment()), F.lit("."), payload)
    return F.concat(signing_input, F.lit("."), base64url_encode(hmac_sha256(signing_input, key)))


def with_token_checks(df: DataFrame, token_col: str, at_col: str, key: str | bytes, prefix: str = "tok_") -> DataFrame:
    """Add token check columns to ``df``, checked as of ``at_col`` (epoch seconds).

    Added columns (with ``prefix``): boolean checks ``signed`` (three
    base64url segments, JSON object header with alg HS256, correct
    signature, JSON object payload), ``nbf_ok``, ``exp_ok``, ``exp_numeric``,
    ``aud_ok``, ``sub_ok``; values ``sub`` (string subject or null),
    ``exp`` (bigint or null) and ``exp_value`` (double); and ``reason``,
    null when every check passes, else the first failing one.  The
    subject's directory lookup is left to the caller.

    The work is staged in separate projections so that each segment is
    decoded and parsed once per row, not once per claim.
    """
    p = prefix
    token = F.col(token_col)
    parts = F.split(token, r"\.", -1)
    staged = df.withColumns(
        {
            f"{p}three": F.coalesce(F.size(parts) == 3, F.lit(False)),
            f"{p}s0": F.get(parts, 0),
            f"{p}s1": F.get(parts, 1),
            f"{p}s2": F.get(parts, 2),
        }
    )
    s0, s1, s2 = F.col(f"{p}s0"), F.col(f"{p}s1"), F.col(f"{p}s2")
    staged = staged.withColumns(
        {
            f"{p}encoded": F.coalesce(
                is_base64url_segment(s0) & is_base64url_segment(s1) & is_base64url_segment(s2), F.lit(False)
            ),
            f"{p}header_json": parse_json_bytes(base64url_decode(s0)),
            f"{p}payload_json": parse_json_bytes(base64url_decode(s1)),
            f"{p}sig_ok": F.coalesce(
                base64url_decode(s2) == hmac_sha256(F.concat(s0, F.lit("."), s1), key), F.lit(False)
            ),
        }
    )
    staged = staged.withColumns(
        {
            f"{p}header": only_objects(F.col(f"{p}header_json")),
            f"{p}payload": only_objects(F.col(f"{p}payload_json")),
        }
    )
    header, payload = F.col(f"{p}header"), F.col(f"{p}payload")
    staged = staged.withColumns(
        {
            f"{p}alg_type": claim_type(header, "alg"),
            f"{p}alg": F.try_variant_get(header, "$.alg", "string"),
            f"{p}sub_type": claim_type(payload, "sub"),
            f"{p}exp_type": claim_type(payload, "exp"),
            f"{p}nbf_type": claim_type(payload, "nbf"),
            f"{p}aud_present": claim(payload, "aud").isNotNull(),
            f"{p}exp_value": F.try_variant_get(payload, "$.exp", "double"),
            f"{p}nbf_value": F.try_variant_get(payload, "$.nbf", "double"),
            f"{p}sub_text": F.try_variant_get(payload, "$.sub", "string"),
            f"{p}exp_long": F.try_variant_get(payload, "$.exp", "bigint"),
        }
    )

    def ok(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    def c(name: str) -> Column:
        return F.col(f"{p}{name}")

    at = F.col(at_col)
    staged = staged.withColumns(
        {
            f"{p}alg_ok": ok((c("alg_type") == "STRING") & (c("alg") == "HS256")),
            f"{p}nbf_ok": c("nbf_type").isNull() | ok(is_numeric_type(c("nbf_type")) & (c("nbf_value") <= at)),
            f"{p}exp_numeric": ok(is_numeric_type(c("exp_type"))),
            f"{p}aud_ok": ~c("aud_present"),
            f"{p}sub_ok": ok(c("sub_type") == "STRING"),
        }
    )
    # Always true, but not deterministic to the optimizer: a filter on the checks stays above this projection, and isn't
    # pushed below it with a copy of the decoding and the signature for each claim it reads.
    kept = F.spark_partition_id() >= 0
    staged = staged.withColumns(
        {
            f"{p}signed": c("three") & c("encoded") & header.isNotNull() & c("alg_ok") & c("sig_ok")
            & payload.isNotNull(),
            f"{p}exp_ok": c("exp_type").isNull() | (c("exp_numeric") & ok(c("exp_value") >= at)),
            f"{p}sub": F.when(c("sub_ok") & kept, c("sub_text")),
            f"{p}exp": F.when(c("exp_numeric"), c("exp_long")),
        }
    )
    missing = token.isNull() | (token == F.lit(""))
    reason = (
        F.when(missing, "missing_token")
        .when(~c("three"), "malformed")
        .when(~c("encoded"), "bad_encoding")
        .when(header.isNull(), "bad_header")
        .when(~c("alg_ok"), "bad_alg")
        .when(~c("sig_ok"), "bad_signature")
        .when(payload.isNull(), "bad_payload")
        .when(~c("sub_ok"), "bad_subject")
        .when(~c("aud_ok"), "audience")
        .when(~c("nbf_ok"), "not_yet_valid")
        .when(~c("exp_ok"), "expired")
    )
    keep = ["signed", "nbf_ok", "exp_ok", "exp_numeric", "aud_ok", "sub_ok", "sub", "exp", "exp_value"]
    out = staged.withColumn(f"{p}reason", reason)
    drop = [f"{p}{n}" for n in (
        "three", "s0", "s1", "s2", "encoded", "header_json", "payload_json", "header", "payload", "sig_ok", "alg_type", "alg", "sub_type",
        "exp_type", "nbf_type", "aud_present", "nbf_value", "sub_text", "exp_long", "alg_ok",
    ) if n not in keep]
    return out.drop(*drop)


def claimed_subject(token: Column) -> Column:
    """The string ``sub`` of the second segment, without any signature check."""
    seg1 = F.get(F.split(token, r"\.", -1), 1)
    payload = json_object_of(base64url_decode(seg1))
    return F.when(claim_type(payload, "sub") == "STRING", F.try_variant_get(payload, "$.sub", "string"))
