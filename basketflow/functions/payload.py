"""Decoding of topic payloads: UTF-8 JSON objects with a fixed field list.

Each record value is parsed once into a VARIANT (strict JSON: no trailing
text, no repeated names). Declared fields are then checked against their JSON
kind and cast. Undeclared fields are ignored here and reported by the schema
drift audit. Everything runs as built-in expressions inside the JVM.

A record's ``reason`` is the first of these that applies, or null if valid:

``empty``          value null, zero bytes, or white space only
``malformed``      not UTF-8, not JSON (text after the object included), not a
                   JSON object, a declared field of
                   the wrong JSON kind, an unparseable time, or a bad ``op``
``missing_field``  a required field absent or null
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.sources.topics import CLICKSTREAM, PRODUCT_CHANGE, PROMO_RULE

EMPTY = "empty"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"

# ISO-8601 date-time with an explicit zone (Z or +hh:mm), up to microseconds.
ISO_ZONED = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# JSON kinds of a declared field, as named by schema_of_variant.
_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_KINDS = {
    "integer": (_INTEGRAL, "bigint"),
    "int32": (_INTEGRAL, "int"),
    "number": (_INTEGRAL + ("DOUBLE", "FLOAT", "DECIMAL"), "double"),
    "string": (("STRING",), "string"),
    "timestamp": (("STRING",), "timestamp"),
    "boolean": (("BOOLEAN",), "boolean"),
    "object": (("OBJECT",), None),
}


@dataclass(frozen=True)
class PayloadSpec:
    """Declared payload of one topic."""

    topic: str
    fields: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    enums: dict = field(default_factory=dict)
    # Fields kept only for upserts; a delete carries nulls in them.
    upsert_only: tuple[str, ...] = ()
    # Sub-fields of object fields, decoded as strings.
    objects: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.fields]


# Declared click payload: field name and JSON kind.
CLICK_PAYLOAD = PayloadSpec(
    topic=CLICKSTREAM,
    fields=(("event_id", "integer"), ("event_time", "timestamp"), ("user_id", "integer"),
            ("product_id", "integer"), ("action", "string"), ("value", "number"),
            ("device", "string"), ("page_url", "string"), ("query", "string")),
    required=("event_id", "event_time", "user_id", "action"),
)

# Declared product-change payload.
PRODUCT_PAYLOAD = PayloadSpec(
    topic=PRODUCT_CHANGE,
    fields=(("product_id", "integer"), ("version", "integer"), ("change_time", "timestamp"),
            ("op", "string"), ("category", "string"), ("brand", "string"), ("title", "string"),
            ("price_cents", "integer"), ("currency", "string"), ("in_stock", "boolean"),
            ("attrs", "object")),
    required=("product_id", "version", "change_time", "op"),
    enums={"op": ("upsert", "delete")},
    upsert_only=("category", "brand", "title", "price_cents", "currency", "in_stock", "attrs"),
    objects={"attrs": ("color", "size")},
)

# Declared promo-rule payload.
PROMO_PAYLOAD = PayloadSpec(
    topic=PROMO_RULE,
    fields=(("rule_id", "integer"), ("version", "integer"), ("change_time", "timestamp"),
            ("op", "string"), ("category", "string"), ("min_price_cents", "integer"),
            ("valid_from", "timestamp"), ("valid_to", "timestamp"), ("priority", "int32"),
            ("boost_pct", "int32")),
    required=("rule_id", "version", "change_time", "op"),
    enums={"op": ("upsert", "delete")},
    upsert_only=("category", "min_price_cents", "valid_from", "valid_to", "priority",
                 "boost_pct"),
)

PAYLOADS = {spec.topic: spec for spec in (CLICK_PAYLOAD, PRODUCT_PAYLOAD, PROMO_PAYLOAD)}


def _kind_ok(kind: Column, json_kind: str) -> Column:
    """True when a field's variant kind fits the declared kind (null and absent fit)."""
    allowed, _ = _KINDS[json_kind]
    exact = [name for name in allowed if name not in ("DECIMAL", "OBJECT")]
    ok = kind.isNull() | kind.isin("VOID", *exact)
    for prefix in ("DECIMAL", "OBJECT"):
        if prefix in allowed:
            ok = ok | kind.startswith(prefix)
    return ok


def _typed(name: str, json_kind: str, spec: PayloadSpec) -> Column:
    if json_kind == "object":
        is_obj = F.expr(f"schema_of_variant(_fields.{name})").startswith("OBJECT")
        inner = F.struct(*[F.expr(f"try_variant_get(_fields.{name}, '$.{sub}', 'string')").alias(sub)
                           for sub in spec.objects.get(name, ())])
        return F.when(is_obj, inner)
    _, spark_type = _KINDS[json_kind]
    if json_kind == "timestamp":
        return F.try_to_timestamp(_as(name, "string"), F.lit(ISO_ZONED))
    return _as(name, spark_type)


def _as(name: str, spark_type: str) -> Column:
    return F.expr(f"try_variant_get(_fields.{name}, '$', '{spark_type}')")


def decode(records: DataFrame, spec: PayloadSpec, keep_json: bool = False) -> DataFrame:
    """Decode ``record_value`` into typed payload columns plus ``reason``.

    Returns every input column, one column per declared field (null unless the
    record is valid) and ``reason`` (null for valid records). Valid rows and
    rejects are then a filter on ``reason``.

    The JSON text is parsed once and its object taken apart once; each field's
    kind and typed value are then computed once in their own projection, so the
    checks that follow only compare columns.
    """
    text = F.when(F.expr("is_valid_utf8(record_value)"), F.col("record_value").cast("string"))
    staged = records.withColumn("_text", text).withColumn("_json", F.expr("try_parse_json(_text)"))
    fields = ", ".join(f"{name}: variant" for name in spec.names)
    staged = staged.withColumn("_fields", F.expr(f"try_variant_get(_json, '$', 'struct<{fields}>')"))

    probes = []
    for name, json_kind in spec.fields:
        probes.append(F.expr(f"schema_of_variant(_fields.{name})").alias(f"_k_{name}"))
        probes.append(_typed(name, json_kind, spec).alias(f"_v_{name}"))
        if json_kind == "timestamp":
            probes.append(_as(name, "string").alias(f"_r_{name}"))
        if json_kind == "int32":
            probes.append(_as(name, "bigint").alias(f"_r_{name}"))
    staged = staged.select("*", *probes)

    bad = F.lit(False)
    for name, json_kind in spec.fields:
        value_col = F.col(f"_v_{name}")
        wrong = ~_kind_ok(F.col(f"_k_{name}"), json_kind)
        if json_kind in ("timestamp", "int32"):
            wrong = wrong | (F.col(f"_r_{name}").isNotNull() & value_col.isNull())
        if name in spec.enums:
            wrong = wrong | (value_col.isNotNull() & ~value_col.isin(*spec.enums[name]))
        bad = bad | F.coalesce(wrong, F.lit(False))

    missing = F.lit(False)
    for name in spec.required:
        missing = missing | F.col(f"_v_{name}").isNull()

    # Nearly every text begins and ends with its braces; only others need a pattern.
    braces = F.col("_text").startswith("{") & F.col("_text").endswith("}")
    value = F.col("record_value")
    reason = (F.when(value.isNull() | (F.octet_length(value) == 0), F.lit(EMPTY))
              .when(F.col("_text").isNull(), F.lit(MALFORMED))
              .when(~braces & F.col("_text").rlike(r"^\s*$"), F.lit(EMPTY))
              .when(F.col("_json").isNull() | ~(braces | (F.col("_text").rlike(r"^\s*\{")
                                                          & F.col("_text").rlike(r"\}\s*$"))), F.lit(MALFORMED))
              .when(bad, F.lit(MALFORMED))
              .when(missing, F.lit(MISSING_FIELD)))

    staged = staged.withColumn("_reason", reason)
    is_delete = (F.col("_v_op") == F.lit("delete")) if "op" in spec.names else F.lit(False)
    payload = []
    for name, _ in spec.fields:
        col = F.when(F.col("_reason").isNull(), F.col(f"_v_{name}"))
        if name in spec.upsert_only:
            col = F.when(~is_delete, col)
        payload.append(col.alias(name))
    extra = [F.col("_text"), F.col("_json")] if keep_json else []
    # The decoded fields leave through a one-row generator. A filter on
    # ``reason`` then stays above it and reads the computed column; pushed
    # below, alias substitution would re-parse the JSON once per reference.
    decoded = F.struct(*payload, F.col("_reason").alias("reason"), *extra)
    return staged.select(*[F.col(c) for c in records.columns], F.inline(F.array(decoded)))
