"""JSON scoring requests: strict parsing into five typed features and a problem list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.numbers import parse_decimal
from churnwise.profiles import LIFETIME_FEATURES

_END = "_end"


def _payload_schema(features) -> str:
    return "array<struct<" + ", ".join(f"`{f}`: string" for f in [*features, _END]) + ">>"


def earliest_per_request(requests: DataFrame) -> DataFrame:
    """One row per request_id, from its earliest arrival.

    A max/min over a struct led by received_at is a mergeable aggregate, so
    retries of one id are folded on the map side before the shuffle.
    """
    first = F.min(F.struct("received_at", *[c for c in requests.columns if c not in ("request_id", "received_at")]))
    return (requests.groupBy("request_id").agg(first.alias("_first"))
            .select("request_id", "_first.*").select(*requests.columns))


def parse_requests(requests: DataFrame, features=LIFETIME_FEATURES) -> DataFrame:
    """request_id, received_at, channel, the five features and `errors`.

    The payload must be a JSON object; keys match exactly and extra keys are
    ignored. A feature takes a JSON number, or a JSON string holding a decimal
    number after trimming; anything else (missing, null, boolean, object,
    list, other text, NaN, Infinity) is NULL. `errors` names the NULL features
    in manifest order, or is ['payload'] when the payload is not an object.
    JSON values are read as text (Spark keeps a number's text for a string
    field), then parsed with the same strict grammar as uploaded cells.
    """
    # The parser stops at the end of the first value. In a list that ends with a
    # mark, a payload must be exactly one whole value for the mark to come second.
    # The mark is the payload's own digest, which no payload can contain.
    mark = F.md5("payload")
    listed = F.concat(F.lit("["), "payload", F.lit(f',{{"{_END}":"'), mark, F.lit('"}]'))
    parsed = F.from_json(listed, _payload_schema(features),
                         {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    staged = requests.withColumn("_l", parsed).withColumn("_j", F.get("_l", F.lit(0)))
    is_object = F.coalesce((F.size("_l") == 2) & F.col("_j").isNotNull()
                           & (F.get("_l", F.lit(1))[_END] == mark), F.lit(False))
    values = [F.when(is_object, parse_decimal(F.col(f"_j.`{f}`"))).alias(f) for f in features]
    out = staged.select("request_id", "received_at", "channel", *values, is_object.alias("_object"))
    problems = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in features]))
    return (out.withColumn("errors", F.when(F.col("_object"), problems).otherwise(F.array(F.lit("payload"))))
            .drop("_object"))


def request_error_summary(parsed: DataFrame) -> DataFrame:
    """Requests per channel and problem ('ok', 'payload' or a feature name)."""
    problem = F.when(F.size("errors") == 0, F.array(F.lit("ok"))).otherwise(F.col("errors"))
    return (parsed.select("channel", F.explode(problem).alias("problem"))
            .groupBy("channel", "problem").agg(F.count(F.lit(1)).alias("requests")))
